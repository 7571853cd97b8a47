"""Ready-made jobs over a folder of source tables.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds the source
tables as ``<name>.parquet``.  Jobs that write get a fresh workspace below
the shared folder named by ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""
