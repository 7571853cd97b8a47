"""Column expressions built from ``pyspark.sql.functions``; all run in the JVM."""
