"""lakesync: keep data-lake tables in step with operational databases, on Spark.

The package loads whole tables into keyed, partitioned Parquet tables, extracts
changed rows by offset, merges them by key in batch or with Structured
Streaming, checks the result, and builds warehouse reports over the lake.

Sub-packages:

* ``functions`` - column expressions (time text, codes, decimals, rendering).
* ``operators`` - DataFrame-to-DataFrame transforms (projections, filters,
  joins, aggregates, windows, sampling, set operations).
* ``sources`` - readers: tables, offset extracts, change topics, JDBC.
* ``plans`` - keyed lake tables (bulk load, upsert, merge-on-read, publish),
  state, sync flows, checks and reports.
* ``streaming`` - Structured Streaming consumers that upsert each micro-batch.
* ``jobs`` - ready-made jobs over a folder of source tables.
"""

from lakesync.spec import LABELS, ORDERS, TableSpec

__all__ = ["LABELS", "ORDERS", "TableSpec"]
