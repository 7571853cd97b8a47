"""A state table: one row per (table, column) holding a saved offset or watermark.

Each row is one small JSON file named by its key, so saving a value replaces
that row only and costs no Spark job; the folder reads as a table.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from lakesync.plans.files import read_text, write_text

STATE_SCHEMA = ("state_key string, table_name string, offset_column string, value bigint, "
                "checkpoint string, updated_at string")


class StateStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @staticmethod
    def _key(table_name: str, offset_column: str) -> str:
        return f"{table_name}.{offset_column}"

    def _file(self, key: str) -> str:
        return f"{self.path}/{key}.json"

    def put(self, table_name: str, offset_column: str, value: int | None, checkpoint: str | None = None) -> None:
        key = self._key(table_name, offset_column)
        row = {"state_key": key, "table_name": table_name, "offset_column": offset_column,
               "value": None if value is None else int(value), "checkpoint": checkpoint,
               "updated_at": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")}
        write_text(self.spark, self._file(key), json.dumps(row))

    def get(self, table_name: str, offset_column: str) -> dict | None:
        """The saved row, or None."""
        text = read_text(self.spark, self._file(self._key(table_name, offset_column)))
        return None if text is None else json.loads(text)

    def value(self, table_name: str, offset_column: str, default=None):
        row = self.get(table_name, offset_column)
        return default if row is None or row["value"] is None else row["value"]

    def read(self) -> DataFrame:
        """Every saved row as a DataFrame."""
        return self.spark.read.schema(STATE_SCHEMA).json(self.path)
