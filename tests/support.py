"""Helpers shared by the tests: comparing Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("label_snapshot", "label_feed", "order_snapshot", "order_feed", "order_items", "products", "shipments",
          "refunds", "shops", "code_lookup", "rate_history", "staff")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """A comparable form of one value, equal across the two engines."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("dec", format(value.normalize(), "f") if value != 0 else "0")
    if isinstance(value, float):
        return ("num", None if math.isnan(value) else round(value, 9))
    if isinstance(value, int):
        return ("num", value)
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat(sep=" "))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bin", bytes(value).hex())
    return value


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return list(df.columns), Counter(tuple(norm(v) for v in r) for r in rows)


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, Counter(tuple(norm(v) for v in r) for r in rel.fetchall())


def assert_same(df, con, sql: str, check_columns: bool = True) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    if check_columns:
        assert s_cols == d_cols, f"columns differ:\n spark {s_cols}\n duck  {d_cols}"
    missing = d_rows - s_rows
    extra = s_rows - d_rows
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in DuckDB, e.g. {list(missing)[:2]}\n"
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:2]}")
