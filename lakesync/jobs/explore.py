"""Exploration jobs over the order table: parameterized SQL, scratch tables, positions, text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions.render import rows_to_delimited as render_lines
from lakesync.jobs.common import source
from lakesync.operators.columns import select_by_position as pick_positions
from lakesync.plans.explore import materialize, parameterized_query
from lakesync.session import new_workspace
from lakesync.sources.tables import register_source

# Orders of one table in one state and one store; the table is bound as a name.
ORDERS_BY_STATE_AND_STORE = ("SELECT id, state, shipworksstoreid FROM IDENTIFIER(?) "
                             "WHERE state = ? AND shipworksstoreid = ?")


def parameterized_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in state 5 of the platform-fulfilled store, with table and values bound as parameters."""
    register_source(spark, tables_dir, "order_snapshot")
    return parameterized_query(spark, ORDERS_BY_STATE_AND_STORE, ["order_snapshot", 5, "MarketFBA.example"])


def materialize_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders above 100 stored as a scratch table and read back."""
    ws = new_workspace(spark, "scratch")
    rows = source(spark, tables_dir, "order_snapshot").where(F.col("totalprice") > 100).select(
        "id", "importdate", "totalprice")
    return materialize(spark, rows, ws.table_name("orders_over_100"))


def select_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order columns 10, 1 and 3, in that order."""
    return pick_positions(source(spark, tables_dir, "order_snapshot"), [10, 1, 3])


def rows_to_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order id, state, country and total price as comma-joined lines; null as ``null``."""
    return render_lines(source(spark, tables_dir, "order_snapshot"), ["id", "state", "country", "totalprice"], ",")
