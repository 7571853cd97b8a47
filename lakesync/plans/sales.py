"""The daily sales report per platform, kept up to date by rebuilding only the days whose orders changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions.text import match_key
from lakesync.operators.filters import soft_delete_filter
from lakesync.operators.joins import daily_rate_join
from lakesync.plans.change_feed import BEFORE
from lakesync.plans.files import dynamic_partition_overwrite
from lakesync.plans.lake import LakeTable, changes_after, removed_after, read_table
from lakesync.plans.reports import report_shops

DAY = "part_dt"


def sales_by_day(orders: DataFrame, shops: DataFrame, rates: DataFrame) -> DataFrame:
    """Live orders and their amounts per import day and platform; an order counts once per platform.

    Shops are reduced to their distinct names and platforms first, so an order that matches several shops of
    one platform never multiplies.
    """
    platforms = report_shops(shops).select(match_key(F.col("ebayname")).alias("__shop"), F.col("category").alias("platform_id")).distinct()
    sold = soft_delete_filter(orders).withColumn("__name", match_key(F.col("flytdetailshop")))
    sold = sold.join(platforms, F.col("__name") == F.col("__shop"))
    priced = daily_rate_join(sold, rates, "importdatetime", F.col("totalprice"))
    return priced.groupBy(F.to_date("importdatetime").alias(DAY), "platform_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("pay_amount").alias("pay_amount"), F.sum("pay_amount_cn").alias("pay_amount_cn"))


def build_sales_days(spark: SparkSession, lake: LakeTable, shops: DataFrame, rates: DataFrame, report: str) -> None:
    """Build the whole report as catalog table ``report``, partitioned by day."""
    rows = sales_by_day(read_table(spark, lake), shops, rates)
    rows.repartition(DAY).write.mode("overwrite").format("parquet").partitionBy(DAY).saveAsTable(report)


def changed_days(spark: SparkSession, lake: LakeTable, merge: int) -> DataFrame:
    """The import days that orders changed by later merges have now or had before."""
    changes = changes_after(spark, lake, merge)
    times = F.array("importdatetime", F.col(BEFORE).getField("importdatetime"))
    found = changes.select(F.explode(times).alias("t"))
    if any(m.restored is not None for m in lake.change_feed(spark).merges(merge)):
        found = found.unionByName(removed_after(spark, lake, merge).select(F.col("importdatetime").alias("t")))
    return found.where("t is not null").select(F.to_date("t").alias(DAY)).distinct()


def refresh_sales_days(spark: SparkSession, lake: LakeTable, shops: DataFrame, rates: DataFrame, report: str,
                       merge: int) -> DataFrame:
    """Rebuild the days of the report that merges after the given one touched; all other days keep their files.

    Days left without orders are dropped.  Returns the report, with ``refreshed`` on the rebuilt days.
    """
    days = sorted(r[0] for r in changed_days(spark, lake, merge).collect())  # calendar days, few however large the table
    if days:
        # The bounds let Parquet statistics skip files; the list picks the days between them.
        orders = read_table(spark, lake).where(F.col("importdatetime").between(str(days[0]), f"{days[-1]} 99"))
        rows = sales_by_day(orders.where(F.to_date("importdatetime").isin(days)), shops, rates).persist()
        try:
            with dynamic_partition_overwrite(spark):
                rows.select(*spark.table(report).columns).repartition(DAY).write.insertInto(report, overwrite=True)
            left = {r[0] for r in rows.select(DAY).distinct().collect()}
        finally:
            rows.unpersist()
        for day in days:
            if day not in left:
                spark.sql(f"ALTER TABLE {report} DROP IF EXISTS PARTITION ({DAY} = DATE'{day}')")
    table = spark.table(report)
    return table.select(DAY, *[c for c in table.columns if c != DAY], F.col(DAY).isin(days).alias("refreshed") if days else F.lit(False).alias("refreshed"))
