"""Warehouse reports over the lake: the wide order fact and the refund breakdown.

Both are declared as one DataFrame plan each and written with dynamic
partition overwrite, so a rerun replaces only the days in its result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions.codes import (
    CHANNEL_TRACK_STATUS_LABELS, DELIVERY_WAREHOUSE_LABELS, FULFILMENT_LABELS, ORDER_SOURCE_TYPE_LABELS,
    PLATFORM_FULFILLED_STORE, PLATFORM_MANAGER_PREFIXES, SETTING_LABELS, SPECIALIST_CATEGORY, decode, route)
from lakesync.functions.numbers import to_money
from lakesync.functions.text import blank_fallback, or_default, time_text_or_default
from lakesync.functions.times import run_time_text, run_timestamp
from lakesync.operators.aggregates import flagged_distinct_count, reason_flags
from lakesync.operators.filters import all_of, lookback_filter, soft_delete_filter
from lakesync.operators.joins import (
    code_lookup_join, daily_rate_join, delivered_refunds, effective_order_id, normalized_key_join,
    role_playing_join, top_item_bridge_join)
from lakesync.operators.sets import union_distinct
from lakesync.plans.files import dynamic_partition_overwrite

# Shops that belong to the reporting company, without the junk names.
REPORT_COMPANY = 6
JUNK_SHOP_NAMES = ("1", "11")

# Platforms whose top item decides the order's owner (see PLATFORM_MANAGER_PREFIXES).
TOP_ITEM_PLATFORMS = tuple(PLATFORM_MANAGER_PREFIXES)

# The refund reasons counted on their own, with their output columns.
REFUND_REASONS = {
    "too_large_orders": "too large",
    "too_small_orders": "too small",
    "fabric_orders": "dislikes fabric",
    "colour_orders": "dislikes colour",
    "not_described_orders": "not as described",
    "quality_orders": "poor quality",
    "defect_orders": "defective",
}

# Days after shipping within which refunds are counted.
REFUND_DAYS = (7, 14, 30, 60)

# The code_lookup kinds joined to the order fact: output name -> (kind, order column).
ORDER_CODE_NAMES = {
    "state_name": ("state", "state"),
    "country_name": ("country", "countryid"),
    "post_type_name": ("posttype", "posttype"),
    "processcenter_name": ("processcenter", "processcenterid"),
    "pay_type_name": ("paymenttype", "paymenttype"),
}

# Order columns that the order fact takes as they are: output name -> order column.
ORDER_COLUMNS = {
    "sale_time": "saletime",
    "pay_time": "paytime",
    "send_time": "senddate",
    "pay_type_id": "paymenttype",
    "order_status_id": "state",
    "country_id": "countryid",
    "processcenter_id": "processcenterid",
    "delivery_warehouse_id": "deliverywarehouse",
    "channel_track_status_id": "channeltrackstatus",
    "receive_name": "receivename",
    "phone": "phone",
    "city": "city",
    "zip_code": "zip",
    "trace_id": "traceid",
    "product_manager_id": "productmanagerid",
}

# Staff roles of an order: output name -> order column.
STAFF_ROLES = {
    "product_manager_name": "productmanagerid",
    "sales_user_name": "salesuserid",
    "product_specialer_name": "productspecialerid",
}


def report_shops(shops: DataFrame) -> DataFrame:
    """Shops of the reporting company, junk names removed; a null in a tested column drops the shop."""
    return shops.where(all_of(equals={"companyid": REPORT_COMPANY}, not_in={"ebayname": JUNK_SHOP_NAMES}))


def window_orders(orders: DataFrame, shops: DataFrame, as_of: dt.date | None, days: int) -> DataFrame:
    """Live orders of the look-back window joined to their shop by normalized name.

    An order matching two shops appears twice, once per shop.
    """
    live = soft_delete_filter(lookback_filter(orders, "importdatetime", days, as_of))
    shop = report_shops(shops).select(F.col("ebayid").alias("shop_id"), F.col("ebayname").alias("shop_name"),
                                      F.col("category").alias("platform_id"), F.col("companyid").alias("company_id"))
    return normalized_key_join(live, shop, "flytdetailshop", "shop_name")


def product_manager_columns() -> dict[str, str]:
    cols = {}
    for prefix in PLATFORM_MANAGER_PREFIXES.values():
        cols[f"{prefix}_manager_id"] = f"{prefix}_manager_id"
        cols[f"{prefix}_manager_name"] = f"{prefix}_manager_name"
    return cols


def with_top_item(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    cols = {"product_code": "product_code", **product_manager_columns()}
    return top_item_bridge_join(orders, items, products, "id", "importdatetime", TOP_ITEM_PLATFORMS, cols)


def order_owner(category: Column) -> tuple[Column, Column]:
    """(owner id, owner name) of an order, chosen by its shop's platform category.

    The specialist category reads the specialist; the platforms read their
    product manager columns; any other category reads the product manager.
    A null pick becomes 0 or '' (not the default owner).
    """
    ids = {SPECIALIST_CATEGORY: F.col("productspecialerid")}
    names = {SPECIALIST_CATEGORY: F.col("product_specialer_name")}
    for cat, prefix in PLATFORM_MANAGER_PREFIXES.items():
        ids[cat] = F.col(f"{prefix}_manager_id")
        names[cat] = F.col(f"{prefix}_manager_name")
    owner_id = F.coalesce(route(category, ids, F.col("productmanagerid")), F.lit(0).cast("long"))
    owner_name = F.coalesce(route(category, names, F.col("product_manager_name")), F.lit(""))
    return owner_id.cast("long"), owner_name


def hand_over_time() -> Column:
    """The import time for platform-fulfilled orders, else the hand-over date."""
    return F.when(F.col("shipworksstoreid") == PLATFORM_FULFILLED_STORE, F.col("importdatetime")).otherwise(
        F.col("jjdate"))


def routed_orders(orders: DataFrame, shops: DataFrame, items: DataFrame, products: DataFrame, staff: DataFrame,
                  as_of: dt.date | None, days: int) -> DataFrame:
    base = window_orders(orders, shops, as_of, days)
    base = with_top_item(base, items, products)
    base = role_playing_join(base, staff, "userid", "username", STAFF_ROLES)
    owner_id, owner_name = order_owner(F.col("platform_id"))
    return base.withColumns({"order_manager_id": owner_id, "order_manager_name": owner_name,
                             "jiaoji_time": hand_over_time()})


def order_fact(orders: DataFrame, shops: DataFrame, codes: DataFrame, rates: DataFrame, staff: DataFrame,
               items: DataFrame, products: DataFrame, as_of: dt.date | None = None, days: int = 250) -> DataFrame:
    """The wide order fact of the look-back window, one row per (order, shop, top item)."""
    base = routed_orders(orders, shops, items, products, staff, as_of, days)
    base = code_lookup_join(base, codes, {**ORDER_CODE_NAMES, "platform_name": ("platform", "platform_id")})
    base = daily_rate_join(base, rates, "importdatetime", F.col("totalprice"))
    return base.select(
        F.to_date("importdatetime").alias("part_dt"),
        F.col("id").alias("order_id"),
        "importdatetime",
        "shop_id", F.trim("flytdetailshop").alias("shop_name"), "platform_id", "platform_name", "company_id",
        blank_fallback("ebayuserid", "id").alias("customer_id"),
        "pay_amount", "rate", "pay_amount_cn",
        to_money("freight").alias("freight"),
        to_money("weight2").alias("weight2"),
        to_money("volumeweight").alias("volume_weight"),
        *ORDER_CODE_NAMES,
        *STAFF_ROLES,
        "item_product_id", "product_code",
        "order_manager_id", "order_manager_name", "jiaoji_time",
        time_text_or_default("sortgentime").alias("sort_time"),
        time_text_or_default("receivetime").alias("receive_time"),
        or_default("location", "").alias("site"),
        or_default("setting", "").alias("setting_code"),
        or_default("posttype", 0).alias("post_type_id"),
        or_default("isrepeatsent", 0).alias("is_repeat_sent"),
        or_default("isdelivery", 0).alias("is_delivery"),
        decode("setting", SETTING_LABELS).alias("setting_name"),
        decode("deliverywarehouse", DELIVERY_WAREHOUSE_LABELS).alias("delivery_warehouse"),
        decode("channeltrackstatus", CHANNEL_TRACK_STATUS_LABELS).alias("channel_track_status"),
        decode("ordersourcetype", ORDER_SOURCE_TYPE_LABELS).alias("order_source_type"),
        decode("shipworksstoreid", FULFILMENT_LABELS).alias("is_fba"),
        *[F.col(column).alias(name) for name, column in ORDER_COLUMNS.items()],
        or_default("ordertype", "").alias("order_type"),
        or_default("ordersourcetype", 0).alias("order_source_type_id"),
        or_default("salesuserid", 0).alias("sales_user_id"),
        or_default("productspecialerid", 0).alias("product_specialer_id"),
        or_default("paypaltransactionid", "").alias("paypal_transaction_id"),
        run_time_text(run_timestamp()).alias("ins_date"),
    )


# ---------------------------------------------------------------- refunds


def shipped_rows(shipments: DataFrame) -> DataFrame:
    """Shipments of both feeds whose self-send flag fits the feed, duplicates removed."""
    cols = ["stat_date", "product_id", "product_code", "property_id", "s_order_id", "i_order_id", "is_selfsend",
            "is_fba"]
    platform = shipments.where((F.col("feed") == "platform") & (F.col("is_selfsend") == "no")).select(*cols)
    own = shipments.where((F.col("feed") == "self") & (F.col("is_selfsend") == "yes")).select(*cols)
    return union_distinct(platform, own)


def refund_report(shipments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Shipped, refunded and per-reason refunded orders by (day, product id, product code).

    Only platform-fulfilled shipments count.  Shipments are reduced to one
    row per (day, product, code, property, order) and refunds to one per
    (order, product, property, reason) before the join, so repeats never
    multiply; the distinct counts then run as flag sums.
    """
    keys = ["stat_date", "product_id", "product_code"]
    shipped = (shipped_rows(shipments).where(F.col("is_fba") == "yes")
               .select(*keys, "property_id", effective_order_id().alias("eo")).distinct())
    ref = delivered_refunds(refunds).distinct()
    cond = ((shipped["eo"] == ref["refund_order_id"]) & (shipped["product_id"] == ref["__r_product"])
            & (shipped["property_id"] == ref["__r_property"]))
    joined = shipped.join(ref, cond, "left")
    flags = {"refund_orders": F.col("refund_order_id").isNotNull(),
             **reason_flags("lable_sub", "refund_order_id", REFUND_REASONS, "other_orders")}
    counts = flagged_distinct_count(joined, keys, "eo", flags, count_name="send_orders")
    return counts.withColumn("ins_date", run_time_text(run_timestamp()))


def refund_delay(shipments: DataFrame, refunds: DataFrame, within: Sequence[int] = REFUND_DAYS) -> DataFrame:
    """Shipped lines per month, and how many of them were refunded within so many days.

    A line is an order's product and property on a shipping day, platform-fulfilled as in the refund report.  Its delay runs to
    its first delivered refund on or after that day.  A count that later refunds could still raise is null.
    """
    line = ["stat_date", "eo", "product_id", "property_id"]
    lines = shipped_rows(shipments).where(F.col("is_fba") == "yes").withColumn("eo", effective_order_id()).select(*line).where("eo IS NOT NULL").distinct()
    days = delivered_refunds(refunds, "refund_time").select(
        "refund_order_id", "__r_product", "__r_property", F.to_date("refund_time").alias("__refunded")).distinct()
    cond = ((lines["eo"] == days["refund_order_id"]) & (lines["product_id"] == days["__r_product"])
            & (lines["property_id"] == days["__r_property"]) & (days["__refunded"] >= lines["stat_date"]))
    delays = lines.join(days, cond, "left").groupBy(*[lines[c] for c in line]).agg(
        F.date_diff(F.min("__refunded"), F.col("stat_date")).alias("delay"))
    month = F.date_format("stat_date", "yyyy-MM").alias("ship_month")
    counted = delays.groupBy(month).agg(F.count(F.lit(1)).alias("lines"), F.last_day(F.max("stat_date")).alias("__end"),
                                        *[F.count_if(F.col("delay") <= n).alias(f"refunded_{n}") for n in within])
    known_until = F.lit(refunds.agg(F.max(F.to_date("refund_time"))).first()[0]).cast("date")
    return counted.select("ship_month", "lines", *[
        F.when(F.date_add("__end", n) <= known_until, F.col(f"refunded_{n}")).alias(f"refunded_{n}") for n in within])


def product_refund_counts(refunds: DataFrame) -> DataFrame:
    """Distinct refunded orders per product, overall and per reason (a null reason in no bucket)."""
    flags = reason_flags("lable_sub", "order_id", REFUND_REASONS, "other_orders")
    return flagged_distinct_count(refunds, ["product_id"], "order_id", flags, count_name="refund_orders")


def write_by_day(spark: SparkSession, rows: DataFrame, path: str, day_col: str) -> DataFrame:
    """Write rows partitioned by day, replacing only the days present; read them back."""
    with dynamic_partition_overwrite(spark):
        rows.hint("rebalance", day_col).write.mode("overwrite").partitionBy(day_col).parquet(path)
    back = spark.read.schema(rows.schema).parquet(path)
    return back.select(*rows.columns)
