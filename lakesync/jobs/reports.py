"""Jobs of the two warehouse reports and the operators they are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions import codes, numbers, text, times
from lakesync.jobs.common import REPORT_AS_OF, REPORT_DAYS, source
from lakesync.operators import columns, filters, joins, sampling, windows
from lakesync.operators.aggregates import distinct_count as count_distinct_ids
from lakesync.plans import checks, reports
from lakesync.session import new_workspace


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source(spark, tables_dir, "order_snapshot")


# ---------------------------------------------------------------- order fact


def order_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide order fact of the last 250 days, written by day (only days present are replaced)."""
    t = {n: source(spark, tables_dir, n) for n in
         ("order_snapshot", "shops", "code_lookup", "rate_history", "staff", "order_items", "products")}
    fact = reports.order_fact(t["order_snapshot"], t["shops"], t["code_lookup"], t["rate_history"], t["staff"],
                              t["order_items"], t["products"], as_of=REPORT_AS_OF, days=REPORT_DAYS)
    ws = new_workspace(spark, "order-fact")
    return reports.write_by_day(spark, fact, ws.path("reports", "order_fact"), "part_dt")


def normalized_key_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live window orders matched to report shops by trimmed, upper-cased name."""
    joined = reports.window_orders(_orders(spark, tables_dir), source(spark, tables_dir, "shops"),
                                   REPORT_AS_OF, REPORT_DAYS)
    return joined.select(F.col("id").alias("order_id"), "shop_id", "platform_id")


def dimension_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order code columns with their names from the code lookup; unmatched orders kept."""
    out = joins.code_lookup_join(_orders(spark, tables_dir), source(spark, tables_dir, "code_lookup"),
                                 reports.ORDER_CODE_NAMES)
    return out.select(F.col("id").alias("order_id"), *reports.ORDER_CODE_NAMES)


def role_playing_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff names of an order's three roles."""
    out = joins.role_playing_join(_orders(spark, tables_dir), source(spark, tables_dir, "staff"), "userid",
                                  "username", reports.STAFF_ROLES)
    return out.select(F.col("id").alias("order_id"), *reports.STAFF_ROLES)


def daily_rate_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order amounts converted with the last USD rate of the same day."""
    out = joins.daily_rate_join(_orders(spark, tables_dir), source(spark, tables_dir, "rate_history"),
                                "importdatetime", F.col("totalprice"))
    return out.select(F.col("id").alias("order_id"), "pay_amount", "rate", "pay_amount_cn")


def latest_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest rate row per currency code and day."""
    latest = windows.latest_per_day(source(spark, tables_dir, "rate_history"), ["code"], "updatetime", "rate_day")
    return latest.select("code", "rate_day", "name", "updatetime", "ratecn")


def top_item_bridge_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with their rank-1 items of the same day on the seven platforms, and the item's product."""
    out = joins.top_item_bridge_join(_orders(spark, tables_dir), source(spark, tables_dir, "order_items"),
                                     source(spark, tables_dir, "products"), "id", "importdatetime",
                                     reports.TOP_ITEM_PLATFORMS,
                                     {"product_code": "product_code", "bg_manager_id": "bg_manager_id"})
    return out.select(F.col("id").alias("order_id"), "item_product_id", "product_code", "bg_manager_id")


def lookback_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders imported on or after 250 days before the report day; no upper bound."""
    return filters.lookback_filter(_orders(spark, tables_dir), "importdatetime", REPORT_DAYS,
                                   REPORT_AS_OF).select("id", "importdatetime")


def decode_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of five order codes; unknown or null codes give ''."""
    return _orders(spark, tables_dir).select(
        F.col("id").alias("order_id"),
        codes.decode("setting", codes.SETTING_LABELS).alias("setting_name"),
        codes.decode("deliverywarehouse", codes.DELIVERY_WAREHOUSE_LABELS).alias("delivery_warehouse"),
        codes.decode("channeltrackstatus", codes.CHANNEL_TRACK_STATUS_LABELS).alias("channel_track_status"),
        codes.decode("ordersourcetype", codes.ORDER_SOURCE_TYPE_LABELS).alias("order_source_type"),
        codes.decode("shipworksstoreid", codes.FULFILMENT_LABELS).alias("is_fba"))


def route_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner and hand-over time of window orders, picked by their shop's platform category."""
    out = reports.routed_orders(_orders(spark, tables_dir), source(spark, tables_dir, "shops"),
                                source(spark, tables_dir, "order_items"), source(spark, tables_dir, "products"),
                                source(spark, tables_dir, "staff"), REPORT_AS_OF, REPORT_DAYS)
    return out.select(F.col("id").alias("order_id"), "order_manager_id", "order_manager_name", "jiaoji_time")


def unmatched_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes, shops and staff ids of orders that no side table knows: the blanks and missing orders of the order fact."""
    kinds = {column: kind for kind, column in reports.ORDER_CODE_NAMES.values()}
    roles = reports.STAFF_ROLES.values()
    known = source(spark, tables_dir, "code_lookup").select(F.explode(F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.when(F.col("kind") == kind, F.col("code").cast("string")).alias("value"))
        for column, kind in kinds.items()])).alias("k")).select("k.*")
    staff = source(spark, tables_dir, "staff").select(F.explode(F.array(*[F.lit(c) for c in roles])).alias("column_name"), F.col("userid").cast("string").alias("value"))
    shops = source(spark, tables_dir, "shops").select(F.lit("flytdetailshop").alias("column_name"), text.match_key("ebayname").alias("value"))
    references = {c: F.col(c).cast("string") for c in (*kinds, *roles)} | {"flytdetailshop": text.match_key("flytdetailshop")}
    return checks.unmatched_references(_orders(spark, tables_dir), references, known.unionByName(staff).unionByName(shops), F.to_date("importdatetime"))


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order columns under their report names; the shop name trimmed of spaces."""
    return columns.project_rename(_orders(spark, tables_dir), {
        "order_id": "id", "import_time": "importdatetime", "shop_name": F.trim(F.col("flytdetailshop")),
        "pay_type_id": "paymenttype", "order_status_id": "state", "country_id": "countryid"})


def string_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month label by 1-based prefix and the shop match key of each order."""
    return _orders(spark, tables_dir).select(
        "id", times.month_of("importdatetime").alias("month"), text.match_key("flytdetailshop").alias("shop_key"))


def null_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report defaults for null times, texts and numbers."""
    return _orders(spark, tables_dir).select(
        "id",
        text.time_text_or_default("sortgentime").alias("sort_time"),
        text.time_text_or_default("receivetime").alias("receive_time"),
        text.or_default("location", "").alias("site"),
        text.or_default("setting", "").alias("setting_code"),
        text.or_default("posttype", 0).alias("post_type_id"),
        text.or_default("isrepeatsent", 0).alias("is_repeat_sent"),
        text.or_default("isdelivery", 0).alias("is_delivery"))


def blank_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trimmed buyer id, or the order id when the buyer is null or blank."""
    return _orders(spark, tables_dir).select("id", text.blank_fallback("ebayuserid", "id").alias("customer_id"))


def decimal_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money and weights as decimal(18,4); values that do not fit become null."""
    return _orders(spark, tables_dir).select(
        "id", numbers.to_money("totalprice").alias("pay_amount"), numbers.to_money("freight").alias("freight"),
        numbers.to_money("weight2").alias("weight2"), numbers.to_money("volumeweight").alias("volume_weight"))


def date_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import day, its month label, the window's first day and whether the order falls in it."""
    start = times.window_start(REPORT_AS_OF, REPORT_DAYS)
    return _orders(spark, tables_dir).select(
        "id", F.to_date("importdatetime").alias("part_dt"),
        F.date_format(F.to_date("importdatetime"), "yyyy-MM").alias("month_label"),
        start.alias("window_start"), times.on_or_after_day("importdatetime", start).alias("in_window"))


def load_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders stamped with the run time, as a timestamp and as text."""
    ts = times.run_timestamp()
    return _orders(spark, tables_dir).select("id", ts.alias("ins_time"), times.run_time_text(ts).alias("ins_date"))


# ---------------------------------------------------------------- refund report


def refund_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped, refunded and per-reason refunded orders by day and product, written by day."""
    rows = reports.refund_report(source(spark, tables_dir, "shipments"), source(spark, tables_dir, "refunds"))
    ws = new_workspace(spark, "refund-report")
    return reports.write_by_day(spark, rows, ws.path("reports", "refund_report"), "stat_date")


def refund_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped lines per month and how many were refunded within 7, 14, 30 and 60 days; null where it is too early to tell."""
    return reports.refund_delay(source(spark, tables_dir, "shipments"), source(spark, tables_dir, "refunds"))


def fallback_key_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shipment row with its matching delivered refunds (or nulls)."""
    out = joins.fallback_key_join(source(spark, tables_dir, "shipments"), source(spark, tables_dir, "refunds"))
    return out.select("eo", "product_id", "property_id", "refund_order_id", "lable_sub")


def union_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows of the two shipment feeds whose self-send flag fits the feed."""
    return reports.shipped_rows(source(spark, tables_dir, "shipments"))


def distinct_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment lines and distinct shipped orders per day and product."""
    return count_distinct_ids(source(spark, tables_dir, "shipments"), ["stat_date", "product_id"],
                              joins.effective_order_id(), "lines", "send_orders")


def bucketed_distinct_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct refunded orders per product, overall and per reason."""
    return reports.product_refund_counts(source(spark, tables_dir, "refunds"))


# ---------------------------------------------------------------- other inputs


def predicate_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops of company 6 on the listed platforms, other than platform 3 and the junk names."""
    shops = source(spark, tables_dir, "shops")
    return shops.where(filters.all_of(equals={"companyid": reports.REPORT_COMPANY},
                                      not_in={"ebayname": reports.JUNK_SHOP_NAMES},
                                      not_equals={"category": 3},
                                      is_in={"category": (1, 12, 13, 18, 24, 40, 63, 65)}))


def distribute_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items clustered by day and written one file per day; rows read back with their file count."""
    ws = new_workspace(spark, "items")
    path = ws.path("order_items")
    items = source(spark, tables_dir, "order_items")
    sampling.distribute_by(items, "part_dt").write.mode("overwrite").partitionBy("part_dt").parquet(path)
    back = spark.read.schema(items.schema).parquet(path)
    files = back.select("part_dt", F.col("_metadata.file_path").alias("__file")).groupBy("part_dt").agg(
        F.count_distinct("__file").cast("int").alias("files"))
    return back.join(files, back["part_dt"].eqNullSafe(files["part_dt"]), "left").drop(files["part_dt"]).select(
        *items.columns, "files")
