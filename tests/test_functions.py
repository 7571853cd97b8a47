"""Column functions, filters, joins and counts on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakesync.functions import codes, numbers, render, text, times
from lakesync.operators import columns, filters, joins, sampling
from lakesync.plans import reports
from lakesync.sources import extract
from lakesync.spec import ORDERS


def test_time_text_trims_trailing_zeros(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, 120000),), (dt.datetime(2024, 1, 2, 3, 4, 5),),
                                (None,)], "t timestamp_ntz")
    out = [r[0] for r in times.timestamps_to_string(df).collect()]
    assert out == ["2024-01-02 03:04:05.12", "2024-01-02 03:04:05", None]


def test_millisecond_cut_goes_to_the_earlier_time(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, 123999),)], "t timestamp_ntz")
    assert df.select(times.truncate_to_millis("t")).first()[0] == dt.datetime(2024, 1, 2, 3, 4, 5, 123000)


def test_epoch_seconds_of_text_drop_the_fraction(spark):
    df = spark.createDataFrame([("1970-01-01 00:00:01.9",), ("2020-05-01 10:00:00",), ("not a time",), (None,)],
                               "s string")
    assert [r[0] for r in df.select(times.epoch_seconds("s")).collect()] == [1, 1588327200, None, None]


def test_soft_delete_hides_only_the_exact_marker(spark):
    df = spark.createDataFrame([("DELETE",), ("delete",), (" DELETE",), ("0",), (None,)], "sysevent string")
    assert sorted(r[0] or "" for r in filters.soft_delete_filter(df).collect()) == ["", " DELETE", "0", "delete"]


def test_extract_is_strict_and_range_is_inclusive(spark):
    df = spark.createDataFrame([(9,), (10,), (11,), (None,)], "primaryid bigint")
    assert [r[0] for r in df.where(extract.above("primaryid", 10)).collect()] == [11]
    assert sorted(r[0] for r in filters.version_range_filter(df, "primaryid", 9, 10).collect()) == [9, 10]


def test_normalized_key_join_trims_spaces_only(spark):
    orders = spark.createDataFrame([(1, " Shop a "), (2, "SHOP A"), (3, None), (4, "\tshop a")], "id int, shop string")
    shops = spark.createDataFrame([(7, "shop a")], "sid int, name string")
    out = joins.normalized_key_join(orders, shops, "shop", "name")
    assert sorted(r["id"] for r in out.collect()) == [1, 2]


def test_daily_rate_uses_the_last_rate_of_the_same_day(spark):
    orders = spark.createDataFrame([(1, dt.datetime(2020, 5, 1, 8), Decimal("80")),
                                    (2, dt.datetime(2020, 5, 2, 8), Decimal("80")),
                                    (3, dt.datetime(2020, 5, 3, 8), Decimal("80"))],
                                   "id int, ts timestamp_ntz, amount decimal(19,4)")
    rates = spark.createDataFrame([("USD", dt.datetime(2020, 5, 1, 7), Decimal("2")),
                                   ("USD", dt.datetime(2020, 5, 1, 23), Decimal("4")),
                                   ("USD", dt.datetime(2020, 5, 1, 12), Decimal("3")),
                                   ("EUR", dt.datetime(2020, 5, 2, 9), Decimal("5")),
                                   ("USD", dt.datetime(2020, 5, 3, 1), Decimal("0"))],
                                  "code string, updatetime timestamp_ntz, ratecn decimal(18,6)")
    out = {r["id"]: (r["rate"], r["pay_amount_cn"]) for r in
           joins.daily_rate_join(orders, rates, "ts", F.col("amount")).collect()}
    assert out[1] == (Decimal("4.000000"), Decimal("20"))
    assert out[2] == (None, None)
    assert out[3][1] is None


def test_fallback_key_uses_second_id_only_when_empty(spark):
    ship = spark.createDataFrame([("", "k", 1, 1), (None, "k", 1, 1)],
                                 "s_order_id string, i_order_id string, product_id int, property_id int")
    refunds = spark.createDataFrame([("k", 1, 1, "yes", "too large")],
                                    "order_id string, product_id int, property_id int, is_delivery string, "
                                    "lable_sub string")
    out = sorted((r["eo"] or "", r["refund_order_id"]) for r in joins.fallback_key_join(ship, refunds).collect())
    assert out == [("", None), ("k", "k")]


def test_reason_buckets_count_distinct_non_empty_orders(spark):
    refunds = spark.createDataFrame(
        [(1, "o1", "too large"), (1, "o1", "too large"), (1, "o1", "defective"), (1, "o2", None), (1, "o3", "late"),
         (1, "", "too large"), (1, None, "defective")], "product_id int, order_id string, lable_sub string")
    r = reports.product_refund_counts(refunds).first()
    assert (r["refund_orders"], r["too_large_orders"], r["defect_orders"], r["other_orders"]) == (4, 1, 1, 1)


def test_blank_fallback(spark):
    df = spark.createDataFrame([(" x ", "o1"), ("  ", "o1"), (None, "o1")], "buyer string, id string")
    assert [r[0] for r in df.select(text.blank_fallback("buyer", "id")).collect()] == ["x", "o1", "o1"]


def test_null_owner_of_a_listed_category_becomes_zero(spark):
    df = spark.createDataFrame([(1, None, 5, None, None), (12, None, 5, None, "spec"), (99, None, 5, None, None)],
                               "platform_id int, bg_manager_id bigint, productmanagerid bigint, "
                               "productspecialerid bigint, product_specialer_name string")
    for prefix in codes.PLATFORM_MANAGER_PREFIXES.values():
        if prefix != "bg":
            df = df.withColumn(f"{prefix}_manager_id", F.lit(None).cast("bigint"))
        df = df.withColumn(f"{prefix}_manager_name", F.lit(None).cast("string"))
    df = df.withColumn("product_manager_name", F.lit("pm"))
    owner_id, owner_name = reports.order_owner(F.col("platform_id"))
    assert [tuple(r) for r in df.select(owner_id, owner_name).collect()] == [(0, ""), (0, "spec"), (5, "pm")]


def test_decode_gives_empty_label_for_unknown_and_null(spark):
    df = spark.createDataFrame([(8,), (11,), (None,)], "c int")
    out = [r[0] for r in df.select(codes.decode("c", codes.DELIVERY_WAREHOUSE_LABELS)).collect()]
    assert out == ["FBA", "", ""]


def test_money_cast_rounds_half_up_and_nulls_overflow(spark):
    df = spark.createDataFrame([(1.23455,), (3.5e15,), (None,)], "w double")
    assert [r[0] for r in df.select(numbers.to_money("w")).collect()] == [Decimal("1.2346"), None, None]


def test_row_version_bytes_round_trip(spark):
    df = spark.createDataFrame([(bytearray(b"\x00\x00\x00\x00\x00\x00\x01\x01"),)], "b binary")
    row = df.select(numbers.version_from_bytes("b").alias("v")).select("v", numbers.version_to_bytes("v")).first()
    assert row[0] == 257 and bytes(row[1]) == b"\x00\x00\x00\x00\x00\x00\x01\x01"


def test_delimited_line_prints_null_and_does_not_quote(spark):
    df = spark.createDataFrame([(1, None, "a,b")], "a int, b string, c string")
    assert render.rows_to_delimited(df, sep=",").first()[0] == "1,null,a,b"


def test_random_sample_larger_than_table_returns_every_row_once(spark):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(7)] + [(1, "v1")], "a int, b string")
    out = sampling.sample_random_n(df, 100, seed=1)
    assert out.columns == ["a", "b"] and sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in
                                                                                             df.collect())


def test_random_sample_has_exactly_n_rows_and_is_seeded(spark):
    df = spark.range(1000).withColumnRenamed("id", "a")
    first = sorted(r[0] for r in sampling.sample_random_n(df, 25, seed=3).collect())
    assert len(first) == 25 == len(set(first))
    assert first == sorted(r[0] for r in sampling.sample_random_n(df, 25, seed=3).collect())


def test_percent_sample_is_near_the_rate_and_reproducible(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    n = sampling.sample_percent(df, 10, seed=42).count()
    assert abs(n - 2000) <= 4 * (0.09 * 20000) ** 0.5
    assert n == sampling.sample_percent(df, 10, seed=42).count()
    keyed = sampling.sample_percent(df.union(df), 10, seed=42, key="k")
    counts = {r[1] for r in keyed.groupBy("k").count().collect()}
    assert counts == {2}


def test_select_by_position_checks_bounds(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert columns.select_by_position(df, [3, 1]).columns == ["c", "a"]
    for bad in (0, 4):
        try:
            columns.select_by_position(df, [bad])
        except IndexError:
            continue
        raise AssertionError(f"position {bad} accepted")


def test_audit_overrides_match_names_in_any_case_and_add_nothing(spark):
    df = spark.createDataFrame([("x", "DELETE", 5)], "HrowKey string, SYSEVENT string, other int")
    out = columns.override_columns(df)
    assert out.columns == ["HrowKey", "SYSEVENT", "other"] and tuple(out.first()) == ("0", "0", 5)


def test_wire_shape_fills_missing_columns_and_drops_extra(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("a", T.LongType(), False), T.StructField("t", T.TimestampNTZType()),
                           T.StructField("z", T.StringType())])
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 0, 0, 0, 999999), "extra")], "A bigint, t timestamp_ntz, q string")
    out = columns.conform_to_wire_schema(df, schema)
    assert out.columns == ["a", "t", "z"] and all(f.nullable for f in out.schema.fields)
    assert tuple(out.first()) == (1, dt.datetime(2024, 1, 1, 0, 0, 0, 999000), None)


def test_derive_partition_with_blank_expression_adds_nothing(spark):
    df = spark.createDataFrame([(1,)], "a int")
    assert columns.derive_partition(df, "  ").columns == ["a"]
    assert columns.derive_partition(df, None).columns == ["a"]
    assert columns.derive_partition(df, ORDERS.partition_sql().replace("importdatetime", "'2020-03-04'")).columns == [
        "a", "lake_pt"]


def test_pages_cover_each_offset_once_in_order(spark, tmp_path):
    from lakesync.plans.state import StateStore

    offsets = [5, 1, 9, 12, 3, 7, 20, 15, 2, 11]
    df = spark.createDataFrame([(o, "2024-03-05 01:00:00") for o in offsets], "primaryid bigint, importdatetime string")
    state = StateStore(spark, str(tmp_path / "state"))
    pages = extract.poll_pages(spark, df, ORDERS, state, str(tmp_path / "pages"), page_size=3, last=2)
    got = sorted((r["primaryid"], r["page"], r["final_offset"]) for r in pages.collect())
    above = sorted(o for o in offsets if o > 2)
    assert got == [(o, i // 3 + 1, 20) for i, o in enumerate(above)]
    assert state.value(ORDERS.name, "primaryid") == 20
