"""Joins of the order fact and the refund report.

All are equi-joins.  No strategy is forced: Catalyst broadcasts a side only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise shuffles both sides, and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.functions.text import empty_fallback, match_key
from lakesync.functions.numbers import safe_divide, to_money
from lakesync.operators.windows import latest_per_day


def normalized_key_join(fact: DataFrame, dim: DataFrame, fact_col: str, dim_col: str,
                        how: str = "inner") -> DataFrame:
    """Join on the trimmed, upper-cased text of two name columns; null never matches."""
    return fact.join(dim, match_key(fact[fact_col]) == match_key(dim[dim_col]), how)


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                columns: Mapping[str, str], how: str = "left") -> DataFrame:
    """Add ``{new_name: dim column}`` by a left join; unmatched facts get nulls."""
    side = dim.select(F.col(dim_key).alias("__lk"), *[F.col(src).alias(new) for new, src in columns.items()])
    return fact.join(side, fact[fact_key] == side["__lk"], how).drop("__lk")


def code_lookup_join(fact: DataFrame, codes: DataFrame, names: Mapping[str, tuple[str, str]],
                     kind_col: str = "kind", code_col: str = "code", name_col: str = "name") -> DataFrame:
    """Add code names: ``{new_name: (kind, fact code column)}``, one left join per kind."""
    out = fact
    for new, (kind, fk) in names.items():
        side = codes.where(F.col(kind_col) == kind).select(code_col, name_col)
        out = lookup_join(out, side, fk, code_col, {new: name_col})
    return out


def role_playing_join(fact: DataFrame, dim: DataFrame, dim_key: str, dim_col: str,
                      roles: Mapping[str, str]) -> DataFrame:
    """Join one dimension once per role: ``{new_name: fact key column}``."""
    out = fact
    for new, fk in roles.items():
        out = lookup_join(out, dim, fk, dim_key, {new: dim_col})
    return out


def daily_rates(rates: DataFrame, code: str, code_col: str = "code", ts_col: str = "updatetime",
                rate_col: str = "ratecn") -> DataFrame:
    """The last rate of each calendar day for one currency code: ``(rate_day, rate)``."""
    latest = latest_per_day(rates.where(F.col(code_col) == code), [code_col], ts_col, "rate_day")
    return latest.select("rate_day", F.col(rate_col).alias("rate"))


def daily_rate_join(fact: DataFrame, rates: DataFrame, ts_col: str, amount: Column, code: str = "USD",
                    amount_name: str = "pay_amount", converted_name: str = "pay_amount_cn") -> DataFrame:
    """Convert an amount with the last rate of the same calendar day.

    A later rate of that day applies too; another day's rate never does.  No
    rate that day, or a zero rate, gives a null converted amount.
    """
    day_rates = daily_rates(rates, code)
    out = fact.withColumn(amount_name, to_money(amount)).withColumn("__day", F.to_date(F.col(ts_col)))
    out = out.join(day_rates, out["__day"] == day_rates["rate_day"], "left").drop("__day", "rate_day")
    return out.withColumn(converted_name, safe_divide(F.col(amount_name), F.col("rate")))


def top_item_bridge_join(fact: DataFrame, items: DataFrame, products: DataFrame, order_key: str, ts_col: str,
                         platforms: Iterable[int], product_columns: Mapping[str, str]) -> DataFrame:
    """Join each order to its rank-1 items of the same day on the given platforms, then to the product.

    The item conditions stay in the join, so an order without such an item
    keeps one row with nulls; tied top items repeat the order.
    """
    top = items.where((F.col("sale_amount_rank") == 1) & F.col("platform_id").isin(list(platforms))).select(
        F.col("part_dt").alias("__item_day"), F.col("order_id").alias("__item_order"),
        F.col("product_id").alias("item_product_id"))
    out = fact.join(
        top, (F.to_date(fact[ts_col]) == top["__item_day"]) & (fact[order_key] == top["__item_order"]), "left"
    ).drop("__item_day", "__item_order")
    prod = products.select(F.col("product_id").alias("__pid"),
                           *[F.col(src).alias(new) for new, src in product_columns.items()])
    return out.join(prod, out["item_product_id"] == prod["__pid"], "left").drop("__pid")


def effective_order_id(primary: str = "s_order_id", fallback: str = "i_order_id") -> Column:
    """The sub-order id, or the order id when the sub-order id is empty (not null)."""
    return empty_fallback(primary, fallback)


def delivered_refunds(refunds: DataFrame, value: str = "lable_sub") -> DataFrame:
    return refunds.where(F.col("is_delivery") == "yes").select(
        F.col("order_id").alias("refund_order_id"), F.col("product_id").alias("__r_product"),
        F.col("property_id").alias("__r_property"), value)


def fallback_key_join(shipments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Left-join shipments to delivered refunds on (effective order id, product, property)."""
    ship = shipments.withColumn("eo", effective_order_id())
    ref = delivered_refunds(refunds)
    cond = ((ship["eo"] == ref["refund_order_id"]) & (ship["product_id"] == ref["__r_product"])
            & (ship["property_id"] == ref["__r_property"]))
    return ship.join(ref, cond, "left").drop("__r_product", "__r_property")
