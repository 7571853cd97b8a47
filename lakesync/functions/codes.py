"""Code-to-label maps of the order fact and routing by platform category."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order "setting" codes and their labels (matched exactly, case-sensitive).
SETTING_LABELS = {"holdup": "intercept requested", "repeat": "resend requested", "return": "return requested"}

# Delivery warehouse codes 0-9 and their labels.
DELIVERY_WAREHOUSE_LABELS = {
    0: "default", 1: "express partner", 2: "premium goods", 3: "HBA", 4: "FBJ",
    5: "FBL", 6: "FBC", 7: "FBW", 8: "FBA", 9: "FBY",
}

# Channel tracking status codes 0-3 and their labels.
CHANNEL_TRACK_STATUS_LABELS = {0: "default", 1: "trackable", 2: "delivery required", 3: "WE order"}

# Order source type codes 0-2 and their labels.
ORDER_SOURCE_TYPE_LABELS = {0: "interface", 1: "manual entry", 2: "manual import"}

# Store ids that tell whether an order is fulfilled by the platform.
FULFILMENT_LABELS = {"MarketFBA.example": "FBA", "Market.example": "FBM"}

# The store id of orders fulfilled by the platform.
PLATFORM_FULFILLED_STORE = "MarketFBA.example"

# Platform categories with their own product manager column, in this order:
# the product table's bg_, ys_, nc_, secrexy_, koyye_, ae_ and dev_ managers.
PLATFORM_MANAGER_PREFIXES = {1: "bg", 18: "ys", 24: "nc", 40: "secrexy", 65: "koyye", 13: "ae", 63: "dev"}

# The category whose orders belong to the product specialist.
SPECIALIST_CATEGORY = 12


def decode(c: Column | str, labels: Mapping, default: str = "") -> Column:
    """Map codes to labels; unknown and null codes give ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, label in labels.items():
        expr = (F.when(col == F.lit(code), F.lit(label)) if expr is None
                else expr.when(col == F.lit(code), F.lit(label)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def route(selector: Column, choices: Mapping, otherwise: Column) -> Column:
    """Pick which column to read by a selector value.

    ``choices`` maps selector values to columns.  A selector outside them, or
    null, reads ``otherwise``.  A chosen column that is null stays null.
    """
    expr = None
    for value, col in choices.items():
        expr = F.when(selector == F.lit(value), col) if expr is None else expr.when(selector == F.lit(value), col)
    return expr.otherwise(otherwise) if expr is not None else otherwise
