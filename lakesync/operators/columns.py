"""Projections: partition derivation, metadata columns, wire shape and renames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions.times import is_timestamp, truncate_to_millis

META_PREFIX = "_lake_"
BATCH_ID = "_lake_batch_id"
RECORD_KEY = "_lake_record_key"
PARTITION = "_lake_partition"

# Audit columns that change extraction overwrites: fixed value and its type.
AUDIT_OVERRIDES = {"hrowkey": ("0", "string"), "sysevent": ("0", "string"), "record_timemillis": (0, "bigint")}


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def derive_partition(df: DataFrame, expr: str | None) -> DataFrame:
    """Append the column computed by a SQL expression such as ``substr(x, 1, 7) AS pt``.

    A null or blank expression returns the rows unchanged.
    """
    if expr is None or not expr.strip():
        return df
    return df.selectExpr("*", expr)


def drop_meta_columns(df: DataFrame, prefix: str = META_PREFIX) -> DataFrame:
    """Remove every column whose name starts with ``prefix``; keep the rest in order."""
    return df.select(*[_q(c) for c in df.columns if not c.startswith(prefix)])


def stamp_lineage(df: DataFrame, batch_id: int, key: str, partition_col: str | None) -> DataFrame:
    """Append write metadata: batch id, record key as text and partition value."""
    part = _q(partition_col) if partition_col and partition_col in df.columns else F.lit(None).cast("string")
    return df.withColumns(
        {
            BATCH_ID: F.lit(batch_id).cast("long"),
            RECORD_KEY: _q(key).cast("string"),
            PARTITION: part.cast("string"),
        }
    )


def wire_schema(schema: T.StructType, prefix: str = META_PREFIX) -> T.StructType:
    """The change-record schema of a table: no metadata columns, every field nullable."""
    return T.StructType(
        [T.StructField(f.name.lower(), f.dataType, True) for f in schema.fields if not f.name.startswith(prefix)]
    )


def _nullable(c: Column) -> Column:
    return F.when(c.isNotNull(), c)


def conform_to_wire_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give rows the change-record shape.

    Declared columns come out in declared order and type (names match in any
    case), missing ones as typed nulls, extra ones are dropped.  Timestamps are
    cut to milliseconds.  Every field is nullable.
    """
    present = {c.lower(): c for c in df.columns}
    out = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            c = F.lit(None).cast(f.dataType)
        else:
            c = _q(src)
            if is_timestamp(f.dataType):
                c = truncate_to_millis(c.cast(f.dataType))
            else:
                c = c.cast(f.dataType)
        out.append(_nullable(c).alias(f.name))
    return df.select(*out)


def override_columns(df: DataFrame, overrides: Mapping[str, tuple] | None = None,
                     casts: Mapping[str, str] | None = None) -> DataFrame:
    """Replace columns with fixed values and cast others, matching names in any case.

    ``overrides`` maps names to ``(value, type)``.  Columns the table lacks are
    not added.  By default the audit columns are overridden and
    ``modifytimestamp`` is cast to bigint.
    """
    overrides = {k.lower(): F.lit(v).cast(t)
                 for k, (v, t) in (AUDIT_OVERRIDES if overrides is None else overrides).items()}
    casts = {k.lower(): v for k, v in ({"modifytimestamp": "bigint"} if casts is None else casts).items()}
    out = []
    for c in df.columns:
        low = c.lower()
        if low in overrides:
            out.append(overrides[low].alias(c))
        elif low in casts:
            out.append(_q(c).cast(casts[low]).alias(c))
        else:
            out.append(_q(c))
    return df.select(*out)


def select_by_position(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Keep columns by 1-based position, in the order given."""
    n = len(df.columns)
    for p in positions:
        if not 1 <= p <= n:
            raise IndexError(f"column position {p} is outside 1..{n}")
    return df.select(*[_q(df.columns[p - 1]) for p in positions])


def project_rename(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select columns under new names: ``{new_name: column or source name}``."""
    return df.select(*[(_q(src) if isinstance(src, str) else src).alias(new) for new, src in mapping.items()])
