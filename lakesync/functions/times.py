"""Times: time text, millisecond cuts, epoch seconds, run stamps and day windows.

"Time text" is how lake tables store times: ``yyyy-MM-dd HH:mm:ss``, followed
by ``.`` and the fraction of a second without trailing zeros when it is not
zero.  Spark's own cast of a timestamp to string has exactly this form.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TYPES = (T.TimestampType, T.TimestampNTZType)

# Text pattern of a stamped run time.
RUN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def is_timestamp(data_type: T.DataType) -> bool:
    return isinstance(data_type, TIMESTAMP_TYPES)


def time_text(col: Column | str) -> Column:
    """Time text of a timestamp; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def timestamps_to_string(df: DataFrame) -> DataFrame:
    """Cast every top-level timestamp column to time text, keeping names and order."""
    return df.select(
        *[
            time_text(F.col(f"`{f.name}`")).alias(f.name) if is_timestamp(f.dataType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def month_of(col: Column | str) -> Column:
    """``yyyy-MM``: the first seven characters of a value's text form."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c.cast("string"), 1, 7)


def truncate_to_millis(col: Column | str) -> Column:
    """Cut a timestamp to the millisecond toward the earlier time.

    Works on the wall clock, so a timestamp without zone keeps its type and
    the session time zone plays no part.
    """
    c = F.col(col) if isinstance(col, str) else col
    sub_milli = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long") % 1000
    return F.timestamp_add("MICROSECOND", -sub_milli, c)


def epoch_seconds_of_wall_clock(col: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less timestamp read as UTC.

    Rounds toward the earlier second, also before 1970.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.unix_date(c.cast("date")).cast("long") * 86400
        + F.hour(c).cast("long") * 3600
        + F.minute(c).cast("long") * 60
        + F.second(c).cast("long")
    )


def epoch_seconds(col: Column | str) -> Column:
    """Epoch seconds (UTC) of a time given as text or timestamp; null if unparseable."""
    c = F.col(col) if isinstance(col, str) else col
    return epoch_seconds_of_wall_clock(c.try_cast("timestamp_ntz"))


def run_timestamp() -> Column:
    """The run time: one instant for the whole query."""
    return F.current_timestamp()


def run_time_text(ts: Column | None = None) -> Column:
    """The run time as ``yyyy-MM-dd HH:mm:ss`` in the session time zone."""
    return F.date_format(ts if ts is not None else run_timestamp(), RUN_TIME_FORMAT)


def window_start(as_of: dt.date | None, days: int) -> Column:
    """First day of a look-back window of ``days`` days ending at ``as_of`` (today if None)."""
    anchor = F.lit(as_of) if as_of is not None else F.current_date()
    return F.date_sub(anchor, days)


def on_or_after_day(ts: Column | str, day: Column) -> Column:
    """Whether a timestamp lies on or after midnight of ``day``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c >= day.cast("timestamp_ntz")
