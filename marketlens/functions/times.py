"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a TIMESTAMP."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP as a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds)


def iso_wall_clock(ts_ntz: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss.SSSSSS`` text of a TIMESTAMP_NTZ."""
    return F.date_format(ts_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
