"""UTC calendar dates and ISO text, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """``ts``'s UTC wall clock as a timestamp without a zone, so no change of clocks shifts it."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def iso_seconds(ts: Column) -> Column:
    """UTC text yyyy-MM-ddTHH:mm:ssZ, fraction dropped."""
    text = F.substring(utc_wall_clock(ts).cast("string"), 1, 19)
    return F.concat(F.translate(text, " ", "T"), F.lit("Z"))
