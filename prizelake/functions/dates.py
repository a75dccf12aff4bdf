"""Strict date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_date(col: Column | str) -> Column:
    """Text that is exactly a calendar date ``YYYY-MM-DD`` becomes that date;
    anything else (other layouts, impossible days, year 0000, padding) is null.

    Spark's own cast would also accept ``2022-05`` or ``2022-05-07 junk``, so the
    layout is checked first and the cast only decides calendar validity.
    """
    c = F.col(col) if isinstance(col, str) else col
    shaped = (F.length(c) == 10) & c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.substring(c, 1, 4) != "0000")
    return F.when(shaped, c.try_cast("date"))



def utc_date(col: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    day = F.floor(F.unix_micros(c) / 86_400_000_000).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), day)
