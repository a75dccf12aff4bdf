"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from prizelake.schemas import SURROGATE_NULL


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the fields as text joined by ``-``.

    A null field is written as a fixed marker so that it still takes its place
    in the key (``concat_ws`` alone would skip it).  Dates render as
    ``YYYY-MM-DD`` with a four-digit year.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(SURROGATE_NULL))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))
