"""Keep-one-row-per-group operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` group: the first by ``order`` (a null key is a
    value of its own).  ``row_number() = 1`` lets Spark insert a partial
    group limit before the shuffle, so a hot group ships one row per map task
    instead of all of its rows."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")

