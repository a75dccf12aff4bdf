"""Distinct counts from one fixed-size sketch per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, keys: Sequence[str], col: str, name: str, log_entries: int = 15) -> DataFrame:
    """Distinct non-null ``col`` values per group, from theta sketches.

    A sketch keeps up to ``2 ** log_entries`` hashes, so it counts groups below
    that size exactly; above it the standard error is ``2 ** (-log_entries / 2)``
    (0.6% by default).  Sketches merge, so each task ships one per group.
    """
    return df.groupBy(*keys).agg(F.theta_sketch_estimate(F.theta_sketch_agg(col, log_entries)).alias(name))
