"""Exact order statistics and running totals that stay safe under skew.

Rows are first reduced to (group, value, count) by a partial aggregation, so
a group holding a third of all rows ships only its distinct values through
the shuffle, and those are then split further before any window walks them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                             percents: dict[str, int], buckets: int = 1024) -> DataFrame:
    """For each group, ``n`` and the nearest-rank percentile for each
    ``name -> percent``: the smallest value ``v`` such that at least
    ``ceil(percent * n / 100)`` rows have a value of at most ``v``.
    Rows with a null value are ignored.  The rank is computed in integers so
    no floating rounding can move it.

    Rows are first reduced to (group, value, count).  Each group's distinct
    values are then split into ``buckets`` order-preserving slices by a
    log-scale function of the value and the group's minimum and maximum (a
    deterministic rule, so every recomputation agrees).  Slice totals give
    each slice its starting rank, and the running count walks one slice at a
    time, so no task holds all distinct values of a hot group.
    """
    v = F.col(value)
    # Groups are compared null-safely: a null key is a group of its own.
    counts = (df.where(v.isNotNull()).withColumn("_g", F.struct(*keys))
                .groupBy("_g", value).agg(F.count(F.lit(1)).alias("_c")))
    span = counts.groupBy(F.col("_g").alias("_g2")).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = F.log1p(F.col("_hi").cast("double") - F.col("_lo"))
    slice_no = F.when(width > 0, F.least(
        F.floor(F.log1p(v.cast("double") - F.col("_lo")) / width * buckets), F.lit(buckets - 1))).otherwise(0)
    sliced = (counts.join(span, F.col("_g").eqNullSafe(F.col("_g2")))
                    .withColumn("_b", slice_no.cast("int")).drop("_g2", "_lo", "_hi"))

    totals = sliced.groupBy("_g", "_b").agg(F.sum("_c").alias("_t"))
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("_g").alias("_g2"), F.col("_b").alias("_b2"),
                            F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"),
                            F.sum("_t").over(Window.partitionBy("_g")).alias("_n"))
    running = Window.partitionBy("_g", "_b").orderBy(v.asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (sliced.withColumn("_local", F.sum("_c").over(running))
                    .join(offsets, F.col("_g").eqNullSafe(F.col("_g2")) & (F.col("_b") == F.col("_b2")))
                    .withColumn("_cum", F.col("_off") + F.col("_local")))
    aggs = [F.first("_n").alias("n")]
    for name, pct in percents.items():
        need = F.floor((F.col("_n") * pct + 99) / 100)
        aggs.append(F.min(F.when(F.col("_cum") >= need, v)).alias(name))
    out = ranked.groupBy("_g").agg(*aggs)
    return out.select(*[F.col(f"_g.{k}").alias(k) for k in keys], *[a for a in ["n", *percents]])


def running_totals(df: DataFrame, keys: Sequence[str], order: str,
                   sums: dict[str, Column | str]) -> DataFrame:
    """Add running sums per group ordered by ``order`` (rows up to and
    including the current one)."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({name: F.sum(c).over(w) for name, c in sums.items()})


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n per group by ``order``.  ``row_number() <= n`` lets
    Spark cut every group to n rows before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
