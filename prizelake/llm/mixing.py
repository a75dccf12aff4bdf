"""Mixing sources to target weights by Sainte-Laguë apportionment.

The words of the mix go to the source with the highest quotient ``target /
(2 * words so far + 1)``, which gives each source a whole number of words for
every shard of the mix, small sources too, however large the others are.  A
source then hands out its words in a seeded order of its documents, from the
start again when the quota exceeds the source.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prizelake.session import stored

_BUCKETS = 12  # bits


def targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Shares of all words in proportion to the weights, none above ``most``
    times its source; what those leave goes to the others by weight."""
    out, open_, left = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n], float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return out


def apportion(votes: list[float], seats: int, houses: int = 1) -> list[list[int]]:
    """Sainte-Laguë: seats won by each party when 1, 2 ... ``houses`` equal
    parts of ``seats`` have been given out; ties go to the earlier party."""
    return [_seats(votes, seats * (k + 1) // houses) for k in range(houses)]


def _seats(votes: list[float], seats: int) -> list[int]:
    """Votes over a common divisor, rounded; the few seats left go one by one."""
    parties = [i for i, v in enumerate(votes) if v > 0]
    won = [0] * len(votes)
    if not parties:
        return won
    # Rounding adds at most half a seat a party, so this divisor never gives too many.
    share = max(0.0, seats - len(parties) / 2) / sum(votes)
    for i in parties:
        won[i] = max(0, math.ceil(votes[i] * share - 0.5))
    heap = [(-votes[i] / (2 * won[i] + 1), i) for i in parties]
    heapq.heapify(heap)
    for _ in range(seats - sum(won)):
        _, i = heap[0]
        won[i] += 1
        heapq.heapreplace(heap, (-votes[i] / (2 * won[i] + 1), i))
    return won


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3, shards: int = 8,
                seed: int = 11) -> DataFrame:
    """One row per row of ``docs(doc_id, text, source, ...)``: ``doc_id, size,
    source_size, target, taken, shard``.

    ``size`` counts words, ``taken`` how many words of the document the mix
    holds, repeats counted; it is at most ``most`` times the size.  Sources in
    code point order, null last, weigh ``weights`` in turn.  ``shard`` is the
    part of the mix in which the document first appears, null if in none.
    Null, empty and blank texts have size 0 and are not taken.  Equal doc_ids in
    a source are laid out in any order.  An empty table gives an empty result.

    One number per source passes through the driver, as its weight does."""
    spark = docs.sparkSession
    order = F.xxhash64("doc_id", F.lit(seed))
    sized = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        order.alias("turn"), F.shiftrightunsigned(order, 64 - _BUCKETS).alias("bucket")), "mix-sizes")
    # Running sums need no source in one task: first within buckets, then over them.
    buckets = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("held")), "mix-buckets")
    totals = {r["source"]: r["held"] for r in buckets.groupBy("source").agg(F.sum("held").alias("held")).collect()}
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    sizes = [totals[name] for name in names]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(names))], most)
    quotas = apportion(aims, sum(sizes), shards)
    plan = spark.createDataFrame(
        [(name, sizes[i], aims[i], min(quotas[-1][i], int(most * sizes[i])), [q[i] for q in quotas])
         for i, name in enumerate(names)],
        "source string, source_size long, target double, quota long, edges array<long>")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (buckets.withColumn("ahead", F.coalesce(F.sum("held").over(before), F.lit(0)))
              .join(plan, buckets["source"].eqNullSafe(plan["source"])).drop(plan["source"]))
    inside = Window.partitionBy("source", "bucket").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    laid = sized.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = laid["source"].eqNullSafe(starts["source"]) & (laid["bucket"] == starts["bucket"])
    return (laid.join(starts, same).withColumn("begin", F.col("ahead") + F.col("within"))
            .select("doc_id", "size", "source_size", "target",
                    F.expr("""CASE WHEN source_size = 0 THEN 0L ELSE quota div source_size * size
                              + greatest(0L, least(size, quota % source_size - begin)) END""").alias("taken"),
                    F.expr("CASE WHEN size > 0 AND begin < quota THEN size(filter(edges, e -> e <= begin)) END").alias("shard")))
