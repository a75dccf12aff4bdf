"""Exact deduplication with frequent texts taken out of the shuffle.

A Misra-Gries pass finds the digests that may hold a given share of all rows.
Their exact counts are verified, and the few winners are broadcast, so rows of
even the largest group of copies are settled where they are.  All other digests
are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prizelake.session import stored


def exact_duplicates(docs: DataFrame, share: float = 0.001) -> DataFrame:
    """One row per row of ``docs(doc_id, text, ...)``: ``doc_id, keep_id,
    group_size, kept, text_sha256``.

    Texts are equal when their bytes are; null counts as empty, and empty texts
    form one group.  The largest doc_id of a group is its ``keep_id``; repeated
    rows of that doc_id all stay, and null ids stay only in a group without any
    other.  At most ``1 / share`` digests are broadcast.  An empty table gives
    an empty result; other columns are not read."""
    digests = stored(docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")), "digests")
    rows = digests.count()
    frequent = (digests.stat.freqItems(["text_sha256"], share)
                .select(F.explode("text_sha256_freqItems").alias("text_sha256")))
    winners = stored(digests.join(F.broadcast(frequent), "text_sha256", "left_semi").groupBy("text_sha256")
                     .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                     .where(F.col("group_size") >= share * rows), "frequent-digests")
    heavy = digests.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    light = (digests.join(F.broadcast(winners), "text_sha256", "left_anti")
             .withColumns({"keep_id": F.max("doc_id").over(group), "group_size": F.count(F.lit(1)).over(group)}))
    return (heavy.unionByName(light)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
