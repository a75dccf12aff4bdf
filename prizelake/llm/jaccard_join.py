"""Near-duplicate groups by an exact Jaccard join on word shingles.

A size-aware heavy-light join.  Two sets that reach the threshold must share a
shingle among the rarest few of each (its head), and, with heads one longer, a
pair of them.  Light (small) sets enumerate all two-element subsets of their
heads and meet in equal subsets; heavy (large) sets scan the inverted lists of
single head shingles.  The boundary between the two is the set size for which
the subsets to enumerate and the list entries to scan cost least in total.

Only connected groups are wanted, so no list is turned into all its pairs:
every entry is first compared with one leader of its list, and then only
entries whose groups are still apart are compared with each other.  An entry
knows the largest overlap that a set can still reach from its place in the
head; the smaller set of a pair must reach more, so few entries are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizelake.llm.corpus_counts import answer_counts, block_count, request_counts, totals_of, with_block
from prizelake.llm.hashing import WordHasher, mix, text_slices, window_hashes
from prizelake.operators.graph import component_roots, relabel
from prizelake.session import stored

#: Shingles are ordered by their count and these bits; counts may merge a few.
_KEY = np.uint64(0xFFFFFFFFFFFF0000)
#: Sizes up to which a boundary is considered: beyond it heads have so many
#: subsets that lists always cost less.
_WIDEST_LIGHT = 256


def _sets(texts: pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hasher = WordHasher()
    for _, data, offsets in text_slices(texts):
        words, first, _, _ = hasher.words(data, offsets)
        hashes, begin = window_hashes(words, first, width)
        for a, b in zip(begin[:-1], begin[1:]):
            yield np.unique(hashes[a:b])


def _set_id(shingles: np.ndarray) -> int:
    total = mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)
    return int(total.view(np.int64))


def shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``docs(doc_id, text)`` → ``doc_id, n, set_id, alone, head, shingles``.

    ``alone`` is how many of a set's shingles no other document holds, ``head``
    the rarest of the others, rarest first; ``head`` and ``shingles`` are null
    when no other set can link with this one.  Equal sets have equal ``set_id``."""
    def features(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        distinct = {_set_id(s): s & _KEY for s in _sets(table["text"], width)}
        keys, counts = np.unique(np.concatenate([*distinct.values(), np.zeros(0, np.uint64)]), return_counts=True)
        return keys, counts

    def heads(table: pa.Table, answers: pa.Table) -> pa.Table:
        known, totals = totals_of(answers)
        rows = []
        for shingles in _sets(table["text"], width):
            n, row = len(shingles), (None,) * 3
            size = n + percent * -n // 100 + 1  # n - ceil(percent of n) + 1
            if len(known) and n * (100 - percent) >= percent:
                keys = shingles & _KEY
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                shared = known[at] == keys
                alone = n - int(shared.sum())
                left = size - alone
                if left > 0:
                    keys, count = keys[shared], totals[at[shared]]
                    order = np.lexsort((keys, count))[:left + 1]
                    row = alone, keys[order].view(np.int64), shingles.view(np.int64)
            rows.append((n, _set_id(shingles), *row))
        cols = list(zip(*rows)) or [()] * 5
        return pa.table({"doc_id": table["doc_id"].combine_chunks(), "n": pa.array(cols[0], pa.int64()),
                         "set_id": pa.array(cols[1], pa.int64()), "alone": pa.array(cols[2], pa.int64()),
                         **{name: pa.array(c, pa.list_(pa.int64())) for name, c in zip(("head", "shingles"), cols[3:])}})

    blocks = block_count(docs)
    blocked = with_block(docs.select("doc_id", "text"), "doc_id", blocks)
    answers = answer_counts(request_counts(blocked, features, blocks), lambda total, own: total > 1)
    kind = dict(docs.dtypes)["doc_id"]
    return (blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        heads, f"doc_id {kind}, n long, set_id long, alone long, head array<long>, shingles array<long>"))


def _boundary(sets: DataFrame, percent: int) -> int:
    """The largest light size.  A light head costs a row for each subset.  The other
    sizes, and the light ones close enough to link with them, scan lists: each
    entry costs a row and a comparison with the leader of a less telling list."""
    cost = (sets.where(F.col("n") <= _WIDEST_LIGHT).groupBy("n")
            .agg(F.sum(F.expr("size(head) * (size(head) - 1) / 2")).alias("subsets"),
                 F.sum(2 * (F.size("head") - 1)).alias("scanned"))
            .collect())
    return min(range(_WIDEST_LIGHT + 1), key=lambda x: (
        sum(r["subsets"] for r in cost if r["n"] <= x)
        + sum(r["scanned"] for r in cost if 100 * r["n"] >= percent * (x + 1)), x))


def _signatures(sets: DataFrame, percent: int) -> DataFrame:
    """``key, set_id, n, most``: sets that may link share a key.  For the first
    key that two sets share, their overlap is at most the smaller ``most``."""
    light = _boundary(sets, percent)
    subsets = F.expr("""flatten(transform(head, (a, i) -> transform(slice(head, i + 2, size(head)), (b, j) ->
        struct(xxhash64(a, b) AS key, n - alone - i - j AS most))))""")
    single = F.expr("transform(slice(head, 1, size(head) - 1), (a, i) -> struct(a AS key, n - alone - i AS most))")
    return (sets.where(F.col("n") <= light).select(F.inline(subsets), "set_id", "n")
            .unionByName(sets.where(100 * F.col("n") >= percent * (light + 1)).select(F.inline(single), "set_id", "n")))


def _close(a: str, b: str, percent: int) -> F.Column:
    """Set sizes between which the threshold can be reached."""
    return (100 * F.col(a) >= percent * F.col(b)) & (100 * F.col(b) >= percent * F.col(a))


def _enough(most: F.Column, sizes: F.Column, percent: int) -> F.Column:
    """An overlap of ``most`` reaches the threshold for sets of ``sizes`` in sum."""
    return (100 + percent) * most >= percent * sizes


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` whose whole sets reach the threshold, as edges."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right_set"))
    both = F.size(F.array_intersect("left_set", "right_set"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("left_set") + F.size("right_set") - both))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _set_roots(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Two maps ``(node, root)``: from a set to its group after the comparison with
    leaders, and from such a group to the one of all that links connect."""
    entries = stored(_signatures(sets, percent), "jaccard-entries")
    leaders = (entries.groupBy("key").agg(F.max(F.struct(F.col("most") - F.col("n"), "set_id", "n")).alias("lead"),
                                          F.count(F.lit(1)).alias("many")))
    led = (entries.join(leaders.where("many > 1"), "key")
           .select(F.col("lead.set_id").alias("a"), F.col("lead.n").alias("m"), F.col("set_id").alias("b"), "n")
           .where((F.col("a") != F.col("b")) & _close("m", "n", percent)).select("a", "b").distinct())
    roots = stored(component_roots(_linked(led, sets, percent)), "jaccard-roots")

    grouped = stored(entries.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
                     .select("key", "set_id", "n", "most", F.coalesce("root", "set_id").alias("grp")), "jaccard-entries")
    # Of two linked sets, the smaller one is looked up by a key near its front.
    front = grouped.where(_enough(F.col("most"), 2 * F.col("n"), percent))

    def sides(rows: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
        groups = rows.groupBy("key", F.col("grp").alias(f"grp_{side}")).agg(
            F.min("n").alias(f"low_{side}"), F.max("n").alias(f"high_{side}"), F.max("most").alias(f"most_{side}"))
        return groups, rows.select("key", F.col("grp").alias(f"grp_{side}"), F.col("set_id").alias(side),
                                   F.col("n").alias(f"n_{side}"), F.col("most").alias(f"most_{side}"))

    (groups_a, left), (groups_b, right) = sides(grouped, "a"), sides(front, "b")
    apart = (groups_a.join(groups_b, "key")
             .where((F.col("grp_a") != F.col("grp_b")) & (F.col("low_b") <= F.col("high_a"))
                    & (100 * F.col("high_b") >= percent * F.col("low_a"))
                    & _enough(F.least("most_a", "most_b"), F.col("low_a") + F.col("low_b"), percent))
             .select("key", "grp_a", "grp_b"))
    crossing = (apart.join(left, ["key", "grp_a"]).join(right, ["key", "grp_b"])
                .where(_close("n_a", "n_b", percent)
                       & _enough(F.least("most_a", "most_b"), F.col("n_a") + F.col("n_b"), percent))
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return roots, component_roots(relabel(_linked(crossing, sets, percent), roots))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs(doc_id, text, ...)``: ``doc_id, n_shingles,
    component_id``.

    A document's set holds the hashes of its distinct ``width``-word shingles
    (of all its words, if fewer).  Documents link when the sets' intersection
    is at least ``percent`` hundredths of their union; ``component_id`` is the
    smallest doc_id that links reach.  Null, empty and blank texts have an empty
    set and link with nothing, not even each other.  Repeated rows each get a
    row; an empty table gives an empty result; other columns are not read."""
    rows = stored(shingle_sets(docs, width, percent), "jaccard-sets")
    sets = stored(rows.where("head is not null").select("set_id", "n", "alone", "head", "shingles")
                  .dropDuplicates(["set_id"]), "jaccard-sets")
    firsts = rows.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_doc")).withColumn("grp", F.col("set_id"))
    for roots in _set_roots(sets, percent):
        firsts = (firsts.join(roots.withColumnRenamed("node", "grp"), "grp", "left")
                  .withColumn("grp", F.coalesce("root", "grp")).drop("root"))
    smallest = firsts.groupBy("grp").agg(F.min("first_doc").alias("component_id"))
    named = stored(firsts.join(smallest, "grp").select("set_id", F.lit(True).alias("filled"), "component_id"), "jaccard-groups")
    return (rows.select("doc_id", F.col("n").alias("n_shingles"), "set_id", (F.col("n") > 0).alias("filled"))
            .join(named, ["set_id", "filled"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("filled"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
