"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector goes to the leaf whose
centres are nearest.  A query opens the tree's nodes best bin first, from a
priority queue, and visits as many leaves as a calibration found necessary: its
true neighbours, searched among all vectors for a few queries, must lie in the
leaves visited for the wanted share.  Leaves that follow each other in the tree
form a shelf, and a query is sent once to each shelf in which it visits leaves,
so neither its copies nor a task's memory grow with the number of its visits.
Leaves are searched by matrix products.  Sampled vectors in the leaves that a
query visits show which score its neighbours must reach, so a shelf sends on
only what can still count.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prizelake.session import stored

_BLOCK = 2 << 20  # numbers in the vectors, or in the queries, that one task takes
_SHELVES = 24  # at least, so that a small table keeps many cores busy
_PENDING = 1 << 19  # found rows that a task holds before it keeps the best
_WITNESSES = 4096  # sampled vectors that set a query's least score
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()), ("leaf", pa.int64())])
_FOUND_SQL = "query_id long, vec_id long, score double, leaf long"


class KMeansTree:
    """``children[n]`` are the nodes below n, none for a leaf; ``centres[n]`` is its middle."""

    def __init__(self, points: np.ndarray, leaf_size: int, branches: int = 8, seed: int = 9) -> None:
        self.draw, self.branches = np.random.default_rng(seed), branches
        self.centres, self.children = [points.mean(0)], [[]]
        queue = [(0, points)]
        while queue:
            node, own = queue.pop()
            if len(own) <= leaf_size:
                continue
            centres, nearest = self._split(own)
            if len(centres) < 2:
                continue
            for i, centre in enumerate(centres):
                self.children[node].append(len(self.centres))
                self.centres.append(centre)
                self.children.append([])
                queue.append((self.children[node][-1], own[nearest == i]))
        self.centres = np.stack(self.centres)

    def _split(self, points: np.ndarray, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
        distinct = np.unique(points, axis=0)
        centres = distinct[self.draw.permutation(len(distinct))[:self.branches]]
        for _ in range(rounds):
            nearest = _nearest(points, centres)
            used = np.unique(nearest)
            centres = np.stack([points[nearest == i].mean(0) for i in used])
        return centres, _nearest(points, centres)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        out, queue = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while queue:
            node, own = queue.pop()
            out[own] = node
            if self.children[node] and len(own):
                nearest = _nearest(points[own], self.centres[self.children[node]])
                queue += [(child, own[nearest == i]) for i, child in enumerate(self.children[node])]
        return out

    def in_order(self) -> list[int]:
        """The leaves from the first to the last branch, so that near ones follow each other."""
        out, stack = [], [0]
        while stack:
            node = stack.pop()
            stack += self.children[node][::-1]
            out += [] if self.children[node] else [node]
        return out

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which the best open node leads to them."""
        near = -(self.centres @ query)
        heap = [(near[0], 0)]
        while heap:
            _, node = heapq.heappop(heap)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(heap, (near[child], child))


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(a, rows) for a in range(0, batch.num_rows, rows))


def _top(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, leaf: np.ndarray, k: int,
         least: np.ndarray | float = -np.inf) -> pa.Table:
    """Each query's ``k`` largest inner products with other rows, if not below
    ``least``; ties to smaller ids."""
    least = np.broadcast_to(least, len(queries))
    parts, rows = [], max(1, (1 << 20) // max(1, len(ids)))
    for a in range(0, len(queries), rows):
        near = queries[a:a + rows] @ vectors.T
        near[query_ids[a:a + rows, None] == ids[None]] = -np.inf
        kth = np.array(least[a:a + rows])
        free = np.isneginf(kth)
        if len(ids) > k and free.any():
            kth[free] = np.partition(near[free], len(ids) - k, axis=1)[:, len(ids) - k]
        # Products differ in their last bits by place: take in all near the edge, then settle.
        edge = np.where(np.isfinite(kth), kth - 1e-9 * np.abs(kth), -np.finfo(float).max)
        q, v = np.nonzero(near >= edge[:, None])
        exact = np.einsum("ij,ij->i", queries[a + q], vectors[v])
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        keep = place < k
        parts.append(pa.table([query_ids[a + q[keep]], ids[v[keep]], exact[keep], leaf[v[keep]]], schema=_FOUND))
    return pa.concat_tables(parts) if parts else _FOUND.empty_table()


def _shelve(leaves: list[int], held: dict[int, int], room: int) -> dict[int, range]:
    """The shelves of each leaf: neighbours share one of about ``room`` vectors, a leaf
    that is larger has several of its own."""
    out, shelf, used = {}, 0, 0
    for leaf in leaves:
        count = held.get(leaf, 0)
        if used and used + count > room:
            shelf, used = shelf + 1, 0
        out[leaf] = range(shelf, shelf + max(1, -(-count // room)))
        shelf, used = out[leaf][-1], used + count
    return out


def _search_shelf(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, visits: list[np.ndarray],
                  vectors: np.ndarray, ids: np.ndarray, leaf: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best of each query in those leaves of a shelf that it visits."""
    least, found, pending = least.copy(), _FOUND.empty_table(), []
    asked = np.repeat(np.arange(len(queries), dtype=np.int32), [len(v) for v in visits])
    visited = np.concatenate(visits)
    order = np.argsort(visited, kind="stable")
    asked, visited = asked[order], visited[order]
    by_leaf = np.argsort(leaf, kind="stable")
    leaves, first = np.unique(leaf[by_leaf], return_index=True)

    def settle() -> pa.Table:
        rows = pa.concat_tables([found, *pending])
        query, score = np.searchsorted(query_ids, rows["query_id"].to_numpy()), rows["score"].to_numpy()
        order = np.lexsort((rows["vec_id"].to_numpy(), -score, query))
        query, place = query[order], np.arange(len(order)) - np.searchsorted(query[order], query[order])
        last = place == k - 1
        least[query[last]] = np.maximum(least[query[last]], score[order[last]])
        return rows.take(pa.array(order[place < k]))

    for n, own in zip(leaves, np.split(by_leaf, first[1:])):
        who = asked[np.searchsorted(visited, n):np.searchsorted(visited, n, "right")]
        for a in range(0, len(own), 4096):
            part = own[a:a + 4096]
            pending.append(_top(queries[who], query_ids[who], vectors[part], ids[part], leaf[part], k, least[who]))
            if sum(map(len, pending)) > _PENDING:
                found, pending = settle(), []
    return settle()


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(table: DataFrame, queries: Column, k: int = 20, recall: float = 0.95, sample: int = 50_000,
                       leaf_size: int = 500, calibration: int = 200) -> DataFrame:
    """For each row of ``table(vec_id, embedding, ...)`` for which ``queries``
    holds, its ``k`` nearest other rows: ``query_id, rank, vec_id, score``.

    The score is the inner product in double precision; ties go to the smaller
    vec_id.  Vectors that are null, zero, of another length than most, or hold
    null or non-finite numbers take no part.  With fewer than ``k`` candidates
    all are returned.  ``sample`` vectors fit the tree and ``calibration``
    queries set how many leaves are visited; every vector is indexed.  An empty
    table gives an empty result; other columns are not read."""
    spark = table.sparkSession
    numbers = F.col("embedding").cast("array<double>")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = (table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("embedding"), F.coalesce(queries, F.lit(False)).alias("asks")))
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == lengths["n"])
    drawn = rows.orderBy(F.xxhash64("vec_id", F.lit(2)), "vec_id").limit(sample).select("vec_id", "embedding").toArrow()
    points = _matrix(drawn["embedding"])
    tree = KMeansTree(points, max(8, leaf_size * len(points) // lengths["count"]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.leaves(_matrix(batch["embedding"])))], [*batch.schema.names, "leaf"])

    indexed = stored(rows.mapInArrow(place, "vec_id long, embedding array<double>, asks boolean, leaf long"), "vector-leaves")
    held = {r["leaf"]: r["count"] for r in indexed.groupBy("leaf").count().collect()}  # at most the tree's leaves

    probe_ids, probes = drawn["vec_id"].to_numpy()[:calibration], points[:calibration]

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top(probes, probe_ids, _matrix(batch["embedding"]), batch["vec_id"].to_numpy(), batch["leaf"].to_numpy(), k).to_batches()

    true = _best(indexed.select("vec_id", "embedding", "leaf").mapInArrow(search_all, _FOUND_SQL), k).select("query_id", "leaf").collect()
    turn = {int(i): {leaf: n for n, leaf in enumerate(tree.best_first(q), 1)} for i, q in zip(probe_ids, probes)}
    needed = sorted(turn[r["query_id"]][r["leaf"]] for r in true)
    visits = needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1

    witnesses, witness_ids = points[:_WITNESSES], drawn["vec_id"].to_numpy()[:_WITNESSES]
    witness_leaves = tree.leaves(witnesses)

    room = max(1, min(_BLOCK // lengths["n"], -(-lengths["count"] // _SHELVES)))
    shelves = _shelve(tree.in_order(), held, room)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole, 256)):
            at, shelf, leaves, least = [], [], [], []
            for i, (own_id, query) in enumerate(zip(batch["vec_id"].to_pylist(), _matrix(batch["embedding"]))):
                reached, own, on = 0, [], {}
                for n, leaf in enumerate(tree.best_first(query)):
                    if n >= visits and reached > k:
                        break
                    reached += held.get(leaf, 0)
                    own.append(leaf)
                    for number in shelves[leaf]:
                        on.setdefault(number, []).append(leaf)
                near = (witnesses @ query)[np.isin(witness_leaves, own) & (witness_ids != own_id)]
                at += [i] * len(on)
                shelf += on
                leaves += on.values()
                least += [np.partition(near, len(near) - k)[len(near) - k] if len(near) >= k else -np.inf] * len(on)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at, pa.int64())).columns, pa.array(shelf, pa.int32()), pa.array(leaves, pa.list_(pa.int32())),
                                              pa.array(least, pa.float64())], ["query_id", "query", "shelf", "leaves", "least"])

    asking = indexed.where("asks").select("vec_id", "embedding")
    turns = asking.count() * lengths["n"] // _BLOCK + 1
    own_turn = lambda key: F.pmod(F.xxhash64(key), F.lit(turns)).cast("int").alias("turn")
    asked = (asking.mapInArrow(route, "query_id long, query array<double>, shelf int, leaves array<int>, least double")
             .select("shelf", own_turn("query_id"), "query_id", "query", "leaves", "least"))
    places = F.broadcast(spark.createDataFrame([(leaf, own[0], len(own)) for leaf, own in shelves.items()], "leaf long, first int, shelves int"))
    vectors = indexed.join(places, "leaf").select(
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("shelves"))).cast("int").alias("shelf"),
        F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"), "leaf", "vec_id", "embedding")

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return _FOUND.empty_table()
        queries = queries.sort_by("query_id")
        visits = queries["leaves"].combine_chunks()
        return _search_shelf(_matrix(queries["query"]), queries["query_id"].to_numpy(), queries["least"].to_numpy(),
                             np.split(visits.flatten().to_numpy(), visits.offsets.to_numpy()[1:-1] - visits.offsets[0].as_py()),
                             _matrix(vectors["embedding"]), vectors["vec_id"].to_numpy(), vectors["leaf"].to_numpy(), k)

    found = asked.groupBy("shelf", "turn").cogroup(vectors.groupBy("shelf", "turn")).applyInArrow(search, _FOUND_SQL)
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
