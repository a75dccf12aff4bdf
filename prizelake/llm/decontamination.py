"""Finding benchmark passages in a corpus by a positional inverted index.

The index holds, for every segment of a few megabytes of text and every term in
it, the places where the term stands.  A passage is searched from its rarest term:
the places of each further term, moved back by its distance, are intersected
with those found so far.  The test items pass in slices of bounded size, each
against the whole index, so neither side has to fit a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizelake.llm.hashing import WordHasher, text_slices
from prizelake.session import stored

_SEGMENT_WORDS = 1 << 20
_MOST_PLACES = 1 << 21


class ItemWords(WordHasher):
    """Words are runs of letters, digits and bytes beyond ASCII."""

    def __init__(self) -> None:
        super().__init__()
        self.solid = np.zeros(256, bool)
        self.solid[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

    def texts(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(row of the first text, its and the next texts' word hashes, words per text)."""
        for row, data, offsets in text_slices(texts):
            words, first, _, _ = self.words(data, offsets)
            yield row, words, np.diff(first)


def positional_index(docs: DataFrame) -> DataFrame:
    """Index ``docs(doc_id, text)``: ``segment, term, places, doc_ids``.

    A segment has a row for each of its terms.  One more row, without a term, lists
    the segment's documents in ``doc_ids`` and in ``places`` where each begins, and
    the segment's end."""
    kind = dict(docs.dtypes)["doc_id"]

    def segment(number: int, ids: list[pa.Array], words: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate(words)
        order = np.argsort(every, kind="stable")
        edge = np.flatnonzero(np.diff(every[order], prepend=~every[order[:1]]))
        starts = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        ends = np.concatenate([[0, len(starts)], len(starts) + np.append(edge, len(every))[1:]]).astype(np.int32)
        places = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([starts, order]).astype(np.int32)))
        terms = pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(every[order][edge].view(np.int64))])
        held = pa.concat_arrays(ids)
        hold = pa.array([0, *[len(held)] * (len(edge) + 1)], pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(terms), number)), terms, places, pa.ListArray.from_arrays(hold, held)],
                                          ["segment", "term", "places", "doc_ids"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        hasher, ids, words, counts, size = ItemWords(), [], [], [], 0
        for batch in batches:
            for row, found, count in hasher.texts(batch["text"]):
                ids.append(batch["doc_id"][row:row + len(count)])
                words.append(found)
                counts.append(count)
                size += len(found)
                if size >= _SEGMENT_WORDS:
                    yield segment(number, ids, words, counts)
                    number, ids, words, counts, size = number + 1, [], [], [], 0
        if ids:
            yield segment(number, ids, words, counts)

    return docs.select("doc_id", "text").mapInArrow(index, f"segment long, term long, places array<int>, doc_ids array<{kind}>")


class Passages:
    """The distinct runs of ``width`` words of test items; a shorter item is one run."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        found = list(ItemWords().texts(texts))
        words = np.concatenate([w for _, w, _ in found]) if found else np.zeros(0, np.uint64)
        counts = np.concatenate([c for *_, c in found]) if found else np.zeros(0, np.int64)
        self.terms, term = np.unique(words, return_inverse=True)
        runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        first = np.repeat(np.cumsum(counts) - counts - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
        length = np.repeat(np.minimum(counts, width), runs)
        ahead = np.arange(width)
        table = np.where(ahead < length[:, None], np.append(term, np.zeros(width, term.dtype))[first[:, None] + ahead], -1)
        self.run, run = np.unique(table, axis=0, return_inverse=True)  # term numbers, -1 behind short runs
        self.length = (self.run >= 0).sum(axis=1)
        pairs = np.unique(np.stack([run.ravel(), np.repeat(np.arange(len(counts)), runs)], axis=1), axis=0)
        self.items = pairs[:, 1]  # the items of run i are items[begin[i]:begin[i + 1]]
        self.begin = np.searchsorted(pairs[:, 0], np.arange(len(self.run) + 1))
        self.order = np.zeros_like(self.run)

    def rank(self, frequency: np.ndarray) -> None:
        """Search every run from its rarest term on; ``frequency`` is by term number."""
        often = np.where(self.run >= 0, np.append(frequency, 0)[self.run], np.iinfo(np.int64).max)
        self.order = np.argsort(often, axis=1, kind="stable")


class Postings:
    """One segment's places of the test terms, sorted by term and place."""

    def __init__(self, passages: Passages, terms: np.ndarray, places: pa.ListArray) -> None:
        number = np.searchsorted(passages.terms, terms)
        size = places.value_lengths().to_numpy()
        self.at = np.sort((np.repeat(number, size) << 32) + places.flatten().to_numpy())
        self.edge = np.searchsorted(self.at, np.arange(len(passages.terms) + 1) << 32)

    def following(self, term: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The first place of each term from ``place`` on; very large if there is none."""
        i = np.searchsorted(self.at, (term << 32) + place)
        return np.where(i < self.edge[term + 1], np.append(self.at, 0)[i] - (term << 32), 1 << 40)

    def starts(self, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(run, place of its rarest term, that term's distance in the run), some at a time."""
        rarest = passages.order[:, 0]
        term = passages.run[np.arange(len(rarest)), rarest]
        size = np.diff(self.edge)[term]
        done, total = 0, np.cumsum(size)
        while done < len(size):
            upto = max(done + 1, int(np.searchsorted(total, total[done] - size[done] + _MOST_PLACES, "right")))
            run = np.repeat(np.arange(done, upto), size[done:upto])
            ahead = np.cumsum(size[done:upto]) - size[done:upto]
            i = np.arange(len(run)) + np.repeat(self.edge[term[done:upto]] - ahead, size[done:upto])
            yield run, self.at[i] & 0xFFFFFFFF, rarest[run]
            done = upto


def exact_matches(postings: Postings, passages: Passages, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(run, start) of every place where a run stands word by word within a document."""
    found = []
    for run, place, distance in postings.starts(passages):
        start = place - distance
        for k in range(1, passages.run.shape[1]):
            distance = passages.order[run, k]
            term = passages.run[run, distance]
            keep = (term < 0) | (postings.following(np.maximum(term, 0), np.maximum(start + distance, 0)) == start + distance)
            run, start = run[keep], start[keep]
        doc = np.searchsorted(edges, start, "right") - 1
        keep = (start >= 0) & (start + passages.length[run] <= np.append(edges, 0)[doc + 1])
        found.append((run[keep], start[keep]))
    return tuple(np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), ())))


def near_matches(postings: Postings, passages: Passages, edges: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """(run, start) of spans within a document that are up to ``slack`` words longer than a
    run and hold all of its words, in any order."""
    found = []
    for run, place, _ in postings.starts(passages):
        doc = np.searchsorted(edges, place, "right") - 1
        begin, end = edges[doc], edges[doc + 1]
        for k in range(1, passages.run.shape[1]):  # drop places with a term too far away
            term, room = passages.run[run, passages.order[run, k]], passages.length[run] + slack
            low = np.maximum(begin, place - room + 1)
            keep = (term < 0) | (postings.following(np.maximum(term, 0), low) < np.minimum(end, place + room))
            run, place, begin, end = run[keep], place[keep], begin[keep], end[keep]
        room = passages.length[run] + slack
        for back in range(passages.run.shape[1] + slack):
            start = place - back
            fits = (back < room) & (start >= begin)
            for k in range(passages.run.shape[1]):
                term = passages.run[run, k]
                fits &= (term < 0) | (postings.following(np.maximum(term, 0), np.maximum(start, 0)) < np.minimum(end, start + room))
            found.append((run[fits], start[fits]))
    return tuple(np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), ())))


def _spread(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges begin[0]..end[0], begin[1]..end[1] in a row."""
    size = end - begin
    return np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)


def search(index: DataFrame, texts: pa.Array, width: int, slack: int) -> DataFrame:
    """Search an index for test items: ``segment, place, doc_id, n_words, hits, found, near``
    per document, of which ``hits`` are the numbers of its words inside exact matches,
    ``found`` the items with such matches and ``near`` those with near ones."""
    spark = index.sparkSession
    passages = Passages(texts, width)
    wanted = spark.createDataFrame(pa.table({"term": passages.terms.view(np.int64)}))
    postings = stored(index.join(wanted, "term", "left_semi").select(index.columns)
                      .unionByName(index.where("term IS NULL")), "test-postings")
    often = postings.where("term IS NOT NULL").groupBy("term").agg(F.sum(F.size("places")).alias("n")).toArrow()
    frequency = np.zeros(len(passages.terms), np.int64)
    frequency[np.searchsorted(passages.terms, often["term"].to_numpy().view(np.uint64))] = often["n"].to_numpy()
    passages.rank(frequency)

    def items_of(run: np.ndarray, doc: np.ndarray, docs: int) -> pa.Array:
        size = passages.begin[run + 1] - passages.begin[run]
        pairs = np.unique((np.repeat(doc, size) << 32) + passages.items[_spread(passages.begin[run], passages.begin[run + 1])])
        return _lists(np.searchsorted(pairs, np.arange(docs + 1) << 32), pairs & 0xFFFFFFFF)

    def match(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        head = int(np.flatnonzero(table["term"].is_null().to_numpy())[0])
        edges = np.array(table["places"][head].as_py(), np.int64)
        docs = len(edges) - 1
        rows = table.filter(table["term"].is_valid())
        lists = Postings(passages, rows["term"].to_numpy().view(np.uint64), rows["places"].combine_chunks())
        run, start = exact_matches(lists, passages, edges)
        depth = np.zeros(edges[-1] + 1, np.int64)
        np.add.at(depth, start, 1)
        np.add.at(depth, start + passages.length[run], -1)
        hit = np.flatnonzero(np.cumsum(depth) > 0)
        at = np.searchsorted(hit, edges)
        close, begin = near_matches(lists, passages, edges, slack) if slack else (run, start)
        return pa.table({
            "segment": pa.array(np.full(docs, table["segment"][0].as_py())), "place": pa.array(np.arange(docs)),
            "doc_id": table["doc_ids"][head].values, "n_words": pa.array(np.diff(edges)),
            "hits": _lists(at, hit - np.repeat(edges[:-1], np.diff(at))),
            "found": items_of(run, np.searchsorted(edges, start, "right") - 1, docs),
            "near": items_of(close, np.searchsorted(edges, begin, "right") - 1, docs)})

    kind = dict(index.dtypes)["doc_ids"][6:-1]
    return postings.groupBy("segment").applyInArrow(
        match, f"segment long, place long, doc_id {kind}, n_words long, hits array<long>, found array<long>, near array<long>")


def _lists(edges: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(values.astype(np.int64)))


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10, slack: int = 2, slice_chars: int = 4_000_000) -> DataFrame:
    """Passages of ``items(item_id, text)`` in ``docs(doc_id, text, ...)``.

    A passage is ``width`` words in a row of an item, or a whole shorter item.  Returns
    per document ``doc_id, n_words``; ``n_hit``, its words inside passages; ``item_ids``
    of the items found, as sorted strings; and ``near_ids`` of those of which up to
    ``slack`` more words in a row hold all words of a passage in any order.

    Null and empty texts have no words.  Repeated documents are rows of their own.
    Items that share an id are one item; a null id counts as an empty one.  An empty
    table of documents gives an empty result, one of items no match.  Other columns
    are not read.  The driver holds ``slice_chars`` of the items at a time."""
    index = stored(positional_index(docs), "positional-index")
    named = stored(items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"), "test-items")
    slices = (named.agg(F.sum(F.length("text"))).first()[0] or 0) // slice_chars + 1
    results = []
    for i in range(slices):
        part = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i).toArrow()
        names = F.lit(part["item_id"].to_pylist()).cast("array<string>")
        found = search(index, part["text"].combine_chunks(), width, slack)
        results.append(found.withColumns({c: F.transform(c, lambda n: F.get(names, n.cast("int"))) for c in ("found", "near")}))
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    if slices > 1:
        every = every.groupBy("segment", "place").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            *[F.flatten(F.collect_list(c)).alias(c) for c in ("hits", "found", "near")])
    return every.select("doc_id", "n_words", F.size(F.array_distinct("hits")).cast("long").alias("n_hit"),
                        F.array_sort(F.array_distinct("found")).alias("item_ids"), F.array_sort(F.array_distinct("near")).alias("near_ids"))
