"""Packing tokenized documents into sequences of a fixed length.

Documents are cut where a whole sequence is full; the rests are packed by first
fit decreasing.  A tournament tree over the bins' free room finds the first bin
that takes a piece in logarithmic time.  Packing runs independently in random
groups of documents, large enough to leave hardly any room, small enough for a
task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizelake.llm.hashing import WordHasher, text_slices
from prizelake.session import stored


class WordTokenizer:
    """Token ids of white-space separated words, each distinct word encoded once.

    For tokenizers that drop white space, a text's ids are its words' ids in a row."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.encode = Tokenizer.from_str(definition).encode_batch_fast
        self.hasher = WordHasher()
        self.known = np.zeros(0, np.uint64)  # sorted word hashes
        self.begin = self.size = np.zeros(0, np.int64)  # where a word's ids are
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        new = [np.array(e.ids, np.uint32) for e in self.encode(words, add_special_tokens=False)]
        size = np.array([len(x) for x in new])
        at = np.searchsorted(self.known, hashes)
        self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.known = np.insert(self.known, at, hashes)
        self.ids = np.concatenate([self.ids, *new])

    def texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as empty."""
        for _, data, offsets in text_slices(texts):
            hashes, first, start, end = self.hasher.words(data, offsets)
            distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
            near = np.searchsorted(self.known, distinct)
            new = np.append(self.known, np.uint64(0))[near] != distinct
            new |= near == len(self.known)
            if new.any():
                raw = data.tobytes()
                self._learn(distinct[new], [raw[start[i]:end[i]].decode() for i in at[new]])
            place = np.searchsorted(self.known, distinct)[back]
            size = self.size[place]
            ids = self.ids[_runs(self.begin[place], size)]
            edge = np.concatenate([[0], np.cumsum(size)])[first]
            yield from (ids[a:b] for a, b in zip(edge[:-1], edge[1:]))


def _runs(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices begin[0] .. begin[0]+size[0]-1, begin[1] .. in a row."""
    ahead = np.cumsum(size) - size
    return np.arange(size.sum()) + np.repeat(begin - ahead, size)


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its offset there; ties keep their order."""
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    free = [room] * (2 * leaves)  # a node holds the most free room below it
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[i]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, room - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """``docs(doc_id, text)`` tokenized, ``end_id`` added, and cut every ``length`` ids;
    ``piece`` numbers the pieces."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = WordTokenizer(definition), TaskContext.get().partitionId() << 32
        for batch in batches:
            rows, held = [], [np.zeros(0, np.int32)]
            for i, ids in enumerate(encoder.texts(batch["text"])):
                held += [ids.astype(np.int32), np.array([end_id], np.int32)]
                size = len(ids) + 1
                rows += [(i, start, min(length, size - start), size) for start in range(0, size, length)]
            row, start, count, size = np.array(rows, np.int64).reshape(-1, 4).T
            edges = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(held)))
            yield pa.RecordBatch.from_arrays([pa.array(first + np.arange(len(row))), batch["doc_id"].take(pa.array(row)),
                                              *map(pa.array, (start, count)), pieces, pa.array(size)],
                                             ["piece", "doc_id", "start", "length", "ids", "doc_tokens"])
            first += len(row)

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"piece long, doc_id {kind}, start long, length long, ids array<int>, doc_tokens long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 4096, end_id: int = 2,
                   group_pieces: int = 20_000, seed: int = 5) -> DataFrame:
    """One row per piece of ``docs(doc_id, text, ...)``: ``doc_id, start, length,
    ids, doc_tokens, sequence_id, offset``.  The ``ids`` of a sequence's pieces,
    in order of ``offset``, are the sequence.

    ``tokenizer`` is the file of a tokenizer that drops white space; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  Null and empty
    texts are one end id.  Repeated rows are packed as often as they occur.  An
    empty table gives an empty result; other columns are not read."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(token_pieces(docs, tokenizer, length, end_id), "token-pieces")
    groups = pieces.count() // group_pieces + 1

    def pack(table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), length)
        first = table["part"][0].as_py() << 32
        return pa.table({"piece": table["piece"], "sequence_id": pa.array(bins + first), "offset": pa.array(offsets)})

    # Only lengths are packed; the ids join their places afterwards.
    places = (pieces.select("piece", "length", F.pmod(F.xxhash64("piece", F.lit(seed)), F.lit(groups)).alias("part"))
              .groupBy("part").applyInArrow(pack, "piece long, sequence_id long, offset long"))
    return pieces.join(places, "piece").drop("piece")
