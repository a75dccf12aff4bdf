"""Exact corpus-wide counts of features, brought back to the documents that hold them.

A corpus has far too many distinct features (shingles, word pairs) to send one
row each or to broadcast.  Documents are dealt into blocks of a few megabytes.
Each block sends its sorted distinct features as packed arrays, one per hash
range; a range adds up the counts over all blocks and answers each block with
the totals of that block's own features.  Every task holds one block or one
range, and both keep their size as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One block's request to a range, and a range's answer to a block.
MESSAGE = "block long, part long, keys binary, counts binary"
_SCHEMA = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as eight byte planes, which compress well when small."""
    return np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _steps(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def keys_of(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def block_count(docs: DataFrame, text: str = "text", block_bytes: int = 12 << 20) -> int:
    """Number of blocks for which the mean block holds ``block_bytes`` of text."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return total // block_bytes + 1


def with_block(docs: DataFrame, key: str, blocks: int) -> DataFrame:
    """Deal rows into blocks by a hash of ``key``; adds column ``block``."""
    return docs.withColumn("block", F.pmod(F.xxhash64(key, F.lit(17)), F.lit(blocks)))


def messages(block: int, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.Table:
    """A block's sorted features and their counts, one row for each range that gets any."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    edge = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(edge))
    return pa.table([pa.array(np.full(len(full), block)), pa.array(full),
                     pa.array([_steps(keys[edge[i]:edge[i + 1]]) for i in full], pa.binary()),
                     pa.array([pack(counts[edge[i]:edge[i + 1]]) for i in full], pa.binary())], schema=_SCHEMA)


def request_counts(blocked: DataFrame, features: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
                   parts: int) -> DataFrame:
    """``features`` gives a block's sorted distinct 64-bit features and their
    counts; a count of 0 asks for a total without adding to it."""
    def send(table: pa.Table) -> pa.Table:
        return messages(table["block"][0].as_py(), *features(table), parts)

    return blocked.groupBy("block").applyInArrow(send, MESSAGE)


def answer_counts(requests: DataFrame, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Add up each range and answer every block with those of its features'
    totals for which ``wanted(totals, own counts)`` holds."""
    def add(table: pa.Table) -> pa.Table:
        blocks, part = table["block"].to_pylist(), table["part"][0].as_py()
        keys = [keys_of(x.as_py()) for x in table["keys"]]
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        ordered = every[order]
        new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = [unpack(x.as_py()) for x in table["counts"]]
        totals = np.empty_like(every)
        totals[order] = np.repeat(np.add.reduceat(np.concatenate(counts)[order], new), np.diff(new, append=len(every)))
        out, end = [], 0
        for own, count in zip(keys, counts):
            total = totals[end:end + len(own)]
            end += len(own)
            told = wanted(total, count)
            out.append((_steps(own[told]), pack(total[told])))
        return pa.table([pa.array(blocks), pa.array([part] * len(out)), *(pa.array(c, pa.binary()) for c in zip(*out))], schema=_SCHEMA)

    return requests.groupBy("part").applyInArrow(add, MESSAGE)


def totals_of(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """One block's answers → its sorted features and their totals."""
    rows = sorted(zip(answers["part"].to_pylist(), answers["keys"], answers["counts"]), key=lambda x: x[0])
    if not rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return np.concatenate([keys_of(k.as_py()) for _, k, _ in rows]), np.concatenate([unpack(c.as_py()) for _, _, c in rows])
