"""Vectorized word and shingle hashes over Arrow text columns.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Hashes are 64 bits wide and depend
on the text alone, so every task gives a word the same one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_SLICE_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Splits and hashes slices of a text column; keeps its tables between calls."""

    def __init__(self) -> None:
        code = np.arange(256, dtype=np.uint64)
        code[65:91] += np.uint64(32)
        self.byte = mix(code + np.uint64(0x5851F42D4C957F2D))
        self.solid = np.ones(256, bool)
        self.solid[[9, 10, 11, 12, 13, 32]] = False
        self.up = self.down = np.ones(1, np.uint64)
        self.total = np.zeros(1, np.uint64)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """UTF-8 ``data`` of texts that begin and end at ``offsets`` →
        (word hashes, first word of each text and the end, word starts, word ends)."""
        n = len(data)
        if n == 0:
            none = np.zeros(0, np.int64)
            return none.astype(np.uint64), np.zeros(len(offsets), np.int64), none, none
        if len(self.up) <= n:
            self.up = _powers(_BASE, n + 1)
            self.down = _powers(pow(_BASE, -1, 1 << 64), n + 1)
        solid = self.solid[data]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        inner = offsets[(offsets > 0) & (offsets < n)]
        begins[inner] = solid[inner]
        ends[inner - 1] = solid[inner - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.byte[data] * self.up[:n], out=self.total[1:])
        return self.spans(start, end), np.searchsorted(start, offsets), start, end

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of any byte ranges of the data that :meth:`words` got last."""
        return mix((self.total[end] - self.total[start]) * self.down[start])


def text_slices(texts: pa.Array | pa.ChunkedArray, size: int = _SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row of the first text, bytes, offsets) for runs of whole texts of about
    ``size`` bytes; null counts as empty.  A longer text is a run of its own."""
    row = 0
    for part in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        part = part.cast(pa.large_string()).fill_null("")
        if len(part) == 0:
            continue
        _, where, held = part.buffers()
        offsets = np.frombuffer(where, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8)
        i = 0
        while i < len(part):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
            yield row + i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            i = j
        row += len(part)


def window_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, and the first run
    of each text and the end.  A text of fewer words gives one run of them all."""
    count = np.diff(first)
    runs = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    end = np.repeat(first[1:], runs)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    factor = _powers(0xD6E8FEB86659FD93, width)
    total = np.zeros(len(at), np.uint64)
    for j in range(width):
        total += np.where(at + j < end, padded[at + j] * factor[j], np.uint64(0))
    return mix(total), begin
