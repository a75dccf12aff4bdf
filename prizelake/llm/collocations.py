"""Phrases whose words stand together more often than apart.

Phrases grow a word at a time: two that overlap in all but one word make the next
longer one, so only phrases that are frequent themselves need joining.  Each level
counts pairs of the level below.  The most frequent symbols of a level are numbered
by rank, and the square of all pairs of ranks is cut into tiles.  A well-filled tile is
counted by direct address, all other pairs as a sorted list of coordinates.
Spark adds up the counts of all tasks.

Symbols are 64-bit hashes that depend on language and words alone.  Which of them are
frequent goes to the tasks as a bitmap of bounded size.  A symbol that shares another's
bit is counted in vain and dropped by its own count, so results never depend on the
size of the bitmap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from prizelake.llm.hashing import WordHasher, mix, text_slices
from prizelake.session import stored

_RANKED = 2048
_TILE = 512
_SEGMENT_WORDS = 1 << 20
_MOST_BITS = 1 << 29


class PieceWords(WordHasher):
    """Words between blanks, in pieces between punctuation marks and line ends."""

    def __init__(self) -> None:
        super().__init__()
        self.mark = np.zeros(256, bool)
        self.mark[[*b".,;:!?\n\x0b\x0c\r"]] = True
        self.solid = ~self.mark
        self.solid[[9, 32]] = False
        self.salts: dict[str, np.uint64] = {}

    def salt(self, lang: str) -> np.uint64:
        """A number that makes a language's symbols its own."""
        if lang not in self.salts:
            data = np.frombuffer(lang.encode(), np.uint8)
            place = np.arange(1, len(data) + 1, dtype=np.uint64)
            self.salts[lang] = mix(np.bitwise_xor.reduce(mix(self.byte[data] * place), keepdims=True))[0]
        return self.salts[lang]

    def slices(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, tuple]]:
        """(symbols, whether the next word follows in the same piece, row of each word,
        (bytes, word starts, word ends)) of ``batch(lang, text)``."""
        langs = batch["lang"].dictionary_encode()
        salts = np.array([self.salt(x) for x in langs.dictionary.to_pylist()], np.uint64)
        lang = langs.indices.to_numpy()
        for row, data, offsets in text_slices(batch["text"]):
            words, first, start, end = self.words(data, offsets)
            of = np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(first))
            marks = np.concatenate([[0], np.cumsum(self.mark[data])])
            joined = np.zeros(len(words), bool)
            joined[:-1] = (marks[start[1:]] == marks[end[:-1]]) & (of[1:] == of[:-1])
            yield mix(words ^ salts[lang[of]]) if len(words) else words, joined, of, (data, start, end)


def pair_symbol(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The symbol of the phrase that begins with one symbol and ends with another."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + mix(right))


@F.arrow_udf(LongType())
def _pair_symbol(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(pair_symbol(left.to_numpy().view(np.uint64), right.to_numpy().view(np.uint64)).view(np.int64))


class Level:
    """What tasks need to know of one level's frequent symbols: a bitmap and the top ranks."""

    def __init__(self, symbols: DataFrame) -> None:
        """``symbols(symbol, n)`` are the frequent ones."""
        wanted = 16 * max(symbols.count(), 1 << 16)
        self.bits = min(_MOST_BITS, 1 << (wanted - 1).bit_length())
        slot = (F.col("symbol").bitwiseAND(self.bits - 1) + 1).alias("slot")
        parts = (symbols.select(slot).groupBy(F.bitmap_bucket_number("slot").alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))).toArrow()
        self.bitmap = np.zeros((self.bits >> 15, 4096), np.uint8)
        for part, bits in zip(parts["part"].to_pylist(), parts["bits"]):
            self.bitmap[part - 1] = np.frombuffer(bits.as_py(), np.uint8)
        self.bitmap = self.bitmap.ravel()
        top = symbols.orderBy(F.desc("n"), "symbol").limit(_RANKED).toArrow()["symbol"].to_numpy().view(np.uint64)
        self.rank = np.argsort(top)
        self.sorted, self.top = top[self.rank], top

    def frequent(self, symbols: np.ndarray) -> np.ndarray:
        """False for no frequent symbol, true for few others."""
        slot = symbols & np.uint64(self.bits - 1)
        return (self.bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def ranks(self, symbols: np.ndarray) -> np.ndarray:
        """Rank by frequency, -1 beyond the top ranks."""
        at = np.minimum(np.searchsorted(self.sorted, symbols), len(self.sorted) - 1)
        return np.where(self.sorted[at] == symbols, self.rank[at], -1)


def count_pairs(left: np.ndarray, right: np.ndarray, level: Level) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of neighbouring symbols and their counts."""
    across = -(-_RANKED // _TILE)
    i, j = level.ranks(left), level.ranks(right)
    tile = np.where((i >= 0) & (j >= 0), i // _TILE * across + j // _TILE, across * across)
    filled = np.bincount(tile, minlength=across * across + 1)
    filled[-1] = 0
    lefts, rights, counts = [], [], []
    for t in np.flatnonzero(filled * 4 > _TILE * _TILE):
        here = tile == t
        cells = np.bincount(i[here] % _TILE * _TILE + j[here] % _TILE, minlength=_TILE * _TILE)
        full = np.flatnonzero(cells)
        lefts.append(level.top[t // across * _TILE + full // _TILE])
        rights.append(level.top[t % across * _TILE + full % _TILE])
        counts.append(cells[full])
    sparse = filled[tile] * 4 <= _TILE * _TILE
    left, right = left[sparse], right[sparse]
    _, at, n = np.unique(pair_symbol(left, right), return_index=True, return_counts=True)
    return tuple(np.concatenate(x) for x in ([*lefts, left[at]], [*rights, right[at]], [*counts, n]))


def word_counts(docs: DataFrame) -> DataFrame:
    """``symbol, lang, word, n`` of ``docs(lang, text)``, a row per task and word at least."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PieceWords()
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        for batch in batches:
            for symbols, _, of, (data, start, end) in hasher.slices(batch):
                distinct, at, n = np.unique(symbols, return_index=True, return_counts=True)
                size = end[at] - start[at]
                edge = np.concatenate([[0], np.cumsum(size)])
                spelt = lower[data[np.arange(edge[-1]) + np.repeat(start[at] - edge[:-1], size)]]
                words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(edge.astype(np.int64)), pa.py_buffer(spelt))
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), batch["lang"].take(pa.array(of[at])),
                                                  words.cast(pa.string()), pa.array(n)], ["symbol", "lang", "word", "n"])

    return docs.mapInArrow(count, "symbol long, lang string, word string, n long").groupBy("symbol", "lang", "word").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, levels: list[Level]) -> DataFrame:
    """``left, right, n`` for the phrases one word longer than the symbols of the last level."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = PieceWords(), [], 0

        def counted() -> pa.RecordBatch:
            columns = count_pairs(*map(np.concatenate, zip(*held)), levels[-1])
            return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["left", "right", "n"])

        for batch in batches:
            for symbols, joined, *_ in hasher.slices(batch):
                at = np.arange(len(symbols))  # the words where a phrase of this level begins
                for level in levels:
                    keep = level.frequent(symbols)
                    at, symbols = at[keep], symbols[keep]
                    next_too = np.flatnonzero((at[1:] == at[:-1] + 1) & joined[at[:-1]])
                    pair = symbols[next_too], symbols[next_too + 1]
                    at, symbols = at[next_too], pair_symbol(*pair)
                held.append(pair)
                size += len(at)
                if size >= _SEGMENT_WORDS:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return docs.mapInArrow(count, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """(``lang, phrase, width, n`` of all words and phrases that occur ``least`` times, ``lang, total``
    words of every language) of ``docs(lang, text)``."""
    words = stored(word_counts(docs), "word-counts")
    known = words.where(F.col("n") >= least).select("symbol", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n")
    every, levels = [known], []
    for _ in range(1, longest):
        levels.append(Level(known))
        pairs = stored(phrase_counts(docs, levels).where(F.col("n") >= least), "phrase-counts")
        ends = known.select(F.col("symbol").alias("right"), "last")
        known = stored(pairs.join(known.select(F.col("symbol").alias("left"), "lang", "phrase"), "left").join(ends, "right")
                       .select(_pair_symbol("left", "right").alias("symbol"), "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"),
                               "last", "n"), "frequent-phrases")
        every.append(known)
    out = [x.select("lang", "phrase", F.lit(i + 1).alias("width"), "n") for i, x in enumerate(every)]
    phrases = out[0]
    for x in out[1:]:
        phrases = phrases.unionByName(x)
    return phrases, words.groupBy("lang").agg(F.sum("n").alias("total"))


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, inside: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of every language of ``docs(lang, text, ...)``:
    ``lang, rank, phrase, a, l, r, n, score``.

    A candidate is a phrase of 2 to ``longest`` words that occurs ``a`` >= ``least`` times
    without a punctuation mark or line end inside.  Cut in two, its parts occur ``l`` and ``r``
    times; the score is 2,000,000 a / (l + r), rounded down, at the cut where it is lowest, the
    first of equal ones.  A candidate is left out if a longer one that contains it is at least
    ``inside`` percent as frequent.  ``n`` counts all words of the language.

    A-Z count as a-z.  A null language is ``und``, a null text empty.  Repeated rows count as
    often as they occur.  An empty table has no collocations; other columns are not read."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts, totals = frequent_phrases(docs, longest, least)
    candidates = counts.where("width > 1").select("lang", "phrase", "width", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    cuts = candidates.select("lang", "phrase", "a", "width", "words", F.explode(F.sequence(F.lit(1), F.col("width") - 1)).alias("k"))
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = (cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("first"),
                        _part(F.col("k") + 1, F.col("width") - F.col("k")).alias("rest"))
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) div (CAST(l AS DECIMAL(20, 0)) + r)")))
    scored = (cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
              .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score"))

    spans = F.expr("flatten(transform(sequence(2, width - 1), w -> transform(sequence(1, width - w + 1), i -> array_join(slice(words, i, w), ' '))))")
    inner = (candidates.where("width > 2").select("lang", F.explode(F.array_distinct(spans)).alias("phrase"), "a")
             .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.expr(f"longer IS NULL OR CAST(longer AS DECIMAL(20, 0)) * 100 < CAST(a AS DECIMAL(20, 0)) * {inside}"))

    # The best of each of many parts come first, so no task holds a language's candidates.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part_rank = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order))
    best = kept.withColumn("rank", part_rank).where(F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).join(F.broadcast(totals), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
