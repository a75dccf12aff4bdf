"""Log-probabilities of documents under a backoff automaton of the corpus.

Every word and every pair of words seen in training is a state, with an arc for
each word that followed it there.  A state without an arc for the next word
passes it along its failure arc to the state of one word less, in the end to the
root, whose arcs are the single words.  A failure arc weighs ``m / (c + m)``,
where ``c`` is how often training left that state: states seen often fail at a
high price, rare ones at hardly any.  A text is read once from left to right;
the state is carried along and the weights taken add up.

The automaton has as many arcs as the corpus has distinct triples, so no task
holds all of it: a block of documents gets the counts of just the states and
arcs that its texts can reach.  Triples are asked for after the pairs: one whose
pairs occur in no other block can't occur there either.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizelake.llm.corpus_counts import MESSAGE, keys_of, messages, pack, request_counts, unpack, with_block
from prizelake.llm.hashing import WordHasher, mix, text_slices
from prizelake.session import stored

_START, _END = np.uint64(0x9AE16A3B2F90404F), np.uint64(0xC949C7DEC0FFEE11)
_PAIR = np.uint64(1)  # the lowest bit tells pairs from words
_ANSWER = "block long, part long, others binary, words long, tokens long"


class _Grams(NamedTuple):
    """Distinct features in order, where each token's is, and their training counts."""

    keys: np.ndarray
    at: np.ndarray
    own: np.ndarray


def _grams(features: np.ndarray, learnt: np.ndarray) -> _Grams:
    # As np.unique, in half its memory: the largest arrays of a task are made here.
    order = np.argsort(features)
    ordered = features[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    keys = ordered[new]
    del ordered
    at, place = np.empty(len(order), np.int32), np.cumsum(new, dtype=np.int32)
    place -= 1
    at[order] = place
    learnt = learnt[order]
    del order, place
    until = np.cumsum(learnt, dtype=np.int32)[np.append(np.flatnonzero(new)[1:], len(new)) - 1]
    return _Grams(keys, at, np.diff(until, prepend=0).astype(np.int64))


def _follow(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x2545F4914F6CDD1D) + words)


class _Block:
    """The tokens of a block's texts; every text ends with one end token."""

    def __init__(self, table: pa.Table) -> None:
        hasher, words, first, size = WordHasher(), [], [np.zeros(1, np.int64)], 0
        for _, data, offsets in text_slices(table["text"]):
            found, begin, _, _ = hasher.words(data, offsets)
            words.append(np.insert(found, begin[1:], _END))
            first.append(size + begin[1:] + np.arange(1, len(begin)))
            size += len(words[-1])
        self.words, edge = np.concatenate(words), np.concatenate(first)
        self.first = edge[:-1]
        self.learnt = np.repeat(table["learnt"].to_numpy(), np.diff(edge))
        before = np.roll(self.words, 1)
        before[self.first] = _START
        self.pairs = _follow(before, self.words)

    def short(self) -> _Grams:
        """Words, then pairs with the word before."""
        return _grams(np.concatenate([self.words & ~_PAIR, self.pairs | _PAIR]), np.tile(self.learnt, 2))

    def triples(self, shared: np.ndarray) -> tuple[_Grams, np.ndarray]:
        """Triples, and which of them other blocks may hold, given which tokens'
        pairs they hold.  A text's first word has no triple."""
        before = np.roll(self.pairs, 1)
        before[self.first] = _START
        grams = _grams(_follow(before, self.words), self.learnt)
        both = shared & np.roll(shared, 1)
        both[self.first] = False
        open_ = np.zeros(len(grams.keys), bool)
        open_[grams.at[both]] = True
        return grams, open_


def _runs_of_texts(first: np.ndarray, n: int, tokens: int = 1 << 17) -> Iterator[tuple[int, int, int, int]]:
    """(first text, last and one, first token, last and one) of runs of whole texts that
    begin at ``first`` and have ``n`` tokens in all.  A run may exceed ``tokens`` by its last text."""
    edge = np.append(first, n)
    cuts = np.unique(np.append(np.searchsorted(first, np.arange(0, n, tokens)), len(first)))
    return ((a, b, edge[a], edge[b]) for a, b in zip(cuts[:-1], cuts[1:]))


def _answer(requests: DataFrame) -> DataFrame:
    """Answer each request with a number per feature, in the order asked: 0 if no
    other block has it, else one more than the others' count.  One row of a range
    also tells its distinct words and tokens in training."""
    def add(table: pa.Table) -> pa.Table:
        keys = [keys_of(x.as_py()) for x in table["keys"]]
        own = np.concatenate([unpack(x.as_py()) for x in table["counts"]])
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        ordered = every[order]
        new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        holders = np.diff(new, append=len(every))
        totals = np.add.reduceat(own[order], new)
        others = np.empty_like(own)
        others[order] = np.repeat(np.where(holders > 1, totals + np.uint64(1), totals), holders)
        others -= own
        edge = np.cumsum([0] + [len(k) for k in keys])
        words = totals[(ordered[new] & _PAIR) == 0]
        rest = [None] * (len(keys) - 1)
        return pa.table([table["block"], table["part"],
                         pa.array([pack(others[a:b]) for a, b in zip(edge[:-1], edge[1:])], pa.binary()),
                         pa.array([int((words > 0).sum()), *rest], pa.int64()), pa.array([int(words.sum()), *rest], pa.int64())],
                        ["block", "part", "others", "words", "tokens"])

    return requests.groupBy("part").applyInArrow(add, _ANSWER)


def _others(answers: pa.Table, width: int) -> np.ndarray:
    """The answers on words and pairs (width 2) or triples (3), in the order of the features."""
    rows = [(p, x) for w, p, x in zip(answers["width"].to_pylist(), answers["part"].to_pylist(), answers["others"]) if w == width]
    return np.concatenate([unpack(x.as_py()).astype(np.int64) for _, x in sorted(rows, key=lambda r: r[0])] or [np.zeros(0, np.int64)])


def score_documents(docs: DataFrame, training: Column, block_bytes: int = 12 << 20, discount: float = 0.75,
                    word_weight: float = 2000, pair_weight: float = 3) -> DataFrame:
    """One row per row of ``docs(doc_id, text, ...)``: ``doc_id, n_tokens, n_known,
    train_tokens, base_score, score``.

    The model learns from the rows for which ``training`` (on doc_id) holds.
    ``base_score`` adds one to every word's count.  ``score`` is the automaton's:
    ``word_weight`` and ``pair_weight`` are the ``m`` of the failure arcs of single
    words and of pairs, and at the root every word's count gives up ``discount``
    to words never seen.  Both are log10 of a probability over the seen words, the
    end and one unknown word.  Null and empty texts are one end token; repeated
    rows count as often as they occur; other columns are not read."""
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("learnt"))
    blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    blocked = with_block(docs, "doc_id", blocks)

    def short_features(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        grams = _Block(table).short()
        return grams.keys, grams.own

    short = stored(_answer(request_counts(blocked, short_features, blocks)), "lm-counts")
    distinct, tokens = (n or 0 for n in short.agg(F.sum("words"), F.sum("tokens")).first())
    short = short.select("block", "part", "others", F.lit(2).alias("width"))

    def ask_triples(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table)
        shared = _others(answers, 2)[block.short().at[len(block.words):]] > 0
        grams, open_ = block.triples(shared)
        return messages(table["block"][0].as_py(), grams.keys[open_], grams.own[open_], blocks)

    unseen = discount * distinct / tokens if tokens else 1.0

    def walk(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table)
        n, first, grams, total = len(block.words), block.first, block.short(), _others(answers, 2)
        shared = total[grams.at[n:]] > 0
        total -= total > 0
        total += grams.own
        end, at = total[np.searchsorted(grams.keys, _END & ~_PAIR)], grams.at
        del grams
        triples, open_ = block.triples(shared)
        triples.own[open_] += np.maximum(_others(answers, 3) - 1, 0)
        del block, shared, open_
        sums = [text_sums(first[a:b] - p, *(x.astype(np.float64) for x in (total[at[p:q]], total[at[n + p:n + q]], triples.own[triples.at[p:q]])), float(end))
                for a, b, p, q in _runs_of_texts(first, n)]
        return pa.table([table["doc_id"], *(pa.array(np.concatenate(x)) for x in zip(*sums))],
                        ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    def text_sums(first: np.ndarray, word: np.ndarray, pair: np.ndarray, triple: np.ndarray, end: float) -> list[np.ndarray]:
        """Tokens, known ones and both scores of each text, from its tokens' counts."""
        # How often training left the states that the last word and the last two lead to.
        left_word, left_pair = np.roll(word, 1), np.roll(pair, 1)
        left_word[first] = end  # as many texts begin as end
        left_pair[first] = triple[first] = 0
        weight = np.where(word > 0, (word - discount) / max(tokens, 1), unseen)
        weight = (pair + word_weight * weight) / (left_word + word_weight)
        weight = (triple + pair_weight * weight) / (left_pair + pair_weight)
        base = np.log10(word + 1) - math.log10(tokens + distinct + 1)
        return [np.diff(first, append=len(word)), np.add.reduceat(word > 0, first, dtype=np.int64),
                np.add.reduceat(base, first), np.add.reduceat(np.log10(weight), first)]

    by_block = blocked.groupBy("block")
    long = _answer(by_block.cogroup(short.groupBy("block")).applyInArrow(ask_triples, MESSAGE))
    answers = short.union(long.select("block", "part", "others", F.lit(3)))
    kind = dict(docs.dtypes)["doc_id"]
    return (by_block.cogroup(answers.groupBy("block"))
            .applyInArrow(walk, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
            .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"))
