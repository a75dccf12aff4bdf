"""Toxicity scores from a convolutional text classifier.

A word is the sum of hashed embeddings of itself and of its first bytes, so
inflected forms are known by their stems.  Filters of several widths slide over
the words of a whole text; each keeps its highest response, and a logistic unit
weighs them.  Every labelled document has a part in the classifier: most train
the network, in tasks whose changes are averaged after each round, and the rest
set the thresholds of their languages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructType

from prizelake.llm.hashing import WordHasher, mix, text_slices

_STEMS = (4, 6)  # bytes
_PIECES = 64  # in which tasks send their changes to a network
_CHANGE = "piece int, task int, change binary"
_BITMAP = 1 << 15  # bits of one of Spark's bitmaps
_MARKS = 512 * _BITMAP


class TextNetwork:
    """Hashed embeddings, filters with max pooling, logistic output."""

    def __init__(self, buckets: int = 1 << 16, size: int = 16, widths: tuple[int, ...] = (1, 2, 3), filters: int = 12,
                 seed: int = 3) -> None:
        draw = np.random.default_rng(seed)
        self.buckets, self.widths, self.filters = buckets, widths, filters
        self.embedding = draw.normal(0, 0.01, (buckets, size)).astype(np.float32)
        self.weights = [draw.normal(0, 0.5, (w, size, filters)).astype(np.float32) for w in widths]
        self.out = draw.normal(0, 0.3, len(widths) * filters).astype(np.float32)
        self.bias = np.full(1, -1, np.float32)

    def flat(self) -> np.ndarray:
        """All that training changes, in one row."""
        return np.concatenate([v.ravel() for v in (self.embedding, *self.weights, self.out, self.bias)])

    def move(self, change: np.ndarray) -> None:
        """Add a change of :meth:`flat`."""
        for value in (self.embedding, *self.weights, self.out, self.bias):
            value += change[:value.size].reshape(value.shape)
            change = change[value.size:]

    def slots(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(embedding rows of each word, first word of each text and the end)."""
        hasher = WordHasher()
        for _, data, offsets in text_slices(texts):
            words, first, start, end = hasher.words(data, offsets)
            parts = [words, *(mix(hasher.spans(start, np.minimum(start + n, end)) + np.uint64(n)) for n in _STEMS)]
            yield np.stack([(p % np.uint64(self.buckets)).astype(np.int64) for p in parts], 1), first

    def _responses(self, slots: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
        """Each width's responses at each word; words past the end of its text count as zero."""
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        words = self.embedding[slots[:, 0]]
        for i in range(1, slots.shape[1]):
            words = words + self.embedding[slots[:, i]]
        out = []
        for w, weight in zip(self.widths, self.weights):
            all_ = words @ weight[0]
            for j in range(1, min(w, len(words))):
                ahead = words[j:] @ weight[j]
                ahead[text[j:] != text[:-j]] = 0
                all_[:-j] += ahead
            out.append(all_)
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Logits of whole texts; a text without words gets the bias alone."""
        out = []
        for slots, first in self.slots(texts):
            pooled = np.zeros((len(first) - 1, len(self.out)), np.float32)
            full = np.flatnonzero(np.diff(first))
            if len(full):
                top = [np.maximum.reduceat(r, first[full], axis=0) for r in self._responses(slots, first)]
                pooled[full] = np.maximum(np.concatenate(top, 1), 0)
            out.append(pooled @ self.out + self.bias)
        return np.concatenate(out) if out else np.zeros(0, np.float32)

    def fit(self, batches: Iterable[tuple[pa.Array, np.ndarray]], weights: np.ndarray, passes: int = 1, rate: float = 0.05, seed: int = 4) -> None:
        """Train on every text of ``batches`` of texts and labels, ``passes`` times each.
        ``weights`` says how much a text of label 0 and one of label 1 count."""
        draw = np.random.default_rng(seed)
        grown = [np.full_like(x, 1e-4) for x in (self.embedding, *self.weights, self.out)]
        for texts, labels in batches:
            docs = [own for slots, first in self.slots(texts) for own in np.split(slots.astype(np.int32), first[1:-1])]
            usable = np.array([i for i, d in enumerate(docs) if len(d)], np.int64)
            for _ in range(passes if len(usable) else 0):
                for chosen in np.array_split(draw.permutation(usable), -(-len(usable) // 64)):
                    self._learn([docs[i] for i in chosen], labels[chosen], weights[labels[chosen]], grown, rate, draw)

    def _learn(self, docs: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, grown: list[np.ndarray], rate: float,
               draw: np.random.Generator) -> None:
        """One step of Adagrad with a quarter of the pooled responses dropped."""
        slots = np.concatenate(docs)
        edge = np.concatenate([[0], np.cumsum([len(d) for d in docs])])
        responses = self._responses(slots, edge)
        at = [np.stack([a + r[a:b].argmax(0) for a, b in zip(edge[:-1], edge[1:])]) for r in responses]
        pooled = np.concatenate([np.take_along_axis(r, k, 0) for r, k in zip(responses, at)], 1)
        keep = (pooled > 0) * (draw.random(pooled.shape) > 0.25) / np.float32(0.75)
        wrong = 1 / (1 + np.exp(-np.clip((pooled * keep) @ self.out + self.bias, -30, 30))) - labels
        wrong = (wrong * weights / len(docs)).astype(np.float32)
        back = (wrong[:, None] * self.out * keep).astype(np.float32)
        self._step(self.out, grown[-1], (pooled * keep).T @ wrong + 1e-4 * self.out, rate)
        self.bias -= np.float32(rate * wrong.sum())
        rows, grads = [], []
        for i, (w, weight) in enumerate(zip(self.widths, self.weights)):
            own, change = back[:, i * self.filters:(i + 1) * self.filters], np.zeros_like(weight)
            for j in range(w):
                place = np.minimum(at[i] + j, len(slots) - 1)
                alive = own * (at[i] + j < edge[1:, None])
                words = self.embedding[slots[place]].sum(2)  # text, filter, size
                change[j] = np.einsum("tfe,tf->ef", words, alive)
                rows.append(slots[place].reshape(-1, slots.shape[1]))
                grads.append((alive[..., None] * weight[j].T).reshape(-1, weight.shape[1]))
            self._step(weight, grown[1 + i], change + 1e-4 * weight, rate)
        rows, grads = np.concatenate(rows), np.concatenate(grads)
        touched, back_at = np.unique(rows, return_inverse=True)
        total = np.zeros((len(touched), grads.shape[1]), np.float32)
        for k in range(rows.shape[1]):
            np.add.at(total, back_at.reshape(rows.shape)[:, k], grads)
        grown[0][touched] += total ** 2
        self.embedding[touched] -= rate * total / np.sqrt(grown[0][touched])

    @staticmethod
    def _step(value: np.ndarray, grown: np.ndarray, change: np.ndarray, rate: float) -> None:
        grown += change ** 2
        value -= rate * change / np.sqrt(grown)


class Classifier:
    """A trained network with the logits above which a text is toxic: one for
    all languages together and one for each language that has enough samples."""

    def __init__(self, network: TextNetwork, cut: float, by_language: dict[str | None, float]) -> None:
        self.network, self.cut, self.by_language = network, cut, by_language

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probabilities; 0.5 is the cut that serves all languages together best."""
        return 1 / (1 + np.exp(-np.clip(self.network.scores(texts).astype(np.float64) - self.cut, -500, 500)))


def best_cut(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The middle of the gap at which cutting gives the highest weighted F1."""
    order = np.argsort(-scores, kind="stable")
    s, hit, weight = scores[order], labels[order] > 0, weights[order]
    true, all_ = np.cumsum(weight * hit), np.cumsum(weight)
    f1 = 2 * true / (all_ + (weight * hit).sum())
    f1[:-1][s[:-1] == s[1:]] = -1  # equal scores can't be parted
    i = int(f1.argmax())
    return float((s[i] + s[i + 1]) / 2 if i + 1 < len(s) else s[i] - 1)


def _train_round(known: DataFrame, network: TextNetwork, weights: np.ndarray, passes: int, rate: float) -> None:
    """Train a copy of ``network`` on the rows of each task and move it by the mean of
    the changes; a value counts the tasks that changed it."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = network.flat()
        network.fit(((b["text"], b["toxic"].to_numpy()) for b in batches), weights, passes, rate)
        pieces = np.array_split(network.flat() - start, _PIECES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_PIECES, dtype=np.int32)),
                                          pa.array(np.full(_PIECES, TaskContext.get().partitionId(), np.int32)),
                                          pa.array([p.tobytes() for p in pieces], pa.binary())], ["piece", "task", "change"])

    def mean(table: pa.Table) -> pa.Table:
        total = tasks = 0
        for change in table.sort_by("task")["change"]:
            own = np.frombuffer(change.as_py(), np.float32)
            total, tasks = total + own, tasks + (own != 0)
        change = (total / np.maximum(tasks, 1)).astype(np.float32).tobytes()
        return pa.table([table["piece"][:1], pa.array([change], pa.binary())], ["piece", "change"])

    changes = known.mapInArrow(fit, _CHANGE).groupBy("piece").applyInArrow(mean, "piece int, change binary").collect()
    network.move(np.concatenate([np.frombuffer(r["change"], np.float32) for r in sorted(changes)]))


def _maybe_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``doc_id`` is not in ``ids``; none that is gets lost.

    A Bloom filter of 2 MB at most, so that texts without a label are not shuffled to meet the labels."""
    mark = F.pmod(F.xxhash64("doc_id", F.lit(23)), F.lit(_MARKS))
    part, bit = F.floor(mark / _BITMAP), mark % _BITMAP
    marks = ids.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    return rows.join(F.broadcast(marks), (F.col("part") == part) & marked, "left_semi")


def train(docs: DataFrame, labels: DataFrame, least_toxic: int = 10, rounds: int = 4, least_read: int = 32000, task_docs: int = 2048) -> Classifier:
    """Fit on every whole document that ``labels(doc_id, toxic)`` marks 0 or 1.

    A fifth of them, by a hash of the id, sets the cuts, to a thousandth of a logit; the
    others train the network, each in at least one of the ``rounds``; fewer than
    ``least_read`` are read several times.  A task of a round gets about ``task_docs`` or more.  A language with fewer than ``least_toxic`` toxic documents in that fifth
    uses the common cut.  Without both labels every document gets a score below 0.5."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int"))
    share = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(rounds + 1))

    def labelled(chosen: list[int], *columns: str) -> DataFrame:
        own = known.where(share.isin(chosen))
        return _maybe_in(docs.select("doc_id", *columns).where(share.isin(chosen)), own).join(own, "doc_id").drop("doc_id")

    network, training = TextNetwork(), list(range(1, rounds + 1))
    count = dict(labelled(training).groupBy("toxic").count().collect())
    if len(count) < 2:
        return Classifier(network, 10.0, {})
    total = sum(count.values())
    weights = np.array([total / count[t] / 2 for t in (0, 1)])
    passes = max(-(-least_read // total), 1)
    for i in training:
        chosen = [(i + j) % rounds + 1 for j in range(min(passes, rounds))]
        tasks = max(total * len(chosen) // rounds // task_docs, 1)
        _train_round(labelled(chosen, "text").coalesce(tasks), network, weights, -(-passes // rounds), 0.05 / i ** 0.5)

    def logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["toxic"], pa.array(network.scores(batch["text"]).astype(np.float64))],
                                             ["lang", "toxic", "logit"])

    held = (labelled([0], "text", "lang").select("text", "lang", "toxic").mapInArrow(logits, "lang string, toxic int, logit double")
            .groupBy("lang", "toxic", F.round("logit", 3).alias("logit")).count().toPandas().sort_values(["logit", "toxic", "lang"]))
    if held["toxic"].nunique() < 2:
        return Classifier(network, 0.0, {})
    cut_of = lambda rows: best_cut(rows["logit"].to_numpy(), rows["toxic"].to_numpy(), rows["count"].to_numpy())
    cuts = {language: cut_of(own) for language, own in held.groupby("lang")
            if own["count"][own["toxic"] == 1].sum() >= least_toxic and (own["toxic"] == 0).any()}
    return Classifier(network, cut_of(held), cuts)


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``toxic``: whether the whole text is
    above the cut of its language.

    The score reads ``text`` alone.  Null, empty and blank texts get the score of
    a text without any response; a null or unknown ``lang`` uses the common cut.
    Every row stays; input columns named score or toxic are replaced."""
    kept = docs.drop("score", "toxic")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = classifier.score(batch["text"])
            logit = np.log(np.maximum(score, 1e-300)) - np.log1p(-np.minimum(score, 1 - 1e-16)) + classifier.cut
            cuts = np.array([classifier.by_language.get(x, classifier.cut) for x in batch["lang"].to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array(logit > cuts)],
                                             [*batch.schema.names, "score", "toxic"])

    schema = StructType(list(kept.schema.fields)).add("score", DoubleType()).add("toxic", BooleanType())
    return kept.mapInArrow(add, schema)
