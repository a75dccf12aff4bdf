"""Collocations against counts over all phrases in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from prizelake.llm import collocations, jobs


def expected(rows, least=30, inside=80, top=2000):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        count = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for width in range(1, 5):
                count.update(tuple(words[i:i + width]) for i in range(len(words) - width + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in candidates.items():
            for width in range(2, len(p)):
                for i in range(len(p) - width + 1):
                    longer[p[i:i + width]] = max(longer[p[i:i + width]], a)
        kept = []
        for p, a in candidates.items():
            if 100 * longer[p] < inside * a:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


def found(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, word string, n int")
    return sorted(map(tuple, collocations.collocations(docs, **options).collect()))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words in three languages and none, with marks, repeated
    rows, nulls, empty texts and a very long one."""
    draw = random.Random(7)
    word = lambda: draw.choice(["New", "york", "new York", "in a nut shell", "ü", "x\x00y", "a.", "b,", "c\n", "d\t", "e!"])
    texts = [(draw.choice(["en", "de", None, "é"]), " ".join(word() for _ in range(draw.randrange(60)))) for _ in range(120)]
    return texts + texts[:9] + [("en", None), ("en", ""), (None, " . "), ("fr", "rare words"), ("en", " ".join(word() for _ in range(20000)))]


def test_collocations_equal_brute_force(spark, rows):
    want = expected(rows, least=10)
    assert found(spark, rows, least=10) == want and len({r[0] for r in want}) == 4


def test_best_of_each_language(spark, rows):
    assert found(spark, rows, least=10, top=7) == expected(rows, least=10, top=7)


def test_full_bitmap_and_small_segments_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "_MOST_BITS", 1 << 15)
    monkeypatch.setattr(collocations, "_RANKED", 8)
    monkeypatch.setattr(collocations, "_TILE", 4)
    monkeypatch.setattr(collocations, "_SEGMENT_WORDS", 100)
    assert found(spark, rows, least=10) == expected(rows, least=10)


def test_no_documents_or_no_frequent_words(spark):
    assert found(spark, []) == [] and found(spark, [("en", "one two three")]) == []


def test_tiles_and_coordinates_count_alike(spark):
    known = spark.createDataFrame([(i * 7 - 500, 1000 - i) for i in range(1500)], "symbol long, n long")
    level = collocations.Level(known)
    draw = np.random.default_rng(2)
    left, right = ((draw.integers(0, 700, 400_000) // draw.integers(1, 9, 400_000) * 7 - 500).view(np.uint64) for _ in range(2))
    got = dict(zip(zip(*(x.tolist() for x in collocations.count_pairs(left, right, level)[:2])), collocations.count_pairs(left, right, level)[2].tolist()))
    assert got == Counter(zip(left.tolist(), right.tolist()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_on_given_documents(spark, data_dir, folder):
    rows = [(r["lang"], r["text"]) for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").collect()]
    assert sorted(map(tuple, jobs.collocations_job(spark, f"{data_dir}/{folder}").collect())) == expected(rows)
