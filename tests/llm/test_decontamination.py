"""Passage search against a word-by-word search in plain Python."""

import hashlib
import random
import re

import pytest

from prizelake.llm import decontamination, jobs

DOCS = "doc_id long, text string, item_id string, places string, n int"
ITEMS = "item_id long, text string, doc_id string"


def words_of(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def passages_of(text, width):
    words = words_of(text)
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(docs, items, width):
    items = [(i, passages_of(t, width)) for i, t in items]
    by_start = {}
    for item, passages in items:
        for p in passages:
            by_start.setdefault(p[0], {}).setdefault(p, set()).add("" if item is None else str(item))
    out = {}
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for i, word in enumerate(words):
            for p, names in by_start.get(word, {}).items():
                if tuple(words[i:i + len(p)]) == p:
                    hit.update(range(i, i + len(p)))
                    found |= names
        out[doc] = (len(words), len(hit), sorted(found))
    return out


def near(docs, items, width, slack):
    out = {}
    for doc, text in docs:
        words, found = words_of(text), set()
        for item, source in items:
            for p in passages_of(source, width):
                room = len(p) + slack
                if any(set(p) <= set(words[i:i + room]) for i in range(len(words))):
                    found.add("" if item is None else str(item))
        out[doc] = sorted(found)
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up documents and test items of few different words, so that many runs
    repeat; with copied passages, nulls, empty and very long texts."""
    draw = random.Random(5)
    some = lambda n: " ".join(draw.choice(["Ab", "cd,", "e-f", "ü9", "x", "y!", "zz"]) + str(draw.randrange(4)) for _ in range(n))
    items = [(i, some(draw.randrange(2, 25))) for i in range(30)] + [(3, some(12)), (None, some(9)), (50, None), (51, "--"), (52, "lone")]
    docs = [(i, some(draw.randrange(0, 80))) for i in range(60)]
    docs += [(60 + i, f"{some(5)} {text} {some(5)}") for i, (_, text) in enumerate(items) if text]
    docs += [(200, None), (201, ""), (202, " .. "), (203, "lone"), (204, some(9000)), (205, "lone lone")]
    # The first item with two words swapped and one put between them.
    words = items[4][1].split()
    return docs + [(206, " ".join([words[1], words[0], "between", *words[2:]]))], items


def found(spark, rows, **options):
    docs, items = rows
    result = decontamination.find_passages(spark.createDataFrame([(*d, "clash", "clash", 1) for d in docs], DOCS),
                                           spark.createDataFrame([(*i, "clash") for i in items], ITEMS), **options).collect()
    assert len(result) == len(docs)
    return {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in result}, {r["doc_id"]: r["near_ids"] for r in result}


@pytest.mark.parametrize("slices", [1, 3])
def test_passages_equal_brute_force(spark, rows, slices):
    size = sum(len(t or "") for _, t in rows[1])
    exact, close = found(spark, rows, width=5, slack=1, slice_chars=size // slices + slices)
    assert exact == expected(*rows, 5)
    assert close == near(*rows, 5, 1)
    assert any(ids for _, _, ids in exact.values())


def test_swapped_words_are_near_but_not_exact(spark, rows):
    exact, close = found(spark, rows, width=10, slack=2)
    assert "4" in close[206] and exact == expected(*rows, 10)


def test_small_segments_and_steps_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(decontamination, "_SEGMENT_WORDS", 50)
    monkeypatch.setattr(decontamination, "_MOST_PLACES", 7)
    assert found(spark, rows, width=5)[0] == expected(*rows, 5)


def test_empty_tables(spark, rows):
    docs, items = rows
    assert found(spark, ([], items)) == ({}, {})
    exact, _ = found(spark, (docs, []))
    assert all(hits == 0 and not ids for _, hits, ids in exact.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_on_given_documents(spark, data_dir, folder):
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{data_dir}/{folder}/{name}.parquet").collect()]
    want = {d: (n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0)
            for d, (n, hit, ids) in expected(read("documents"), read("benchmark"), 10).items()}
    assert {r["doc_id"]: tuple(r)[1:6] for r in jobs.benchmark_passages_job(spark, f"{data_dir}/{folder}").collect()} == want
    assert any(x[-1] for x in want.values())
