"""The corpus pipeline on made-up documents: what each stage drops, and what it must leave alone."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from prizelake.session import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def prose(draw, n):
    return "\n".join(" ".join(f"w{draw.randrange(3000)}" for _ in range(12)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """600 pages of one site under a shared footer, every fifth with an insult
    ("vilword" stands for one), and 18 near copies of one article."""
    draw = random.Random(4)
    pages = [prose(draw, 5) + (" vilword you vilword" if i % 5 == 0 else "") + "\nall rights reserved by the site" for i in range(600)]
    article = prose(draw, 8)
    copies = [f"{article}\nread{i} today" for i in range(18)]
    return [(i, t, "en", "site", len(t)) for i, t in enumerate(pages + copies)]


@pytest.fixture(scope="module")
def source_dir(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(0, 600) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_an_article_outlives_its_copies(spark, rows, source_dir):
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    kept = {}
    for name in ("toxicity", "line dedup", "near duplicates"):
        docs = stored(STAGES[name](spark, docs, source_dir), "pipeline-test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    clean = {i for i in range(618) if i % 5 or i >= 600}
    assert len(clean - kept["toxicity"].keys()) <= 5 and len(kept["toxicity"].keys() - clean) <= 5
    assert not any("all rights reserved" in t for t in kept["line dedup"].values())
    assert kept["near duplicates"].keys() == {i for i in kept["line dedup"] if i <= 600}
    assert kept["near duplicates"][600] == rows[600][1]


def test_whole_run_packs_what_is_left(spark, source_dir):
    pieces = corpus_pipeline.run(spark, source_dir).select("doc_id", "sequence_id", "length", "ids").collect()
    room = Counter()
    for r in pieces:
        assert r["length"] == len(r["ids"])
        room[r["sequence_id"]] += r["length"]
    assert max(room.values()) <= 4096
    assert {r["doc_id"] for r in pieces} >= {600} and not {r["doc_id"] for r in pieces} & set(range(601, 618))


def test_odd_ids(spark, source_dir):
    draw = random.Random(5)
    one, two, three = (prose(draw, 3) for _ in range(3))
    rows = [(None, one), (None, one), (1, one), (2, one), (3, two), (3, two), (3, three), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    got = Counter((r["doc_id"], r["text"]) for r in STAGES["near duplicates"](spark, docs, source_dir).collect())
    assert got == Counter({(None, one): 2, (1, one): 1, (3, two): 1, (3, three): 1, (4, None): 1, (5, ""): 1})
    got = Counter(r["doc_id"] for r in STAGES["source mix"](spark, docs, source_dir).collect())
    assert got[None] == 2 and not got.keys() - {None, 1, 2, 3}


@pytest.mark.parametrize("name", STAGES)
def test_empty_table(spark, source_dir, name):
    assert STAGES[name](spark, spark.createDataFrame([], SCHEMA), source_dir).count() == 0
