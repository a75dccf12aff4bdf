"""The conversation trie against one built turn by turn in plain Python."""

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from prizelake.llm import jobs
from prizelake.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, owner string"


def expected(rows):
    own = {}
    for conv, turn, role, text, *_ in rows:
        own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    paths = {}
    for conv, turns in own.items():
        head = zlib.crc32(str(conv).encode()) % 4
        paths[conv] = tuple(own.get(conv - conv % 20, [])[:head] + turns[head:])
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if paths[c] == node)
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                 saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def found(trie):
    rows = [tuple(r)[:8] for r in trie.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def trie_of(spark, rows):
    head = F.crc32(F.col("conv_id").cast("string")) % 4
    return conversation_trie(spark.createDataFrame(rows, SCHEMA), F.col("conv_id") - F.col("conv_id") % 20, head.cast("int"))


@pytest.fixture(scope="module")
def turns():
    """Made-up conversations with few different turns, so that many openings are
    shared; with gaps, repeated rows and places, nulls and one long conversation."""
    draw = random.Random(3)
    rows = []
    for conv in [*range(0, 70), *range(81, 99), 2000, 2001]:
        for turn in range(draw.choice([1, 1, 2, 3, 4, 6])):
            rows.append((conv, turn, draw.choice(["user", None]), draw.choice(["hi", "two words", None, ""]), 1, "clash"))
    rows += rows[10:14] + [(5, None, "user", "first", 1, "clash"), (7, 1, "user", "tie", 1, None)]
    return rows + [(40, turn, "user", "on and on", 1, None) for turn in range(10, 60)]


def test_trie_equals_brute_force(spark, turns):
    assert found(trie_of(spark, turns)) == expected(turns)


def test_ids_over_several_ranges_stay_in_order(spark):
    rows = [(conv, 0, "user", "same", 1, None) for conv in range(0, 9000, 20)]
    assert found(trie_of(spark, rows)) == expected(rows)


def test_empty_table_has_no_node(spark):
    assert trie_of(spark, []).isEmpty()


def test_references_lead_to_the_last_turn(spark, turns):
    own = {}
    for conv, turn, role, text, *_ in turns:
        own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(rows)] for c, rows in own.items()}
    for r in trie_of(spark, turns).where("depth > 0").collect():
        conv, depth = r["conv_id"], r["depth"]
        head = zlib.crc32(str(conv).encode()) % 4
        opening = said.get(conv - conv % 20, [])[:head] + said[conv][head:]
        assert said[r["turn_conv_id"]][r["turn_place"] - 1] == opening[depth - 1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_on_given_conversations(spark, data_dir, folder):
    rows = [(r["conv_id"], r["turn"], r["role"], r["text"]) for r in spark.read.parquet(f"{data_dir}/{folder}/conversations.parquet").collect()]
    assert found(jobs.conversation_trie_job(spark, f"{data_dir}/{folder}")) == expected(rows)
