"""The trie of shared openings of conversations that were rebuilt from others.

A rebuilt conversation is the head of another one and its own turns after it.
Conversations with the same opening can share its tokens; the trie has a node
for every distinct opening.

Openings are compared by fingerprints that compose.  A turn's hash is salted
with its place, and a run's fingerprint is the product (exclusive or) of its
turns' hashes, so the product of a head and of the turns behind it is that of
the whole opening.  Rebuilt texts are never put together: turns are stored once
and paths hold their fingerprints and a reference to the last turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prizelake.session import stored

_NODE = ["depth", "print1", "print2"]
#: Conversation ids per piece of text on the way to a node's checksum.
_ID_RANGE = 1024


def _salted(place: str, key: str) -> Column:
    return F.xxhash64(F.col(place).cast("int"), key)


def stored_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, key1, key2, words, print1, print2`` per turn: its place from
    1, two hashes of role and text, its number of words, and the fingerprint of
    the conversation up to it."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    keyed = said.select("conv_id", "turn", "role", "text", F.xxhash64(F.lit(1), "role", "text").alias("key1"),
                        F.xxhash64("text", F.lit(2), "role").alias("key2"))
    clash = keyed.groupBy("key1", "key2", "role", "text").count().groupBy("key1", "key2").count().where("count > 1")
    if not clash.isEmpty():
        raise ValueError("two different turns have the same hashes")
    placed = (keyed.withColumn("place", F.row_number().over(order))
              .withColumns({f"print{i}": F.bit_xor(_salted("place", f"key{i}")).over(so_far) for i in (1, 2)}))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return stored(placed.select("conv_id", "place", "key1", "key2", words.alias("words"), "print1", "print2"), "turns")


def rebuilt_paths(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """Every opening of every rebuilt conversation, the empty one included:
    ``conv_id, depth, print1, print2, key1, key2, words, turn_conv_id, turn_place,
    last``, of which the last says whether the conversation ends there."""
    sizes = turns.groupBy("conv_id").agg(F.max("place").alias("size"))
    plan = sizes.select("conv_id", "size", base.alias("base"), head.alias("head"))
    plan = (plan.join(sizes.select(F.col("conv_id").alias("base"), F.col("size").alias("base_size")), "base", "left")
            .withColumn("taken", F.least("head", F.coalesce("base_size", F.lit(0))))
            .withColumn("length", F.col("taken") + F.greatest(F.col("size") - F.col("head"), F.lit(0))))
    ahead = turns.select(F.col("conv_id").alias("base"), "place", "key1", "key2", "words",
                         F.col("print1").alias("ahead1"), F.col("print2").alias("ahead2"))
    turn = ["key1", "key2", "words", "turn_conv_id", "turn_place"]

    heads = (plan.join(ahead, "base").where("place <= taken")
             .select("conv_id", F.col("place").alias("depth"), F.col("ahead1").alias("print1"), F.col("ahead2").alias("print2"),
                     "key1", "key2", "words", F.col("base").alias("turn_conv_id"), F.col("place").alias("turn_place"),
                     (F.col("place") == F.col("length")).alias("last")))

    joint = (plan.join(ahead.select("base", F.col("place").alias("taken"), "ahead1", "ahead2"), ["base", "taken"], "left")
             .select("conv_id", "head", "taken", "length", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ahead1", "ahead2")]))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tails = (turns.drop("print1", "print2").join(joint, "conv_id").where("place > head")
             .withColumn("depth", F.col("place") - F.col("head") + F.col("taken"))
             .withColumns({f"print{i}": F.col(f"ahead{i}").bitwiseXOR(F.bit_xor(_salted("depth", f"key{i}")).over(so_far))
                           for i in (1, 2)})
             .select("conv_id", "depth", "print1", "print2", "key1", "key2", "words", F.col("conv_id").alias("turn_conv_id"),
                     F.col("place").alias("turn_place"), (F.col("depth") == F.col("length")).alias("last")))

    roots = plan.select("conv_id", F.lit(0).alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("print1", "print2")],
                        *[F.lit(0).cast(kind).alias(c) for c, kind in zip(turn, ("long", "long", "long", "long", "int"))],
                        (F.col("length") == 0).alias("last"))
    return stored(roots.unionByName(heads).unionByName(tails), "rebuilt-paths")


def _checksums(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conversation ids of each node.

    Ids are joined in short ranges first.  A node's ranges then pass one by one
    through its hash, so a node where many conversations end fits any task."""
    ranges = (ends.groupBy(*_NODE, F.expr(f"conv_id div {_ID_RANGE}").alias("range"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c].to_pylist() for c in (*_NODE, "ids"))):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, state.hexdigest())])

    return (ranges.repartition(*_NODE).sortWithinPartitions(*_NODE, "range")
            .mapInArrow(digest, "depth int, print1 long, print2 long, ends_sha256 string"))


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.string())
    columns = zip(*rows) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*_NODE, "ends_sha256"])


def _with_nodes(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join every opening with its node.  Nodes that hold more than a thousandth of
    all openings are fewer than a thousand, so they are broadcast and their
    openings stay where they are."""
    large = F.col("n_convs") * 1000 > paths.count()
    popular = F.broadcast(nodes.where(large))
    return (paths.join(popular, _NODE)
            .unionByName(paths.join(popular, _NODE, "left_anti").join(nodes.where(~large), _NODE)))


def conversation_trie(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """One row per node of the trie of ``turns(conv_id, turn, role, text, ...)``.

    ``base`` and ``head`` are expressions over ``conv_id``: a conversation is
    rebuilt from the first ``head`` turns of conversation ``base`` and its own
    turns after as many.  A missing base gives none, a shorter one all it has.

    A node has ``conv_id``, the smallest of the ``n_convs`` conversations that open
    with it; ``depth`` in turns; ``parent_conv_id``, null at the root; ``n_children``;
    ``n_leaves`` and ``saved_tokens`` of its subtree, the words that sharing saves;
    ``ends_sha256`` of the ids of conversations that end there; and ``turn_conv_id``
    and ``turn_place``, where its last turn is stored.

    Turns go by ``turn``, null first, ties by role and text; repeated rows are
    repeated turns.  A null role or text is empty.  Rows with a null ``conv_id``
    take no part.  An empty table has no node, other columns are not read."""
    paths = rebuilt_paths(stored_turns(turns.where("conv_id IS NOT NULL")), base, head)

    # Equal keys of the last turns make the parents' fingerprints equal too, so
    # this check at every depth proves that all members open with the same turns.
    same = (F.min("key1") == F.max("key1")) & (F.min("key2") == F.max("key2"))
    nodes = (paths.groupBy(*_NODE).agg(
        F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.count_if("last").alias("ends"),
        F.when(same, F.max("words")).otherwise(F.raise_error(F.lit("two openings have the same fingerprint"))).alias("words"))
        .select(*_NODE, "owner", "n_convs", (F.col("ends") == F.col("n_convs")).alias("leaf"),
                ((F.col("n_convs") - 1) * F.col("words")).alias("saved")))

    # The nodes that a conversation owns are the lower end of its path.  Every
    # node below another is owned by exactly one of the latter's members, so a
    # subtree's total is the sum of what its members own from there on.
    owned = _with_nodes(paths, nodes)
    up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = up.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.col("owner") == F.col("conv_id")
    along = owned.select(
        *_NODE, "conv_id", "turn_conv_id", "turn_place",
        F.lead("owner").over(up).alias("parent"),
        F.coalesce(F.lag(own).over(up), F.lit(False)).alias("owns_child"),
        F.sum(F.when(own & F.col("leaf"), 1).otherwise(0)).over(below).alias("leaves"),
        F.sum(F.when(own, F.col("saved")).otherwise(0)).over(below).alias("saved"))
    trie = along.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("parent").alias("parent_conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.count_if("owns_child").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        F.min(F.struct("turn_conv_id", "turn_place")).alias("turn"))
    at_end = _checksums(paths.where("last").select(*_NODE, "conv_id"))
    stored_turn = [F.when(F.col("depth") > 0, F.col(f"turn.{c}")).alias(c) for c in ("turn_conv_id", "turn_place")]
    return trie.join(at_end, _NODE, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), *stored_turn)
