"""Connected components by local contraction.

In each round every node merges into the one of lowest rank among itself and its
neighbours.  Ranks are hashes, so on average a chain loses half its nodes a round
and a star is gone after two, whatever the order of the labels.  What is left is a smaller
graph of the survivors.  The neighbour is found by a partial aggregation and the
edges follow by plain joins on stored tables, so no popular node fills one task,
and a lost executor repeats no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizelake.session import stored


def relabel(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Distinct ``edges(src, dst)`` between the roots that ``roots(node, root)``
    gives their ends; an end without a root stays, edges inside a root go."""
    for end in ("src", "dst"):
        edges = (edges.join(roots.select(F.col("node").alias(end), "root"), end, "left")
                 .withColumn(end, F.coalesce("root", end)).drop("root"))
    return (edges.where("src <> dst")
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())


def _merges(edges: DataFrame) -> DataFrame:
    """``(node, root)``: where each node of ``edges(src, dst)`` merges into."""
    rank = F.struct(F.xxhash64("dst").alias("rank"), F.col("dst").alias("root"))
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    own = F.struct(F.xxhash64("src").alias("rank"), F.col("src").alias("root"))
    return (both.groupBy("src").agg(F.min(rank).alias("near"))
            .select(F.col("src").alias("node"), F.least("near", own)["root"].alias("root")))


def component_roots(edges: DataFrame) -> DataFrame:
    """Undirected ``edges(src, dst)`` → ``(node, root)`` for every node with an
    edge to another one; root is one node of the component, the same for all of
    it.  Contracts until no edge is left, whatever the graph's shape."""
    current = stored(edges.where("src <> dst").select("src", "dst"), "components")
    rounds = []
    while not rounds or not current.isEmpty():
        rounds.append(stored(_merges(current), "components"))
        current = stored(relabel(current, rounds[-1]), "components")
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = (rounds.pop().join(later, "root", "left")
                 .select("node", F.coalesce("last", "root").alias("root")))
    return roots


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node, label)`` and undirected ``edges(src, dst)`` →
    ``(node, component)`` where component is the smallest starting label in
    the node's component.  Labels must be orderable; nodes that should not
    win (connector nodes) can start with a large label."""
    rooted = (nodes.join(component_roots(edges), "node", "left")
              .select("node", "label", F.coalesce("root", "node").alias("root")))
    labels = rooted.groupBy("root").agg(F.min("label").alias("component"))
    return rooted.join(labels, "root").select("node", "component")
