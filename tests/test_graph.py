"""Connected components of graphs whose shapes are hard for some methods."""

import random

from prizelake.operators.graph import component_roots, connected_components


def test_long_chain_star_and_loop(spark):
    ids = list(range(1, 151))
    random.Random(5).shuffle(ids)
    chain = list(zip(ids, ids[1:]))
    star = [(1000, 1000 + i) for i in range(1, 300)]
    edges = spark.createDataFrame([*chain, *chain[:9], *star, (7000, 7000)], "src long, dst long")
    roots = {r["node"]: r["root"] for r in component_roots(edges).collect()}
    assert set(roots) == {*ids, *range(1000, 1300)}
    assert len({roots[i] for i in ids}) == 1 and len({roots[i] for i in range(1000, 1300)}) == 1
    assert roots[1] in ids and roots[1000] >= 1000


def test_smallest_label_names_the_component(spark):
    nodes = spark.createDataFrame([("a", 5), ("b", 3), ("c", 9), ("d", 1)], "node string, label int")
    edges = spark.createDataFrame([("a", "b"), ("c", "b")], "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {"a": 3, "b": 3, "c": 3, "d": 1}
