"""Operators against brute force on small generated inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from prizelake.operators.ranking import nearest_rank_percentiles

BASE = dt.date(2020, 1, 1)
rows_strategy = st.lists(st.tuples(st.integers(0, 2), st.integers(1, 30), st.integers(0, 40), st.integers(-3, 12)),
                         min_size=0, max_size=25)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 2)), st.one_of(st.none(), st.integers(-5, 50))),
                min_size=1, max_size=40))
def test_nearest_rank_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: (r.n, r.p50, r.p90) for r in nearest_rank_percentiles(df, ["g"], "v", {"p50": 50, "p90": 90}).collect()}
    exp = {}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        if not vals:
            continue
        n = len(vals)
        exp[g] = (n, vals[(n * 50 + 99) // 100 - 1], vals[(n * 90 + 99) // 100 - 1])
    assert got == exp


def test_dedup_ignores_partitioning(spark, data_dir):
    from prizelake.plans.silver import silver_tournaments
    from prizelake.sources.tables import read_table
    bronze = read_table(spark, f"{data_dir}/odd", "tournaments")
    a = silver_tournaments(bronze)
    b = silver_tournaments(bronze.repartition(7).orderBy(F.rand(3)))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    twice = silver_tournaments(bronze.unionByName(bronze))
    assert twice.count() == a.count()
