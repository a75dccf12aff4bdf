"""Graph, sketch and model queries against exact or held-out checks."""

import html
import json
import re
import unicodedata

from pyspark.sql import functions as F

from prizelake.plans import identity, models
from prizelake.plans.marts import both_facts
from prizelake.plans.silver import silver_games_job, silver_genres_job, silver_tournaments_job
from prizelake.sources.tables import read_table
from tests.helpers import counted


def _norm(name):
    v = unicodedata.normalize("NFC", html.unescape(name))
    return re.sub(r"\s+", " ", v.strip()).casefold()


def test_identity_matches_union_find(spark, data_dir):
    src = f"{data_dir}/odd"
    games = silver_games_job(spark, src).toPandas()
    genres = silver_genres_job(spark, src).toPandas()
    lookups = read_table(spark, src, "lookup_responses").toPandas()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_name = {}
    for df in (games, genres):
        for gid, name in zip(df["GameId"], df["GameName"]):
            if gid == gid and gid is not None:
                find(int(gid))
                by_name.setdefault(_norm(name), []).append(int(gid))
    for ids in by_name.values():
        for other in ids[1:]:
            union(ids[0], other)
    for req, status, body in zip(lookups["request"], lookups["status"], lookups["body"]):
        find(int(req))
        if status != 200:
            continue
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        if isinstance(obj, dict) and obj.get("GameId") is not None:
            try:
                other = int(obj["GameId"])
            except (TypeError, ValueError):
                continue
            find(other)
            if other != int(req):
                union(int(req), other)
    exp = {n: find(n) for n in parent}
    got = {r.GameId: r.canonical_id for r in identity.game_identity_resolution_job(spark, src).collect()}
    assert got == exp


def test_teamplay_classifier_beats_majority(spark, data_dir):
    labels = models.teamplay_labels(silver_tournaments_job(spark, f"{data_dir}/sf0.01"))
    r = models.holdout_report(labels).first()
    assert r.holdout_accuracy >= r.majority_accuracy + 0.1
    out = models.teamplay_classifier_job(spark, f"{data_dir}/sf0.01")
    assert out.where((F.col("p_team") < 0) | (F.col("p_team") > 1)).count() == 0
    assert out.count() == out.select("TournamentId").distinct().count()


def test_training_computes_its_rows_once(spark):
    rows = [(i, i % 3, f"made up cup {i % 5}", 10.0 * i, "Online", float(i % 2)) for i in range(40)]
    labels, counter = counted(spark.createDataFrame(
        rows, "TournamentId long, GameId long, TournamentName string, TotalUSDPrize double, Location string, label double"))
    models.train_teamplay(labels)
    assert counter.value == 40
