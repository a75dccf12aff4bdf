"""The small hand-built fixture: every value below is made up for the test."""

import math

from pyspark.sql import Row

from prizelake.operators.enrich import tournaments_with_genre
from prizelake.plans.audits import quality_report
from prizelake.plans.marts import fact, stg_games, stg_tournaments
from prizelake.plans.silver import silver_games, silver_genres, silver_tournaments
from prizelake.operators.enrich import games_with_genre
from prizelake.schemas import BRONZE_GAMES, BRONZE_GENRES, BRONZE_TOURNAMENTS

NAN = float("nan")
TOURNAMENTS = [  # TournamentId, GameId, StartDate, EndDate, Location, Teamplay, TotalUSDPrize
    (1, 785, "0202-05-07", "2022-05-08", "Online", 1, 1234.56),
    (2, 10, "0202-05-07", "2022-05-08", "Online", 0, 100.0),
    (3, 10, "2023-01-01", "2023-01-02", "Oslo", 0, 500.0),
    (3, 10, "2023-01-01", "2023-01-02", "Oslo", 0, 500.0),
    (4, 10, "2023-01-01", "2023-01-03", "Lima", 1, 900.0),
    (5, 10, "2023-02-01", "2023-02-01", None, 1, 50.0),
    (6, 10, "2023-03-01", "2023-03-01", "Online", 1, NAN),
    (7, 99, "2023-04-01", "0000-00-00", "", 1, 40018195.55),
    (8, 20, "2023-05-01", "2023-05-02", "Seoul", 2, 10.0),
    (9, 20, "n/a", "2023-06-02", "Seoul", 0, 20.0),
]
GENRES = [(785, "Alpha", "Shooter"), (10, "Beta", "Strategy"), (20, "Gamma", "Racing"),
          (20, "Gamma", "Sports"), (30, "Delta", "Puzzle")]
GAMES = [(785, "Alpha", 10, 1, 1234.56), (10, "Beta", 7, 5, 1550.0), (10, "Beta", 8, 6, 1600.0),
         (20, "Gamma", 4, 2, 30.0), (99, "Omega", 2, 1, 40018195.55), (40, None, 1, 1, 5.0)]

EXPECTED_STAGED = {
    1: ("259b21fbc67e98ec6fb28ed73e4dcf28", "2022-05-07", 1234.56005859375, "Shooter", "teams"),
    2: ("ed4f916838a287abdbe2d91f24dd7362", "0202-05-07", 100.0, "Strategy", "individuals"),
    3: ("9808b7ef84cafe2e3767f08d7c899045", "2023-01-01", 500.0, "Strategy", "individuals"),
    7: ("96b21cb8bd0c49fbfbda36f98282ad2e", "2023-04-01", 40018196.0, None, "teams"),
    8: ("f31dd77d89c14fe736aaa0e66d483c8b", "2023-05-01", 10.0, "Racing", None),
    9: ("6158f077391686be0ebcd741764a3bef", None, 20.0, "Racing", "individuals"),
}


def _frames(spark):
    t = spark.createDataFrame(
        [Row(TournamentId=i, TournamentName=f"Cup {i}", GameId=g, StartDate=s, EndDate=e, Location=loc,
             Teamplay=tp, TotalUSDPrize=p) for i, g, s, e, loc, tp, p in TOURNAMENTS], BRONZE_TOURNAMENTS)
    genres = spark.createDataFrame([Row(GameId=g, GameName=n, Genre=x) for g, n, x in GENRES], BRONZE_GENRES)
    games = spark.createDataFrame([Row(GameId=a, GameName=b, TotalPlayers=c, TotalTournaments=d, TotalUSDPrize=e)
                                   for a, b, c, d, e in GAMES], BRONZE_GAMES)
    return t, genres, games


def _iso(d):
    return None if d is None else f"{d.year:04d}-{d.month:02d}-{d.day:02d}"


def test_silver_and_joins(spark):
    t, genres, _ = _frames(spark)
    st, sg = silver_tournaments(t), silver_genres(genres)
    assert st.count() == 7
    assert tournaments_with_genre(st, sg, "left").count() == 9
    assert tournaments_with_genre(st, sg, "inner").count() == 8
    repaired = st.where("TournamentId = 1").first()
    assert _iso(repaired.StartDate) == "2022-05-07"
    assert _iso(st.where("TournamentId = 2").first().StartDate) == "0202-05-07"


def test_staged_rows_and_facts(spark):
    t, genres, _ = _frames(spark)
    staged = stg_tournaments(tournaments_with_genre(silver_tournaments(t), silver_genres(genres)))
    rows = {r.TournamentId: r for r in staged.collect()}
    assert set(rows) == set(EXPECTED_STAGED)
    for tid, (case_id, start, prize, genre, _) in EXPECTED_STAGED.items():
        r = rows[tid]
        assert r.case_id == case_id
        assert _iso(r.StartDate) == start
        assert math.isclose(r.TotalUSDPrize, prize, rel_tol=0, abs_tol=0)
        assert r.Genre == genre
    teams = {r.TournamentId for r in fact(staged, "fact_teams").collect()}
    solo = {r.TournamentId for r in fact(staged, "fact_individuals").collect()}
    assert teams == {k for k, v in EXPECTED_STAGED.items() if v[4] == "teams"}
    assert solo == {k for k, v in EXPECTED_STAGED.items() if v[4] == "individuals"}
    assert not teams & solo


def test_games_and_quality_report(spark):
    t, genres, games = _frames(spark)
    sgen = silver_genres(genres)
    sgames = silver_games(games)
    assert sgames.count() == 5
    gold_games = games_with_genre(sgames, sgen, "left")
    assert gold_games.count() == 6
    assert games_with_genre(sgames, sgen, "inner").count() == 5
    staged_games = stg_games(gold_games)
    assert staged_games.count() == 4
    beta = staged_games.where("GameId = 10").first()
    assert beta.TotalTournaments == 6
    staged = stg_tournaments(tournaments_with_genre(silver_tournaments(t), sgen))
    report = {(r.model, r.column_name, r.check_name): r for r in quality_report(staged, staged_games).collect()}
    assert len(report) == 19
    warned = {k: r.failures for k, r in report.items() if r.status == "warn"}
    assert warned == {
        ("stg_tournaments", "GameId", "unique"): 2,
        ("stg_tournaments", "StartDate", "not_null"): 1,
        ("stg_tournaments", "EndDate", "not_null"): 1,
        ("stg_tournaments", "GameName", "not_null"): 1,
        ("stg_tournaments", "Genre", "not_null"): 1,
        ("stg_games", "Genre", "not_null"): 1,
    }
    assert all(r.severity == "warn" for r in report.values())
