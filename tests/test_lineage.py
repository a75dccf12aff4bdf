"""Genre votes, recurring series, the forecast, and decoding of awkward responses."""

import math
import re
import unicodedata
from datetime import date, datetime

from pyspark.sql import functions as F

from prizelake.plans import ingest, lineage, models
from prizelake.plans.silver import silver_tournaments_job
from prizelake.schemas import FEED_RESPONSES, LOOKUP_RESPONSES
from prizelake.sources import feed
from prizelake.sources.tables import read_table


def test_genre_votes_equal_brute_force(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        rows = ingest.genre_page_refresh_job(spark, f"{data_dir}/{folder}").collect()
        fetched = {p["page_id"]: (p["fetched_at"], p["page_id"]) for p in read_table(spark, f"{data_dir}/{folder}", "genre_pages").collect()}
        want = {}
        for game in {r["GameId"] for r in rows} - {None}:
            mine = [r for r in rows if r["GameId"] == game]

            def winner(column):
                pages = {}
                for r in mine:
                    pages.setdefault(r[column], set()).add(fetched[r["page_id"]])
                best = max((len(p), max(p)) for p in pages.values())
                return min(v for v, p in pages.items() if (len(p), max(p)) == best), best[0]

            genre, support = winner("Genre")
            want[game] = (winner("GameName")[0], genre, len({r["page_id"] for r in mine}), support)
        got = ingest.genre_consensus_job(spark, f"{data_dir}/{folder}").collect()
        assert len(got) == len(want) > 0 and {r["GameId"]: tuple(r)[1:] for r in got} == want


def test_one_shifted_page_does_not_win(spark):
    assigned = spark.createDataFrame([(1, "Racing", "A", 7), (2, "Racing", "A", 7), (2, "Racing", "A", 7), (3, "Chess", "B", 7),
                                      (1, "Old", "C", 8), (3, "New", "C", 8), (3, "Lost", "D", None)],
                                     "page_id long, Genre string, GameName string, GameId long")
    pages = spark.createDataFrame([(i, datetime(2026, 1, i)) for i in (1, 2, 3)], "page_id long, fetched_at timestamp")
    got = {tuple(r) for r in ingest.genre_consensus(assigned, pages).collect()}
    assert got == {(7, "A", "Racing", 3, 2), (8, "C", "New", 2, 1)}


def test_series_equal_brute_force(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        series = {}
        for r in silver_tournaments_job(spark, f"{data_dir}/{folder}").collect():
            text = unicodedata.normalize("NFC", re.sub("[0-9]", "", r["TournamentName"])).strip()
            key = re.sub(r"\s+", " ", text).casefold()
            if key and None not in (r["GameId"], r["TournamentId"], r["StartDate"]) and r["StartDate"].year >= 1998:
                year = series.setdefault((r["GameId"], key), {}).setdefault(r["StartDate"].year, {})
                year[r["TournamentId"]] = max(year.get(r["TournamentId"], -math.inf), r["TotalUSDPrize"])
        want = {k: (len(y), min(y), max(y), len({i for ids in y.values() for i in ids}), round(sum(y[min(y)].values()), 3), round(sum(y[max(y)].values()), 3))
                for k, y in series.items() if len(y) > 1}
        got = lineage.recurring_series_job(spark, f"{data_dir}/{folder}").collect()
        assert {(r[0], r[1]): (*r[2:6], round(r[6], 3), round(r[7], 3)) for r in got} == want and len(got) == len(want) > 0


def test_forecast_ignores_mistyped_years_and_single_large_prizes(spark):
    rows = [("Racing", date(2024 + m // 12, m % 12 + 1, 5), 100.0) for m in range(30)]
    rows += [("Racing", date(202, 5, 7), 5.0), ("Racing", date(2026, 3, 9), 1e9), (None, date(2026, 6, 1), 7.0), ("Racing", None, 1.0)]
    facts = spark.createDataFrame(rows, "Genre string, StartDate date, TotalUSDPrize double")
    got = {tuple(r) for r in models.monthly_prize_forecast(facts, 2).collect()}
    assert got == {(g, date(2026, m, 1), p, n) for g, p, n in (("Racing", 100.0, 24), (None, 7.0, 1)) for m in (7, 8)}


def test_forecast_beats_last_year_and_sees_no_later_rows(spark, data_dir):
    rows = models.forecast_backtest_job(spark, f"{data_dir}/sf0.01").collect()
    log = lambda x: math.log1p(max(x, 0.0))
    miss = lambda side: sum(abs(log(r[side]) - log(r["actual_prize"])) for r in rows)
    assert len(rows) % 12 == 0 and miss("forecast_prize") < miss("baseline_prize")
    facts = models.both_facts(spark, f"{data_dir}/sf0.001")
    start = date(2025, 12, 1)
    of = lambda f: sorted(((str(r["Genre"]), r["month"], r["forecast_prize"]) for r in models.forecast_backtest(f, start).collect()))
    assert of(facts) == of(facts.where(F.col("StartDate") < start))


# Made-up answers: an object that repeats a key, in a session without our settings.
REPEATED = '{"TournamentId": 1, "GameId": 2, "GameName": "old", "GameName": "new", "TournamentId": 3}'


def test_every_failed_attempt_is_rejected(spark):
    at = datetime(2026, 12, 1)
    pages = spark.createDataFrame([(1, 0, 500, "", at), (1, 0, 429, "", at), (1, 0, 200, "[{", at), (1, 0, 200, "[]", at)], FEED_RESPONSES)
    answers = spark.createDataFrame([(2, 503, "", at), (2, 200, "", at), (2, 200, "[1]", at)], LOOKUP_RESPONSES)
    got = ingest.rejected_attempts(ingest.response_triage(pages, answers)).collect()
    assert sorted((r["source"], r["status"], r["outcome"]) for r in got) == [
        ("feed", 200, "malformed"), ("feed", 429, "failure"), ("feed", 500, "failure"), ("lookup", 200, "malformed"), ("lookup", 503, "failure")]
