"""Decoders against plain-Python versions of the same rules."""

import json
import re

import pandas as pd
from pyspark.sql import Row
from pyspark.sql import functions as F

from prizelake.plans import ingest
from prizelake.schemas import FEED_RESPONSES
from prizelake.sources import feed
from prizelake.sources.tables import read_table

INT_FIELDS = ("TournamentId", "GameId", "Teamplay")


def _num(v, kind):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return int(v) if kind == "int" else float(v)
    if isinstance(v, str):
        try:
            return int(v.strip()) if kind == "int" else float(v)
        except ValueError:
            return None
    return None


def _py_field(obj, key):
    v = obj.get(key) if isinstance(obj, dict) else None
    if key in INT_FIELDS:
        return _num(v, "int")
    if key == "TotalUSDPrize":
        return _num(v, "float")
    return v if isinstance(v, str) else None


def _loads(body):
    try:
        return json.loads(body)
    except (ValueError, TypeError):
        return None


def py_feed_records(pdf: pd.DataFrame):
    out = []
    for _, g in pdf.groupby(["run_id", "request"]):
        ok = [(r.fetched_at, r.body) for r in g.itertuples() if r.status == 200 and isinstance(_loads(r.body), list)]
        if not ok:
            continue
        _, body = min(ok)
        for e in _loads(body):
            out.append(tuple(_py_field(e, k) for k in feed.BRONZE_COLUMNS))
    return out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


# Made-up responses: retries, a truncated body, quoted numbers, an extra key,
# escapes, an empty page and a repeated page.
MADE_UP = [
    (1, 0, 500, "Internal Server Error", "2026-12-01 10:00:00"),
    (1, 0, 200, '[{"TournamentId":1,"TournamentName":"A\\u00e9","GameId":"7","StartDate":"2020-01-01",'
                '"EndDate":"2020-01-02","Location":null,"Teamplay":1,"TotalUSDPrize":"1500.00","Region":"EU"}]',
     "2026-12-01 10:00:01"),
    (1, 0, 200, '[{"TournamentId":99}]', "2026-12-01 10:00:05"),
    (1, 100, 200, '[{"TournamentId":2, "TournamentName": 5, "Teamplay": "x"}', "2026-12-01 10:00:02"),
    (1, 200, 200, "  ", "2026-12-01 10:00:03"),
    (1, 300, 200, "[]", "2026-12-01 10:00:04"),
    (2, 0, 200, '[{"TournamentId":3,"GameId":8.0,"TotalUSDPrize":12},{"TournamentId":1,"Location":"Oslo"}]',
     "2026-12-02 10:00:00"),
    (2, 0, 200, '[{"TournamentId":3,"GameId":8.0,"TotalUSDPrize":12},{"TournamentId":1,"Location":"Oslo"}]',
     "2026-12-02 10:00:00"),
    (2, 100, 429, "slow down", "2026-12-02 10:00:01"),
]


def _made_up(spark):
    from datetime import datetime
    rows = [Row(run_id=a, request=b, status=c, body=d, fetched_at=datetime.fromisoformat(e)) for a, b, c, d, e in MADE_UP]
    return spark.createDataFrame(rows, FEED_RESPONSES)


def test_feed_decode_made_up(spark):
    df = _made_up(spark)
    got = sorted((tuple(r) for r in feed.bronze_rows(feed.decode_records(df)).collect()), key=_key)
    exp = sorted(py_feed_records(df.toPandas()), key=_key)
    assert got == exp
    assert ("Aé" in {r[1] for r in got})


def test_feed_triage_and_gaps(spark):
    df = _made_up(spark)
    outcomes = {(r.run_id, r.request, r.fetched_at.second, r.status): r.outcome for r in feed.triage(df).collect()}
    assert outcomes[(1, 0, 0, 500)] == "failure"
    assert outcomes[(1, 0, 1, 200)] == "data"
    assert outcomes[(1, 100, 2, 200)] == "malformed"
    assert outcomes[(1, 200, 3, 200)] == "no_data"
    assert outcomes[(1, 300, 4, 200)] == "no_data"
    gaps = {(r.run_id, r.request): r for r in feed.gap_report(df).collect()}
    assert set(gaps) == {(1, 100), (2, 100)}
    assert gaps[(1, 100)].problem == "malformed" and gaps[(2, 100)].problem == "failed"
    assert gaps[(2, 100)].last_status == 429


def test_feed_decode_matches_python_on_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        df = read_table(spark, f"{data_dir}/{folder}", "feed_responses")
        got = sorted((tuple(r) for r in ingest.feed_decode_append_job(spark, f"{data_dir}/{folder}").collect()), key=_key)
        exp = sorted(py_feed_records(df.toPandas()), key=_key)
        assert got == exp


def test_schema_drift_made_up(spark):
    rows = {r.key_name: r for r in feed.schema_drift(_made_up(spark)).collect()}
    assert rows["Region"].declared is False and rows["Region"].records == 1
    assert rows["Location"].null_values == 1
    assert rows["TotalUSDPrize"].string_numbers == 1
    assert rows["GameId"].string_numbers == 1
    assert set(feed.BRONZE_COLUMNS) <= set(rows)
    total = 1 + 1 + 2 + 2  # elements of the 200 array bodies, repeats included
    assert all(r.records + r.missing == total for r in rows.values())


PAGE = """<a href="/about">About</a>
<span class="games_main_genre_title">Shooter</span><span class="games_main_genre_stats">2 Games, 40 Events</span>
<div class="games_main_game_box" title="Alpha"><a href="/games/785-alpha">x</a></div>
<div title="Beta &amp; Co" class="wide games_main_game_box"><a href="/games/10-beta">x</a></div><br>
<span class="games_main_genre_title"><b>Racing</b></span><span class="games_main_genre_stats">3 Games</span>
<div class="games_main_game_box"></div>
<div class="games_main_game_box" title="Gamma"><a href="/games/20-gamma">x</a></div>
"""


def test_an_answer_is_parsed_once_for_its_outcome_and_elements(spark):
    bodies = ["[]", "[{}]", '[{"TournamentId": 1}, 2]', "[[]]", "[null]", '{"a": 1}', "", " ", "[", '["{}"]', '[{"a": null}]']
    rows = spark.createDataFrame([(1, i, 200 if i < 11 else 500, b) for i, b in enumerate(bodies * 2)],
                                 "run_id long, request long, status int, body string").withColumn("fetched_at", F.current_timestamp())
    attempts = feed.parsed_attempts(rows)
    plan = attempts._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("parsejson") + plan.count("parse_json") == 1
    got = [(r.outcome, r.n) for r in attempts.orderBy("request").select("outcome", F.size("elements").alias("n")).collect()]
    assert got[:11] == [("no_data", 0), ("data", 1), ("malformed", 2), ("malformed", 1), ("malformed", 1), ("malformed", None), ("no_data", None),
                        ("no_data", None), ("malformed", None), ("malformed", 1), ("data", 1)]
    assert got[11:] == [("failure", None)] * 11
