"""Feed-derived queries against plain-Python versions over small tables."""

import datetime as dt
import json
import math
import re
import unicodedata

import pytest

from prizelake.plans import audits, ingest, silver, upkeep
from prizelake.sources import feed
from prizelake.sources.tables import read_table
from tests.test_decoding import _loads, _py_field

FOLDERS = ["sf0.001", "odd"]


def _is_blank(body):
    return body is None or re.fullmatch(r"[ \t\n\x0b\f\r]*", body) is not None


def py_outcome(status, body, source):
    if status != 200:
        return "failure"
    if _is_blank(body):
        return "no_data"
    v = _loads(body)
    if source == "feed":
        if isinstance(v, list) and not v:
            return "no_data"
        if isinstance(v, list) and all(isinstance(e, dict) for e in v):
            return "data"
        return "malformed"
    return "data" if isinstance(v, dict) else "malformed"


def py_records(pdf):
    """(fetched_at, pos, run_id, record tuple) of every used attempt."""
    out = []
    for (run, req), g in pdf.groupby(["run_id", "request"]):
        ok = [(r.fetched_at, r.body) for r in g.itertuples() if r.status == 200 and isinstance(_loads(r.body), list)]
        if not ok:
            continue
        ts, body = min(ok)
        for pos, e in enumerate(_loads(body)):
            out.append((ts, pos, run, tuple(_py_field(e, k) for k in feed.BRONZE_COLUMNS)))
    return out


def _strict(text):
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) or text[:4] == "0000":
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("folder", FOLDERS)
def test_response_triage(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    got = sorted((r.source, r.run_id, r.request, str(r.fetched_at), r.status, r.outcome)
                 for r in ingest.response_triage_job(spark, src).collect())
    exp = []
    for r in read_table(spark, src, "feed_responses").collect():
        exp.append(("feed", r.run_id, r.request, str(r.fetched_at), r.status, py_outcome(r.status, r.body, "feed")))
    for r in read_table(spark, src, "lookup_responses").collect():
        exp.append(("lookup", None, r.request, str(r.fetched_at), r.status, py_outcome(r.status, r.body, "lookup")))
    assert got == sorted(exp, key=lambda t: tuple(str(x) for x in t)) or sorted(got, key=str) == sorted(exp, key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_gap_report(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    pdf = read_table(spark, src, "feed_responses").toPandas()
    exp = set()
    for (run, req), g in pdf.groupby(["run_id", "request"]):
        outs = [py_outcome(s, b, "feed") for s, b in zip(g.status, g.body)]
        if any(o in ("data", "no_data") for o in outs):
            continue
        failures = sum(1 for s in g.status if s != 200)
        last = g.sort_values("fetched_at").iloc[-1].status
        exp.add((run, req, len(g), failures, int(last), "failed" if failures == len(g) else "malformed"))
    got = {tuple(r) for r in ingest.feed_gap_report_job(spark, src).collect()}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_reported(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    recs = py_records(read_table(spark, src, "feed_responses").toPandas())
    known = {r.TournamentId for r in read_table(spark, src, "tournaments").select("TournamentId").collect()}
    first = {}
    for ts, _, _, rec in recs:
        tid = rec[0]
        if tid is None or tid in known:
            continue
        first.setdefault(tid, []).append((ts, rec[4]))
    exp = set()
    for tid, items in first.items():
        t0 = min(t for t, _ in items)
        ends = [d for t, e in items if t == t0 and (d := _strict(e)) is not None]
        if not ends:
            continue
        end = max(ends)
        late = (t0.date() - end).days  # the test session runs in UTC
        if late > 30:
            exp.add((tid, end, late))
    got = {(r.TournamentId, r.end_day, r.days_late) for r in ingest.late_reported_tournaments_job(spark, src).collect()}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_tournament_revisions(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    recs = [rec for _, _, _, rec in py_records(read_table(spark, src, "feed_responses").toPandas())]
    rows = [tuple(r) for r in read_table(spark, src, "tournaments").collect()] + recs
    versions = {}
    for r in rows:
        if r[0] is None:
            continue
        key = tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r[1:])
        versions.setdefault(r[0], set()).add(key)
    names = feed.BRONZE_COLUMNS[1:]
    exp = {}
    for tid, vs in versions.items():
        if len(vs) > 1:
            changed = sorted(n for i, n in enumerate(names) if len({v[i] for v in vs}) > 1)
            exp[tid] = (len(vs), changed)
    got = {r.TournamentId: (r.versions, list(r.changed_fields)) for r in ingest.tournament_revisions_job(spark, src).collect()}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_merge(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    recs = py_records(read_table(spark, src, "feed_responses").toPandas())
    latest = {}
    for ts, pos, _, rec in recs:
        if rec[0] is None:
            continue
        if rec[0] not in latest or (ts, pos) > latest[rec[0]][0]:
            latest[rec[0]] = ((ts, pos), rec)
    bronze_ids = {r.TournamentId for r in read_table(spark, src, "tournaments").collect() if r.TournamentId is not None}
    got = {r.TournamentId: r for r in upkeep.tournament_upsert_merge_job(spark, src).collect()}
    assert set(got) == bronze_ids | set(latest)
    for tid, (_, rec) in latest.items():
        r = got[tid]
        assert r.source == "feed"
        assert (r.TournamentName, r.GameId, r.Location, r.Teamplay) == (rec[1], rec[2], rec[5], rec[6])
        assert _same(r.TotalUSDPrize, rec[7])
        assert r.StartDate == _strict(rec[3]) and r.EndDate == _strict(rec[4])
    assert all(got[t].source == "bronze" and got[t].version_at is None for t in bronze_ids - set(latest))


@pytest.mark.parametrize("folder", FOLDERS)
def test_incremental_silver_equals_rebuild(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    old = read_table(spark, src, "tournaments")
    batch = feed.bronze_rows(feed.decode_records(read_table(spark, src, "feed_responses")))
    rebuilt = silver.silver_tournaments(old.unionByName(batch))
    incremental = upkeep.silver_incremental_append_job(spark, src)
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, incremental.collect()), key=key) == sorted(map(tuple, rebuilt.collect()), key=key)


def _loc_key(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text).strip()).casefold()


@pytest.mark.parametrize("folder", FOLDERS)
def test_location_counts(spark, data_dir, folder):
    rows = silver.silver_tournaments_job(spark, f"{data_dir}/{folder}").collect()
    groups = {}
    for r in rows:
        k = _loc_key(r.Location)
        if k == "":
            continue
        g = groups.setdefault(k, {"ids": {}, "spell": set()})
        g["spell"].add(r.Location)
        if r.TournamentId is not None:
            g["ids"][r.TournamentId] = max(g["ids"].get(r.TournamentId, -math.inf), r.TotalUSDPrize)
    got = {r.location_key: r for r in audits.location_normalized_counts_job(spark, f"{data_dir}/{folder}").collect()}
    assert set(got) == set(groups)
    for k, g in groups.items():
        assert got[k].tournaments == len(g["ids"]) and got[k].spellings == len(g["spell"])
        assert math.isclose(got[k].prize_usd or 0.0, sum(g["ids"].values()), rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_drift(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    elements = []
    for r in read_table(spark, src, "feed_responses").collect():
        v = _loads(r.body) if r.status == 200 else None
        if isinstance(v, list):
            elements.extend(v)
    keys = set(feed.BRONZE_COLUMNS)
    for e in elements:
        if isinstance(e, dict):
            keys |= set(e)
    numeric = {"TournamentId", "GameId", "Teamplay", "TotalUSDPrize"}
    exp = {}
    for k in keys:
        having = [e[k] for e in elements if isinstance(e, dict) and k in e]
        exp[k] = (k in feed.BRONZE_COLUMNS, len(having), sum(1 for x in having if x is None),
                  sum(1 for x in having if isinstance(x, str)) if k in numeric else 0, len(elements) - len(having))
    got = {r.key_name: (r.declared, r.records, r.null_values, r.string_numbers, r.missing)
           for r in ingest.feed_schema_drift_job(spark, src).collect()}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_game_name_mismatch(spark, data_dir, folder):
    import html as html_lib
    src = f"{data_dir}/{folder}"
    a = {(r.GameId, r.GameName) for r in silver.silver_games_job(spark, src).collect() if r.GameId is not None}
    b = {(r.GameId, r.GameName) for r in silver.silver_genres_job(spark, src).collect() if r.GameId is not None}
    norm = lambda s: _loc_key(html_lib.unescape(s))
    exp = {(g, x, y, norm(x) == norm(y)) for g, x in a for h, y in b if g == h and x != y}
    got = {tuple(r) for r in audits.game_name_mismatch_job(spark, src).collect()}
    assert got == exp


def _pairs_by_key(rows, key_of):
    groups = {}
    for r in rows:
        k = key_of(r)
        if k is not None:
            groups.setdefault(k, []).append(r)
    return groups


@pytest.mark.parametrize("folder", FOLDERS)
def test_suspected_duplicates_brute_force(spark, data_dir, folder):
    rows = [r for r in silver.silver_tournaments_job(spark, f"{data_dir}/{folder}").collect()
            if None not in (r.GameId, r.StartDate, r.EndDate, r.TournamentName, r.TournamentId)]
    groups = _pairs_by_key(rows, lambda r: (r.GameId, _loc_key(r.TournamentName)))
    exp = set()
    for (game, name), items in groups.items():
        for a in items:
            for b in items:
                if a.TournamentId < b.TournamentId and a.StartDate <= max(b.StartDate, b.EndDate) \
                        and b.StartDate <= max(a.StartDate, a.EndDate):
                    exp.add((a.TournamentId, b.TournamentId, game, name))
    got = {tuple(r) for r in audits.suspected_duplicate_tournaments_job(spark, f"{data_dir}/{folder}").collect()}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_multi_game_events_brute_force(spark, data_dir, folder):
    rows = [r for r in silver.silver_tournaments_job(spark, f"{data_dir}/{folder}").collect()
            if None not in (r.GameId, r.StartDate, r.EndDate, r.TournamentId)]
    groups = _pairs_by_key(rows, lambda r: k if (k := _loc_key(r.Location)) not in ("", "online") else None)
    exp = {}
    for loc, items in groups.items():
        for a in items:
            for b in items:
                if a.TournamentId < b.TournamentId and a.GameId != b.GameId \
                        and a.StartDate <= max(b.StartDate, b.EndDate) and b.StartDate <= max(a.StartDate, a.EndDate):
                    key = (loc, a.TournamentId, b.TournamentId)
                    first = max(a.StartDate, b.StartDate)
                    exp[key] = min(exp.get(key, first), first)
    got = {(r.location_key, r.id_a, r.id_b): r.overlap_start
           for r in audits.multi_game_events_job(spark, f"{data_dir}/{folder}").collect()}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_prize_by_country(spark, data_dir, folder):
    from prizelake.plans import reports
    from prizelake.plans.marts import both_facts
    rows = both_facts(spark, f"{data_dir}/{folder}").collect()
    exp = {}
    for r in rows:
        if r.Location is None:
            continue
        loc = _loc_key(r.Location)
        if loc in ("", "online"):
            continue
        country = loc.rsplit(",", 1)[1].strip() if "," in loc else None
        g = exp.setdefault(country, [0, set(), 0.0])
        g[0] += 1
        if r.GameId is not None:
            g[1].add(r.GameId)
        g[2] += r.TotalUSDPrize or 0.0
    got = {r.country: r for r in reports.prize_by_country_job(spark, f"{data_dir}/{folder}").collect()}
    assert set(got) == set(exp)
    for k, (n, games, prize) in exp.items():
        assert got[k].tournaments == n and got[k].games == len(games)
        assert math.isclose(got[k].prize_usd or 0.0, prize, rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_game_totals_change(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    old = {}
    for r in read_table(spark, src, "games").collect():
        old.setdefault(r.GameId, []).append(tuple("NaN" if isinstance(x, float) and math.isnan(x) else x
                                                  for x in (r.GameName, r.TotalPlayers, r.TotalTournaments,
                                                            r.TotalUSDPrize)))
    new = {}
    for r in ingest.game_lookup_refresh_job(spark, src).collect():
        new[r.GameId] = tuple("NaN" if isinstance(x, float) and math.isnan(x) else x
                              for x in (r.GameName, r.TotalPlayers, r.TotalTournaments, r.TotalUSDPrize))
    exp = {}
    for gid in set(old) | set(new):
        if gid not in old:
            change = "added"
        elif gid not in new:
            change = "removed"
        else:
            change = "same" if new[gid] in old[gid] else "changed"
        exp[gid] = (change, len(old.get(gid, [])), new[gid][2] if gid in new else None)
    got = {r.GameId: (r.change, r.old_rows, r.new_tournaments) for r in ingest.game_totals_change_job(spark, src).collect()}
    assert got == exp
