"""Versioned tables, and the tables that feed batches bring up to date in place."""

import math
from datetime import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from prizelake.operators.enrich import tournaments_with_genre
from prizelake.plans import upkeep
from prizelake.plans.marts import fact, stg_tournaments
from prizelake.plans.silver import silver_genres, silver_tournaments
from prizelake.schemas import BRONZE_TOURNAMENTS
from prizelake.sources import feed
from prizelake.sources.feed import BRONZE_COLUMNS
from prizelake.sources.tables import read_table
from prizelake.sources.versions import VersionedTable, by_home
from tests.helpers import counted, rows_of


@pytest.fixture()
def table(spark, scratch_dir):
    return VersionedTable(spark, f"{scratch_dir}/table")


@pytest.fixture(params=["sf0.001", "odd"])
def source(request, spark, data_dir):
    """(bronze tournaments, decoded feed records, silver genres)"""
    folder = f"{data_dir}/{request.param}"
    records = feed.decode_records(read_table(spark, folder, "feed_responses")).cache()
    return read_table(spark, folder, "tournaments"), records, silver_genres(read_table(spark, folder, "genres"))


def numbers(spark, low, high):
    return spark.range(low, high).select("id", (F.col("id") % 10).alias("group"))


def test_versions_stay_readable_and_can_return(spark, table):
    assert table.version() is None
    table.replace(numbers(spark, 0, 5))
    table.append(numbers(spark, 5, 9))
    table.replace(table.read().where("id > 7"))  # a plan may read the table that it replaces
    assert [table.read(v).count() for v in range(3)] == [5, 9, 1]
    table.restore(1)
    assert table.version() == 3 and table.read().count() == 9


def test_stopped_write_leaves_the_old_rows(spark, table):
    table.replace(numbers(spark, 0, 5))
    broken = numbers(spark, 0, 9).withColumn("group", F.when(F.col("id") == 8, F.raise_error(F.lit("made up"))).otherwise(F.col("group")))
    with pytest.raises(Exception, match="made up"):
        table.replace(broken)
    assert table.version() == 0 and table.read().count() == 5


def test_compaction_keeps_rows_in_fewer_files(spark, table):
    for i in range(4):
        table.append(numbers(spark, i * 10, i * 10 + 10), files=3)
    rows = rows_of(table.read())
    assert len(table.read().inputFiles()) > 4
    table.compact()
    assert rows_of(table.read()) == rows and len(table.read().inputFiles()) == 1
    assert table.compact() is None


def test_merge_writes_only_parts_that_change(spark, table):
    largest = lambda rows: rows.groupBy("group").agg(F.max("id").alias("id"))
    table.build(numbers(spark, 0, 10), F.col("group"))
    before = set(table.folders())
    old, new = table.merge(spark.createDataFrame([(3, 3), (44, 4)], "id long, group long"), F.col("group"), largest)
    assert sorted(r["id"] for r in table.read().collect()) == [0, 1, 2, 3, 5, 6, 7, 8, 9, 44]
    assert len(before - set(table.folders())) == 1 and (old.count(), new.count()) == (2, 2)
    table.merge(spark.createDataFrame([(44, 4)], "id long, group long"), F.col("group"), largest)
    assert table.version() == 1


def test_merge_by_key_settles_only_rows_that_meet(spark, table):
    kinds, given = "id long, group long", []

    def largest(rows):
        given.append(rows.count())
        return rows.groupBy("id").agg(F.max("group").alias("group"))

    table.build(spark.createDataFrame([(i, i) for i in range(100)] + [(None, 5)], kinds), F.col("id") % 2)
    old, new = table.merge(spark.createDataFrame([(4, 7), (None, 9), (200, 1)], kinds), F.col("id") % 2, largest, key=["id"])
    assert given == [5] and (old.count(), new.count()) == (2, 3)
    want = {i: i for i in range(100)} | {4: 7, None: 9, 200: 1}
    assert sorted(map(str, table.read().collect())) == sorted(str(Row(id=i, group=g)) for i, g in want.items())


def test_rows_dealt_out_by_home_are_stored_without_moving_again(spark, table):
    bronze = spark.createDataFrame([version(f"made up {i}", 0)[:8] for i in range(3)], BRONZE_TOURNAMENTS)
    dealt = upkeep.newest_versions(upkeep.with_origin(by_home(bronze, upkeep.id_home(), 16), "bronze"))
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    upkeep.build_current(table, bronze)
    assert [r["TournamentName"] for r in table.read().collect()] == ["made up 0"]


def test_many_runs_are_published_and_read_back_together(spark, data_dir, table):
    bronze = read_table(spark, f"{data_dir}/sf0.001", "tournaments").limit(40)
    # Made-up runs: each repeats the rows of the one before and adds some; runs 7 and 8 add none.
    new = bronze.withColumn("TournamentId", F.col("TournamentId") + 10**9)
    records = new.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("run_id")).where("TournamentId % 12 < IF(run_id IN (7, 8), 6, run_id)")
    records = records.withColumn("run_id", F.col("run_id").cast("long"))
    upkeep.build_silver(table, bronze)
    upkeep.publish_runs(table, records, [1, 2, 3, 99])
    upkeep.publish_runs(table, records, list(range(1, 13)))
    upkeep.publish_runs(table, records, list(range(1, 13)))
    assert table.loads() == {0: None} | {run: f"run {run}" for run in range(1, 13)}
    assert len({folder.split("/part=")[0] for folder in table.folders()}) == 3  # one for each write
    table.restore(2)
    ends = records.select("run_id", F.lit(None).cast("timestamp").alias("as_of")).distinct()
    got = {r["version"]: (r["row_count"], r["tournaments"]) for r in upkeep.silver_versions(table, ends).collect()}
    read = {v: table.read(v) for v in range(14)}
    assert got == {v: (rows.count(), rows.where("TournamentId IS NOT NULL").select("TournamentId").distinct().count()) for v, rows in read.items()}
    assert got[13] == got[2] != got[12] and got[7] == got[8] == got[6]


def test_parts_are_compared_without_moving_rows(spark):
    from prizelake.sources.versions import _digests
    part = F.lit("p")
    rows = lambda *values: _digests(spark.createDataFrame(list(values), "a int, b int"), part)
    assert rows((1, None), (2, 3)) == rows((2, 3), (1, None))
    assert rows((1, None)) != rows((None, 1))
    assert rows((1, 2)) != rows((1, 2), (1, 2))


def test_table_without_rows_keeps_its_columns(spark, table):
    table.build(numbers(spark, 0, 0), F.col("group"))
    assert table.read().columns == ["id", "group"] and table.read().isEmpty()
    assert table.extend(numbers(spark, 0, 3), F.col("group"), "id") == 3
    assert table.extend(numbers(spark, 0, 4), F.col("group"), "id") == 1


def test_facts_equal_a_rebuild_and_report_the_difference(source, table):
    bronze, records, genres = source
    batch = feed.bronze_rows(records)
    staged = lambda rows: stg_tournaments(tournaments_with_genre(silver_tournaments(rows), genres, "left"))
    upkeep.build_facts(table, silver_tournaments(bronze), genres)
    report = upkeep.refresh_facts(table, silver_tournaments(batch), genres).collect()
    sides = []
    for rows in (staged(bronze), staged(bronze.unionByName(batch))):
        facts = {}
        for name in ("fact_teams", "fact_individuals"):
            facts |= {(r["GameId"], r["StartDate"]): (name[5:], r) for r in fact(rows, name).collect()}
        sides.append(facts)
    for name in ("fact_teams", "fact_individuals"):
        assert rows_of(upkeep.stored_fact(table, name)) == rows_of(fact(staged(bronze.unionByName(batch)), name))
    old, new = sides
    want = {}
    for key in old.keys() | new.keys():
        (of, o), (nf, n) = old.get(key, (None, None)), new.get(key, (None, None))
        if (of, o) != (nf, n):
            change = "added" if o is None else "removed" if n is None else "changed"
            want[key] = (change, of, nf, o and o["TournamentId"], n and n["TournamentId"], o and o["TotalUSDPrize"], n and n["TotalUSDPrize"])
    assert len(report) == len(want) > 0 and {(r[0], r[1]): tuple(r)[2:] for r in report} == want
    version = table.version()
    assert upkeep.refresh_facts(table, silver_tournaments(batch), genres).isEmpty() and table.version() == version


def exact(row):
    return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row)


def expected_history(bronze, records):
    out = []
    fetched = {}
    for r in records:
        if r["TournamentId"] is not None:
            key = (r["fetched_at"], r["run_id"], r["request"], r["pos"])
            fetched.setdefault(r["TournamentId"], {}).setdefault(r["fetched_at"], []).append((key, exact(r[c] for c in BRONZE_COLUMNS)))
    versions = {}
    for tid, times in fetched.items():
        last = None
        for time in sorted(times):
            value = max(times[time], key=lambda x: x[0])[1]
            if value != last:
                versions.setdefault(tid, []).append((value, time))
            last = value
    for value in {exact(r[c] for c in BRONZE_COLUMNS) for r in bronze}:
        if value[0] is not None:
            out.append((*value, "bronze", None, versions[value[0]][0][1] if value[0] in versions else None))
    for opened in versions.values():
        for i, (value, time) in enumerate(opened):
            out.append((*value, "feed", time, opened[i + 1][1] if i + 1 < len(opened) else None))
    return sorted(out, key=str)


def test_history_equals_brute_force_in_any_order(source, table):
    bronze, records, _ = source
    upkeep.build_history(table, bronze)
    runs = sorted(r[0] for r in records.select("run_id").distinct().collect())
    for run in reversed(runs):  # the oldest responses land last
        upkeep.extend_history(table, records.where(F.col("run_id") == run))
    want = expected_history(bronze.collect(), records.collect())
    assert sorted((exact(r) for r in upkeep.versions_of(table.read()).collect()), key=str) == want
    version = table.version()
    upkeep.extend_history(table, records)
    assert table.version() == version


def version(name, second, pos=0):
    """A made-up feed record of tournament 1."""
    return (1, name, 5, "2026-01-01", "2026-01-02", "Town", 1, 10.0, datetime(2026, 12, 1, 0, 0, second), 1, 0, pos)


def test_returning_version_and_report_of_an_earlier_time(spark, table):
    bronze = spark.createDataFrame([version("old", 0)[:8]], BRONZE_TOURNAMENTS)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BRONZE_TOURNAMENTS)
    records = [version("a", 1), version("b", 3), version("b", 4), version("a", 6)]
    upkeep.build_history(table, bronze)
    upkeep.extend_history(table, spark.createDataFrame(records, f"{kinds}, fetched_at timestamp, run_id long, request long, pos int"))
    at = lambda second: [r["TournamentName"] for r in upkeep.as_of(table.read(), F.lit(datetime(2026, 12, 1, 0, 0, second))).collect()]
    assert [at(s) for s in (0, 1, 2, 3, 5, 6, 9)] == [["old"], ["a"], ["a"], ["b"], ["b"], ["a"], ["a"]]


def test_facts_are_built_from_silver_computed_once(spark, data_dir, table):
    folder = f"{data_dir}/sf0.001"
    silver = silver_tournaments(read_table(spark, folder, "tournaments"))
    rows, counter = counted(silver)
    upkeep.build_facts(table, rows, silver_genres(read_table(spark, folder, "genres")), homes=16)
    assert counter.value == silver.count()


def test_current_state_takes_updates_once(source, table):
    bronze, records, _ = source
    upkeep.build_current(table, bronze)
    half = F.col("request") % 200 == 0
    upkeep.merge_current(table, records.where(half))
    upkeep.merge_current(table, records.where(~half))
    by_time = sorted(records.where("TournamentId IS NOT NULL").collect(), key=lambda r: (r["fetched_at"], r["run_id"], r["request"], r["pos"]))
    want = {r["TournamentId"]: exact(r[c] for c in BRONZE_COLUMNS) for r in by_time}
    got = {r["TournamentId"]: (r["source"], exact(r[c] for c in BRONZE_COLUMNS)) for r in table.read().collect()}
    assert {tid: value for tid, (kind, value) in got.items() if kind == "feed"} == want
    assert got.keys() == want.keys() | {r[0] for r in bronze.select("TournamentId").collect()}
    version = table.version()
    upkeep.merge_current(table, records)
    assert table.version() == version and table.read().count() == len(got)


def test_fact_tournaments_holds_each_tournament_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = upkeep.fact_tournaments_job(spark, folder)
    genres = {}
    for r in silver_genres(read_table(spark, folder, "genres")).collect():
        genres.setdefault(r["GameId"], []).append((r["GameName"], r["Genre"]))
    rows = {r["TournamentId"]: r for r in out.collect()}
    state = {r["TournamentId"]: r for r in upkeep.tournament_upsert_merge_job(spark, folder).collect()}
    assert len(rows) == out.count() and rows.keys() == state.keys()
    for tid, r in rows.items():
        mine = genres.get(r["GameId"], [])
        assert r["Genres"] == sorted({g for _, g in mine}) and r["GameName"] == min((n for n, _ in mine), default=None)
        assert exact((r["Location"], r["TotalUSDPrize"])) == exact((state[tid]["Location"], state[tid]["TotalUSDPrize"]))
    assert spark.table("dev.fact_tournaments").count() == len(rows)


def test_silver_grows_in_place_to_a_rebuild(source, table):
    bronze, records, _ = source
    batch = feed.bronze_rows(records)
    upkeep.build_silver(table, bronze)
    first = set(table.folders())
    assert upkeep.append_silver(table, batch.unionByName(bronze.limit(50))) > 0
    assert first < set(table.folders())
    assert rows_of(table.read().drop("row_key")) == rows_of(silver_tournaments(bronze.unionByName(batch)))
    assert upkeep.append_silver(table, batch) == 0


def test_every_run_is_a_version_once(spark, data_dir, table):
    folder = f"{data_dir}/sf0.001"
    bronze, responses = read_table(spark, folder, "tournaments"), read_table(spark, folder, "feed_responses")
    records = feed.decode_records(responses)
    ends = {}
    for r in responses.select("run_id", "fetched_at").collect():
        ends[r["run_id"]] = max(ends.get(r["run_id"], r["fetched_at"]), r["fetched_at"])
    runs = sorted(ends, key=lambda run: (ends[run], run))
    want, before = [], 0
    for i in range(len(runs) + 1):
        rows = silver_tournaments(bronze.unionByName(feed.bronze_rows(records.where(F.col("run_id").isin(runs[:i])))))
        count = rows.count()
        run = runs[i - 1] if i else None
        want.append((i, run, ends.get(run), count, rows.where("TournamentId IS NOT NULL").select("TournamentId").distinct().count(), count - before))
        before = count
    assert sorted(map(tuple, upkeep.silver_versions_job(spark, folder).collect())) == want
    upkeep.build_silver(table, bronze)
    upkeep.publish_runs(table, records, runs[:1])
    upkeep.publish_runs(table, records, runs[:1])
    assert table.version() == 1
