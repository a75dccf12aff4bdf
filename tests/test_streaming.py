"""Feed stream: stop and restart lose and repeat nothing."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from prizelake.sources import feed
from prizelake.sources.tables import read_table
from prizelake.streaming import alerts, feed_stream


def _land(spark, responses, landing, slices, total=5):
    ranked = responses.withColumn("_s", F.ntile(total).over(Window.orderBy("fetched_at", "run_id", "request")))
    for i in slices:
        ranked.where(F.col("_s") == i + 1).drop("_s").coalesce(1).write.mode("append").parquet(landing)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def test_stream_resume_equals_batch(spark, data_dir, scratch_dir):
    responses = read_table(spark, f"{data_dir}/sf0.001", "feed_responses")
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _land(spark, responses, landing, range(0, 2))
    feed_stream.run_feed_stream(spark, landing, out, ckpt)
    first_part = feed_stream.ingested_records(spark, out).count()
    _land(spark, responses, landing, range(2, 5))
    feed_stream.run_feed_stream(spark, landing, out, ckpt)
    got = sorted((tuple(r) for r in feed_stream.ingested_records(spark, out).collect()), key=_key)
    exp = sorted((tuple(r) for r in feed.bronze_rows(feed.decode_records(responses)).collect()), key=_key)
    assert 0 < first_part <= len(exp)
    assert got == exp
    feed_stream.run_feed_stream(spark, landing, out, ckpt)
    assert feed_stream.ingested_records(spark, out).count() == len(exp)

    seen = feed_stream.first_seen(spark, out)
    assert seen.count() == seen.select("TournamentId").distinct().count()
    records = feed.decode_records(responses).where("TournamentId IS NOT NULL")
    firsts = records.groupBy("TournamentId").agg(F.min(F.struct("fetched_at", "pos")).alias("m"))
    exp_ids = {(r.TournamentId, r.m.fetched_at) for r in firsts.collect()}
    assert {(r.TournamentId, r.first_fetched_at) for r in seen.collect()} == exp_ids

    intake = {r.day: r for r in feed_stream.daily_intake(spark, out).collect()}
    assert sum(r.attempts for r in intake.values()) == responses.count()
    assert sum(r.records for r in intake.values()) == len(exp)
    assert sum(r.first_seen for r in intake.values()) == len(exp_ids)


def test_one_trigger_takes_files_that_landed_side_by_side(spark, data_dir, scratch_dir):
    responses = read_table(spark, f"{data_dir}/sf0.001", "feed_responses")
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    responses.repartition(3).write.parquet(landing)
    alerts.run_failure_alerts(spark, landing, out, ckpt, None)
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 1
    assert alerts.alert_board(spark, out).agg(F.sum("attempts")).first()[0] == responses.count()


def test_failure_alerts_equal_batch(spark, data_dir, scratch_dir):
    responses = read_table(spark, f"{data_dir}/sf0.001", "feed_responses")
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _land(spark, responses, landing, range(0, 3))
    alerts.run_failure_alerts(spark, landing, out, ckpt)
    _land(spark, responses, landing, range(3, 5))
    alerts.run_failure_alerts(spark, landing, out, ckpt)
    got = {(r.run_id, r.window_start): (r.attempts, r.failures) for r in alerts.alert_board(spark, out).collect()}
    batch = (responses.groupBy("run_id", F.window("fetched_at", "10 minutes").start.alias("ws"))
                      .agg(F.count(F.lit(1)).alias("a"), F.count_if(F.col("status") != 200).alias("f")))
    assert got == {(r.run_id, r.ws): (r.a, r.f) for r in batch.collect()}


def test_monthly_board_equals_batch(spark, data_dir, scratch_dir):
    from prizelake.functions.dates import strict_date, utc_date
    responses = read_table(spark, f"{data_dir}/sf0.01", "feed_responses")
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _land(spark, responses, landing, range(0, 2))
    feed_stream.run_feed_stream(spark, landing, out, ckpt)
    _land(spark, responses, landing, range(2, 5))
    feed_stream.run_feed_stream(spark, landing, out, ckpt)
    got = {(r.month, r.Teamplay): (r.tournaments, round(r.prize_usd or 0.0, 4))
           for r in feed_stream.monthly_prize_board(spark, out).collect()}
    # The same computation on the whole table at once.
    records = feed.decode_records(responses).where("TournamentId IS NOT NULL")
    firsts = records.groupBy("TournamentId").agg(F.min(F.struct("fetched_at", "pos", *feed.BRONZE_COLUMNS)).alias("r"))
    start = strict_date("r.StartDate")
    dated = firsts.where(start.isNotNull()).where(F.datediff(utc_date("r.fetched_at"), start) <= 60)
    batch = dated.groupBy(F.trunc(start, "month").alias("m"), F.col("r.Teamplay").alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("r.TotalUSDPrize").alias("p"))
    assert got == {(r.m, r.t): (r.n, round(r.p or 0.0, 4)) for r in batch.collect()}
    late = feed_stream.late_records(spark, out)
    assert late.where(F.col("days_late") <= 60).count() == 0


def test_unreadable_progress_fails(spark, data_dir, scratch_dir):
    import os

    import pytest
    responses = read_table(spark, f"{data_dir}/sf0.001", "feed_responses")
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _land(spark, responses, landing, range(0, 2))
    feed_stream.run_feed_stream(spark, landing, out, ckpt)
    offsets = sorted(os.listdir(f"{ckpt}/offsets"), key=lambda n: int(n) if n.isdigit() else -1)
    latest = [n for n in offsets if n.isdigit()][-1]
    # Deliberately corrupted progress file, made up for the test.
    with open(f"{ckpt}/offsets/{latest}", "w") as fh:
        fh.write("not a progress record\n")
    _land(spark, responses, landing, range(2, 5))
    with pytest.raises(Exception):
        feed_stream.run_feed_stream(spark, landing, out, ckpt)
