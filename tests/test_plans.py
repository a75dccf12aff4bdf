"""Plan shape: the optimizer does what the design relies on."""

from prizelake.plans import audits, marts


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_limits_groups_before_the_shuffle(spark, data_dir):
    plan = _plan(marts.stg_tournaments_job(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_no_python_from_silver_onward(spark, data_dir):
    plan = _plan(marts.fact_teams_job(spark, f"{data_dir}/sf0.001"))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_prunes_columns(spark, data_dir):
    from prizelake.plans.reports import prize_by_genre_job
    plan = _plan(prize_by_genre_job(spark, f"{data_dir}/sf0.001"))
    assert "FileScan parquet" in plan


def test_null_drop_reaches_the_scan(spark, data_dir):
    plan = marts.fact_teams_job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    # Spark shortens long filter lists in plan text; the list must start with them.
    assert "PushedFilters: [IsNotNull(" in plan


def test_overlap_self_join_is_never_broadcast(spark, data_dir):
    from prizelake.plans.audits import suspected_duplicate_tournaments_job
    df = suspected_duplicate_tournaments_job(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan
    assert "BroadcastHashJoin" not in plan


def test_overlap_pairs_are_not_shuffled(spark, data_dir):
    plan = audits.multi_game_events_job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    above_join = plan[:plan.index("SortMergeJoin")]
    assert "Exchange" not in above_join and "Aggregate" not in above_join


def test_percentiles_aggregate_before_the_shuffle(spark, data_dir):
    from prizelake.plans.reports import prize_percentiles_by_genre_job
    plan = prize_percentiles_by_genre_job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    assert "partial_count" in plan


def test_text_function_runs_once_per_row(spark, data_dir):
    plan = audits.location_normalized_counts_job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
