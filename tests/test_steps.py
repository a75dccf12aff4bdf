"""Single steps that run alone over the landed tables, recomputed in plain Python."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from prizelake.plans import gold, marts, silver, steps
from prizelake.schemas import STAGING_CHECKS, SURROGATE_NULL
from prizelake.sources.sinks import Lake


def test_select_columns(spark, data_dir):
    rows = silver.silver_genres_job(spark, f"{data_dir}/odd").collect()
    out = steps.select_columns_job(spark, f"{data_dir}/odd")
    assert out.columns == ["GameId", "Genre"]
    assert Counter(map(tuple, out.collect())) == Counter((r["GameId"], r["Genre"]) for r in rows)


def test_check_unique_and_not_null(spark, data_dir):
    folder = f"{data_dir}/odd"
    models = {"stg_tournaments": marts.stg_tournaments_job(spark, folder).collect(), "stg_games": marts.stg_games_job(spark, folder).collect()}
    repeated, nulls = set(), set()
    for c in STAGING_CHECKS:
        values = Counter(r[c.column_name] for r in models[c.model])
        if c.check_name == "unique":
            repeated |= {(c.model, c.column_name, str(v), n) for v, n in values.items() if v is not None and n > 1}
        else:
            nulls.add((c.model, c.column_name, values[None]))
    assert {tuple(r) for r in steps.check_unique_job(spark, folder).collect()} == repeated and repeated
    assert {tuple(r) for r in steps.check_not_null_job(spark, folder).collect()} == nulls and any(n for *_, n in nulls)


def test_surrogate_keys(spark, data_dir):
    text = lambda v: SURROGATE_NULL if v is None else f"{v:%Y-%m-%d}".zfill(10) if hasattr(v, "year") else str(v)
    groups = {(r["GameId"], r["StartDate"]) for r in gold.gold_tournaments_job(spark, f"{data_dir}/odd").collect()}
    want = {(*g, hashlib.md5("-".join(map(text, g)).encode()).hexdigest()) for g in groups}
    assert {tuple(r) for r in steps.surrogate_key_job(spark, f"{data_dir}/odd").collect()} == want
    assert any(None in g for g in groups)


def test_run_limit_takes_whole_staged_rows(spark, data_dir):
    staged = {tuple(r) for r in marts.stg_tournaments_job(spark, f"{data_dir}/odd").collect()}
    limited = [tuple(r) for r in steps.test_run_limit_job(spark, f"{data_dir}/odd").collect()]
    assert len(limited) == len(set(limited)) == min(100, len(staged)) and set(limited) <= staged


def test_titles_and_links_pair_up_to_the_shorter_list(spark, data_dir):
    want = set()
    for r in steps._lists(spark, f"{data_dir}/odd").collect():
        want |= {(r["page_id"], i, *pair) for i, pair in enumerate(zip(r["titles"], r["ids"]))}
    assert {tuple(r) for r in steps.array_slice_zip_job(spark, f"{data_dir}/odd").collect()} == want and want


def test_fixed_number_of_output_files(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    rows = spark.range(1000).repartition(7).withColumn("text", F.col("id").cast("string"))
    for files in (1, 3):
        lake.overwrite(rows, "silver", "numbers", files=files)
        out = lake.read("silver", "numbers")
        assert len(out.inputFiles()) == files and out.count() == 1000
