"""Queries against check SQL evaluated by DuckDB over the same tables."""

import pytest

from prizelake.plans import audits, gold, ingest, lineage, marts, reports, silver, steps
from tests.helpers import duck_rows, rows_of

CASES = [
    ("silver_tournaments", silver.silver_tournaments_job, silver.SILVER_TOURNAMENTS_DUCKDB_SQL),
    ("silver_games", silver.silver_games_job, silver.SILVER_GAMES_DUCKDB_SQL),
    ("silver_genres", silver.silver_genres_job, silver.SILVER_GENRES_DUCKDB_SQL),
    ("gold_tournaments", gold.gold_tournaments_job, gold.GOLD_TOURNAMENTS_DUCKDB_SQL),
    ("gold_games", gold.gold_games_job, gold.GOLD_GAMES_DUCKDB_SQL),
    ("tournaments_inner_genre", gold.tournaments_inner_genre_job, gold.TOURNAMENTS_INNER_GENRE_DUCKDB_SQL),
    ("games_inner_genre", gold.games_inner_genre_job, gold.GAMES_INNER_GENRE_DUCKDB_SQL),
    ("stg_tournaments", marts.stg_tournaments_job, marts.STG_TOURNAMENTS_DUCKDB_SQL),
    ("stg_games", marts.stg_games_job, marts.STG_GAMES_DUCKDB_SQL),
    ("fact_teams", marts.fact_teams_job, marts.FACT_TEAMS_DUCKDB_SQL),
    ("fact_individuals", marts.fact_individuals_job, marts.FACT_INDIVIDUALS_DUCKDB_SQL),
    ("preview_top_k", marts.preview_top_k_job, marts.PREVIEW_TOP_K_DUCKDB_SQL),
] + [(name, getattr(reports, f"{name}_job"), sql) for name, sql in reports.CHECK_SQL.items()] \
  + [(name, getattr(audits, f"{name}_job"), sql) for name, sql in audits.CHECK_SQL.items()] \
  + [(name, getattr(steps, f"{name}_job"), sql) for name, sql in steps.CHECK_SQL.items()] \
  + [(name, getattr(ingest, f"{name}_job"), sql) for name, sql in ingest.CHECK_SQL.items()] \
  + [(name, getattr(lineage, f"{name}_job"), sql) for name, sql in lineage.CHECK_SQL.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_check_sql(spark, data_dir, folder, name, job, sql):
    table_dir = f"{data_dir}/{folder}"
    assert rows_of(job(spark, table_dir)) == duck_rows(table_dir, sql)
