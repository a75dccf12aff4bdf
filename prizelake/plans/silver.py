"""Silver layer: bronze tables cleaned and typed.

Order matters: rows with a null (or NaN money) are dropped and exact repeats
removed *before* the repair and the casts, so a value that fails a cast leaves
a null in silver and rows made equal by a cast all stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prizelake.operators.cleaning import clean_table
from prizelake.schemas import BRONZE_TOURNAMENTS, DEFAULT_REPAIRS, SILVER_TYPES
from prizelake.session import new_run_dir
from prizelake.sources.sinks import csv_export, read_csv_export
from prizelake.sources.tables import read_table


def silver_table(bronze: DataFrame, table: str, repairs=None) -> DataFrame:
    rules = DEFAULT_REPAIRS[table] if repairs is None else repairs
    return clean_table(bronze, SILVER_TYPES[table], rules)


def silver_tournaments(bronze: DataFrame, repairs=None) -> DataFrame:
    return silver_table(bronze, "tournaments", repairs)


def silver_games(bronze: DataFrame) -> DataFrame:
    return silver_table(bronze, "games")


def silver_genres(bronze: DataFrame) -> DataFrame:
    return silver_table(bronze, "genres")


def silver_tournaments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, typed tournaments of the bronze table in ``source_dir``."""
    return silver_tournaments(read_table(spark, source_dir, "tournaments"))


def silver_games_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, typed games of the bronze table in ``source_dir``."""
    return silver_games(read_table(spark, source_dir, "games"))


def silver_genres_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, typed genres of the bronze table in ``source_dir``."""
    return silver_genres(read_table(spark, source_dir, "genres"))


# Check SQL (DuckDB dialect) stating the silver results independently of
# the operators above; tests compare the jobs with it.
def _duck_date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND substr({c}, 1, 4) <> '0000' THEN TRY_CAST({c} AS DATE) END")


SILVER_TOURNAMENTS_DUCKDB_SQL = f"""
WITH kept AS (
  SELECT DISTINCT EndDate, GameId, Location, StartDate, Teamplay, TotalUSDPrize, TournamentId, TournamentName
  FROM tournaments
  WHERE EndDate IS NOT NULL AND GameId IS NOT NULL AND Location IS NOT NULL AND StartDate IS NOT NULL
    AND Teamplay IS NOT NULL AND TotalUSDPrize IS NOT NULL AND NOT isnan(TotalUSDPrize)
    AND TournamentId IS NOT NULL AND TournamentName IS NOT NULL
), repaired AS (
  SELECT * REPLACE (CASE WHEN StartDate = '0202-05-07' AND GameId = 785 THEN '2022-05-07'
                         ELSE StartDate END AS StartDate)
  FROM kept
)
SELECT {_duck_date('EndDate')} AS EndDate, TRY_CAST(GameId AS INTEGER) AS GameId, Location,
       {_duck_date('StartDate')} AS StartDate, TRY_CAST(Teamplay AS INTEGER) AS Teamplay,
       CAST(TotalUSDPrize AS FLOAT) AS TotalUSDPrize, TRY_CAST(TournamentId AS INTEGER) AS TournamentId,
       TournamentName
FROM repaired
"""

SILVER_GAMES_DUCKDB_SQL = """
SELECT TRY_CAST(GameId AS INTEGER) AS GameId, GameName, TRY_CAST(TotalPlayers AS INTEGER) AS TotalPlayers,
       TRY_CAST(TotalTournaments AS INTEGER) AS TotalTournaments, CAST(TotalUSDPrize AS FLOAT) AS TotalUSDPrize
FROM (SELECT DISTINCT GameId, GameName, TotalPlayers, TotalTournaments, TotalUSDPrize FROM games
      WHERE GameId IS NOT NULL AND GameName IS NOT NULL AND TotalPlayers IS NOT NULL
        AND TotalTournaments IS NOT NULL AND TotalUSDPrize IS NOT NULL AND NOT isnan(TotalUSDPrize))
"""

SILVER_GENRES_DUCKDB_SQL = """
SELECT GameName, Genre, TRY_CAST(GameId AS INTEGER) AS GameId
FROM (SELECT DISTINCT GameName, Genre, GameId FROM genres
      WHERE GameName IS NOT NULL AND Genre IS NOT NULL AND GameId IS NOT NULL)
"""


def csv_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the three bronze tables as headed CSV below the shared folder
    and return the tournaments export read back with its bronze schema."""
    tables = {t: read_table(spark, source_dir, t) for t in ("tournaments", "games", "genres")}
    paths = csv_export(tables, new_run_dir(spark, "csv_export"))
    return read_csv_export(spark, paths["tournaments"], BRONZE_TOURNAMENTS)
