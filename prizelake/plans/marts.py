"""Marts: staging views and fact tables over the gold layer.

The staging models are written once as Spark SQL.  The same text builds the
DataFrame (with the gold DataFrame bound to ``{source}``) and the persistent
view in a target namespace (with ``{source}`` naming the published gold
table), so the view and the query can never drift apart.

Staging keeps one row per group with ``row_number() = 1``.  The order is
total over every column, so the survivor is the same on every run and the two
fact tables, which filter the same staged rows, are disjoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prizelake.plans.gold import (
    GOLD_GAMES_DUCKDB_SQL, GOLD_TOURNAMENTS_DUCKDB_SQL, gold_games_job, gold_tournaments_job)
from prizelake.schemas import SURROGATE_NULL

_NULL = f"'{SURROGATE_NULL}'"

# One row per (GameId, StartDate): the first by tournament id, then every
# other column, nulls last.  Different tournaments of one game on one day
# collapse into one row, as the warehouse model defines its grain.
STG_TOURNAMENTS_SQL = f"""
SELECT
  md5(concat_ws('-', coalesce(CAST(GameId AS STRING), {_NULL}),
                     coalesce(CAST(StartDate AS STRING), {_NULL}))) AS case_id,
  CAST(GameId AS BIGINT) AS GameId,
  CAST(TournamentId AS BIGINT) AS TournamentId,
  TournamentName,
  Location,
  CAST(Teamplay AS BIGINT) AS Teamplay,
  CAST(TotalUSDPrize AS DOUBLE) AS TotalUSDPrize,
  GameName,
  Genre,
  StartDate,
  EndDate
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY GameId, StartDate
    ORDER BY TournamentId ASC NULLS LAST, Genre ASC NULLS LAST, TournamentName ASC NULLS LAST,
             Location ASC NULLS LAST, Teamplay ASC NULLS LAST, TotalUSDPrize ASC NULLS LAST,
             GameName ASC NULLS LAST, EndDate ASC NULLS LAST) AS rn
  FROM {{source}}
)
WHERE rn = 1
"""

# One row per (GameId, GameName): the entry with the most tournaments wins.
STG_GAMES_SQL = f"""
SELECT
  md5(concat_ws('-', coalesce(CAST(GameId AS STRING), {_NULL}),
                     coalesce(CAST(GameName AS STRING), {_NULL}))) AS case_id,
  CAST(GameId AS BIGINT) AS GameId,
  CAST(TotalTournaments AS BIGINT) AS TotalTournaments,
  CAST(TotalPlayers AS BIGINT) AS TotalPlayers,
  CAST(TotalUSDPrize AS DOUBLE) AS TotalUSDPrize,
  GameName,
  Genre
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY GameId, GameName
    ORDER BY TotalTournaments DESC NULLS LAST, Genre ASC NULLS LAST,
             TotalPlayers ASC NULLS LAST, TotalUSDPrize ASC NULLS LAST) AS rn
  FROM {{source}}
)
WHERE rn = 1
"""

# Facts split the staged rows by the team flag; other flag values reach neither.
FACT_SQL = """
SELECT * FROM {source} WHERE Teamplay = {teamplay} ORDER BY StartDate DESC NULLS LAST
"""

FACT_TEAMPLAY = {"fact_teams": 1, "fact_individuals": 0}


def stg_tournaments(gold_tournaments: DataFrame) -> DataFrame:
    return gold_tournaments.sparkSession.sql(STG_TOURNAMENTS_SQL, source=gold_tournaments)


def stg_games(gold_games: DataFrame) -> DataFrame:
    return gold_games.sparkSession.sql(STG_GAMES_SQL, source=gold_games)


def fact(staged: DataFrame, name: str) -> DataFrame:
    """Staged rows of one team flag, newest first (nulls last)."""
    return staged.sparkSession.sql(FACT_SQL.replace("{teamplay}", str(FACT_TEAMPLAY[name])), source=staged)


def limited(staged: DataFrame, test_run: bool = False, limit: int = 100) -> DataFrame:
    """Test mode of a staging model: at most ``limit`` whole rows; off by default."""
    return staged.limit(limit) if test_run else staged


def stg_tournaments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of tournaments: one row per game and start date."""
    return stg_tournaments(gold_tournaments_job(spark, source_dir))


def stg_games_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of games: one row per game id and name."""
    return stg_games(gold_games_job(spark, source_dir))


def fact_teams_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team tournaments, newest first, with game and genre."""
    return fact(stg_tournaments_job(spark, source_dir), "fact_teams")


def fact_individuals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Individual tournaments, newest first, with game and genre."""
    return fact(stg_tournaments_job(spark, source_dir), "fact_individuals")


def both_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of both fact tables together, unordered: the input of the reports."""
    flags = ", ".join(str(v) for v in FACT_TEAMPLAY.values())
    return stg_tournaments_job(spark, source_dir).where(f"Teamplay IN ({flags})")


def staging_test_limit_job(spark: SparkSession, source_dir: str, test_run: bool = False) -> DataFrame:
    """The tournament staging view in its optional 100-row test mode."""
    return limited(stg_tournaments_job(spark, source_dir), test_run)


def preview_top_k(gold_tournaments: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` gold rows by tournament id, ties by every other column.
    ``orderBy().limit()`` plans as a top-k per partition then a merge, so no
    full sort happens."""
    order = ["TournamentId", "GameId", "TournamentName", "StartDate", "EndDate", "Location",
             "Teamplay", "TotalUSDPrize", "GameName", "Genre"]
    return gold_tournaments.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(k)


def preview_top_k_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview of the first 20 gold tournament rows by tournament id."""
    return preview_top_k(gold_tournaments_job(spark, source_dir))


# Check SQL (DuckDB dialect) for the staging models and facts.
_DUCK_NULL = f"'{SURROGATE_NULL}'"

STG_TOURNAMENTS_DUCKDB_SQL = f"""
SELECT md5(coalesce(CAST(GameId AS VARCHAR), {_DUCK_NULL}) || '-' ||
           coalesce(CAST(StartDate AS VARCHAR), {_DUCK_NULL})) AS case_id,
       CAST(GameId AS BIGINT) AS GameId, CAST(TournamentId AS BIGINT) AS TournamentId, TournamentName,
       Location, CAST(Teamplay AS BIGINT) AS Teamplay, CAST(TotalUSDPrize AS DOUBLE) AS TotalUSDPrize,
       GameName, Genre, StartDate, EndDate
FROM (
  SELECT *, row_number() OVER (PARTITION BY GameId, StartDate ORDER BY
    TournamentId ASC NULLS LAST, Genre ASC NULLS LAST, TournamentName ASC NULLS LAST, Location ASC NULLS LAST,
    Teamplay ASC NULLS LAST, TotalUSDPrize ASC NULLS LAST, GameName ASC NULLS LAST, EndDate ASC NULLS LAST) AS rn
  FROM ({GOLD_TOURNAMENTS_DUCKDB_SQL})
) WHERE rn = 1
"""

STG_GAMES_DUCKDB_SQL = f"""
SELECT md5(coalesce(CAST(GameId AS VARCHAR), {_DUCK_NULL}) || '-' ||
           coalesce(CAST(GameName AS VARCHAR), {_DUCK_NULL})) AS case_id,
       CAST(GameId AS BIGINT) AS GameId, CAST(TotalTournaments AS BIGINT) AS TotalTournaments,
       CAST(TotalPlayers AS BIGINT) AS TotalPlayers, CAST(TotalUSDPrize AS DOUBLE) AS TotalUSDPrize,
       GameName, Genre
FROM (
  SELECT *, row_number() OVER (PARTITION BY GameId, GameName ORDER BY
    TotalTournaments DESC NULLS LAST, Genre ASC NULLS LAST, TotalPlayers ASC NULLS LAST,
    TotalUSDPrize ASC NULLS LAST) AS rn
  FROM ({GOLD_GAMES_DUCKDB_SQL})
) WHERE rn = 1
"""

FACT_TEAMS_DUCKDB_SQL = f"SELECT * FROM ({STG_TOURNAMENTS_DUCKDB_SQL}) WHERE Teamplay = 1"
FACT_INDIVIDUALS_DUCKDB_SQL = f"SELECT * FROM ({STG_TOURNAMENTS_DUCKDB_SQL}) WHERE Teamplay = 0"
BOTH_FACTS_DUCKDB_SQL = f"SELECT * FROM ({STG_TOURNAMENTS_DUCKDB_SQL}) WHERE Teamplay IN (0, 1)"
PREVIEW_TOP_K_DUCKDB_SQL = f"""
SELECT * FROM ({GOLD_TOURNAMENTS_DUCKDB_SQL})
ORDER BY TournamentId NULLS LAST, GameId NULLS LAST, TournamentName NULLS LAST, StartDate NULLS LAST,
         EndDate NULLS LAST, Location NULLS LAST, Teamplay NULLS LAST, TotalUSDPrize NULLS LAST,
         GameName NULLS LAST, Genre NULLS LAST
LIMIT 20
"""
