"""Gold layer: silver tables enriched with the game's genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prizelake.operators.enrich import games_with_genre, tournaments_with_genre
from prizelake.plans.silver import (
    SILVER_GAMES_DUCKDB_SQL, SILVER_GENRES_DUCKDB_SQL, SILVER_TOURNAMENTS_DUCKDB_SQL,
    silver_games_job, silver_genres_job, silver_tournaments_job)


def gold_tournaments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every silver tournament with the genre rows of its game (left join)."""
    return tournaments_with_genre(silver_tournaments_job(spark, source_dir),
                                  silver_genres_job(spark, source_dir), "left")


def gold_games_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every silver game with the genre rows of its game (left join)."""
    return games_with_genre(silver_games_job(spark, source_dir),
                            silver_genres_job(spark, source_dir), "left")


def tournaments_inner_genre_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver tournaments of games that have a genre."""
    return tournaments_with_genre(silver_tournaments_job(spark, source_dir),
                                  silver_genres_job(spark, source_dir), "inner")


def games_inner_genre_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver games that have a genre."""
    return games_with_genre(silver_games_job(spark, source_dir),
                            silver_genres_job(spark, source_dir), "inner")


# Check SQL (DuckDB dialect) for the joined tables.

_GOLD_T_COLS = ("t.GameId, t.TournamentId, t.TournamentName, t.StartDate, t.EndDate, t.Location, "
                "t.Teamplay, t.TotalUSDPrize, g.GameName, g.Genre")
_GOLD_G_COLS = "m.GameId, m.GameName, m.TotalUSDPrize, m.TotalTournaments, m.TotalPlayers, g.Genre"

GOLD_TOURNAMENTS_DUCKDB_SQL = f"""
SELECT {_GOLD_T_COLS} FROM ({SILVER_TOURNAMENTS_DUCKDB_SQL}) t
LEFT JOIN ({SILVER_GENRES_DUCKDB_SQL}) g ON t.GameId = g.GameId
"""
TOURNAMENTS_INNER_GENRE_DUCKDB_SQL = f"""
SELECT {_GOLD_T_COLS} FROM ({SILVER_TOURNAMENTS_DUCKDB_SQL}) t
JOIN ({SILVER_GENRES_DUCKDB_SQL}) g ON t.GameId = g.GameId
"""
GOLD_GAMES_DUCKDB_SQL = f"""
SELECT {_GOLD_G_COLS} FROM ({SILVER_GAMES_DUCKDB_SQL}) m
LEFT JOIN ({SILVER_GENRES_DUCKDB_SQL}) g ON m.GameId = g.GameId
"""
GAMES_INNER_GENRE_DUCKDB_SQL = f"""
SELECT {_GOLD_G_COLS} FROM ({SILVER_GAMES_DUCKDB_SQL}) m
JOIN ({SILVER_GENRES_DUCKDB_SQL}) g ON m.GameId = g.GameId
"""
