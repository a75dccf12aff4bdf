"""Genre enrichment joins.

The genre table is keyed by game and holds a few rows per game (thousands of
games in all), so the planner broadcasts it under its size threshold and AQE
switches to a broadcast at run time when the filtered side turns out small;
no hint forces it, so a large genre table still gets a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from prizelake.schemas import GOLD_GAME_COLUMNS, GOLD_TOURNAMENT_COLUMNS


def tournaments_with_genre(tournaments: DataFrame, genres: DataFrame, how: str = "left") -> DataFrame:
    """Add ``GameName`` and ``Genre`` from the genre rows of the same game.
    A game listed under two genres doubles its tournaments."""
    g = genres.select("GameId", "GameName", "Genre")
    return tournaments.join(g, "GameId", how).select(*GOLD_TOURNAMENT_COLUMNS)


def games_with_genre(games: DataFrame, genres: DataFrame, how: str = "left") -> DataFrame:
    """Add only ``Genre``; the game keeps the name the lookup gave it."""
    g = genres.select("GameId", "Genre")
    return games.join(g, "GameId", how).select(*GOLD_GAME_COLUMNS)
