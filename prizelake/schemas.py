"""Schemas, type maps, repair rules and the declared data quality checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Bronze tables keep the source's mixed-case column names and 64-bit ids.
BRONZE_TOURNAMENTS = T.StructType([
    T.StructField("TournamentId", T.LongType()),
    T.StructField("TournamentName", T.StringType()),
    T.StructField("GameId", T.LongType()),
    T.StructField("StartDate", T.StringType()),
    T.StructField("EndDate", T.StringType()),
    T.StructField("Location", T.StringType()),
    T.StructField("Teamplay", T.LongType()),
    T.StructField("TotalUSDPrize", T.DoubleType()),
])

BRONZE_GAMES = T.StructType([
    T.StructField("GameId", T.LongType()),
    T.StructField("GameName", T.StringType()),
    T.StructField("TotalPlayers", T.LongType()),
    T.StructField("TotalTournaments", T.LongType()),
    T.StructField("TotalUSDPrize", T.DoubleType()),
])

BRONZE_GENRES = T.StructType([
    T.StructField("GameId", T.LongType()),
    T.StructField("GameName", T.StringType()),
    T.StructField("Genre", T.StringType()),
])

# Landed responses: one row per HTTP attempt.
FEED_RESPONSES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("request", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

LOOKUP_RESPONSES = T.StructType([
    T.StructField("request", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

GENRE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

BRONZE_SCHEMAS = {
    "tournaments": BRONZE_TOURNAMENTS,
    "games": BRONZE_GAMES,
    "genres": BRONZE_GENRES,
    "feed_responses": FEED_RESPONSES,
    "lookup_responses": LOOKUP_RESPONSES,
    "genre_pages": GENRE_PAGES,
}

# Silver column order and target types.  Money is a 32-bit float, as the
# warehouse layer declares it; the staging layer widens it back to double.
SILVER_TYPES = {
    "tournaments": [
        ("EndDate", "date"), ("GameId", "int"), ("Location", "string"),
        ("StartDate", "date"), ("Teamplay", "int"), ("TotalUSDPrize", "float"),
        ("TournamentId", "int"), ("TournamentName", "string"),
    ],
    "games": [
        ("GameId", "int"), ("GameName", "string"), ("TotalPlayers", "int"),
        ("TotalTournaments", "int"), ("TotalUSDPrize", "float"),
    ],
    "genres": [
        ("GameName", "string"), ("Genre", "string"), ("GameId", "int"),
    ],
}

GOLD_TOURNAMENT_COLUMNS = [
    "GameId", "TournamentId", "TournamentName", "StartDate", "EndDate", "Location",
    "Teamplay", "TotalUSDPrize", "GameName", "Genre",
]
GOLD_GAME_COLUMNS = ["GameId", "GameName", "TotalUSDPrize", "TotalTournaments", "TotalPlayers", "Genre"]


@dataclass(frozen=True)
class RepairRule:
    """Set ``column`` to ``replacement`` where it equals ``bad_value`` and every
    column in ``when_equal`` holds the given value."""
    column: str
    bad_value: str
    replacement: str
    when_equal: tuple[tuple[str, object], ...] = ()


# The feed's known year typo: game 785 has start dates written 0202 for 2022.
DEFAULT_REPAIRS = {
    "tournaments": [RepairRule("StartDate", "0202-05-07", "2022-05-07", (("GameId", 785),))],
    "games": [],
    "genres": [],
}


@dataclass(frozen=True)
class Check:
    model: str
    column_name: str
    check_name: str  # 'unique' or 'not_null'
    severity: str = "warn"


# The warn-only checks declared on the two staging models, in declared order.
STAGING_CHECKS = (
    [Check("stg_tournaments", "GameId", "unique"), Check("stg_tournaments", "TournamentId", "unique")]
    + [Check("stg_tournaments", c, "not_null") for c in (
        "GameId", "TournamentId", "TournamentName", "StartDate", "EndDate", "Location",
        "Teamplay", "TotalUSDPrize", "GameName", "Genre")]
    + [Check("stg_games", "GameId", "unique")]
    + [Check("stg_games", c, "not_null") for c in (
        "GameId", "GameName", "TotalUSDPrize", "TotalTournaments", "TotalPlayers", "Genre")]
)

# The text written for a null inside a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"
