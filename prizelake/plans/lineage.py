"""Where tournaments go on their way from bronze to the fact tables, and how games
and series of tournaments last over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prizelake.functions.text import normalize_key
from prizelake.plans.marts import FACT_TEAMPLAY, STG_TOURNAMENTS_DUCKDB_SQL, stg_tournaments_job
from prizelake.plans.silver import SILVER_TOURNAMENTS_DUCKDB_SQL, silver_tournaments_job
from prizelake.sources.feed import BRONZE_COLUMNS
from prizelake.sources.tables import read_table

#: The first year with complete data; earlier dates are typing errors.
FIRST_YEAR = 1998

_NAMED = sorted(c for c in BRONZE_COLUMNS if c != "TournamentId")
# What is known of an id, one bit each, behind the bits of its missing columns.
_COMPLETE, _STAGED, _FACTS = (1 << (len(_NAMED) + i) for i in range(3))


def tournament_fate(bronze: DataFrame, staged: DataFrame) -> DataFrame:
    """Per tournament id, the fact table it reaches or the stage that loses it, and its
    columns with missing values.

    Every row of both tables gives its id a set of bits, so one aggregation decides."""
    def missing(column: str):
        lost = F.col(column).isNull()
        return lost | F.isnan(column) if column == "TotalUSDPrize" else lost

    bits = F.lit(0)
    for i, column in enumerate(_NAMED):
        bits = bits + F.when(missing(column), 1 << i).otherwise(0)
    given = bronze.where("TournamentId IS NOT NULL").select("TournamentId", F.when(bits == 0, _COMPLETE).otherwise(bits).alias("bits"))
    reached = F.lit(_STAGED)
    for i, flag in enumerate(FACT_TEAMPLAY.values()):
        reached = reached + F.when(F.col("Teamplay") == flag, _FACTS << i).otherwise(0)
    stages = staged.where("TournamentId IS NOT NULL").select("TournamentId", reached.alias("bits"))
    known = given.unionByName(stages).groupBy("TournamentId").agg(F.bit_or("bits").alias("bits"))

    has = lambda bit: F.col("bits").bitwiseAND(bit) != 0
    outcome = F.when(has(_FACTS), list(FACT_TEAMPLAY)[0]).when(has(_FACTS << 1), list(FACT_TEAMPLAY)[1])
    outcome = (outcome.when(has(_STAGED), "invalid_teamplay").when(~has(_COMPLETE), "incomplete")
               .when(F.col("TournamentId").try_cast("int").isNull(), "id_out_of_range").otherwise("collapsed"))
    columns = F.array_compact(F.array(*[F.when(has(1 << i), c) for i, c in enumerate(_NAMED)]))
    return known.select("TournamentId", outcome.alias("outcome"), columns.alias("missing_columns"))


def tournament_fate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every bronze tournament."""
    return tournament_fate(read_table(spark, source_dir, "tournaments"), stg_tournaments_job(spark, source_dir))


def _since_start(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("GameId").isNotNull() & (F.year("StartDate") >= FIRST_YEAR)).withColumn("year", F.year("StartDate"))


def game_cohort_retention(silver: DataFrame) -> DataFrame:
    """Of the games that debuted in a year, how many held tournaments each year after."""
    games = _since_start(silver).groupBy("GameId").agg(F.min("year").alias("debut_year"), F.collect_set("year").alias("years"))
    ages = games.select("debut_year", F.explode("years").alias("year"))
    active = ages.groupBy("debut_year", (F.col("year") - F.col("debut_year")).alias("age")).agg(F.count(F.lit(1)).alias("active_games"))
    cohorts = games.groupBy("debut_year").agg(F.count(F.lit(1)).alias("cohort_games"))
    return active.join(cohorts, "debut_year").select(
        "debut_year", "age", "cohort_games", "active_games", (F.col("active_games") / F.col("cohort_games")).alias("retention"))


def game_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly retention of games by the year of their first tournament."""
    return game_cohort_retention(silver_tournaments_job(spark, source_dir))


def recurring_series(silver: DataFrame) -> DataFrame:
    """Names that a game's tournaments bear in several years, digits left out, with the
    prize money of the first and the last year.  A tournament sent in several
    versions counts once a year, with its largest prize."""
    named = (_since_start(silver).where("TournamentId IS NOT NULL")
             .withColumn("series_key", normalize_key(F.regexp_replace("TournamentName", "[0-9]", ""))).where("series_key != ''"))
    series = ["GameId", "series_key"]
    held = named.groupBy(*series, "year", "TournamentId").agg(F.max("TotalUSDPrize").cast("double").alias("prize"))
    # The ids of a series are counted where they first occur, the years by their sums.
    first = held.groupBy(*series, "TournamentId").agg(F.min("year").alias("year")).groupBy(*series, "year").agg(F.count(F.lit(1)).alias("new"))
    yearly = held.groupBy(*series, "year").agg(F.sum("prize").alias("prize")).join(first, [*series, "year"], "left")
    return (yearly.groupBy(*series).agg(
        F.count(F.lit(1)).alias("years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.sum("new").alias("tournaments"), F.min_by("prize", "year").alias("first_prize"), F.max_by("prize", "year").alias("last_prize"))
        .where("years > 1"))


def recurring_series_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tournament series that recur over the years, with their prize development."""
    return recurring_series(silver_tournaments_job(spark, source_dir))


# Check SQL (DuckDB dialect).
_DUCK_MISSING = ", ".join(
    f"CASE WHEN bool_or({c} IS NULL{' OR isnan(TotalUSDPrize)' if c == 'TotalUSDPrize' else ''}) THEN '{c}' END" for c in _NAMED)
_DUCK_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in _NAMED) + " AND NOT isnan(TotalUSDPrize)"

TOURNAMENT_FATE_DUCKDB_SQL = f"""
WITH s AS ({STG_TOURNAMENTS_DUCKDB_SQL}), v AS ({SILVER_TOURNAMENTS_DUCKDB_SQL})
SELECT t.TournamentId,
  CASE WHEN t.TournamentId IN (SELECT TournamentId FROM s WHERE Teamplay = 1 AND TournamentId IS NOT NULL) THEN 'fact_teams'
       WHEN t.TournamentId IN (SELECT TournamentId FROM s WHERE Teamplay = 0 AND TournamentId IS NOT NULL) THEN 'fact_individuals'
       WHEN t.TournamentId IN (SELECT TournamentId FROM s WHERE TournamentId IS NOT NULL) THEN 'invalid_teamplay'
       WHEN t.TournamentId IN (SELECT TournamentId FROM v WHERE TournamentId IS NOT NULL) THEN 'collapsed'
       WHEN TRY_CAST(t.TournamentId AS INTEGER) IS NULL AND bool_or({_DUCK_COMPLETE}) THEN 'id_out_of_range'
       ELSE 'incomplete' END AS outcome,
  list_filter([{_DUCK_MISSING}], lambda x: x IS NOT NULL) AS missing_columns
FROM tournaments t GROUP BY t.TournamentId
"""

GAME_COHORT_RETENTION_DUCKDB_SQL = f"""
WITH y AS (SELECT DISTINCT GameId, year(StartDate)::INTEGER AS y FROM ({SILVER_TOURNAMENTS_DUCKDB_SQL})
           WHERE GameId IS NOT NULL AND year(StartDate) >= {FIRST_YEAR}),
d AS (SELECT GameId, y, min(y) OVER (PARTITION BY GameId) AS debut FROM y)
SELECT debut, y - debut AS age, c.n AS cohort_games, count(*) AS active_games, count(*) / c.n AS retention
FROM d JOIN (SELECT debut, count(DISTINCT GameId) AS n FROM d GROUP BY debut) c USING (debut) GROUP BY debut, age, c.n
"""

CHECK_SQL = {
    "tournament_fate": TOURNAMENT_FATE_DUCKDB_SQL,
    "game_cohort_retention": GAME_COHORT_RETENTION_DUCKDB_SQL,
}
