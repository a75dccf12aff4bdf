"""Dashboard and trend reports over the fact tables and staged games.

All inputs are the rows of both facts (team and individual tournaments,
after the staging choice) unless stated otherwise.  Money sums are doubles
over the staged, float-widened prizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prizelake.functions.text import normalize_key
from prizelake.operators.intervals import day_sweep_peak
from prizelake.operators.ranking import nearest_rank_percentiles, running_totals, top_n_per_group
from prizelake.plans.marts import BOTH_FACTS_DUCKDB_SQL, STG_GAMES_DUCKDB_SQL, both_facts, stg_games_job

def _month():
    return F.trunc("StartDate", "month").alias("month")


def _year():
    return F.year("StartDate").alias("year")


def monthly_prize_trend(facts: DataFrame) -> DataFrame:
    return (facts.groupBy(_month(), "Teamplay")
                 .agg(F.count(F.lit(1)).alias("tournaments"), F.sum("TotalUSDPrize").alias("prize_usd")))


def prize_by_genre(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("Genre")
                 .agg(F.count(F.lit(1)).alias("tournaments"), F.countDistinct("GameId").alias("games"),
                      F.sum("TotalUSDPrize").alias("prize_usd")))


def top_games_by_prize(staged_games: DataFrame, k: int = 10) -> DataFrame:
    """The first k staged games by site prize.  The global order runs as a
    top-k (``TakeOrderedAndProject``); only the k survivors are numbered."""
    order = [F.col("TotalUSDPrize").desc_nulls_last(), F.col("GameId").asc_nulls_last(),
             F.col("GameName").asc_nulls_last()]
    top = staged_games.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "GameId", "GameName", "Genre", "TotalUSDPrize", "TotalTournaments")


def prize_percentiles_by_genre(facts: DataFrame) -> DataFrame:
    return nearest_rank_percentiles(facts, ["Genre"], "TotalUSDPrize", {"p50": 50, "p90": 90, "p99": 99})


def prize_histogram(facts: DataFrame) -> DataFrame:
    p = F.col("TotalUSDPrize")
    bucket = F.when(p >= 1, F.floor(F.log10(p))).otherwise(F.lit(-1)).cast("int")
    return (facts.where(p.isNotNull()).groupBy(bucket.alias("bucket"), "Teamplay")
                 .agg(F.count(F.lit(1)).alias("tournaments"), F.sum(p).alias("prize_usd")))


def prize_concentration_by_year(facts: DataFrame) -> DataFrame:
    per_game = (facts.where(F.col("StartDate").isNotNull() & F.col("GameId").isNotNull())
                     .groupBy(_year(), "GameId").agg(F.sum("TotalUSDPrize").alias("g")))
    yearly = (per_game.groupBy("year").agg(
        F.sum("g").alias("prize_usd"), F.count(F.lit(1)).alias("games"),
        F.min(F.struct((-F.col("g")).alias("neg"), F.col("GameId").alias("id"))).alias("top"),
        F.sum(F.col("g") * F.col("g")).alias("sq")))
    return (yearly.where(F.col("prize_usd") > 0)
                  .select("year", "games", "prize_usd", F.col("top.id").alias("top_game"),
                          (-F.col("top.neg") / F.col("prize_usd")).alias("top_share"),
                          (F.col("sq") / (F.col("prize_usd") * F.col("prize_usd"))).alias("hhi")))


def new_games_by_year(facts: DataFrame) -> DataFrame:
    per_year = (facts.where(F.col("StartDate").isNotNull() & F.col("GameId").isNotNull())
                     .groupBy("GameId", _year()).agg(F.sum("TotalUSDPrize").alias("p")))
    debut = per_year.groupBy("GameId").agg(F.min(F.struct("year", "p")).alias("d"))
    return (debut.groupBy(F.col("d.year").alias("year"))
                 .agg(F.count(F.lit(1)).alias("new_games"), F.sum("d.p").alias("first_year_prize")))


def concurrent_tournaments_peak(facts: DataFrame) -> DataFrame:
    rows = facts.where(F.col("GameId").isNotNull() & F.col("StartDate").isNotNull() & F.col("EndDate").isNotNull())
    return day_sweep_peak(rows, "GameId", "StartDate", "EndDate")


def game_profile(staged_games: DataFrame, facts: DataFrame) -> DataFrame:
    per_game = facts.groupBy("GameId").agg(
        F.count(F.lit(1)).alias("fact_tournaments"),
        F.avg((F.col("Teamplay") == 1).cast("double")).alias("team_share"),
        F.sum("TotalUSDPrize").alias("fact_prize"),
        F.min("StartDate").alias("first_day"), F.max("StartDate").alias("last_day"))
    return (staged_games.join(per_game, "GameId", "left")
            .select("GameId", "GameName", "Genre", "TotalUSDPrize", "TotalTournaments",
                    F.coalesce("fact_tournaments", F.lit(0)).alias("fact_tournaments"), "team_share",
                    F.coalesce("fact_prize", F.lit(0.0)).alias("fact_prize"), "first_day", "last_day"))


def prize_outliers(facts: DataFrame) -> DataFrame:
    rows = facts.where(F.col("GameId").isNotNull() & F.col("TotalUSDPrize").isNotNull())
    medians = nearest_rank_percentiles(rows, ["GameId"], "TotalUSDPrize", {"game_median": 50}).drop("n")
    p, m = F.col("TotalUSDPrize"), F.col("game_median")
    reason = F.when(p < 0, "negative").when((m > 0) & (p > m * 100), "high")
    return (rows.join(medians, "GameId")
                .select("GameId", "TournamentId", "StartDate", "TotalUSDPrize", "game_median",
                        F.when(m > 0, p / m).alias("ratio"), reason.alias("reason"))
                .where(F.col("reason").isNotNull()))


def genre_yearly_growth(facts: DataFrame) -> DataFrame:
    yearly = (facts.where(F.col("StartDate").isNotNull()).groupBy("Genre", _year())
                   .agg(F.count(F.lit(1)).alias("tournaments"), F.sum("TotalUSDPrize").alias("prize_usd")))
    w = Window.partitionBy("Genre").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("prize_usd").over(w))
    out = yearly.withColumn("prev_prize_usd", prev)
    growth = F.when(F.col("prev_prize_usd") != 0, F.col("prize_usd") / F.col("prev_prize_usd") - 1)
    return out.withColumn("prize_growth", growth)


def cumulative_prize_by_game(facts: DataFrame) -> DataFrame:
    monthly = (facts.where(F.col("StartDate").isNotNull() & F.col("GameId").isNotNull())
                    .groupBy("GameId", _month())
                    .agg(F.sum("TotalUSDPrize").alias("month_prize"), F.count(F.lit(1)).alias("_n")))
    return (running_totals(monthly, ["GameId"], "month",
                           {"cumulative_prize": "month_prize", "tournaments_to_date": "_n"})
            .drop("_n"))


def top_games_per_year(facts: DataFrame, n: int = 10) -> DataFrame:
    per = (facts.where(F.col("StartDate").isNotNull() & F.col("GameId").isNotNull())
                .groupBy(_year(), "GameId")
                .agg(F.sum("TotalUSDPrize").alias("prize_usd"), F.count(F.lit(1)).alias("tournaments")))
    top = top_n_per_group(per, ["year"], [F.col("prize_usd").desc_nulls_last(), F.col("GameId").asc()], n)
    return top.select("year", "rank", "GameId", "prize_usd", "tournaments")


def top_tournaments_per_game(facts: DataFrame, n: int = 3) -> DataFrame:
    rows = facts.where(F.col("GameId").isNotNull() & F.col("TotalUSDPrize").isNotNull())
    top = top_n_per_group(rows, ["GameId"], [F.col("TotalUSDPrize").desc(), F.col("TournamentId").asc_nulls_last(),
                                            F.col("StartDate").asc_nulls_last()], n)
    return top.select("GameId", "rank", "TournamentId", "TournamentName", "StartDate", "TotalUSDPrize")


def online_share_by_year(facts: DataFrame) -> DataFrame:
    rows = facts.where(F.col("StartDate").isNotNull())
    online = F.coalesce(F.lower(F.regexp_replace("Location", r"(?U)^\s+|\s+$", "")) == "online", F.lit(False))
    prize = F.col("TotalUSDPrize")
    yearly = rows.groupBy(_year()).agg(
        F.count(F.lit(1)).alias("tournaments"), F.count_if(online).alias("online_tournaments"),
        F.sum(prize).alias("prize_usd"), F.sum(F.when(online, prize)).alias("online_prize_usd"))
    return yearly.select(
        "year", "tournaments", "online_tournaments",
        (F.col("online_tournaments") / F.col("tournaments")).alias("online_share"),
        "prize_usd", F.coalesce("online_prize_usd", F.lit(0.0)).alias("online_prize_usd"),
        F.when(F.col("prize_usd") != 0,
               F.coalesce("online_prize_usd", F.lit(0.0)) / F.col("prize_usd")).alias("online_prize_share"))


def tournament_duration_stats(facts: DataFrame) -> DataFrame:
    rows = facts.where(F.col("StartDate").isNotNull() & F.col("EndDate").isNotNull())
    d = F.datediff("EndDate", "StartDate")
    ok = F.when(d >= 0, d)
    return rows.groupBy("Genre").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(d < 0).alias("negative"), F.count_if(d == 0).alias("single_day"),
        F.min(ok).cast("int").alias("min_days"), F.max(ok).cast("int").alias("max_days"),
        F.avg(ok).alias("mean_days"))


def prize_by_country(facts: DataFrame) -> DataFrame:
    """Tournaments, games and prize per country, the country being the part
    of ``Town, Country`` after the last comma (normalized like locations).
    Online events are left out; locations without a country form the null
    group."""
    key = normalize_key("Location")
    rows = facts.withColumn("_loc", key).where(F.col("_loc").isNotNull() & (F.col("_loc") != "")
                                               & (F.col("_loc") != "online"))
    country = F.when(F.col("_loc").contains(","),
                     F.trim(F.regexp_extract("_loc", ",([^,]*)$", 1)))
    return (rows.groupBy(country.alias("country"))
                .agg(F.count(F.lit(1)).alias("tournaments"), F.countDistinct("GameId").alias("games"),
                     F.sum("TotalUSDPrize").alias("prize_usd")))


def prize_by_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tournaments, games and prize money per country of the event."""
    return prize_by_country(both_facts(spark, source_dir))


def monthly_prize_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tournament count and prize total per start month and team flag."""
    return monthly_prize_trend(both_facts(spark, source_dir))


def prize_by_genre_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tournament count, game count and prize total per genre."""
    return prize_by_genre(both_facts(spark, source_dir))


def top_games_by_prize_job(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k staged games with the largest site prize total."""
    return top_games_by_prize(stg_games_job(spark, source_dir), k)


def prize_percentiles_by_genre_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile prize per genre."""
    return prize_percentiles_by_genre(both_facts(spark, source_dir))


def prize_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prize distribution in powers of ten per team flag."""
    return prize_histogram(both_facts(spark, source_dir))


def prize_concentration_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top game's prize share and the Herfindahl index per year."""
    return prize_concentration_by_year(both_facts(spark, source_dir))


def new_games_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games by the year of their first recorded tournament."""
    return new_games_by_year(both_facts(spark, source_dir))


def concurrent_tournaments_peak_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most tournaments of one game running on one day, and the first such day."""
    return concurrent_tournaments_peak(both_facts(spark, source_dir))


def game_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per staged game."""
    return game_profile(stg_games_job(spark, source_dir), both_facts(spark, source_dir))


def prize_outliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative prizes and prizes above a hundred times the game's median."""
    return prize_outliers(both_facts(spark, source_dir))


def genre_yearly_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year growth of tournaments and prize money per genre."""
    return genre_yearly_growth(both_facts(spark, source_dir))


def cumulative_prize_by_game_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running prize total per game by month."""
    return cumulative_prize_by_game(both_facts(spark, source_dir))


def top_games_per_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten games with the most prize money in each year."""
    return top_games_per_year(both_facts(spark, source_dir))


def top_tournaments_per_game_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each game's three richest tournaments."""
    return top_tournaments_per_game(both_facts(spark, source_dir))


def online_share_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of tournaments and prize money held online, per year."""
    return online_share_by_year(both_facts(spark, source_dir))


def tournament_duration_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tournament length statistics per genre."""
    return tournament_duration_stats(both_facts(spark, source_dir))


# Check SQL (DuckDB dialect) over both facts, stating each report
# independently of the operators above; tests compare the jobs with it.
_F = f"({BOTH_FACTS_DUCKDB_SQL})"
_MONTH_SQL = "CAST(date_trunc('month', StartDate) AS DATE)"

MONTHLY_PRIZE_TREND_DUCKDB_SQL = f"""
SELECT {_MONTH_SQL} AS month, Teamplay, count(*) AS tournaments, sum(TotalUSDPrize) AS prize_usd
FROM {_F} GROUP BY ALL
"""
PRIZE_BY_GENRE_DUCKDB_SQL = f"""
SELECT Genre, count(*) AS tournaments, count(DISTINCT GameId) AS games, sum(TotalUSDPrize) AS prize_usd
FROM {_F} GROUP BY Genre
"""
TOP_GAMES_BY_PRIZE_DUCKDB_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY TotalUSDPrize DESC NULLS LAST, GameId ASC NULLS LAST,
                                 GameName ASC NULLS LAST) AS INTEGER) AS rank,
         GameId, GameName, Genre, TotalUSDPrize, TotalTournaments
  FROM ({STG_GAMES_DUCKDB_SQL})) WHERE rank <= 10
"""
PRIZE_PERCENTILES_BY_GENRE_DUCKDB_SQL = f"""
WITH r AS (
  SELECT Genre, TotalUSDPrize AS v, count(*) OVER (PARTITION BY Genre) AS n,
         row_number() OVER (PARTITION BY Genre ORDER BY TotalUSDPrize) AS rn
  FROM {_F} WHERE TotalUSDPrize IS NOT NULL)
SELECT Genre, any_value(n) AS n,
       min(v) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS p50,
       min(v) FILTER (WHERE rn >= (n * 90 + 99) // 100) AS p90,
       min(v) FILTER (WHERE rn >= (n * 99 + 99) // 100) AS p99
FROM r GROUP BY Genre
"""
PRIZE_HISTOGRAM_DUCKDB_SQL = f"""
SELECT CAST(CASE WHEN TotalUSDPrize >= 1 THEN floor(log10(TotalUSDPrize)) ELSE -1 END AS INTEGER) AS bucket,
       Teamplay, count(*) AS tournaments, sum(TotalUSDPrize) AS prize_usd
FROM {_F} WHERE TotalUSDPrize IS NOT NULL GROUP BY ALL
"""
PRIZE_CONCENTRATION_BY_YEAR_DUCKDB_SQL = f"""
WITH g AS (SELECT year(StartDate) AS y, GameId, sum(TotalUSDPrize) AS p FROM {_F}
           WHERE StartDate IS NOT NULL AND GameId IS NOT NULL GROUP BY ALL),
t AS (SELECT y, sum(p) AS total, count(*) AS games, sum(p * p) AS sq, max(p) AS top,
             first(GameId ORDER BY p DESC, GameId ASC) AS top_game FROM g GROUP BY y)
SELECT CAST(y AS INTEGER) AS year, games, total AS prize_usd, top_game, top / total AS top_share,
       sq / (total * total) AS hhi
FROM t WHERE total > 0
"""
NEW_GAMES_BY_YEAR_DUCKDB_SQL = f"""
WITH f AS (SELECT * FROM {_F} WHERE StartDate IS NOT NULL AND GameId IS NOT NULL),
d AS (SELECT GameId, year(min(StartDate)) AS y FROM f GROUP BY GameId)
SELECT CAST(d.y AS INTEGER) AS year, count(DISTINCT d.GameId) AS new_games, sum(f.TotalUSDPrize) AS first_year_prize
FROM d JOIN f ON f.GameId = d.GameId AND year(f.StartDate) = d.y GROUP BY d.y
"""
CONCURRENT_TOURNAMENTS_PEAK_DUCKDB_SQL = f"""
WITH r AS (SELECT GameId, StartDate AS s, greatest(StartDate, EndDate) AS e FROM {_F}
           WHERE GameId IS NOT NULL AND StartDate IS NOT NULL AND EndDate IS NOT NULL),
d AS (SELECT GameId, CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
      FROM r),
c AS (SELECT GameId, day, count(*) AS running FROM d GROUP BY ALL)
SELECT GameId, max(running) AS peak, first(day ORDER BY running DESC, day ASC) AS peak_day FROM c GROUP BY GameId
"""
GAME_PROFILE_DUCKDB_SQL = f"""
SELECT s.GameId, s.GameName, s.Genre, s.TotalUSDPrize, s.TotalTournaments, coalesce(a.n, 0) AS fact_tournaments,
       a.team_share, coalesce(a.p, 0.0) AS fact_prize, a.first_day, a.last_day
FROM ({STG_GAMES_DUCKDB_SQL}) s LEFT JOIN (
  SELECT GameId, count(*) AS n, avg(CASE WHEN Teamplay = 1 THEN 1.0 ELSE 0.0 END) AS team_share,
         sum(TotalUSDPrize) AS p, min(StartDate) AS first_day, max(StartDate) AS last_day
  FROM {_F} GROUP BY GameId) a ON s.GameId = a.GameId
"""
PRIZE_OUTLIERS_DUCKDB_SQL = f"""
WITH r AS (SELECT * FROM {_F} WHERE GameId IS NOT NULL AND TotalUSDPrize IS NOT NULL),
m AS (SELECT GameId, v FROM (
        SELECT GameId, TotalUSDPrize AS v, count(*) OVER (PARTITION BY GameId) AS n,
               row_number() OVER (PARTITION BY GameId ORDER BY TotalUSDPrize) AS rn FROM r)
      WHERE rn = (n + 1) // 2)
SELECT r.GameId, r.TournamentId, r.StartDate, r.TotalUSDPrize, m.v AS game_median,
       CASE WHEN m.v > 0 THEN r.TotalUSDPrize / m.v END AS ratio,
       CASE WHEN r.TotalUSDPrize < 0 THEN 'negative' ELSE 'high' END AS reason
FROM r JOIN m ON r.GameId = m.GameId
WHERE r.TotalUSDPrize < 0 OR (m.v > 0 AND r.TotalUSDPrize > 100 * m.v)
"""
GENRE_YEARLY_GROWTH_DUCKDB_SQL = f"""
WITH y AS (SELECT Genre, year(StartDate) AS yr, count(*) AS t, sum(TotalUSDPrize) AS p FROM {_F}
           WHERE StartDate IS NOT NULL GROUP BY ALL)
SELECT a.Genre, CAST(a.yr AS INTEGER) AS year, a.t AS tournaments, a.p AS prize_usd, b.p AS prev_prize_usd,
       CASE WHEN b.p <> 0 THEN a.p / b.p - 1 END AS prize_growth
FROM y a LEFT JOIN y b ON a.Genre IS NOT DISTINCT FROM b.Genre AND b.yr = a.yr - 1
"""
CUMULATIVE_PRIZE_BY_GAME_DUCKDB_SQL = f"""
WITH m AS (SELECT GameId, {_MONTH_SQL} AS month, sum(TotalUSDPrize) AS mp, count(*) AS n FROM {_F}
           WHERE StartDate IS NOT NULL AND GameId IS NOT NULL GROUP BY ALL)
SELECT GameId, month, mp AS month_prize, sum(mp) OVER (PARTITION BY GameId ORDER BY month) AS cumulative_prize,
       CAST(sum(n) OVER (PARTITION BY GameId ORDER BY month) AS BIGINT) AS tournaments_to_date
FROM m
"""
TOP_GAMES_PER_YEAR_DUCKDB_SQL = f"""
WITH g AS (SELECT year(StartDate) AS yr, GameId, sum(TotalUSDPrize) AS p, count(*) AS n FROM {_F}
           WHERE StartDate IS NOT NULL AND GameId IS NOT NULL GROUP BY ALL)
SELECT CAST(yr AS INTEGER) AS year, rank, GameId, p AS prize_usd, n AS tournaments FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY yr ORDER BY p DESC NULLS LAST, GameId) AS INTEGER) AS rank FROM g)
WHERE rank <= 10
"""
TOP_TOURNAMENTS_PER_GAME_DUCKDB_SQL = f"""
SELECT GameId, rank, TournamentId, TournamentName, StartDate, TotalUSDPrize FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY GameId ORDER BY TotalUSDPrize DESC, TournamentId ASC NULLS LAST,
                                     StartDate ASC NULLS LAST) AS INTEGER) AS rank
  FROM {_F} WHERE GameId IS NOT NULL AND TotalUSDPrize IS NOT NULL)
WHERE rank <= 3
"""
TOURNAMENT_DURATION_STATS_DUCKDB_SQL = f"""
SELECT Genre, count(*) AS rows, count(*) FILTER (WHERE d < 0) AS negative, count(*) FILTER (WHERE d = 0) AS single_day,
       CAST(min(d) FILTER (WHERE d >= 0) AS INTEGER) AS min_days,
       CAST(max(d) FILTER (WHERE d >= 0) AS INTEGER) AS max_days, avg(d) FILTER (WHERE d >= 0) AS mean_days
FROM (SELECT Genre, EndDate - StartDate AS d FROM {_F} WHERE StartDate IS NOT NULL AND EndDate IS NOT NULL)
GROUP BY Genre
"""

ONLINE_SHARE_BY_YEAR_DUCKDB_SQL = f"""
SELECT CAST(year(StartDate) AS INTEGER) AS year, count(*) AS tournaments,
       count(*) FILTER (WHERE lower(trim(Location)) = 'online') AS online_tournaments,
       count(*) FILTER (WHERE lower(trim(Location)) = 'online') / count(*) AS online_share,
       sum(TotalUSDPrize) AS prize_usd,
       coalesce(sum(TotalUSDPrize) FILTER (WHERE lower(trim(Location)) = 'online'), 0.0) AS online_prize_usd,
       CASE WHEN sum(TotalUSDPrize) <> 0 THEN coalesce(sum(TotalUSDPrize) FILTER (WHERE lower(trim(Location)) = 'online'), 0.0) / sum(TotalUSDPrize) END AS online_prize_share
FROM {_F} WHERE StartDate IS NOT NULL GROUP BY 1
"""

CHECK_SQL = {
    "monthly_prize_trend": MONTHLY_PRIZE_TREND_DUCKDB_SQL,
    "prize_by_genre": PRIZE_BY_GENRE_DUCKDB_SQL,
    "top_games_by_prize": TOP_GAMES_BY_PRIZE_DUCKDB_SQL,
    "prize_percentiles_by_genre": PRIZE_PERCENTILES_BY_GENRE_DUCKDB_SQL,
    "prize_histogram": PRIZE_HISTOGRAM_DUCKDB_SQL,
    "prize_concentration_by_year": PRIZE_CONCENTRATION_BY_YEAR_DUCKDB_SQL,
    "new_games_by_year": NEW_GAMES_BY_YEAR_DUCKDB_SQL,
    "concurrent_tournaments_peak": CONCURRENT_TOURNAMENTS_PEAK_DUCKDB_SQL,
    "game_profile": GAME_PROFILE_DUCKDB_SQL,
    "prize_outliers": PRIZE_OUTLIERS_DUCKDB_SQL,
    "genre_yearly_growth": GENRE_YEARLY_GROWTH_DUCKDB_SQL,
    "cumulative_prize_by_game": CUMULATIVE_PRIZE_BY_GAME_DUCKDB_SQL,
    "top_games_per_year": TOP_GAMES_PER_YEAR_DUCKDB_SQL,
    "top_tournaments_per_game": TOP_TOURNAMENTS_PER_GAME_DUCKDB_SQL,
    "tournament_duration_stats": TOURNAMENT_DURATION_STATS_DUCKDB_SQL,
    "online_share_by_year": ONLINE_SHARE_BY_YEAR_DUCKDB_SQL,
}
