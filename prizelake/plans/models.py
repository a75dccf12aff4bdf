"""Learned and forecast outputs: the team-flag classifier and the monthly
prize forecast per genre, both trained and scored by Spark."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prizelake.operators.dedup import first_per_group
from prizelake.plans.lineage import FIRST_YEAR
from prizelake.plans.marts import both_facts
from prizelake.plans.silver import silver_tournaments_job
from prizelake.session import stored
from prizelake.sources.tables import read_table

NAME_FEATURES = 1 << 12


def _features(df: DataFrame) -> DataFrame:
    """Model inputs from the non-flag columns: the game (one-hot), words of
    the name (hashed), log prize, and whether the event was online."""
    prize = F.col("TotalUSDPrize").cast("double")
    prize = F.when(F.isnan(prize) | prize.isNull(), F.lit(0.0)).otherwise(prize)
    loc = F.lower(F.trim(F.coalesce(F.col("Location"), F.lit(""))))
    return df.select(
        "TournamentId",
        F.coalesce(F.col("GameId").cast("string"), F.lit("none")).alias("game"),
        F.coalesce(F.col("TournamentName"), F.lit("")).alias("name"),
        F.log1p(F.greatest(prize, F.lit(0.0))).alias("log_prize"),
        (loc == "online").cast("double").alias("online"),
        *[c for c in ("label",) if c in df.columns])


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="game", outputCol="game_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["game_ix"], outputCols=["game_vec"], handleInvalid="keep"),
        RegexTokenizer(inputCol="name", outputCol="words", pattern="\\W+", gaps=True),
        HashingTF(inputCol="words", outputCol="name_vec", numFeatures=NAME_FEATURES),
        VectorAssembler(inputCols=["game_vec", "name_vec", "log_prize", "online"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def teamplay_labels(silver: DataFrame) -> DataFrame:
    """Distinct (TournamentId, Teamplay) with a valid flag, one feature row each."""
    rows = silver.where(F.col("Teamplay").isin(0, 1) & F.col("TournamentId").isNotNull())
    one = first_per_group(rows, ["TournamentId", "Teamplay"],
                          [F.col(c).asc_nulls_last() for c in ("StartDate", "GameId", "TournamentName", "Location",
                                                               "TotalUSDPrize", "EndDate")])
    return one.withColumn("label", F.col("Teamplay").cast("double"))


def teamplay_targets(bronze: DataFrame) -> DataFrame:
    """Tournament ids none of whose bronze rows has a valid flag, one row each."""
    valid = bronze.where(F.col("Teamplay").isin(0, 1)).select("TournamentId").distinct()
    rows = bronze.where(F.col("TournamentId").isNotNull()).join(valid, "TournamentId", "left_anti")
    return first_per_group(rows, ["TournamentId"],
                           [F.col(c).asc_nulls_last() for c in ("StartDate", "GameId", "TournamentName", "Location")])


def train_teamplay(labels: DataFrame):
    # Every stage goes over the rows, some more than once.
    return _pipeline().fit(stored(_features(labels), "teamplay-features"))


def score_teamplay(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(_features(rows))
    p = vector_to_array("probability")[1]
    return scored.select("TournamentId", p.alias("p_team"),
                         (p >= 0.5).cast("int").alias("predicted_teamplay"))


def holdout_report(labels: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Accuracy on the labels with ``TournamentId % holdout_mod == 0`` of a
    model trained on the rest, next to always predicting the holdout's
    majority class."""
    test_mask = (F.col("TournamentId") % holdout_mod) == 0
    model = train_teamplay(labels.where(~test_mask))
    test = labels.where(test_mask)
    scored = score_teamplay(model, test).join(test.select("TournamentId", "label"), "TournamentId")
    return scored.agg(
        F.avg((F.col("predicted_teamplay") == F.col("label")).cast("double")).alias("holdout_accuracy"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_accuracy"),
        F.count(F.lit(1)).alias("holdout_rows"))


def teamplay_classifier(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    labels = teamplay_labels(silver)
    return score_teamplay(train_teamplay(labels), teamplay_targets(bronze))


def teamplay_classifier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted team flag for tournaments whose flag is missing or invalid."""
    return teamplay_classifier(silver_tournaments_job(spark, source_dir), read_table(spark, source_dir, "tournaments"))


def monthly_prizes(facts: DataFrame) -> DataFrame:
    """Prize total per genre and month since the first year with complete data."""
    return (facts.where(F.year("StartDate") >= FIRST_YEAR).groupBy("Genre", F.trunc("StartDate", "month").alias("month"))
            .agg(F.sum("TotalUSDPrize").alias("prize")))


def prize_forecast(monthly: DataFrame, last: Column, horizon: int, window: int = 24) -> DataFrame:
    """Per genre, the median month of the ``window`` months up to ``last``, for each of the
    ``horizon`` months after it.

    Prize money comes in few large sums, so a mean or a trend would follow single events.
    A genre's months count from its first one; those without tournaments are 0."""
    known = monthly.where(F.col("month") <= last).groupBy("Genre").agg(F.min("month").alias("first"))
    begin = F.greatest("first", F.add_months(last, 1 - window))
    grid = known.select("Genre", F.explode(F.sequence(begin, last, F.expr("INTERVAL 1 MONTH"))).alias("month"), F.lit(0.0).alias("prize"))
    history = grid.unionByName(monthly.where(F.col("month").between(F.add_months(last, 1 - window), last)))
    level = (history.groupBy("Genre", "month").agg(F.greatest(F.sum("prize"), F.lit(0.0)).alias("prize"))
             .groupBy("Genre").agg(F.median("prize").alias("forecast_prize_usd"), F.count(F.lit(1)).cast("int").alias("history_months")))
    return level.select("Genre", F.explode(F.sequence(F.add_months(last, 1), F.add_months(last, horizon), F.expr("INTERVAL 1 MONTH"))).alias("month"),
                        "forecast_prize_usd", "history_months")


def monthly_prize_forecast(facts: DataFrame, horizon: int = 3) -> DataFrame:
    """The months after the latest one in ``facts``, by :func:`prize_forecast`."""
    monthly = monthly_prizes(facts)
    return prize_forecast(monthly, F.lit(monthly.agg(F.max("month")).first()[0]).cast("date"), horizon)


def monthly_prize_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next three months' prize total of every genre."""
    return monthly_prize_forecast(both_facts(spark, source_dir))


def forecast_backtest(facts: DataFrame, start: date) -> DataFrame:
    """Forecasts of the year from ``start`` on by the months before it, beside what
    came true and the same months a year earlier."""
    monthly = monthly_prizes(facts)
    forecast = prize_forecast(monthly, F.add_months(F.lit(start), -1), 12)
    prize = {"actual_prize": F.col("month"), "baseline_prize": F.add_months("month", 12)}
    sides = [monthly.select("Genre", month.alias("month"), F.lit(name).alias("side"), "prize") for name, month in prize.items()]
    sides.append(forecast.select("Genre", "month", F.lit("forecast_prize").alias("side"), F.col("forecast_prize_usd").alias("prize")))
    of = lambda name: F.sum(F.when(F.col("side") == name, F.col("prize"))).alias(name)
    return (sides[0].unionByName(sides[1]).unionByName(sides[2]).groupBy("Genre", "month")
            .agg(*[F.coalesce(of(name), F.lit(0.0)).alias(name) for name in prize], of("forecast_prize"))
            .where("forecast_prize IS NOT NULL"))


def forecast_backtest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast tested on December 2025 to November 2026."""
    return forecast_backtest(both_facts(spark, source_dir), date(2025, 12, 1))
