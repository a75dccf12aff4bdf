"""Failure-rate alerts over the streamed feed responses.

Every trigger counts its own attempts in ten-minute windows (aligned to the
epoch, hence to UTC midnight) per run and writes them to its own ``batch_id=``
folder; the board adds the folders up.  Attempts count however late they land,
no state is kept in the stream, and replaying a trigger after a restart changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prizelake.streaming.feed_stream import feed_stream

MIN_ATTEMPTS = 5
MAX_FAILURE_RATE = 0.2


def failure_counts(attempts: DataFrame, window: str = "10 minutes") -> DataFrame:
    return (attempts.groupBy("run_id", F.window("fetched_at", window).alias("w"))
                  .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") != 200).alias("failures"))
                  .select("run_id", F.col("w.start").alias("window_start"), "attempts", "failures"))


def run_failure_alerts(spark: SparkSession, landing_dir: str, out_root: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = 1) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        failure_counts(batch).write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/batch_id={batch_id}")

    q = (feed_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def alert_board(spark: SparkSession, out_root: str) -> DataFrame:
    """Total counts per (run_id, window_start) with rate and alert flag."""
    total = (spark.read.parquet(out_root).groupBy("run_id", "window_start")
             .agg(F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures")))
    rate = F.col("failures") / F.col("attempts")
    return total.select("run_id", "window_start", F.col("attempts").cast("bigint").alias("attempts"),
                         F.col("failures").cast("bigint").alias("failures"), rate.alias("failure_rate"),
                         ((F.col("attempts") >= MIN_ATTEMPTS) & (rate > MAX_FAILURE_RATE)).alias("alert"))
