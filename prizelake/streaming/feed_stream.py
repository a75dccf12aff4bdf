"""Incremental, restartable ingestion of the landed feed.

Landed response files are read with ``readStream`` (declared schema, files
taken in arrival order, which is fetch order) and each micro-batch is handled
by :class:`FeedBatchWriter` through ``foreachBatch``:

* the used attempt of each page (earliest 200 with a JSON array) is chosen,
  skipping pages an earlier batch already used;
* its records, the tournaments seen for the first time, the day's intake
  counts and the monthly prize board contributions are written, each into a
  folder named after the batch id.

Progress is Spark's checkpoint: a batch is committed only after its writes
return.  A batch that ran but was not committed is re-run by the restarted
query with the same input, and rewriting its own ``batch_id=`` folders makes
the result the same; state reads only look at earlier batch ids.  A corrupt
checkpoint makes the query fail instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prizelake.functions.dates import strict_date, utc_date
from prizelake.operators.dedup import first_per_group
from prizelake.schemas import FEED_RESPONSES
from prizelake.sources import feed
from prizelake.sources.feed import BRONZE_COLUMNS
from prizelake.sources.responses import allow_repeated_keys
from prizelake.sources.versions import folder_exists

OUTPUTS = ("records", "pages", "first_seen", "intake", "board", "late")
LATE_AFTER_DAYS = 60


class FeedBatchWriter:
    """The ``foreachBatch`` function of the feed stream."""

    def __init__(self, out_root: str, late_after_days: int = LATE_AFTER_DAYS):
        self.out_root = out_root.rstrip("/")
        self.late_after_days = late_after_days

    def path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.out_root}/{name}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def earlier(self, spark: SparkSession, name: str, batch_id: int, columns: list[str]) -> DataFrame | None:
        """What batches before ``batch_id`` wrote to ``name``."""
        if not folder_exists(spark.read.format("parquet"), self.path(name)):
            return None
        df = spark.read.parquet(self.path(name))
        return df.where(F.col("batch_id") < batch_id).select(*columns)

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = feed.parsed_attempts(batch).persist()
        try:
            used = feed.used_of(batch)
            done = self.earlier(spark, "pages", batch_id, ["run_id", "request"])
            if done is not None:
                used = used.join(done, ["run_id", "request"], "left_anti")
            used = used.persist()
            self._write(used.select("run_id", "request", "fetched_at"), "pages", batch_id)
            self._write(feed.records_of(used), "records", batch_id)
            records = spark.read.parquet(self.path("records", batch_id))

            first = first_per_group(records.where(F.col("TournamentId").isNotNull()), ["TournamentId"],
                                    [F.col("fetched_at").asc(), F.col("pos").asc()])
            seen = self.earlier(spark, "first_seen", batch_id, ["TournamentId"])
            if seen is not None:
                first = first.join(seen, "TournamentId", "left_anti")
            first = first.select(*BRONZE_COLUMNS, F.col("run_id").alias("first_run_id"),
                                 F.col("fetched_at").alias("first_fetched_at"))
            self._write(first, "first_seen", batch_id)
            first = spark.read.parquet(self.path("first_seen", batch_id))

            self._write(self._intake(batch, records, first), "intake", batch_id)
            start = strict_date("StartDate")
            lateness = F.datediff(utc_date("first_fetched_at"), start)
            dated = first.withColumn("start_day", start).where(F.col("start_day").isNotNull())
            late = dated.withColumn("days_late", lateness).where(F.col("days_late") > self.late_after_days)
            self._write(late, "late", batch_id)
            board = (dated.where(lateness <= self.late_after_days)
                          .groupBy(F.trunc("start_day", "month").alias("month"), "Teamplay")
                          .agg(F.count(F.lit(1)).alias("tournaments"), F.sum("TotalUSDPrize").alias("prize_usd")))
            self._write(board, "board", batch_id)
            used.unpersist()
        finally:
            batch.unpersist()

    @staticmethod
    def _intake(batch: DataFrame, records: DataFrame, first: DataFrame) -> DataFrame:
        day = utc_date("fetched_at")
        attempts = (batch.groupBy(day.alias("day"))
                        .agg(F.count(F.lit(1)).alias("attempts"),
                             F.count_if(F.col("outcome") == "data").alias("data_attempts")))
        recs = records.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("records"))
        firsts = first.groupBy(utc_date("first_fetched_at").alias("day")).agg(F.count(F.lit(1)).alias("first_seen"))
        return (attempts.join(recs, "day", "full").join(firsts, "day", "full")
                        .select("day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                         for c in ("attempts", "data_attempts", "records", "first_seen")]))


def feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The landed feed responses as a stream, oldest files first.

    A trigger takes ``max_files_per_trigger`` files, or with None all that have landed, which
    suits a fetcher that lands a period's answers as several files side by side."""
    allow_repeated_keys(spark)  # a stream keeps the settings that it starts with
    stream = spark.readStream.schema(FEED_RESPONSES)
    if max_files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(landing_dir)


def run_feed_stream(spark: SparkSession, landing_dir: str, out_root: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = 1) -> None:
    """Consume everything landed so far and stop; a later call resumes after
    the last committed batch and appends nothing when no file is new."""
    q = (feed_stream(spark, landing_dir, max_files_per_trigger).writeStream
            .foreachBatch(FeedBatchWriter(out_root))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _read_output(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{out_root.rstrip('/')}/{name}")


def ingested_records(spark: SparkSession, out_root: str) -> DataFrame:
    """Every bronze row the stream appended, over all batches."""
    return _read_output(spark, out_root, "records").select(*BRONZE_COLUMNS)


def first_seen(spark: SparkSession, out_root: str) -> DataFrame:
    return _read_output(spark, out_root, "first_seen").select(
        *BRONZE_COLUMNS, "first_run_id", "first_fetched_at")


def daily_intake(spark: SparkSession, out_root: str) -> DataFrame:
    return (_read_output(spark, out_root, "intake").groupBy("day")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("attempts", "data_attempts", "records", "first_seen")]))


def monthly_prize_board(spark: SparkSession, out_root: str) -> DataFrame:
    return (_read_output(spark, out_root, "board").groupBy("month", "Teamplay")
            .agg(F.sum("tournaments").cast("bigint").alias("tournaments"), F.sum("prize_usd").alias("prize_usd")))


def late_records(spark: SparkSession, out_root: str) -> DataFrame:
    return _read_output(spark, out_root, "late").drop("batch_id")
