"""The layer pipelines: bronze ingestion, silver cleaning, gold joins and
marts, each reading only what the stage before wrote, and the monthly run
that chains them.

Each stage ends in one write per table; Catalyst plans every read-to-write
chain as a whole, and no table passes through the driver.  Only the small
result tables (row counts per table, the cleaning audit) are assembled on
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prizelake.operators.enrich import games_with_genre, tournaments_with_genre
from prizelake.operators.quality import cleaning_audit
from prizelake.plans.audits import quality_report
from prizelake.plans.ingest import rejected_attempts, response_triage
from prizelake.plans.marts import FACT_TEAMPLAY, STG_GAMES_SQL, STG_TOURNAMENTS_SQL, fact
from prizelake.plans.silver import silver_table
from prizelake.schemas import SILVER_TYPES
from prizelake.session import stored
from prizelake.sources import feed, genre_page, lookup
from prizelake.sources.sinks import Lake
from prizelake.sources.tables import read_table

BRONZE_TABLES = ("tournaments", "games", "genres")
FEED_PROGRESS = ("state", "feed_pages")


@dataclass
class Namespaces:
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"


def _counts(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _latest_page_rows(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Rows of the latest-fetched page, ties by larger page_id; none if it gave none."""
    latest = pages.agg(F.max(F.struct("fetched_at", "page_id")).alias("m")).select(F.col("m.page_id").alias("page_id"))
    return rows.join(latest, "page_id")


def pending_feed(spark: SparkSession, landing_dir: str, lake: Lake) -> DataFrame:
    """Landed feed attempts of pages that no earlier run has ingested."""
    responses = read_table(spark, landing_dir, "feed_responses")
    if lake.exists(*FEED_PROGRESS):
        done = lake.read(*FEED_PROGRESS).select("run_id", "request")
        responses = responses.join(done, ["run_id", "request"], "left_anti")
    return responses


def write_feed_batch(spark: SparkSession, landing_dir: str, lake: Lake) -> DataFrame | None:
    """Write the records and rejects of the pending feed attempts, and return
    the consumed pages (to be recorded as progress), or None when nothing is
    pending.

    The batch is a part of the bronze table, named by the number of pages ingested
    before it.  A run that stopped before recording progress is thus replaced by
    the next one, whatever has landed since."""
    responses = pending_feed(spark, landing_dir, lake)
    if responses.isEmpty():
        return None
    done = lake.read(*FEED_PROGRESS).count() if lake.exists(*FEED_PROGRESS) else 0
    batch = f"ingest-{done}"
    # The chosen attempts feed two writes; keep them while they are written
    # so the bodies are parsed once.
    used = feed.used_attempts(responses).persist()
    try:
        lake.table("bronze", "tournaments").put(feed.bronze_rows(feed.records_of(used)), batch)
        lake.table("rejects", "feed").put(feed.rejects(responses), batch)
        lake.table("state", "feed_batches").put(used.select("run_id", "request", "fetched_at"), batch)
    finally:
        used.unpersist()
    return lake.table("state", "feed_batches").read(only=lambda part: part == batch)


def record_feed_progress(lake: Lake, pages: DataFrame) -> None:
    """Mark pages as ingested; called only after their rows are written."""
    lake.append(pages, *FEED_PROGRESS)


def ingest_feed(spark: SparkSession, landing_dir: str, lake: Lake) -> None:
    """Append the records of not-yet-ingested feed pages to bronze, write
    the rejects, then record progress."""
    pages = write_feed_batch(spark, landing_dir, lake)
    if pages is not None:
        record_feed_progress(lake, pages)


def refresh_games(spark: SparkSession, landing_dir: str, lake: Lake) -> bool:
    """Rebuild bronze games from the lookups of every game id in bronze
    tournaments; keep the old snapshot when nothing decodes."""
    ids = lookup.distinct_game_ids(lake.read("bronze", "tournaments"))
    responses = read_table(spark, landing_dir, "lookup_responses")
    lake.overwrite(lookup.failed_ids(responses, ids), "rejects", "lookup_failed_ids")
    return lake.overwrite_unless_empty(lookup.decode_lookups(responses, ids), "bronze", "games")


def refresh_genres(spark: SparkSession, landing_dir: str, lake: Lake) -> bool:
    """Rebuild bronze genres from the latest genre page; flag and reject
    inconsistent or unreadable pages."""
    pages = read_table(spark, landing_dir, "genre_pages")
    lists = genre_page.page_lists(pages)
    lake.overwrite(genre_page.consistency(lists), "rejects", "genre_page_consistency")
    lake.overwrite(genre_page.rejected_pages(lists), "rejects", "genre_pages")
    rows = _latest_page_rows(genre_page.assign_genres(lists), pages)
    return lake.overwrite_unless_empty(rows.select("GameId", "GameName", "Genre"), "bronze", "genres")


def bronze_refresh(spark: SparkSession, landing_dir: str, lake: Lake, ns: Namespaces = Namespaces()) -> DataFrame:
    """Append the feed, rebuild games and genres, publish the three tables.
    Returns (table_name, row_count) per bronze table."""
    attempts = response_triage(read_table(spark, landing_dir, "feed_responses"), read_table(spark, landing_dir, "lookup_responses"))
    lake.overwrite(rejected_attempts(attempts), "rejects", "responses")
    ingest_feed(spark, landing_dir, lake)
    refresh_games(spark, landing_dir, lake)
    refresh_genres(spark, landing_dir, lake)
    rows = []
    for t in BRONZE_TABLES:
        lake.publish("bronze", t, ns.bronze)
        rows.append((t, lake.read("bronze", t).count()))
    return _counts(spark, rows, "table_name string, row_count bigint")


def silver_refresh(spark: SparkSession, lake: Lake, ns: Namespaces = Namespaces()) -> DataFrame:
    """Clean and type the bronze tables into silver and publish them.
    Returns the cleaning audit: rows, null rows and duplicate rows of each
    table before and after the null and duplicate drops."""
    audit = []
    for t in BRONZE_TABLES:
        bronze = lake.read("bronze", t).select(*[n for n, _ in SILVER_TYPES[t]])
        lake.overwrite(silver_table(bronze, t), "silver", t)
        lake.publish("silver", t, ns.silver)
        audit += [(t, *r) for r in cleaning_audit(bronze).collect()]
    return _counts(spark, audit, "table_name string, stage string, row_count bigint, null_rows bigint, "
                                 "duplicate_rows bigint")


def gold_refresh(spark: SparkSession, lake: Lake, ns: Namespaces = Namespaces()) -> DataFrame:
    """Join silver tables with genres into gold and publish them."""
    genres = lake.read("silver", "genres")
    built = {
        "tournaments": tournaments_with_genre(lake.read("silver", "tournaments"), genres, "left"),
        "games": games_with_genre(lake.read("silver", "games"), genres, "left"),
    }
    rows = []
    for t, df in built.items():
        lake.overwrite(df, "gold", t)
        lake.publish("gold", t, ns.gold)
        rows.append((t, lake.read("gold", t).count()))
    return _counts(spark, rows, "table_name string, row_count bigint")


def marts_refresh(spark: SparkSession, lake: Lake, target: str = "dev", ns: Namespaces = Namespaces()) -> DataFrame:
    """Create the two staging views and rebuild the two fact tables in the
    ``target`` namespace from the published gold tables, then write the
    quality report.  Returns (model, kind, row_count)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target} LOCATION '{lake.root}/_catalog/{target}.db'")
    for t in ("tournaments", "games"):
        lake.publish("gold", t, ns.gold)
    views = {"stg_tournaments": STG_TOURNAMENTS_SQL.format(source=f"{ns.gold}.tournaments"),
             "stg_games": STG_GAMES_SQL.format(source=f"{ns.gold}.games")}
    for name, sql in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {target}.{name} AS {sql}")
    # The views are evaluated once; counts, facts and checks read the result.
    staged = {name: stored(spark.table(f"{target}.{name}"), "staged-rows") for name in views}
    rows = [(name, "view", df.count()) for name, df in staged.items()]
    for name in FACT_TEAMPLAY:
        lake.overwrite(fact(staged["stg_tournaments"], name), f"marts/{target}", name)
        lake.publish(f"marts/{target}", name, target)
        rows.append((name, "table", spark.table(f"{target}.{name}").count()))
    report = quality_report(staged["stg_tournaments"], staged["stg_games"])
    lake.overwrite(report, f"marts/{target}", "quality_report", files=1)
    lake.publish(f"marts/{target}", "quality_report", target)
    return _counts(spark, rows, "model string, kind string, row_count bigint")


def full_refresh(spark: SparkSession, landing_dir: str, lake: Lake, target: str = "dev",
                 ns: Namespaces = Namespaces()) -> DataFrame:
    """The monthly run: bronze, silver, gold and marts in order.  A failing
    stage raises and stops the later ones; earlier outputs stay written.
    Returns (layer, table_name, row_count) per written object."""
    out = []
    for r in bronze_refresh(spark, landing_dir, lake, ns).collect():
        out.append(("bronze", r["table_name"], r["row_count"]))
    silver_refresh(spark, lake, ns)
    for t in BRONZE_TABLES:
        out.append(("silver", t, lake.read("silver", t).count()))
    for r in gold_refresh(spark, lake, ns).collect():
        out.append(("gold", r["table_name"], r["row_count"]))
    for r in marts_refresh(spark, lake, target, ns).collect():
        out.append(("marts", r["model"], r["row_count"]))
    return spark.createDataFrame(out, T.StructType([T.StructField("layer", T.StringType()),
                                                    T.StructField("table_name", T.StringType()),
                                                    T.StructField("row_count", T.LongType())]))
