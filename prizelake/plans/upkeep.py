"""Stored tables that each feed batch brings up to date in place.

Every table here equals what a rebuild from all of bronze would give, but a
batch reads and writes only those parts of it that hold the batch's keys.
Replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prizelake.functions.dates import strict_date
from prizelake.operators.cleaning import apply_repairs, cast_columns, drop_duplicate_rows, drop_null_rows
from prizelake.operators.dedup import first_per_group
from prizelake.operators.enrich import tournaments_with_genre
from prizelake.plans.marts import FACT_TEAMPLAY, stg_tournaments
from prizelake.plans.silver import silver_genres, silver_tournaments
from prizelake.schemas import DEFAULT_REPAIRS, SILVER_TYPES
from prizelake.session import new_run_dir, stored
from prizelake.sources import feed
from prizelake.sources.feed import BRONZE_COLUMNS
from prizelake.sources.sinks import Lake
from prizelake.sources.tables import read_table
from prizelake.sources.versions import HOME, VersionedTable, by_home

_FETCH = ["version_at", "run_id", "request", "pos"]
_VALUES = [c for c in BRONZE_COLUMNS if c != "TournamentId"]


def id_home(column: str = "TournamentId") -> Column:
    """Ids that follow each other share a home, and new ones follow each other."""
    return F.expr(f"{column} div 4096")


def month_home(column: str = "StartDate") -> Column:
    """New batches are mostly about recent months."""
    return F.year(column) * 12 + F.month(column)


def homes_for(bronze: DataFrame) -> int:
    """How many parts a table of these rows is kept in: about a million rows in each."""
    return bronze.count() // 1_000_000 + 16


def with_origin(rows: DataFrame, source: str) -> DataFrame:
    """Bronze rows, or feed records, with an id, and where and when they came from."""
    known = {"version_at": ("fetched_at", "timestamp"), "run_id": ("run_id", "long"), "request": ("request", "long"), "pos": ("pos", "int")}
    fetch = [(F.col(c) if source == "feed" else F.lit(None)).cast(kind).alias(name) for name, (c, kind) in known.items()]
    return rows.where("TournamentId IS NOT NULL").select(*BRONZE_COLUMNS, F.lit(source).alias("source"), *fetch, *_home_of(rows))


def _home_of(rows: DataFrame) -> list[str]:
    """The column to group by besides a key, if the rows are dealt out by home."""
    return [c for c in rows.columns if c == HOME]


# The newest version of every tournament

def newest_versions(rows: DataFrame) -> DataFrame:
    """One row per tournament of rows from :func:`with_origin`: its record fetched last, the
    later run, page and place counting among equal times; without a record, the
    first of its bronze rows by their values."""
    dated = (apply_repairs(rows.withColumn("_given", F.col("StartDate")), DEFAULT_REPAIRS["tournaments"])
             .withColumns({"_start": strict_date("StartDate"), "_end": strict_date("EndDate"), "StartDate": F.col("_given")}))
    by_value = ["GameId", "_start", "TournamentName", "Location", "Teamplay", "TotalUSDPrize", "_end"]
    order = [F.col(c).desc_nulls_last() for c in _FETCH] + [F.col(c).asc_nulls_last() for c in by_value]
    return first_per_group(dated, ["TournamentId", *_home_of(rows)], order).select(rows.columns)


def build_current(table: VersionedTable, bronze: DataFrame) -> None:
    """Start the table of newest versions from bronze rows."""
    homes = homes_for(bronze)
    table.build(newest_versions(with_origin(by_home(bronze, id_home(), homes), "bronze")), id_home(), homes=homes)


def merge_current(table: VersionedTable, records: DataFrame) -> None:
    """Update known tournaments from newer feed records and insert new ones."""
    table.merge(with_origin(records, "feed"), id_home(), lambda rows: newest_versions(table.by_home(rows, id_home())), key=["TournamentId"])


def _current(spark: SparkSession, source_dir: str) -> VersionedTable:
    table = VersionedTable(spark, new_run_dir(spark, "current-tournaments"))
    build_current(table, read_table(spark, source_dir, "tournaments"))
    merge_current(table, feed.decode_records(read_table(spark, source_dir, "feed_responses")))
    return table


def tournament_upsert_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored current state: bronze tournaments, with the landed feed merged into them."""
    dates = {c: strict_date(c) for c in ("StartDate", "EndDate")}
    return _current(spark, source_dir).read().withColumns(dates).select(
        "TournamentId", *_VALUES, "source", "version_at")


def fact_tournaments(current: DataFrame, genres: DataFrame) -> DataFrame:
    """Every tournament once, in its newest version, with the name and all genres of its
    game from silver ``genres``."""
    of_game = genres.groupBy(F.col("GameId").cast("long").alias("GameId")).agg(
        F.min("GameName").alias("GameName"), F.array_sort(F.collect_set("Genre")).alias("Genres"))
    rows = current.withColumns({c: strict_date(c) for c in ("StartDate", "EndDate")}).select("TournamentId", *_VALUES)
    return rows.join(of_game, "GameId", "left").select(
        "TournamentId", *_VALUES, "GameName", F.coalesce("Genres", F.array().cast("array<string>")).alias("Genres"))


def fact_tournaments_job(spark: SparkSession, source_dir: str, target: str = "dev") -> DataFrame:
    """``<target>.fact_tournaments``, rebuilt from the current state and read from the catalog."""
    genres = silver_genres(read_table(spark, source_dir, "genres"))
    lake = Lake(spark, new_run_dir(spark, "lake"))
    current = apply_repairs(_current(spark, source_dir).read(), DEFAULT_REPAIRS["tournaments"])
    lake.overwrite(fact_tournaments(current, genres), f"marts/{target}", "fact_tournaments")
    return spark.table(lake.publish(f"marts/{target}", "fact_tournaments", target))


# The history of every tournament

def with_validity(rows: DataFrame) -> DataFrame:
    """Say of every fetch of a tournament whether it opens a version and when that ends.

    Fetches that open none stay too, so that one landed late finds its place."""
    bronze = rows.where("source = 'bronze'").dropDuplicates(BRONZE_COLUMNS)
    fetched = first_per_group(rows.where("source = 'feed'"), ["TournamentId", "version_at"],
                              [F.col(c).desc() for c in _FETCH[1:]])
    by_time = Window.partitionBy("TournamentId").orderBy(F.col("version_at").asc_nulls_first())
    later = by_time.rowsBetween(1, Window.unboundedFollowing)
    values = F.struct(*_VALUES)
    same = (F.lag("source").over(by_time) == "feed") & F.lag(values).over(by_time).eqNullSafe(values)
    opens = (F.col("source") == "bronze") | ~F.coalesce(same, F.lit(False))
    return (bronze.unionByName(fetched).withColumn("opens", opens)
            .withColumn("valid_to", F.min(F.when(F.col("opens"), F.col("version_at"))).over(later)))


def build_history(table: VersionedTable, bronze: DataFrame) -> None:
    """Start the history from bronze rows, whose times are not known."""
    table.build(with_validity(with_origin(bronze, "bronze")), id_home(), homes=homes_for(bronze))


def extend_history(table: VersionedTable, records: DataFrame) -> None:
    """Add fetched records and close the versions that they replace."""
    table.merge(with_validity(with_origin(records, "feed")), id_home(), lambda rows: with_validity(rows.drop("opens", "valid_to")),
                key=["TournamentId"])


def versions_of(history: DataFrame) -> DataFrame:
    """The versions in a history table, each with the time from and to which it held."""
    return history.where("opens").select("TournamentId", *_VALUES, "source", F.col("version_at").alias("valid_from"), "valid_to")


def as_of(history: DataFrame, time: Column) -> DataFrame:
    """The versions that held at ``time``: what a report of that day was made from."""
    return versions_of(history).where((F.col("valid_from").isNull() | (F.col("valid_from") <= time))
                                      & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


def tournament_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored history of bronze tournaments, extended run by run with the landed feed."""
    table = VersionedTable(spark, new_run_dir(spark, "tournament-history"))
    build_history(table, read_table(spark, source_dir, "tournaments"))
    extend_history(table, feed.decode_records(read_table(spark, source_dir, "feed_responses")))
    return versions_of(table.read())


# The fact tables

def fact_name() -> Column:
    """The fact table of a staged row: its name without ``fact_``, or ``others``."""
    name = F.lit("others")
    for fact, flag in FACT_TEAMPLAY.items():
        name = F.when(F.col("Teamplay") == flag, fact.removeprefix("fact_")).otherwise(name)
    return name


def build_facts(table: VersionedTable, silver: DataFrame, genres: DataFrame, homes: int | None = None) -> None:
    """Store the staged rows of all silver tournaments, each fact table in parts of its own.
    Without a number of ``homes``, silver is computed once more to count it."""
    table.build(stg_tournaments(tournaments_with_genre(silver, genres, "left")), month_home(), fact_name(), homes or homes_for(silver))


def stored_fact(table: VersionedTable, name: str) -> DataFrame:
    """The stored rows of ``fact_teams`` or ``fact_individuals``."""
    return table.read(only=lambda part: part.endswith(f"_{name.removeprefix('fact_')}"))


def refresh_facts(table: VersionedTable, silver: DataFrame, genres: DataFrame) -> DataFrame:
    """Bring both fact tables up to date with new silver rows, in one version.

    The staged row of a game and day is the first of all its rows in a fixed order, so
    it is the first of the stored one and the new ones.  Returns one row per game and day
    whose fact changed."""
    new_rows = stg_tournaments(tournaments_with_genre(silver, genres, "left"))
    old, new = table.merge(new_rows, month_home(), lambda rows: stg_tournaments(rows.drop("case_id")), fact_name(),
                           key=["GameId", "StartDate"])
    side = lambda rows, name: (rows.withColumn("fact", fact_name()).where("fact != 'others'")
                               .select("GameId", "StartDate", F.struct("fact", *rows.columns).alias(name)))
    o, n = side(old, "old"), side(new, "new")
    same_group = o["GameId"].eqNullSafe(n["GameId"]) & o["StartDate"].eqNullSafe(n["StartDate"])
    changed = o.join(n, same_group, "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("old", "new")
    return changed.select(
        F.coalesce("old.GameId", "new.GameId").alias("GameId"), F.coalesce("old.StartDate", "new.StartDate").alias("StartDate"),
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"),
        F.col("old.fact").alias("old_fact"), F.col("new.fact").alias("new_fact"),
        F.col("old.TournamentId").alias("old_id"), F.col("new.TournamentId").alias("new_id"),
        F.col("old.TotalUSDPrize").alias("old_prize"), F.col("new.TotalUSDPrize").alias("new_prize"))


def facts_incremental_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the landed feed batch changes in the stored facts of bronze tournaments."""
    genres = silver_genres(read_table(spark, source_dir, "genres"))
    table = VersionedTable(spark, new_run_dir(spark, "facts"))
    bronze = read_table(spark, source_dir, "tournaments")
    build_facts(table, silver_tournaments(bronze), genres, homes_for(bronze))
    batch = feed.bronze_rows(feed.decode_records(read_table(spark, source_dir, "feed_responses")))
    return refresh_facts(table, silver_tournaments(batch), genres)


# Silver tournaments

def row_key() -> Column:
    """A digest of a whole bronze row."""
    columns = [n for n, _ in SILVER_TYPES["tournaments"]]
    return F.concat_ws("-", F.hex(F.xxhash64(*columns)), F.hex(F.xxhash64(F.lit(1), *columns)))


def keyed_silver(bronze: DataFrame) -> DataFrame:
    """Silver tournaments with the ``row_key`` of the bronze row that each comes from."""
    types = SILVER_TYPES["tournaments"]
    cleaned = drop_duplicate_rows(drop_null_rows(bronze.select(*[n for n, _ in types])))
    repaired = apply_repairs(cleaned.withColumn("row_key", row_key()), DEFAULT_REPAIRS["tournaments"])
    return cast_columns(repaired, [*types, ("row_key", "string")])


def build_silver(table: VersionedTable, bronze: DataFrame) -> None:
    """Start the stored silver tournaments from bronze rows."""
    table.build(keyed_silver(bronze), month_home(), homes=homes_for(bronze))


def append_silver(table: VersionedTable, bronze: DataFrame) -> int:
    """Add the silver rows of new bronze rows.  Rows equal to earlier ones add nothing, and
    no stored row is written again.  Returns how many were added."""
    return table.extend(keyed_silver(bronze), month_home(), "row_key")


def silver_incremental_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored silver tournaments of bronze after adding the landed feed batch in place."""
    table = VersionedTable(spark, new_run_dir(spark, "silver-tournaments"))
    build_silver(table, read_table(spark, source_dir, "tournaments"))
    append_silver(table, feed.bronze_rows(feed.decode_records(read_table(spark, source_dir, "feed_responses"))))
    return table.read().drop("row_key")


def publish_runs(table: VersionedTable, records: DataFrame, runs: list[int]) -> None:
    """Publish a version of silver for each ingestion run that gave records, in order.  Runs
    published before are left out."""
    gave = {r["run_id"] for r in records.select("run_id").distinct().collect()}
    runs = [run for run in runs if run is not None and run in gave]
    if not runs:
        return
    turns = records.sparkSession.createDataFrame(list(zip(runs, range(len(runs)))), "run_id long, turn int")
    rows = records.join(F.broadcast(turns), "run_id")
    # A row belongs to each run that gave it: to the first one that is not published yet.
    given = rows.select(row_key().alias("row_key"), "turn").distinct()
    table.extend_by_load(keyed_silver(feed.bronze_rows(rows)).join(given, "row_key"), month_home(), "row_key",
                         [f"run {run}" for run in runs], F.col("turn"))


def silver_versions(table: VersionedTable, fetched: DataFrame) -> DataFrame:
    """One row per version of stored silver, read back, with the run that made it and when
    that run of ``fetched(run_id, as_of)`` ended."""
    rows = table.read_all().select("TournamentId", "since", "until")
    earlier = Window.partitionBy("TournamentId").orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    # Stays of a tournament's rows may overlap; each goes on from where the earlier ones end.
    ids = (rows.where("TournamentId IS NOT NULL").distinct()
           .withColumn("since", F.greatest("since", F.max("until").over(earlier) + 1)).where("since <= until"))
    count = lambda held, of_rows, of_ids: held.groupBy("since", "until").agg(F.sum(F.lit(of_rows)).alias("rows"), F.sum(F.lit(of_ids)).alias("ids"))
    sizes = stored(count(rows, 1, 0).unionByName(count(ids, 0, 1)), "version-sizes")
    versions = table.spark.createDataFrame(
        [(version, load and int(load.removeprefix("run "))) for version, load in table.loads().items()], "version int, run_id long")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    of_version = (versions.join(sizes, F.col("version").between(F.col("since"), F.col("until")), "left").groupBy("version", "run_id")
                  .agg(total("rows").alias("row_count"), total("ids").alias("tournaments")))
    before = of_version.select((F.col("version") + 1).alias("version"), F.col("row_count").alias("before"))
    return of_version.join(fetched, "run_id", "left").join(before, "version", "left").select(
        "version", "run_id", "as_of", "row_count", "tournaments", (F.col("row_count") - F.coalesce("before", F.lit(0))).alias("added_rows"))


def silver_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver of bronze tournaments, and a new version of it for every landed ingestion run."""
    responses = read_table(spark, source_dir, "feed_responses")
    fetched = responses.groupBy("run_id").agg(F.max("fetched_at").alias("as_of"))
    runs = [r["run_id"] for r in fetched.orderBy("as_of", "run_id").collect()]
    table = VersionedTable(spark, new_run_dir(spark, "silver-versions"))
    build_silver(table, read_table(spark, source_dir, "tournaments"))
    publish_runs(table, stored(feed.decode_records(responses), "feed-records"), runs)
    return silver_versions(table, fetched)
