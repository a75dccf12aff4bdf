"""Lake writes, catalog publishing and CSV round trips."""

from pyspark.sql import Row

from prizelake.plans import pipelines
from prizelake.schemas import BRONZE_TOURNAMENTS
from prizelake.sources.sinks import Lake, csv_export, read_csv_export
from prizelake.sources.tables import read_table


def _multiset(df):
    return sorted((tuple("NaN" if isinstance(x, float) and x != x else x for x in r) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def test_csv_round_trip(spark, data_dir, scratch_dir):
    bronze = read_table(spark, f"{data_dir}/odd", "tournaments")
    # Made-up awkward values: empty text, outer spaces, quotes, commas, line breaks, NaN.
    extra = spark.createDataFrame([
        Row(TournamentId=1, TournamentName="", GameId=None, StartDate=" 2020-01-01 ", EndDate='say "hi", ok',
            Location="line\nbreak\r\nhere", Teamplay=1, TotalUSDPrize=float("nan")),
        Row(TournamentId=2, TournamentName=None, GameId=5, StartDate="", EndDate=None, Location=" ",
            Teamplay=None, TotalUSDPrize=None)], BRONZE_TOURNAMENTS)
    table = bronze.unionByName(extra)
    paths = csv_export({"tournaments": table}, scratch_dir)
    back = read_csv_export(spark, paths["tournaments"], BRONZE_TOURNAMENTS)
    assert _multiset(back) == _multiset(table)
    csv_export({"tournaments": extra}, scratch_dir)
    assert read_csv_export(spark, paths["tournaments"], BRONZE_TOURNAMENTS).count() == 2


def test_lake_append_overwrite_and_empty(spark, data_dir, scratch_dir):
    lake = Lake(spark, scratch_dir)
    games = read_table(spark, f"{data_dir}/sf0.001", "games")
    lake.overwrite(games, "bronze", "games")
    lake.append(games, "bronze", "games")
    assert lake.read("bronze", "games").count() == 2 * games.count()
    assert lake.overwrite_unless_empty(games.limit(0), "bronze", "games") is False
    assert lake.read("bronze", "games").count() == 2 * games.count()
    lake.overwrite(games, "bronze", "games")
    assert lake.read("bronze", "games").count() == games.count()
    name = lake.publish("bronze", "games", "bronze_test")
    assert spark.table(name).count() == games.count()


def test_bronze_refresh_records_progress(spark, data_dir, scratch_dir):
    src = f"{data_dir}/sf0.001"
    lake = Lake(spark, scratch_dir)
    for t in pipelines.BRONZE_TABLES:
        lake.overwrite(read_table(spark, src, t), "bronze", t)
    before = read_table(spark, src, "tournaments").count()
    first = {r.table_name: r.row_count for r in pipelines.bronze_refresh(spark, src, lake).collect()}
    from prizelake.plans.ingest import feed_decode_append_job
    assert first["tournaments"] == before + feed_decode_append_job(spark, src).count()
    second = {r.table_name: r.row_count for r in pipelines.bronze_refresh(spark, src, lake).collect()}
    assert second["tournaments"] == first["tournaments"]
    full = {(r.layer, r.table_name): r.row_count for r in pipelines.full_refresh(spark, src, lake, "dev").collect()}
    assert full[("bronze", "tournaments")] == first["tournaments"]
    assert full[("marts", "fact_teams")] == spark.table("dev.fact_teams").count()
    assert len(full) == 12


def test_feed_batch_written_twice_lands_once(spark, data_dir, scratch_dir):
    src = f"{data_dir}/sf0.001"
    lake = Lake(spark, scratch_dir)
    lake.overwrite(read_table(spark, src, "tournaments"), "bronze", "tournaments")
    base = lake.read("bronze", "tournaments").count()
    # A run that stops after writing the batch but before recording progress...
    pipelines.write_feed_batch(spark, src, lake)
    # ...is followed by a full run over the same landed input.
    pipelines.ingest_feed(spark, src, lake)
    from prizelake.plans.ingest import feed_decode_append_job
    assert lake.read("bronze", "tournaments").count() == base + feed_decode_append_job(spark, src).count()
    pipelines.ingest_feed(spark, src, lake)
    assert lake.read("bronze", "tournaments").count() == base + feed_decode_append_job(spark, src).count()


def test_only_a_missing_folder_counts_as_no_table(spark, scratch_dir):
    import pytest
    from prizelake.sources.versions import folder_exists

    assert not folder_exists(spark.read.format("parquet"), f"{scratch_dir}/none")
    with open(f"{scratch_dir}/part-0.parquet", "w") as file:
        file.write("not a table; made up for the test")
    with pytest.raises(Exception):
        folder_exists(spark.read.format("parquet"), scratch_dir)


def test_published_bronze_table_reads_appended_batches(spark, scratch_dir):
    from prizelake.schemas import BRONZE_SCHEMAS
    from prizelake.sources.sinks import Lake

    lake = Lake(spark, f"{scratch_dir}/lake")
    schema = BRONZE_SCHEMAS["tournaments"]
    rows = spark.createDataFrame([(None,) * len(schema)] * 5, schema)
    for batch in ("ingest-0", "ingest-5"):
        lake.table("bronze", "tournaments").put(rows, batch)
    table = spark.table(lake.publish("bronze", "tournaments", "bronze_batches"))
    assert table.count() == 10 and "ingest" not in table.columns
