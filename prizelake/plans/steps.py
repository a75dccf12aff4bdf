"""Single steps of the layer recipes, each runnable on its own over the
landed tables so a data team can inspect what one operator does: a null
drop, a repair, a cast, a count, one check, one extracted field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prizelake.functions.keys import surrogate_key
from prizelake.functions.numbers import first_int
from prizelake.operators.cleaning import apply_repairs, cast_columns, drop_duplicate_rows, drop_null_rows
from prizelake.operators.quality import not_null_failures
from prizelake.plans.gold import gold_tournaments_job
from prizelake.plans.marts import limited, stg_games_job, stg_tournaments_job
from prizelake.plans.silver import silver_genres_job
from prizelake.schemas import DEFAULT_REPAIRS, SILVER_TYPES, STAGING_CHECKS
from prizelake.sources import genre_page
from prizelake.sources.tables import read_table

BRONZE_TABLES = ("tournaments", "games", "genres")


def _bronze(spark: SparkSession, source_dir: str, table: str = "tournaments") -> DataFrame:
    return read_table(spark, source_dir, table).select(*[n for n, _ in SILVER_TYPES[table]])


def parquet_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bronze tournaments table as stored."""
    return read_table(spark, source_dir, "tournaments")


def select_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver genres narrowed to the two columns the games join needs."""
    return silver_genres_job(spark, source_dir).select("GameId", "Genre")


def drop_null_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze tournaments without rows holding a null or a NaN prize."""
    return drop_null_rows(_bronze(spark, source_dir))


def drop_duplicate_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze tournaments with exact repeats removed (nulls compare equal)."""
    return drop_duplicate_rows(_bronze(spark, source_dir))


def conditional_repair_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze tournaments with the known date typo repaired, nothing else changed."""
    return apply_repairs(_bronze(spark, source_dir), DEFAULT_REPAIRS["tournaments"])


def cast_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze tournaments cast to the silver types, without cleaning."""
    return cast_columns(_bronze(spark, source_dir), SILVER_TYPES["tournaments"])


def row_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each bronze table."""
    out = None
    for t in BRONZE_TABLES:
        part = _bronze(spark, source_dir, t).agg(F.count(F.lit(1)).alias("rows"))
        part = part.select(F.lit(t).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def null_row_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each bronze table that the null drop removes."""
    out = None
    for t in BRONZE_TABLES:
        df = _bronze(spark, source_dir, t)
        part = df.agg(F.count_if(~_all_present(df)).cast("bigint").alias("rows"))
        part = part.select(F.lit(t).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def _all_present(df: DataFrame):
    cond = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f.name).isNotNull()
        if f.dataType.simpleString() in ("double", "float"):
            c = c & ~F.isnan(f.name)
        cond = cond & c
    return cond


def duplicate_row_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each bronze table minus its distinct rows, null-bearing rows included."""
    out = None
    for t in BRONZE_TABLES:
        df = _bronze(spark, source_dir, t)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        part = per_row.agg((F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("rows"))
        part = part.select(F.lit(t).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def check_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each failing value of the unique checks: (model, column, value, rows)."""
    models = {"stg_tournaments": stg_tournaments_job(spark, source_dir), "stg_games": stg_games_job(spark, source_dir)}
    out = None
    for c in STAGING_CHECKS:
        if c.check_name != "unique":
            continue
        df = models[c.model]
        part = (df.where(F.col(c.column_name).isNotNull()).groupBy(c.column_name).count().where("count > 1")
                  .select(F.lit(c.model).alias("model"), F.lit(c.column_name).alias("column_name"),
                          F.col(c.column_name).cast("string").alias("value"), F.col("count").alias("rows")))
        out = part if out is None else out.unionByName(part)
    return out


def check_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures of each not-null check: (model, column, failures)."""
    models = {"stg_tournaments": stg_tournaments_job(spark, source_dir), "stg_games": stg_games_job(spark, source_dir)}
    out = None
    for model, df in models.items():
        cols = [c.column_name for c in STAGING_CHECKS if c.model == model and c.check_name == "not_null"]
        part = not_null_failures(df, cols).select(F.lit(model).alias("model"), "column_name", "failures")
        out = part if out is None else out.unionByName(part)
    return out


def surrogate_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging key of every (GameId, StartDate) group of gold tournaments."""
    keys = gold_tournaments_job(spark, source_dir).select("GameId", "StartDate").distinct()
    return keys.withColumn("case_id", surrogate_key("GameId", "StartDate"))


def test_run_limit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tournament staging view with its test-mode cap switched on."""
    return limited(stg_tournaments_job(spark, source_dir), test_run=True)


def _lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return genre_page.page_lists(read_table(spark, source_dir, "genre_pages"))


def extract_first_int_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claimed game count of every genre stats text on the landed pages."""
    return (_lists(spark, source_dir).select("page_id", F.posexplode("stats").alias("position", "stats"))
            .withColumn("games", first_int("stats")))


def extract_link_id_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Game ids of the /games/<id> links on the landed pages, in page order."""
    return _lists(spark, source_dir).select("page_id", F.posexplode("ids").alias("position", "GameId"))


def array_slice_zip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box titles paired with link ids in order, cut to the shorter list."""
    pairs = F.slice(F.arrays_zip("titles", "ids"), 1, F.least(F.size("titles"), F.size("ids")))
    return (_lists(spark, source_dir).select("page_id", F.posexplode(pairs).alias("position", "p"))
            .select("page_id", "position", F.col("p.titles").alias("GameName"), F.col("p.ids").alias("GameId")))


# Check SQL (DuckDB dialect) for the single steps.
_T_COLS = ", ".join(n for n, _ in SILVER_TYPES["tournaments"])


def _duck_not_null(table: str) -> str:
    conds = []
    for n, t in SILVER_TYPES[table]:
        conds.append(f"{n} IS NOT NULL" + (f" AND NOT isnan({n})" if t == "float" else ""))
    return " AND ".join(conds)


DROP_NULL_ROWS_DUCKDB_SQL = f"SELECT {_T_COLS} FROM tournaments WHERE {_duck_not_null('tournaments')}"
DROP_DUPLICATE_ROWS_DUCKDB_SQL = f"SELECT DISTINCT {_T_COLS} FROM tournaments"
CONDITIONAL_REPAIR_DUCKDB_SQL = (
    f"SELECT * REPLACE (CASE WHEN StartDate = '0202-05-07' AND GameId = 785 THEN '2022-05-07' "
    f"ELSE StartDate END AS StartDate) FROM (SELECT {_T_COLS} FROM tournaments)")
ROW_COUNT_DUCKDB_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in BRONZE_TABLES)
NULL_ROW_COUNT_DUCKDB_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE NOT coalesce({_duck_not_null(t)}, false)) AS rows FROM {t}"
    for t in BRONZE_TABLES)
DUPLICATE_ROW_COUNT_DUCKDB_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) - "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(n for n, _ in SILVER_TYPES[t])} FROM {t})) AS rows"
    for t in BRONZE_TABLES)

CHECK_SQL = {
    "drop_null_rows": DROP_NULL_ROWS_DUCKDB_SQL,
    "drop_duplicate_rows": DROP_DUPLICATE_ROWS_DUCKDB_SQL,
    "conditional_repair": CONDITIONAL_REPAIR_DUCKDB_SQL,
    "row_count": ROW_COUNT_DUCKDB_SQL,
    "null_row_count": NULL_ROW_COUNT_DUCKDB_SQL,
    "duplicate_row_count": DUPLICATE_ROW_COUNT_DUCKDB_SQL,
}
