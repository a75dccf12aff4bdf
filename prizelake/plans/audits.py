"""Audits of the silver and gold layers: coverage gaps, suspicious rows,
collapsed tournaments, cast failures and the warn-only quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prizelake.functions.text import normalize_key
from prizelake.operators.cleaning import apply_repairs, cast_expr, drop_duplicate_rows, drop_null_rows
from prizelake.operators.intervals import overlapping_ids
from prizelake.operators.quality import REPORT_COLUMNS, cleaning_audit, run_checks
from prizelake.plans.gold import (
    GOLD_TOURNAMENTS_DUCKDB_SQL, TOURNAMENTS_INNER_GENRE_DUCKDB_SQL, gold_tournaments_job,
    tournaments_inner_genre_job)
from prizelake.plans.marts import (
    STG_GAMES_DUCKDB_SQL, STG_TOURNAMENTS_DUCKDB_SQL, stg_games_job, stg_tournaments, stg_tournaments_job)
from prizelake.plans.silver import (
    SILVER_GAMES_DUCKDB_SQL, SILVER_GENRES_DUCKDB_SQL, SILVER_TOURNAMENTS_DUCKDB_SQL, silver_games_job,
    silver_genres_job, silver_tournaments_job)
from prizelake.schemas import DEFAULT_REPAIRS, SILVER_TYPES, STAGING_CHECKS
from prizelake.sources.tables import read_table

def _month():
    return F.trunc("StartDate", "month").alias("month")


def location_key(col: str = "Location"):
    """Location spelling normalized: NFC, trimmed, inner spaces collapsed, case-folded."""
    return normalize_key(col)


def active_games_by_month(silver: DataFrame) -> DataFrame:
    rows = silver.where(F.col("StartDate").isNotNull() & F.col("GameId").isNotNull())
    return rows.groupBy(_month()).agg(F.countDistinct("GameId").alias("games"),
                                    F.countDistinct("TournamentId").alias("tournaments"))


def date_sanity_report(silver: DataFrame) -> DataFrame:
    s, e = F.col("StartDate"), F.col("EndDate")
    issue = (F.when(s.isNotNull() & e.isNotNull() & (e < s), "end_before_start")
              .when(s < F.lit("1998-01-01").cast("date"), "start_before_1998")
              .when(s.isNull(), "null_start")
              .when(e.isNull(), "null_end"))
    return (silver.withColumn("issue", issue).where(F.col("issue").isNotNull())
                  .groupBy("GameId", "issue")
                  .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("TournamentId").alias("tournaments")))


def location_normalized_counts(silver: DataFrame) -> DataFrame:
    """Per normalized location: distinct tournaments, raw spellings and the
    prize summed over ids (largest prize per id).  Each row contributes an
    id entry and a spelling entry to one partial aggregation, so the table
    is scanned and normalized once."""
    keyed = silver.withColumn("location_key", location_key()).where(F.col("location_key") != "")
    entries = keyed.select("location_key", F.explode(F.array(
        F.struct(F.lit("id").alias("kind"), F.col("TournamentId").cast("string").alias("item"),
                 F.col("TotalUSDPrize").cast("double").alias("p")),
        F.struct(F.lit("spelling").alias("kind"), F.col("Location").alias("item"),
                 F.lit(None).cast("double").alias("p")))).alias("e"))
    items = (entries.where(F.col("e.item").isNotNull())
                    .groupBy("location_key", "e.kind", "e.item").agg(F.max("e.p").alias("p")))
    is_id = F.col("kind") == "id"
    return items.groupBy("location_key").agg(
        F.count_if(is_id).alias("tournaments"), F.count_if(~is_id).alias("spellings"),
        F.sum(F.when(is_id, F.col("p"))).alias("prize_usd"))


def suspected_duplicate_tournaments(silver: DataFrame) -> DataFrame:
    rows = (silver.where(F.col("GameId").isNotNull() & F.col("StartDate").isNotNull()
                         & F.col("EndDate").isNotNull() & F.col("TournamentName").isNotNull()
                         & F.col("TournamentId").isNotNull())
                  .select("GameId", normalize_key("TournamentName").alias("name_key"), "TournamentId", "StartDate", "EndDate"))
    pairs = overlapping_ids(rows, ["GameId", "name_key"], "TournamentId", "StartDate", "EndDate")
    return pairs.select("id_a", "id_b", "GameId", "name_key")


def multi_game_events(silver: DataFrame) -> DataFrame:
    rows = (silver.where(F.col("GameId").isNotNull() & F.col("StartDate").isNotNull()
                         & F.col("EndDate").isNotNull() & F.col("TournamentId").isNotNull())
                  .withColumn("location_key", location_key())
                  .where((F.col("location_key") != "") & (F.col("location_key") != "online"))
                  .select("location_key", "TournamentId", "StartDate", "EndDate", "GameId"))
    return overlapping_ids(rows, ["location_key"], "TournamentId", "StartDate", "EndDate", differ="GameId")


def describe_profile(silver: DataFrame) -> DataFrame:
    cols = ["GameId", "Teamplay", "TotalUSDPrize", "TournamentId"]
    stats = []
    for c in cols:
        v = F.col(c).cast("double")
        stats += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                  F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    one = silver.agg(*stats)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max")) for c in cols]))
    return one.select(rows.alias("r")).select("r.*")


def staging_collapse_loss(gold: DataFrame) -> DataFrame:
    staged = stg_tournaments(gold)
    per_id = (gold.where(F.col("TournamentId").isNotNull())
                  .groupBy("GameId", "StartDate", "TournamentId").agg(F.max("TotalUSDPrize").alias("p")))
    kept = staged.select(F.col("GameId").alias("k_game"), F.col("StartDate").alias("k_start"),
                         F.col("TournamentId").cast("int").alias("kept_id"))
    joined = per_id.join(kept, per_id["GameId"].eqNullSafe(kept["k_game"])
                         & per_id["StartDate"].eqNullSafe(kept["k_start"]), "left")
    lost = F.when(~F.col("TournamentId").eqNullSafe(F.col("kept_id")), F.col("p").cast("double"))
    out = joined.groupBy("GameId", "StartDate").agg(
        F.count(F.lit(1)).alias("tournaments"), F.first("kept_id", ignorenulls=True).alias("kept_id"),
        F.coalesce(F.sum(lost), F.lit(0.0)).alias("lost_prize"))
    return (out.where(F.col("tournaments") > 1)
               .select("GameId", "StartDate", "tournaments", "kept_id",
                       (F.col("tournaments") - 1).alias("lost"), "lost_prize"))


def game_totals_reconciliation(staged_games: DataFrame, silver: DataFrame) -> DataFrame:
    per_id = (silver.where(F.col("TournamentId").isNotNull() & F.col("GameId").isNotNull())
                    .groupBy("GameId", "TournamentId").agg(F.max("TotalUSDPrize").alias("p")))
    per_game = per_id.groupBy(F.col("GameId").cast("bigint").alias("GameId")).agg(
        F.count(F.lit(1)).alias("counted_tournaments"), F.sum(F.col("p").cast("double")).alias("counted_prize"))
    j = staged_games.join(per_game, "GameId", "left")
    counted_t = F.coalesce("counted_tournaments", F.lit(0))
    counted_p = F.coalesce("counted_prize", F.lit(0.0))
    site_p = F.col("TotalUSDPrize")
    return j.select("GameId", "GameName", F.col("TotalTournaments").alias("site_tournaments"),
                    counted_t.alias("counted_tournaments"),
                    (F.col("TotalTournaments") - counted_t).alias("tournament_gap"),
                    site_p.alias("site_prize"), counted_p.alias("counted_prize"),
                    F.when(site_p != 0, counted_p / site_p).alias("prize_ratio"))


def games_without_genre(silver_t: DataFrame, silver_g: DataFrame, silver_genres: DataFrame) -> DataFrame:
    t_ids = (silver_t.where(F.col("GameId").isNotNull()).groupBy("GameId")
                     .agg(F.countDistinct("TournamentId").alias("tournaments")))
    g_ids = (silver_g.where(F.col("GameId").isNotNull()).groupBy("GameId")
                     .agg(F.min("GameName").alias("game_name")))
    cands = t_ids.join(g_ids, "GameId", "full")
    without = cands.join(silver_genres.where(F.col("GameId").isNotNull()).select("GameId").distinct(),
                         "GameId", "left_anti")
    return without.select("GameId", "game_name", F.coalesce("tournaments", F.lit(0)).alias("tournaments"),
                          F.col("game_name").isNotNull().alias("in_games"))


def multi_genre_games(silver_genres: DataFrame) -> DataFrame:
    g = silver_genres.groupBy("GameId").agg(F.array_sort(F.collect_set("Genre")).alias("genres"))
    return (g.where(F.size("genres") > 1)
             .select("GameId", F.size("genres").cast("bigint").alias("genre_count"), "genres"))


def game_name_mismatch(silver_g: DataFrame, silver_genres: DataFrame) -> DataFrame:
    a = silver_g.where(F.col("GameId").isNotNull()).select("GameId", F.col("GameName").alias("lookup_name")).distinct()
    b = silver_genres.where(F.col("GameId").isNotNull()).select("GameId", F.col("GameName").alias("page_name")).distinct()
    pairs = a.join(b, "GameId").where(F.col("lookup_name") != F.col("page_name"))
    cosmetic = (normalize_key("lookup_name", unescape_entities=True)
                == normalize_key("page_name", unescape_entities=True))
    return pairs.select("GameId", "lookup_name", "page_name", cosmetic.alias("cosmetic"))


def cast_failures(bronze: DataFrame, table: str) -> DataFrame:
    """Values that survive cleaning but turn null in the silver casts."""
    types = SILVER_TYPES[table]
    cleaned = apply_repairs(drop_duplicate_rows(drop_null_rows(bronze.select(*[n for n, _ in types]))),
                            DEFAULT_REPAIRS[table])
    checked = [(n, t) for n, t in types if t != "string"]
    fails = F.explode(F.array(*[
        F.when(F.col(n).isNotNull() & cast_expr(n, t).isNull(),
               F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("text")))
        for n, t in checked]))
    found = cleaned.select(fails.alias("f")).where(F.col("f").isNotNull()).select("f.*")
    return found.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("text").alias("distinct_values"),
        F.min("text").alias("example")).select(F.lit(table).alias("table_name"), "*")


def quality_report(staged_t: DataFrame, staged_g: DataFrame) -> DataFrame:
    return run_checks({"stg_tournaments": staged_t, "stg_games": staged_g}, STAGING_CHECKS).select(*REPORT_COLUMNS)


def active_games_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct games and tournaments starting in each month."""
    return active_games_by_month(silver_tournaments_job(spark, source_dir))


def date_sanity_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tournaments with impossible or suspicious dates per game."""
    return date_sanity_report(silver_tournaments_job(spark, source_dir))


def location_normalized_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tournament counts per normalized location with its raw spellings."""
    return location_normalized_counts(silver_tournaments_job(spark, source_dir))


def suspected_duplicate_tournaments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different ids of one game with one normalized name and overlapping dates."""
    return suspected_duplicate_tournaments(silver_tournaments_job(spark, source_dir))


def multi_game_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tournaments of different games in one town on overlapping days."""
    return multi_game_events(silver_tournaments_job(spark, source_dir))


def describe_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of silver's numeric columns."""
    return describe_profile(silver_tournaments_job(spark, source_dir))


def join_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of silver tournaments and after the left and inner genre joins."""
    stages = [("silver", silver_tournaments_job(spark, source_dir)),
              ("left_join", gold_tournaments_job(spark, source_dir)),
              ("inner_join", tournaments_inner_genre_job(spark, source_dir))]
    out = None
    for name, df in stages:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def staging_collapse_loss_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Game days whose tournaments collapse into one staged row, and the loss."""
    return staging_collapse_loss(gold_tournaments_job(spark, source_dir))


def game_totals_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site totals of each staged game against the counted tournament records."""
    return game_totals_reconciliation(stg_games_job(spark, source_dir), silver_tournaments_job(spark, source_dir))


def games_without_genre_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games with tournaments or site totals but no genre."""
    return games_without_genre(silver_tournaments_job(spark, source_dir), silver_games_job(spark, source_dir),
                               silver_genres_job(spark, source_dir))


def multi_genre_games_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games listed under more than one genre."""
    return multi_genre_games(silver_genres_job(spark, source_dir))


def game_name_mismatch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games whose lookup name differs from the genre page name."""
    return game_name_mismatch(silver_games_job(spark, source_dir), silver_genres_job(spark, source_dir))


def cast_failure_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and column, values that turn null in the silver casts."""
    out = None
    for table in ("tournaments", "games", "genres"):
        part = cast_failures(read_table(spark, source_dir, table), table)
        out = part if out is None else out.unionByName(part)
    return out


def quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 19 warn-only checks on the two staging models."""
    return quality_report(stg_tournaments_job(spark, source_dir), stg_games_job(spark, source_dir))


# Check SQL (DuckDB dialect) for the audits; tests compare the jobs with it.
_S = f"({SILVER_TOURNAMENTS_DUCKDB_SQL})"

ACTIVE_GAMES_BY_MONTH_DUCKDB_SQL = f"""
SELECT CAST(date_trunc('month', StartDate) AS DATE) AS month, count(DISTINCT GameId) AS games,
       count(DISTINCT TournamentId) AS tournaments
FROM {_S} WHERE StartDate IS NOT NULL AND GameId IS NOT NULL GROUP BY 1
"""
DATE_SANITY_REPORT_DUCKDB_SQL = f"""
SELECT GameId, issue, count(*) AS rows, count(DISTINCT TournamentId) AS tournaments FROM (
  SELECT *, CASE WHEN StartDate IS NOT NULL AND EndDate IS NOT NULL AND EndDate < StartDate THEN 'end_before_start'
                 WHEN StartDate < DATE '1998-01-01' THEN 'start_before_1998'
                 WHEN StartDate IS NULL THEN 'null_start'
                 WHEN EndDate IS NULL THEN 'null_end' END AS issue
  FROM {_S}) WHERE issue IS NOT NULL GROUP BY ALL
"""
DESCRIBE_PROFILE_DUCKDB_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, "
    f"min(x) AS min, max(x) AS max FROM (SELECT CAST({c} AS DOUBLE) AS x FROM {_S})"
    for c in ("GameId", "Teamplay", "TotalUSDPrize", "TournamentId"))
JOIN_ROW_COUNTS_DUCKDB_SQL = f"""
SELECT 'silver' AS stage, count(*) AS row_count FROM {_S}
UNION ALL SELECT 'left_join', count(*) FROM ({GOLD_TOURNAMENTS_DUCKDB_SQL})
UNION ALL SELECT 'inner_join', count(*) FROM ({TOURNAMENTS_INNER_GENRE_DUCKDB_SQL})
"""
MULTI_GENRE_GAMES_DUCKDB_SQL = f"""
SELECT GameId, count(*) AS genre_count, list_sort(list(Genre)) AS genres
FROM (SELECT DISTINCT GameId, Genre FROM ({SILVER_GENRES_DUCKDB_SQL})) GROUP BY GameId HAVING count(*) > 1
"""
GAMES_WITHOUT_GENRE_DUCKDB_SQL = f"""
WITH t AS (SELECT GameId, count(DISTINCT TournamentId) AS n FROM {_S} WHERE GameId IS NOT NULL GROUP BY 1),
g AS (SELECT GameId, min(GameName) AS nm FROM ({SILVER_GAMES_DUCKDB_SQL}) WHERE GameId IS NOT NULL GROUP BY 1),
c AS (SELECT coalesce(t.GameId, g.GameId) AS GameId, g.nm, t.n FROM t FULL JOIN g ON t.GameId = g.GameId)
SELECT GameId, nm AS game_name, coalesce(n, 0) AS tournaments, nm IS NOT NULL AS in_games FROM c
WHERE GameId NOT IN (SELECT GameId FROM ({SILVER_GENRES_DUCKDB_SQL}) WHERE GameId IS NOT NULL)
"""
GAME_TOTALS_RECONCILIATION_DUCKDB_SQL = f"""
WITH i AS (SELECT GameId, TournamentId, max(TotalUSDPrize) AS p FROM {_S}
           WHERE TournamentId IS NOT NULL AND GameId IS NOT NULL GROUP BY ALL),
g AS (SELECT CAST(GameId AS BIGINT) AS GameId, count(*) AS n, sum(CAST(p AS DOUBLE)) AS cp FROM i GROUP BY 1)
SELECT s.GameId, s.GameName, s.TotalTournaments AS site_tournaments, coalesce(g.n, 0) AS counted_tournaments,
       s.TotalTournaments - coalesce(g.n, 0) AS tournament_gap, s.TotalUSDPrize AS site_prize,
       coalesce(g.cp, 0.0) AS counted_prize,
       CASE WHEN s.TotalUSDPrize <> 0 THEN coalesce(g.cp, 0.0) / s.TotalUSDPrize END AS prize_ratio
FROM ({STG_GAMES_DUCKDB_SQL}) s LEFT JOIN g ON s.GameId = g.GameId
"""
STAGING_COLLAPSE_LOSS_DUCKDB_SQL = f"""
WITH i AS (SELECT GameId, StartDate, TournamentId, max(TotalUSDPrize) AS p FROM ({GOLD_TOURNAMENTS_DUCKDB_SQL})
           WHERE TournamentId IS NOT NULL GROUP BY ALL),
s AS (SELECT GameId, StartDate, TournamentId AS kept FROM ({STG_TOURNAMENTS_DUCKDB_SQL}))
SELECT i.GameId, i.StartDate, count(*) AS tournaments, CAST(any_value(s.kept) AS INTEGER) AS kept_id,
       count(*) - 1 AS lost,
       coalesce(sum(CAST(i.p AS DOUBLE)) FILTER (WHERE i.TournamentId IS DISTINCT FROM s.kept), 0.0) AS lost_prize
FROM i LEFT JOIN s ON i.GameId IS NOT DISTINCT FROM s.GameId AND i.StartDate IS NOT DISTINCT FROM s.StartDate
GROUP BY i.GameId, i.StartDate HAVING count(*) > 1
"""


def _duck_strict_date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND substr({c}, 1, 4) <> '0000' THEN TRY_CAST({c} AS DATE) END")


def _duck_cast_failures(table: str, cols: list[tuple[str, str]], repaired_start: bool) -> str:
    allc = ", ".join(n for n, _ in SILVER_TYPES[table])
    not_null = " AND ".join(f"{n} IS NOT NULL" for n, _ in SILVER_TYPES[table])
    nan = " AND NOT isnan(TotalUSDPrize)" if "TotalUSDPrize" in allc else ""
    base = f"(SELECT DISTINCT {allc} FROM {table} WHERE {not_null}{nan})"
    if repaired_start:
        base = (f"(SELECT * REPLACE (CASE WHEN StartDate = '0202-05-07' AND GameId = 785 THEN '2022-05-07' "
                f"ELSE StartDate END AS StartDate) FROM {base})")
    parts = []
    for n, t in cols:
        failed = f"{_duck_strict_date(n)} IS NULL" if t == "date" else f"TRY_CAST({n} AS INTEGER) IS NULL"
        parts.append(f"SELECT '{n}' AS column_name, CAST({n} AS VARCHAR) AS text FROM {base} WHERE {failed}")
    return (f"SELECT '{table}' AS table_name, column_name, count(*) AS failures, count(DISTINCT text) AS distinct_values, "
            f"min(text) AS example FROM ({' UNION ALL '.join(parts)}) GROUP BY column_name")


CAST_FAILURE_REPORT_DUCKDB_SQL = " UNION ALL ".join([
    _duck_cast_failures("tournaments", [("EndDate", "date"), ("GameId", "int"), ("StartDate", "date"),
                                        ("Teamplay", "int"), ("TournamentId", "int")], True),
    _duck_cast_failures("games", [("GameId", "int"), ("TotalPlayers", "int"), ("TotalTournaments", "int")], False),
    _duck_cast_failures("genres", [("GameId", "int")], False),
])


def _duck_quality() -> str:
    models = {"stg_tournaments": STG_TOURNAMENTS_DUCKDB_SQL, "stg_games": STG_GAMES_DUCKDB_SQL}
    parts = []
    for c in STAGING_CHECKS:
        src = f"({models[c.model]})"
        if c.check_name == "unique":
            failures = (f"(SELECT count(*) FROM (SELECT {c.column_name} FROM {src} WHERE {c.column_name} IS NOT NULL "
                        f"GROUP BY 1 HAVING count(*) > 1))")
        else:
            failures = f"(SELECT count(*) FROM {src} WHERE {c.column_name} IS NULL)"
        parts.append(f"SELECT '{c.model}' AS model, '{c.column_name}' AS column_name, '{c.check_name}' AS check_name, "
                     f"'{c.severity}' AS severity, {failures} AS failures")
    return (f"SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status "
            f"FROM ({' UNION ALL '.join(parts)})")


QUALITY_REPORT_DUCKDB_SQL = _duck_quality()

LOCATION_NORMALIZED_COUNTS_DUCKDB_SQL = f"""
WITH k AS (SELECT *, lower(regexp_replace(trim(nfc_normalize(Location)), '\\s+', ' ', 'g')) AS location_key
           FROM {_S}),
i AS (SELECT location_key, TournamentId, max(CAST(TotalUSDPrize AS DOUBLE)) AS p FROM k
      WHERE location_key <> '' AND TournamentId IS NOT NULL GROUP BY ALL)
SELECT s.location_key, coalesce(c.n, 0) AS tournaments, s.spellings, c.p AS prize_usd FROM
  (SELECT location_key, count(DISTINCT Location) AS spellings FROM k WHERE location_key <> '' GROUP BY 1) s
  LEFT JOIN (SELECT location_key, count(*) AS n, sum(p) AS p FROM i GROUP BY 1) c ON s.location_key = c.location_key
"""


def _duck_cleaning_audit() -> str:
    parts = []
    for t in ("tournaments", "games", "genres"):
        cols = ", ".join(n for n, _ in SILVER_TYPES[t])
        present = " AND ".join(f"{n} IS NOT NULL" + (f" AND NOT isnan({n})" if ty == "float" else "")
                               for n, ty in SILVER_TYPES[t])
        parts.append(
            f"SELECT '{t}' AS table_name, 'before' AS stage, count(*) AS row_count, "
            f"count(*) FILTER (WHERE NOT coalesce({present}, false)) AS null_rows, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {t})) AS duplicate_rows FROM {t}")
        parts.append(
            f"SELECT '{t}', 'after', count(*), 0, 0 FROM (SELECT DISTINCT {cols} FROM {t} WHERE {present})")
    return " UNION ALL ".join(parts)


CLEANING_AUDIT_DUCKDB_SQL = _duck_cleaning_audit()

CHECK_SQL = {
    "active_games_by_month": ACTIVE_GAMES_BY_MONTH_DUCKDB_SQL,
    "date_sanity_report": DATE_SANITY_REPORT_DUCKDB_SQL,
    "describe_profile": DESCRIBE_PROFILE_DUCKDB_SQL,
    "join_row_counts": JOIN_ROW_COUNTS_DUCKDB_SQL,
    "multi_genre_games": MULTI_GENRE_GAMES_DUCKDB_SQL,
    "games_without_genre": GAMES_WITHOUT_GENRE_DUCKDB_SQL,
    "game_totals_reconciliation": GAME_TOTALS_RECONCILIATION_DUCKDB_SQL,
    "staging_collapse_loss": STAGING_COLLAPSE_LOSS_DUCKDB_SQL,
    "cast_failure_report": CAST_FAILURE_REPORT_DUCKDB_SQL,
    "quality_report": QUALITY_REPORT_DUCKDB_SQL,
    "location_normalized_counts": LOCATION_NORMALIZED_COUNTS_DUCKDB_SQL,
    "cleaning_audit": CLEANING_AUDIT_DUCKDB_SQL,
}


def cleaning_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, null rows and duplicate rows of each bronze table before and
    after the null and duplicate drops (nothing is written)."""
    out = None
    for table in ("tournaments", "games", "genres"):
        bronze = read_table(spark, source_dir, table).select(*[n for n, _ in SILVER_TYPES[table]])
        part = cleaning_audit(bronze).select(F.lit(table).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out
