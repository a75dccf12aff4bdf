"""Bronze-stage queries over the landed responses and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prizelake.functions.dates import strict_date, utc_date
from prizelake.operators.dedup import first_per_group
from prizelake.session import new_run_dir
from prizelake.sources import feed, genre_page, lookup
from prizelake.sources.feed import BRONZE_COLUMNS
from prizelake.sources.sinks import Lake
from prizelake.sources.tables import read_table

_VERSION_COLUMNS = ["TournamentName", "GameId", "StartDate", "EndDate", "Location", "Teamplay", "TotalUSDPrize"]


def response_triage(feed_responses: DataFrame, lookup_responses: DataFrame) -> DataFrame:
    f = feed.triage(feed_responses).select(F.lit("feed").alias("source"), "run_id", "request", "fetched_at",
                                           "status", "outcome")
    g = lookup.triage(lookup_responses).select(F.lit("lookup").alias("source"), F.lit(None).cast("bigint").alias("run_id"),
                                               "request", "fetched_at", "status", "outcome")
    return f.unionByName(g)


def lookup_worklist(bronze: DataFrame, records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Games whose site totals were never answered, or that had news since the last answer.

    News are feed records that differ from every bronze row; a record read again counts
    from its first fetch, so re-reading makes no game outdated."""
    answers = (lookup.triage(lookups).where(F.col("outcome").isin("data", "no_data"))
               .groupBy(F.col("request").alias("GameId")).agg(F.max("fetched_at").alias("answered_at")))
    rows = bronze.select(*BRONZE_COLUMNS, F.lit(True).alias("known"), F.lit(None).cast("timestamp").alias("fetched_at")).unionByName(
        records.select(*BRONZE_COLUMNS, F.lit(False).alias("known"), "fetched_at")).where("GameId IS NOT NULL")
    versions = rows.groupBy(*BRONZE_COLUMNS).agg(F.max("known").alias("known"), F.min("fetched_at").alias("since"))
    dated = versions.join(answers, "GameId", "left")
    news = ~F.col("known") & (F.col("answered_at").isNull() | (F.col("since") > F.col("answered_at")))
    games = dated.groupBy("GameId").agg(F.max("answered_at").alias("answered_at"), F.max(news).alias("late"),
                                        F.count_distinct(F.when(news, F.col("TournamentId"))).alias("new_tournaments"))
    return games.where("answered_at IS NULL OR late").select(
        "GameId", F.when(F.col("answered_at").isNull(), "unanswered").otherwise("outdated").alias("reason"), "answered_at", "new_tournaments")


def lookup_worklist_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The games that the next run should look up."""
    return lookup_worklist(read_table(spark, source_dir, "tournaments"), feed.decode_records(read_table(spark, source_dir, "feed_responses")),
                           read_table(spark, source_dir, "lookup_responses"))


def rejected_attempts(triaged: DataFrame) -> DataFrame:
    """Attempts of :func:`response_triage` that gave no answer, or one that can't be read."""
    return triaged.where(F.col("outcome").isin("failure", "malformed"))


def late_reported_tournaments(records: DataFrame, bronze: DataFrame, min_days: int = 30) -> DataFrame:
    """Feed tournaments unknown to bronze whose first fetch came more than
    ``min_days`` days after their end."""
    new = records.where(F.col("TournamentId").isNotNull()).join(
        bronze.select("TournamentId").where(F.col("TournamentId").isNotNull()), "TournamentId", "left_anti")
    per_time = new.groupBy("TournamentId", "fetched_at").agg(F.max(strict_date("EndDate")).alias("end_day"))
    first = per_time.groupBy("TournamentId").agg(F.min(F.struct("fetched_at", "end_day")).alias("f"))
    out = first.select("TournamentId", F.col("f.fetched_at").alias("first_fetched_at"), F.col("f.end_day").alias("end_day"))
    late = F.datediff(utc_date("first_fetched_at"), F.col("end_day"))
    return (out.where(F.col("end_day").isNotNull()).withColumn("days_late", late.cast("int"))
               .where(F.col("days_late") > min_days))


def tournament_revisions(bronze: DataFrame, records: DataFrame) -> DataFrame:
    """Ids delivered in more than one version, with the fields that changed."""
    rows = bronze.select(*BRONZE_COLUMNS).unionByName(records.select(*BRONZE_COLUMNS))
    versions = rows.where(F.col("TournamentId").isNotNull()).groupBy("TournamentId", *_VERSION_COLUMNS).count()
    # A field changed when its versions disagree: two different values
    # (min differs from max; NaN equals NaN) or a null beside a value.
    aggs = [F.count(F.lit(1)).alias("versions")]
    for c in _VERSION_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    per_id = versions.groupBy("TournamentId").agg(*aggs).where(F.col("versions") > 1)

    def differs(c):
        some_null = (F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("versions"))
        return some_null | (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
    changed = F.array_sort(F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in _VERSION_COLUMNS])))
    return per_id.select("TournamentId", "versions", changed.alias("changed_fields"))


def feed_decode_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows decoded from all landed feed responses."""
    return feed.bronze_rows(feed.decode_records(read_table(spark, source_dir, "feed_responses")))


def game_lookup_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze games rebuilt from the lookup answers for every game in bronze tournaments."""
    ids = lookup.distinct_game_ids(read_table(spark, source_dir, "tournaments"))
    return lookup.decode_lookups(read_table(spark, source_dir, "lookup_responses"), ids)


def genre_page_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """(page_id, Genre, GameName, GameId) of every landed genre page."""
    return genre_page.assign_genres(genre_page.page_lists(read_table(spark, source_dir, "genre_pages")))


def genre_consensus(assigned: DataFrame, pages: DataFrame) -> DataFrame:
    """One genre and name per game id of ``assigned(page_id, Genre, GameName, GameId)``.

    Each page has one vote for every genre that it gives the game.  The most votes win,
    of equal ones the genre on the newest page, then the smaller text; names likewise."""
    votes = (assigned.where("GameId IS NOT NULL").join(pages.select("page_id", "fetched_at"), "page_id")
             .select("GameId", "Genre", "GameName", F.struct("fetched_at", "page_id").alias("page")).distinct())

    def winner(column: str) -> DataFrame:
        support = (votes.select("GameId", column, "page").distinct().groupBy("GameId", column)
                   .agg(F.count(F.lit(1)).alias("supporting_pages"), F.max("page").alias("latest")))
        return first_per_group(support, ["GameId"], [F.desc("supporting_pages"), F.desc("latest"), F.col(column).asc()])

    pages_of = votes.select("GameId", "page").distinct().groupBy("GameId").agg(F.count(F.lit(1)).alias("pages"))
    return (winner("Genre").join(winner("GameName").select("GameId", "GameName"), "GameId").join(pages_of, "GameId")
            .select("GameId", "GameName", "Genre", "pages", "supporting_pages"))


def genre_consensus_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One genre and name per game, settled by all landed genre pages."""
    return genre_consensus(genre_page_refresh_job(spark, source_dir), read_table(spark, source_dir, "genre_pages"))


def genre_page_consistency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre page, whether claimed counts, boxes and links agree."""
    return genre_page.consistency(genre_page.page_lists(read_table(spark, source_dir, "genre_pages")))


def response_triage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed feed and lookup attempt with its outcome.  Failures and malformed
    answers also go to a rejects table in the shared folder."""
    triaged = response_triage(read_table(spark, source_dir, "feed_responses"), read_table(spark, source_dir, "lookup_responses"))
    Lake(spark, new_run_dir(spark, "response-triage")).append(rejected_attempts(triaged), "rejects", "responses")
    return triaged


def feed_gap_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed pages that never delivered usable data in their run."""
    return feed.gap_report(read_table(spark, source_dir, "feed_responses"))


def feed_schema_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys and value kinds found in feed records against the declared schema."""
    return feed.schema_drift(read_table(spark, source_dir, "feed_responses"))


def late_reported_tournaments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """New feed tournaments first fetched more than 30 days after they ended."""
    return late_reported_tournaments(feed.decode_records(read_table(spark, source_dir, "feed_responses")),
                                     read_table(spark, source_dir, "tournaments"))


def tournament_revisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tournaments delivered in several versions across bronze and the feed."""
    return tournament_revisions(read_table(spark, source_dir, "tournaments"),
                                feed.decode_records(read_table(spark, source_dir, "feed_responses")))


def game_totals_change(old_games: DataFrame, new_games: DataFrame) -> DataFrame:
    """Each game id of the old snapshot or the new lookup: 'added', 'removed',
    'same' (the new row equals one of the old rows, null equal to null and
    NaN equal to NaN) or 'changed'."""
    values = ["GameName", "TotalPlayers", "TotalTournaments", "TotalUSDPrize"]
    old_rows = old_games.groupBy("GameId").agg(F.count(F.lit(1)).alias("old_rows"))
    o = old_games.select("GameId", *[F.col(c).alias(f"o_{c}") for c in values])
    n = new_games.select("GameId", *values)
    cond = [o["GameId"] == n["GameId"]] + [o[f"o_{c}"].eqNullSafe(n[c]) for c in values]
    same = o.join(n, cond, "left_semi").select("GameId").distinct().withColumn("_same", F.lit(True))
    both = (old_rows.join(n.select("GameId", F.col("TotalTournaments").alias("new_tournaments"),
                                   F.col("TotalUSDPrize").alias("new_prize"), F.lit(True).alias("_new")),
                          "GameId", "full")
                    .join(same, "GameId", "left"))
    change = (F.when(F.col("old_rows").isNull(), "added")
               .when(F.col("_new").isNull(), "removed")
               .when(F.col("_same"), "same")
               .otherwise("changed"))
    return both.select("GameId", change.alias("change"), F.coalesce("old_rows", F.lit(0)).alias("old_rows"),
                       "new_tournaments", "new_prize")


def game_totals_change_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze games snapshot against the freshly looked-up games."""
    return game_totals_change(read_table(spark, source_dir, "games"), game_lookup_refresh_job(spark, source_dir))


def distinct_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct game ids of the uncleaned bronze tournaments."""
    return lookup.distinct_game_ids(read_table(spark, source_dir, "tournaments"))


def feed_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded feed records with run, request, fetch time and array position."""
    return feed.decode_records(read_table(spark, source_dir, "feed_responses"))


def feed_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed feed attempts and pages without a successful attempt."""
    return feed.rejects(read_table(spark, source_dir, "feed_responses"))


def html_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre page, the lists its positional matching works on."""
    return genre_page.page_lists(read_table(spark, source_dir, "genre_pages"))


def genre_shift_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre page, the titled boxes that positional matching pairs with
    another box's game id."""
    return genre_page.shift_report(genre_page.page_lists(read_table(spark, source_dir, "genre_pages")))


def lookup_failed_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Game ids of bronze tournaments whose lookups never got a 200 answer,
    with the attempts made and the last status, to drive a targeted re-fetch."""
    ids = lookup.distinct_game_ids(read_table(spark, source_dir, "tournaments"))
    return lookup.failed_ids(read_table(spark, source_dir, "lookup_responses"), ids)


# Check SQL (DuckDB dialect) for the response triage and the gap report.
RESPONSE_TRIAGE_DUCKDB_SQL = """
WITH f AS (SELECT 'feed' AS source, run_id, request, fetched_at, status, body FROM feed_responses
           UNION ALL SELECT 'lookup', NULL, request, fetched_at, status, body FROM lookup_responses)
SELECT source, run_id, request, fetched_at, status,
  CASE WHEN status <> 200 THEN 'failure'
       WHEN regexp_full_match(body, '[ \\t\\n\\x0b\\f\\r]*') THEN 'no_data'
       WHEN source = 'feed' AND json_valid(body) AND json_type(body::JSON) = 'ARRAY' AND json_array_length(body::JSON) = 0 THEN 'no_data'
       WHEN source = 'feed' AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
            AND list_bool_and(list_transform(json_extract(body::JSON, '$[*]'), lambda x: json_type(x) = 'OBJECT')) THEN 'data'
       WHEN source = 'lookup' AND json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN 'data'
       ELSE 'malformed' END AS outcome
FROM f
"""
FEED_GAP_REPORT_DUCKDB_SQL = f"""
WITH t AS ({RESPONSE_TRIAGE_DUCKDB_SQL})
SELECT run_id, request, count(*) AS attempts, count(*) FILTER (WHERE status <> 200) AS failures,
       CAST(arg_max(status, fetched_at) AS INTEGER) AS last_status,
       CASE WHEN count(*) FILTER (WHERE status <> 200) = count(*) THEN 'failed' ELSE 'malformed' END AS problem
FROM t WHERE source = 'feed' GROUP BY run_id, request
HAVING count(*) FILTER (WHERE outcome IN ('data', 'no_data')) = 0
"""


def _duck_text(e: str, key: str) -> str:
    """A JSON string field as text; any other kind gives null."""
    return f"CASE WHEN json_type({e}, '$.{key}') = 'VARCHAR' THEN json_extract_string({e}, '$.{key}') END"


def _duck_number(e: str, key: str, sql_type: str) -> str:
    """A JSON number, or a string holding one, as ``sql_type``."""
    return (f"CASE WHEN json_type({e}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract({e}, '$.{key}') AS {sql_type}) "
            f"WHEN json_type({e}, '$.{key}') = 'VARCHAR' THEN TRY_CAST(json_extract_string({e}, '$.{key}') AS {sql_type}) END")


FEED_DECODE_APPEND_DUCKDB_SQL = f"""
WITH used AS (
  SELECT run_id, request, arg_min(body, fetched_at) AS body FROM feed_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body::JSON) = 'ARRAY' GROUP BY run_id, request),
e AS (SELECT unnest(json_extract(body::JSON, '$[*]')) AS e FROM used)
SELECT {_duck_number('e', 'TournamentId', 'BIGINT')} AS TournamentId, {_duck_text('e', 'TournamentName')} AS TournamentName,
       {_duck_number('e', 'GameId', 'BIGINT')} AS GameId, {_duck_text('e', 'StartDate')} AS StartDate,
       {_duck_text('e', 'EndDate')} AS EndDate, {_duck_text('e', 'Location')} AS Location,
       {_duck_number('e', 'Teamplay', 'BIGINT')} AS Teamplay, {_duck_number('e', 'TotalUSDPrize', 'DOUBLE')} AS TotalUSDPrize
FROM e
"""

GAME_LOOKUP_REFRESH_DUCKDB_SQL = f"""
WITH first AS (
  SELECT request, arg_min(body, fetched_at) AS body FROM lookup_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    AND request IN (SELECT GameId FROM tournaments WHERE GameId IS NOT NULL) GROUP BY request)
SELECT request AS GameId, {_duck_text('body', 'GameName')} AS GameName,
       {_duck_number('body', 'TotalPlayers', 'BIGINT')} AS TotalPlayers,
       {_duck_number('body', 'TotalTournaments', 'BIGINT')} AS TotalTournaments,
       {_duck_number('body', 'TotalUSDPrize', 'DOUBLE')} AS TotalUSDPrize
FROM first
"""

CHECK_SQL = {
    "response_triage": RESPONSE_TRIAGE_DUCKDB_SQL,
    "feed_gap_report": FEED_GAP_REPORT_DUCKDB_SQL,
    "feed_decode_append": FEED_DECODE_APPEND_DUCKDB_SQL,
    "game_lookup_refresh": GAME_LOOKUP_REFRESH_DUCKDB_SQL,
}
