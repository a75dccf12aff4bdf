"""The paged tournament feed: triage of landed attempts, choice of the used
attempt per page, and decoding of its records into bronze rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizelake.schemas import BRONZE_TOURNAMENTS
from prizelake.sources.responses import as_array, earliest_per_key, feed_outcome, parsed, typed

BRONZE_COLUMNS = [f.name for f in BRONZE_TOURNAMENTS.fields]
PAGE_KEY = ["run_id", "request"]


def triage(responses: DataFrame) -> DataFrame:
    """Every landed attempt with its outcome."""
    return responses.withColumn("outcome", feed_outcome(F.col("status"), F.col("body")))


def parsed_attempts(responses: DataFrame) -> DataFrame:
    """Every landed attempt with its outcome and the ``elements`` of its body's JSON
    array, null for other bodies and statuses, in place of the body."""
    elements = F.when(F.col("status") == 200, as_array(parsed(F.col("body"))))
    return (responses.withColumn("elements", elements)
                     .withColumn("outcome", feed_outcome(F.col("status"), F.col("body"), F.col("elements"))).drop("body"))


def used_attempts(responses: DataFrame) -> DataFrame:
    """Per (run_id, request), the earliest 200 attempt whose body is a JSON
    array (an empty array counts, and then holds no records)."""
    return used_of(responses.where(F.col("status") == 200).withColumn("elements", as_array(parsed(F.col("body")))))


def used_of(attempts: DataFrame) -> DataFrame:
    """The used attempts (see :func:`used_attempts`) of parsed ones."""
    arrays = attempts.where(F.col("elements").isNotNull())
    # Attempts equal in run, page and fetch time are copies of one answer, so
    # only the parsed elements travel through the shuffle, not the raw body.
    return earliest_per_key(arrays.select("run_id", "request", "fetched_at", "elements"), PAGE_KEY)


def decode_records(responses: DataFrame) -> DataFrame:
    """Every element of every used attempt as one bronze row, with the
    attempt's ``run_id``, ``request``, ``fetched_at`` and the element's
    position ``pos`` in its array.  Nothing is deduplicated: a record that a
    later run re-reads appears again."""
    return records_of(used_attempts(responses))


def records_of(used: DataFrame) -> DataFrame:
    """The records of chosen attempts (see :func:`used_attempts`)."""
    elems = used.select("run_id", "request", "fetched_at", F.posexplode("elements").alias("pos", "e"))
    # One pass over an element finds all its fields.
    values = ", ".join(f"{name}: variant" for name in BRONZE_COLUMNS)
    found = elems.select("run_id", "request", "fetched_at", "pos", F.try_variant_get("e", "$", f"struct<{values}>").alias("e"))
    return found.select("run_id", "request", "fetched_at", "pos",
                        *[typed(F.col("e")[f.name], f.dataType.simpleString()).alias(f.name) for f in BRONZE_TOURNAMENTS.fields])


def bronze_rows(records: DataFrame) -> DataFrame:
    return records.select(*BRONZE_COLUMNS)


def rejects(responses: DataFrame) -> DataFrame:
    """Malformed attempts, and pages none of whose attempts succeeded, with a reason."""
    t = triage(responses)
    malformed = (t.where(F.col("outcome") == "malformed")
                  .select("run_id", "request", "fetched_at", "status", F.lit("malformed body").alias("reason")))
    page = t.groupBy(*PAGE_KEY).agg(
        F.count_if(F.col("outcome").isin("data", "no_data")).alias("usable"),
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("status", "fetched_at").alias("status"))
    failed = (page.where(F.col("usable") == 0)
                  .select("run_id", "request", "fetched_at", "status",
                          F.lit("no successful attempt").alias("reason")))
    return malformed.unionByName(failed)


def gap_report(responses: DataFrame) -> DataFrame:
    """Pages without any usable attempt in their run."""
    t = triage(responses)
    page = t.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") != 200).alias("failures"),
        F.count_if(F.col("outcome").isin("data", "no_data")).alias("usable"),
        F.max_by("status", F.struct("fetched_at", "status")).alias("last_status"))
    return (page.where(F.col("usable") == 0)
                .select("run_id", "request", "attempts", "failures", "last_status",
                        F.when(F.col("failures") == F.col("attempts"), "failed").otherwise("malformed").alias("problem")))


DECLARED_NUMERIC = ("TournamentId", "GameId", "Teamplay", "TotalUSDPrize")


def schema_drift(responses: DataFrame) -> DataFrame:
    """Keys and value kinds over all elements of all 200 array bodies."""
    arrays = (responses.where(F.col("status") == 200)
                       .select(as_array(parsed(F.col("body"))).alias("elements"))
                       .where(F.col("elements").isNotNull()))
    elems = arrays.select(F.explode("elements").alias("e"))
    # Each element contributes one marker entry (counting elements) and one
    # entry per key it holds.
    entries = elems.select(F.explode(F.array_union(
        F.array(F.struct(F.lit(True).alias("marker"), F.lit(None).cast("string").alias("key"),
                         F.lit(None).cast("string").alias("kind"))),
        F.coalesce(F.transform(F.map_entries(F.try_variant_get("e", "$", "map<string,variant>")),
                               lambda kv: F.struct(F.lit(False).alias("marker"), kv["key"].alias("key"),
                                                   F.schema_of_variant(kv["value"]).alias("kind"))),
                   F.array().cast("array<struct<marker:boolean,key:string,kind:string>>")))).alias("x"))
    stats = entries.groupBy("x.marker", "x.key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("x.kind") == "VOID").alias("null_values"),
        F.count_if(F.col("x.kind") == "STRING").alias("string_values"))
    spark = responses.sparkSession
    declared = spark.createDataFrame([(k, True) for k in BRONZE_COLUMNS], "key string, declared boolean")
    # The declared keys always appear; the marker row carries the element count.
    merged = stats.join(declared, "key", "full")
    elements = stats.where("marker").agg(F.max("records")).scalar()
    keyed = merged.withColumn("_n", F.coalesce(elements, F.lit(0))).where(F.col("key").isNotNull())
    records = F.coalesce("records", F.lit(0)).cast("bigint")
    return keyed.select(
        F.col("key").alias("key_name"), F.coalesce("declared", F.lit(False)).alias("declared"),
        records.alias("records"), F.coalesce("null_values", F.lit(0)).cast("bigint").alias("null_values"),
        F.when(F.col("key").isin(*DECLARED_NUMERIC), F.coalesce("string_values", F.lit(0)))
         .otherwise(F.lit(0)).cast("bigint").alias("string_numbers"),
        (F.col("_n") - records).cast("bigint").alias("missing"))
