"""Decoding landed HTTP responses with Spark's JSON variant type.

Bodies are parsed once with ``try_parse_json`` on the JVM: an invalid body
becomes null instead of failing the job, the shape (array of objects, object)
is checked from the parsed value, and each field is read by its JSON kind,
so a quoted number can be accepted while a number in a text field is not
mistaken for text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects repeat a key, the last value counting.  Spark reads this from the
    session when a query runs and would call such a body invalid."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parsed(body: Column) -> Column:
    """The JSON value of a text, null if it is none."""
    allow_repeated_keys(SparkSession.active())
    return F.try_parse_json(body)


def is_blank(body: Column) -> Column:
    """Empty or only white space."""
    return body.isNull() | body.rlike(r"^\s*$")


def json_kind(value: Column) -> Column:
    """'STRING', 'BIGINT', 'DECIMAL(…)', 'OBJECT<…>', 'ARRAY<…>', 'VOID' (JSON
    null) or 'BOOLEAN'; null when the value is absent."""
    return F.schema_of_variant(value)


def as_array(v: Column) -> Column:
    """Elements of a JSON array, or null when the value is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_number_kind(kind: Column) -> Column:
    return kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")


def field(obj: Column, key: str, target: str) -> Column:
    """One field of a JSON object as ``target`` ('string', 'bigint' or
    'double').  Text must be a JSON string; numbers may be JSON numbers or
    strings holding a number.  Missing keys, JSON null and other kinds give null."""
    return typed(F.try_variant_get(obj, f"$.{key}", "variant"), target)


def typed(value: Column, target: str) -> Column:
    """A JSON value as ``target``, by the rules of :func:`field`."""
    kind = json_kind(value)
    if target == "string":
        return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    number = F.when(is_number_kind(kind), F.try_variant_get(value, "$", target))
    text = F.try_variant_get(value, "$", "string")
    quoted = F.when((kind == "STRING") & text.rlike(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"), text.try_cast(target))
    return F.coalesce(number, quoted)


def feed_outcome(status: Column, body: Column, elements: Column | None = None) -> Column:
    """'failure', 'no_data', 'data' or 'malformed' for one feed attempt; ``elements``
    are those of the body's array, if it has been parsed already."""
    arr = as_array(parsed(body)) if elements is None else elements
    # Only an object can be read as a struct; this doesn't look into its values.
    all_objects = F.forall(arr, lambda e: F.try_variant_get(e, "$", "struct<_:variant>").isNotNull())
    return (F.when(status != 200, "failure")
             .when(is_blank(body) | (F.size(arr) == 0), "no_data")
             .when(arr.isNotNull() & all_objects, "data")
             .otherwise("malformed"))


def lookup_outcome(status: Column, body: Column) -> Column:
    """'failure', 'no_data', 'data' or 'malformed' for one lookup attempt."""
    kind = json_kind(parsed(body))
    return (F.when(status != 200, "failure")
             .when(is_blank(body), "no_data")
             .when(kind.startswith("OBJECT"), "data")
             .otherwise("malformed"))


def earliest_per_key(df: DataFrame, keys: list[str], ts: str = "fetched_at",
                     tie: tuple[str, ...] = ()) -> DataFrame:
    """The earliest row per key.  Rows equal in key and time are copies of one
    answer, so ``tie`` columns only make the pick repeatable."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts).asc(), *[F.col(c).asc_nulls_last() for c in tie])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
