"""Cleaning operators: null drop, exact-duplicate drop, rule repairs, casts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prizelake.functions.dates import strict_date
from prizelake.schemas import RepairRule


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column, or a NaN in a floating column.
    Empty strings are values and stay.  Written as one ``IS NOT NULL``
    per column so the scan receives them as pushed filters."""
    names = list(subset) if subset else df.columns
    cond = F.lit(True)
    for f in df.schema.fields:
        if f.name not in names:
            continue
        c = F.col(f.name).isNotNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = c & ~F.isnan(F.col(f.name))
        cond = cond & c
    return df.where(cond)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in every column.  Spark aggregates
    partially before the shuffle, so heavy repeats collapse map-side."""
    return df.dropDuplicates()


def apply_repairs(df: DataFrame, rules: Iterable[RepairRule]) -> DataFrame:
    """Apply value repairs; each rule touches only its own column and only
    where every condition holds."""
    updates: dict = {}
    for rule in rules:
        current = updates.get(rule.column, F.col(rule.column))
        cond = F.col(rule.column) == F.lit(rule.bad_value)
        for name, value in rule.when_equal:
            cond = cond & (F.col(name) == F.lit(value))
        updates[rule.column] = F.when(cond, F.lit(rule.replacement)).otherwise(current)
    return df.withColumns(updates) if updates else df


def cast_expr(name: str, type_name: str):
    """Lenient cast: a value that does not fit the target becomes null.
    Text becomes a date only when it is exactly ``YYYY-MM-DD``."""
    if type_name == "date":
        return strict_date(F.col(name))
    if type_name == "string":
        return F.col(name).cast("string")
    return F.col(name).try_cast(type_name)


def cast_columns(df: DataFrame, types: Sequence[tuple[str, str]]) -> DataFrame:
    """Cast the listed columns in one projection and return them in the
    listed order; a listed column missing from ``df`` is an error."""
    missing = [n for n, _ in types if n not in df.columns]
    if missing:
        raise ValueError(f"columns missing for cast: {missing}")
    return df.select(*[cast_expr(n, t).alias(n) for n, t in types])


def clean_table(df: DataFrame, types: Sequence[tuple[str, str]],
                repairs: Iterable[RepairRule] = ()) -> DataFrame:
    """The silver recipe, in order: null drop, duplicate drop, repairs, casts.
    Rows that only become equal after a repair or cast all stay."""
    cleaned = drop_duplicate_rows(drop_null_rows(df.select(*[n for n, _ in types])))
    return cast_columns(apply_repairs(cleaned, repairs), types)
