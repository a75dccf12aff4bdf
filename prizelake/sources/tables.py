"""Reading landed and bronze tables with declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prizelake.schemas import BRONZE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Landed tables sit in one folder as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed or bronze table with its declared schema."""
    reader = spark.read
    schema = BRONZE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))

