"""Lake and catalog sinks.

The lake is a folder of layers (bronze, silver, gold, marts) with one versioned
table per folder, in a configurable file format (Parquet by default).
Publishing registers the current version in a catalog namespace, so no rows
are copied.  Writes keep Spark's parallelism: ``files`` asks for a fixed number
of output files only when a consumer needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prizelake.sources.versions import VersionedTable

# CSV settings that read back exactly what was written: nulls are written as
# bare empty fields and empty strings as "", outer spaces are kept, quotes
# are doubled and values may span lines.  Reading uses a null marker no text
# can hold (a NUL character), so a quoted "" stays an empty string.
CSV_WRITE_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000", "emptyValue": "",
                    "encoding": "UTF-8"}


class Lake:
    """Tables, writes and catalog publishing of one lake root."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def table(self, layer: str, table: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{layer}/{table}", self.fmt)

    def exists(self, layer: str, table: str) -> bool:
        return self.table(layer, table).version() is not None

    def read(self, layer: str, table: str) -> DataFrame:
        return self.table(layer, table).read()

    def overwrite(self, df: DataFrame, layer: str, table: str, files: int | None = None) -> None:
        """Replace a table.  Until the new rows are all written, readers see the old ones."""
        self.table(layer, table).replace(df, files)

    def append(self, df: DataFrame, layer: str, table: str, files: int | None = None) -> None:
        self.table(layer, table).append(df, files)

    def overwrite_unless_empty(self, df: DataFrame, layer: str, table: str) -> bool:
        """Replace a table only when the new content has rows, so a failed
        fetch never wipes the previous snapshot.  Returns whether it wrote."""
        if df.isEmpty():
            return False
        self.overwrite(df, layer, table)
        return True

    def publish(self, layer: str, table: str, namespace: str | None = None) -> str:
        """Let ``<namespace>.<table>`` name the current version (namespace defaults to
        the layer name).  A version in one folder is an external table, which moves on to
        the next version by a change of its location; several folders are a view."""
        ns = namespace or layer
        name = f"{ns}.{table}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{self.root}/_catalog/{ns}.db'")
        folders, schema = self.table(layer, table).folders(), self.read(layer, table).schema
        known = self.spark.catalog.getTable(name).tableType if self.spark.catalog.tableExists(name) else None
        if len(folders) == 1:
            if known == "EXTERNAL" and self.spark.table(name).schema == schema:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folders[0]}'")
                self.spark.catalog.refreshTable(name)
                return name
            if known:
                self.spark.sql(f"DROP {'VIEW' if known == 'VIEW' else 'TABLE'} {name}")
            self.spark.catalog.createTable(name, path=folders[0], source=self.fmt, schema=schema)
            return name
        if known and known != "VIEW":
            self.spark.sql(f"DROP TABLE {name}")
        columns = ", ".join(f"`{c}`" for c in schema.names)
        none = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
        rows = [f"SELECT {columns} FROM {self.fmt}.`{folder}`" for folder in folders] or [f"SELECT {none} WHERE false"]
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(rows)}")
        return name


def csv_export(tables: dict[str, DataFrame], out_root: str) -> dict[str, str]:
    """Write each table to ``<out_root>/<name>`` as headed CSV files,
    replacing any earlier export."""
    paths = {}
    for name, df in tables.items():
        path = f"{out_root.rstrip('/')}/{name}"
        df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
        paths[name] = path
    return paths


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)

