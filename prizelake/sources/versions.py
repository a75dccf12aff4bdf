"""Stored tables that change by whole versions.

Rows lie in data folders that are written once and never changed.  A version is a
small list of the folders that make up the table, by named part; versions that
are made together share a list.  A write first
adds its data folder and then its version, so a stop in between leaves the table
as it was, and readers see all of a change or none of it.  Earlier versions stay
readable until someone removes the folders that only they use.

A table has one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from prizelake.session import stored

_VERSION = "part string, folder string, columns string, homes int, load string, since int, version int"
#: Joins the two halves of a part's name: where its rows belong, and which of them it holds.
_SUFFIX = "_"
#: The column that says where a row belongs while rows are being settled.
HOME = "_home"
#: Keys that every executor can hold at once.
_FEW_KEYS = 4_000_000


def folder_exists(reader: DataFrameReader, path: str) -> bool:
    """Whether ``path`` holds a table.  Only a missing folder counts as none:
    one that can't be read raises, so broken state never looks like no state."""
    try:
        reader.load(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


class Version(NamedTuple):
    """What makes up one version."""

    parts: list[tuple[str, str]]  # name and folder
    columns: StructType
    homes: int


class VersionedTable:
    """One table below ``path``, in any file format that keeps column types."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt

    def _lists(self) -> DataFrame | None:
        lists = self.spark.read.format("parquet").schema(_VERSION)
        if not folder_exists(lists, f"{self.path}/versions"):
            return None
        # The first version that an entry belongs to; lists without it state one version each.
        return lists.load(f"{self.path}/versions").withColumn("since", F.coalesce("since", "version"))

    def _numbers(self) -> list[int]:
        """The last version of every list."""
        lists = self._lists()
        found = [] if lists is None else re.findall(r"/version=(\d+)/", "\n".join(lists.inputFiles()))
        return sorted(set(map(int, found)))

    def version(self) -> int | None:
        """The number of the current version, from 0; None before the first write."""
        return max(self._numbers(), default=None)

    def _listed(self, version: int | None = None) -> Version:
        numbers = self._numbers()
        number = max(numbers, default=0) if version is None else version
        at = next((n for n in numbers if n >= number), None)
        rows = [] if at is None else self._lists().where((F.col("version") == at) & (F.col("since") <= number)).collect()
        if not rows:
            raise LookupError(f"{self.path} has no version {'yet' if version is None else version}")
        # A version that adds no rows has an entry without a folder.
        return Version([(r["part"], r["folder"]) for r in rows if r["folder"]],
                       StructType.fromJson(json.loads(rows[0]["columns"])), rows[0]["homes"])

    def loads(self) -> dict[int, str | None]:
        """Every version with the name of the load that made it, if it had one."""
        lists = self._lists()
        return {} if lists is None else dict(lists.select("since", "load").distinct().orderBy("since").collect())

    def folders(self, version: int | None = None) -> list[str]:
        """The data folders of a version; the current one by default."""
        return [folder for _, folder in self._listed(version).parts]

    def read(self, version: int | None = None, only: Callable[[str], bool] | None = None) -> DataFrame:
        """The rows of a version, or of those parts whose name ``only`` accepts."""
        return self._rows(self._listed(version), only)

    def _rows(self, of: Version, only: Callable[[str], bool] | None = None) -> DataFrame:
        folders = [folder for part, folder in of.parts if only is None or only(part)]
        if not folders:
            return self.spark.createDataFrame([], of.columns)
        return self.spark.read.format(self.fmt).schema(of.columns).option("recursiveFileLookup", "true").load(folders)

    def read_all(self) -> DataFrame:
        """The rows of all versions, each stored one read once, with the versions ``since`` and
        ``until`` between which the table held it.  One that came back has a row for each stay."""
        by_folder = Window.partitionBy("folder").orderBy("since")
        joins = F.when(F.col("since") == F.lag("until").over(by_folder) + 1, 0).otherwise(1)
        stays = (self._lists().where("folder IS NOT NULL").select("folder", "since", F.col("version").alias("until")).distinct()
                 .withColumn("joins", joins).withColumn("stay", F.sum("joins").over(by_folder))
                 .groupBy("folder", "stay").agg(F.min("since").alias("since"), F.max("until").alias("until")))
        parts = [("", r["folder"]) for r in stays.select("folder").distinct().collect()]
        rows = self._rows(self._listed()._replace(parts=parts))
        if not parts:
            return rows.withColumns({"since": F.lit(0), "until": F.lit(0)})
        # File paths are URLs, folders are not.
        name = lambda path: F.regexp_extract(path, "/data/([0-9a-f]{32}(/part=[^/]+)?)", 1)
        of_file = name(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))))
        return (rows.select("*", of_file.alias("_folder"))
                .join(stays.select(name("folder").alias("_folder"), "since", "until"), "_folder").drop("_folder"))

    def _commit(self, parts: list[tuple[str, str]], columns: StructType, homes: int = 1, load: str | None = None,
                later: Sequence[tuple[str | None, list[tuple[str, str]]]] = ()) -> int:
        """Make a version of ``parts``, and one for each load and its parts in ``later``, which
        adds them to the version before.  All appear at once.  Returns the last."""
        last = self.version()
        first = 0 if last is None else last + 1
        number, kept = first + len(later), columns.json()
        rows = [(part, folder, kept, homes, name, since) for since, (name, own) in enumerate([(load, parts), *later], first)
                for part, folder in own or [("", None)]]
        # An unfinished list of this number may be left from a stopped write.
        (self.spark.createDataFrame(rows, _VERSION.removesuffix(", version int")).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/versions/version={number}"))
        return number

    def _save(self, rows: DataFrame, files: int | None = None, by: str | None = None) -> str:
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        writer = (rows.repartition(files) if files else rows).write.format(self.fmt)
        (writer.partitionBy(by) if by else writer).save(folder)
        return folder

    def replace(self, rows: DataFrame, files: int | None = None) -> int:
        """Make ``rows`` the whole content.  They may come from this table."""
        return self._commit([("all", self._save(rows, files))], rows.schema)

    def put(self, rows: DataFrame, part: str, files: int | None = None) -> int:
        """Add ``rows`` as a part, in place of an earlier part of that name."""
        others = [] if self.version() is None else [p for p in self._listed().parts if p[0] != part]
        return self._commit([*others, (part, self._save(rows, files))], rows.schema)

    def append(self, rows: DataFrame, files: int | None = None) -> int:
        return self.put(rows, uuid.uuid4().hex, files)

    def restore(self, version: int) -> int:
        """Make an earlier version the current one again, as a new version."""
        return self._commit(*self._listed(version))

    def compact(self, file_bytes: int = 256 << 20) -> int | None:
        """Put parts of many appended files into files of about ``file_bytes``.

        The size of the stored files sets how many rows a new one gets, so wide and
        narrow tables are treated alike.  Returns None when there is nothing to gain."""
        table = self.read()
        sizes = table.select("_metadata.file_path", "_metadata.file_size").distinct()
        count, size = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("file_size"), F.lit(0))).first()
        wanted = -(-size // file_bytes)
        return None if count <= max(wanted, 1) else self.replace(table, files=wanted)

    # Keyed upkeep.  A row's ``home`` is a whole number that depends on its key alone, so stored
    # and new rows of a key meet there.  Numbers that rise with time suit best: a batch
    # of recent rows then has few homes.

    def build(self, rows: DataFrame, home: Column, share: Column | None = None, homes: int = 16) -> int:
        """Make ``rows`` the content, dealt by ``home`` into ``homes`` parts, the least that a
        batch reads or writes.  ``share`` is a text that divides every home further."""
        return self._commit(self._save_parts(rows, _part(home, homes, share)), rows.drop(HOME).schema, homes)

    def _save_parts(self, rows: DataFrame, part: Column) -> list[tuple[str, str]]:
        dealt = rows.withColumn("part", part).drop("_turn", HOME)
        folder = self._save(dealt if HOME in rows.columns else dealt.hint("rebalance", "part"), by="part")
        written = (self.spark.read.format(self.fmt).schema(StructType([StructField("part", StringType())]))
                   .option("basePath", folder).load(folder))
        names = sorted(set(re.findall(r"/part=([^/]+)/", "\n".join(written.inputFiles()))))
        return [(name, f"{folder}/part={name}") for name in names]

    def _meeting(self, of: Version, batch: DataFrame, home: Column) -> DataFrame:
        """The stored rows at the homes of a batch."""
        touched = {r[0] for r in batch.select(_part(home, of.homes, None)).distinct().collect()}
        return self._rows(of, lambda part: part.split(_SUFFIX)[0] in touched)

    def by_home(self, rows: DataFrame, home: Column) -> DataFrame:
        """:func:`by_home` with the homes of this table."""
        return by_home(rows, home, self._listed().homes)

    def merge(self, batch: DataFrame, home: Column, settle: Callable[[DataFrame], DataFrame],
              share: Column | None = None, key: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
        """Bring the table up to date with ``batch``, rows of the table's own columns.

        ``settle`` turns the batch's rows and the stored ones that they meet into those that
        stay.  They meet the stored rows with the same ``key``, or without one all at their
        homes.  Only parts that differ afterwards are replaced, and a batch that changes
        nothing makes no version.  Returns the rows that were met and those that stay."""
        last = self._listed()
        names = last.columns.names
        batch = stored(batch.select(names), "batches")
        stock = old = self._meeting(last, batch, home)
        part = _part(home, last.homes, share)
        if key:
            # Only keys are shuffled to find those in both; few of them let all other rows stay where they lie.
            both = stored(_with_keys(stock.select(*key), batch.select(*key).distinct(), key, "left_semi").distinct(), "met-keys")
            few = both.count() <= _FEW_KEYS
            both = F.broadcast(both) if few else both
            old = _with_keys(stock, both, key, "left_semi")
        settled = settle(old.unionByName(batch))
        written = self._save_parts(settled.select(*names, *[c for c in settled.columns if c == HOME]), part)
        new = self._rows(last._replace(parts=written))
        before, after = _digests(old, part), _digests(new, part)
        changed = {name for name in before.keys() | after.keys() if before.get(name) != after.get(name)}
        if changed:
            parts = [p for p in last.parts if p[0] not in changed] + [p for p in written if p[0] in changed]
            if key:
                rest = _with_keys(stock.where(part.isin(changed)), both, key, "left_anti")
                parts += self._save_parts(rest.withColumn(HOME, F.lit(None)) if few else rest, part)
            self._commit(parts, last.columns, last.homes)
        return old, new

    def extend(self, batch: DataFrame, home: Column, key: str) -> int:
        """Add the rows of ``batch`` whose ``key`` the table lacks, one for each key, without
        rewriting any other.  Returns how many were added."""
        return self._extend(batch, home, key, [None], F.lit(0))

    def extend_by_load(self, batch: DataFrame, home: Column, key: str, loads: list[str], turn: Column) -> int:
        """:meth:`extend` by several named loads in order; ``turn`` is the place in ``loads`` of
        the one that brings a row.  Each makes a version, even if it adds nothing, and is done
        once only.  The work depends on the rows, hardly on the number of loads."""
        done = set(self.loads().values())
        new = [i for i, load in enumerate(loads) if load not in done]
        return self._extend(batch.where(turn.isin(new)), home, key, [loads[i] for i in new],
                            F.array_position(F.lit(new), turn).cast("int") - 1) if new else 0

    def _extend(self, batch: DataFrame, home: Column, key: str, loads: list[str | None], turn: Column) -> int:
        last = self._listed()
        names = last.columns.names
        first = batch.withColumn("_turn", turn).groupBy(key).agg(F.min("_turn").alias("_turn"), F.min_by(F.struct(*names), "_turn").alias("_row"))
        batch = stored(first.select("_row.*", "_turn"), "batches")
        known = self._meeting(last, batch, home).select(key)
        added = stored(batch.join(known, key, "left_anti").select(*names, "_turn"), "added-rows")
        count = added.count()
        parts: list[list[tuple[str, str]]] = [[] for _ in loads]
        for name, folder in self._save_parts(added, F.concat_ws("-", "_turn", _part(home, last.homes, None))) if count else []:
            place, part = name.split("-", 1)
            parts[int(place)].append((part, folder))
        versions = [(load, own) for load, own in zip(loads, parts) if own or load is not None]
        if versions:
            load, own = versions[0]
            self._commit(last.parts + own, last.columns, last.homes, load, versions[1:])
        return count


def by_home(rows: DataFrame, home: Column, homes: int) -> DataFrame:
    """``rows`` with their ``HOME``, all of one home together.  Grouping them by it as well as by
    their key moves none, and a result that keeps the column is stored from where it lies."""
    number = _part(home, homes, None)
    return rows.repartition(number).withColumn(HOME, number)


def _with_keys(rows: DataFrame, keys: DataFrame, key: Sequence[str], how: str) -> DataFrame:
    """A semi or anti join in which null keys are equal."""
    other = keys.select(*[F.col(c).alias(f"_{c}") for c in key])
    return rows.join(other, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]), how)


def _digests(rows: DataFrame, part: Column) -> dict[str, tuple]:
    """For each part, numbers that two sets of rows share only if they are equal, whatever their
    order.  Comparing them moves no rows."""
    values = [*rows.columns, *[F.col(c).isNull() for c in rows.columns]]  # a hash passes over nulls
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)"))
    return {r[0]: tuple(r[1:]) for r in rows.groupBy(part).agg(F.count(F.lit(1)), total(1), total(2)).collect()}


def _part(home: Column, homes: int, share: Column | None) -> Column:
    number = F.coalesce(F.pmod(home, F.lit(homes)), F.lit(0)).cast("string")
    return number if share is None else F.concat_ws(_SUFFIX, number, share)
