"""Saved pages of the tournament feed as a Spark data source, in batch and as a stream.

A fetcher saves each page it receives as a file ``<first>-<end>.json``: the
feed offsets of the page's first record and of the record after its last, so
the next page starts where this one ended, however short it was.  The names
alone tell how far the feed has come; bodies are only read by executors, a
range of pages in each partition.

    register(spark)
    spark.read.format("feed_pages").load("/landing/pages")
    spark.readStream.format("feed_pages").load("/landing/pages")

Rows are ``first_record long, body string``.  A stream's offset is the feed
offset that it has reached.  It stops in front of a page that is still missing
and goes on once that page has been saved; a batch read raises instead.  An
empty page ends a run of the fetcher and holds nothing to read.

Options: ``start``, the feed offset to begin at (0), and ``pagesPerPartition``
(200).
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from prizelake.schemas import BRONZE_TOURNAMENTS
from prizelake.sources.responses import allow_repeated_keys, as_array, field, parsed

# Workers receive the source by value, so executors need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAGE = re.compile(r"(\d+)-(\d+)\.json")


class PageRange(InputPartition):
    """Names of the pages that one task reads."""

    def __init__(self, names: list[str]) -> None:
        self.names = names


class _Folder:
    """The page files of a folder on any file system that Arrow can open."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.start = int(options.get("start", 0))
        self.per_partition = int(options.get("pagesPerPartition", 200))

    def _open(self):
        from pyarrow import fs

        # Hadoop writes local addresses with a single slash.
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", self.path))

    def chain(self) -> tuple[list[tuple[int, int]], bool]:
        """(first, end) of the pages from ``start`` on without a gap, and whether
        pages lie beyond a gap.  Of pages with the same start the longest counts."""
        from pyarrow import fs

        system, root = self._open()
        names = (_PAGE.fullmatch(f.base_name) for f in system.get_file_info(fs.FileSelector(root)))
        pages = dict(sorted((int(m[1]), int(m[2])) for m in names if m and int(m[2]) > int(m[1]) >= self.start))
        found, at = [], self.start
        while at in pages:
            found.append((at, pages[at]))
            at = pages[at]
        return found, any(first > at for first in pages)

    def split(self, pages: list[tuple[int, int]]) -> list[PageRange]:
        names = [f"{first}-{end}.json" for first, end in pages]
        return [PageRange(names[i:i + self.per_partition]) for i in range(0, len(names), self.per_partition)]

    def rows(self, part: PageRange) -> Iterator[tuple[int, str]]:
        system, root = self._open()
        for name in part.names:
            with system.open_input_stream(f"{root}/{name}") as file:
                yield int(name.split("-")[0]), file.read().decode("utf-8", "replace")


class PageReader(DataSourceReader):
    def __init__(self, folder: _Folder) -> None:
        self.folder = folder

    def partitions(self) -> list[PageRange]:
        pages, gap = self.folder.chain()
        if gap:
            raise ValueError(f"the page at feed offset {pages[-1][1] if pages else self.folder.start} is missing")
        return self.folder.split(pages) or [PageRange([])]

    def read(self, partition: PageRange) -> Iterator[tuple[int, str]]:
        return self.folder.rows(partition)


class PageStreamReader(DataSourceStreamReader):
    def __init__(self, folder: _Folder) -> None:
        self.folder = folder

    def initialOffset(self) -> dict:
        return {"record": self.folder.start}

    def latestOffset(self) -> dict:
        pages, _ = self.folder.chain()
        return {"record": pages[-1][1] if pages else self.folder.start}

    def partitions(self, start: dict, end: dict) -> list[PageRange]:
        pages, _ = self.folder.chain()
        return self.folder.split([p for p in pages if start["record"] <= p[0] < end["record"]])

    def read(self, partition: PageRange) -> Iterator[tuple[int, str]]:
        return self.folder.rows(partition)


class FeedPages(DataSource):
    """The source behind ``format("feed_pages")``."""

    @classmethod
    def name(cls) -> str:
        return "feed_pages"

    def schema(self) -> str:
        return "first_record long, body string"

    def reader(self, schema) -> PageReader:
        return PageReader(_Folder(self.options))

    def streamReader(self, schema) -> PageStreamReader:
        return PageStreamReader(_Folder(self.options))


def register(spark: SparkSession) -> None:
    """Make ``feed_pages`` known to a session."""
    spark.dataSource.register(FeedPages)


def page_records(pages: DataFrame) -> DataFrame:
    """Every record of the pages as a bronze row; a body that is no JSON array has none."""
    records = pages.select(F.explode(as_array(parsed(F.col("body")))).alias("record"))
    return records.select(*[field(F.col("record"), f.name, f.dataType.simpleString()).alias(f.name) for f in BRONZE_TOURNAMENTS.fields])


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze rows of all saved pages."""
    register(spark)
    return page_records(spark.read.format("feed_pages").load(folder))


def append_new_pages(spark: SparkSession, folder: str, table_dir: str, checkpoint_dir: str) -> None:
    """Append the bronze rows of the pages saved since the last call to the
    Parquet files in ``table_dir``.  The checkpoint keeps the feed offset reached."""
    register(spark)
    allow_repeated_keys(spark)  # a stream keeps the settings that it starts with
    query = (page_records(spark.readStream.format("feed_pages").load(folder)).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(table_dir))
    query.awaitTermination()
