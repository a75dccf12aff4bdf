"""Boilerplate removal by site-relative line frequency.

For every host, the pages that contain a line are divided by all pages of the
host; lines above a ratio are menus, notices and footers, not content.  Copies and
near copies of a text are one page: they repeat a whole text, which is no sign of
boilerplate, and choosing among them is the work of deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizelake.llm.jaccard_join import near_duplicate_groups
from prizelake.session import stored

_LINES = r"array_distinct(transform(filter(split(text, '\n', -1), l -> l rlike '\\S'), l -> xxhash64(l)))"


def _frequent(held: DataFrame, page: str, pages: DataFrame, ratio: float) -> DataFrame:
    """The ``host, line`` of ``held(host, line, page)`` that recur on more than ``ratio`` of the host's pages."""
    on = held.select("host", "line", page).distinct().groupBy("host", "line").agg((F.count(F.lit(1)) - 1).alias("repeats"))
    return (on.where("repeats > 0").join(pages.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
            .where(F.col("repeats") > ratio * F.col("pages")).select("host", "line"))


def _by_host(lines: DataFrame) -> DataFrame:
    """``line_host, frequent_lines``.  At most (lines per page / ratio) lines of a host are frequent, so its list is short."""
    return lines.groupBy(F.col("host").alias("line_host")).agg(F.collect_list("line").alias("frequent_lines"))


def boilerplate_lines(docs: DataFrame, host: str, ratio: float) -> DataFrame:
    """``line_host, frequent_lines``: the hashes of every host's boilerplate lines."""
    texts = stored(docs.select(F.col(host).alias("host"), F.xxhash64("text").alias("page"), F.expr(_LINES).alias("lines")).distinct(), "host-texts")
    pages = texts.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    often = stored(_by_host(_frequent(texts.select("host", "page", F.explode("lines").alias("line")), "page", pages, ratio)), "frequent-lines")
    held = stored(texts.join(often, F.col("host").eqNullSafe(F.col("line_host")))
                  .select("host", "page", F.explode(F.array_intersect("lines", "frequent_lines")).alias("line")), "frequent-lines")
    # Only pages with a frequent line can change what is counted, so only they are compared.
    # They are found where they lie: many copies of one text meet only after a partial aggregation.
    compared = (docs.select(F.col(host).alias("host"), "text").join(often, F.col("host").eqNullSafe(F.col("line_host")))
                .where(F.arrays_overlap(F.expr(_LINES), F.col("frequent_lines")))
                .groupBy(F.xxhash64("text").alias("doc_id")).agg(F.any_value("text").alias("text")))
    groups = near_duplicate_groups(stored(compared, "line-texts")).select(F.col("doc_id").alias("page"), F.col("component_id").alias("family"))
    return stored(_by_host(_frequent(held.join(groups, "page"), "family", pages, ratio)), "boilerplate")


def drop_boilerplate(docs: DataFrame, host: str = "source", ratio: float = 0.02) -> DataFrame:
    """``docs`` with the boilerplate lines cut out of ``text``, and a column
    ``lines_dropped``.

    A line is boilerplate when the pages that repeat it after its first page are
    more than ``ratio`` of its host's pages.  Repeats within a page count once, and
    so do pages of the same text and near copies (three quarters of their
    five-word shingles shared, directly or through others).
    Blank lines stay, as do null texts; a null host is a host of its own.  A text
    of nothing but boilerplate becomes empty.  Every row and column is kept, whatever
    its name; a ``lines_dropped`` column of the input is replaced."""
    known = boilerplate_lines(docs.select(host, "text"), host, ratio)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(host).alias("host"), "text")
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda line: ~F.array_contains("frequent_lines", F.xxhash64(line)))
    cut = F.col("frequent_lines").isNotNull() & F.col("text").isNotNull()
    return (rows.join(known, F.col("host").eqNullSafe(F.col("line_host")), "left")
            .select("doc", F.when(cut, F.concat_ws("\n", kept)).otherwise(F.col("text")).alias("left_text"),
                    F.when(cut, F.size(lines) - F.size(kept)).otherwise(0).cast("long").alias("dropped"))
            .select(*(F.col("left_text").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "lines_dropped"),
                    F.col("dropped").alias("lines_dropped")))
