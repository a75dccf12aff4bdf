"""Saved feed pages: read once each, in order of the feed, in batch and as a stream."""

import json
from pathlib import Path

import pytest

from prizelake.sources import feed_pages


def save(folder, first, ids, text=None):
    """A made-up page whose records carry the given ids."""
    body = text or json.dumps([{"TournamentId": i, "GameId": str(i % 3), "TotalUSDPrize": 1.5} for i in ids])
    Path(folder).mkdir(exist_ok=True)
    Path(folder, f"{first}-{first + len(ids)}.json").write_text(body, encoding="utf-8")


def ids_of(df):
    return sorted(r["TournamentId"] for r in df.collect())


def test_batch_reads_every_page_once(spark, scratch_dir):
    pages = f"{scratch_dir}/pages"
    save(pages, 0, range(100))
    save(pages, 100, range(100, 137))  # a short page: the next starts at 137
    save(pages, 137, range(137, 200))
    save(pages, 200, [])
    Path(pages, "notes.txt").write_text("not a page")
    rows = feed_pages.read_pages(spark, pages)
    assert ids_of(rows) == list(range(200))
    assert {r["GameId"] for r in rows.collect()} == {0, 1, 2}
    feed_pages.register(spark)
    split = spark.read.format("feed_pages").option("pagesPerPartition", 2).option("start", 100).load(pages)
    assert sorted(r["first_record"] for r in split.collect()) == [100, 137]
    assert spark.read.format("feed_pages").option("pagesPerPartition", 1).load(f"file:{pages}").rdd.getNumPartitions() == 3


def test_batch_names_a_missing_page(spark, scratch_dir):
    pages = f"{scratch_dir}/pages"
    save(pages, 0, range(10))
    save(pages, 20, range(20, 30))
    with pytest.raises(Exception, match="feed offset 10 is missing"):
        feed_pages.read_pages(spark, pages).collect()


def test_stream_goes_on_where_it_stopped(spark, scratch_dir):
    pages, table, checkpoint = (f"{scratch_dir}/{x}" for x in ("pages", "table", "checkpoint"))
    save(pages, 0, range(10))
    save(pages, 10, range(10, 14))
    save(pages, 20, range(20, 30))  # the page at 14 is late
    feed_pages.append_new_pages(spark, pages, table, checkpoint)
    assert ids_of(spark.read.parquet(table)) == list(range(14))
    feed_pages.append_new_pages(spark, pages, table, checkpoint)
    save(pages, 14, range(14, 20), '[{"TournamentId": 1, "TournamentId": 14}, 5, {"TournamentId": 15}]')
    feed_pages.append_new_pages(spark, pages, table, checkpoint)
    rows = [r["TournamentId"] for r in spark.read.parquet(table).collect()]
    assert sorted(i for i in rows if i is not None) == [*range(16), *range(20, 30)]
    assert rows.count(None) == 1  # an element that is no object is a row of nulls


def test_empty_folder_has_no_rows(spark, scratch_dir):
    Path(scratch_dir, "pages").mkdir()
    assert feed_pages.read_pages(spark, f"{scratch_dir}/pages").count() == 0
