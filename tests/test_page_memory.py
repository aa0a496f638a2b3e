"""Page bodies reach the Python workers few at a time and are dealt out over the cores."""

from __future__ import annotations

from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from backshelf.functions import html as page_reader
from backshelf.operators import crawl
from backshelf.operators import roster as ros
from backshelf.schemas import BACKLIST, LANDED_PAGES, ROSTER
from backshelf.sources import workbooks
from backshelf.streaming import books as stream

PEOPLE = 160
SITE = "https://books.example.com"
BOOK = (
    '<table><tr itemtype="http://schema.org/Book"><td><a class="bookTitle"><span>Book {0}</span></a>'
    '<span class="greyText">4.00 avg rating — 10 ratings</span></td></tr></table>'
)


@pytest.fixture(scope="module")
def tables(spark):
    """People with one search page and one author page of one book each, and an empty catalog."""
    names = [f"Ada P{i}" for i in range(PEOPLE)]
    roster = [(i, name, "Author", *[None] * (len(ROSTER) - 3)) for i, name in enumerate(names)]
    day = datetime(2026, 1, 1, tzinfo=timezone.utc)
    pages = []
    for i in range(PEOPLE):
        link = f'<a class="authorName" href="/author/show/{i}">Ada P{i}</a>'
        pages.append((f"{SITE}/search?q=Ada+P{i}&search_type=authors", 200, link, day))
        pages.append((f"{SITE}/author/show/{i}", 200, BOOK.format(i), day))
    return spark.createDataFrame(roster, ROSTER), spark.createDataFrame([], BACKLIST), spark.createDataFrame(pages, LANDED_PAGES)


def limit_batches(monkeypatch, most: int) -> None:
    """Reading pages fails when a worker is given more than ``most`` at a time."""
    read = page_reader.pages_from_batches

    def few(batches):
        for batch in batches:
            assert batch.num_rows <= most, batch.num_rows
            yield from read([batch])

    monkeypatch.setattr(page_reader, "pages_from_batches", few)


def test_read_pages_leave_the_worker_in_small_batches():
    n = 2 * page_reader.PAGES_AT_ONCE + 1
    batch = pa.RecordBatch.from_pydict({"url": [str(i) for i in range(n)], "html": [BOOK.format(i) for i in range(n)]})
    out = list(page_reader.pages_from_batches([batch]))
    assert max(b.num_rows for b in out) == page_reader.PAGES_AT_ONCE
    rows = [row for b in out for row in b.to_pylist()]
    assert [(r["url"], r["books"][0]["book_title"]) for r in rows] == [(str(i), f"Book {i}") for i in range(n)]


def test_health_hands_python_few_pages_at_a_time(tables, monkeypatch):
    monkeypatch.setattr("backshelf.session.WIDE_ROWS_PER_BATCH", 3)
    limit_batches(monkeypatch, 3)
    day = crawl.extraction_health(tables[2]).first()
    assert (day.pages, day.searches, day.books) == (2 * PEOPLE, PEOPLE, PEOPLE)


@pytest.mark.parametrize("job", ["books", "catalog rows"])
def test_streams_deal_out_the_pages_of_one_file(spark, tables, tmp_path, monkeypatch, job):
    roster, _, pages = tables
    landing, sink, progress = (str(tmp_path / name) for name in ("landing", "sink", "progress"))
    pages.coalesce(1).write.parquet(landing)
    limit_batches(monkeypatch, PEOPLE - 1)
    if job == "books":
        query = stream.stream_extract_books(spark, landing, sink, progress)
    else:
        aliases = ros.expand_aliases(ros.clean_roster(roster))
        query = stream.stream_catalog_rows(spark, aliases, landing, sink, progress, 7)
    query.awaitTermination()
    assert spark.read.parquet(sink).count() == PEOPLE


def test_catalog_stream_keeps_few_parts_and_one_state_row_a_page(spark, tables, tmp_path):
    roster, _, pages = tables
    landing, sink, progress = (str(tmp_path / name) for name in ("landing", "sink", "progress"))
    # Every author page lists its book twice.
    pages.withColumn("html", F.when(F.col("url").contains("/show/"), F.repeat("html", 2)).otherwise(F.col("html"))).write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    cores = spark.sparkContext.defaultParallelism
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(3 * cores))
        query = stream.stream_catalog_rows(spark, ros.expand_aliases(ros.clean_roster(roster)), landing, sink, progress, 7)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    query.awaitTermination()
    state = query.recentProgress[0].stateOperators[0]
    assert (state.numShufflePartitions, state.numRowsTotal) == (2 * cores, 2 * PEOPLE)
    assert spark.read.parquet(sink).count() == 2 * PEOPLE


def test_workbooks_leave_the_worker_one_by_one(monkeypatch):
    monkeypatch.setattr(workbooks, "sheet_rows", lambda content, width: [(1, ["head"] * width), (2, [content.decode()] * width)])
    batch = pa.RecordBatch.from_pydict({"path": ["a", "b"], "content": [b"Ada", b"Bo"]})
    out = [b.to_pydict() for b in workbooks._decode_batches([batch], 1)]
    assert [(b["file"], b["author_name"]) for b in out] == [(["a"], ["Ada"]), (["b"], ["Bo"])]
