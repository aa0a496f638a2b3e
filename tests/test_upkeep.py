"""Crawl planning, extraction figures and catalog upkeep, against worked values and plain loops.

All names and pages are made up for the tests.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from backshelf.operators import catalog as cat
from backshelf.operators import crawl
from backshelf.operators import extract as ex
from backshelf.operators import roster as ros
from backshelf.plans import catalog_jobs, pipeline_jobs
from backshelf.schemas import BACKLIST, ROSTER
from backshelf.sources import tables
from backshelf.sources.snapshots import SnapshotStore
from tests.compare import spark_rows


def at(day: int) -> datetime:
    return datetime(2026, 1, day)


def catalog(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in BACKLIST.fieldNames()) for r in rows], BACKLIST)


def test_crawl_queue(spark):
    pending = spark.createDataFrame([("a", "missing"), ("a", "missing"), ("b", "http_error")], "url string, fetch_status string")
    stale = spark.createDataFrame([("b",), ("c",), ("d",)], "url string")
    tries = [(1, "b", at(1), 200), (2, "b", at(2), None), (3, "b", at(3), 500), (4, "c", at(1), 404), (5, "c", at(2), 301), (6, "x", at(1), 500), (7, "d", at(4), 503)]
    attempts = spark.createDataFrame(tries, "attempt_id long, url string, attempted_at timestamp, status int")
    got = [tuple(r) for r in crawl.plan_crawl(pending, stale, attempts).orderBy("queue_pos").collect()]
    assert [r[:4] for r in got] == [(0, "a", "missing", 0), (1, "c", "stale", 0), (2, "d", "stale", 1), (3, "b", "http_error", 2)]
    assert got[0][4] is None and got[3][4] is not None


def test_daily_figures_equal_a_plain_count(spark, data_dir):
    pages = tables.landed_pages(spark, f"{data_dir}/sf0.001")
    books, titles = defaultdict(list), {}
    for b in ex.extract_books(pages).collect():
        titles[b.url, b.book_pos] = b.book_title
    for b in ex.extract_published_dates(ex.extract_books(pages)).collect():
        books[b.url].append((titles[b.url, b.book_pos] == "Unknown Title", b.published_date is None))
    links = {r.url: r.author_url for r in ex.resolve_author_urls(pages).collect()}
    want = defaultdict(Counter)
    for p in pages.select("url", "status", F.date_format("fetched_at", "yyyy-MM-dd").alias("day")).collect():
        day, author = want[p.day], p.status < 400 and p.url.startswith("https://books.example.com/author/show/")
        day.update(pages=1, failed=p.status >= 400, searches=p.url in links, author_pages=author)
        day.update(unresolved=p.url in links and links[p.url] is None, bookless=author and p.url not in books)
        day.update(books=len(books[p.url]) if p.url in books else 0)
        day.update(untitled=sum(u for u, _ in books.get(p.url, [])), undated=sum(d for _, d in books.get(p.url, [])))
    got = {str(r.fetched_on): r.asDict() for r in crawl.extraction_health(pages).collect()}
    assert got.keys() == want.keys()
    assert all(got[d][k] == v for d, figures in want.items() for k, v in figures.items())


def test_series_gaps(spark):
    orders = ["1", "2", "4-6", "9", "2.5", None, "9"]
    rows = [{"author": "Ada", "book_title": "T", "series_title": "Series: Tide", "series_order": o} for o in orders]
    rows += [{"author": "Bo", "book_title": "T", "series_title": "Reef", "series_order": o} for o in ("1", "2")]
    got = sorted(tuple(r) for r in cat.series_gaps(catalog(spark, rows)).collect())
    assert got == [("Ada", "Tide", 3, 3), ("Ada", "Tide", 7, 8)]


def test_repaired_catalog(spark):
    people = [(0, "Ada Quill"), (1, "ADA QUILL"), (2, "Bo Reed")]
    roster = spark.createDataFrame([(*p, *[None] * 7) for p in people], ROSTER)
    stored = [(1, "ada quill ", "A"), (0, "Ada Quill", "A"), (0, "ADA QUILL", "A"), (2, " bo REED", "B"), (2, "Cy", None), (3, "Cy", None)]
    rows = [{"batch_id": b, "scraped_at": at(b + 1), "author": a, "book_title": t, "publication_date": float("nan")} for b, a, t in stored]
    once = cat.repair_catalog(catalog(spark, rows), ros.clean_roster(roster))
    got = sorted(tuple(r) for r in once.select("author", F.coalesce("book_title", F.lit("-")), "batch_id").collect())
    assert got == [("ADA QUILL", "A", 0), ("Ada Quill", "A", 0), ("Bo Reed", "B", 2), ("Cy", "-", 2)]
    assert spark_rows(cat.repair_catalog(once, ros.clean_roster(roster))) == spark_rows(once)


def test_repair_shuffles_the_catalog_once(spark):
    roster = spark.createDataFrame([(0, "Ada Quill", *[None] * 7)], ROSTER)
    rows = [{"batch_id": n % 2, "author": a, "book_title": "A"} for n, a in enumerate([None, None, "ada quill", "Ada Quill", "Cy"])]
    repaired = cat.repair_catalog(catalog(spark, rows), ros.clean_roster(roster))
    # Few spellings change, so only bringing repeated books together moves the catalog's rows.
    plan = repaired._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
    assert {(r.author, r.batch_id) for r in repaired.collect()} == {(None, 0), ("Ada Quill", 0), ("Cy", 0)}
    assert repaired.count() == 3


def test_catch_up_adds_each_missed_book_once(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    stored, pages = tables.backlist(spark, folder), tables.landed_pages(spark, folder)
    store = SnapshotStore(spark, str(tmp_path / "catalog"))
    store.write_new(stored)
    first = pipeline_jobs.catch_up_run(store, tables.roster(spark, folder), pages)
    had = {(r.author, r.book_title) for r in stored.collect()}
    authors, best = {a for a, _ in had}, {}
    for r in catalog_jobs.build_catalog_rows(spark, folder).collect():
        key, place = (r.author, r.book_title), (r.roster_pos, r.alias_pos, r.book_pos)
        if r.author in authors and key not in had:
            best[key] = min(place, best.get(key, place))
    added = spark_rows(first) - spark_rows(stored)
    assert not spark_rows(stored) - spark_rows(first)
    assert best and {(r[5], r[6]): r[2:5] for r in added} == best and added.total() == len(best)
    assert spark_rows(pipeline_jobs.catch_up_run(store, tables.roster(spark, folder), pages)) == spark_rows(first)


def test_sync_adds_new_books_and_corrects_changed_ones(spark):
    def stored_row(author, title, day, **more):
        return {"batch_id": 4, "author": author, "book_title": title, "scraped_at": day and at(day), **more}

    before = catalog(
        spark,
        [
            stored_row("Ada", "Tide", 2, series_title="Old", series_order="1", published_date="2020", standalone_series="Series"),
            stored_row("Ada", "Tide", 9, series_title="Old"),
            stored_row("Ada", "Tide", 2, pen_name="A. Quill"),
            stored_row("Ada", "Reef", None, standalone_series="Series"),
            stored_row("Ada", "Unknown Title", 1),
            stored_row("Bo", None, 1),
        ],
    )
    names = "roster_pos long, alias_pos int, book_pos long, author string, book_title string, series_title string, series_order string, published_date string, pen_name string, batch_id long, fetched_at timestamp"
    found = spark.createDataFrame(
        [
            (0, 0, 0, "Ada", "Tide", "New", "", None, None, 5, at(5)),
            (0, 0, 1, "Ada", "Tide", "Later on the page", "7", None, None, 5, at(5)),
            (0, 0, 2, "Ada", "Reef", None, None, "2021", None, 5, at(5)),
            (0, 0, 3, "Ada", "Unknown Title", "New", None, None, None, 5, at(5)),
            (2, 0, 0, "Cy", "Sand", None, None, None, None, 5, at(6)),
            (1, 1, 0, "Cy", "Sand", None, None, None, "C", 5, at(7)),
        ],
        names,
    )
    after = cat.as_backlist(cat.sync_catalog(before, found))
    fields = ["author", "book_title", "pen_name", "batch_id", "scraped_at", "series_title", "series_order", "published_date", "standalone_series"]
    assert Counter(tuple(r) for r in after.select(*fields).collect()) == Counter(
        [
            ("Ada", "Tide", None, 4, at(5), "New", "1", "2020", "Series"),
            ("Ada", "Tide", None, 4, at(9), "Old", None, None, None),
            ("Ada", "Tide", "A. Quill", 4, at(2), None, None, None, None),
            ("Ada", "Reef", None, 4, at(5), None, None, "2021", "Standalone"),
            ("Ada", "Unknown Title", None, 4, at(1), None, None, None, None),
            ("Bo", None, None, 4, at(1), None, None, None, None),
            ("Cy", "Sand", "C", 5, at(7), None, None, None, None),
        ]
    )
    assert spark_rows(cat.as_backlist(cat.sync_catalog(after, found))) == spark_rows(after)


def test_a_second_sync_changes_nothing(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    roster, pages, stored = (read(spark, folder) for read in (tables.roster, tables.landed_pages, tables.backlist))
    store = SnapshotStore(spark, str(tmp_path / "catalog"))
    first = pipeline_jobs.sync_run(store, roster, pages, stored=stored)
    wanted = {(r.author, r.book_title) for r in catalog_jobs.build_catalog_rows(spark, folder).collect()}
    had = {(r.author, r.book_title) for r in stored.collect()}
    assert first.count() == stored.count() + len(wanted - had)
    assert spark_rows(pipeline_jobs.sync_run(store, roster, pages)) == spark_rows(first)
