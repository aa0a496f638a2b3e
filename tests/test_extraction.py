"""Book extraction, author-link resolution and catalog building over hand-written pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from backshelf.operators import extract as ex
from backshelf.operators import roster as ros
from backshelf.plans.pipeline_jobs import full_scrape_run, refresh_catalog_run
from backshelf.schemas import CATALOG_ROW, LANDED_PAGES, ROSTER
from backshelf.sources.snapshots import SnapshotStore
from backshelf.streaming.books import read_books, read_rejects, stream_extract_books

BASE = "https://books.example.com"
WHEN = dt.datetime(2025, 3, 1)

# Made up for the test: an author page with decoys in a comment and a script,
# classes in either order, entities, an unclosed span and a book without a title link.
AUTHOR_PAGE = """
<html><body>
<!-- <tr itemtype="http://schema.org/Book"><a class="bookTitle"><span>Decoy</span></a></tr> -->
<script>var s = '<tr itemtype="http://schema.org/Book"></tr>';</script>
<table>
<tr itemtype="http://schema.org/Book">
  <td><a class="bookTitle" href="/b/1"><span> Low Tide &amp; Sand (Salt, #3) </span></a>
  <span class="smallText greyText">Series: Salt (#3)</span>
  <span class="greyText">4.1 avg rating &mdash; 2019</span>
  <span class="greyText smallText">published March 3, 2021</span></td>
</tr>
<tr itemtype="http://schema.org/Book">
  <td><a class="bookTitle"><span>Second <b>Book</b></span></a>
  <div class="greyText">Rate this book</div>
  <span class="greyText">outer <span class="greyText">inner 1999</span></span></td>
</tr>
<tr itemtype="https://schema.org/Book"><td><a class="bookTitle"><span>Wrong type</span></a></td></tr>
<tr itemtype="http://schema.org/Book"><td><span class="greyText">no title 2005</span></td></tr>
</table></body></html>
"""

# Made up for the test: a search page whose first author link is relative.
SEARCH_PAGE = """
<html><!-- <a class="authorName" href="/decoy">x</a> -->
<a class="authorName extra" href="/author/show/1.Ada">Ada</a>
<a class="authorName" href="https://other.example/2">Other</a></html>
"""


def pages(spark, rows):
    return spark.createDataFrame([Row(url=u, status=s, html=h, fetched_at=WHEN) for u, s, h in rows], LANDED_PAGES)


def test_extract_books(spark):
    df = pages(spark, [(f"{BASE}/author/show/1.Ada", 200, AUTHOR_PAGE), (f"{BASE}/x", 404, AUTHOR_PAGE)])
    got = [tuple(r) for r in ex.extract_books(df).orderBy("book_pos").collect()]
    assert got == [
        (
            f"{BASE}/author/show/1.Ada",
            0,
            "Low Tide & Sand (Salt, #3)",
            "Series: Salt (#3)",
            ["Series: Salt (#3)", "4.1 avg rating — 2019", "published March 3, 2021"],
        ),
        (f"{BASE}/author/show/1.Ada", 1, "Second Book", None, ["Rate this book", "outer inner 1999", "inner 1999"]),
        (f"{BASE}/author/show/1.Ada", 2, "Unknown Title", None, ["no title 2005"]),
    ]
    dates = {r.book_pos: r.published_date for r in ex.extract_published_dates(ex.extract_books(df)).collect()}
    assert dates == {0: "March 3, 2021", 1: "1999", 2: "2005"}


def test_audit_pages(spark):
    df = pages(spark, [(f"{BASE}/a", 200, AUTHOR_PAGE), (f"{BASE}/b", 200, "<p>no books</p>")])
    got = {r.url: r for r in ex.audit_pages(df).collect()}
    assert got[f"{BASE}/a"].container_count == 3
    assert got[f"{BASE}/a"].first_date_matches == ["March 3, 2021"]
    assert got[f"{BASE}/b"].container_count == 0 and got[f"{BASE}/b"].first_grey_texts is None


def test_resolve_author_urls(spark):
    search = f"{BASE}/search?q=Ada&search_type=authors"
    df = pages(
        spark,
        [
            (search, 200, SEARCH_PAGE),
            (f"{BASE}/search?q=None&search_type=authors", 200, "<a class='authorName'>no href</a>"),
            (f"{BASE}/search?q=Gone&search_type=authors", 200, None),
            (f"{BASE}/search?q=Err&search_type=authors", 503, SEARCH_PAGE),
        ],
    )
    got = {r.url: r.author_url for r in ex.resolve_author_urls(df).collect()}
    assert got == {
        search: f"{BASE}/author/show/1.Ada",
        f"{BASE}/search?q=None&search_type=authors": None,
        f"{BASE}/search?q=Gone&search_type=authors": None,
    }


def test_build_catalog_rows(spark):
    # Made-up roster: a narrator with a pen name sharing the same search page, and a person with no page.
    roster = spark.createDataFrame(
        [
            Row(roster_pos=0, author_name="Ada", role="Narrator", other_names="Ada, Zed",
                website=None, goodreads_page=None, amazon_page=None, audible_page=None, verified=None),
            Row(roster_pos=1, author_name="Bo Lee", role=None, other_names=None,
                website=None, goodreads_page=None, amazon_page=None, audible_page=None, verified=None),
        ],
        ROSTER,
    )
    df = pages(
        spark,
        [
            (f"{BASE}/search?q=Ada&search_type=authors", 200, SEARCH_PAGE),
            (f"{BASE}/author/show/1.Ada", 200, AUTHOR_PAGE),
            (f"{BASE}/search?q=Zed&search_type=authors", 500, SEARCH_PAGE),
        ],
    )
    aliases = ros.expand_aliases(ros.clean_roster(roster))
    rows = ex.build_catalog_rows(aliases, df, 7).collect()
    got = sorted((r.roster_pos, r.alias_pos, r.book_pos, r.pen_name, r.formats_available, r.standalone_series)
                 for r in rows)
    narrator = "Ebook, Paperback, Audiobook"
    assert got == [
        (0, 0, 0, None, narrator, "Series"),
        (0, 0, 1, None, narrator, "Standalone"),
        (0, 0, 2, None, narrator, "Standalone"),
        (0, 1, 0, None, narrator, "Series"),
        (0, 1, 1, None, narrator, "Standalone"),
        (0, 1, 2, None, narrator, "Standalone"),
    ]
    first = [r for r in rows if r.alias_pos == 0 and r.book_pos == 0][0]
    assert (first.series_title, first.series_order, first.published_date) == ("Salt", "3", "March 3, 2021")
    todo = {(r.roster_pos, r.alias_pos, r.kind, r.fetch_status) for r in ex.pending_fetches(aliases, df).collect()}
    assert todo == {(0, 2, "search", "http_error"), (1, 0, "search", "missing")}


# Made up for the test: a character reference of more digits than Python turns into a number.
UNREADABLE = f"<p>&#{'9' * 5000};</p>{AUTHOR_PAGE}"


def test_an_unreadable_page_costs_only_itself(spark):
    search = f"{BASE}/search?q=Ada&search_type=authors"
    df = pages(spark, [(f"{BASE}/good", 200, AUTHOR_PAGE), (f"{BASE}/odd", 200, UNREADABLE), (search, 200, UNREADABLE)])
    assert [r.url for r in ex.extract_books(df).collect()] == [f"{BASE}/good"] * 3
    assert {r.url: r.container_count for r in ex.audit_pages(df).collect()} == {
        f"{BASE}/good": 3, f"{BASE}/odd": None, search: None,
    }
    assert [tuple(r) for r in ex.resolve_author_urls(df).collect()] == [(search, None)]
    rejects = {r.url: r.error for r in ex.rejected_pages(ex.parse_pages(df)).collect()}
    assert set(rejects) == {f"{BASE}/odd", search} and all(e.startswith("ValueError") for e in rejects.values())


def test_runs_and_streams_list_unreadable_pages(spark, tmp_path):
    people = [("Ada", 0), ("Zed", 1), ("Bo", 2)]
    roster = spark.createDataFrame(
        [Row(**{f.name: None for f in ROSTER} | {"roster_pos": n, "author_name": name}) for name, n in people], ROSTER
    )
    link = "<a class='authorName' href='/author/{}'>x</a>".format
    df = pages(
        spark,
        [(f"{BASE}/search?q={name}&search_type=authors", 200, link(name)) for name in ("Ada", "Zed")]
        + [(f"{BASE}/search?q=Bo&search_type=authors", 200, UNREADABLE)]
        + [(f"{BASE}/author/Ada", 200, AUTHOR_PAGE), (f"{BASE}/author/Zed", 200, UNREADABLE)],
    )
    scraped = full_scrape_run(SnapshotStore(spark, str(tmp_path / "scraped"), CATALOG_ROW), roster, df)
    assert [r.author for r in scraped.collect()] == ["Ada"] * 3
    store = SnapshotStore(spark, str(tmp_path / "catalog"))
    assert refresh_catalog_run(store, roster, df).count() == 3
    assert refresh_catalog_run(store, roster, df).count() == 3
    for run, names in (("000000", {"Ada", "Zed", "Bo"}), ("000001", {"Zed", "Bo"})):
        log = {r.alias: (r.search_error, r.author_error) for r in spark.read.parquet(f"{store.root}/fetch_log/{run}").collect()}
        assert set(log) == names
        assert log["Zed"][0] is None and log["Zed"][1].startswith("ValueError") and log["Bo"][0].startswith("ValueError")

    df.write.parquet(str(tmp_path / "landing"))
    sink = str(tmp_path / "books")
    stream_extract_books(spark, str(tmp_path / "landing"), sink, str(tmp_path / "checkpoint")).awaitTermination()
    assert read_books(spark, sink).count() == 3
    assert {r.url for r in read_rejects(spark, sink).collect()} == {f"{BASE}/author/Zed", f"{BASE}/search?q=Bo&search_type=authors"}
