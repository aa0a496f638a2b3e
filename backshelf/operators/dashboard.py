"""The report as a web site: an index, pages of authors' books, and CSV downloads.

``index.html`` links to every page and download, with relative links, so a site opens
from a local folder as well as from a server. A page lists up to ``PAGE_BOOKS`` books
under their authors and a download holds up to ``DOWNLOAD_ROWS`` rows of the report; longer
lists go on in the next file. Every file is therefore of bounded size, made by one task,
and a prolific author's books are spread over several pages and tasks.

The report is sorted and stored once, with each row's position in it. Pages and
downloads are cuts of those positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backshelf.functions.ordering import with_positions
from backshelf.functions.text import escape_html
from backshelf.functions.urls import display_url
from backshelf.operators.report import CARD_LINKS, backlist_report, reported_authors
from backshelf.schemas import CATALOG_ORDER
from backshelf.sources.exports import CSV_WRITE_OPTIONS, report_cells
from backshelf.sources.named_files import write_named

PAGE_BOOKS = 10_000
DOWNLOAD_ROWS = 1_000_000

INDEX = "index.html"

PAGE_STYLE = (
    "body{font-family:sans-serif;margin:2em;background:#f7f7f9;color:#222}"
    "section{background:#fff;border:1px solid #ddd;border-radius:6px;padding:1em;margin:1em 0}"
    "a{margin-right:1em}.hidden{display:none}"
)

# The search box hides the authors whose name and role lack the text, ignoring case.
PAGE_SCRIPT = (
    "function search(box){var t=box.value.toLowerCase();"
    "document.querySelectorAll('section').forEach(function(s){"
    "s.classList.toggle('hidden',(s.dataset.author+' '+s.dataset.role).toLowerCase().indexOf(t)<0);});}"
)

_HEAD = f'<!DOCTYPE html><html><head><meta charset="utf-8"><title>Author backlist</title><style>{PAGE_STYLE}</style></head><body>'
_FOOT = "</body></html>"


def _text(value: str | Column) -> Column:
    """A value as page text; null shows as nothing."""
    return F.coalesce(escape_html(F.col(value) if isinstance(value, str) else value), F.lit(""))


def _html(*parts: str | Column) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def _in_order(place: str, html: Column) -> Column:
    """The pieces of a group joined by place."""
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(place, html.alias("html")))), lambda p: p["html"]), "\n")


def _file(kind: str, number: Column, ending: str) -> Column:
    return _html(f"{kind}-", F.lpad(number.cast("string"), 6, "0"), ending)


def _book() -> Column:
    series = _html("<i>", _text("series"), " #", _text("series_order"), "</i> ")
    pen_name = _html(" &middot; as ", _text("pen_name"))
    return _html(
        "<li><b>", _text("book_title"), "</b> ", F.when(F.col("series").isNotNull(), series).otherwise(""), _text("published_year"),
        " &middot; ", _text("formats"), F.when(F.col("pen_name").isNotNull(), pen_name).otherwise(""), "</li>",
    )


def site_pages(placed: DataFrame, authors: DataFrame) -> DataFrame:
    """(page, first_author, last_author, html) for the report rows ``placed`` from 0."""
    links = [
        F.when(display_url(c).isNotNull(), _html('<a href="', _text(display_url(c)), f'">{label}</a>')) for c, label in CARD_LINKS
    ]
    cards = authors.select(F.col("spelling").alias("author_name"), F.concat_ws(" ", *links).alias("links"))
    sections = placed.groupBy(F.floor(F.col("place") / PAGE_BOOKS).alias("page"), "author_name").agg(
        F.min("place").alias("first"), F.first("role").alias("role"), F.first("audio").alias("audio"), _in_order("place", _book()).alias("books")
    )
    section = _html(
        '<section data-author="', _text("author_name"), '" data-role="', _text("role"), '"><h2>', _text("author_name"), "</h2><p>", _text("role"),
        " &middot; Audio: ", _text("audio"), "</p>", F.coalesce("links", F.lit("")), "<ul>\n", F.col("books"), "\n</ul></section>",
    )
    pages = sections.join(cards, "author_name", "left").groupBy("page").agg(
        F.min_by("author_name", "first").alias("first_author"), F.max_by("author_name", "first").alias("last_author"), _in_order("first", section).alias("html")
    )
    search = '<input placeholder="Search authors or roles" onkeyup="search(this)">'
    top = _html(_HEAD, f'<script>{PAGE_SCRIPT}</script><a href="{INDEX}">All authors</a>{search}\n')
    return pages.withColumn("html", _html(top, F.col("html"), f"\n{_FOOT}"))


def _index(pages: DataFrame, downloads: int, authors: int, books: int) -> DataFrame:
    """The page that links to all others: one row, as long as there are files."""
    entry = _html('<li><a href="', _file("authors", F.col("page"), ".html"), '">', _text("first_author"), " &ndash; ", _text("last_author"), "</a></li>")
    name = lambda n: _file("report", n, ".csv")
    links = F.transform(F.sequence(F.lit(1), F.lit(downloads)), lambda n: _html('<a href="', name(n - 1), '" download>', name(n - 1), "</a>"))
    csv = F.array_join(links, "\n") if downloads else F.lit("")
    head = f"{_HEAD}<h1>Author backlist</h1><p>Authors: <b>{authors}</b> Books: <b>{books}</b></p><p>Download:\n"
    return pages.agg(_html(head, csv, "</p><ul>\n", _in_order("page", entry), f"\n</ul>{_FOOT}").alias("value")).select(F.lit(INDEX).alias("name"), "value")


def write_site(catalog: DataFrame, clean_roster: DataFrame, folder: str) -> None:
    """Write the report over ``catalog`` as a site into ``folder``; its index comes last."""
    spark = catalog.sparkSession
    report = backlist_report(catalog, clean_roster)
    order = ["author_name", *CATALOG_ORDER]
    placed = with_positions(report, [*order, *[c for c in report.columns if c not in order]], name="place")
    books, authors = placed.agg(F.count(F.lit(1)), F.count_distinct("author_name")).first()
    pages = site_pages(placed, reported_authors(catalog, clean_roster)).checkpoint()
    write_named(pages.select(_file("authors", F.col("page"), ".html").alias("name"), F.col("html").alias("value")), folder, "text")
    cut = placed.withColumn("name", _file("report", F.floor(F.col("place") / DOWNLOAD_ROWS), ".csv"))
    rows = cut.repartition("name").sortWithinPartitions("name", "place").select("name", *report_cells())
    write_named(rows, folder, "csv", CSV_WRITE_OPTIONS)
    write_named(_index(pages, -(-books // DOWNLOAD_ROWS), authors, books), folder, "text")


def linked_files(spark: SparkSession, folder: str, ending: str) -> list[str]:
    """The files of that ending to which the index links."""
    found = spark.read.text(f"{folder}/{INDEX}").select(F.explode(F.regexp_extract_all("value", F.lit('href="([^"/]+)"'), 1)).alias("name"))
    return [f"{folder}/{r.name}" for r in found.where(F.col("name").endswith(ending)).distinct().orderBy("name").collect()]


def shown_books(spark: SparkSession, folder: str) -> DataFrame:
    """(author_name, page_books): the books that the pages list for each author, read from the site."""
    files = linked_files(spark, folder, ".html")
    if not files:
        return spark.createDataFrame([], "author_name string, page_books long")
    # Attribute values hold no quote, so a section is known by its first attribute.
    sections = spark.read.text(files, wholetext=True).select(F.explode(F.split("value", '<section data-author="')).alias("section"))
    name = F.regexp_extract("section", '^([^"]*)" data-role=', 1)
    for code, sign in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&#39;", "'"), ("&amp;", "&")]:
        name = F.replace(name, F.lit(code), F.lit(sign))
    listed = sections.where(F.col("section").rlike('^[^"]*" data-role=')).select(name.alias("author_name"), F.regexp_count("section", F.lit("<li><b>")).alias("books"))
    return listed.groupBy("author_name").agg(F.sum("books").alias("page_books"))
