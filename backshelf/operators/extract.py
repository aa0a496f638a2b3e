"""From landed pages to catalog rows.

Each page body is parsed once, in Arrow batches inside the scan's tasks
(``mapInArrow``), right after the scan has pruned columns and filtered by
status and URL prefix. Only the small parse results (one row per book or per
search page) are shuffled and joined to the aliases; page bodies never cross
a shuffle. Dates and series notes are resolved once per page, before the
join that fans books out to every alias sharing the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import backshelf.functions.html as html_helpers
from backshelf.functions.dates import published_date
from backshelf.functions.series import series_note_parts
from backshelf.operators.roster import SEARCH_BASE, search_url
from backshelf.schemas import CATALOG_ROW_COLUMNS, PARSED_PAGES
from backshelf.session import store_parsed


def fetch_status(status):
    return F.when(status.isNull(), F.lit("missing")).when(status >= 400, F.lit("http_error")).otherwise(
        F.lit("ok")
    )


def attach_pages(requests: DataFrame, landed_pages: DataFrame, url_col: str = "search_url") -> DataFrame:
    """Pair each request with its landed page (if any) and a fetch status.

    When page bodies are attached, pages are first cut down to the requested
    URLs (``wanted_pages``), so only bodies that are asked for are shuffled.
    """
    body = ["html"] if "html" in landed_pages.columns else []
    if body:
        landed_pages = wanted_pages(landed_pages, requests, url_col)
    pages = landed_pages.select(F.col("url").alias("__page_url"), "status", *body)
    joined = requests.join(pages, requests[url_col] == pages["__page_url"], "left")
    return joined.withColumn("fetch_status", fetch_status(F.col("status"))).drop("__page_url")


def spread(landed_pages: DataFrame) -> DataFrame:
    """Round-robin the stored pages over the cluster's cores when they are read in fewer parts.

    Parsing is CPU-bound Python, so a table stored as one file would otherwise
    be parsed by one task. A table of many parts is left as it is: no shuffle
    of page bodies. A stream cannot tell in how many parts its next micro-batch
    is read, often a file or two, so its pages are always dealt out, by URL.
    """
    cores = landed_pages.sparkSession.sparkContext.defaultParallelism
    if landed_pages.isStreaming:
        return landed_pages.repartition(cores, "url")
    return landed_pages if landed_pages.rdd.getNumPartitions() >= cores else landed_pages.repartition(cores)


def wanted_pages(landed_pages: DataFrame, urls: DataFrame, url_col: str) -> DataFrame:
    """Landed pages whose url is among ``urls[url_col]``: parsing is the costly step."""
    if landed_pages.isStreaming:
        return landed_pages
    return landed_pages.join(urls.select(F.col(url_col).alias("url")), "url", "left_semi")


def readable_pages(landed_pages: DataFrame, prefix: str | None = None) -> DataFrame:
    """Pages with a body and a status below 400, optionally under a URL prefix."""
    pages = landed_pages.where((F.col("status") < 400) & F.col("html").isNotNull())
    if prefix is not None:
        pages = pages.where(F.col("url").startswith(prefix))
    return pages


def parse_pages(pages: DataFrame) -> DataFrame:
    """Each (url, html) page parsed once: its author link, its books and, if it cannot be read, the error."""
    return pages.select("url", "html").mapInArrow(html_helpers.pages_from_batches, PARSED_PAGES)


def rejected_pages(parsed: DataFrame) -> DataFrame:
    """(url, error) for the parsed pages that could not be read."""
    return parsed.where(F.col("error").isNotNull()).select("url", "error")


def author_urls(parsed: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """(url, author_url, error) for every parsed page; links that start with '/' get the base."""
    href = F.col("author_href")
    return parsed.select("url", F.when(href.startswith("/"), F.concat(F.lit(base), href)).otherwise(href).alias("author_url"), "error")


def search_pages(landed_pages: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """Author-search pages with a status below 400, with or without a body."""
    return landed_pages.where((F.col("status") < 400) & F.col("url").startswith(f"{base}/search?"))


def resolve_author_urls(landed_pages: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """(url, author_url) for every readable author-search page.

    A search page with a null body, or one that cannot be read, still gets a
    row, with a null author_url.
    """
    return author_urls(parse_pages(search_pages(spread(landed_pages), base)), base).drop("error")


def parsed_books(parsed: DataFrame, *keep: str) -> DataFrame:
    """One raw record per book container of the parsed pages, with the columns to ``keep``."""
    book = parsed.select("url", *keep, F.posexplode("books").alias("book_pos", "book"))
    return book.select("url", *keep, F.col("book_pos").cast("long").alias("book_pos"), "book.*")


def extract_books(landed_pages: DataFrame, prefix: str | None = None) -> DataFrame:
    """One raw record per book container of every readable page."""
    return parsed_books(parse_pages(readable_pages(spread(landed_pages), prefix)))


def parse_series_notes(books: DataFrame) -> DataFrame:
    title, order = series_note_parts(F.col("series_note"))
    return books.select("url", "book_pos", "series_note", title.alias("series_title"), order.alias("series_order"))


def extract_published_dates(books: DataFrame, *keep: str) -> DataFrame:
    """Each book's published date text, beside its key and the columns to ``keep``."""
    return books.select("url", "book_pos", *keep, published_date(F.col("grey_texts")).alias("published_date"))


def book_details(books: DataFrame, *keep: str) -> DataFrame:
    """Raw books with series and date resolved: the per-page part of a catalog row, with the columns to ``keep``."""
    title, order = series_note_parts(F.col("series_note"))
    return books.select(
        "url",
        *keep,
        "book_pos",
        "book_title",
        title.alias("series_title"),
        order.alias("series_order"),
        published_date(F.col("grey_texts")).alias("published_date"),
    )


def audit_pages(landed_pages: DataFrame) -> DataFrame:
    """Per readable page: container count, first book's fragments and its date-like texts.

    A page that cannot be read has a null container count.
    """
    return parse_pages(readable_pages(spread(landed_pages))).select(
        "url",
        F.when(F.col("books").isNotNull(), F.size("books")).cast("long").alias("container_count"),
        F.get("books", F.lit(0))["grey_texts"].alias("first_grey_texts"),
        F.regexp_extract_all(
            F.col("first_text"), F.lit(r"(?U)([A-Za-z]+\s+\d{1,2},\s+\d{4})"), 1
        ).alias("first_date_matches"),
    )


def alias_author_pages(
    aliases: DataFrame, landed_pages: DataFrame, base: str = SEARCH_BASE
) -> DataFrame:
    """Every alias with its search URL, that page's status and the author URL it names.

    ``search_error`` says why a search page could not be read. Both joins are on
    the search URL, so the aliases are shuffled once.
    """
    requests = aliases.withColumn("search_url", search_url(F.col("alias"), base))
    with_status = attach_pages(requests, landed_pages.select("url", "status"))
    pages = search_pages(wanted_pages(spread(landed_pages), requests, "search_url"), base)
    links = author_urls(parse_pages(pages), base).withColumnRenamed("error", "search_error")
    return (
        with_status.join(links, with_status["search_url"] == links["url"], "left")
        .drop("url")
        .withColumn("author_url", F.when(F.col("fetch_status") == "ok", F.col("author_url")))
    )


def author_pages(resolved: DataFrame, landed_pages: DataFrame) -> DataFrame:
    """The author pages that ``resolved`` (``alias_author_pages``) names, each parsed once."""
    return parse_pages(readable_pages(wanted_pages(spread(landed_pages), resolved, "author_url")))


def formats_for(role):
    return F.when(
        F.coalesce(role == "Narrator", F.lit(False)), F.lit("Ebook, Paperback, Audiobook")
    ).otherwise(F.lit("Ebook, Paperback"))


def build_catalog_rows(
    aliases: DataFrame | None,
    landed_pages: DataFrame,
    batch_id,
    base: str = SEARCH_BASE,
    resolved: DataFrame | None = None,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """Catalog rows for the books on each alias's author page, credited to the roster person.

    ``batch_id`` is an int or a Column. Missing or failed pages give no rows.
    ``resolved`` is ``alias_author_pages`` of the aliases when already
    computed (a run that also logs fetch status resolves search pages once);
    ``aliases`` may then be None. ``parsed`` is ``author_pages`` of it, likewise.
    """
    if resolved is None:
        # One small row per alias, materialized so search pages are parsed once.
        resolved = store_parsed(alias_author_pages(aliases, landed_pages, base))
    if parsed is None:
        parsed = store_parsed(author_pages(resolved, landed_pages))
    books = book_details(parsed_books(parsed))
    rows = resolved.join(books, resolved["author_url"] == books["url"], "inner")
    return catalog_rows(rows, batch_id)


def catalog_rows(rows: DataFrame, batch_id) -> DataFrame:
    """Alias rows joined to their books, credited to the roster person as catalog rows."""
    batch = batch_id if not isinstance(batch_id, int) else F.lit(batch_id)
    series = F.col("series_title")
    return rows.select(
        batch.cast("long").alias("batch_id"),
        "roster_pos",
        "alias_pos",
        "book_pos",
        F.col("author_name").alias("author"),
        "book_title",
        "series_title",
        "series_order",
        "published_date",
        formats_for(F.col("role")).alias("formats_available"),
        F.when(series.isNotNull() & (series != ""), F.lit("Series")).otherwise(F.lit("Standalone")).alias(
            "standalone_series"
        ),
        F.when(F.col("alias") != F.col("author_name"), F.col("alias")).alias("pen_name"),
        "role",
    ).select(*CATALOG_ROW_COLUMNS)


def fetch_log(resolved: DataFrame, landed_pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per alias of a run: its search page and author page, each with status, fetch status and reading error.

    ``resolved`` is ``alias_author_pages`` and ``parsed`` its ``author_pages``. The
    author page columns are null when the search page named no author page.
    """
    pages = landed_pages.select(F.col("url").alias("__author_page"), F.col("status").alias("author_status"))
    joined = resolved.join(pages, resolved["author_url"] == pages["__author_page"], "left")
    unread = rejected_pages(parsed).select(F.col("url").alias("author_url"), F.col("error").alias("author_error"))
    return joined.join(unread, "author_url", "left").select(
        "roster_pos",
        "alias_pos",
        "alias",
        "search_url",
        F.col("status").alias("search_status"),
        F.col("fetch_status").alias("search_fetch_status"),
        "search_error",
        "author_url",
        "author_status",
        F.when(F.col("author_url").isNotNull(), fetch_status(F.col("author_status"))).alias("author_fetch_status"),
        "author_error",
    )


def pending_fetches(aliases: DataFrame, landed_pages: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """Search pages and resolved author pages still to fetch (missing or failed)."""
    # One small row per alias, materialized so search pages are parsed once.
    resolved = store_parsed(alias_author_pages(aliases, landed_pages, base))
    search = resolved.where(F.col("fetch_status") != "ok").select(
        "roster_pos", "alias_pos", F.lit("search").alias("kind"), F.col("search_url").alias("url"), "fetch_status"
    )
    wanted = resolved.where(F.col("author_url").isNotNull()).select("roster_pos", "alias_pos", "author_url")
    author = attach_pages(wanted, landed_pages.select("url", "status"), url_col="author_url")
    author = author.where(F.col("fetch_status") != "ok").select(
        "roster_pos", "alias_pos", F.lit("author").alias("kind"), F.col("author_url").alias("url"), "fetch_status"
    )
    return search.unionByName(author)


def stale_pages(landed_pages: DataFrame, page_uses: DataFrame) -> DataFrame:
    """Landed pages that a catalog run has read after their latest fetch, for the crawler to refresh."""
    uses = page_uses.join(landed_pages.select("url", "fetched_at"), "url")
    later = F.count(F.when(F.col("used_at") > F.col("fetched_at"), 1))
    return (
        uses.groupBy("url", "fetched_at")
        .agg(F.max("used_at").alias("last_used_at"), later.alias("uses_since_fetch"))
        .where("uses_since_fetch > 0")
    )
