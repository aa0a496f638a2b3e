"""What to fetch next, and how well fetching and extraction have gone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.functions.ordering import with_positions
from backshelf.operators.extract import author_urls, extract_published_dates, parse_pages, parsed_books, spread
from backshelf.operators.roster import SEARCH_BASE
from backshelf.session import shared_dir, store_parsed

UNTITLED = "Unknown Title"


def plan_crawl(pending: DataFrame, stale: DataFrame, attempts: DataFrame) -> DataFrame:
    """Every URL to fetch or refresh once, those with the most failures since their last success at the end."""
    wanted = (
        pending.select("url", F.col("fetch_status").alias("missed"))
        .unionByName(stale.select("url", F.lit(None).cast("string").alias("missed")))
        .groupBy("url")
        .agg(F.coalesce(F.max("missed"), F.lit("stale")).alias("reason"))
    )
    tries = attempts.select("url", "attempted_at", "status")
    succeeded = tries.where("status < 400").groupBy("url").agg(F.max("attempted_at").alias("succeeded_at"))
    failed = F.col("succeeded_at").isNull() | (F.col("attempted_at") > F.col("succeeded_at"))
    record = (
        tries.join(succeeded, "url", "left")
        .groupBy("url")
        .agg(F.count(F.when(failed, 1)).alias("failures"), F.max("attempted_at").alias("last_attempt_at"))
    )
    shared_dir(attempts.sparkSession)
    queue = wanted.join(record, "url", "left").select(
        "url", "reason", F.coalesce("failures", F.lit(0)).cast("long").alias("failures"), "last_attempt_at"
    )
    placed = with_positions(queue.checkpoint(), ["failures", "url"], name="queue_pos")
    return placed.select("queue_pos", "url", "reason", "failures", "last_attempt_at")


def extraction_health(landed_pages: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    """Per UTC day of fetching: pages, failures, searches without an author and books without title or date."""
    # Search pages with no body count as searches too; other pages without one hold nothing to read.
    parsed = store_parsed(parse_pages(spread(landed_pages).where("status < 400")).drop("first_text"))
    found = parsed_books(parsed)
    dated = extract_published_dates(found.select("url", "book_pos", "book_title", "grey_texts"), "book_title")
    books = dated.groupBy("url").agg(
        F.count(F.lit(1)).alias("books"),
        F.count(F.when(F.col("book_title") == UNTITLED, 1)).alias("untitled"),
        F.count(F.when(F.col("published_date").isNull(), 1)).alias("undated"),
    )
    searches = author_urls(parsed.where(F.col("url").startswith(f"{base}/search?")), base)
    searches = searches.select("url", F.lit(1).alias("search"), "author_url")
    # Counted from the epoch, so the session's time zone plays no part.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86_400).cast("int"))
    pages = landed_pages.select("url", "status", day.alias("fetched_on"))
    author_page = (F.col("status") < 400) & F.col("url").startswith(f"{base}/author/show/")
    return (
        pages.join(books, "url", "left")
        .join(searches, "url", "left")
        .groupBy("fetched_on")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.count(F.when(F.col("status") >= 400, 1)).alias("failed"),
            F.count("search").alias("searches"),
            F.count(F.when(F.col("search").isNotNull() & F.col("author_url").isNull(), 1)).alias("unresolved"),
            F.count(F.when(author_page, 1)).alias("author_pages"),
            F.count(F.when(author_page & F.col("books").isNull(), 1)).alias("bookless"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("books", "untitled", "undated")],
        )
    )
