"""Explicit schemas of the tables the jobs read and write.

No job infers a schema: every scan names its columns and types so that a
malformed file fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names):
    return [StructField(n, StringType()) for n in names]


LINK_COLUMNS = ["website", "goodreads_page", "amazon_page", "audible_page"]

ROSTER = StructType(
    [StructField("roster_pos", LongType(), False)]
    + _strings("author_name", "role", "other_names", *LINK_COLUMNS, "verified")
)
ROSTER_COLUMNS = ROSTER.fieldNames()

# The stored catalog as earlier runs wrote it.
BACKLIST = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("scraped_at", TimestampType()),
        StructField("roster_pos", LongType()),
        StructField("alias_pos", IntegerType()),
        StructField("book_pos", LongType()),
    ]
    + _strings(
        "author",
        "book_title",
        "series_title",
        "series_order",
        "published_date",
        "formats_available",
        "standalone_series",
        "pen_name",
        "role",
        "release_date",
    )
    + [StructField("publication_date", DoubleType())]
    + _strings("book_url", "source_url")
)
BACKLIST_COLUMNS = BACKLIST.fieldNames()

# The rows one catalog run builds from landed pages.
CATALOG_ROW = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("roster_pos", LongType()),
        StructField("alias_pos", IntegerType()),
        StructField("book_pos", LongType()),
    ]
    + _strings(
        "author",
        "book_title",
        "series_title",
        "series_order",
        "published_date",
        "formats_available",
        "standalone_series",
        "pen_name",
        "role",
    )
)
CATALOG_ROW_COLUMNS = CATALOG_ROW.fieldNames()

# Catalog order: the run, then the roster line, the alias and the book on its page.
CATALOG_ORDER = ["batch_id", "roster_pos", "alias_pos", "book_pos"]

PAGE_USES = StructType(
    [
        StructField("use_id", LongType()),
        StructField("url", StringType()),
        StructField("used_at", TimestampType()),
    ]
)

CRAWL_ATTEMPTS = StructType(
    [
        StructField("attempt_id", LongType()),
        StructField("url", StringType()),
        StructField("attempted_at", TimestampType()),
        StructField("status", IntegerType()),
    ]
)

LANDED_PAGES = StructType(
    [
        StructField("url", StringType()),
        StructField("status", IntegerType()),
        StructField("html", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

SEARCH_RESULTS = StructType(
    [
        StructField("query", StringType()),
        StructField("rank", IntegerType()),
        StructField("url", StringType()),
        StructField("title", StringType()),
    ]
)

LINK_CACHE = StructType(_strings("author_name", "website", "amazon_page", "goodreads_page"))

RAW_BOOKS = StructType(
    [
        StructField("url", StringType()),
        StructField("book_pos", LongType()),
        StructField("book_title", StringType()),
        StructField("series_note", StringType()),
        StructField("grey_texts", ArrayType(StringType())),
    ]
)

# What one parse of a page gives; ``error`` says why a page could not be read.
PARSED_PAGES = StructType(
    [
        StructField("url", StringType()),
        StructField("author_href", StringType()),
        StructField("books", ArrayType(StructType(RAW_BOOKS.fields[2:]))),
        StructField("first_text", StringType()),
        StructField("error", StringType()),
    ]
)

TABLES = {
    "roster": ROSTER,
    "backlist": BACKLIST,
    "landed_pages": LANDED_PAGES,
    "page_uses": PAGE_USES,
    "crawl_attempts": CRAWL_ATTEMPTS,
    "search_results": SEARCH_RESULTS,
    "link_cache": LINK_CACHE,
}

__all__ = [
    "ROSTER",
    "BACKLIST",
    "CATALOG_ROW",
    "LANDED_PAGES",
    "SEARCH_RESULTS",
    "LINK_CACHE",
    "RAW_BOOKS",
    "PARSED_PAGES",
    "TABLES",
]

# A roster read from workbooks: the roster's sheet columns with their origin.
WORKBOOK_ROSTER = StructType(
    [
        StructField("roster_pos", LongType()),
        StructField("file", StringType()),
        StructField("sheet_row", IntegerType()),
    ]
    + _strings("author_name", "role", "other_names", *LINK_COLUMNS)
)
WORKBOOK_ROSTER_COLUMNS = ["author_name", "role", "other_names", *LINK_COLUMNS]

# Link-cache entries as a JSON object holds them: name -> {field: link}.
LINK_CACHE_JSON_FIELDS = {"website": "Website", "amazon_page": "Amazon Page", "goodreads_page": "Goodreads Page"}
