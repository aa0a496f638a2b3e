"""Per-author reporting over the stored catalog.

The report credits every catalog row to each author spelling that equals its
author ignoring case, so 'Ada' and 'ADA' each get both sets of books. Rather
than pairing spellings with rows through a skew-prone join, per-spelling
figures come from per-key aggregates (key = lower-cased author), which Spark
partially aggregates map-side, so an author holding a large share of the
catalog costs one partial row per task. Only the row-level report joins rows
to spellings, on the lower-cased key, and AQE splits a hot key there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.functions.ordering import with_positions
from backshelf.functions.text import clean_text
from backshelf.functions.urls import display_url
from backshelf.functions.dates import resolved_year
from backshelf.operators.normalize import YEAR_COLUMNS, series_columns, with_title_series
from backshelf.operators.roster import audio_status
from backshelf.schemas import CATALOG_ORDER
from backshelf.session import shared_dir

AUTHOR_KEY = "author_key"


def author_key(c="author"):
    return F.lower(F.col(c) if isinstance(c, str) else c)


def spellings(catalog: DataFrame) -> DataFrame:
    """Distinct non-null author spellings, exact."""
    return catalog.select(F.col("author").alias("spelling")).where(F.col("spelling").isNotNull()).distinct()


def match_author_books(catalog: DataFrame) -> DataFrame:
    """Every (spelling, row) pair whose authors are equal ignoring case."""
    s = spellings(catalog).withColumn(AUTHOR_KEY, author_key("spelling"))
    rows = catalog.where(F.col("author").isNotNull()).withColumn(AUTHOR_KEY, author_key())
    return s.join(rows, AUTHOR_KEY).select(
        "spelling", *CATALOG_ORDER, "author", "book_title"
    )


def first_roster_rows(clean_roster: DataFrame) -> DataFrame:
    """The lowest-position cleaned roster row of each name (an aggregate, not a window)."""
    first = F.min(
        F.struct(
            "roster_pos",
            F.col("role").alias("roster_role"),
            "website",
            "goodreads_page",
            "amazon_page",
            "audible_page",
        )
    )
    return clean_roster.groupBy("author_name").agg(first.alias("r")).select("author_name", "r.*")


def attach_roster(catalog: DataFrame, clean_roster: DataFrame) -> DataFrame:
    """Each spelling equal to a cleaned roster name, with that name's first roster row."""
    first = first_roster_rows(clean_roster)
    return spellings(catalog).join(first, F.col("spelling") == F.col("author_name")).select(
        "spelling", "roster_pos", "roster_role", "website", "goodreads_page", "amazon_page", "audible_page"
    )


def key_summary(catalog: DataFrame) -> DataFrame:
    """Per lower-cased author: row count and the cleaned role of the first row by catalog order."""
    first = F.min(F.struct(*CATALOG_ORDER, F.col("role")))
    return (
        catalog.where(F.col("author").isNotNull())
        .groupBy(author_key().alias(AUTHOR_KEY))
        .agg(F.count(F.lit(1)).alias("book_count"), first.alias("first"))
        .select(AUTHOR_KEY, "book_count", clean_text(F.col("first.role")).alias("role"))
    )


def reported_authors(catalog: DataFrame, clean_roster: DataFrame) -> DataFrame:
    """Kept spellings with their role, book count and attached roster links."""
    attached = attach_roster(catalog, clean_roster).withColumn(AUTHOR_KEY, author_key("spelling"))
    return attached.join(key_summary(catalog), AUTHOR_KEY)


def author_summary(catalog: DataFrame, clean_roster: DataFrame) -> DataFrame:
    return reported_authors(catalog, clean_roster).select(
        F.col("spelling").alias("author"), "role", "book_count"
    )


def backlist_report(catalog: DataFrame, clean_roster: DataFrame) -> DataFrame:
    """The ten-column per-author report, one row per matched (spelling, catalog row)."""
    authors = reported_authors(catalog, clean_roster).select(
        AUTHOR_KEY,
        F.col("spelling").alias("author_name"),
        "role",
        audio_status(F.col("role"), F.col("audible_page")).alias("audio"),
    )
    sc = series_columns()
    books = with_title_series(catalog.where(F.col("author").isNotNull())).select(
        *CATALOG_ORDER,
        author_key().alias(AUTHOR_KEY),
        sc["title"].alias("book_title"),
        sc["standalone_series"].alias("standalone_series"),
        sc["series"].alias("series"),
        sc["series_order"].alias("series_order"),
        resolved_year(catalog.schema, YEAR_COLUMNS).alias("published_year"),
        clean_text("formats_available").alias("formats"),
        clean_text("pen_name").alias("pen_clean"),
    )
    joined = books.join(authors, AUTHOR_KEY)
    pen = F.col("pen_clean")
    return joined.select(
        *CATALOG_ORDER,
        "author_name",
        "role",
        "book_title",
        "standalone_series",
        "series",
        "series_order",
        "published_year",
        "formats",
        "audio",
        F.when(F.lower(pen) != F.lower(F.col("author_name")), pen).alias("pen_name"),
    )


# Links shown on an author card, in display order, with their labels.
CARD_LINKS = [
    ("website", "Website"),
    ("goodreads_page", "Goodreads"),
    ("amazon_page", "Amazon"),
    ("audible_page", "Audible"),
]


def author_profiles(catalog: DataFrame, clean_roster: DataFrame) -> DataFrame:
    """One card per reported author: role, audio flag, present display links in order, counts.

    The book list is left out: a prolific author's books would make one
    unbounded value; the report lists them row by row.
    """
    links = F.filter(
        F.array(*[F.struct(F.lit(label).alias("kind"), display_url(c).alias("url")) for c, label in CARD_LINKS]),
        lambda x: x["url"].isNotNull(),
    )
    return reported_authors(catalog, clean_roster).select(
        F.col("spelling").alias("author"),
        "role",
        audio_status(F.col("role"), F.col("audible_page")).alias("audio"),
        links.alias("links"),
        F.size(links).cast("long").alias("link_count"),
        "book_count",
    )


def search_authors(summary: DataFrame, term: str) -> DataFrame:
    """Authors whose name or role contains ``term`` ignoring case, with the match count."""
    t = F.lower(F.lit(term))
    hit = F.coalesce(F.lower("author").contains(t), F.lit(False)) | F.coalesce(
        F.lower("role").contains(t), F.lit(False)
    )
    shared_dir(summary.sparkSession)
    matched = summary.where(hit).checkpoint()
    # The number of matches is one aggregate value, attached to every match.
    count = matched.count()
    return matched.select("author", "role", "book_count", F.lit(count).cast("long").alias("match_count"))


def orphan_catalog_authors(catalog: DataFrame, clean_roster: DataFrame) -> DataFrame:
    """Spellings no cleaned roster name equals exactly, with their row counts."""
    counts = catalog.where(F.col("author").isNotNull()).groupBy("author").agg(
        F.count(F.lit(1)).alias("book_rows")
    )
    names = clean_roster.select("author_name").distinct()
    return counts.join(names, F.col("author") == F.col("author_name"), "left_anti")


def spelling_counts(catalog: DataFrame) -> DataFrame:
    return (
        catalog.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(F.count(F.lit(1)).alias("spelling_rows"))
        .withColumn(AUTHOR_KEY, author_key())
    )


def case_twin_authors(catalog: DataFrame) -> DataFrame:
    """Spellings that collide ignoring case with at least one other spelling."""
    per_spelling = spelling_counts(catalog)
    groups = (
        per_spelling.groupBy(AUTHOR_KEY)
        .agg(F.sum("spelling_rows").alias("group_rows"), F.count(F.lit(1)).alias("spellings"))
        .where(F.col("spellings") >= 2)
    )
    return per_spelling.join(groups, AUTHOR_KEY).select(
        "author", AUTHOR_KEY, "spelling_rows", F.col("group_rows").cast("long"), "spellings"
    )


# Characters that may not appear in an export label.
LABEL_FORBIDDEN = '\\/*?:"<>|'
LABEL_MAX = 31


def author_index(catalog: DataFrame) -> DataFrame:
    """Authors in first-seen order, each with a short, safe label unique ignoring case."""
    firsts = (
        catalog.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(F.min(F.struct(*CATALOG_ORDER)).alias("first_ord"))
    )
    # Authors first seen at the same position are ranked by name.
    ranked = with_positions(firsts, ["first_ord", "author"], name="first_seen")
    safe = F.translate(F.col("author"), LABEL_FORBIDDEN, "")
    base = F.when(
        F.length(safe) > LABEL_MAX, F.concat(F.substring(safe, 1, LABEL_MAX - 3), F.lit("..."))
    ).otherwise(safe)
    labelled = ranked.withColumn("base_label", base).withColumn("__label_key", F.lower("base_label"))
    numbered = with_positions(labelled, ["first_seen"], ["__label_key"], name="__dup")
    suffix = F.concat(F.lit("~"), (F.col("__dup") + 1).cast("string"))
    label = F.when(F.col("__dup") == 0, F.col("base_label")).otherwise(
        F.concat(F.substring("base_label", 1, F.lit(LABEL_MAX) - F.length(suffix)), suffix)
    )
    return numbered.select("author", "first_seen", label.alias("label"))


def distinct_authors(catalog: DataFrame) -> DataFrame:
    """Distinct non-null authors with their 0-based rank in code-point order."""
    authors = catalog.select("author").where(F.col("author").isNotNull()).distinct()
    return with_positions(authors, ["author"], name="author_rank")
