"""Catalog upkeep and catalog health figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backshelf.functions.text import ustrip
from backshelf.operators.extract import alias_author_pages, build_catalog_rows
from backshelf.operators.normalize import series_columns, with_title_series
from backshelf.operators.report import AUTHOR_KEY, author_key, spellings
from backshelf.operators.roster import expand_aliases, pending_authors
from backshelf.schemas import BACKLIST, BACKLIST_COLUMNS
from backshelf.session import run_dir, store_parsed

DUPLICATE_KEY = ["batch_id", "roster_pos", "alias_pos", "book_pos", "author", "book_title"]


def append_catalog(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """UNION ALL by column name, stored rows first; missing columns are null, extras kept."""
    return stored.unionByName(new_rows, allowMissingColumns=True)


def next_batch_id(stored: DataFrame) -> int:
    """1 + the largest stored batch_id, or 0 for an empty catalog."""
    largest = stored.agg(F.max("batch_id")).first()[0]
    return 0 if largest is None else largest + 1


def catalog_totals(catalog: DataFrame, roster: DataFrame, clean_roster: DataFrame) -> DataFrame:
    """One row: reported authors and books, catalog rows and authors, roster rows.

    Every figure comes from an aggregate; the per-key counts are joined to the
    kept spellings, and the one-row results are combined in a final aggregate.
    """
    per_key = (
        catalog.where(F.col("author").isNotNull())
        .groupBy(author_key().alias(AUTHOR_KEY))
        .agg(F.count(F.lit(1)).alias("key_rows"))
    )
    names = clean_roster.select(F.col("author_name").alias("spelling")).distinct()
    kept = spellings(catalog).join(names, "spelling", "left_semi").withColumn(AUTHOR_KEY, author_key("spelling"))
    reported = kept.join(per_key, AUTHOR_KEY, "left").agg(
        F.count(F.lit(1)).alias("reported_authors"),
        F.sum("key_rows").alias("reported_books"),
    )
    raw = catalog.agg(
        F.count(F.lit(1)).alias("catalog_rows"),
        F.count_distinct("author").alias("catalog_authors"),
    )
    people = roster.agg(F.count(F.lit(1)).alias("roster_rows"))

    def metric(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("metric"), F.col(name).cast("long").alias("value"))

    parts = [
        metric(reported, "reported_authors"),
        metric(reported, "reported_books"),
        metric(raw, "catalog_rows"),
        metric(raw, "catalog_authors"),
        metric(people, "roster_rows"),
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    names_out = ["reported_authors", "reported_books", "catalog_rows", "catalog_authors", "roster_rows"]
    return long.agg(
        *[
            F.coalesce(F.max(F.when(F.col("metric") == n, F.col("value"))), F.lit(0)).cast("long").alias(n)
            for n in names_out
        ]
    )


def catalog_batch_growth(catalog: DataFrame) -> DataFrame:
    """Rows, authors and time range per stored batch, with the running row total."""
    per_batch = catalog.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("author").alias("authors"),
        F.min("scraped_at").alias("first_at"),
        F.max("scraped_at").alias("last_at"),
    )
    # One row per run: the running total is a window over a table of batches.
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.withColumn("cumulative_rows", F.sum("rows").over(running).cast("long"))


def duplicate_catalog_rows(catalog: DataFrame) -> DataFrame:
    """Combinations of position, author and title stored more than once."""
    return (
        catalog.groupBy(*DUPLICATE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def as_backlist(rows: DataFrame) -> DataFrame:
    """Catalog rows in the stored layout: missing stored columns are null."""
    return rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in BACKLIST.fields
        ]
    )


def pending_aliases(clean_roster: DataFrame, stored: DataFrame) -> DataFrame:
    """Aliases of the people no stored row names exactly, with the run's ``next_batch_id``.

    The batch id is 1 + the largest stored batch id (0 for an empty catalog).
    """
    aliases = expand_aliases(pending_authors(clean_roster, stored))
    return aliases.withColumn("next_batch_id", F.lit(next_batch_id(stored)).cast("long"))


def refresh_rows(
    clean_roster: DataFrame,
    stored: DataFrame,
    landed_pages: DataFrame,
    resolved: DataFrame | None = None,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """Catalog rows for the people no stored row names exactly, in the next batch.

    ``resolved`` is ``alias_author_pages`` of ``pending_aliases``, and ``parsed`` its
    ``author_pages``, when already computed.
    """
    if resolved is None:
        resolved = store_parsed(alias_author_pages(pending_aliases(clean_roster, stored), landed_pages))
    return build_catalog_rows(None, landed_pages, F.col("next_batch_id"), resolved=resolved, parsed=parsed)


def refresh_catalog(clean_roster: DataFrame, stored: DataFrame, landed_pages: DataFrame) -> DataFrame:
    """The stored catalog followed by the new rows of pending people, in the stored layout."""
    return as_backlist(append_catalog(stored, refresh_rows(clean_roster, stored, landed_pages)))


def missed_books(clean_roster: DataFrame, stored: DataFrame, landed_pages: DataFrame) -> DataFrame:
    """Books on the pages of catalogued people that the stored catalog lacks, each once, in the next batch.

    A book is known by its exact author and title; of several finds the first
    by roster line, alias and place on the page counts.
    """
    known = stored.select(F.col("author").alias("author_name")).distinct()
    aliases = expand_aliases(clean_roster.join(known, "author_name", "left_semi"))
    found = build_catalog_rows(aliases, landed_pages, next_batch_id(stored))
    new = found.join(stored.select("author", "book_title"), ["author", "book_title"], "left_anti")
    return _lowest(new, ["author", "book_title"]).select(*found.columns)


def _lowest(found: DataFrame, key: list[str]) -> DataFrame:
    """One found book for each ``key``: the first by roster line, alias and place on the page."""
    order = ["roster_pos", "alias_pos", "book_pos"]
    first = F.min(F.struct(*order, *[c for c in found.columns if c not in [*order, *key]]))
    return found.groupBy(*key).agg(first.alias("first")).select(*key, "first.*")


def sync_catalog(stored: DataFrame, found: DataFrame) -> DataFrame:
    """The stored catalog with new books added and books whose page was fetched since corrected.

    ``found`` holds the catalog rows of everybody's pages with the page's ``fetched_at``.
    A stored book keeps what its page no longer says. Syncing the result with the
    same pages again changes nothing.
    """
    book = ["author", "book_title"]
    new = _lowest(found.join(stored.select(*book), book, "left_anti"), book).withColumnRenamed("fetched_at", "scraped_at")
    facts = ["series_title", "series_order", "published_date"]
    pages = _lowest(found.where(F.col("book_title") != "Unknown Title"), [*book, "pen_name"]).select(
        *[F.col(c).alias(f"page_{c}") for c in [*book, "pen_name", *facts, "fetched_at"]]
    )
    same = [F.col(c) == F.col(f"page_{c}") for c in book] + [F.col("pen_name").eqNullSafe(F.col("page_pen_name"))]
    later = F.col("page_fetched_at").isNotNull() & (F.col("scraped_at").isNull() | (F.col("page_fetched_at") > F.col("scraped_at")))
    changed = F.col("page_author").isNotNull() & later
    series = F.coalesce(F.nullif("page_series_title", F.lit("")), "series_title")
    corrected = {c: F.when(changed, F.coalesce(F.nullif(f"page_{c}", F.lit("")), c)).otherwise(F.col(c)) for c in facts}
    corrected["standalone_series"] = F.when(
        changed, F.when(series != "", F.lit("Series")).otherwise(F.lit("Standalone"))
    ).otherwise(F.col("standalone_series"))
    corrected["scraped_at"] = F.when(changed, F.col("page_fetched_at")).otherwise(F.col("scraped_at"))
    kept = stored.join(pages, same, "left").withColumns(corrected).select(*stored.columns)
    return append_catalog(kept, new)


def repair_catalog(stored: DataFrame, clean_roster: DataFrame) -> DataFrame:
    """Repeated books once, under the roster's spelling of their author.

    An author that no roster name equals exactly takes the first roster name
    equal to it ignoring case. Rows that then differ in their run only become
    one, of the earliest run. The spellings that change are stored first: Spark
    then knows their size, and shuffles the catalog to join them only if they are many.
    """
    first = F.min(F.struct("roster_pos", "author_name"))
    names = clean_roster.select(F.col("author_name").alias("exact")).distinct()
    by_case = clean_roster.groupBy(author_key("author_name").alias(AUTHOR_KEY)).agg(first.getField("author_name").alias("named"))
    # Worked out once for each spelling; only spellings that change are joined to the books.
    spelled = spellings(stored).withColumn("stripped", ustrip("spelling")).withColumn(AUTHOR_KEY, author_key("stripped"))
    changed = (
        spelled.join(names, F.col("stripped") == F.col("exact"), "left")
        .join(by_case, AUTHOR_KEY, "left")
        .select("spelling", F.coalesce("exact", "named", "stripped").alias("corrected"))
        .where(F.col("spelling") != F.col("corrected"))
    )
    spark = stored.sparkSession
    path = f"{run_dir(spark, 'repair_catalog')}/changed_spellings"
    changed.write.parquet(path)
    changed = spark.read.schema(changed.schema).parquet(path)
    corrected = stored.join(changed, F.col("author") == F.col("spelling"), "left").withColumn(
        "author", F.coalesce("corrected", "author")
    )
    run = ["batch_id", "scraped_at"]
    book = [c for c in stored.columns if c not in run]
    return corrected.groupBy(*book).agg(F.min(F.struct(*run)).alias("run")).select("run.*", *book).select(*stored.columns)


def series_gaps(catalog: DataFrame) -> DataFrame:
    """Runs of volumes that an author's series lacks, from volume 1 to the highest held.

    Volumes are kept as ranges, so an omnibus of a thousand volumes is one row.
    """
    resolved = with_title_series(catalog).select("author", *[c.alias(n) for n, c in series_columns().items()])
    volumes = F.regexp_extract("series_order", r"^([0-9]{1,9})(?:-([0-9]{1,9}))?\z", 1)
    last = F.regexp_extract("series_order", r"^([0-9]{1,9}-)?([0-9]{1,9})\z", 2)
    held = (
        resolved.where(F.col("standalone_series") == "Series")
        .select(
            "author",
            ustrip(F.regexp_replace("series", "^Series:", "")).alias("series"),
            F.when(volumes != "", volumes).cast("long").alias("low"),
            F.when(last != "", last).cast("long").alias("high"),
        )
        .where((F.col("series") != "") & (F.col("low") <= F.col("high")))
        .groupBy("author", "series", "low")
        .agg(F.max("high").alias("high"))
    )
    before = Window.partitionBy("author", "series").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    return (
        held.withColumn("gap_from", F.coalesce(F.max("high").over(before), F.lit(0)) + 1)
        .where(F.col("gap_from") < F.col("low"))
        .select("author", "series", "gap_from", (F.col("low") - 1).alias("gap_to"))
    )


def full_scrape_rows(clean_roster: DataFrame, landed_pages: DataFrame, batch_id: int = 0) -> DataFrame:
    """The whole catalog built from every cleaned roster alias, as one batch."""
    return build_catalog_rows(expand_aliases(clean_roster), landed_pages, batch_id)


__all__ = [
    "pending_aliases",
    "refresh_rows",
    "refresh_catalog",
    "full_scrape_rows",
    "append_catalog",
    "next_batch_id",
    "catalog_totals",
    "catalog_batch_growth",
    "duplicate_catalog_rows",
    "as_backlist",
    "BACKLIST_COLUMNS",
]
