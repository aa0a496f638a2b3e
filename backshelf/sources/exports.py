"""Exports: the report as a ten-column CSV and the catalog split by author.

Both are plain Spark writes. The report CSV keeps every report row (no
search filter), writes '-' for blanks and quotes only cells that need it.
The per-author export keeps each author's rows together without a folder for each:
rows are range-partitioned and sorted on (author, catalog order), so a file holds
whole authors one after the other and a prolific author has several files, written
by several tasks. The number of files depends on the rows, not on the authors. A
manifest says which files hold an author, and the files' own statistics let a
filter on the author skip the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from backshelf.functions.ordering import with_positions
from backshelf.schemas import CATALOG_ORDER
from backshelf.session import shared_dir

# Report columns and their CSV headers, in file order.
REPORT_CSV_HEADERS = {
    "author_name": "Author Name",
    "role": "Role",
    "book_title": "Book Title",
    "standalone_series": "Standalone/Series",
    "series": "Series",
    "series_order": "Order",
    "published_year": "Published Year",
    "formats": "Formats",
    "audio": "Audio",
    "pen_name": "Pen Name",
}
BLANK = "-"

# RFC 4180 quoting: a cell is quoted only when it holds a comma, quote or line
# break; inner quotes are doubled; nothing is trimmed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LINE_NO = "line_no"


def report_cells() -> list[Column]:
    """The report's columns under their CSV headers, with '-' for blanks."""
    return [
        F.coalesce(F.when(F.col(c) != "", F.col(c)), F.lit(BLANK)).alias(h) for c, h in REPORT_CSV_HEADERS.items()
    ]


def export_report_csv(report: DataFrame, path: str) -> None:
    """Write the report under ``path`` as headed ten-column CSV part files.

    Rows are range-partitioned and sorted on (author, catalog order), so the
    part files, taken in name order, list the report grouped by author.
    """
    # Rows tied on (author, catalog order) are ordered by their remaining
    # columns, so the file is the same on every run.
    keys = ["author_name", *CATALOG_ORDER, *[c for c in REPORT_CSV_HEADERS if c != "author_name"]]
    (
        report.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select(*report_cells())
        .write.options(**CSV_WRITE_OPTIONS)
        .mode("errorifexists")
        .csv(path)
    )


def with_line_numbers(df: DataFrame, name: str = LINE_NO) -> DataFrame:
    """Number the rows of a scan of unsplit files: file-name order, then order within a file.

    Each file is read whole by one task, so a row's index within its file is
    its id minus the file's smallest id; a small table of per-file counts
    turns those into positions across files.
    """
    tagged = df.select(
        F.input_file_name().alias("__file"), F.monotonically_increasing_id().alias("__id"), "*"
    )
    per_file = tagged.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__min"))
    # The window runs over the small table of files, not over rows.
    earlier = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "__file", "__min", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset")
    )
    numbered = tagged.join(offsets, "__file")
    return numbered.select(
        (F.col("__offset") + F.col("__id") - F.col("__min")).cast("long").alias(name), *df.columns
    )


def read_report_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The written report as text columns, numbered in file order from 0."""
    schema = StructType([StructField(h, StringType()) for h in REPORT_CSV_HEADERS.values()])
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    shared_dir(spark)
    # Numbering scans the files twice; the checkpoint keeps both scans identical.
    numbered = with_line_numbers(df).checkpoint()
    return numbered.select(LINE_NO, *[F.col(h).alias(c) for c, h in REPORT_CSV_HEADERS.items()])


# The backlist layout of one author: five copied columns and nine left blank for editors.
AUTHOR_EXPORT_COPIED = ["book_title", "series_title", "series_order", "published_date", "formats_available"]
AUTHOR_EXPORT_BLANK = [
    "buy_links",
    "rent_links",
    "audiobook_yn",
    "narrators",
    "kindle_unlimited_yn",
    "kobo_plus_yn",
    "genre",
    "standalone_series",
    "other_notes",
]
AUTHOR_GROUP = "author_group"


def author_export_rows(
    catalog: DataFrame, group_label: DataFrame | None = None, ranges: int | None = None
) -> DataFrame:
    """Rows of the per-author export: author, its group name, row_in_author and the layout.

    ``group_label`` maps author -> label (the export's folder name); without
    it the author itself names the group. Rows come sorted by author and place,
    in ``ranges`` partitions if given.
    """
    # Repeated positions are ordered by the copied columns, so numbering is stable.
    order = [*CATALOG_ORDER, *AUTHOR_EXPORT_COPIED]
    # Numbering sorts and stores its rows, so columns that the export leaves out go first.
    rows = catalog.where(F.col("author").isNotNull()).select("author", *order)
    group = F.col("author")
    if group_label is not None:
        # Labels come before numbering, whose order of rows a later join would undo.
        rows = rows.join(group_label.select("author", F.col("label").alias(AUTHOR_GROUP)), "author")
        group = F.col(AUTHOR_GROUP)
    numbered = with_positions(rows, order, ["author"], name="row_in_author", partitions=ranges)
    return numbered.select(
        "author",
        group.alias(AUTHOR_GROUP),
        "row_in_author",
        *AUTHOR_EXPORT_COPIED,
        *[F.lit(None).cast("string").alias(c) for c in AUTHOR_EXPORT_BLANK],
    )


def export_by_author(catalog: DataFrame, path: str, group_label: DataFrame | None = None) -> None:
    """Write the export's rows under ``path``, each author's group in consecutive rows of one or more files.

    The number of ranges is given, so that small ones are not merged at run time.
    """
    ranges = int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    author_export_rows(catalog, group_label, ranges).write.mode("errorifexists").parquet(path)


def read_author_export(spark: SparkSession, path: str) -> DataFrame:
    """The per-author export read back, with the name of each row's group."""
    fields = [
        StructField("author", StringType()),
        StructField(AUTHOR_GROUP, StringType()),
        StructField("row_in_author", LongType()),
        *[StructField(c, StringType()) for c in AUTHOR_EXPORT_COPIED + AUTHOR_EXPORT_BLANK],
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def author_files(spark: SparkSession, path: str) -> DataFrame:
    """(author, rows, files): what the export holds of each author, and the names of the files that hold it."""
    name = F.element_at(F.split(F.input_file_name(), "/"), -1)
    held = read_author_export(spark, path).groupBy("author", name.alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    return held.groupBy("author").agg(F.sum("rows").alias("rows"), F.sort_array(F.collect_list("file")).alias("files"))
