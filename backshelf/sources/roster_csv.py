"""Roster CSV files in and out.

Files come from people: each may carry its own header and leave out link
columns. The header of each file is its first line, found by an aggregate per
file. The records of all files are then read in one scan, as wide as the widest
header and with every column as text, and their cells are bound to columns by
header name, so files with different layouts become one typed table without a
driver loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from backshelf.schemas import ROSTER_COLUMNS
from backshelf.session import shared_dir

# Header names of the roster columns in CSV files.
CSV_HEADERS = {
    "roster_pos": "Roster Pos",
    "author_name": "Author Name",
    "role": "Role",
    "other_names": "Other Names",
    "website": "Website",
    "goodreads_page": "Goodreads Page",
    "amazon_page": "Amazon Page",
    "audible_page": "Audible Page",
    "verified": "Verified",
}

# RFC 4180: fields quoted with '"', quotes doubled, nothing trimmed.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

DEFAULT_VERIFIED = "No"


def _unquoted(cell: Column) -> Column:
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def _headers(spark: SparkSession, path: str) -> DataFrame:
    """(__file, __header): the names in each file's first line."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    placed = lines.select(F.input_file_name().alias("__file"), F.monotonically_increasing_id().alias("__at"), "value")
    first = placed.groupBy("__file").agg(F.min(F.struct("__at", "value")).alias("first"))
    # A cell is quoted, with quotes inside doubled, or plain.
    cells = F.regexp_extract_all(F.concat(F.lit(","), F.col("first.value")), F.lit(r',("(?:[^"]|"")*"|[^,]*)'), 1)
    return first.select("__file", F.transform(cells, _unquoted).alias("__header"))


def scan_roster(
    spark: SparkSession, path: str, default_verified: str | None = DEFAULT_VERIFIED
) -> DataFrame:
    """Every CSV file under ``path`` as one typed roster.

    Absent columns and empty cells read as null; a null verified becomes
    ``default_verified`` ('No'), or stays null when that is None. Files may have
    any number of columns, named in one line; a record wider than its file's
    header fails the read.
    """
    shared_dir(spark)
    headers = _headers(spark, path).checkpoint()
    width = headers.agg(F.max(F.size("__header"))).first()[0] or 1
    # One column more than the widest header shows the records that are too wide.
    columns = [f"c{i}" for i in range(width + 1)]
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
        .schema(StructType([StructField(c, StringType()) for c in columns]))
        .csv(path)
        .select(F.input_file_name().alias("__file"), F.array(*columns).alias("__cells"))
    )
    beyond = F.exists(F.slice("__cells", F.size("__header") + 1, width + 1), lambda c: c.isNotNull())
    checked = F.when(~beyond, F.col("__cells")).otherwise(
        F.raise_error(F.concat(F.lit("a record has more cells than the header of "), "__file"))
    )
    rows = raw.join(headers, "__file").withColumn("__cells", checked)

    def cell(name: str):
        idx = F.array_position(F.col("__header"), F.lit(CSV_HEADERS[name]))
        v = F.when(idx > 0, F.element_at(F.col("__cells"), idx.cast("int")))
        return F.when(v != "", v)

    typed = rows.select(
        cell("roster_pos").cast("long").alias("roster_pos"),
        *[cell(c).alias(c) for c in ROSTER_COLUMNS[1:]],
    )
    if default_verified is None:
        return typed
    return typed.withColumn("verified", F.coalesce(F.col("verified"), F.lit(default_verified)))


def write_roster_csv(roster: DataFrame, path: str) -> None:
    """Headed RFC 4180 CSV with the roster's header names; nulls are empty cells."""
    roster.select(*[F.col(c).alias(CSV_HEADERS[c]) for c in ROSTER_COLUMNS]).write.options(
        **CSV_OPTIONS
    ).option("header", "true").option("emptyValue", "").mode("errorifexists").csv(path)
