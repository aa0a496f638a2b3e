"""Structured Streaming versions of book extraction and catalog building.

Pages are read as a file stream from the folder where the crawler lands
them (Parquet files with the ``landed_pages`` schema). Each micro-batch is
parsed in Arrow batches inside the tasks, exactly like the batch jobs. The
output goes to a Parquet file sink whose commit log, together with the
query's checkpoint, makes the output exactly-once: a query stopped between
micro-batches and started again with the same checkpoint neither loses nor
repeats a row, and a reader of the sink sees only committed files.

Catalog rows need two pages per alias, the author-search page and the author
page it links to, and the crawler may land them in either order. The job
joins the stream of resolved search pages with the stream of extracted books
on the author URL. Without a watermark the join keeps both sides in its
state store (a page may still be needed by an alias whose search page lands
later), which is what a crawler that can fetch a page at any later time
requires. State is hash-partitioned by URL, lies on disk and grows with the pages landed;
one author page holds one page of books, so no key's state is unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from backshelf.operators import extract as ex
from backshelf.operators.roster import SEARCH_BASE, search_url
from backshelf.schemas import LANDED_PAGES, RAW_BOOKS
from backshelf.session import state_on_disk

_FOUND = StructType([*RAW_BOOKS.fields, StructField("error", StringType())])


def page_stream(spark: SparkSession, pages_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages as a stream, oldest files first."""
    reader = spark.readStream.schema(LANDED_PAGES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(pages_dir)


def _run(df: DataFrame, sink_dir: str, checkpoint_dir: str, once: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_extract_books(
    spark: SparkSession,
    pages_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Append one raw record per book container of every landed page to ``sink_dir``.

    A page that cannot be read adds one row that holds its url and ``error``.

    With ``once`` the query processes every file present, in micro-batches,
    and stops; otherwise it keeps running as new files land.
    """
    parsed = ex.parse_pages(ex.readable_pages(ex.spread(page_stream(spark, pages_dir, files_per_trigger))))
    # One branch for both kinds of row: a page is parsed once, whatever becomes of it.
    found = parsed.select("url", "error", F.posexplode_outer("books").alias("book_pos", "book"))
    found = found.where("book IS NOT NULL OR error IS NOT NULL")
    books = found.select("url", F.col("book_pos").cast("long").alias("book_pos"), "book.*", "error")
    return _run(books, sink_dir, checkpoint_dir, once)


def stream_catalog_rows(
    spark: SparkSession,
    aliases: DataFrame,
    pages_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    batch_id: int,
    base: str = SEARCH_BASE,
    files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Append catalog rows to ``sink_dir`` as search pages and author pages land, in either order.

    ``aliases`` is the static table of expanded roster aliases.
    """
    requests = aliases.select(
        "roster_pos", "alias_pos", "author_name", "role", "alias", search_url(F.col("alias"), base).alias("search_url")
    )
    links = ex.resolve_author_urls(page_stream(spark, pages_dir, files_per_trigger), base).where(
        F.col("author_url").isNotNull()
    )
    # Stream-static join: each resolved search page meets every alias that asked for it.
    alias = ["roster_pos", "alias_pos", "author_name", "role", "alias"]
    wanted = links.join(requests, links["url"] == requests["search_url"]).select(*alias, "author_url")
    parsed = ex.parse_pages(ex.readable_pages(ex.spread(page_stream(spark, pages_dir, files_per_trigger))))
    # State holds one row for each page, not for each book, and none for pages without books.
    pages = parsed.where(F.size("books") > 0).select("url", "books")
    found = wanted.join(pages, wanted["author_url"] == pages["url"], "inner")
    rows = ex.book_details(ex.parsed_books(found, *alias), *alias)
    with state_on_disk(spark):
        return _run(ex.catalog_rows(rows, batch_id), sink_dir, checkpoint_dir, once)


def read_sink(spark: SparkSession, sink_dir: str, schema) -> DataFrame:
    """The committed rows of a file sink (its commit log hides files of unfinished batches)."""
    return spark.read.schema(schema).parquet(sink_dir)


def read_books(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The books that ``stream_extract_books`` has committed."""
    return read_sink(spark, sink_dir, _FOUND).where("error IS NULL").drop("error")


def read_rejects(spark: SparkSession, sink_dir: str) -> DataFrame:
    """(url, error) for the pages that ``stream_extract_books`` could not read."""
    return ex.rejected_pages(read_sink(spark, sink_dir, _FOUND))
