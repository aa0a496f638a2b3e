"""Catalog, extraction and reporting jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backshelf.operators import catalog as cat
from backshelf.operators import crawl
from backshelf.operators import extract as ex
from backshelf.operators import guides
from backshelf.operators import normalize as norm
from backshelf.operators import people
from backshelf.operators import report as rep
from backshelf.operators import roster as ros
from backshelf.session import run_dir
from backshelf.sources import tables

NEW_BATCH_ID = 7
SEARCH_TERM = "winter"


def _clean(spark, tables_dir):
    return ros.clean_roster(tables.roster(spark, tables_dir))


def _aliases(spark, tables_dir):
    return ros.expand_aliases(_clean(spark, tables_dir))


# Extraction -----------------------------------------------------------------


def attach_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every author-search request paired with its landed page and a fetch status."""
    requests = ros.author_search_requests(_aliases(spark, tables_dir))
    return ex.attach_pages(requests, tables.landed_pages(spark, tables_dir)).select(
        "roster_pos", "alias_pos", "search_url", "status", "html", "fetch_status"
    )


def resolve_author_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The author-page link read from each landed author-search page."""
    return ex.resolve_author_urls(tables.landed_pages(spark, tables_dir))


def extract_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw record (title, series note, grey texts) per book container of every landed page."""
    return ex.extract_books(tables.landed_pages(spark, tables_dir))


def parse_series_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series title and order split out of each extracted series note."""
    return ex.parse_series_notes(extract_books(spark, tables_dir))


def extract_published_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each extracted book's published date text, from its grey text fragments."""
    return ex.extract_published_dates(extract_books(spark, tables_dir))


def audit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extraction coverage per landed page: container count and the first book's date evidence."""
    return ex.audit_pages(tables.landed_pages(spark, tables_dir))


def build_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows for the books on every alias's author page, credited to the roster person."""
    return ex.build_catalog_rows(
        _aliases(spark, tables_dir), tables.landed_pages(spark, tables_dir), NEW_BATCH_ID
    )


def pending_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetch queue for pending authors, written as a table and read back."""
    pending = ros.pending_authors(_clean(spark, tables_dir), tables.backlist(spark, tables_dir))
    queue = ex.pending_fetches(ros.expand_aliases(pending), tables.landed_pages(spark, tables_dir))
    path = f"{run_dir(spark, 'pending_fetches')}/queue"
    queue.write.parquet(path)
    return spark.read.schema(queue.schema).parquet(path)


def append_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored catalog followed by newly built rows, by column name, nothing de-duplicated."""
    return cat.append_catalog(tables.backlist(spark, tables_dir), build_catalog_rows(spark, tables_dir))


# Catalog health -------------------------------------------------------------


def distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct catalog authors ranked in code-point order."""
    return rep.distinct_authors(tables.backlist(spark, tables_dir))


def catalog_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of dashboard totals: reported authors and books, catalog rows and authors, roster rows."""
    roster = tables.roster(spark, tables_dir)
    return cat.catalog_totals(tables.backlist(spark, tables_dir), roster, ros.clean_roster(roster))


def catalog_batch_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, authors and time range added by each stored catalog run."""
    return cat.catalog_batch_growth(tables.backlist(spark, tables_dir))


def duplicate_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows stored more than once, which every report counts repeatedly."""
    return cat.duplicate_catalog_rows(tables.backlist(spark, tables_dir))


# Normalization --------------------------------------------------------------


def parse_title_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean title, series and order split out of titles like 'Title (Series, #1)'."""
    return norm.parse_title_series(tables.backlist(spark, tables_dir))


def resolve_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog row's display title, series, order and Series/Standalone flag."""
    return norm.resolve_series(tables.backlist(spark, tables_dir))


def resolve_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog row's published year, from its date columns in a fixed order."""
    return norm.resolve_years(tables.backlist(spark, tables_dir))


def clean_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog text fields stripped, with the placeholders nan and None blanked."""
    return norm.clean_fields(tables.backlist(spark, tables_dir))


def escape_html_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog display fields cleaned and HTML-escaped for safe display."""
    return norm.escape_html_fields(tables.backlist(spark, tables_dir))


# Reporting ------------------------------------------------------------------


def match_author_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (author spelling, catalog row) pair whose authors are equal ignoring case."""
    return rep.match_author_books(tables.backlist(spark, tables_dir))


def attach_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog author spelling with the first cleaned roster row of exactly that name."""
    return rep.attach_roster(tables.backlist(spark, tables_dir), _clean(spark, tables_dir))


def author_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reported author: the role of their first catalog row and their book count."""
    return rep.author_summary(tables.backlist(spark, tables_dir), _clean(spark, tables_dir))


def author_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One card per reported author: role, audio flag, display links and book count."""
    return rep.author_profiles(tables.backlist(spark, tables_dir), _clean(spark, tables_dir))


def backlist_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten-column per-author backlist report, one row per matched book."""
    return rep.backlist_report(tables.backlist(spark, tables_dir), _clean(spark, tables_dir))


def search_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported authors whose name or role contains the search term, with the match count."""
    return rep.search_authors(author_summary(spark, tables_dir), SEARCH_TERM)


def author_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog authors in first-seen order with short, safe, unique labels for per-author files."""
    return rep.author_index(tables.backlist(spark, tables_dir))


def orphan_catalog_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog author spellings the report drops because no cleaned roster name equals them."""
    return rep.orphan_catalog_authors(tables.backlist(spark, tables_dir), _clean(spark, tables_dir))


def case_twin_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author spellings that collide ignoring case, whose books the report counts twice."""
    return rep.case_twin_authors(tables.backlist(spark, tables_dir))


def stale_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages older than their last use, with that use and the number of uses since the fetch."""
    return ex.stale_pages(tables.landed_pages(spark, tables_dir), tables.page_uses(spark, tables_dir))


def extraction_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily figures of fetching and extraction, where a changed page layout or a blocked crawler shows."""
    return crawl.extraction_health(tables.landed_pages(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volumes missing from each author's series."""
    return cat.series_gaps(tables.backlist(spark, tables_dir))


def trace_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster line with its catalog rows and, without any, the step at which the person got lost."""
    return people.trace_roster(
        tables.roster(spark, tables_dir), tables.backlist(spark, tables_dir), tables.landed_pages(spark, tables_dir)
    )


# Guides for readers ---------------------------------------------------------


def _repaired(spark, tables_dir):
    return cat.repair_catalog(tables.backlist(spark, tables_dir), _clean(spark, tables_dir))


def reader_guide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's books once, every series in reading order."""
    return guides.reader_guide(_repaired(spark, tables_dir))


def book_narrators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrators of each author's books, for the export's blank Narrators column."""
    return guides.book_narrators(_repaired(spark, tables_dir))


def popular_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's books by the number of readers who rated them, to say where to start."""
    return guides.popular_books(_aliases(spark, tables_dir), tables.landed_pages(spark, tables_dir))
