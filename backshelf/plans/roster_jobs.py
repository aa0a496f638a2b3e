"""Roster jobs: each reads a folder of tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backshelf.operators import roster as ops
from backshelf.operators.graph import shared_alias_groups as alias_groups
from backshelf.session import run_dir
from backshelf.sources import tables

LINK_FRACTION = 0.5


def clean_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped names and roles; unusable names dropped; blank roles become Author."""
    return ops.clean_roster(tables.roster(spark, tables_dir))


def roster_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows cleaning drops, written to a quarantine table and read back from it."""
    rejects = ops.roster_rejects(tables.roster(spark, tables_dir))
    path = f"{run_dir(spark, 'roster_rejects')}/quarantine"
    rejects.write.parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def expand_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned person's own name followed by their pen names, one row per alias."""
    return ops.expand_aliases(clean_roster(spark, tables_dir))


def author_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The author-search URL of every alias, so the crawler knows which pages to fetch."""
    return ops.author_search_requests(expand_aliases(spark, tables_dir))


def pending_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned roster people with no row in the stored catalog yet: the next refresh's work."""
    return ops.pending_authors(clean_roster(spark, tables_dir), tables.backlist(spark, tables_dir))


def unverified_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows with a name whose links are not yet marked verified."""
    return ops.unverified_authors(tables.roster(spark, tables_dir))


def roster_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading fraction of the roster, by position, that one link-enrichment run covers."""
    return ops.roster_slice(tables.roster(spark, tables_dir), LINK_FRACTION)


def verify_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each roster row marked verified when its website, Amazon and Goodreads links are well formed."""
    return ops.verify_links(tables.roster(spark, tables_dir))


def classify_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned roster person's audiobook availability: Yes (narrators), Maybe (an Audible link) or No."""
    return ops.classify_audio(clean_roster(spark, tables_dir))


def link_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three web-search queries (website, Amazon, Goodreads) for people an enrichment run covers."""
    people = ops.unverified_authors(ops.roster_slice(tables.roster(spark, tables_dir), LINK_FRACTION))
    return ops.link_search_requests(people)


def normalize_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verified flag normalized to Yes, No or Maybe where its text is a known spelling."""
    return ops.normalize_flags(tables.roster(spark, tables_dir))


def display_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster links normalized for display: stripped, blanks dropped, a missing https scheme added."""
    return ops.display_urls(tables.roster(spark, tables_dir))


def duplicate_roster_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned names listed more than once, whose books a refresh would add repeatedly."""
    return ops.duplicate_roster_names(clean_roster(spark, tables_dir))


def link_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link kind, rows with a link present and with a well-formed link: enrichment progress."""
    return ops.link_coverage(tables.roster(spark, tables_dir))


def shared_alias_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows linked through shared aliases: one person possibly listed under several names."""
    return alias_groups(expand_aliases(spark, tables_dir))
