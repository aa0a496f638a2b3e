"""Link-enrichment jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backshelf.operators import links as lk
from backshelf.operators import people
from backshelf.operators import roster as ros
from backshelf.sources import tables

LINK_FRACTION = 0.5


def canonical_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search-result URLs reduced to scheme, host and path."""
    return lk.canonical_urls(tables.search_results(spark, tables_dir))


def _after_cache(spark, tables_dir):
    covered = lk.covered_people(tables.roster(spark, tables_dir), LINK_FRACTION)
    return lk.apply_link_cache(covered, tables.link_cache(spark, tables_dir))


def _miss_requests(spark, tables_dir):
    return ros.link_search_requests(_after_cache(spark, tables_dir).where(~F.col("cache_hit")))


def apply_link_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covered roster rows with cached links applied; a hit skips the search."""
    return _after_cache(spark, tables_dir).select(
        "roster_pos", "author_name", "role", "website", "amazon_page", "goodreads_page", "verified", "cache_hit"
    )


def pick_domain_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-ranked Amazon or Goodreads result per searched person."""
    return lk.pick_domain_link(_miss_requests(spark, tables_dir), tables.search_results(spark, tables_dir))


def pick_official_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-ranked off-blocklist result whose host contains part of the person's name."""
    return lk.pick_official_site(_miss_requests(spark, tables_dir), tables.search_results(spark, tables_dir))


def best_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical found link per searched person and kind, ready to merge."""
    return lk.best_links(_miss_requests(spark, tables_dir), tables.search_results(spark, tables_dir))


def _merged(spark, tables_dir):
    misses = _after_cache(spark, tables_dir).where(~F.col("cache_hit"))
    found = lk.best_links(ros.link_search_requests(misses), tables.search_results(spark, tables_dir))
    return lk.merge_found_links(misses, found)


def merge_found_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searched roster rows with found links merged in; a found link wins over the old value."""
    return _merged(spark, tables_dir).select(
        "roster_pos", "author_name", "website", "amazon_page", "goodreads_page", "verified"
    )


def shared_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that the enriched roster gives to several people, so that nobody is published with another's site."""
    roster = tables.roster(spark, tables_dir)
    changes = lk.link_changes(roster, tables.search_results(spark, tables_dir), tables.link_cache(spark, tables_dir), LINK_FRACTION)
    return people.shared_links(ros.clean_roster(lk.apply_link_changes(roster, changes)))
