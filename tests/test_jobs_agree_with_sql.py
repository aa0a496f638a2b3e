"""Every job with a DuckDB statement returns exactly the rows that statement returns.

The statements live beside the jobs; the comparison is order-insensitive and
keeps repeats. Runs over the smallest scale and over the table copy with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from backshelf.plans import (
    catalog_jobs,
    catalog_sql,
    link_jobs,
    link_sql,
    pipeline_jobs,
    roster_jobs,
    roster_sql,
)
from tests.compare import diff, duck

CASES = {
    "reader_guide": (catalog_jobs.reader_guide, catalog_sql.READER_GUIDE),
    "book_narrators": (catalog_jobs.book_narrators, catalog_sql.BOOK_NARRATORS),
    "repair_roster": (pipeline_jobs.repair_roster, roster_sql.REPAIR_ROSTER),
    "shared_links": (link_jobs.shared_links, link_sql.SHARED_LINKS),
    "series_gaps": (catalog_jobs.series_gaps, catalog_sql.SERIES_GAPS),
    "stale_pages": (catalog_jobs.stale_pages, catalog_sql.STALE_PAGES),
    "clean_roster": (roster_jobs.clean_roster, roster_sql.CLEAN_ROSTER),
    "roster_rejects": (roster_jobs.roster_rejects, roster_sql.ROSTER_REJECTS),
    "expand_aliases": (roster_jobs.expand_aliases, roster_sql.EXPAND_ALIASES),
    "author_search_requests": (roster_jobs.author_search_requests, roster_sql.AUTHOR_SEARCH_REQUESTS),
    "pending_authors": (roster_jobs.pending_authors, roster_sql.PENDING_AUTHORS),
    "unverified_authors": (roster_jobs.unverified_authors, roster_sql.UNVERIFIED_AUTHORS),
    "roster_slice": (roster_jobs.roster_slice, roster_sql.ROSTER_SLICE),
    "verify_links": (roster_jobs.verify_links, roster_sql.VERIFY_LINKS),
    "classify_audio": (roster_jobs.classify_audio, roster_sql.CLASSIFY_AUDIO),
    "link_search_requests": (roster_jobs.link_search_requests, roster_sql.LINK_SEARCH_REQUESTS),
    "normalize_flags": (roster_jobs.normalize_flags, roster_sql.NORMALIZE_FLAGS),
    "display_urls": (roster_jobs.display_urls, roster_sql.DISPLAY_URLS),
    "duplicate_roster_names": (roster_jobs.duplicate_roster_names, roster_sql.DUPLICATE_ROSTER_NAMES),
    "link_coverage": (roster_jobs.link_coverage, roster_sql.LINK_COVERAGE),
    "shared_alias_groups": (roster_jobs.shared_alias_groups, roster_sql.SHARED_ALIAS_GROUPS),
    "attach_pages": (catalog_jobs.attach_pages, roster_sql.ATTACH_PAGES),
    "distinct_authors": (catalog_jobs.distinct_authors, catalog_sql.DISTINCT_AUTHORS),
    "catalog_totals": (catalog_jobs.catalog_totals, catalog_sql.CATALOG_TOTALS),
    "catalog_batch_growth": (catalog_jobs.catalog_batch_growth, catalog_sql.CATALOG_BATCH_GROWTH),
    "duplicate_catalog_rows": (catalog_jobs.duplicate_catalog_rows, catalog_sql.DUPLICATE_CATALOG_ROWS),
    "parse_title_series": (catalog_jobs.parse_title_series, catalog_sql.PARSE_TITLE_SERIES),
    "resolve_series": (catalog_jobs.resolve_series, catalog_sql.RESOLVE_SERIES),
    "resolve_years": (catalog_jobs.resolve_years, catalog_sql.RESOLVE_YEARS),
    "clean_fields": (catalog_jobs.clean_fields, catalog_sql.CLEAN_FIELDS),
    "escape_html_fields": (catalog_jobs.escape_html_fields, catalog_sql.ESCAPE_HTML_FIELDS),
    "match_author_books": (catalog_jobs.match_author_books, catalog_sql.MATCH_AUTHOR_BOOKS),
    "attach_roster": (catalog_jobs.attach_roster, catalog_sql.ATTACH_ROSTER),
    "author_summary": (catalog_jobs.author_summary, catalog_sql.AUTHOR_SUMMARY),
    "backlist_report": (catalog_jobs.backlist_report, catalog_sql.BACKLIST_REPORT),
    "author_profiles": (catalog_jobs.author_profiles, catalog_sql.AUTHOR_PROFILES),
    "search_authors": (catalog_jobs.search_authors, catalog_sql.SEARCH_AUTHORS),
    "author_index": (catalog_jobs.author_index, catalog_sql.AUTHOR_INDEX),
    "orphan_catalog_authors": (catalog_jobs.orphan_catalog_authors, catalog_sql.ORPHAN_CATALOG_AUTHORS),
    "case_twin_authors": (catalog_jobs.case_twin_authors, catalog_sql.CASE_TWIN_AUTHORS),
    "canonical_urls": (link_jobs.canonical_urls, link_sql.CANONICAL_URLS),
    "apply_link_cache": (link_jobs.apply_link_cache, link_sql.APPLY_LINK_CACHE),
    "pick_domain_link": (link_jobs.pick_domain_link, link_sql.PICK_DOMAIN_LINK),
    "pick_official_site": (link_jobs.pick_official_site, link_sql.PICK_OFFICIAL_SITE),
    "best_links": (link_jobs.best_links, link_sql.BEST_LINKS),
    "merge_found_links": (link_jobs.merge_found_links, link_sql.MERGE_FOUND_LINKS),
    "upsert_link_cache": (pipeline_jobs.upsert_link_cache, link_sql.UPSERT_LINK_CACHE),
    "write_catalog": (pipeline_jobs.write_catalog, catalog_sql.WRITE_CATALOG),
    "write_link_state": (pipeline_jobs.write_link_state, roster_sql.WRITE_LINK_STATE),
    "export_report_csv": (pipeline_jobs.export_report_csv, catalog_sql.EXPORT_REPORT_CSV),
    "export_by_author": (pipeline_jobs.export_by_author, catalog_sql.EXPORT_BY_AUTHOR),
    "backlist_workbook": (pipeline_jobs.backlist_workbook, catalog_sql.BACKLIST_WORKBOOK),
    "enrich_links": (pipeline_jobs.enrich_links, link_sql.ENRICH_LINKS),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    if not os.path.exists(f"{folder}/roster.parquet"):
        pytest.skip(f"no tables in {folder}")
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    problem = diff(job(spark, folder), con, sql)
    assert problem is None, f"{name} over {folder}: {problem}"
