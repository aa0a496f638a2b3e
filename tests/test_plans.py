"""Plan checks: no row-at-a-time Python, Python batches only where pages or workbooks are decoded,
filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import inspect

import pytest

from backshelf.plans import catalog_jobs, link_jobs, roster_jobs

# Jobs whose plans may hold an Arrow-batched Python step: they decode HTML.
PARSES_PAGES = {"resolve_author_urls", "extract_books", "parse_series_notes", "extract_published_dates",
                "audit_pages", "build_catalog_rows", "append_catalog", "pending_fetches",
                "extraction_health", "popular_books", "trace_roster"}

JOBS = {
    name: fn
    for module in (roster_jobs, catalog_jobs, link_jobs)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == module.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    and name not in {"roster_rejects", "pending_fetches", "shared_alias_groups"}
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_python_only_where_pages_are_parsed(spark, data_dir, name):
    plan = plan_of(JOBS[name](spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in PARSES_PAGES:
        assert "MapInArrow" not in plan and "PythonMapInArrow" not in plan


def test_scans_are_pruned_and_filtered(spark, data_dir):
    plan = plan_of(catalog_jobs.author_summary(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(author)]" in plan
    # The report's scans never read the link or url columns of the catalog.
    report = plan_of(catalog_jobs.backlist_report(spark, f"{data_dir}/sf0.001"))
    assert "book_url" not in report and "source_url" not in report
    pages = plan_of(catalog_jobs.resolve_author_urls(spark, f"{data_dir}/sf0.001"))
    assert "StringStartsWith(url," in pages and "LessThan(status,400)" in pages
    assert "fetched_at" not in pages
