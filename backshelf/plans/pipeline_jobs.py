"""Whole runs: catalog refresh and full scrape, link enrichment, exports and the dashboard.

Every run writes to a new folder under the session's shared checkpoint
folder and returns what it wrote, read back, so the result is what a later
run would read. Nothing is written over an input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backshelf.operators import catalog as cat
from backshelf.operators import crawl
from backshelf.operators import dashboard as dash
from backshelf.operators import extract as ex
from backshelf.operators import links as lk
from backshelf.operators import people
from backshelf.operators import report as rep
from backshelf.operators import roster as ros
from backshelf.schemas import CATALOG_ROW
from backshelf.session import run_dir, shared_dir, store_parsed
from backshelf.sources import exports, tables
from backshelf.sources.link_cache_json import scan_link_cache, write_link_cache
from backshelf.sources.roster_csv import CSV_OPTIONS, scan_roster, write_roster_csv
from backshelf.sources.snapshots import SnapshotStore
from backshelf.sources.workbooks import scan_workbooks

LINK_FRACTION = 0.5
# Folder, beside a store's snapshots, holding each run's fetch status and reading errors by page.
FETCH_LOG = "fetch_log"


# Catalog runs ---------------------------------------------------------------


def _read_pages(store: SnapshotStore, aliases: DataFrame, landed_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What a run needs from the pages of ``aliases``, each parsed once, with its fetch log stored.

    The log goes under the number that the run's snapshot will get, and names every
    page that is missing, failed or cannot be read. One left by an attempt that
    stopped before its snapshot is replaced.
    """
    resolved = store_parsed(ex.alias_author_pages(aliases, landed_pages))
    parsed = store_parsed(ex.author_pages(resolved, landed_pages))
    log = f"{store.root.rstrip('/')}/{FETCH_LOG}/{store.next_version():06d}"
    ex.fetch_log(resolved, landed_pages, parsed).write.mode("overwrite").parquet(log)
    return resolved, parsed


def refresh_catalog_run(
    store: SnapshotStore, roster: DataFrame, landed_pages: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """One incremental run: read the newest complete snapshot (unless ``stored`` is given),
    add the books of pending people and store the result as a new snapshot.

    An interrupted earlier attempt leaves a folder without a completion
    marker; it is never read, and the new snapshot gets a later number, so a
    rerun neither loses nor doubles rows.
    """
    current = store.read_latest() if stored is None else stored
    clean = ros.clean_roster(roster)
    resolved, parsed = _read_pages(store, cat.pending_aliases(clean, current), landed_pages)
    new_rows = cat.refresh_rows(clean, current, landed_pages, resolved=resolved, parsed=parsed)
    result = cat.as_backlist(cat.append_catalog(current, new_rows))
    return store.read(store.write_new(result))


def refresh_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental run over the stored backlist, written as a new snapshot."""
    store = SnapshotStore(spark, run_dir(spark, "refresh_catalog"))
    return refresh_catalog_run(
        store,
        tables.roster(spark, tables_dir),
        tables.landed_pages(spark, tables_dir),
        stored=tables.backlist(spark, tables_dir),
    )


def full_scrape_run(store: SnapshotStore, roster: DataFrame, landed_pages: DataFrame) -> DataFrame:
    """The whole catalog from every roster alias, stored as the newest snapshot."""
    resolved, parsed = _read_pages(store, ros.expand_aliases(ros.clean_roster(roster)), landed_pages)
    return store.read(store.write_new(ex.build_catalog_rows(None, landed_pages, 0, resolved=resolved, parsed=parsed)))


def full_scrape_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole catalog built from every roster alias, stored as the only snapshot of a new store."""
    store = SnapshotStore(spark, run_dir(spark, "full_scrape_catalog"), CATALOG_ROW)
    return full_scrape_run(store, tables.roster(spark, tables_dir), tables.landed_pages(spark, tables_dir))


def write_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlist stored as a new snapshot of a catalog store, read back."""
    store = SnapshotStore(spark, run_dir(spark, "write_catalog"))
    return store.read(store.write_new(tables.backlist(spark, tables_dir)))


# Link state -----------------------------------------------------------------


def save_link_state(roster: DataFrame, link_cache: DataFrame, folder: str) -> tuple[str, str]:
    """Write the roster as CSV, then (only once that write has succeeded) the cache as JSON.

    Returns the two paths. A failed roster write raises before the cache is
    touched, so the cache a later run reads is never ahead of its roster.
    """
    roster_path, cache_path = f"{folder}/roster", f"{folder}/link_cache"
    write_roster_csv(roster, roster_path)
    write_link_cache(link_cache, cache_path)
    return roster_path, cache_path


def write_link_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster and cache saved as they stand; the roster is returned as read back."""
    roster_path, _ = save_link_state(
        tables.roster(spark, tables_dir), tables.link_cache(spark, tables_dir), run_dir(spark, "write_link_state")
    )
    return scan_roster(spark, roster_path, default_verified=None)


def enrich_and_save(
    roster: DataFrame,
    cache: DataFrame,
    search_results: DataFrame,
    folder: str,
    fraction: float = LINK_FRACTION,
) -> DataFrame:
    """Enrich the covered slice of ``roster``, save the roster CSV and then the cache JSON.

    The changes of the covered rows (one row each) are materialized once, so
    the saved CSV, the cache built from the same searches and the returned
    roster agree. Returns the enriched roster.
    """
    shared_dir(roster.sparkSession)
    changes = lk.link_changes(roster, search_results, cache, fraction).checkpoint()
    enriched = lk.apply_link_changes(roster, changes)
    misses = changes.where(~F.col("cache_hit")).select("roster_pos", "author_name", *lk.LINK_KINDS)
    save_link_state(enriched, lk.upsert_link_cache(cache, misses), folder)
    return enriched


def enrich_links_run(
    spark: SparkSession,
    roster_path: str,
    cache_path: str,
    search_results: DataFrame,
    folder: str,
    fraction: float = LINK_FRACTION,
) -> DataFrame:
    """Read the roster CSV (null verified as 'No') and the cache JSON, enrich, save both.

    The CSV files are read once. Returns the saved roster as read back.
    """
    shared_dir(spark)
    roster = scan_roster(spark, roster_path).checkpoint()
    enrich_and_save(roster, scan_link_cache(spark, cache_path), search_results, folder, fraction)
    return scan_roster(spark, f"{folder}/roster")


def enrich_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One enrichment run over the stored tables: the enriched roster, saved with its cache."""
    return enrich_and_save(
        tables.roster(spark, tables_dir),
        tables.link_cache(spark, tables_dir),
        tables.search_results(spark, tables_dir),
        run_dir(spark, "enrich_links"),
    )


def upsert_link_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The link cache after an enrichment run has saved the roster and then the cache, as read back."""
    folder = run_dir(spark, "upsert_link_cache")
    cache = tables.link_cache(spark, tables_dir)
    enrich_and_save(tables.roster(spark, tables_dir), cache, tables.search_results(spark, tables_dir), folder)
    return scan_link_cache(spark, f"{folder}/link_cache", absent=None)


# Exports --------------------------------------------------------------------


def _report(spark, tables_dir):
    return rep.backlist_report(
        tables.backlist(spark, tables_dir), ros.clean_roster(tables.roster(spark, tables_dir))
    )


def export_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlist report written as a ten-column CSV with '-' for blanks, read back with line numbers."""
    path = f"{run_dir(spark, 'export_report_csv')}/report"
    exports.export_report_csv(_report(spark, tables_dir), path)
    return exports.read_report_csv(spark, path)


def export_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog written as one output group per author in the backlist layout, read back."""
    path = f"{run_dir(spark, 'export_by_author')}/by_author"
    exports.export_by_author(tables.backlist(spark, tables_dir), path)
    return exports.read_author_export(spark, path).drop(exports.AUTHOR_GROUP)


def backlist_workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's backlist under a label, then the manifest of authors, labels and row counts.

    The stored manifest also names the files that hold each author.
    """
    folder = run_dir(spark, "backlist_workbook")
    catalog = tables.backlist(spark, tables_dir)
    index_path = f"{folder}/index"
    # The index is stored first so that the export and the manifest use the same labels.
    rep.author_index(catalog).write.parquet(index_path)
    index = spark.read.parquet(index_path)
    exports.export_by_author(catalog, f"{folder}/authors", group_label=index)
    manifest = index.join(exports.author_files(spark, f"{folder}/authors"), "author", "left").select(
        "author", "first_seen", "label", F.coalesce("rows", F.lit(0)).alias("rows"), "files"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest").drop("files")


def _publish(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, DataFrame, DataFrame]:
    """The report over the stored tables as a web site; its folder, the catalog and the cleaned roster."""
    site, catalog = f"{run_dir(spark, job)}/site", tables.backlist(spark, tables_dir)
    clean = ros.clean_roster(tables.roster(spark, tables_dir))
    dash.write_site(catalog, clean, site)
    return site, catalog, clean


def html_dashboard_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages of the published site: (file, html), the index first."""
    site, _, _ = _publish(spark, tables_dir, "html_dashboard_page")
    files = [f"{site}/{dash.INDEX}", *dash.linked_files(spark, site, ".html")]
    name = F.element_at(F.split(F.input_file_name(), "/"), -1)
    return spark.read.text(files, wholetext=True).select(name.alias("file"), F.col("value").alias("html"))


def publish_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reported author's books as the report counts them, as the site's pages list them and as its downloads hold them."""
    site, catalog, clean = _publish(spark, tables_dir, "publish_site")
    rows = exports.read_report_csv(spark, dash.linked_files(spark, site, ".csv"))
    held = rows.groupBy("author_name").agg(F.count(F.lit(1)).alias("csv_books"))
    shown = dash.shown_books(spark, site)
    summary = rep.author_summary(catalog, clean).withColumnRenamed("author", "author_name")
    counts = summary.join(shown, "author_name", "left").join(held, "author_name", "left")
    return counts.fillna(0, ["page_books", "csv_books"]).select("author_name", "role", "book_count", "page_books", "csv_books")


def publish_backlists_run(
    store: SnapshotStore, workbooks_path: str, landed_pages: DataFrame, folder: str
) -> DataFrame:
    """The main run: catalog the new people of the roster workbooks, then publish the refreshed catalog.

    The refreshed catalog becomes a new snapshot of ``store``; the report goes to
    ``folder`` as a web site. Returns its downloads as read back.
    """
    # Workbooks carry no verified flag, and neither step needs one.
    roster = scan_workbooks(store.spark, workbooks_path).withColumn("verified", F.lit(None).cast("string"))
    refreshed = refresh_catalog_run(store, roster, landed_pages)
    dash.write_site(refreshed, ros.clean_roster(roster), folder)
    return exports.read_report_csv(store.spark, dash.linked_files(store.spark, folder, ".csv"))


# Catalog upkeep -------------------------------------------------------------


def catch_up_run(store: SnapshotStore, roster: DataFrame, landed_pages: DataFrame) -> DataFrame:
    """Add what catalogued people have published since, as a new snapshot, and return it."""
    stored = store.read_latest()
    new_rows = cat.missed_books(ros.clean_roster(roster), stored, landed_pages)
    return store.read(store.write_new(cat.as_backlist(cat.append_catalog(stored, new_rows))))


def sync_run(
    store: SnapshotStore, roster: DataFrame, landed_pages: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """The nightly run: add new people and books and correct changed ones, as a new snapshot.

    Starts from the newest snapshot unless ``stored`` is given. The run's fetch log
    lists the pages that cannot be read, with their error.
    """
    current = store.read_latest() if stored is None else stored
    resolved, parsed = _read_pages(store, ros.expand_aliases(ros.clean_roster(roster)), landed_pages)
    rows = ex.build_catalog_rows(None, landed_pages, cat.next_batch_id(current), resolved=resolved, parsed=parsed)
    fetched = resolved.join(landed_pages.select(F.col("url").alias("author_url"), "fetched_at"), "author_url")
    found = rows.join(fetched.select("roster_pos", "alias_pos", "fetched_at"), ["roster_pos", "alias_pos"])
    return store.read(store.write_new(cat.as_backlist(cat.sync_catalog(current, found))))


def sync_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly run over the stored backlist, written as a new snapshot."""
    store = SnapshotStore(spark, run_dir(spark, "sync_catalog"))
    roster, pages = tables.roster(spark, tables_dir), tables.landed_pages(spark, tables_dir)
    return sync_run(store, roster, pages, stored=tables.backlist(spark, tables_dir))


def repair_run(store: SnapshotStore, roster: DataFrame) -> DataFrame:
    """Store the repaired newest snapshot as a new one and return it."""
    return store.read(store.write_new(cat.repair_catalog(store.read_latest(), ros.clean_roster(roster))))


def repair_roster_run(roster: DataFrame, folder: str) -> DataFrame:
    """Save the repaired roster and, beside it, the lines that cleaning drops with the reason, as CSV.

    Returns the repaired roster as read back.
    """
    write_roster_csv(people.repair_roster(ros.clean_roster(roster)), f"{folder}/roster")
    ros.roster_rejects(roster).write.options(**CSV_OPTIONS).option("header", "true").csv(f"{folder}/rejects")
    return scan_roster(roster.sparkSession, f"{folder}/roster")


def repair_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One roster line for each person with all pen names and links, so that runs add nobody's books twice."""
    return repair_roster_run(tables.roster(spark, tables_dir), run_dir(spark, "repair_roster"))


def plan_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next crawl's queue, written as a table and read back."""
    pages = tables.landed_pages(spark, tables_dir)
    pending = ros.pending_authors(
        ros.clean_roster(tables.roster(spark, tables_dir)), tables.backlist(spark, tables_dir)
    )
    queue = crawl.plan_crawl(
        ex.pending_fetches(ros.expand_aliases(pending), pages),
        ex.stale_pages(pages, tables.page_uses(spark, tables_dir)),
        tables.crawl_attempts(spark, tables_dir),
    )
    path = f"{run_dir(spark, 'plan_crawl')}/queue"
    queue.write.parquet(path)
    return spark.read.schema(queue.schema).parquet(path)
