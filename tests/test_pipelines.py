"""Whole runs: refresh idempotence, streaming equals batch, numbering and alias groups."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from backshelf.functions.ordering import with_positions
from backshelf.operators import extract as ex
from backshelf.operators import roster as ros
from backshelf.operators.graph import shared_alias_groups
from backshelf.plans.pipeline_jobs import refresh_catalog_run
from backshelf.schemas import CATALOG_ROW
from backshelf.sources import tables
from backshelf.sources.snapshots import SnapshotStore
from backshelf.streaming import books as stream
from tests.compare import spark_rows


def rows_of(df) -> Counter:
    return spark_rows(df)


def test_second_refresh_adds_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="refresh-"))
    roster, pages = tables.roster(spark, folder), tables.landed_pages(spark, folder)
    store.write_new(tables.backlist(spark, folder))
    first = refresh_catalog_run(store, roster, pages)
    second = refresh_catalog_run(store, roster, pages)
    assert first.count() > tables.backlist(spark, folder).count()
    assert rows_of(first) == rows_of(second)
    assert store.complete_versions() == [0, 1, 2]
    log = spark.read.parquet(f"{store.root}/fetch_log/000001")
    assert log.count() == log.select("roster_pos", "alias_pos").distinct().count()
    assert {r[0] for r in log.select("search_fetch_status").distinct().collect()} <= {"ok", "missing", "http_error"}
    assert log.where("author_url is null and author_fetch_status is not null").count() == 0
    assert spark.read.parquet(f"{store.root}/fetch_log/000002").count() <= log.count()


def test_refresh_of_empty_catalog_is_the_full_scrape(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="refresh-"))
    assert store.read_latest().count() == 0
    out = refresh_catalog_run(store, tables.roster(spark, folder), tables.landed_pages(spark, folder))
    clean = ros.clean_roster(tables.roster(spark, folder))
    full = ex.build_catalog_rows(ros.expand_aliases(clean), tables.landed_pages(spark, folder), 0)
    assert rows_of(out.select(*CATALOG_ROW.fieldNames())) == rows_of(full)


def test_streams_equal_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    pages = tables.landed_pages(spark, folder)
    root = tempfile.mkdtemp(prefix="stream-")
    landing = f"{root}/landing"
    early, late = pages.where(F.col("url").contains("/author/")), pages.where(~F.col("url").contains("/author/"))
    aliases = ros.expand_aliases(ros.clean_roster(tables.roster(spark, folder)))
    # Author pages land first, their search pages later, with a restart in between.
    for wave in (early, late):
        wave.repartition(3).write.mode("append").parquet(landing)
        for q in (
            stream.stream_extract_books(spark, landing, f"{root}/books", f"{root}/ck1", files_per_trigger=1),
            stream.stream_catalog_rows(spark, aliases, landing, f"{root}/rows", f"{root}/ck2", 7, files_per_trigger=1),
        ):
            q.awaitTermination()
    assert rows_of(stream.read_books(spark, f"{root}/books")) == rows_of(ex.extract_books(pages))
    assert rows_of(stream.read_sink(spark, f"{root}/rows", CATALOG_ROW)) == rows_of(
        ex.build_catalog_rows(aliases, pages, 7)
    )


def test_positions_split_a_hot_group(spark):
    rng = random.Random(5)
    data = [("hot" if rng.random() < 0.6 else f"g{rng.randint(0, 20)}", rng.randint(0, 50)) for _ in range(3000)]
    df = spark.createDataFrame(data, "g string, k int")
    got = with_positions(df, ["k"], ["g"], name="pos")
    ref = df.withColumn("ref", F.rank().over(Window.partitionBy("g").orderBy("k")) - 1)
    # Ties get consecutive positions starting at the rank of the tie.
    starts = got.groupBy("g", "k").agg(F.min("pos").alias("p"), F.count("*").alias("n"))
    want = ref.groupBy("g", "k").agg(F.min("ref").alias("p"), F.count("*").alias("n"))
    assert rows_of(starts) == rows_of(want)
    per_group = got.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("pos").alias("d"), F.max("pos").alias("m"))
    assert per_group.where("n != d or m != n - 1").count() == 0


def test_groups_are_numbered_after_one_shuffle(spark):
    rows = [("hot", 0, n) for n in range(500)] + [(None, 0, n) for n in range(90)] + [(f"g{n % 40}", 0, n) for n in range(200)]
    got = with_positions(spark.createDataFrame(rows, "g string, k int, n int").repartition(5), ["k"], ["g"], name="pos")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "SortMergeJoin" not in plan
    first = sorted((r.g or "", r.pos) for r in got.collect())
    sizes = {"hot": 500, "": 90} | {f"g{n}": 5 for n in range(40)}
    assert first == sorted((g, n) for g, size in sizes.items() for n in range(size))
    # All rows of a group tie here; reading the result again gives each the same position.
    assert rows_of(got) == rows_of(got.repartition(3))


def test_shared_alias_groups_match_union_find(spark):
    rng = random.Random(11)
    names = [f"name{i}" for i in range(40)]
    rows = []
    for pos in range(60):
        for a, alias in enumerate(rng.sample(names, rng.randint(1, 2))):
            rows.append((pos, a, alias.upper() if rng.random() < 0.3 else alias))
    aliases = spark.createDataFrame(rows, "roster_pos long, alias_pos int, alias string")
    parent = {p: p for p in range(60)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_alias = {}
    for pos, _, alias in rows:
        by_alias.setdefault(alias.lower(), []).append(pos)
    for holders in by_alias.values():
        for other in holders[1:]:
            a, b = find(holders[0]), find(other)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for p in range(60):
        groups.setdefault(find(p), []).append(p)
    want = {(p, min(g), len(g)) for g in groups.values() if len(g) >= 2 for p in g}
    got = {tuple(r) for r in shared_alias_groups(aliases).collect()}
    assert got == want
    assert os.environ.get("TEST_DATA_DIR")


def test_enrichment_run_from_csv_and_json(spark, data_dir):
    from backshelf.plans.pipeline_jobs import enrich_links_run
    from backshelf.sources.link_cache_json import scan_link_cache, write_link_cache
    from backshelf.sources.roster_csv import write_roster_csv

    folder = f"{data_dir}/sf0.001"
    root = tempfile.mkdtemp(prefix="enrich-")
    write_roster_csv(tables.roster(spark, folder), f"{root}/in/roster")
    write_link_cache(tables.link_cache(spark, folder), f"{root}/in/cache")
    first = enrich_links_run(spark, f"{root}/in/roster", f"{root}/in/cache", tables.search_results(spark, folder),
                             f"{root}/run1")
    assert first.count() == tables.roster(spark, folder).count()
    assert first.where(F.col("verified").isNull()).count() == 0
    cache = scan_link_cache(spark, f"{root}/run1/link_cache")
    assert cache.count() >= tables.link_cache(spark, folder).count()
    # A second run over the saved state finds every searched name in the cache.
    second = enrich_links_run(spark, f"{root}/run1/roster", f"{root}/run1/link_cache",
                              tables.search_results(spark, folder), f"{root}/run2")
    assert second.count() == first.count()
    assert scan_link_cache(spark, f"{root}/run2/link_cache").count() == cache.count()


def test_positions_with_struct_keys_and_nulls(spark):
    rng = random.Random(9)
    rows = []
    for i in range(2000):
        group = None if rng.random() < 0.1 else ("hot" if rng.random() < 0.5 else f"g{rng.randint(0, 9)}")
        rows.append((group, (rng.randint(0, 5), None if rng.random() < 0.2 else rng.randint(0, 30)), i))
    df = spark.createDataFrame(rows, "g string, o struct<a:int,b:int>, i int")
    got = with_positions(df, ["o", "i"], ["g"], name="pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("o", "i")) - 1)
    assert rows_of(got.select("g", "i", "pos")) == rows_of(want.select("g", "i", F.col("pos").cast("long")))
