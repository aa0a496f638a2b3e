"""Properties: idempotent URL rules, malformed pages never fail, results independent of partitioning."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from backshelf.functions import html as page_reader
from backshelf.functions.urls import canonical_url, display_url
from backshelf.operators import report as rep
from backshelf.operators import roster as ros
from backshelf.sources import tables
from tests.compare import spark_rows

URLISH = st.text(alphabet=st.sampled_from(list("hHtTpPsS:/.;?#=&aAbB-1 \t ")), max_size=30)

# Fragments of markup, including broken and decoy constructs, to stitch into made-up pages.
PIECES = [
    '<tr itemtype="http://schema.org/Book">',
    "</tr>",
    '<a class="bookTitle">',
    "</a>",
    "<span>",
    "</span>",
    '<span class="greyText smallText">',
    '<div class="greyText">',
    "</div>",
    '<a class="authorName" href="/x">',
    "<!-- <tr itemtype='http://schema.org/Book'> -->",
    "<!-- unclosed",
    "<script>var x = '<span>';",
    "</script>",
    "&amp;",
    "&#x27;",
    "&bogus",
    "<",
    ">",
    "<br/>",
    "Series: X (#2)",
    "published March 3, 2021",
    "1999",
    "<![CDATA[x]]>",
    "<?pi?>",
    "</>",
    "<p class=",
]


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(URLISH, min_size=1, max_size=8))
def test_url_rules_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "u string")
    once = df.select(canonical_url("u").alias("c"), display_url("u").alias("d"))
    twice = once.select(canonical_url("c").alias("c2"), "c", display_url("d").alias("d2"), "d")
    for r in twice.collect():
        assert r.c2 == r.c
        assert r.d2 == r.d


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES) | st.text(max_size=5), max_size=40))
def test_malformed_pages_never_fail(pieces):
    html = "".join(pieces)
    batch = pa.RecordBatch.from_pydict({"url": ["u"], "html": [html]})
    read = [row for out in page_reader.pages_from_batches([batch]) for row in out.to_pylist()]
    assert [row["error"] for row in read] == [None]
    assert (read[0]["first_text"] is None) == (read[0]["books"] == [])


def test_report_does_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    catalog, roster = tables.backlist(spark, folder), tables.roster(spark, folder)
    base = rep.backlist_report(catalog, ros.clean_roster(roster))
    shuffled = rep.backlist_report(
        catalog.repartition(7, F.rand(3)), ros.clean_roster(roster.repartition(5, F.rand(4)))
    )
    assert spark_rows(base) == spark_rows(shuffled)


@pytest.mark.parametrize(
    "job",
    ["author_index", "distinct_authors", "roster_slice", "catalog_totals", "best_links", "shared_alias_groups",
     "author_summary", "duplicate_roster_names"],
)
def test_jobs_do_not_depend_on_shuffle_partitions(spark, data_dir, job):
    from backshelf.plans import catalog_jobs, link_jobs, roster_jobs

    fn = getattr(catalog_jobs, job, None) or getattr(link_jobs, job, None) or getattr(roster_jobs, job)
    folder = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(spark_rows(fn(spark, folder)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
