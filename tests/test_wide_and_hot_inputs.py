"""Inputs that once met a limit: wide roster files, long chains of aliases, prolific authors, odd names.

All names are made up for the tests.
"""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from backshelf.functions.html import parse
from backshelf.functions.ordering import with_positions
from backshelf.operators.graph import connected_components, shared_alias_groups
from backshelf.operators.links import pick_domain_link, pick_official_site
from backshelf.plans import pipeline_jobs
from backshelf.schemas import BACKLIST, CATALOG_ORDER
from backshelf.sources import exports
from backshelf.sources.roster_csv import scan_roster

REQUEST = "roster_pos long, author_name string, kind string, query string"
RESULT = "query string, rank int, url string, title string"


def backlist(spark, books: dict[str, int]):
    """So many books by each author, other columns as plain as they may be."""
    rows = [(author, n) for author, count in books.items() for n in range(count)]
    named = spark.createDataFrame(rows, "author string, book_pos long")
    given = {"author": F.col("author"), "book_pos": F.col("book_pos"), "book_title": F.concat(F.lit("Book "), "book_pos")}
    numbers = {"batch_id": 1, "roster_pos": 0, "alias_pos": 0}
    return named.select(
        *[given.get(f.name, F.lit(numbers.get(f.name))).cast(f.dataType).alias(f.name) for f in BACKLIST.fields]
    )


def test_roster_file_of_forty_columns(spark, tmp_path):
    header = [f"Extra {n}" for n in range(34)] + ["Author Name"] + [f"More {n}" for n in range(5)]
    cells = ["x"] * 34 + ["Ada Quill"] + ["y"] * 5
    (tmp_path / "wide.csv").write_text(f"{','.join(header)}\n{','.join(cells)}\n")
    (tmp_path / "narrow.csv").write_text("Author Name,Role\nBo Reed,Narrator\n")
    rows = scan_roster(spark, str(tmp_path)).select("author_name", "role").collect()
    assert sorted(map(tuple, rows)) == [("Ada Quill", None), ("Bo Reed", "Narrator")]


def test_roster_cell_of_many_commas(spark, tmp_path):
    names = "," * 100_000
    (tmp_path / "commas.csv").write_text(f'"Author Name",Other Names,"Say ""x"", y"\nAda Quill,"{names}",z\n')
    row = scan_roster(spark, str(tmp_path)).first()
    assert (row["author_name"], row["other_names"], row["role"]) == ("Ada Quill", names, None)


def test_record_wider_than_its_header_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Author Name,Role\nAda Quill,Author,stray\n")
    (tmp_path / "b.csv").write_text("Author Name,Role,Website,Amazon Page\nBo Reed,Author,,\n")
    with pytest.raises(Exception, match="more cells than the header"):
        scan_roster(spark, str(tmp_path)).collect()


def test_chain_of_aliases_is_one_group(spark):
    links = [(n, f"Pen {n}") for n in range(64)] + [(n + 1, f"pen {n}") for n in range(63)] + [(99, "Alone")]
    groups = shared_alias_groups(spark.createDataFrame(links, "roster_pos long, alias string")).collect()
    assert sorted(map(tuple, groups)) == [(n, 0, 64) for n in range(64)]


def test_components_of_stars_self_links_and_nulls(spark):
    links = [(5, n) for n in range(6, 300)] + [(4, 299), (1, 1), (2, None)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {n: 4 for n in range(4, 300)} | {1: 1}


def test_prolific_author_is_written_by_several_tasks(spark, tmp_path):
    path = f"{tmp_path}/out"
    exports.export_by_author(backlist(spark, {"Ann": 2000, "Bo": 3} | {f"Cy {n}": 1 for n in range(300)}), path)
    assert len(glob.glob(f"{path}/*.parquet")) <= 8 and not glob.glob(f"{path}/*/")
    manifest = {r.author: (r.rows, r.files) for r in exports.author_files(spark, path).collect()}
    assert manifest["Ann"][0] == 2000 and len(manifest["Ann"][1]) > 3
    assert len(manifest) == 302 and manifest["Cy 7"][0] == 1
    # The files that the manifest names hold the whole author.
    named = spark.read.parquet(*[f"{path}/{name}" for name in manifest["Ann"][1]]).where("author = 'Ann'")
    assert sorted(r[0] for r in named.select("row_in_author").collect()) == list(range(2000))
    # Every file lists its authors one after the other, each in catalog order.
    for file in glob.glob(f"{path}/*.parquet"):
        held = [(r.author, r.row_in_author) for r in spark.read.parquet(file).collect()]
        assert held == sorted(held)


def test_export_numbers_only_the_columns_it_holds(spark, monkeypatch):
    numbered = []

    def spy(df, *args, **kwargs):
        numbered.extend(df.columns)
        return with_positions(df, *args, **kwargs)

    monkeypatch.setattr(exports, "with_positions", spy)
    books = backlist(spark, {"Ann": 2, "ANN": 1, None: 1})
    got = exports.author_export_rows(books.union(books)).select("author", "row_in_author", "book_title").collect()
    assert set(numbered) == {"author", *CATALOG_ORDER, *exports.AUTHOR_EXPORT_COPIED}
    # Repeated rows stay, rows without an author do not.
    titles = ["Book 0", "Book 0", "Book 1", "Book 1"]
    assert sorted(map(tuple, got)) == [("ANN", 0, "Book 0"), ("ANN", 1, "Book 0"), *[("Ann", n, t) for n, t in enumerate(titles)]]


def test_manifest_counts_by_author_not_by_label(spark, tmp_path):
    books = {"Ann": 1, "Ann:": 1, "Ann~2": 1, "???": 2}
    backlist(spark, books).write.parquet(f"{tmp_path}/backlist.parquet")
    manifest = pipeline_jobs.backlist_workbook(spark, str(tmp_path))
    assert {r["author"]: r["rows"] for r in manifest.collect()} == books


def test_unknown_declarations_are_not_markup():
    assert parse("a<![if !IE]>b<![odd thing]>c").text() == "abc"


def test_store_named_in_the_query_string_counts(spark):
    requests = spark.createDataFrame([(1, "Ada Quill", "amazon_page", "q")], REQUEST)
    answers = [("q", 1, "https://shop.example/x", None), ("q", 2, "https://go.example/?to=www.amazon.com/ada", None)]
    best = pick_domain_link(requests, spark.createDataFrame(answers, RESULT)).collect()
    assert [(r["roster_pos"], r["rank"]) for r in best] == [(1, 2)]


def test_host_that_contains_part_of_the_name(spark):
    requests = spark.createDataFrame([(1, "Ada Quill", "website", "q")], REQUEST)
    answers = [("q", 1, "https://books.example/ada", None), ("q", 3, "https://canada.example/", None)]
    best = pick_official_site(requests, spark.createDataFrame(answers, RESULT)).collect()
    assert [r["url"] for r in best] == ["https://canada.example/"]
