"""Hand-built rows for the text, date, series, URL and label rules."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from backshelf.functions.dates import published_date, resolved_year
from backshelf.functions.series import series_note_parts, with_title_parts
from backshelf.functions.text import clean_text, escape_html, ustrip
from backshelf.functions.urls import canonical_url, display_url, is_well_formed_url
from backshelf.operators import report as rep
from backshelf.operators import roster as ros
from backshelf.schemas import BACKLIST, ROSTER


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_strip_removes_unicode_space(spark):
    got = one_col(spark, ["  Ada　", "\tB c\n", None, "   "], ustrip)
    assert got == ["Ada", "B c", None, ""]


def test_clean_text_blanks_exact_placeholders(spark):
    got = one_col(spark, [" nan ", "None", "NaN", "NONE", "", " x "], clean_text)
    assert got == [None, None, "NaN", "NONE", None, "x"]


def test_escape_html_goes_ampersand_first(spark):
    got = one_col(spark, ["&amp; <b>\"q\" 'a'"], escape_html)
    assert got == ["&amp;amp; &lt;b&gt;&quot;q&quot; &#x27;a&#x27;"]


def test_series_note_rules(spark):
    notes = ["Series: Tides (UK) (#2.5)", "series: X (#2)", "Series: Tides", None, "(Series 4)"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(notes)], "i int, n string")
    title, order = series_note_parts(F.col("n"))
    got = [tuple(r) for r in df.orderBy("i").select(title, order).collect()]
    assert got == [("Tides (UK)", "2.5"), (None, None), ("Series: Tides", None), (None, None), ("", "Series 4")]


@pytest.mark.parametrize(
    "fragments, want",
    [
        # 'Word YYYY' after 'published': any run of letters counts as the word.
        (["published in 2021"], "in 2021"),
        (["reissued 1999", "published 2021"], "1999"),
        (["June 9, 2040"], "June 9, 2040"),
        (["Published March 3, 2021"], "March 3, 2021"),
        (["published March 2021"], "March 2021"),
        (["4.1 avg rating 2019"], None),
        (["Rate this book 2019", "2018"], "2018"),
        (["12 editions"], None),
        (["1850 then 2001"], None),
        (["nothing", None, "2001"], "2001"),
        ([], None),
    ],
)
def test_published_date_rules(spark, fragments, want):
    df = spark.createDataFrame([(fragments,)], "g array<string>")
    assert df.select(published_date(F.col("g"))).first()[0] == want


@pytest.mark.parametrize(
    "title, want",
    [
        ("Low Tide (Salt, Sand, #3)", ("Low Tide", "Salt, Sand,", "3")),
        ("Low Tide (UK) (Harbor, #1)", ("Low Tide", "UK) (Harbor", "1")),
        ("(Un)Tied", (None, "Un", None)),
        ("Deep Water (The Tides Saga)", ("Deep Water", "The Tides Saga", "1")),
        ("Deep Water (Hardcover)", ("Deep Water", "Hardcover", None)),
        ("Deep Water (Tides Book 2) extra", ("Deep Water", "Tides", "2")),
        ("  Plain title  ", (None, None, None)),
        (None, (None, None, None)),
    ],
)
def test_title_series_forms(spark, title, want):
    df = spark.createDataFrame([(title,)], "t string")
    assert tuple(with_title_parts(df, "t").select("clean_title", "parsed_series", "parsed_order").first()) == want


def _backlist(spark, rows):
    full = []
    for r in rows:
        d = {f.name: None for f in BACKLIST.fields}
        d.update(r)
        full.append(Row(**d))
    return spark.createDataFrame(full, BACKLIST)


@pytest.mark.parametrize(
    "published, release, numeric, want",
    [
        (None, None, 2019.7, "2019"),
        ("March 3, 2030", "1999", None, "2030"),
        ("1899", "1900", None, "1900"),
        ("2031", None, None, None),
        ("TBA", "2020", None, "TBA"),
        ("nan", "2020", None, "2020"),
        (None, "0", 2001.0, "0"),
        ("", None, 0.0, None),
        (None, None, float("nan"), None),
    ],
)
def test_year_resolution(spark, published, release, numeric, want):
    df = _backlist(spark, [{"published_date": published, "release_date": release, "publication_date": numeric}])
    year = resolved_year(df.schema, ["published_date", "release_date", "publication_date"])
    assert df.select(year).first()[0] == want


@pytest.mark.parametrize(
    "url, want",
    [
        ("https://a.example/p;v=1?q=2#f", "https://a.example/p"),
        ("HTTPS://A.Example/x/y;z/p;k?q", "https://A.Example/x/y;z/p"),
        ("ftp://a.example/p?q=2", "ftp://a.example/p?q=2"),
        ("a.example/p?q", "a.example/p?q"),
        ("", None),
        (None, None),
    ],
)
def test_canonical_url(spark, url, want):
    got = one_col(spark, [url], canonical_url)[0]
    assert got == want
    if got is not None:
        assert one_col(spark, [got], canonical_url)[0] == got


@pytest.mark.parametrize(
    "url, want",
    [
        ("a.example", "https://a.example"),
        ("HTTP://a.example", "https://HTTP://a.example"),
        ("None", "https://None"),
        ("  http://x.example/  ", "http://x.example/"),
        ("   ", None),
    ],
)
def test_display_url_is_idempotent(spark, url, want):
    got = one_col(spark, [url], display_url)[0]
    assert got == want
    assert one_col(spark, [got], display_url)[0] == got


@pytest.mark.parametrize(
    "url, ok",
    [
        ("https://www.a-b.example.com/path?x#y", True),
        ("HTTP://a.example:8080", True),
        ("https://localhost", False),
        ("https://a.example1", False),
        ("https://a.example/ x", False),
        ("https://a.example\n", False),
        (" https://a.example", False),
        ("ftp://a.example", False),
        ("https://-a.example", False),
        (None, False),
    ],
)
def test_well_formed_url(spark, url, ok):
    assert one_col(spark, [url], is_well_formed_url)[0] is ok


def _roster(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = {f.name: None for f in ROSTER.fields}
        d["roster_pos"] = i
        d.update(r)
        full.append(Row(**d))
    return spark.createDataFrame(full, ROSTER)


def test_clean_roster_and_rejects_partition_the_roster(spark):
    # Made-up roster lines covering every rejection reason.
    roster = _roster(
        spark,
        [
            {"author_name": " Ada Quill ", "role": None},
            {"author_name": None},
            {"author_name": "　"},
            {"author_name": " NaN "},
            {"author_name": "None", "role": " narrator "},
            {"author_name": "Bo", "role": "  "},
        ],
    )
    clean = {r.roster_pos: (r.author_name, r.role) for r in ros.clean_roster(roster).collect()}
    assert clean == {0: ("Ada Quill", "Author"), 4: ("None", "narrator"), 5: ("Bo", "Author")}
    rejects = {r.roster_pos: r.reason for r in ros.roster_rejects(roster).collect()}
    assert rejects == {1: "null_name", 2: "blank_name", 3: "nan_name"}


def test_expand_aliases_keeps_order_and_duplicates(spark):
    roster = _roster(spark, [{"author_name": "Ada", "other_names": " A. Q , ,Ada,, nan"}, {"author_name": "Bo"}])
    got = [
        (r.roster_pos, r.alias_pos, r.alias)
        for r in ros.expand_aliases(ros.clean_roster(roster)).orderBy("roster_pos", "alias_pos").collect()
    ]
    assert got == [(0, 0, "Ada"), (0, 1, "A. Q"), (0, 2, "Ada"), (0, 3, "nan"), (1, 0, "Bo")]


def test_roster_slice_sizes(spark):
    for n, want in [(5, 2), (1, 0), (0, 0), (8, 4)]:
        roster = _roster(spark, [{"author_name": f"P{i}"} for i in range(n)])
        got = sorted(r.roster_pos for r in ros.roster_slice(roster, 0.5).collect())
        assert got == list(range(want))


def test_author_index_labels(spark):
    long = "A" * 40
    rows = [
        {"author": 'Ann: "Q"', "batch_id": 0, "roster_pos": 0, "alias_pos": 0, "book_pos": 0},
        {"author": "ann Q", "batch_id": 0, "roster_pos": 1, "alias_pos": 0, "book_pos": 0},
        {"author": "ANN Q", "batch_id": 0, "roster_pos": 2, "alias_pos": 0, "book_pos": 0},
        {"author": long, "batch_id": 1, "roster_pos": 0, "alias_pos": 0, "book_pos": 0},
        {"author": long + "B", "batch_id": 1, "roster_pos": 1, "alias_pos": 0, "book_pos": 0},
    ]
    got = {r.author: (r.first_seen, r.label) for r in rep.author_index(_backlist(spark, rows)).collect()}
    assert got['Ann: "Q"'] == (0, "Ann Q")
    assert got["ann Q"] == (1, "ann Q~2")
    assert got["ANN Q"] == (2, "ANN Q~3")
    assert got[long] == (3, "A" * 28 + "...")
    assert got[long + "B"] == (4, ("A" * 28 + "...")[:29] + "~2")
    assert all(len(label) <= 31 for _, label in got.values())
