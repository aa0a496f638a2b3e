"""Roster, report and link steps on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from backshelf.operators import catalog as cat
from backshelf.operators import links as lk
from backshelf.operators import report as rep
from backshelf.operators import roster as ros
from backshelf.schemas import BACKLIST, LINK_CACHE, ROSTER


def table(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    """Rows given by the columns that matter; the others are null."""
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)


def people(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, ROSTER, *[{"roster_pos": n} | row for n, row in enumerate(rows)])


def values(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


# Roster


def test_only_an_exact_yes_counts_as_verified(spark):
    flags = [("Ada", "Yes"), ("Bo", "yes"), ("Cy", None), (" ", None), (None, "No")]
    roster = people(spark, *[{"author_name": name, "verified": flag} for name, flag in flags])
    assert values(ros.unverified_authors(roster), "author_name") == [("Bo",), ("Cy",)]


def test_audio_by_role_then_by_link(spark):
    roster = people(
        spark,
        {"author_name": "Ada", "role": "NARRATOR"},
        {"author_name": "Bo", "role": "Author", "audible_page": "https://audio.example/bo"},
        {"author_name": "Cy", "role": "Author", "audible_page": "  "},
        {"author_name": "Di", "role": "Author"},
    )
    assert values(ros.classify_audio(roster), "author_name", "audio") == [
        ("Ada", "Yes"), ("Bo", "Maybe"), ("Cy", "No"), ("Di", "No"),
    ]


def test_flag_spellings(spark):
    flags = {" Y ": "Yes", "FALSE": "No", "?": "Maybe", "nan": None, "perhaps": "perhaps"}
    roster = people(spark, *[{"author_name": "Ada", "verified": flag} for flag in flags])
    assert dict(values(ros.normalize_flags(roster), "verified", "verified_flag")) == flags


def test_store_query_names_the_role(spark):
    roster = people(spark, {"author_name": "Ada Quill", "role": "Author"}, {"author_name": "Bo"})
    requests = ros.link_search_requests(roster)
    assert values(requests.where("roster_pos = 0"), "kind", "query") == [
        ("amazon_page", "Ada Quill Amazon author page"),
        ("goodreads_page", "Ada Quill Goodreads profile"),
        ("website", "Ada Quill official site"),
    ]
    assert ("amazon_page", "Bo Amazon narrator page") in values(requests, "kind", "query")


# Reports: "Ada" and "ADA" differ in case only, so each counts the other's books.


@pytest.fixture(scope="module")
def catalog(spark):
    books = [("Ada", 1, "Author"), ("Ada", 0, " Narrator "), ("ADA", 2, None), ("Nobody", 3, "Author"), (None, 4, "Author")]
    place = {"batch_id": 0, "roster_pos": 0, "alias_pos": 0}
    return table(spark, BACKLIST, *[place | {"author": a, "book_pos": n, "role": role} for a, n, role in books])


@pytest.fixture(scope="module")
def roster(spark):
    return people(
        spark,
        {"author_name": "Ada", "role": "Author", "website": " a.example ", "amazon_page": "https://z.example"},
        {"author_name": "Ada", "role": "Narrator", "goodreads_page": "https://g.example"},
        {"author_name": "ADA", "role": "Author"},
    )


def test_books_match_every_spelling_of_their_author(catalog):
    counts = rep.match_author_books(catalog).groupBy("spelling").count()
    assert values(counts, "spelling", "count") == [("ADA", 3), ("Ada", 3), ("Nobody", 1)]


def test_first_roster_row_of_exactly_that_name_is_attached(catalog, roster):
    assert values(rep.attach_roster(catalog, roster), "spelling", "roster_pos", "roster_role") == [
        ("ADA", 2, "Author"), ("Ada", 0, "Author"),
    ]


def test_summary_takes_the_role_of_the_first_book(catalog, roster):
    summary = rep.author_summary(catalog, roster)
    assert values(summary, "author", "role", "book_count") == [("ADA", "Narrator", 3), ("Ada", "Narrator", 3)]
    found = rep.search_authors(summary, "NARR")
    assert values(found, "author", "match_count") == [("ADA", 2), ("Ada", 2)]
    assert rep.search_authors(summary, "nobody").count() == 0


def test_totals_count_case_twins_twice(catalog, roster):
    totals = cat.catalog_totals(catalog, roster, roster).first().asDict()
    assert totals == {
        "reported_authors": 2, "reported_books": 6, "catalog_rows": 5, "catalog_authors": 3, "roster_rows": 3,
    }


def test_profile_lists_present_links_in_card_order(catalog, roster):
    card = rep.author_profiles(catalog, roster).where("author = 'Ada'").first()
    assert [tuple(link) for link in card.links] == [("Website", "https://a.example"), ("Amazon", "https://z.example")]
    assert (card.link_count, card.book_count, card.audio) == (2, 3, "Yes")


def test_authors_rank_by_code_point(catalog):
    assert values(rep.distinct_authors(catalog), "author_rank", "author") == [(0, "ADA"), (1, "Ada"), (2, "Nobody")]


# Links

LINKS = ["website", "amazon_page", "goodreads_page"]


def test_cached_links_replace_all_three_even_when_blank(spark):
    old = {"website": "https://old.example", "amazon_page": "https://old.example", "goodreads_page": "https://old.example"}
    roster = people(spark, {"author_name": "Ada"} | old, {"author_name": "ada"} | old)
    cache = table(spark, LINK_CACHE, {"author_name": "Ada", "website": "", "goodreads_page": "https://g.example"})
    assert values(lk.apply_link_cache(roster, cache), "author_name", *LINKS, "cache_hit") == [
        ("Ada", "", None, "https://g.example", True),
        ("ada", *["https://old.example"] * 3, False),
    ]


def test_found_links_win_and_others_stay(spark):
    missed = people(spark, {"author_name": "Ada", "website": "junk", "amazon_page": "https://old.example"}, {"author_name": "Bo"})
    found = spark.createDataFrame([(0, "amazon_page", "https://new.example")], "roster_pos long, kind string, url string")
    merged = lk.merge_found_links(missed, found)
    assert values(merged, "author_name", *LINKS) == [
        ("Ada", "junk", "https://new.example", None), ("Bo", None, None, None),
    ]


def test_cache_keeps_its_entries_and_gains_the_first_row_of_a_new_name(spark):
    cache = table(spark, LINK_CACHE, {"author_name": "Ada", "website": "https://kept.example"})
    merged = people(
        spark,
        {"author_name": "Ada", "website": "https://later.example"},
        {"author_name": "Bo"},
        {"author_name": "Bo", "website": "https://second.example"},
    )
    assert values(lk.upsert_link_cache(cache, merged), "author_name", "website") == [
        ("Ada", "https://kept.example"), ("Bo", None),
    ]
