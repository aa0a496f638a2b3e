"""Reader guides and roster repair, against worked values and a plain loop.

All names, books and links are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from backshelf.operators import extract as ex
from backshelf.operators import people
from backshelf.operators import roster as ros
from backshelf.operators.catalog import refresh_catalog
from backshelf.plans import catalog_jobs, pipeline_jobs
from backshelf.schemas import ROSTER, ROSTER_COLUMNS
from backshelf.sources import tables
from tests.compare import spark_rows
from tests.test_upkeep import catalog


def people_table(spark, *rows: dict):
    return spark.createDataFrame([(n, *[r.get(c) for c in ROSTER_COLUMNS[1:]]) for n, r in enumerate(rows)], ROSTER)


def test_popular_books_equal_a_plain_loop(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    pages = tables.landed_pages(spark, folder)
    aliases = ros.expand_aliases(ros.clean_roster(tables.roster(spark, folder)))
    books, best = defaultdict(list), defaultdict(dict)
    for b in ex.extract_books(pages).collect():
        texts = [re.search(r"([\d.]+) avg rating — ([\d,]+) ratings?", t, re.I) for t in b.grey_texts]
        if found := next(filter(None, texts), None):
            books[b.url].append((b.book_title, (int(found[2].replace(",", "")), float(found[1]))))
    for a in ex.alias_author_pages(aliases, pages).collect():
        for title, rating in books[a.author_url]:
            if title != "Unknown Title":
                best[a.author_name][title] = max(rating, best[a.author_name].get(title, rating))
    want = set()
    for author, rated in best.items():
        order = sorted(rated, key=lambda t: (-rated[t][0], -rated[t][1], t))
        want |= {(author, t, n, *rated[t]) for n, t in enumerate(order, 1)}
    assert want and {tuple(r) for r in catalog_jobs.popular_books(spark, folder).collect()} == want


def test_one_line_for_each_person(spark, tmp_path):
    roster = people_table(
        spark,
        {"author_name": "Ada Quill", "role": "Narrator", "other_names": "A. Quill, nan, ADA QUILL", "website": " https://a.example.com ", "amazon_page": "nan"},
        {"author_name": " "},
        {"author_name": "ADA QUILL ", "other_names": "a. quill,Dee Fox", "website": "https://b.example.com", "verified": "Yes", "amazon_page": "None"},
        {"author_name": "Bo Reed", "verified": "yes"},
    )
    once = pipeline_jobs.repair_roster_run(roster, str(tmp_path / "repaired"))
    assert sorted(tuple(r) for r in once.collect()) == [
        (0, "Ada Quill", "Narrator", "A. Quill, Dee Fox", "https://b.example.com", None, None, None, "Yes"),
        (3, "Bo Reed", "Author", None, None, None, None, None, "No"),
    ]
    assert spark_rows(people.repair_roster(ros.clean_roster(once))) == spark_rows(once)
    rejects = spark.read.option("header", "true").csv(str(tmp_path / "repaired" / "rejects"))
    assert [(r.roster_pos, r.reason) for r in rejects.collect()] == [("1", "blank_name")]


def test_links_of_several_people(spark):
    site = "https://tide.example.com/ada"
    roster = people_table(
        spark,
        {"author_name": "Ada", "website": site},
        {"author_name": "ADA", "website": f"{site}/"},
        {"author_name": "Bo", "website": f"{site.upper()}?from=list", "amazon_page": site},
        {"author_name": "Cy", "website": "tide", "goodreads_page": "https://cy.example.com"},
        {"author_name": "CY", "website": "tide", "goodreads_page": "https://cy.example.com"},
    )
    got = sorted(tuple(r) for r in people.shared_links(roster).collect())
    assert got == [(0, "website", site, 2), (1, "website", f"{site}/", 2), (2, "website", f"{site.upper()}?from=list", 2)]


def test_where_people_got_lost(spark):
    search, author = "https://books.example.com/search?q={}&search_type=authors", "https://books.example.com/author/show/{}"
    link = '<a class="authorName" href="/author/show/{}">x</a>'
    roster = people_table(
        spark, {"author_name": "Ada"}, {"author_name": "nan"}, {"author_name": "Bo"}, {"author_name": "Cy"}, {"author_name": "Di"},
        {"author_name": "Ed", "other_names": "Eddy"}, {"author_name": "Flo"}, {"author_name": "Flo"},
    )
    stored = catalog(spark, [{"author": a, "book_title": "T"} for a in ("Ada", "Ada", "ada ", "BO", " bo", None)])
    pages = [
        (search.format("Cy"), 200, "<p>nobody</p>"), (search.format("Di"), 200, link.format(4)), (author.format(4), 500, None),
        (search.format("Ed"), 404, None), (search.format("Eddy"), 200, link.format(5)), (author.format(5), 200, "<p>no books</p>"),
    ]
    landed = spark.createDataFrame(pages, "url string, status int, html string").selectExpr("*", "timestamp'2026-01-01' AS fetched_at")
    got = sorted(tuple(r) for r in people.trace_roster(roster, stored, landed).collect())
    assert got == [
        (0, "Ada", 2, None, "ada "), (1, None, 0, "name", None), (2, "Bo", 0, "search_page", " bo"), (3, "Cy", 0, "author_link", None),
        (4, "Di", 0, "author_page", None), (5, "Ed", 0, "books", None), (6, "Flo", 0, "search_page", None), (7, "Flo", 0, "search_page", None),
    ]


def test_traced_books_are_those_of_the_refreshed_catalog(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    roster, stored, pages = (read(spark, folder) for read in (tables.roster, tables.backlist, tables.landed_pages))
    rows = Counter(r.author for r in refresh_catalog(ros.clean_roster(roster), stored, pages).select("author").collect())
    got = catalog_jobs.trace_roster(spark, folder).collect()
    assert sorted(r.roster_pos for r in got) == list(range(roster.count()))
    assert all(r.book_rows == rows[r.author_name] * (r.author_name is not None) and (r.book_rows == 0) == (r.stopped_at is not None) for r in got)
