"""The published site, opened as a reader would: from index.html along its links. All names are made up."""

from __future__ import annotations

import csv
from collections import Counter
from html.parser import HTMLParser

import pytest

from backshelf.operators import dashboard
from backshelf.operators.roster import clean_roster
from backshelf.schemas import BACKLIST, ROSTER

AUTHORS = {"Ann": 40, 'Bo "B" <b>Reed</b> & Co': 3, "Cy'; alert(1)": 1, "Not on the roster": 5}


class Page(HTMLParser):
    """The links of a page, and the books it lists under each author."""

    def __init__(self, path):
        super().__init__()
        self.links, self.books, self.author = [], Counter(), None
        self.feed(path.read_text("utf-8"))

    def handle_starttag(self, tag, attrs):
        given = dict(attrs)
        if tag == "section":
            self.author = given["data-author"]
        elif tag == "li" and self.author:
            self.books[self.author] += 1
        elif tag == "a":
            self.links.append(given["href"])


@pytest.fixture
def tables(spark):
    rows = [(a, n) for a, count in AUTHORS.items() for n in range(count)]
    books = [
        tuple({"author": a, "book_pos": n, "book_title": f"Book, \"{n}\"", "batch_id": 0, "roster_pos": 0, "alias_pos": 0}.get(f.name) for f in BACKLIST)
        for a, n in rows
    ]
    people = [tuple({"author_name": a, "roster_pos": n}.get(f.name) for f in ROSTER) for n, a in enumerate(list(AUTHORS)[:3])]
    return spark.createDataFrame(books, BACKLIST), clean_roster(spark.createDataFrame(people, ROSTER))


def test_every_book_is_found_along_the_links(tables, tmp_path, monkeypatch):
    monkeypatch.setattr(dashboard, "PAGE_BOOKS", 7)
    monkeypatch.setattr(dashboard, "DOWNLOAD_ROWS", 15)
    dashboard.write_site(*tables, str(tmp_path / "site"))
    index = Page(tmp_path / "site" / "index.html")
    pages = [Page(tmp_path / "site" / link) for link in index.links if link.endswith(".html")]
    assert len(pages) == 7 and all(sum(p.books.values()) <= 7 for p in pages)
    reported = {a: n for a, n in AUTHORS.items() if a != "Not on the roster"}
    assert sum((p.books for p in pages), Counter()) == reported
    downloads = []
    for link in index.links:
        if link.endswith(".csv"):
            with open(tmp_path / "site" / link, encoding="utf-8", newline="") as file:
                downloads.append(list(csv.DictReader(file)))
    assert [len(d) for d in downloads] == [15, 15, 14]
    assert Counter(row["Author Name"] for d in downloads for row in d) == reported
    assert downloads[0][0]["Book Title"] == 'Book, "0"' and downloads[0][0]["Series"] == "-"
    assert sorted(p.name for p in (tmp_path / "site").iterdir() if not p.name.startswith(".")) == sorted({"index.html", *index.links})


def test_a_site_without_authors_opens(spark, tables, tmp_path):
    catalog, clean = tables
    dashboard.write_site(catalog, clean.where("false"), str(tmp_path / "site"))
    assert Page(tmp_path / "site" / "index.html").links == []
    assert dashboard.shown_books(spark, str(tmp_path / "site")).count() == 0
