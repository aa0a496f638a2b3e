"""Page audits and pending fetches equal those of plain Python loops over the same tables."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from backshelf.functions import html as page_reader
from backshelf.operators import extract as ex
from backshelf.operators import roster as ros
from backshelf.sources import tables
from tests.compare import spark_rows

BASE = "https://books.example.com"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audit_matches_plain_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    if not os.path.exists(f"{folder}/landed_pages.parquet"):
        pytest.skip(f"no tables in {folder}")
    want = Counter()
    for p in pq.read_table(f"{folder}/landed_pages.parquet").to_pylist():
        if p["status"] >= 400 or p["html"] is None:
            continue
        boxes = page_reader.book_containers(page_reader.parse(p["html"]))
        first = boxes[0] if boxes else None
        grey = tuple(page_reader.book_record(first)[2]) if first is not None else None
        dates = tuple(re.findall(r"([A-Za-z]+\s+\d{1,2},\s+\d{4})", first.text())) if first is not None else None
        want[(p["url"], len(boxes), grey, dates)] += 1
    got = spark_rows(ex.audit_pages(tables.landed_pages(spark, folder)))
    assert got == want


def python_pending_fetches(folder: str) -> Counter:
    roster = pq.read_table(f"{folder}/roster.parquet").to_pylist()
    stored = {r["author"] for r in pq.read_table(f"{folder}/backlist.parquet", columns=["author"]).to_pylist()}
    pages = {p["url"]: p for p in pq.read_table(f"{folder}/landed_pages.parquet").to_pylist()}

    def status(url):
        page = pages.get(url)
        if page is None:
            return "missing"
        return "http_error" if page["status"] >= 400 else "ok"

    out = Counter()
    for r in roster:
        name = r["author_name"]
        if name is None or name.strip() == "" or name.strip().lower() == "nan" or name.strip() in stored:
            continue
        name = name.strip()
        pens = [x.strip() for x in (r["other_names"] or "").split(",") if x.strip()]
        for alias_pos, alias in enumerate([name, *pens]):
            url = f"{BASE}/search?q={alias.replace(' ', '+')}&search_type=authors"
            found = status(url)
            if found != "ok":
                out[(r["roster_pos"], alias_pos, "search", url, found)] += 1
                continue
            html = pages[url]["html"]
            author_url = page_reader.author_href(page_reader.parse(html)) if html is not None else None
            if author_url is not None and author_url.startswith("/"):
                author_url = BASE + author_url
            if author_url is not None and status(author_url) != "ok":
                out[(r["roster_pos"], alias_pos, "author", author_url, status(author_url))] += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pending_fetches_match_plain_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    if not os.path.exists(f"{folder}/landed_pages.parquet"):
        pytest.skip(f"no tables in {folder}")
    pending = ros.pending_authors(ros.clean_roster(tables.roster(spark, folder)), tables.backlist(spark, folder))
    got = spark_rows(ex.pending_fetches(ros.expand_aliases(pending), tables.landed_pages(spark, folder)))
    assert got == python_pending_fetches(folder)
