"""Operators that look things up by hashes, pieces or prefixes, against versions that try everything.

All texts, notices and addresses here are made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from backshelf.llm import decontamination, license_scan, sharding, url_rules
from tests.llm import reference


def test_notices_equal_a_scan_of_all_templates(spark):
    rng = random.Random(11)
    # Prose in the words of licences, so that windows hold many shingles of other templates.
    legal = [w for _, notice in license_scan.HEADERS for w in notice.split()]
    prose = lambda n: " ".join(rng.choices(legal + ["river", "seven", "lamp"] * 20, k=n))

    def worn(notice: str) -> str:
        words = notice.split()
        for _ in range(rng.randint(0, len(words) // 12)):
            words[rng.randrange(len(words))] = rng.choice(["", "some", "other words"])
        return " ".join(words)

    texts = [f"{prose(rng.randint(0, 90))} {worn(notice)} {prose(rng.randint(0, 90))}" for _, notice in license_scan.NOTICES * 4]
    texts += [" ".join(worn(rng.choice(license_scan.HEADERS)[1]) for _ in range(6)) for _ in range(20)]
    texts += ["", None, "license", prose(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    got = sorted((r.doc_id, r.start, r.license) for r in license_scan.find_licenses(docs).collect())
    want = [(n, *found) for n, text in enumerate(texts) for found in reference.licenses(text, license_scan.NOTICES)]
    assert got == want and len(want) > len(license_scan.NOTICES) * 2


def test_every_notice_meets_its_window(spark):
    """The share of common shingles that the stated chance of retrieval rests on."""
    docs = spark.createDataFrame([], "doc_id long, text string")
    sizes = license_scan._template_table(docs, license_scan.NOTICES).select("size", "reach").distinct().collect()
    for size, reach in sizes:
        held = license_scan.LEAST_CONTAINED * size
        assert 1 - (1 - held / (size + 1.5 * reach - held)) ** license_scan.BANDS > 0.999


def test_verdicts_equal_a_scan_of_all_rules(spark):
    rng = random.Random(12)
    hosts = ["com", "a.com", "b.a.com", "xa.com", "org", "b.org", "A.Com", ""]
    path = lambda: "".join(rng.choices(["/", "a", "b", "/a", "é", "/a/b"], k=rng.randint(0, 5)))
    urls = [f"{rng.choice(['http', 'ftp', ''])}://{rng.choice(hosts)}{rng.choice(['/', ''])}{path()}{rng.choice(['', '?/a', '#://b.org/'])}" for _ in range(600)]
    urls += [None, "", "a.com/a", "://", "http:///a"]
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h in hosts[:6] for p in ["/", "/a", "/a/b", "/" + path()]}.values())
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    judged = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), table).collect()
    assert len(judged) == len(urls)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged} == {u: reference.url_verdict(u, rules) for u in urls}


def test_leaks_equal_the_edit_distance_to_every_part(spark, monkeypatch):
    rng = random.Random(13)
    prose = lambda n: "".join(rng.choices("abcde ", k=n)).strip() or "a"
    items = {n: " ".join(prose(rng.choice([15, 45, 80])).split()) for n in range(12)}

    def edited(item: str) -> str:
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(item))
            item = item[:at] + rng.choice(["", "x", item[at] + "y"]) + item[at + 1 :]
        return item

    texts = [f"{prose(30)} {edited(rng.choice(items))} {prose(30)} {edited(rng.choice(items))}" for _ in range(80)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = {n: reference.leaks(text, items) for n, text in enumerate(texts)}
    for chars in (1_000_000, 200):
        # With few characters to a block, the items take several passes.
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", chars)
        found = decontamination.find_leaks(docs, table).collect()
        assert {r.doc_id: {x.item_id: x.distance for x in r.leaks} for r in found} == want


def test_shards_equal_a_plain_split(spark):
    rng = random.Random(14)
    rows = [(n, "x" * rng.choice([0, 3, 40, 400, 5000]), f"s{n % 3}") for n in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    bits = F.lpad(F.bin(F.xxhash64(*docs.columns)), 64, "0").alias("bits")
    sharded = sharding.assign_shards(docs, 6000).select("*", bits).collect()
    assert {r.bits: r.shard for r in sharded} == reference.shards({r.bits: len(r.text) for r in sharded}, 6000)
