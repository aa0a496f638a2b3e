"""Each corpus operator against its plain Python version, over small documents that the tests build.

All texts, addresses, card numbers and account numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from backshelf.llm import byte_bpe, decontamination, license_scan, line_dedup, personal_data
from backshelf.llm import quality_rules, sharding, simhash, substring_dedup, url_rules
from tests.llm import reference

SCHEMA = "doc_id long, text string, source string, lang string"


def made_up_texts(seed: int = 5) -> list[str | None]:
    """Prose of few words, with copies, near copies, shared passages, repeats and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, line = prose(60), prose(14)
    texts = ["\n".join(prose(rng.randint(1, 40)) for _ in range(rng.randint(1, 5))) for _ in range(30)]
    texts += [f"{prose(9)} {passage} {prose(n)}" for n in range(12)]
    texts += [f"{passage[:90]}\n{line}\n{prose(25)}" for _ in range(6)]
    texts += texts[:4] + [texts[5] + " end", texts[6].replace("a", "o", 1), texts[7].upper()]
    texts += [f"{line[:k]}x{line[k:]}" for k in range(0, 40, 5)] + [f"{line[:k]}y{line[k + 1:]}" for k in (3, 30, 30, 50)]
    texts += [(prose(8) + " ") * 9, "word " * 300, "x" * 30_000, (prose(30) + "\n") * 40]
    return texts + ["", None, " \t\n\r\x0b\f ", "\n\n", "   ", "a", None]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [(n, text, f"host{n % 3}", None) for n, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns: str) -> dict:
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


# Repeated passages


def test_repeated_passages(docs, rows):
    want = reference.kept_words([r[:2] for r in rows])
    assert by_id(substring_dedup.remove_repeats(docs), "n_words", "n_removed", "kept_text") == want
    assert sum(w[1] for w in want.values()) > 500


def test_repeated_passages_of_equal_rows_and_null_ids(spark):
    text = " ".join(f"w{n}" for n in range(30))
    found = spark.createDataFrame([(3, text, "a", ""), (3, text, "a", ""), (None, text, "a", "")], SCHEMA)
    removed = sorted((r.doc_id is None, r.n_removed) for r in substring_dedup.remove_repeats(found).collect())
    assert removed == [(False, 30), (False, 30), (True, 0)]


def test_equal_rows_do_not_remove_each_other(spark):
    text = " ".join(f"w{n}" for n in range(30))
    twice = spark.createDataFrame([(3, text, "a", "")] * 2, SCHEMA).coalesce(1)
    assert [r.n_removed for r in substring_dedup.remove_repeats(twice).collect()] == [0, 0]


# Quality rules


def test_text_statistics(docs, rows):
    want = {r[0]: reference.statistics(r[1]) for r in rows}
    assert by_id(quality_rules.judge_quality(docs), *quality_rules.STATISTICS) == want


def test_boilerplate_lines_and_depleted_documents(spark):
    prose = lambda n: " ".join(f"v{n}x{k}" for k in range(25))
    menu = "Home  News\tAbout " + " ".join(f"item{k}" for k in range(20))
    rows = [(n, f"{menu}\n{prose(n)}", "a", "") for n in range(6)] + [(90, f"{menu.upper()}\nhi", "a", "")]
    rows += [(91, menu, "b", ""), (92, prose(7), None, ""), (93, prose(7), None, "")]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA), line_limit=5)
    got = by_id(judged, "kept", "clean_text")
    assert got[0] == (True, prose(0))
    assert got[90] == (False, "hi")
    assert got[91] == (True, menu) and got[92] == (True, prose(7))


def test_copies_do_not_make_boilerplate(spark):
    text = " ".join(f"w{k}" for k in range(40))
    copies = spark.createDataFrame([(n, text, "a", "") for n in range(20)], SCHEMA)
    assert quality_rules.judge_quality(copies, line_limit=5).where("kept").count() == 20


def test_verdicts_do_not_depend_on_the_size_of_the_table(spark):
    prose = lambda n, size: " ".join(f"v{n}x{k}" for k in range(size))
    menu, common = prose("menu", 60), prose("common", 60)

    def page(n: int) -> str:
        # A tenth of the pages is little but the menu; one in fifty shares a line that is no boilerplate.
        top = menu if n % 10 == 0 else common if n % 50 == 1 else prose(f"own{n}", 60)
        return f"{top}\n{prose(n, 5)}"

    def verdicts(pages: int) -> dict:
        table = spark.createDataFrame([(n, page(n), "a", "") for n in range(pages)], SCHEMA)
        return by_id(quality_rules.judge_quality(table), "kept", "clean_text")

    small, large = verdicts(600), verdicts(6000)
    assert small == {n: large[n] for n in small}
    assert {n for n, (kept, _) in small.items() if not kept} == set(range(0, 600, 10))


# Near copies


def test_fingerprints_and_groups(docs, rows):
    prints = {r[0]: reference.fingerprint(r[1]) for r in rows}
    groups = reference.components(prints)
    want = {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert by_id(simhash.group_near_copies(docs), "fingerprint", "component_id") == want


def test_links_join_all_close_fingerprints(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    prints = {n: centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for n in range(1500)}
    prints |= {2000 + n: rng.getrandbits(64) for n in range(200)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in set(prints.values())]
    frame = spark.createDataFrame(signed, "_fingerprint long")
    links = simhash.near_links(frame).collect()
    label: dict = {}

    def root(x):
        while label.get(x, x) != x:
            x = label[x]
        return x

    for a, b in links:
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
        label[root(a)] = root(b)
    groups = len({root(p) for (p,) in signed})
    assert groups == len(set(reference.components(dict(enumerate(p % (1 << 64) for (p,) in signed))).values()))


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(5, text, "a", ""), (2, text, "b", ""), (2, text, "b", ""), (None, text, "c", ""), (9, "else " * 9, "d", "")]
    kept = simhash.keep_first_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.source) for r in kept) == [(2, "b"), (9, "d")]


# Repeated lines


def test_repeated_lines(docs, rows):
    dropped = reference.dropped_lines([r[:2] for r in rows])
    assert by_id(line_dedup.drop_repeated_lines(docs), "n_dropped_lines") == {i: (len(d),) for i, d in dropped.items()}


def test_lines_within_one_edit(spark):
    rng = random.Random(8)
    base = "".join(rng.choices("ab cd", k=45))
    lines = [base]
    for _ in range(150):
        k, line = rng.randrange(45), rng.choice(lines)
        lines.append(rng.choice([line[:k] + line[k + 1 :], line[:k] + "z" + line[k:], line[:k] + "y" + line[k + 1 :]]))
    rng.shuffle(lines)
    rows = [(n, line, "a", "") for n, line in enumerate(lines)]
    got = by_id(line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)), "text")
    want = reference.dropped_lines([r[:2] for r in rows])
    assert {i for i, (text,) in got.items() if text == ""} == {i for i, numbers in want.items() if numbers}


# Benchmark leaks


def test_leaks(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards brew a very strong potion."
    texts = [f"before {item} after", item.upper().replace(" ", "\n"), item.replace("seven", "sevn"), item[:60], "", None]
    docs = spark.createDataFrame([(n, t, "a", "") for n, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(7, item), (8, None), (9, " "), (10, "Some other question altogether?")], "item_id long, text string")
    found = {r.doc_id: [(x.item_id, x.distance) for x in r.leaks] for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {0: [(7, 0)], 1: [(7, 0)], 2: [(7, 1)], 3: [], 4: [], 5: []}
    assert decontamination.find_leaks(docs, items.limit(0)).where("size(leaks) > 0").count() == 0


def test_bit_parallel_distance():
    rng = random.Random(1)
    for _ in range(150):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        want = min(reference.edit_distance(item, text[i:j]) for i in range(len(text) + 1) for j in range(i, len(text) + 1))
        assert decontamination.best_match(item, text)[0] == want


# Byte-level BPE


def test_tokens_equal_the_tiktoken_library(docs, rows):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(docs, ranks)
    decoded = byte_bpe.decode(encoded, ranks)
    got = by_id(decoded, "token_ids", "decoded")
    want = {r[0]: (encoding.encode_ordinary(r[1] or ""), bytearray((r[1] or "").encode())) for r in rows}
    assert got == want


def test_long_and_short_words_merge_alike():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rng = random.Random(2)
    for _ in range(300):
        word = "".join(rng.choices("etaoinshrdé0", k=rng.randint(1, 60))).encode()
        assert byte_bpe._merge_short(word, ranks) == byte_bpe._merge_long(word, ranks)


# Personal data


def test_strict_kinds():
    rng = random.Random(4)
    texts = ["".join(rng.choices("12a.@+- (", k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["mail bo.b@x.example.org, 10.0.0.1 and 10.0.0.256", "4111 1111 1111 1111", "+44 (20) 7946 0958.", "1" * 5000]
    for text in texts:
        strict = [s[:3] for s in personal_data.find_spans(text) if s[0] in personal_data.STRICT_KINDS]
        assert strict == reference.spans(text), text


def test_scored_kinds_need_a_checksum_or_context():
    kinds = lambda text: [s[0] for s in personal_data.find_spans(text)]
    assert kinds("Account GB82 WEST 1234 5698 7654 32 is hers") == ["iban"]
    assert kinds("Account GB83 WEST 1234 5698 7654 32 is hers") == []
    assert kinds("call me: 555-123-4567") == ["phone_local"]
    assert kinds("order 555-123-4567") == []
    assert kinds("write to jo [at] mail [dot] example") == ["email_spelled"]


def test_personal_data_column(docs, rows):
    assert by_id(personal_data.find_personal_data(docs), "spans")[len(rows) - 1] == ([],)


# URL rules


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/fr/", "allow"), ("a.com", "/fr/x", "block")]
    urls = {
        "https://www.Example.ORG/es/1?q#f": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://b.a.com/fr/xyz": ("b.a.com", "/fr/xyz", "a.com/fr/x", "block"),
        "http://x.com?/fr/": ("x.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "other") for u in [*urls, "no scheme"]], "url string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    judged = url_rules.judge_urls(pages, table).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged} == urls and len(judged) == 8
    assert {r.verdict for r in url_rules.judge_urls(pages, table.limit(0), default="block").collect()} == {"block"}


# Licence notices


def test_license_notices(spark):
    filler = " ".join(f"w{k}" for k in range(50))
    texts = [
        f"{filler} This work is licensed under the\nGNU General Public License, Version 3. {filler}",
        f"LICENSED under the Apache License, version 2.0! {filler} All rights reserved.",
        filler, "", None, "the license of the public is under the work",
    ]
    docs = spark.createDataFrame([(n, t, "a", "") for n, t in enumerate(texts)], SCHEMA)
    found = sorted((r.doc_id, r.start, r.license) for r in license_scan.find_licenses(docs.union(docs)).collect())
    assert found == [(0, 50, "GPL-3.0"), (1, 0, "Apache-2.0"), (1, 58, "LicenseRef-all-rights-reserved")]


def licenses_in(spark, texts: list[str]) -> list[list[str]]:
    docs = spark.createDataFrame([(n, t, "a", "") for n, t in enumerate(texts)], SCHEMA)
    found = sorted((r.doc_id, r.start, r.license) for r in license_scan.find_licenses(docs).collect())
    return [[name for doc_id, _, name in found if doc_id == n] for n in range(len(texts))]


def test_neighbouring_notices_all_stay(spark):
    mit, bsd = "Released under the MIT License.", "Released under the BSD 3-Clause License."
    names = ["MIT", "BSD-3-Clause"]
    assert licenses_in(spark, [f"{mit} {bsd}", f"{bsd}\n{mit}", f"{mit} {mit}"]) == [names, names[::-1], ["MIT", "MIT"]]


def test_headers_and_full_texts(spark):
    full = dict(license_scan.NOTICES[len(license_scan.HEADERS) :])
    header = (
        "# frob is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public"
        " License as published by\n# the Free Software Foundation; either version {} of the License, or\n"
        "# (at your option) any later version."
    )
    # Written as projects do: with names of their own, older wording and comment marks.
    bsd = full["BSD-2-Clause"].replace("COPYRIGHT HOLDERS AND CONTRIBUTORS", "FROB AUTHORS").replace("1.", " *")
    isc = full["ISC"].replace("and/or distribute", "and distribute")
    texts = [header.format("", 3), header.format("", 2), header.format("Lesser ", "2.1"), bsd, isc]
    assert licenses_in(spark, texts) == [["GPL-3.0"], ["GPL-2.0"], ["LGPL-2.1"], ["BSD-2-Clause"], ["ISC"]]
    assert licenses_in(spark, [*full.values()]) == [[name] for name in full]


# Shards


def test_shards_fit_and_split_only_what_is_too_large(spark, rows):
    more = rows + [(900 + n, "same" * 50, "a", "") for n in range(3)] + [(999, "equal" * 20, "a", "")] * 40
    limit = 1500
    sharded = sharding.assign_shards(spark.createDataFrame(more, SCHEMA), limit).collect()
    assert len(sharded) == len(more)
    shards: dict = {}
    for r in sharded:
        shards.setdefault(r.shard, []).append((len((r.text or "").encode()), r.shard_bytes))
    for name, held in shards.items():
        total = sum(size for size, _ in held)
        assert {said for _, said in held} == {total}
        assert total <= limit or len(held) == 1
        sibling = name[:-1] + ("1" if name[-1] == "0" else "0")
        if "." not in name and sibling in shards:
            assert total + sum(size for size, _ in shards[sibling]) > limit


def test_written_shards(docs, tmp_path):
    sharded = sharding.assign_shards(docs, 20_000)
    sharding.write_shards(sharded, f"{tmp_path}/shards")
    assert docs.sparkSession.read.parquet(f"{tmp_path}/shards").count() == docs.count()


# Empty tables and columns named like those that operators add


def operators():
    ranks = {bytes([n]): n for n in range(256)}
    return [
        lambda d: substring_dedup.remove_repeats(d),
        lambda d: quality_rules.judge_quality(d),
        lambda d: simhash.group_near_copies(d),
        lambda d: simhash.keep_first_copies(d),
        lambda d: line_dedup.drop_repeated_lines(d),
        lambda d: decontamination.find_leaks(d, d.selectExpr("doc_id AS item_id", "text")),
        lambda d: byte_bpe.decode(byte_bpe.encode(d, ranks), ranks),
        lambda d: personal_data.find_personal_data(d),
        lambda d: license_scan.find_licenses(d),
        lambda d: sharding.assign_shards(d, 1000),
    ]


@pytest.mark.parametrize("number", range(10))
def test_empty_tables_and_clashing_names(empty, docs, number):
    apply = operators()[number]
    assert apply(empty).count() == 0
    names = ["id", "row", "line", "number", "first", "kept", "spans", "leaks", "shard", "token_ids", "n_words", "repeats", "component"]
    clashing = docs.limit(6).withColumns({name: F.lit("own") for name in names})
    assert apply(clashing).count() == apply(docs.limit(6)).count()


HELPERS = ["cell", "_hash", "_bytes", "_id", "_row", "_lines", "_found", "_content", "_dropped", "id", "row", "dropped", "in0", "in1"]


@pytest.mark.parametrize(
    "apply", [lambda d: sharding.assign_shards(d, 1000), substring_dedup.remove_repeats, quality_rules.judge_quality, line_dedup.drop_repeated_lines]
)
def test_input_columns_come_back_unchanged(docs, apply):
    own = docs.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in HELPERS])
    got = apply(own)
    assert got.columns[: len(own.columns)] == own.columns
    assert got.count() == own.count()
    assert got.where(" OR ".join(f"`{name}` IS DISTINCT FROM concat('{name} ', doc_id)" for name in HELPERS)).count() == 0
