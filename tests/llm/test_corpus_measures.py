"""Token counts and source divergence against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from backshelf.llm import divergence, token_counts

ODD_TEXTS = [
    None, "", " ", "\n\t\x0b\x0c\r", "a", "It's we'll I'M 'S", "x" * 5000, "né né NÉ", "ΑΣ ΑΣ. Σ",
    " a b　c", "a\x1cb\x1d c\x85d", "<|endoftext|> a<|startoftext|>b < |endoftext|>", "１２ 12³ ½",
    "İstanbul ǅ ß ﬁ", "́ ́a", "中文字 한국어 हिन्दी", "👩‍👩‍👧 :-)", "don't\nDON'T", "﻿a \x00b \x7f",
]


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_token_counts_equal_the_tokenizer(spark, definition):
    rng = random.Random(3)
    signs = "abcXYZ é'.,!0１́ \n<|>Σσßñ中"
    texts = ODD_TEXTS + ["".join(rng.choices(signs, k=rng.randint(1, 300))) for _ in range(300)]
    docs = spark.createDataFrame([(n, t, "kept", 1) for n, t in enumerate(texts)], "doc_id long, text string, source string, n_tokens int")
    got = token_counts.count_tokens(docs, definition, sampled=40)
    assert got.columns == ["doc_id", "source", "n_bytes", "n_tokens"]
    whole = Tokenizer.from_str(definition)
    want = [(n, "kept", len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False))) for n, t in enumerate(texts)]
    assert sorted(map(tuple, got.collect())) == want
    assert token_counts.count_tokens(docs.where("false"), definition).count() == 0


def test_a_full_cache_starts_afresh(definition, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    lengths = token_counts.Lengths({b"the": 1}, token_counts.load_tokenizer(definition))
    words = [b"the", b"one", b"two", b"three", b"four", b"one"]
    assert [lengths[w] for w in words] == [1] * 6
    assert len(lengths) <= 3 and b"the" in lengths


def test_tokenizers_that_keep_white_space_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError, match="white space"):
            token_counts.load_tokenizer(file.read())


def plain_divergence(rows: list[tuple], listed: int) -> set[tuple]:
    """Every row of the result for rows of (lang, source, text), term by term."""
    holders, used, out = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter)), set()
    for lang, source, text in rows:
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        holders[lang or ""].update(set(found))
        used[lang or ""][source or ""].update(found)
    for lang, sources in used.items():
        kept = [term for term, held in holders[lang].items() if held >= 3]

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        own = {source: shares(counts) for source, counts in sources.items()}
        common = shares(sum(sources.values(), Counter()))
        apart = lambda p, q: (p - q) ** 2 // q
        for source, p in own.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            terms = [(-apart(p[t], common[t]), t.encode()) for t in kept if sources[source][t] and p[t] > common[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:listed])):
                out |= {(lang, source, part, item.decode(), -value, n) for n, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_divergence_equals_the_plain_version(spark, monkeypatch, small):
    if small:
        # Tasks write out early, terms meet in many slices and the lists are cut among ties.
        monkeypatch.setattr(divergence, "HELD_ENTRIES", 50)
        monkeypatch.setattr(divergence, "CELLS", 100)
        monkeypatch.setattr(divergence, "LISTED", 5)
    rng = random.Random(8)
    words = ["".join(rng.choices("abÀé", k=rng.choice([1, 2, 3, 4, 5, 8, 9, 16, 17, 40]))) for _ in range(250)]
    rows = [
        (rng.choice(["en", "fr", None, ""]), rng.choice(["hot", "hot", "s1", "s2", None]), " ".join(rng.choices(words, k=rng.randint(0, 60))))
        for _ in range(700)
    ]
    rows += [("en", "empty", None), ("en", "empty", " 12 "), ("de", "one", "Ein Wort"), ("de", "two", "noch eins"), ("la", "alone", "x")]
    rows += [("en", "copies", "Same-same WORDS_here")] * 5 + [("en", "long", "q" * 3000)] * 4 + [("en", "long", "q" * 2999)]
    docs = spark.createDataFrame([(*row, "extra") for row in rows], "lang string, source string, text string, term string").repartition(7)
    got = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_divergence(rows, divergence.LISTED)


def test_divergence_of_an_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
