"""Each stage of the corpus pipeline over rows that strain it. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"
RNG = random.Random(4)
WORDS = ["".join(RNG.choices("abcdefghilmnorstu", k=RNG.randint(2, 9))) for _ in range(900)]


def prose(words: int) -> str:
    return " ".join(RNG.choices(WORDS, k=words))


LEAK, CLEAN = prose(30), [prose(60) for _ in range(12)]
TEXTS = {n: text for n, text in enumerate(CLEAN)} | {
    20: CLEAN[0], 21: CLEAN[1] + " end", 22: f"{prose(40)} {LEAK} {prose(10)}", 23: f"{prose(50)}\n{CLEAN[2]}\n{prose(40)}",
    30: None, 31: "", 32: " \n ", 33: "short text", 34: "again " * 200, 35: prose(40_000),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, LEAK), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(n, text, f"host{n % 3}" if n % 5 else None, None, len(text or "")) for n, text in TEXTS.items()]
    rows += [(0, CLEAN[0], None, None, len(CLEAN[0])), (None, CLEAN[5], "host1", "en", 1)]
    return folder, spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def kept(stage, spark, docs, folder) -> dict:
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return {r.doc_id: r.text for r in out.collect()}


def test_quality_rules_keep_sound_documents(spark, tables):
    texts = kept(corpus_pipeline.quality_rules, spark, tables[1], tables[0])
    assert set(texts) == {*range(12), 20, 21, 22, 23, 35, None}
    assert texts[3] == CLEAN[3]


def test_line_dedup_takes_repeated_lines_only(spark, tables):
    texts = kept(corpus_pipeline.line_dedup, spark, tables[1], tables[0])
    assert set(texts) == {*TEXTS, None}
    assert texts[2] == CLEAN[2] and texts[23] == TEXTS[23].replace(f"{CLEAN[2]}\n", "")
    assert texts[20] == "" and texts[30] is None and texts[35] == TEXTS[35]


def test_near_copies_leave_one_of_each_group(spark, tables):
    texts = kept(corpus_pipeline.near_copies, spark, tables[1], tables[0])
    assert {*range(12), 22, 23, 33, 34, 35} <= set(texts) and not {20, None} & set(texts)
    # Null, empty and blank texts are alike.
    assert len({30, 31, 32} & set(texts)) == 1


def test_decontamination_drops_documents_with_items(spark, tables):
    assert set(kept(corpus_pipeline.decontamination, spark, tables[1], tables[0])) == {*TEXTS, None} - {22}


def test_tokens_give_the_text_back(spark, tables):
    rows = corpus_pipeline.tokens(spark, tables[1], tables[0]).collect()
    assert len(rows) == len(TEXTS) + 2 and all(r.exact for r in rows)
    assert {r.doc_id: r.n_tokens for r in rows}[30] == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, tables, name, stage):
    assert stage(spark, tables[1].where("false"), tables[0]).count() == 0
