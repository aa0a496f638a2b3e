"""The corpus operators over a folder of tables: ``documents``, ``pages`` and ``benchmark``.

Each function takes the session and the folder, applies one operator with its
production settings to the whole table, and returns its result as flat columns.
Texts and id lists are given as SHA-256 digests where a row would else be large.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backshelf.llm.byte_bpe import decode, encode, read_ranks
from backshelf.llm.decontamination import find_leaks
from backshelf.llm.divergence import source_divergence as diverging_sources
from backshelf.llm.license_scan import find_licenses
from backshelf.llm.line_dedup import drop_repeated_lines
from backshelf.llm.personal_data import STRICT_KINDS, find_personal_data
from backshelf.llm.quality_rules import STATISTICS, judge_quality
from backshelf.llm.sharding import assign_shards
from backshelf.llm.simhash import group_near_copies
from backshelf.llm.substring_dedup import remove_repeats
from backshelf.llm.token_counts import count_tokens
from backshelf.llm.url_rules import judge_urls

SHARD_BYTES = 32 * 1024 * 1024
#: Tokens that fit a model's context.
MOST_TOKENS = 2048

#: Host, path and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def ranks_path() -> str:
    """The rank file in the folder that the environment names for tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard, with the bytes of the document's text and of the whole shard."""
    docs = _table(spark, tables_dir, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)))
    return assign_shards(docs, SHARD_BYTES).select("doc_id", "shard", "n_bytes", "shard_bytes")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each strict kind of personal data, a digest of those spans, and all spans."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))
    strict = F.filter("spans", lambda s: s["kind"].isin(STRICT_KINDS))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in STRICT_KINDS],
        _sha256(listed(strict)).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's token count, and digests of its token ids and of the text decoded from them."""
    ranks = read_ranks(ranks_path())
    decoded = decode(encode(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's host and path, the rule that decides on it, and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words, those in passages that stand earlier in the corpus, and a digest of the rest."""
    cut = remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept_text")).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each benchmark item in each document that holds it, with its edit distance there."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, _table(spark, tables_dir, "benchmark"))
    return leaks.select("doc_id", F.inline("leaks"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's statistics, whether the base rules fail it, and whether it is kept."""
    return judge_quality(_table(spark, tables_dir, "documents")).select("doc_id", *STATISTICS, "base_failed", "kept")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each licence notice in a document."""
    return find_licenses(_table(spark, tables_dir, "documents")).select("doc_id", "start", "license", "contained")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's count of repeated lines and a digest of its text without them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_dropped_lines", _sha256(F.col("text")).alias("kept_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near copies."""
    groups = group_near_copies(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it has more than fit a model's context."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        counted = count_tokens(_table(spark, tables_dir, "documents").select("doc_id", "text"), file.read())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MOST_TOKENS).alias("over_limit"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each language's sources differ, by pair of sources and by leading terms."""
    return diverging_sources(_table(spark, tables_dir, "documents"))
