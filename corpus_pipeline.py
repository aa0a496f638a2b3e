"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns the documents it keeps. ``run`` writes each
stage's result to the shared folder and reads it back for the next, so that a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backshelf.llm.byte_bpe import decode, encode, read_ranks
from backshelf.llm.decontamination import find_leaks
from backshelf.llm.line_dedup import drop_repeated_lines
from backshelf.llm.quality_rules import judge_quality
from backshelf.llm.queries import ranks_path
from backshelf.llm.simhash import keep_first_copies
from backshelf.session import run_dir


def _with_text(docs: DataFrame, changed: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` with another text, counted anew."""
    return changed.withColumn("text", F.col(text)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their host repeats everywhere."""
    return _with_text(docs, judge_quality(docs).where("kept"), "clean_text")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that stand earlier in the corpus."""
    return _with_text(docs, drop_repeated_lines(docs), "text")


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that of the smallest id."""
    return keep_first_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return leaks.where(F.size("leaks") == 0).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text."""
    ranks = read_ranks(ranks_path())
    decoded = decode(encode(docs.select("doc_id", "source", "lang", "text"), ranks), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "source", "lang", F.size("token_ids").alias("n_tokens"), "token_ids", same.alias("exact"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
