"""Allow and block rules on URLs, by host suffix and path prefix.

A rule names a host and a path: it fits that host with all its subdomains where
the URL's path starts with the rule's. The longest fitting rule decides.

Each distinct URL is expanded into the (host suffix, path prefix) expressions
that could equal a rule: one for every shape, a number of host labels and a path
length, that the rules have. Expressions and rules meet in an equi-join on the
first characters of their digests; equal full digests confirm a hit. The number
of shapes is bounded by the lengths of rules, not by their count or the pages.

Repeated URLs are judged once. A URL without ``://`` and a null URL have an
empty host and path, which no rule fits. Of equally long rules the one with the
longer host wins, then a block. Input columns named like an added one are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_KEY_CHARS = 8


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, lower)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns host, path (starting with ``/``) and verdict
    (``allow`` or ``block``). Where no rule fits, ``rule`` is null and the
    verdict is ``default``.
    """
    labels = lambda host: F.size(F.split(host, r"\."))
    rules = rules.select(
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_chars"),
        F.col("verdict").alias("rule_verdict"),
        F.struct(labels(F.col("host")).alias("labels"), F.length("path").alias("chars")).alias("shape"),
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
    ).where("rule IS NOT NULL")
    shapes = [row.shape for row in rules.select("shape").distinct().collect()]
    literal = F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.chars).alias("chars")) for s in shapes])

    urls = pages.select(F.col(url).alias("_url")).distinct()
    parts = urls.select("_url", host_of(F.col("_url")).alias("_host"), path_of(F.col("_url")).alias("_path"))
    if shapes:
        fitting = parts.select("*", F.explode(literal).alias("shape")).where(
            (labels(F.col("_host")) >= F.col("shape.labels")) & (F.length("_path") >= F.col("shape.chars"))
        )
        expression = _digest(
            F.array_join(F.slice(F.split("_host", r"\."), -F.col("shape.labels"), F.col("shape.labels")), "."),
            F.substring("_path", F.lit(1), F.col("shape.chars")),
        )
        key = lambda digest: F.substring(digest, 1, DIGEST_KEY_CHARS)
        asked = fitting.withColumn("digest", expression).withColumn("key", key(F.col("digest")))
        hits = asked.join(rules.drop("shape").withColumn("key", key(F.col("rule_digest"))), "key").where(
            F.col("digest") == F.col("rule_digest")
        )
        order = F.struct(F.length("rule"), F.col("host_chars"), F.col("rule_verdict"))
        best = hits.groupBy("_url").agg(F.max(F.struct(order, "rule", "rule_verdict")).alias("best"))
        best = best.select("_url", "best.rule", F.col("best.rule_verdict").alias("verdict"))
    else:
        best = urls.limit(0).select("_url", F.lit("").alias("rule"), F.lit("").alias("verdict"))
    kept = pages.drop("host", "path", "rule", "verdict", "_url").withColumn("_url", F.col(url))
    return (
        kept.join(best, "_url", "left")
        .withColumns(
            {
                "host": host_of(F.col(url)),
                "path": path_of(F.col(url)),
                "verdict": F.coalesce("verdict", F.lit(default)),
            }
        )
        .select(*[c for c in kept.columns if c != "_url"], "host", "path", "rule", "verdict")
    )
