"""Lines that stand earlier in the corpus, exactly or within one edit.

With an edit threshold of one, a line cut into two segments shares one of them,
unchanged, with any line that near. Segments are indexed by the line's length,
their number and their content; a line probes the index of its own length and of
the length below, so insertions and deletions meet too. Lines that share nothing
are done after this step, which sees hashes only.

The others are cut more finely: two lines within one edit agree outside a single
one of ``FINE`` segments, and then outside a single character of it. Lines that
agree outside one character are within one edit by construction, so each looks
up the earliest line of its kind: thousands of variants of one line cost a row
each and no pairs. The banded edit distance confirms every match at the end.

A line is dropped when an equal line, or for lines of ``LEAST_CHARS`` characters
and more a near one, comes earlier by (doc_id, line number); null ids come last.
Lines without a word always stay. Rows equal in id and text count as one document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backshelf.llm.words import set_aside
from backshelf.session import shared_dir

LEAST_CHARS = 32
SEGMENTS = 2
FINE = 16


def _outside(line: Column, length: Column, start: Column, end: Column) -> tuple[Column, Column]:
    """What a line of ``length`` characters, or one longer, holds before ``start`` and after ``end``."""
    chars = F.length(line)
    return F.substring(line, F.lit(1), start), F.substring(line, chars - (length - end) + 1, length - end)


def _segment_keys(line: Column, segments: int) -> Column:
    """For its own length and the one below, a hash of all but one segment, for each segment."""

    def key(shorter: int, n: int) -> Column:
        length = F.length(line) - shorter
        start, end = (F.floor(length * k / segments).cast("int") for k in (n, n + 1))
        return F.struct(
            F.xxhash64(length, F.lit(n), *_outside(line, length, start, end)).alias("key"),
            F.lit(shorter).alias("shorter"),
            F.lit(n).alias("segment"),
        )

    return F.array(*[key(shorter, n) for shorter in (0, 1) for n in range(segments)])


def _shared(keyed: DataFrame) -> DataFrame:
    """Rows of (line_key, key, ...) whose key another line has too."""
    shared = keyed.groupBy("key").agg(F.min("line_key").alias("a"), F.max("line_key").alias("b")).where("a != b")
    return keyed.join(shared.select("key"), "key", "left_semi")


def _near_earlier(lines: DataFrame) -> DataFrame:
    """(line_key, match): an earlier line within one edit, for lines (line_key, line, first) that have one."""
    fine = _shared(lines.select("line_key", F.inline(_segment_keys(F.col("line"), FINE))))
    places = lines.join(fine, "line_key").select("line_key", "line", "first", "shorter", "segment")
    length = F.length("line") - F.col("shorter")
    start, end = (F.floor(length * (F.col("segment") + k) / FINE).cast("int") for k in (0, 1))
    spots = places.select("*", F.explode(F.sequence(start, end)).alias("spot")).where(F.col("spot") < F.length("line"))
    cut = F.xxhash64(F.concat(F.substring("line", F.lit(1), F.col("spot")), F.expr("substring(line, spot + 2)")))
    # Equal but for the character at one spot; or equal to a whole line once that character is out.
    replaced = spots.where("shorter = 0").select("line_key", "first", F.xxhash64(cut, "spot").alias("key"))
    removed = spots.where("shorter = 1").select("line_key", "first", cut.alias("key"))
    whole = lines.select("line_key", "first", F.xxhash64("line").alias("key"))

    def earliest(from_: DataFrame, to: DataFrame) -> DataFrame:
        best = to.groupBy("key").agg(F.min(F.struct("first", "line_key")).alias("best"))
        return from_.join(best, "key").where(F.col("best.first") < F.col("first")).select("line_key", "best")

    found = earliest(replaced, replaced).unionByName(earliest(removed, whole)).unionByName(earliest(whole, removed))
    return found.groupBy("line_key").agg(F.min("best").alias("best")).select("line_key", F.col("best.line_key").alias("match"))


def find_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, dropped): for each distinct document that loses lines, their numbers from 0.

    ``row`` is the hash of id and text.
    """
    shared_dir(docs.sparkSession)
    order = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.col("row"), F.col("number"))
    # Hashed before the lines part, once for each document.
    marked = docs.select(doc_id, text, F.xxhash64(doc_id, text).alias("row"))
    lines = (
        marked.select(doc_id, "row", F.posexplode(F.split(text, "\n")).alias("number", "line"))
        .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
        .select(F.xxhash64("line").alias("line_key"), order.alias("first"), "line")
    )
    long_ = F.length("line") >= LEAST_CHARS
    keys = F.when(long_, F.transform(_segment_keys(F.col("line"), SEGMENTS), lambda k: k["key"]))
    places = lines.select("line_key", "first", keys.alias("keys"))
    distinct = places.groupBy("line_key").agg(F.min("first").alias("first"), F.first("keys").alias("keys")).checkpoint()
    close = _shared(distinct.select("line_key", F.explode("keys").alias("key"))).select("line_key").distinct()
    texts = (
        lines.join(close, "line_key", "left_semi")
        .groupBy("line_key")
        .agg(F.min("first").alias("first"), F.first("line").alias("line"))
        .checkpoint()
    )
    near = _near_earlier(texts)
    line_of = texts.select("line_key", "line")
    confirmed = (
        near.join(line_of, "line_key")
        .join(line_of.select(F.col("line_key").alias("match"), F.col("line").alias("other")), "match")
        .where(F.levenshtein("line", "other", 1) >= 0)
        .select("line_key", F.lit(True).alias("near"))
    )
    kept = distinct.select("line_key", F.col("first").alias("kept")).join(confirmed, "line_key", "left")
    dropped = places.select("line_key", "first").join(kept, "line_key").where("near OR first != kept")
    return dropped.groupBy("first.row").agg(F.collect_set("first.number").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with its text less the repeated lines, and their count as ``n_dropped_lines``."""
    found = find_repeated_lines(docs, doc_id, text)

    def cut(rows: DataFrame, name: Callable[[str], str]) -> DataFrame:
        body = name(text)
        stays = F.filter(F.split(body, "\n"), lambda _, n: ~F.array_contains("dropped", n))
        marked = rows.withColumn("row", F.xxhash64(name(doc_id), body)).join(found, "row", "left")
        return marked.withColumns(
            {
                body: F.when(F.col("dropped").isNull(), F.col(body)).otherwise(F.array_join(stays, "\n")),
                "n_dropped_lines": F.coalesce(F.size("dropped"), F.lit(0)),
            }
        )

    return set_aside(docs, cut, "n_dropped_lines")
