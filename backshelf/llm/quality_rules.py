"""Quality rules: repetition inside a text, and lines that a whole host repeats.

Per document, word and line statistics are column expressions. Across documents,
every line is normalised (lower case, single spaces) and hashed with its host;
a line is boilerplate when more than the share ``line_share`` of the host's
distinct documents hold it, and more than ``line_limit`` of them. The share keeps
verdicts the same however large the host is; the limit spares small hosts, where
two or three documents are a large share. Boilerplate lines are taken out, and a document that keeps less
than ``least_kept`` of its characters is rejected as depleted.

Exact copies of a document count once, so a group of copies does not turn its
own lines into boilerplate. Only hashes are shuffled to count lines: one row for
each distinct line of a document, aggregated before the exchange. A document's
boilerplate is found by its content, so repeated rows get equal verdicts.

Null and empty texts have no words and fail the length rule. Null hosts form a
host of their own. Columns of the input named like an added one are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backshelf.llm.words import let, set_aside, words
from backshelf.session import shared_dir

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
LINE_SHARE = 0.05
LINE_LIMIT = 5
LEAST_KEPT = 0.3

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _window_hashes(hashes: Column) -> Column:
    """A hash of each run of REPEAT_WINDOW consecutive words, given the words' hashes."""
    last = F.size(hashes) - REPEAT_WINDOW
    window = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(REPEAT_WINDOW)])
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window)).otherwise(
        F.array().cast("array<bigint>")
    )


def _words_in_repeats(windows: Column) -> Column:
    """Number of words that lie in a window found twice or more."""

    def repeated_starts(ordered: Column) -> Column:
        same = lambda w, other: w["hash"] == F.get(ordered, other)["hash"]
        return F.filter(ordered, lambda w, i: F.coalesce(same(w, i - 1), F.lit(False)) | same(w, i + 1))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    starts = F.sort_array(F.transform(let(ordered, repeated_starts), lambda w: w["start"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("covered"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda seen, start: F.struct(
            (seen["covered"] + F.least(F.lit(REPEAT_WINDOW), start - seen["last"])).alias("covered"),
            start.alias("last"),
        ),
        lambda seen: seen["covered"],
    )


def _statistics(text: Column) -> Column:
    """All STATISTICS of a text as one struct, each step computed once wherever a filter moves the expression."""
    body = F.coalesce(text, F.lit(""))
    full_lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeats = lambda windows: F.when(
        F.size(windows) > F.size(F.array_distinct(windows)), _words_in_repeats(windows)
    ).otherwise(F.lit(0))
    hashes = lambda found: F.transform(found, lambda word: F.xxhash64(word))
    values = lambda found: [
        F.size(found),
        F.length(F.array_join(found, "")),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")),
        let(full_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        let(let(hashes(found), _window_hashes), repeats),
    ]
    named = lambda found: F.struct(*[v.cast("long").alias(n) for n, v in zip(STATISTICS, values(found))])
    return let(words(text), named)


def _line_hashes(text: str, host: str) -> Column:
    """Each line's hash with its host, in order; null for a line without words."""
    plain = lambda line: F.trim(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D]+", " "))
    keyed = lambda line: F.when(line != "", F.xxhash64(F.col(host), line))
    return F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: let(plain(line), keyed))


def _boilerplate(docs: DataFrame, text: str, host: str, line_limit: int, line_share: float) -> DataFrame:
    """(_content, _boilerplate): per distinct document, the hashes of its lines above the limit and the share."""
    shared_dir(docs.sparkSession)
    held = docs.select(
        F.xxhash64(host, text).alias("_content"),
        F.xxhash64(host).alias("_host"),
        F.explode(F.array_distinct(F.array_compact(_line_hashes(text, host)))).alias("_line"),
    ).checkpoint()
    hosts = docs.select(F.xxhash64(host).alias("_host"), F.xxhash64(host, text).alias("_content"))
    hosts = hosts.groupBy("_host").agg((line_share * F.count_distinct("_content")).alias("_share"))
    frequent = held.groupBy("_line").agg(F.count_distinct("_content").alias("_documents"), F.first("_host").alias("_host"))
    frequent = frequent.where(F.col("_documents") > line_limit).join(hosts, "_host")
    frequent = frequent.where(F.col("_documents") > F.col("_share")).select("_line")
    return held.join(frequent, "_line").groupBy("_content").agg(F.collect_set("_line").alias("_boilerplate"))


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    line_limit: int = LINE_LIMIT,
    least_kept: float = LEAST_KEPT,
    line_share: float = LINE_SHARE,
) -> DataFrame:
    """``docs`` with the text statistics, ``base_failed``, ``kept`` and ``clean_text``.

    ``clean_text`` is the text without its boilerplate lines. ``kept`` is false
    when the document has too few words, repeats itself too much or is depleted.
    """
    judge = lambda rows, name: _judged(rows, name(text), name(host), line_limit, least_kept, line_share)
    return set_aside(docs, judge, *STATISTICS, "base_failed", "kept", "clean_text")


def _judged(docs: DataFrame, text: str, host: str, line_limit: int, least_kept: float, line_share: float) -> DataFrame:
    boilerplate = _boilerplate(docs, text, host, line_limit, line_share)
    sizes = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: F.length(line))
    judged = docs.withColumns(
        {
            "_found": _statistics(F.col(text)),
            "_content": F.xxhash64(host, text),
            "_lines": _line_hashes(text, host),
            "_sizes": sizes,
        }
    )
    judged = judged.withColumns({n: F.col(f"_found.{n}") for n in STATISTICS}).join(boilerplate, "_content", "left")
    stays = lambda i: ~F.coalesce(F.array_contains("_boilerplate", F.get("_lines", i)), F.lit(False))
    total = lambda sizes: F.aggregate(sizes, F.lit(0), lambda a, b: a + b)
    depleted = F.col("_boilerplate").isNotNull() & (
        total(F.filter("_sizes", lambda _, i: stays(i))) < least_kept * total(F.col("_sizes"))
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return judged.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & ~depleted,
            "clean_text": F.when(F.col("_boilerplate").isNull(), F.col(text)).otherwise(
                F.array_join(F.filter(F.split(text, "\n"), lambda _, i: stays(i)), "\n")
            ),
        }
    )
