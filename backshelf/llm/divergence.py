"""How far the sources of a language differ from each other in their words.

A source that speaks unlike the others (a template, a wrong language tag, machine
text) shows as a large divergence from them, and by the terms that make it so.

Terms are runs of letters and of all characters outside ASCII, A-Z in lower case. A language
keeps the terms that ``LEAST_DOCUMENTS`` of its documents hold. They are found by iceberg
refinement: byte prefixes of terms grow level by level (``FIRST_BYTES``, then twice as
many each time), and a prefix held by too few documents goes with all terms below it,
until only complete terms are left.

Documents are read once. A task notes each term it met, with its occurrences by source
and, for every level, how many of the task's documents (three tell as much as more)
hold the prefix. A document lies in one task, so these numbers add up, and nothing
but one row for each term of a task is ever shuffled. Frequent terms, hot sources
and copies therefore cost no more than others.

Shares are smoothed parts of a billion, p = 1 + floor(1e9 (count + 1) / (N + V)), with N the
occurrences of all V kept terms. The divergence of p from q is the sum of floor((p - q)^2 / q).

Null texts, languages and sources count as empty strings. A repeated row is a document of
its own. A language without kept terms has pairs of value 0 and no terms; an empty table gives
no rows. Other columns of the input play no part.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backshelf.session import run_dir

LEAST_DOCUMENTS = 3
#: Bytes of the first prefixes.
FIRST_BYTES = 4
#: Terms that are listed for a source.
LISTED = 200

#: (source, term) entries that a task holds before it writes them out.
HELD_ENTRIES = 1_000_000
#: Shares (terms x sources) that one task compares at a time.
CELLS = 2_000_000

#: Every byte of a text to itself, A-Z to lower case, and what parts terms to a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))

_NOTED = "lang string, term binary, documents array<int>, sources array<string>, counts array<long>"


def _level_counts(terms: list[bytes], holders: list[list[int]]) -> pa.ListArray:
    """For each of the sorted ``terms``, the documents that hold its prefix, by level.

    A prefix has its number on the first of its terms and 0 on the others. A level
    takes the terms longer than the one before; a term that ends there stands for itself.
    """
    lengths = np.array([len(t) for t in terms])
    depths = 1 + np.ceil(np.log2(np.maximum(lengths, FIRST_BYTES) / FIRST_BYTES)).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(depths)])
    values = np.zeros(starts[-1], np.int32)
    documents = np.concatenate(holders)
    span = int(documents.max()) + 1
    held = np.array([len(h) for h in holders])
    for level in range(int(depths.max())):
        live, size = np.flatnonzero(depths > level), FIRST_BYTES << level
        prefixes, ends = np.array([terms[n][:size] for n in live], f"S{size}"), lengths[live] <= size
        opens = np.concatenate([[True], (prefixes[1:] != prefixes[:-1]) | (ends[1:] != ends[:-1])])
        group = np.cumsum(opens) - 1
        owner = np.full(len(terms), -1)
        owner[live] = group
        pairs = np.repeat(owner, held) * span + documents
        distinct = np.bincount(np.unique(pairs[pairs >= 0]) // span, minlength=group[-1] + 1)
        values[starts[live[opens]] + level] = np.minimum(distinct, LEAST_DOCUMENTS)
    return pa.ListArray.from_arrays(starts.astype(np.int32), values)


def _noted(lang: str, sources: dict[str, Counter], holders: dict[bytes, list[int]]) -> pa.RecordBatch:
    """What one task met of a language, one row for each term."""
    terms = sorted(holders)
    place = dict(zip(terms, range(len(terms)))).__getitem__
    at = np.concatenate([np.fromiter(map(place, tally), np.int64, len(tally)) for tally in sources.values()])
    counts = np.concatenate([np.fromiter(tally.values(), np.int64, len(tally)) for tally in sources.values()])
    names = np.repeat(np.arange(len(sources)), [len(tally) for tally in sources.values()])
    order = np.argsort(at, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(terms)))]).astype(np.int32)
    columns = [
        pa.array([lang]).take(pa.array(np.zeros(len(terms), np.int64))),
        pa.array(terms, pa.binary()),
        _level_counts(terms, [holders[t] for t in terms]),
        pa.ListArray.from_arrays(ends, pa.array(list(sources), pa.string()).take(pa.array(names[order]))),
        pa.ListArray.from_arrays(ends, counts[order]),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "term", "documents", "sources", "counts"])


def _note_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (lang, source, text) to what the task met, written out whenever it holds too much."""
    new = lambda: (defaultdict(lambda: defaultdict(Counter)), defaultdict(dict), defaultdict(set))
    met, holders, common = new()
    number = 0
    for batch in batches:
        langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lang, source, body in zip(langs, sources, batch.column(2)):
            found, number = body.as_py().translate(_LETTERS).split(), number + 1
            met[lang][source].update(found)
            known, full = holders[lang], common[lang]
            for term in set(found) - full:
                if (seen := known.get(term)) is None:
                    known[term] = [number]
                else:
                    seen.append(number)
                    if len(seen) == LEAST_DOCUMENTS:
                        full.add(term)
            if number % 200 == 0 and sum(len(t) for by in met.values() for t in by.values()) > HELD_ENTRIES:
                yield from (_noted(lang, met[lang], terms) for lang, terms in holders.items() if terms)
                met, holders, common = new()
    yield from (_noted(lang, met[lang], terms) for lang, terms in holders.items() if terms)


def frequent_terms(noted: DataFrame) -> DataFrame:
    """(lang, term) for the terms held by LEAST_DOCUMENTS documents, by refinement of their prefixes."""
    kept, level = [], 0
    terms = live = noted.select("lang", "term", "documents")
    while True:
        size = FIRST_BYTES << level
        key = [F.col("lang"), F.substring("term", 1, size).alias("prefix"), (F.octet_length("term") <= size).alias("ends")]
        held = live.groupBy(*key).agg(F.sum(F.get("documents", F.lit(level))).alias("held"))
        held = held.where(F.col("held") >= LEAST_DOCUMENTS).drop("held").checkpoint()
        # A prefix that ends here is a complete term.
        kept.append(held.where("ends").select("lang", F.col("prefix").alias("term")))
        longer = held.where("NOT ends").select("lang", "prefix")
        if longer.isEmpty():
            break
        rest = terms.where(F.octet_length("term") > size).withColumn("prefix", F.substring("term", 1, size))
        live, level = rest.join(longer, ["lang", "prefix"], "left_semi").drop("prefix"), level + 1
    return reduce(DataFrame.unionByName, kept)


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(1e9 (count + 1) / total), digit by digit so that nothing overflows."""
    whole, rest = np.divmod(counts + 1, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return 1 + whole


_COMPARED = pa.schema(
    [("lang", pa.string()), ("part", pa.string()), ("source", pa.string()), ("item", pa.binary()), ("value", pa.int64())]
)


def _compare(counts: pa.Table, totals: pa.Table) -> pa.Table:
    """One slice of a language's terms: each pair's partial divergence, and each source's leading terms.

    ``counts`` is (lang, slice, term, source, count); ``totals`` is (lang, slice, source, total, all), with
    N + V of the source and of the language.
    """
    names = totals["source"].combine_chunks()
    terms = pc.dictionary_encode(counts["term"].combine_chunks())
    grid = np.zeros((len(terms.dictionary), len(names)), np.int64)
    grid[terms.indices.to_numpy(), pc.index_in(counts["source"].combine_chunks(), names).to_numpy(zero_copy_only=False)] = counts["count"].to_numpy()
    rows: dict[str, list] = {"part": [], "source": [], "item": [], "value": []}

    def add(part: str, source: str, items: list[bytes], values: np.ndarray) -> None:
        rows["part"] += [part] * len(items)
        rows["source"] += [source] * len(items)
        rows["item"] += items
        rows["value"] += values.tolist()

    own = _shares(grid, np.maximum(totals["total"].to_numpy(), 1))
    common = _shares(grid.sum(1), np.maximum(totals["all"].to_numpy()[:1], 1))
    for n, source in enumerate(names.to_pylist()):
        apart = own[:, n : n + 1] - own
        pairs, others = (apart * apart // own).sum(0), np.arange(len(names)) != n
        add("pair", source, names.filter(pa.array(others)).cast(pa.binary()).to_pylist(), pairs[others])
        more = np.flatnonzero((grid[:, n] > 0) & (own[:, n] > common))
        value = (own[more, n] - common[more]) ** 2 // common[more]
        if len(more) > LISTED:
            leading = value >= np.partition(value, -LISTED)[-LISTED]
            more, value = more[leading], value[leading]
        items = terms.dictionary.take(pa.array(more)).to_pylist()
        # Between terms that tie with the last one, the item decides.
        first = sorted(range(len(items)), key=lambda n: (-value[n], items[n]))[:LISTED]
        add("term", source, [items[n] for n in first], value[first])
    rows["lang"] = [totals["lang"][0].as_py()] * len(rows["part"])
    return pa.table({name: rows[name] for name in _COMPARED.names}, schema=_COMPARED)


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` lists the other sources by divergence from them; part ``term`` the
    ``LISTED`` terms that the source uses more than its language does, by their share of
    the divergence. Ties are ranked by item.
    """
    spark = docs.sparkSession
    plain = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))]
    rows, folder = docs.select(*plain), run_dir(spark, "terms")
    rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(_note_terms, _NOTED).write.parquet(folder)
    noted = spark.read.parquet(folder)
    kept = frequent_terms(noted)
    pieces = noted.join(kept, ["lang", "term"], "left_semi").select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("of"))
    counts = pieces.groupBy("lang", "term", F.col("of.sources").alias("source")).agg(F.sum("of.counts").alias("count")).checkpoint()

    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    used = counts.groupBy("lang", "source").agg(F.sum("count").alias("used"))
    groups = rows.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.fillna(0, ["used", "terms"]).checkpoint()
    whole = groups.groupBy("lang").agg(
        (F.sum("used") + F.first("terms")).alias("all"), (F.count(F.lit(1)) * F.first("terms")).alias("cells")
    )
    # Every slice of a language's terms meets the totals of all its sources.
    slices = 1 + (whole.agg(F.max("cells")).first()[0] or 0) // CELLS
    totals = groups.join(whole, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "source", (F.col("used") + F.col("terms")).alias("total"), "all"
    )
    dealt = counts.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int"))
    dealt = dealt.select("lang", "slice", "term", "source", "count")
    parts = dealt.groupBy("lang", "slice").cogroup(totals.groupBy("lang", "slice")).applyInArrow(
        _compare, "lang string, part string, source string, item binary, value long"
    )
    found = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= LISTED))
    return ranked.select("lang", "source", "part", F.col("item").cast("string").alias("item"), "value", "rank")
