"""Near copies by SimHash: fingerprints, and documents linked by few differing bits.

A fingerprint has a bit set where over half of the text's shingle hashes have
it. Two fingerprints that differ in at most ``bits`` places, cut into
``bits + SHARED`` blocks, agree in ``SHARED`` whole blocks at least. Each distinct
fingerprint is therefore filed under every choice of that many blocks, pairs are
looked for only within a file, and their Hamming distance decides.

Equal fingerprints count once, so exact copies add nothing. A file that holds
many fingerprints is dealt to cells of two slices each: every pair meets in one
cell, no cell is large, and a cell gives back a chain through each linked group
instead of its pairs. Groups are the connected components of these chains.

Null and empty texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backshelf.operators.graph import connected_components
from backshelf.session import shared_dir

SHINGLE_WORDS = 4
DIFFERING_BITS = 4
HASH_SEED = 42
#: Whole blocks that a pair must agree in; more make smaller files and more of them.
SHARED = 3
#: Fingerprints in one slice of a large file.
SLICE = 1000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, A-Z in lower case, as an unsigned number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    body, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    first = [0, *(ends + 1).tolist()]
    hashes = np.array([xxhash.xxh64_intdigest(body[a:b], HASH_SEED) for a, b in zip(first, last)], "<u8")
    set_bits = np.zeros(64, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 100_000):
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the column ``_fingerprint`` in place of its text, as a signed long."""
    others = [c for c in docs.columns if c not in (text, "_fingerprint")]
    rows = docs.select(*others, text)
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("_fingerprint", T.LongType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(len(others))]
            column = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], names=schema.names)

    return rows.mapInArrow(run, schema)


def _files(bits: int) -> Column:
    """For each choice of blocks its number and the fingerprint's bits there."""
    count = bits + SHARED
    cuts = [64 * k // count for k in range(count + 1)]
    masks = [
        sum((1 << cuts[b + 1]) - (1 << cuts[b]) for b in chosen) for chosen in combinations(range(count), SHARED)
    ]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    kept = lambda mask: F.col("_fingerprint").bitwiseAND(F.lit(signed(mask)).cast("long"))
    return F.array(*[F.struct(F.lit(n).alias("choice"), kept(mask).alias("shared")) for n, mask in enumerate(masks)])


def chains(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever the pairs within ``bits`` connect, fewer than there are (unsigned) fingerprints."""
    group, links = np.arange(len(prints)), []
    for n in range(1, len(prints)):
        near = np.flatnonzero(np.bitwise_count(prints[:n] ^ prints[n]) <= bits)
        if len(near):
            joined, first = np.unique(group[near], return_index=True)
            links += [(int(prints[n]), int(prints[k])) for k in near[first]]
            group[n] = joined[0]
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    return links


def near_links(prints: DataFrame, bits: int = DIFFERING_BITS) -> DataFrame:
    """(a, b) over the distinct ``_fingerprint`` values: links that connect all within ``bits`` of each other."""
    filed = prints.select("_fingerprint", F.inline(_files(bits)))
    sizes = filed.groupBy("choice", "shared").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    slices = F.ceil(F.col("held") / SLICE).cast("int")
    own = F.pmod(F.xxhash64("_fingerprint"), slices).cast("int")
    cells = (
        filed.join(sizes, ["choice", "shared"])
        .select("choice", "shared", "_fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("other"))
        .groupBy("choice", "shared", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list("_fingerprint").alias("prints"))
        .select("prints")
        .where(F.size("prints") > 1)
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            ends, values = column.offsets.to_numpy(), column.values.to_numpy().view(np.uint64)
            sizes = np.diff(ends)
            two = ends[:-1][sizes == 2]
            a, b = values[two], values[two + 1]
            near = np.bitwise_count(a ^ b) <= bits
            found = [np.stack([a[near], b[near]], 1)]
            for start, end in zip(ends[:-1][sizes > 2], ends[1:][sizes > 2]):
                found.append(np.array(chains(values[start:end], bits), np.uint64).reshape(-1, 2))
            links = np.unique(np.concatenate(found), axis=0).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return cells.mapInArrow(link, "a long, b long")


def group_near_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    bits: int = DIFFERING_BITS,
) -> DataFrame:
    """(doc_id, row, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links; null ids are
    never the smallest unless a group has no other. ``row`` is a hash of id and
    text that tells rows with equal ids apart.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("row"), F.col(text).alias("text"))
    marked = with_fingerprints(rows, "text", shingle_words).checkpoint()
    first = marked.groupBy("_fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(near_links(first.select("_fingerprint"), bits))
    placed = first.join(groups.withColumnRenamed("node", "_fingerprint"), "_fingerprint", "left").withColumn(
        "component", F.coalesce("component", "_fingerprint")
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = placed.join(smallest, "component").select("_fingerprint", "component", "component_id")
    return marked.join(ids, "_fingerprint").select(
        "doc_id", "row", F.lower(F.lpad(F.hex("_fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "component"
    )


def keep_first_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """The rows of ``docs`` that come first in their group: one for each group, that of the smallest id."""
    groups = group_near_copies(docs, doc_id, text, **options)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = groups.groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.row").alias("_row"))
    stays = docs.withColumn("_row", F.xxhash64(doc_id, text)).join(first, "_row", "left_semi")
    return stays.dropDuplicates(["_row"]).select(*docs.columns)
