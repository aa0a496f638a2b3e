"""Extendible hashing of a corpus into shards below a byte limit.

Every document hashes to 64 bits. The directory starts as one bucket; a bucket
above the limit splits on its next hash bit, and only that bucket does, until
every bucket fits. A shard is named ``h`` and its hash prefix as a string of bits.

Bytes are summed once for each fine prefix, and every such cell adds its bytes
to all its shorter prefixes, so that one aggregation sizes the whole directory.
The cells number a fixed multiple of the shards, not of the documents. Cells
still above the limit are measured again from their own documents on more bits.

Repeated rows hash alike and no bit parts them: they are counted, and copies go
to numbered parts (``bits.part``) of as many copies as fit. A single document
above the limit is a shard of its own. Null texts have no bytes; an empty table
has no shards. Columns of the input named like an added one are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backshelf.llm.words import set_aside

HASH_BITS = 64
#: Fine prefixes have this many bits more than shards of the average size need.
SPARE_BITS = 6


def _prefix(bits: Column | int) -> Column:
    """The first ``bits`` hash bits as text."""
    return F.substring(F.lpad(F.bin("_hash"), HASH_BITS, "0"), F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


def _directory(cells: DataFrame, known: int, depth: int, limit: int) -> DataFrame:
    """(cell, shard, shard_bytes): the shortest prefix that fits for each cell; null where even the cell does not."""
    ancestors = cells.select(
        "cell", "bytes", "documents", F.explode(F.sequence(F.lit(known), F.lit(depth))).alias("bits")
    ).withColumn("prefix", F.substring("cell", F.lit(1), F.col("bits")))
    sizes = ancestors.groupBy("prefix").agg(F.sum("bytes").alias("size"), F.sum("documents").alias("held"))
    fits = sizes.where((F.col("size") <= limit) | (F.col("held") == 1))
    shortest = (
        ancestors.join(fits, "prefix")
        .groupBy("cell")
        .agg(F.min(F.struct("bits", "prefix", "size")).alias("first"))
        .select("cell", F.concat(F.lit("h"), "first.prefix").alias("shard"), F.col("first.size").alias("shard_bytes"))
    )
    return cells.select("cell").join(shortest, "cell", "left")


def _part_copies(stuck: DataFrame, columns: list[str], limit: int) -> DataFrame:
    """Rows equal in every hash bit, dealt by copy number to parts that fit."""
    counted = stuck.groupBy(*columns, "_hash", "_bytes").agg(F.count(F.lit(1)).alias("_copies"))
    each = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest(F.col("_bytes"), F.lit(1))))
    part = F.floor((F.col("_copy") - 1) / each)
    return (
        counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn("shard", F.concat(F.lit("h"), _prefix(HASH_BITS), F.lit("."), part.cast("string")))
        .withColumn("shard_bytes", F.col("_bytes") * F.least(each, F.col("_copies") - part * each))
    )


def assign_shards(docs: DataFrame, limit: int, text: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (its hash prefix) and ``shard_bytes`` (UTF-8 bytes of all texts in that shard)."""
    return set_aside(docs, lambda rows, name: _sharded(rows, limit, name(text)), "shard", "shard_bytes")


def _sharded(docs: DataFrame, limit: int, text: str) -> DataFrame:
    columns = docs.columns
    rows = docs.select(
        *columns,
        F.xxhash64(*columns).alias("_hash"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("_bytes"),
    )
    total = rows.agg(F.sum("_bytes")).first()[0] or 0
    known, done, open_rows = 0, [], rows
    depth = min(HASH_BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    while True:
        keyed = open_rows.withColumn("cell", _prefix(depth))
        cells = keyed.groupBy("cell").agg(F.sum("_bytes").alias("bytes"), F.count(F.lit(1)).alias("documents"))
        directory = _directory(cells, known, depth, limit).checkpoint()
        done.append(keyed.join(directory.where("shard IS NOT NULL"), "cell").select(*columns, "shard", "shard_bytes"))
        full = directory.where("shard IS NULL").select("cell")
        if full.isEmpty():
            break
        open_rows = keyed.join(full, "cell", "left_semi").drop("cell")
        if depth == HASH_BITS:
            done.append(_part_copies(open_rows, columns, limit).select(*columns, "shard", "shard_bytes"))
            break
        known, depth = depth + 1, min(HASH_BITS, depth + 2 * SPARE_BITS)
    sharded = done[0]
    for more in done[1:]:
        sharded = sharded.unionByName(more)
    return sharded


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Store each shard as one Parquet folder ``shard=<bits>`` below ``folder``, which must not exist yet."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(folder)
