"""Benchmark items inside documents, also with small edits.

An item of n characters may differ in up to ``ERROR_RATE`` x n edits. Cut into
one piece more than that budget, at least one piece of any such copy is
untouched, so exact hits of pieces propose every place. Myers' bit-parallel
edit distance between the whole item and the text around the hit decides.

Texts and items are compared in lower case with single spaces. Items are taken
in blocks of bounded size; each block is one pass over the documents without a
shuffle, so neither skewed sources nor copies matter. The documents are stored between
blocks, so that a task holds one block at a time. Null and empty texts hold
no items; items without a word match nothing; repeated items each report.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backshelf.session import shared_dir

ERROR_RATE = 0.05
#: Characters of items in one pass; a search automaton of this size takes some 200 MB.
BLOCK_CHARS = 1_000_000

LEAKS = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("end", T.IntegerType(), False),
            T.StructField("distance", T.IntegerType(), False),
        ]
    ),
    False,
)


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """(distance, end) of the part of ``text`` that is nearest to ``item``; the first such end.

    One column of the edit matrix is held as two bit vectors: where the
    distance rises and where it falls from one row to the next.
    """
    masks: dict[str, int] = {}
    for row, sign in enumerate(item):
        masks[sign] = masks.get(sign, 0) | 1 << row
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    rises, falls, distance = full, 0, len(item)
    best = (distance, 0)
    for end, sign in enumerate(text, 1):
        same = masks.get(sign, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | ~(diagonal | up) & full, up & diagonal
        best = min(best, (distance, end))
    return best


def pieces(item: str) -> list[tuple[int, str]]:
    """(offset, piece): the item in one piece more than its error budget."""
    count = int(ERROR_RATE * len(item)) + 1
    cuts = [len(item) * k // count for k in range(count + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


class Finder:
    """The items of one block, with an automaton over all their pieces."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.items = items
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, item) in enumerate(items):
            for offset, piece in pieces(item):
                places.setdefault(piece, []).append((n, offset + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, where)
        self.automaton.make_automaton()

    def leaks(self, text: str) -> list[dict]:
        """Every item found in a plain text: once, where it fits best."""
        seen: dict[int, int] = {}
        found: dict[int, tuple[int, int]] = {}
        for last, where in self.automaton.iter(text):
            for n, reach in where:
                item, start = self.items[n][1], last + 1 - reach
                # Each further piece of a copy proposes its place again.
                if seen.get(n) == start or n in found and found[n][0] == 0:
                    continue
                seen[n], budget = start, int(ERROR_RATE * len(item))
                left = max(0, start - budget)
                distance, end = best_match(item, text[left : start + len(item) + budget])
                if distance <= budget:
                    found[n] = min(found.get(n, (distance, left + end)), (distance, left + end))
        return [{"item_id": self.items[n][0], "end": end, "distance": d} for n, (d, end) in sorted(found.items())]


def _blocks(items: DataFrame, item_id: str, item_text: str) -> Iterator[list[tuple[int | None, str]]]:
    """The items, plain, in blocks of about BLOCK_CHARS characters."""
    rows = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("item"))
    count = 1 + (rows.agg(F.sum(F.length("item"))).first()[0] or 0) // BLOCK_CHARS
    for n in range(count):
        block = rows.where(F.pmod(F.xxhash64("id", "item"), F.lit(count)) == n)
        if found := [(r.id, text) for r in block.collect() if (text := plain(r.item))]:
            yield found


def find_leaks(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``docs`` with ``leaks``: (item_id, end, distance) for each item in the text.

    ``end`` counts characters of the plain text. A column of that name is replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    docs = docs.drop("leaks")
    schema = T.StructType([*docs.schema, T.StructField("leaks", LEAKS, False)])
    kind, at = to_arrow_schema(schema).field(len(docs.columns)).type, docs.columns.index(text)
    found = docs.withColumn("leaks", F.array().cast(LEAKS))
    shared_dir(docs.sparkSession)
    for n, block in enumerate(_blocks(items, item_id, item_text)):
        if n:
            found = found.checkpoint()
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = Finder(shared.value)
            for batch in batches:
                leaks = [
                    earlier.as_py() + finder.leaks(plain(body.as_py()))
                    for body, earlier in zip(batch.column(at), batch.column(batch.num_columns - 1))
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(leaks, kind)], names=schema.names)

        found = found.mapInArrow(search, schema)
    return found
