"""Byte-level BPE: texts to token ids by a file of merge ranks, and ids back to bytes.

A text is cut by the split pattern, and each distinct word of a task is merged
once: its bytes start as single tokens, and the neighbouring pair of the lowest
rank joins until no pair has a rank. Words seen before come from a table of
bounded size. Very long words merge through a heap, in time close to their length.

The ranks are a fixed vocabulary of some ten thousand entries, sent once to each
executor. Nothing is shuffled. Null and empty texts give an empty list of ids,
and null ids decode to no bytes. Ids outside the vocabulary fail the job.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Contractions, then words, numbers and other signs with the space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 700_000
#: Longer words (in bytes) merge through a heap.
SHORT_WORD = 100
#: Rows that are encoded or decoded at a time.
ROWS_AT_ONCE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank, which is also the id, of every token in a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _merge_short(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    parts = [word[i : i + 1] for i in range(len(word))]
    pairs = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
    while pairs and (lowest := min(pairs)) < len(ranks):
        i = pairs.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], len(ranks))
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], len(ranks))
    return parts


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """As for short words; a heap holds the candidate pairs, and links skip what has been merged."""
    parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap: list[tuple[int, int, bytes]] = []

    def propose(i: int) -> None:
        if 0 <= i and (j := after[i]) < len(parts) and (rank := ranks.get(pair := parts[i] + parts[j])) is not None:
            heapq.heappush(heap, (rank, i, pair))

    for i in range(len(parts)):
        propose(i)
    while heap:
        _, i, pair = heapq.heappop(heap)
        if parts[i] is None or (j := after[i]) >= len(parts) or parts[i] + parts[j] != pair:
            continue
        parts[i], parts[j], after[i] = pair, None, after[j]
        if after[j] < len(parts):
            before[after[j]] = i
        propose(i)
        propose(before[i])
    return [p for p in parts if p is not None]


class WordTable(dict):
    """Word to its ids as packed 32-bit integers, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        raw, ranks = word.encode(), self.ranks
        if raw in ranks:
            parts = [raw]
        else:
            parts = (_merge_short if len(raw) <= SHORT_WORD else _merge_long)(raw, ranks)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = packed = np.array([ranks[p] for p in parts], np.int32).tobytes()
        return packed


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text; a column of that name is replaced."""
    kept = docs.drop(ids)
    schema = T.StructType([*kept.schema, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])
    at, shared = kept.columns.index(text), docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, find = WordTable(shared.value), regex.compile(SPLIT).findall
        for batch in _slices(batches):
            packed = [b"".join(map(table.__getitem__, find(t.as_py() or ""))) for t in batch.column(at)]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            column = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(packed), np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=schema.names)

    return kept.mapInArrow(run, schema)


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that its ids stand for; a column of that name is replaced."""
    kept = tokens.drop(decoded)
    schema = T.StructType([*kept.schema, T.StructField(decoded, T.BinaryType(), False)])
    at, shared = kept.columns.index(ids), tokens.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = {rank: token for token, rank in shared.value.items()}.__getitem__
        for batch in _slices(batches):
            rows = batch.column(at)
            # Null rows have no values, so the offsets of the flat values need no care for them.
            sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
            values, ends = rows.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes)
            raw = [b"".join(map(piece, values[end - size : end].tolist())) for size, end in zip(sizes, ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(raw, pa.binary())], names=schema.names)

    return kept.mapInArrow(run, schema)
