"""Passages of ``WINDOW`` or more words that already stand earlier in the corpus, found exactly.

Fixed-block anchors keep the search small. Every document's words at starts
0, 10, 20, ... form reference blocks of ``BLOCK`` words, and every rolling window
of the same length probes them. Any repeated passage of ``WINDOW`` words holds a
whole reference block of its other copy, so passages without a hit are done.
Hits are then extended: each window of ``WINDOW`` words around a hit is compared
with all others like it, and only its earliest occurrence stays. Neighbouring
repeated windows join into maximal repeats.

Windows travel as packed arrays of hashes and positions, dealt to parts by hash;
the number of parts follows the size of the corpus. Each task first settles
repeats among its own documents and sends one window for each distinct passage,
so a passage that a third of the corpus shares adds one entry for each task, not
for each document. No pairs of documents are formed.

The order of passages is that of ``doc_id``, then of start. Null ids come first.
Rows that are equal in id and text are one document; among rows that share an id
only, the text's hash decides. Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backshelf.llm.words import set_aside
from backshelf.session import brief_shuffles, shared_dir

WINDOW = 20
#: A window of WINDOW words at any start holds a whole block.
BLOCK = WINDOW // 2
#: Characters of text for each part of the exchange; a part's arrays fit in memory many times over.
CHARS_PER_PART = 8_000_000
#: Words that a task holds as hashes at a time.
WORDS_AT_ONCE = 250_000

PACKED = "part int, settled boolean, hashes binary, ids binary, rows binary, starts binary"
FOUND = "home int, ids binary, rows binary, starts binary"


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word; words are parted by ASCII white space."""
    parts = (text or "").encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))


def rolling(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def _chunks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(hashes, ids, rows, starts) of the windows to compare, some documents at a time, in corpus order.

    The batches hold id, row, text and, for the extension, the starts of hits;
    then only windows around a hit count.
    """
    # By id and row: equal rows are one document, whose windows do not repeat each other.
    held: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    size = 0

    def joined() -> tuple[np.ndarray, ...]:
        documents = sorted(held)
        counts = [len(held[d][0]) for d in documents]
        whole = lambda k, kind: np.concatenate([held[d][k] for d in documents]).astype(kind)
        ids, rows = (np.repeat(np.array([d[k] for d in documents], np.int64), counts) for k in (0, 1))
        return whole(0, np.uint64), ids, rows, whole(1, np.int32)

    for batch in batches:
        hits = batch.column(3) if batch.num_columns > 3 else None
        for n in range(batch.num_rows):
            document = batch.column(0)[n].as_py(), batch.column(1)[n].as_py()
            if document in held:
                continue
            hashes = rolling(word_hashes(batch.column(2)[n].as_py()), length)
            starts = np.arange(len(hashes), dtype=np.int32)
            if hits is not None:
                around = np.zeros(len(hashes) + length + 1, np.int32)
                at = np.frombuffer(hits[n].as_py(), np.int32)
                np.add.at(around, np.maximum(at - (length - BLOCK), 0), 1)
                np.add.at(around, at + 1, -1)
                near = np.cumsum(around)[: len(hashes)] > 0
                hashes, starts = hashes[near], starts[near]
            if len(hashes):
                held[document] = hashes, starts
                size += len(hashes)
            if size >= WORDS_AT_ONCE:
                yield joined()
                held, size = {}, 0
    if held:
        yield joined()


def _pack(length: int, parts: int, all_repeats: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deals windows to parts by hash. Repeats inside a chunk are settled here: all of them, or all but the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, ids, rows, starts in _chunks(batches, length):
            _, first, group, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            opening = np.zeros(len(hashes), bool)
            opening[first] = True
            settled = (count[group] > 1) if all_repeats else ~opening
            for done, chosen in ((False, np.flatnonzero(opening)), (True, np.flatnonzero(settled))):
                # What is settled needs no meeting place and goes round the parts.
                part = (ids[chosen] if done else hashes[chosen] >> np.uint64(32)).astype(np.uint64) % np.uint64(parts)
                order = np.argsort(part.astype(np.int32), kind="stable")
                chosen, part = chosen[order], part[order]
                cuts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
                kind = np.uint32 if all_repeats else np.uint64
                columns = [[], [], [], [], [], []]
                for a, b in zip(cuts, [*cuts[1:], len(part)]):
                    own = chosen[a:b]
                    sent = b"" if done else hashes[own].astype(kind).tobytes()
                    row = (int(part[a]), done, sent, ids[own].tobytes(), rows[own].tobytes(), starts[own].tobytes())
                    for column, value in zip(columns, row):
                        column.append(value)
                kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    names=["part", "settled", "hashes", "ids", "rows", "starts"],
                )

    return run


def _whole(values: Iterable[pa.BinaryScalar], kind: type) -> np.ndarray:
    """The packed arrays of a column as one, copied once."""
    return np.frombuffer(b"".join(v.as_buffer() for v in values), kind)


def _unpacked(table: pa.Table, settled: bool, kind: type) -> list[np.ndarray]:
    own = [done == settled for done in table["settled"].to_pylist()]
    kinds = {"hashes": kind, "ids": np.int64, "rows": np.int64, "starts": np.int32}
    return [_whole(compress(table[c], own), k) for c, k in kinds.items()]


def _hits(hashes: np.ndarray, ids: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Windows equal to a reference block elsewhere, and that block."""
    _, group, count = np.unique(hashes, return_inverse=True, return_counts=True)
    blocks = np.bincount(group[starts % BLOCK == 0], minlength=len(count))
    return ((count > 1) & (blocks > 0))[group]


def _later(hashes: np.ndarray, ids: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Windows that stand at an earlier place too."""
    order = np.lexsort((starts, rows, ids, hashes))
    h, i, r, s = (x[order] for x in (hashes, ids, rows, starts))
    opening = np.flatnonzero(np.diff(h, prepend=~h[:1]) != 0)
    first = np.repeat(opening, np.diff([*opening, len(h)]))
    later = np.empty(len(h), bool)
    later[order] = (i != i[first]) | (r != r[first]) | (s != s[first])
    return later


def _meet(choose: Callable[..., np.ndarray], kind: type, parts: int) -> Callable[[pa.Table], pa.Table]:
    """One part: the chosen windows and the settled ones, packed for the part that is home to their documents."""

    def run(table: pa.Table) -> pa.Table:
        open_, done = _unpacked(table, False, kind), _unpacked(table, True, kind)
        chosen = choose(*open_) if len(open_[0]) else np.zeros(0, bool)
        found = [np.concatenate([a[chosen], b]) for a, b in zip(open_[1:], done[1:])]
        home = (found[1].view(np.uint64) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(home, kind="stable")
        home, found = home[order], [a[order] for a in found]
        cuts = np.flatnonzero(np.diff(home, prepend=-1))
        packed = [[a[i:j].tobytes() for i, j in zip(cuts, [*cuts[1:], len(home)])] for a in found]
        columns = [pa.array(home[cuts]), *[pa.array(p, pa.binary()) for p in packed]]
        return pa.Table.from_arrays(columns, names=["home", "ids", "rows", "starts"])

    return run


def _gather(table: pa.Table) -> pa.Table:
    """The documents of one home, each with all its starts."""
    kinds = {"ids": np.int64, "rows": np.int64, "starts": np.int32}
    ids, rows, starts = (_whole(table[c], k) for c, k in kinds.items())
    order = np.lexsort((starts, rows, ids))
    ids, rows, starts = ids[order], rows[order], starts[order]
    opens = np.ones(len(ids), bool)
    opens[1:] = (ids[1:] != ids[:-1]) | (rows[1:] != rows[:-1])
    cuts = np.flatnonzero(opens)
    packed = [starts[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(ids)])]
    return pa.table({"id": ids[cuts], "row": rows[cuts], "found": pa.array(packed, pa.binary())})


def _by_document(found: DataFrame) -> DataFrame:
    return found.groupBy("home").applyInArrow(_gather, "id long, row long, found binary")


def _number(doc_id: str) -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63)))


def find_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``repeats``: the word ranges (start, end) that stand earlier too, joined where they touch.

    A column of that name is replaced.
    """
    shared_dir(docs.sparkSession)
    key = [
        _number(doc_id).alias("id"),
        F.xxhash64(doc_id, text).alias("row"),
    ]
    with brief_shuffles(docs.sparkSession):
        texts = docs.select(*key, F.col(text).alias("text"))
        parts = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARS_PER_PART
        meet = lambda packed, choose, kind: packed.groupBy("part").applyInArrow(_meet(choose, kind, parts), FOUND)
        hits = meet(texts.mapInArrow(_pack(BLOCK, parts, True), PACKED), _hits, np.uint32).checkpoint()
        around = texts.join(_by_document(hits), ["id", "row"]).select("id", "row", "text", "found")
        later = meet(around.mapInArrow(_pack(WINDOW, parts, False), PACKED), _later, np.uint64).checkpoint()

    ranges = _by_document(later).mapInArrow(_ranges, "id long, row long, repeats array<struct<start:int,end:int>>")
    none = F.array().cast("array<struct<start:int,end:int>>")
    join = lambda rows, name: (
        rows.withColumns({"id": _number(name(doc_id)), "row": F.xxhash64(name(doc_id), name(text))})
        .join(ranges, ["id", "row"], "left")
        .withColumn("repeats", F.coalesce("repeats", none))
    )
    return set_aside(docs, join, "repeats")


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the windows at the found starts into maximal ranges of words."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        out = []
        for found in batch.column(2).to_pylist():
            starts = np.unique(np.frombuffer(found, np.int32))
            opens = np.flatnonzero(np.diff(starts, prepend=-WINDOW - 1) > WINDOW)
            last = [*opens[1:] - 1, len(starts) - 1]
            out.append([{"start": a, "end": b + WINDOW} for a, b in zip(starts[opens].tolist(), starts[last].tolist())])
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(out, kind)], names=["id", "row", "repeats"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: the words outside repeats, joined by one space."""
    found = find_repeats(docs.drop("n_words", "n_removed", "kept_text"), doc_id, text)
    columns = found.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for body, repeats in zip(batch.column(columns.index(text)), batch.column(columns.index("repeats"))):
                words = (body.as_py() or "").encode("utf-8", "surrogatepass").split()
                counts.append(len(words))
                for r in reversed(repeats.as_py()):
                    del words[r["start"] : r["end"]]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=[*columns, "n_words", "n_removed", "kept_text"],
            )

    return found.mapInArrow(cut, f"{fields}, n_words long, n_removed long, kept_text string")
