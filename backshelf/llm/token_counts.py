"""Token counts by a tokenizer file, without keeping the tokens.

For tokenizers that cut texts at white space and drop it, a text has as many
tokens as its pre-tokens, the runs between ASCII white space, have by themselves.
So lengths are looked up, in two tiers:

- a table of the frequent pre-tokens and their lengths, learnt from a sample of
  the documents and sent once to each executor;
- a cache of each task for the others, which the tokenizer encodes when it first
  meets them. A full cache starts afresh from the table.

Both tiers only save time: every whole text is counted, and pre-tokens are never
shuffled, so neither skewed sources nor copies matter. The sample and its size are
parameters; the driver sees the ``PER_TASK`` most frequent pre-tokens of each of its
tasks, of which there are ``SAMPLED`` at most, give or take the chance of the draw.

Null and empty texts have no bytes and no tokens. Repeated rows are counted each.
Columns of the input named like an added one are replaced.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Documents drawn to find the frequent pre-tokens.
SAMPLED = 1000
#: Pre-tokens that a task of the sample reports.
PER_TASK = 2000
#: Pre-tokens in the shared table.
FREQUENT = 20_000
#: Pre-tokens that a task holds before it starts afresh, and the longest (in bytes) that it holds.
REMEMBERED = 500_000
LONGEST = 100


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without truncation or padding.

    Raises ValueError for one that keeps white space: its tokens depend on
    what stands before a word.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids(" a \n\t b. ") != ids("a") + ids("b."):
        raise ValueError("tokens can only be counted by pre-token if the tokenizer drops white space")
    return tokenizer


class Lengths(dict):
    """Pre-token to its number of tokens; those not in the table are encoded when first asked for."""

    def __init__(self, frequent: dict[bytes, int], tokenizer: Tokenizer):
        super().__init__(frequent)
        self.frequent, self.tokenizer = frequent, tokenizer

    def __missing__(self, word: bytes) -> int:
        count = len(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False))
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
                self.update(self.frequent)
            self[word] = count
        return count


def frequent_lengths(
    docs: DataFrame, definition: str, text: str = "text", sampled: int = SAMPLED, seed: int = 7
) -> dict[bytes, int]:
    """The most frequent pre-tokens of about ``sampled`` documents, with their numbers of tokens."""
    fraction = min(1.0, sampled / max(1, docs.count()))
    drawn = docs.select(F.col(text).cast("binary").alias("text")).sample(fraction, seed=seed)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for body in batch.column(0):
                counts.update(w for w in (body.as_py() or b"").split() if len(w) <= LONGEST)
        if counts:
            words, times = zip(*counts.most_common(PER_TASK))
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(times, pa.int64())], names=["word", "times"])

    counts: Counter = Counter()
    for row in drawn.mapInArrow(tally, "word binary, times long").toLocalIterator():
        counts[bytes(row.word)] += row.times
    lengths = Lengths({}, load_tokenizer(definition))
    return {word: lengths[word] for word, _ in counts.most_common(FREQUENT)}


def count_tokens(docs: DataFrame, definition: str, text: str = "text", sampled: int = SAMPLED) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` in place of its text.

    ``definition`` is the tokenizer's JSON. Special tokens written out in a text
    count as the tokenizer takes them; none are added.
    """
    others = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens")]
    rows = docs.select(*others, F.col(text).cast("binary").alias(text))
    counts = [T.StructField(name, T.LongType(), False) for name in ("n_bytes", "n_tokens")]
    schema = T.StructType([*rows.schema.fields[:-1], *counts])
    shared = docs.sparkSession.sparkContext.broadcast((frequent_lengths(docs, definition, text, sampled), definition))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, definition = shared.value
        length = Lengths(frequent, load_tokenizer(definition)).__getitem__
        for batch in batches:
            sizes = np.zeros((2, batch.num_rows), np.int64)
            for n, body in enumerate(batch.column(len(others))):
                raw = body.as_py() or b""
                sizes[:, n] = len(raw), sum(map(length, raw.split()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, sizes)], names=schema.names)

    return rows.mapInArrow(run, schema)
