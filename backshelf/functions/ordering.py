"""Dense 0-based positions without a single-task window.

``row_number()`` over an unpartitioned window, or over a window partitioned
by a key that one author dominates, pulls every row of that window into one
task. Without groups, the rows are therefore sorted once across many partitions
and stored that way. A row's position is then the number of rows in earlier
partitions plus its place in its own: the only other figures are one count for
each partition.

Within groups, a window numbers the rows, but a group larger than a fraction of a
partition is first cut into pieces of equal size, in order. One shuffle by group
and piece then serves every group, and no task gets a whole prolific author.

The input is computed once: everything else reads the stored copy, so no two
branches of a plan can disagree about where a partition or piece begins.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backshelf.session import shared_dir

_ROW = "__row"
_TIE = "__tie"
_SIZE = "__size"
_RANK = "__rank_in_large"
_START = "__start"
_PIECE = "__piece"

#: ``monotonically_increasing_id`` holds the partition above this many bits for the row.
ROW_BITS = 33
#: A group is cut when it has more than this part (1 / PIECES) of a partition's fair share of the rows.
PIECES = 4


def with_positions(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group by ``order_cols``.

    Ties on the order columns get distinct, arbitrary positions among themselves.
    Null group keys form a group of their own. The rows come sorted by group and
    position, in ``partitions`` ranges or, without that, in as many as their size asks for.
    """
    shared_dir(df.sparkSession)
    ranges = [partitions] if partitions else []
    if not group_cols:
        return _sorted_positions(df, order_cols, name, ranges)
    stored = df.checkpoint().withColumn(_TIE, F.monotonically_increasing_id())
    order = [*order_cols, _TIE]
    keys = [F.col(c).alias(f"__{c}") for c in group_cols]
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in group_cols]
    sizes = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias(_SIZE)).checkpoint()
    rows = sizes.agg(F.sum(_SIZE)).first()[0] or 0
    fair_share = rows // (partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    limit = fair_share // PIECES + 1
    # Few groups can be so large, at most PIECES for each partition, so they are broadcast at any size of the input.
    large = F.broadcast(sizes.where(F.col(_SIZE) > limit))
    ranked = _sorted_positions(stored.join(large, same, "left_semi"), [*group_cols, *order], _RANK)
    starts = F.broadcast(ranked.groupBy(*keys).agg(F.min(_RANK).alias(_START)))
    piece = F.floor((F.col(_RANK) - F.col(_START)) / limit)
    cut = ranked.join(starts, same).select(*stored.columns, piece.alias(_PIECE))
    whole = stored.join(large, same, "left_anti").withColumn(_PIECE, F.lit(0).cast("long"))
    # The ranges keep each piece together, so the window needs no shuffle of its own.
    dealt = whole.unionByName(cut).repartitionByRange(*ranges, *group_cols, _PIECE)
    place = F.row_number().over(Window.partitionBy(*group_cols, _PIECE).orderBy(*order)) - 1
    return dealt.select(*df.columns, (F.col(_PIECE) * limit + place).alias(name))


def _sorted_positions(df: DataFrame, order_cols: Sequence[str], name: str, ranges: Sequence[int] = ()) -> DataFrame:
    """Positions over all rows, which are sorted across partitions and stored."""
    # Rows that tie on every key are dealt by their id, so many equal rows fill several partitions.
    dealt = df.withColumn(_ROW, F.monotonically_increasing_id()).repartitionByRange(*ranges, *order_cols, _ROW)
    stored = dealt.sortWithinPartitions(*order_cols, _ROW).drop(_ROW).checkpoint()
    placed = stored.withColumn(_ROW, F.monotonically_increasing_id())
    partition = F.shiftright(_ROW, ROW_BITS).cast("int")
    counts = {r[0]: r[1] for r in placed.groupBy(partition).count().collect()}
    before = [0, *accumulate(counts.get(n, 0) for n in range(max(counts, default=-1) + 1))]
    offset = F.get(F.lit(before).cast("array<bigint>"), partition)
    return placed.withColumn(name, offset + F.col(_ROW).bitwiseAND(F.lit((1 << ROW_BITS) - 1))).drop(_ROW)
