"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

Every row is a leaf: the digest of its columns. The leaves of a group (a source)
stand in order and form a tree of ``FANOUT`` children to a node; the groups' roots,
in order, form another, whose root stands for the whole dataset. A row's proof is
the digests of its siblings on the way up. Whoever holds the root can check a
row by its proof alone: folding the row's leaf with its siblings gives the root.

Trees are built and read by windows over ``LEVELS`` levels at a time. In such a block of
consecutive leaves the nodes of level k stand ``FANOUT ** k`` rows apart, on the
row of their first child. Lag and lead columns at multiples of that distance, masked by
a node's slot and its run's length, give the siblings; the first child hashes
them all to the parent. Blocks have a fixed size, so a source that holds a third of the
rows is spread like the rest, and each round leaves one row for each block.

Nulls have an encoding of their own. Rows are ordered by id and then by leaf, nulls first;
repeated rows are leaves each. A group of one row has that leaf for its root. An empty
table has no proofs. Columns of the input may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backshelf.functions.ordering import with_positions
from backshelf.session import shared_dir

FANOUT = 16
#: Levels of a tree that one window spans.
LEVELS = 2
BLOCK = FANOUT**LEVELS

_SIDES = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """The lower-case hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(*values: Column) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and itself, or a dash for null."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One round up a forest of (tree, place, size, node, ...), with ``size`` the number of nodes in the tree.

    Returns the nodes with ``block`` and ``sides`` (what stands before and after the
    node's ancestors within the block, from the bottom up), and the nodes above.
    """
    inside = Window.partitionBy("tree", "block").orderBy("place")
    rows, sides = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).withColumn("_0", F.col("node")), []
    for level in range(LEVELS):
        stride, digests = FANOUT**level, F.col(f"_{level}")
        at = F.floor(F.col("place") / stride)
        slot, held = at % FANOUT, F.ceil(F.col("size") / stride)
        run = F.least(F.lit(FANOUT), held - (at - slot))
        shown = lambda mask, sibling: F.coalesce(F.when(mask, sibling), F.lit(""))
        lags = [shown(slot >= k, F.lag(digests, k * stride).over(inside)) for k in range(FANOUT - 1, 0, -1)]
        leads = [shown(slot + k < run, F.lead(digests, k * stride).over(inside)) for k in range(1, FANOUT)]
        is_node, is_first = F.col("place") % stride == 0, F.col("place") % (stride * FANOUT) == 0
        # A single node at the top stays as it is and has no siblings.
        both = F.when(is_node & (held > 1), F.struct(F.concat(*lags).alias("before"), F.concat(*leads).alias("after")))
        rows = rows.withColumn(f"_sides{level}", both)
        parent = F.when(held > 1, digest(digests, F.col(f"_sides{level}.after"))).otherwise(digests)
        rows = rows.withColumn(f"_{level + 1}", F.when(is_first, parent))
        # Every row takes its ancestor's siblings from the row that stands for it.
        sides.append(F.last(f"_sides{level}", ignorenulls=True).over(inside) if level else F.col(f"_sides{level}"))
    above = rows.where(F.col("place") % BLOCK == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col(f"_{LEVELS}").alias("node")
    )
    below = rows.withColumn("sides", F.array_compact(F.array(*sides)))
    return below.select(*nodes.columns, "block", "sides"), above


def _prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (tree, place, size, node, ...) with ``sides`` all the way up, and the (tree, node) at the tops."""
    rounds, nodes = [], leaves
    while (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        below, above = _climb(nodes)
        rounds.append(below)
        nodes = above.checkpoint()
    known = nodes.withColumn("sides", F.array().cast(_SIDES))
    for below in reversed(rounds):
        upper = known.select("tree", F.col("place").alias("block"), F.col("sides").alias("_upper"))
        known = below.join(upper, ["tree", "block"]).withColumn("sides", F.concat("sides", "_upper")).drop("_upper", "block")
    return known, nodes.where("place = 0").select("tree", "node")


def fold(node: Column, sides: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(sides, node, lambda below, side: digest(side["before"], below, side["after"]))


def prove_rows(leaves: DataFrame, doc_id: str = "doc_id", group: str = "source", node: str = "leaf") -> DataFrame:
    """``leaves`` with ``sides`` (the siblings by level), ``subroot`` (of the group) and ``root``.

    ``leaves`` should be narrow: it is sorted and stored once. Input columns
    named like an added one are replaced.
    """
    shared_dir(leaves.sparkSession)
    kept = [c for c in leaves.columns if c not in ("sides", "subroot", "root")]
    packed = leaves.select(F.struct(*kept).alias("row"), F.col(group).alias("group"), F.col(doc_id).alias("id"), F.col(node).alias("node"))
    placed = with_positions(packed, ["group", "id", "node"], name="at")
    groups = placed.groupBy(F.col("group").alias("_group")).agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("size"))
    groups = groups.checkpoint()
    rows = placed.join(groups, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("at") - F.col("tree")).alias("place"), "size", "node", "row"
    )
    proved, tops = _prove(rows)
    # The groups' roots, in the order of the groups, are the leaves of one more tree.
    ranked = with_positions(tops.select(F.col("tree").alias("of"), "node"), ["of"], name="place")
    upper, top = _prove(ranked.select(F.lit(0).alias("tree"), "place", F.lit(ranked.count()).alias("size"), "node", "of"))
    root = top.first()
    upper = upper.select(
        F.col("of").alias("tree"),
        F.col("node").alias("subroot"),
        F.lit(root.node if root else None).cast("string").alias("root"),
        F.col("sides").alias("_upper"),
    )
    return proved.join(upper, "tree").select(
        *[F.col("row").getField(c).alias(c) for c in kept], F.concat("sides", "_upper").alias("sides"), "subroot", "root"
    )


def check_rows(proved: DataFrame, found: str) -> DataFrame:
    """``proved`` with ``folded_root``, from the leaf in the column ``found`` and the stored siblings, and ``verified``."""
    folded = proved.withColumn("folded_root", fold(F.col(found), F.col("sides")))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def proof_digest(sides: Column) -> Column:
    """One digest for a whole proof: all siblings from the bottom up, left to right."""
    return digest(F.array_join(F.transform(sides, lambda side: F.concat(side["before"], side["after"])), ""))
