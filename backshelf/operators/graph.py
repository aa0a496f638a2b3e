"""Connected components over edge tables, and roster rows grouped by shared aliases.

``connected_components`` contracts the graph with alternating star steps: every
node hands its neighbours to its smallest neighbour until each component is one
star around its smallest node. The number of rounds grows with the logarithm of
the longest chain. Each step is a partially aggregated ``min`` and an equi-join,
so a node with very many neighbours is split like any other skewed join key, and
each round is checkpointed so that a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.session import shared_dir


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Per (node, neighbour) row, the smallest of the node and all its neighbours as ``root``."""
    roots = links.groupBy("node").agg(F.min("neighbour").alias("root"))
    return links.join(roots, "node").withColumn("root", F.least("node", "root"))


def _pairs(larger, smaller) -> list:
    return [larger.alias("node"), smaller.alias("neighbour")]


def _star_round(edges: DataFrame) -> DataFrame:
    """One large-star step and one small-star step over (node, neighbour), node > neighbour."""
    both = edges.unionByName(edges.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
    large = (
        _towards_smallest(both)
        .where(F.col("neighbour") > F.col("node"))
        .select(*_pairs(F.col("neighbour"), F.col("root")))
        .distinct()
    )
    near = _towards_smallest(large)
    small = near.select(*_pairs(F.col("neighbour"), F.col("root"))).unionByName(
        near.select(*_pairs(F.col("node"), F.col("root")))
    )
    return small.where(F.col("node") > F.col("neighbour")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "neighbour"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, whose first two columns hold linked node numbers.

    ``component`` is the smallest node reachable, the node itself included.
    Self links give their node a component of its own; rows with a null end are ignored.
    """
    shared_dir(edges.sparkSession)
    left, right = (F.col(c) for c in edges.columns[:2])
    links = edges.select(*_pairs(F.greatest(left, right), F.least(left, right))).where(
        left.isNotNull() & right.isNotNull()
    )
    links = links.distinct().checkpoint()
    stars = links.where(F.col("node") > F.col("neighbour"))
    before = None
    while (now := _fingerprint(stars)) != before:
        stars, before = _star_round(stars).checkpoint(), now
    roots = links.select(F.col("neighbour").alias("node")).join(stars.select("node"), "node", "left_anti").distinct()
    return stars.select("node", F.col("neighbour").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def shared_alias_groups(aliases: DataFrame) -> DataFrame:
    """(roster_pos, group_id, group_size) for rows in a group of two or more rows.

    Rows that hold an alias with equal lower-cased text are linked, directly or
    through others. Each row links to the smallest row of each of its aliases,
    so a widespread alias adds one link per row. group_id is the smallest
    roster_pos of the group.
    """
    holders = aliases.select("roster_pos", F.lower("alias").alias("alias_key"))
    first = holders.groupBy("alias_key").agg(F.min("roster_pos").alias("first_pos"))
    links = holders.join(first, "alias_key").where(F.col("roster_pos") > F.col("first_pos"))
    groups = connected_components(links.select("roster_pos", "first_pos"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("roster_pos"), F.col("component").alias("group_id"), "group_size"
    )
