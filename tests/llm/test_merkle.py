"""Merkle manifests against a plain tree over Python lists."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from backshelf.llm.merkle import FANOUT, check_rows, leaf, proof_digest, prove_rows


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and what stands before and after each leaf's ancestors, from the bottom up."""
    sides: list[list[tuple[str, str]]] = [[] for _ in leaves]
    at, level = list(range(len(leaves))), leaves
    while len(level) > 1:
        for n, place in enumerate(at):
            slot, run = place % FANOUT, level[place - place % FANOUT :][:FANOUT]
            sides[n].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            at[n] = place // FANOUT
        level = [digest(*level[k : k + FANOUT]) for k in range(0, len(level), FANOUT)]
    return level[0], sides


def manifest(rows: list[tuple]) -> list[tuple]:
    """(id, leaf, subroot, root, proof) for rows of (id, source, text)."""
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], digest(*map(value, row))))
    first_null = lambda v: (v is not None, v if isinstance(v, int) else (v or "").encode())
    names = sorted(groups, key=first_null)
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (first_null(r[0]), r[1]))
        trees[name] = tree([node for _, node in groups[name]])
    root, upper = tree([trees[name][0] for name in names])
    return [
        (doc, node, trees[name][0], root, digest(*[before + after for before, after in own + above]))
        for name, above in zip(names, upper)
        for (doc, node), own in zip(groups[name], trees[name][1])
    ]


def proofs(docs) -> list[tuple]:
    leaves = docs.select("doc_id", "source", leaf(*[F.col(c) for c in ("doc_id", "source", "text")]).alias("leaf"))
    found = prove_rows(leaves).select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("sides")))
    return [tuple(r) for r in found.collect()]


def test_trees_of_every_shape(spark):
    sizes = {None: 1, "": 2, "é": 16, "hot": 700, "a": 17, "b": 257, "z": 256}
    rows = [(n * 7 + len(sizes), source, f"Text {n} ü") for source, size in sizes.items() for n in range(size)]
    rows += [(None, "a", None), (3, "a", ""), (3, "a", ""), (3, "a", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(6)
    assert sorted(proofs(docs), key=str) == sorted(manifest(rows), key=str)


def test_many_small_groups_and_one_row(spark):
    rows = [(n, f"s{n:04}", "x") for n in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert sorted(proofs(docs)) == sorted(manifest(rows))
    assert proofs(docs.where("doc_id = 5")) == manifest(rows[5:6])
    assert proofs(docs.where("false")) == []


def test_altered_rows_do_not_fit_the_root(spark):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 3).alias("source"), F.lit("Text").alias("text"))
    read = F.when(F.col("doc_id") % 50 == 0, "text").otherwise(F.col("text"))
    leaves = docs.select("*", leaf(F.col("doc_id"), F.col("text")).alias("leaf"), leaf(F.col("doc_id"), read).alias("found"))
    checked = check_rows(prove_rows(leaves), "found")
    assert sorted(r[0] for r in checked.where("NOT verified").select("doc_id").collect()) == list(range(0, 600, 50))
    assert checked.count() == 600


def test_input_columns_keep_their_names(spark):
    names = ["tree", "place", "size", "node", "block", "row", "at", "group", "_0", "sides"]
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("l").alias("leaf"), *[F.col("id").alias(n) for n in names])
    proved = prove_rows(docs)
    assert proved.columns == ["doc_id", "source", "leaf", *names[:-1], "sides", "subroot", "root"]
    assert proved.where(" OR ".join(f"`{n}` != doc_id" for n in names[:-1])).count() == 0
