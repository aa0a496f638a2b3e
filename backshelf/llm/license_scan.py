"""Licence notices inside documents: which template, and where.

Texts and templates are compared by shingles, in lower case and without
punctuation: of two words for notices, of five for templates of ``LONG`` words and
more, whose common word pairs would stand all over ordinary prose. Shingles that no
template has leave before anything is shuffled.

MinHash retrieves the templates that a place may hold. Documents are cut into
overlapping windows, for each size of template, so that every notice of that size
lies whole in one of them. A window and a template that agree in one of ``BANDS``
minimum hashes are a candidate. A window may be almost four times as long as the
notice, so bands have a single row: even in a window full of other notices,
at least 0.19 of all shingles are shared, and 1 - 0.81 ** 40 > 0.999 of such notices are retrieved.

Exact containment decides on candidates. Each shingle gives the place where its
template would begin. Shingles that agree on it, give or take a quarter of the
template, form one span, so a span takes in neither the next notice nor stray words
before its own. It must hold ``LEAST_CONTAINED`` of the template's shingles.

Where one span covers most of another, that with more matching words stands: a
notice inside a full licence text is part of it, and neighbouring notices all stay.

Rows are keyed by document, so common notices, skewed sources and copies do not gather
in one task. Templates are a parameter of some hundred entries. Null and empty texts hold no
notice; rows equal in id and text report once.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backshelf.session import shared_dir

LEAST_CONTAINED = 0.8
LONG = 80
#: Minimum hashes of a window or a template, each a band of its own.
BANDS = 40
#: Words in a shingle of a notice, and of a long template.
WIDTHS = (2, 5)

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)

#: Short notices and standard headers by SPDX identifier; LicenseRef names are for notices without one.
HEADERS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("LicenseRef-all-rights-reserved", "All rights reserved"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License"),
    ("ISC", "Released under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("GPL-2.0", _GNU_HEADER.format("General Public License", "2")),
    ("GPL-3.0", _GNU_HEADER.format("General Public License", "3")),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU_HEADER.format("Affero General Public License", "3")),
]

#: The headers, and the full texts in the folder ``licenses``, named by SPDX identifier.
NOTICES = HEADERS + [(p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "licenses").glob("*.txt"))]


def _word_hashes(text: Column) -> Column:
    plain = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(plain, lambda word: F.xxhash64(word))


def _shingle(words: Column, place: Column, width: int) -> Column:
    """A hash of the ``width`` words from ``place`` on."""
    return F.xxhash64(F.lit(width), *[F.get(words, place + k) for k in range(width)])


def _template_table(docs: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """(shingle, nth, width, template, license, reach, size): the shingles that a template holds once, and their number.

    ``reach`` is the power of two that a notice of this template, a quarter longer at most, fits in.
    """
    numbered = [(n, name, notice) for n, (name, notice) in enumerate(templates)]
    notices = docs.sparkSession.createDataFrame(numbered, "template int, license string, notice string")
    words = notices.select("template", "license", _word_hashes(F.col("notice")).alias("words"))
    words = words.withColumns(
        {
            "width": F.when(F.size("words") < LONG, WIDTHS[0]).otherwise(WIDTHS[1]),
            "reach": F.pow(F.lit(2), F.ceil(F.log2(F.size("words") * 1.25))).cast("int"),
        }
    )
    shingle = lambda _, n: F.when(F.col("width") == WIDTHS[0], _shingle(F.col("words"), n, WIDTHS[0])).otherwise(
        _shingle(F.col("words"), n, WIDTHS[1])
    )
    placed = words.select("*", F.posexplode(F.transform("words", shingle)).alias("nth", "shingle"))
    single = (
        placed.where(F.col("nth") + F.col("width") <= F.size("words"))
        .groupBy("template", "license", "width", "reach", "shingle")
        .agg(F.min("nth").alias("nth"), F.count("*").alias("times"))
        .where("times = 1")
        .drop("times")
    )
    return single.withColumn("size", F.count("*").over(Window.partitionBy("template")))


def _bands(sets: DataFrame, *columns: str) -> DataFrame:
    """``columns`` with (band, least) for each minimum hash of the shingles in ``held``."""
    least = lambda band: F.array_min(F.transform("held", lambda shingle: F.xxhash64(shingle, band)))
    sketch = F.transform(F.sequence(F.lit(1), F.lit(BANDS)), least)
    return sets.select(*columns, F.posexplode(sketch).alias("band", "least"))


def _retrieve(hits: DataFrame, templates: DataFrame) -> DataFrame:
    """(row, template): the templates whose sketch meets that of a window of the document."""
    half = F.col("reach") / 2
    last = F.floor(F.col("place") / half)
    windows = (
        # Windows of one and a half reaches start at every half.
        hits.select("row", "reach", "shingle", "size", F.explode(F.sequence(last - 2, last)).alias("window"))
        .groupBy("row", "reach", "window")
        .agg(F.collect_set("shingle").alias("held"), F.min("size").alias("smallest"))
        .where(F.size("held") >= LEAST_CONTAINED * F.col("smallest"))
    )
    whole = templates.groupBy("reach", "template").agg(F.collect_set("shingle").alias("held"))
    known = F.broadcast(_bands(whole, "reach", "template"))
    return _bands(windows, "row", "reach").join(known, ["reach", "band", "least"]).select("row", "template").distinct()


def _apart(spans: Column) -> Column:
    """Of spans in order of preference, those that share no more than half of the shorter with a better one."""

    def covers(a: Column, b: Column) -> Column:
        shared = F.least(a["end"], b["end"]) - F.greatest(a["start"], b["start"])
        return 2 * shared > F.least(a["end"] - a["start"], b["end"] - b["start"])

    add = lambda kept, span: F.when(F.exists(kept, lambda k: covers(k, span)), kept).otherwise(
        F.concat(kept, F.array(span))
    )
    return F.aggregate(spans, F.slice(spans, 1, 1), add)


def find_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = NOTICES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, row, start, license, contained): the best template for each place that holds a notice.

    ``start`` counts words from 0; ``row`` is a hash of id and text; ``contained``
    is the share of the template's shingles found there.
    """
    shared_dir(docs.sparkSession)
    known = _template_table(docs, templates)
    words = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("row"), _word_hashes(F.col(text)).alias("words")
    )
    shingles = F.transform("words", lambda _, n: F.array(*[_shingle(F.col("words"), n, width) for width in WIDTHS]))
    hits = (
        words.select("doc_id", "row", F.posexplode(shingles).alias("place", "both"))
        .select("doc_id", "row", "place", F.explode("both").alias("shingle"))
        .join(F.broadcast(known), "shingle")
        .checkpoint()
    )
    candidates = hits.join(_retrieve(hits, known), ["row", "template"], "left_semi")
    placed = candidates.withColumn("origin", F.col("place") - F.col("nth"))
    by_origin = Window.partitionBy("doc_id", "row", "template").orderBy("origin")
    slack = F.greatest(F.lit(1), F.floor(F.col("size") / 4))
    breaks = F.coalesce(F.col("origin") - F.lag("origin").over(by_origin) > slack, F.lit(True)).cast("int")
    spans = (
        placed.withColumn("breaks", breaks)
        .withColumn("run", F.sum("breaks").over(by_origin.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "row", "template", "license", "size", "width", "run")
        .agg(
            F.size(F.collect_set("nth")).alias("matched"),
            F.min("place").alias("start"),
            (F.max("place") + F.col("width")).alias("end"),
        )
        .withColumn("contained", F.col("matched") / F.col("size"))
        .where(F.col("contained") >= LEAST_CONTAINED)
    )
    in_text = Window.partitionBy("doc_id", "row").orderBy("start", "end")
    before = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    touching = spans.withColumn("opens", F.coalesce(F.col("start") >= before, F.lit(True)).cast("int"))
    span = F.struct(
        (F.col("matched") + F.col("width")).alias("words"), "contained", (-F.col("start")).alias("first"), "license", "start", "end"
    )
    return (
        touching.withColumn("group", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "row", "group")
        .agg(F.sort_array(F.collect_set(span), asc=False).alias("spans"))
        .select("doc_id", "row", F.explode(_apart(F.col("spans"))).alias("span"))
        .select("doc_id", "row", "span.start", "span.license", "span.contained")
    )
