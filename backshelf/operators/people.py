"""The people behind the roster's lines: one line each, links that several of them share, and where people got lost.

Lines belong to one person when their cleaned names are equal ignoring case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.functions.text import is_blank_or_nan, ustrip
from backshelf.functions.urls import canonical_url, is_well_formed_url
from backshelf.operators.catalog import pending_aliases, refresh_rows
from backshelf.operators.extract import alias_author_pages, author_pages, fetch_status
from backshelf.operators.report import author_key, spellings
from backshelf.operators.roster import LINK_KINDS, clean_roster, expand_aliases, roster_rejects
from backshelf.schemas import LINK_COLUMNS, ROSTER_COLUMNS
from backshelf.session import store_parsed

#: What a person's aliases pass on their way to the catalog, after the name itself.
STEPS = ["search_page", "author_link", "author_page", "books"]


def repair_roster(clean: DataFrame) -> DataFrame:
    """One line for each person, with the pen names and links of all their lines.

    The line of the lowest position gives position, name and role. Of several
    links of a kind, one from a verified line comes first, then the lowest
    position. Pen names keep their first spelling. Repairing a repaired roster
    changes nothing.
    """
    person = author_key("author_name").alias("person")
    yes = F.col("verified").eqNullSafe("Yes")

    def link(kind: str):
        usable = F.when(~is_blank_or_nan(kind), F.struct(~yes, F.col("roster_pos"), ustrip(kind).alias("link")))
        return F.min(usable).getField("link").alias(kind)

    people = clean.groupBy(person).agg(
        F.min(F.struct("roster_pos", "author_name", "role")).alias("first"),
        *[link(kind) for kind in LINK_COLUMNS],
        F.when(F.max(yes), F.lit("Yes")).otherwise(F.lit("No")).alias("verified"),
    )
    # Repeats go before the names of a person come together.
    names = (
        expand_aliases(clean)
        .select(person, F.lower("alias").alias("name"), "roster_pos", "alias_pos", "alias")
        .where((F.col("name") != F.col("person")) & (F.col("name") != "nan"))
        .groupBy("person", "name")
        .agg(F.min(F.struct("roster_pos", "alias_pos", "alias")).alias("spelled"))
        .groupBy("person")
        .agg(F.array_sort(F.collect_list("spelled")).alias("spelled"))
        .select("person", F.array_join(F.col("spelled.alias"), ", ").alias("other_names"))
    )
    return people.join(names, "person", "left").select("first.*", "other_names", *LINK_COLUMNS, "verified").select(*ROSTER_COLUMNS)


def shared_links(roster: DataFrame) -> DataFrame:
    """Lines whose link of a kind another person has too, with the number of people who have it.

    ``roster`` is a cleaned one. Links are compared by their canonical form,
    ignoring case and one final slash.
    """
    links = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("link")) for kind in LINK_KINDS])
    held = (
        roster.select("roster_pos", author_key("author_name").alias("person"), F.inline(links))
        .where(is_well_formed_url("link"))
        .withColumn("site", F.regexp_replace(F.lower(canonical_url("link")), r"/\z", ""))
    )
    shared = (
        held.select("kind", "site", "person")
        .distinct()
        .groupBy("kind", "site")
        .agg(F.count(F.lit(1)).alias("people"))
        .where("people >= 2")
    )
    return held.join(shared, ["kind", "site"]).select("roster_pos", "kind", "link", "people")


def _other_spellings(names: DataFrame, stored: DataFrame) -> DataFrame:
    """(author_name, other_spelling): the first stored spelling that differs in case or padding only."""
    key = author_key(ustrip("spelling")).alias("person")
    return (
        names.select("author_name", author_key("author_name").alias("person"))
        .distinct()
        .join(spellings(stored).select("spelling", key), "person")
        .where(F.col("spelling") != F.col("author_name"))
        .groupBy("author_name")
        .agg(F.min("spelling").alias("other_spelling"))
    )


def trace_roster(roster: DataFrame, stored: DataFrame, landed_pages: DataFrame) -> DataFrame:
    """Each roster line's books in the refreshed catalog and, without any, the first step that stopped it.

    ``stopped_at`` is 'name' for lines that cleaning drops, else the first of
    ``STEPS`` that none of the line's aliases got past. Only people without stored
    books need their pages read.
    """
    clean = clean_roster(roster)
    resolved = store_parsed(alias_author_pages(pending_aliases(clean, stored), landed_pages))
    parsed = store_parsed(author_pages(resolved, landed_pages))
    new = refresh_rows(clean, stored, landed_pages, resolved, parsed)
    books = (
        stored.select("author")
        .unionByName(new.select("author"))
        .groupBy(F.col("author").alias("author_name"))
        .agg(F.count(F.lit(1)).alias("book_rows"))
    )
    statuses = landed_pages.select(F.col("url").alias("author_url"), F.col("status").alias("author_status"))
    passed = (
        F.when(F.col("fetch_status") != "ok", 0)
        .when(F.col("author_url").isNull(), 1)
        .when(fetch_status(F.col("author_status")) != "ok", 2)
        .otherwise(3)
    )
    reached = resolved.join(statuses, "author_url", "left").groupBy("roster_pos").agg(F.max(passed).alias("passed"))
    step = F.get(F.array(*map(F.lit, STEPS)), F.col("passed"))
    kept = (
        clean.select("roster_pos", "author_name")
        .join(books, "author_name", "left")
        .join(reached, "roster_pos", "left")
        .join(_other_spellings(clean, stored), "author_name", "left")
        .select(
            "roster_pos",
            "author_name",
            F.coalesce("book_rows", F.lit(0)).alias("book_rows"),
            F.when(F.col("book_rows").isNull(), step).alias("stopped_at"),
            "other_spelling",
        )
    )
    none = F.lit(None).cast("string")
    dropped = roster_rejects(roster).select(
        "roster_pos", none.alias("author_name"), F.lit(0).cast("long").alias("book_rows"), F.lit("name").alias("stopped_at"), none.alias("other_spelling")
    )
    return kept.unionByName(dropped)
