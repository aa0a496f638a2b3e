"""Roster steps: cleaning, aliases, crawl requests and link bookkeeping.

All of them are narrow (no shuffle) except the anti join against the stored
catalog, which first reduces the catalog to its distinct authors with a
map-side partial aggregate, and the slice, which numbers rows without a
single-task window.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.functions.ordering import with_positions
from backshelf.functions.text import clean_text, is_blank_or_nan, ustrip
from backshelf.functions.urls import display_url, is_well_formed_url
from backshelf.schemas import LINK_COLUMNS, ROSTER_COLUMNS

DEFAULT_ROLE = "Author"
SEARCH_BASE = "https://books.example.com"


def _name_state(df: DataFrame):
    name = ustrip("author_name")
    return name, (
        F.when(F.col("author_name").isNull(), F.lit("null_name"))
        .when(name == "", F.lit("blank_name"))
        .when(F.lower(name) == "nan", F.lit("nan_name"))
    )


def clean_roster(roster: DataFrame) -> DataFrame:
    """Strip names and roles, drop unusable names and default a blank role to Author.

    A name is unusable when null, empty after stripping or 'nan' in any case.
    """
    name, reason = _name_state(roster)
    role = ustrip("role")
    return (
        roster.where(reason.isNull())
        .withColumn("author_name", name)
        .withColumn(
            "role", F.when(role.isNull() | (role == ""), F.lit(DEFAULT_ROLE)).otherwise(role)
        )
        .select(*ROSTER_COLUMNS)
    )


def roster_rejects(roster: DataFrame) -> DataFrame:
    """Roster rows that cleaning drops, with the raw name and the reason."""
    _, reason = _name_state(roster)
    return roster.select("roster_pos", "author_name", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def expand_aliases(clean: DataFrame) -> DataFrame:
    """One row per alias: the own name (alias_pos 0), then each non-empty pen name."""
    pen_names = F.filter(
        F.transform(F.split(F.coalesce(F.col("other_names"), F.lit("")), ","), ustrip),
        lambda x: x != "",
    )
    names = F.concat(F.array(F.col("author_name")), pen_names)
    return clean.select(
        "roster_pos", "author_name", "role", F.posexplode(names).alias("alias_pos", "alias")
    ).select(
        "roster_pos", F.col("alias_pos").cast("int"), "author_name", "role", "alias"
    )


def search_url(alias, base: str = SEARCH_BASE):
    """The author-search URL of an alias: spaces become '+', nothing else is encoded."""
    return F.concat(
        F.lit(f"{base}/search?q="),
        F.replace(alias, F.lit(" "), F.lit("+")),
        F.lit("&search_type=authors"),
    )


def author_search_requests(aliases: DataFrame, base: str = SEARCH_BASE) -> DataFrame:
    return aliases.select(
        "roster_pos", "alias_pos", "alias", search_url(F.col("alias"), base).alias("search_url")
    )


def catalog_authors(catalog: DataFrame) -> DataFrame:
    """Distinct stored authors; the partial aggregate collapses a hot author map-side."""
    return catalog.select("author").where(F.col("author").isNotNull()).distinct()


def pending_authors(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cleaned roster rows whose name equals no stored author exactly."""
    known = catalog_authors(catalog)
    return clean.join(known, clean["author_name"] == known["author"], "left_anti").select(
        *ROSTER_COLUMNS
    )


def unverified_authors(roster: DataFrame) -> DataFrame:
    """Raw rows with a non-blank name whose verified flag is not exactly 'Yes'."""
    has_name = F.coalesce(ustrip("author_name") != "", F.lit(False))
    return roster.where(has_name & ~F.col("verified").eqNullSafe("Yes"))


def roster_slice(roster: DataFrame, fraction: float = 0.5) -> DataFrame:
    """The rows ranked below floor(n * fraction) by roster_pos, n counting every row."""
    ranked = with_positions(roster, ["roster_pos"], name="__rank")
    cut = math.floor(ranked.count() * fraction)
    return ranked.where(F.col("__rank") < F.lit(cut)).select(*roster.columns)


def verify_links(roster: DataFrame) -> DataFrame:
    """verified = 'Yes' when website, Amazon and Goodreads links are all well formed."""
    ok = (
        is_well_formed_url("website")
        & is_well_formed_url("amazon_page")
        & is_well_formed_url("goodreads_page")
    )
    return roster.select(
        "roster_pos",
        "author_name",
        "website",
        "amazon_page",
        "goodreads_page",
        F.when(ok, F.lit("Yes")).otherwise(F.lit("No")).alias("verified"),
    )


def audio_status(role, audible_page):
    """Yes for narrators, Maybe with a usable Audible link, otherwise No."""
    return (
        F.when(F.coalesce(F.lower(role) == "narrator", F.lit(False)), F.lit("Yes"))
        .when(~is_blank_or_nan(audible_page), F.lit("Maybe"))
        .otherwise(F.lit("No"))
    )


def classify_audio(clean: DataFrame) -> DataFrame:
    return clean.select(
        "roster_pos",
        "author_name",
        "role",
        audio_status(F.col("role"), F.col("audible_page")).alias("audio"),
    )


# Flag spellings, compared lower-cased after cleaning.
YES_WORDS = ["yes", "y", "true", "1"]
NO_WORDS = ["no", "n", "false", "0"]
MAYBE_WORDS = ["maybe", "m", "?", "possible"]


def flag_value(c):
    v = clean_text(c)
    low = F.lower(v)
    return (
        F.when(low.isin(*YES_WORDS), F.lit("Yes"))
        .when(low.isin(*NO_WORDS), F.lit("No"))
        .when(low.isin(*MAYBE_WORDS), F.lit("Maybe"))
        .otherwise(v)
    )


def normalize_flags(roster: DataFrame) -> DataFrame:
    return roster.select("roster_pos", "verified", flag_value(F.col("verified")).alias("verified_flag"))


# The three link kinds a search can fill, with the query suffix of each.
LINK_KINDS = ["website", "amazon_page", "goodreads_page"]


def link_search_requests(people: DataFrame) -> DataFrame:
    """Three web-search queries per person; the Amazon one depends on the exact role."""
    name = F.col("author_name")
    amazon = F.when(
        F.col("role").eqNullSafe("Author"), F.lit(" Amazon author page")
    ).otherwise(F.lit(" Amazon narrator page"))
    requests = F.array(
        F.struct(F.lit("website").alias("kind"), F.concat(name, F.lit(" official site")).alias("query")),
        F.struct(F.lit("amazon_page").alias("kind"), F.concat(name, amazon).alias("query")),
        F.struct(
            F.lit("goodreads_page").alias("kind"), F.concat(name, F.lit(" Goodreads profile")).alias("query")
        ),
    )
    return people.select("roster_pos", "author_name", F.inline(requests))


def display_urls(roster: DataFrame) -> DataFrame:
    return roster.select("roster_pos", *[display_url(c).alias(c) for c in LINK_COLUMNS])


def duplicate_roster_names(clean: DataFrame) -> DataFrame:
    """Cleaned names held by two or more rows, with their positions ascending."""
    return (
        clean.groupBy("author_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("roster_pos").alias("first_pos"),
            F.array_sort(F.collect_list("roster_pos")).alias("positions"),
        )
        .where(F.col("rows") >= 2)
    )


def link_coverage(roster: DataFrame) -> DataFrame:
    """Per link kind: rows, rows with a link present and rows with a well-formed link."""

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    sums = []
    for kind in LINK_COLUMNS:
        sums += [n(~is_blank_or_nan(kind)).alias(f"{kind}__present"), n(is_well_formed_url(kind)).alias(f"{kind}__wf")]
    totals = roster.agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("verified").eqNullSafe("Yes")).alias("verified_yes"),
        *sums,
    )
    per_kind = F.array(
        *[
            F.struct(
                F.lit(k).alias("kind"),
                F.coalesce(F.col(f"{k}__present"), F.lit(0)).alias("present"),
                F.coalesce(F.col(f"{k}__wf"), F.lit(0)).alias("well_formed"),
            )
            for k in LINK_COLUMNS
        ]
    )
    return totals.select(
        F.col("rows"), F.coalesce(F.col("verified_yes"), F.lit(0)).alias("verified_yes"), F.inline(per_kind)
    ).select("kind", "rows", "present", "well_formed", "verified_yes")
