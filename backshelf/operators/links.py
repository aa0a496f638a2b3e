"""Link enrichment: cache, ranked search-result selection, merge and verification.

Top-1 per person and kind is a ``min(struct(rank, url))`` aggregate rather
than a window, so it is partially aggregated before the shuffle and no
group is ever held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.functions.text import WS_CLASS
from backshelf.functions.urls import authority, canonical_url, is_well_formed_url
from backshelf.operators.roster import LINK_KINDS, link_search_requests, roster_slice, unverified_authors
from backshelf.schemas import ROSTER_COLUMNS

# Hosts a person's official site is never on; tested as case-sensitive substrings of the URL.
SITE_BLOCKLIST = ["amazon.com", "goodreads.com", "facebook.com", "twitter.com", "instagram.com"]
# The domain a store link must mention, by link kind.
STORE_DOMAINS = {"amazon_page": "amazon.com", "goodreads_page": "goodreads.com"}


def canonical_urls(search_results: DataFrame) -> DataFrame:
    return search_results.select("query", "rank", "url", canonical_url("url").alias("canonical_url"))


def covered_people(roster: DataFrame, fraction: float = 0.5) -> DataFrame:
    """Rows one enrichment run covers: the leading slice, unverified, with a name."""
    return unverified_authors(roster_slice(roster, fraction))


def apply_link_cache(people: DataFrame, link_cache: DataFrame) -> DataFrame:
    """A cache hit (exact name) replaces all three links, blanks included."""
    cache = link_cache.select(
        F.col("author_name").alias("__cached_name"),
        *[F.col(k).alias(f"__cached_{k}") for k in LINK_KINDS],
    )
    joined = people.join(cache, people["author_name"] == cache["__cached_name"], "left")
    hit = F.col("__cached_name").isNotNull()
    out = joined.withColumn("cache_hit", hit)
    for k in LINK_KINDS:
        out = out.withColumn(k, F.when(hit, F.col(f"__cached_{k}")).otherwise(F.col(k)))
    return out.drop("__cached_name", *[f"__cached_{k}" for k in LINK_KINDS])


def _answers(requests: DataFrame, search_results: DataFrame) -> DataFrame:
    results = search_results.select(F.col("query").alias("__q"), "rank", "url")
    return requests.join(results, requests["query"] == results["__q"]).drop("__q")


def _best(candidates: DataFrame) -> DataFrame:
    best = F.min(F.struct("rank", "url"))
    return candidates.groupBy("roster_pos", "kind").agg(best.alias("b")).select(
        "roster_pos", "kind", "b.rank", "b.url"
    )


def pick_domain_link(requests: DataFrame, search_results: DataFrame) -> DataFrame:
    """Best-ranked result whose whole URL mentions the store's domain, per person and kind."""
    kinds = list(STORE_DOMAINS)
    answers = _answers(requests.where(F.col("kind").isin(*kinds)), search_results)
    domain = F.when(F.col("kind") == "amazon_page", F.lit(STORE_DOMAINS["amazon_page"])).otherwise(
        F.lit(STORE_DOMAINS["goodreads_page"])
    )
    return _best(answers.where(F.col("url").contains(domain)))


def pick_official_site(requests: DataFrame, search_results: DataFrame) -> DataFrame:
    """Best-ranked result off the blocklist whose host contains a token of the name."""
    answers = _answers(requests.where(F.col("kind") == "website"), search_results)
    blocked = F.exists(F.array(*[F.lit(d) for d in SITE_BLOCKLIST]), lambda d: F.col("url").contains(d))
    tokens = F.filter(F.split(F.lower("author_name"), f"(?U){WS_CLASS}+"), lambda t: t != "")
    host = F.lower(authority("url"))
    named = F.exists(tokens, lambda t: host.contains(t))
    return _best(answers.where(~blocked & F.coalesce(named, F.lit(False)))).select(
        "roster_pos", "kind", "rank", "url"
    )


def best_links(requests: DataFrame, search_results: DataFrame) -> DataFrame:
    """Winners of both pickers, canonicalized (selection saw the raw URL)."""
    winners = pick_official_site(requests, search_results).unionByName(
        pick_domain_link(requests, search_results)
    )
    return winners.select("roster_pos", "kind", canonical_url("url").alias("url"))


def merge_found_links(misses: DataFrame, found: DataFrame) -> DataFrame:
    """A found link wins; otherwise the old value stays."""
    wide = found.groupBy("roster_pos").agg(
        *[F.max(F.when(F.col("kind") == k, F.col("url"))).alias(f"__found_{k}") for k in LINK_KINDS]
    )
    joined = misses.join(wide, "roster_pos", "left")
    for k in LINK_KINDS:
        joined = joined.withColumn(k, F.coalesce(F.col(f"__found_{k}"), F.col(k)))
    return joined.drop(*[f"__found_{k}" for k in LINK_KINDS])


def upsert_link_cache(link_cache: DataFrame, merged: DataFrame) -> DataFrame:
    """Existing entries unchanged, plus the lowest-position merged row of each new name."""
    first = F.min(F.struct("roster_pos", *LINK_KINDS))
    new = (
        merged.groupBy("author_name")
        .agg(first.alias("m"))
        .select("author_name", *[F.col(f"m.{k}").alias(k) for k in LINK_KINDS])
        .join(link_cache.select("author_name"), "author_name", "left_anti")
    )
    cols = ["author_name", "website", "amazon_page", "goodreads_page"]
    return link_cache.select(*cols).unionByName(new.select(*cols))


def verified_flag():
    ok = is_well_formed_url("website") & is_well_formed_url("amazon_page") & is_well_formed_url("goodreads_page")
    return F.when(ok, F.lit("Yes")).otherwise(F.lit("No"))


def link_changes(
    roster: DataFrame,
    search_results: DataFrame,
    link_cache: DataFrame,
    fraction: float = 0.5,
) -> DataFrame:
    """New links and flag of every roster row one enrichment run covers, with ``cache_hit``.

    A hit takes the cached links and keeps its flag; a miss takes the merged
    search links and is verified. One row per covered roster row.
    """
    after_cache = apply_link_cache(covered_people(roster, fraction), link_cache)
    misses = after_cache.where(~F.col("cache_hit"))
    merged = merge_found_links(misses, best_links(link_search_requests(misses), search_results)).withColumn(
        "verified", verified_flag()
    )
    return after_cache.where(F.col("cache_hit")).unionByName(merged)


def apply_link_changes(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """The roster with the changed rows' links and flag replaced; other rows unchanged."""
    changed = changes.select(
        F.col("roster_pos").alias("__pos"), *[F.col(k).alias(f"__new_{k}") for k in [*LINK_KINDS, "verified"]]
    )
    joined = roster.join(changed, roster["roster_pos"] == changed["__pos"], "left")
    touched = F.col("__pos").isNotNull()
    out = joined
    for k in [*LINK_KINDS, "verified"]:
        out = out.withColumn(k, F.when(touched, F.col(f"__new_{k}")).otherwise(F.col(k)))
    return out.select(*ROSTER_COLUMNS)
