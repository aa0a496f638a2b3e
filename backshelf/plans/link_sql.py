"""DuckDB statements of what the link-enrichment jobs return, used to test them."""

from __future__ import annotations

from backshelf.plans.sql_fragments import COVERED_CTE, SLICE_CTE, WS, strip, well_formed

_HTTP_URL = r"(?s)^([Hh][Tt][Tt][Pp][Ss]?)://([^/?#]*)([^?#]*)"


def canonical(u: str) -> str:
    path = f"regexp_replace(regexp_extract({u}, '{_HTTP_URL}', 3), ';[^/]*\\z', '')"
    return (
        f"(CASE WHEN {u} IS NULL OR {u} = '' THEN NULL "
        f"WHEN regexp_matches({u}, '{_HTTP_URL}') THEN "
        f"lower(regexp_extract({u}, '{_HTTP_URL}', 1)) || '://' || regexp_extract({u}, '{_HTTP_URL}', 2) || {path} "
        f"ELSE {u} END)"
    )


CANONICAL_URLS = f"SELECT query, rank, url, {canonical('url')} AS canonical_url FROM search_results"

BLOCKLIST = ["amazon.com", "goodreads.com", "facebook.com", "twitter.com", "instagram.com"]

LINKS_CTE = f"""
{SLICE_CTE}, {COVERED_CTE},
after_cache AS (
    SELECT r.roster_pos, r.author_name, r.role, r.other_names,
           CASE WHEN c.author_name IS NOT NULL THEN c.website ELSE r.website END AS website,
           CASE WHEN c.author_name IS NOT NULL THEN c.amazon_page ELSE r.amazon_page END AS amazon_page,
           CASE WHEN c.author_name IS NOT NULL THEN c.goodreads_page ELSE r.goodreads_page END AS goodreads_page,
           r.audible_page, r.verified, c.author_name IS NOT NULL AS cache_hit
    FROM covered r LEFT JOIN link_cache c ON c.author_name = r.author_name
),
misses AS (SELECT * FROM after_cache WHERE NOT cache_hit),
requests AS (
    SELECT roster_pos, author_name, 'website' AS kind, author_name || ' official site' AS query FROM misses
    UNION ALL
    SELECT roster_pos, author_name, 'amazon_page',
           author_name || CASE WHEN role IS NOT DISTINCT FROM 'Author' THEN ' Amazon author page'
                               ELSE ' Amazon narrator page' END
    FROM misses
    UNION ALL
    SELECT roster_pos, author_name, 'goodreads_page', author_name || ' Goodreads profile' FROM misses
),
answers AS (
    SELECT q.roster_pos, q.author_name, q.kind, s.rank, s.url
    FROM requests q JOIN search_results s ON s.query = q.query
),
domain_links AS (
    SELECT roster_pos, kind, rank, url FROM (
        SELECT *, row_number() OVER (PARTITION BY roster_pos, kind ORDER BY rank, url) AS rn
        FROM answers
        WHERE (kind = 'amazon_page' AND contains(url, 'amazon.com'))
           OR (kind = 'goodreads_page' AND contains(url, 'goodreads.com'))
    ) WHERE rn = 1
),
site_links AS (
    SELECT roster_pos, kind, rank, url FROM (
        SELECT *, row_number() OVER (PARTITION BY roster_pos, kind ORDER BY rank, url) AS rn
        FROM answers
        WHERE kind = 'website'
          AND NOT ({' OR '.join(f"contains(url, '{d}')" for d in BLOCKLIST)})
          AND len(list_filter(
                list_filter(regexp_split_to_array(lower(author_name), '{WS}+'), lambda t: t <> ''),
                lambda t: contains(lower(regexp_extract(url, '(?s)://([^/?#]*)', 1)), t))) > 0
    ) WHERE rn = 1
),
best_links AS (
    SELECT roster_pos, kind, {canonical('url')} AS url FROM site_links
    UNION ALL
    SELECT roster_pos, kind, {canonical('url')} AS url FROM domain_links
),
merged AS (
    SELECT m.roster_pos, m.author_name, m.role, m.other_names,
           coalesce(w.url, m.website) AS website,
           coalesce(g.url, m.goodreads_page) AS goodreads_page,
           coalesce(a.url, m.amazon_page) AS amazon_page,
           m.audible_page, m.verified
    FROM misses m
    LEFT JOIN best_links w ON w.roster_pos = m.roster_pos AND w.kind = 'website'
    LEFT JOIN best_links a ON a.roster_pos = m.roster_pos AND a.kind = 'amazon_page'
    LEFT JOIN best_links g ON g.roster_pos = m.roster_pos AND g.kind = 'goodreads_page'
)"""

APPLY_LINK_CACHE = f"""
WITH {LINKS_CTE}
SELECT roster_pos, author_name, role, website, amazon_page, goodreads_page, verified, cache_hit
FROM after_cache
"""

PICK_DOMAIN_LINK = f"WITH {LINKS_CTE} SELECT * FROM domain_links"

PICK_OFFICIAL_SITE = f"WITH {LINKS_CTE} SELECT * FROM site_links"

BEST_LINKS = f"WITH {LINKS_CTE} SELECT * FROM best_links"

MERGE_FOUND_LINKS = f"""
WITH {LINKS_CTE}
SELECT roster_pos, author_name, website, amazon_page, goodreads_page, verified FROM merged
"""

UPSERT_LINK_CACHE = f"""
WITH {LINKS_CTE},
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY author_name ORDER BY roster_pos) AS rn
                   FROM merged) WHERE rn = 1
)
SELECT author_name, website, amazon_page, goodreads_page FROM link_cache
UNION ALL
SELECT author_name, website, amazon_page, goodreads_page FROM firsts
WHERE author_name NOT IN (SELECT author_name FROM link_cache)
"""

ENRICH_LINKS = f"""
WITH {LINKS_CTE},
changed AS (
    SELECT roster_pos, website, goodreads_page, amazon_page, verified FROM after_cache WHERE cache_hit
    UNION ALL
    SELECT roster_pos, website, goodreads_page, amazon_page,
           CASE WHEN {well_formed('website')} AND {well_formed('amazon_page')} AND {well_formed('goodreads_page')}
                THEN 'Yes' ELSE 'No' END
    FROM merged
)
SELECT r.roster_pos, r.author_name, r.role, r.other_names,
       CASE WHEN c.roster_pos IS NULL THEN r.website ELSE c.website END AS website,
       CASE WHEN c.roster_pos IS NULL THEN r.goodreads_page ELSE c.goodreads_page END AS goodreads_page,
       CASE WHEN c.roster_pos IS NULL THEN r.amazon_page ELSE c.amazon_page END AS amazon_page,
       r.audible_page,
       CASE WHEN c.roster_pos IS NULL THEN r.verified ELSE c.verified END AS verified
FROM roster r LEFT JOIN changed c ON c.roster_pos = r.roster_pos
"""

# The cache as the JSON reader returns it: a link absent from an entry reads as ''.
SCAN_LINK_CACHE = """
SELECT author_name, coalesce(website, '') AS website, coalesce(amazon_page, '') AS amazon_page,
       coalesce(goodreads_page, '') AS goodreads_page
FROM link_cache
"""

SHARED_LINKS = f"""
WITH enriched AS ({ENRICH_LINKS}),
links AS (
    SELECT roster_pos, author_name, unnest(['website', 'amazon_page', 'goodreads_page']) AS kind,
           unnest([website, amazon_page, goodreads_page]) AS link
    FROM enriched
),
held AS (
    SELECT roster_pos, lower({strip('author_name')}) AS person, kind, link,
           regexp_replace(lower({canonical('link')}), '/$', '') AS site
    FROM links WHERE {well_formed('link')} AND lower({strip('author_name')}) NOT IN ('', 'nan')
),
sites AS (SELECT kind, site, count(DISTINCT person) AS people FROM held GROUP BY kind, site)
SELECT roster_pos, kind, link, people FROM held JOIN sites USING (kind, site) WHERE people >= 2
"""
