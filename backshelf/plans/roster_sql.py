"""DuckDB statements of what the roster jobs return, used to test them."""

from __future__ import annotations

from backshelf.plans.sql_fragments import (
    ALIASES_CTE,
    CLEAN_ROSTER_CTE,
    COVERED_CTE,
    SLICE_CTE,
    blank_or_nan,
    clean,
    search_url,
    strip,
    well_formed,
)

CLEAN_ROSTER = f"WITH {CLEAN_ROSTER_CTE} SELECT * FROM clean_roster"

ROSTER_REJECTS = f"""
SELECT roster_pos, author_name,
       CASE WHEN author_name IS NULL THEN 'null_name'
            WHEN {strip('author_name')} = '' THEN 'blank_name'
            ELSE 'nan_name' END AS reason
FROM roster
WHERE author_name IS NULL OR {strip('author_name')} = '' OR lower({strip('author_name')}) = 'nan'
"""

EXPAND_ALIASES = f"WITH {CLEAN_ROSTER_CTE}, {ALIASES_CTE} SELECT * FROM aliases"

AUTHOR_SEARCH_REQUESTS = f"""
WITH {CLEAN_ROSTER_CTE}, {ALIASES_CTE}
SELECT roster_pos, alias_pos, alias, {search_url('alias')} AS search_url FROM aliases
"""

PENDING_AUTHORS = f"""
WITH {CLEAN_ROSTER_CTE}
SELECT * FROM clean_roster c
WHERE NOT EXISTS (SELECT 1 FROM backlist b WHERE b.author = c.author_name)
"""

UNVERIFIED_AUTHORS = f"""
SELECT * FROM roster
WHERE author_name IS NOT NULL AND {strip('author_name')} <> '' AND verified IS DISTINCT FROM 'Yes'
"""

ROSTER_SLICE = f"WITH {SLICE_CTE} SELECT * FROM roster_slice"

VERIFY_LINKS = f"""
SELECT roster_pos, author_name, website, amazon_page, goodreads_page,
       CASE WHEN {well_formed('website')} AND {well_formed('amazon_page')} AND {well_formed('goodreads_page')}
            THEN 'Yes' ELSE 'No' END AS verified
FROM roster
"""

CLASSIFY_AUDIO = f"""
WITH {CLEAN_ROSTER_CTE}
SELECT roster_pos, author_name, role,
       CASE WHEN lower(role) = 'narrator' THEN 'Yes'
            WHEN NOT {blank_or_nan('audible_page')} THEN 'Maybe'
            ELSE 'No' END AS audio
FROM clean_roster
"""

LINK_SEARCH_REQUESTS = f"""
WITH {SLICE_CTE}, {COVERED_CTE}
SELECT roster_pos, author_name, 'website' AS kind, author_name || ' official site' AS query FROM covered
UNION ALL
SELECT roster_pos, author_name, 'amazon_page',
       author_name || CASE WHEN role IS NOT DISTINCT FROM 'Author' THEN ' Amazon author page'
                           ELSE ' Amazon narrator page' END
FROM covered
UNION ALL
SELECT roster_pos, author_name, 'goodreads_page', author_name || ' Goodreads profile' FROM covered
"""

NORMALIZE_FLAGS = f"""
SELECT roster_pos, verified,
       CASE WHEN lower({clean('verified')}) IN ('yes', 'y', 'true', '1') THEN 'Yes'
            WHEN lower({clean('verified')}) IN ('no', 'n', 'false', '0') THEN 'No'
            WHEN lower({clean('verified')}) IN ('maybe', 'm', '?', 'possible') THEN 'Maybe'
            ELSE {clean('verified')} END AS verified_flag
FROM roster
"""


def _display(c: str) -> str:
    s = strip(c)
    return (
        f"CASE WHEN {c} IS NULL OR {s} = '' THEN NULL "
        f"WHEN starts_with({s}, 'http://') OR starts_with({s}, 'https://') THEN {s} "
        f"ELSE 'https://' || {s} END AS {c}"
    )


DISPLAY_URLS = f"""
SELECT roster_pos, {_display('website')}, {_display('goodreads_page')},
       {_display('amazon_page')}, {_display('audible_page')}
FROM roster
"""

DUPLICATE_ROSTER_NAMES = f"""
WITH {CLEAN_ROSTER_CTE}
SELECT author_name, count(*) AS rows, min(roster_pos) AS first_pos,
       list_sort(list(roster_pos)) AS positions
FROM clean_roster GROUP BY author_name HAVING count(*) >= 2
"""


def _coverage(kind: str) -> str:
    return f"""
SELECT '{kind}' AS kind, count(*) AS rows,
       CAST(coalesce(sum(CASE WHEN NOT {blank_or_nan(kind)} THEN 1 ELSE 0 END), 0) AS BIGINT) AS present,
       CAST(coalesce(sum(CASE WHEN {well_formed(kind)} THEN 1 ELSE 0 END), 0) AS BIGINT) AS well_formed,
       CAST(coalesce(sum(CASE WHEN verified IS NOT DISTINCT FROM 'Yes' THEN 1 ELSE 0 END), 0) AS BIGINT)
           AS verified_yes
FROM roster"""


LINK_COVERAGE = " UNION ALL ".join(
    _coverage(k) for k in ["website", "goodreads_page", "amazon_page", "audible_page"]
)

# Rows linked through a shared lower-cased alias, closed transitively.
SHARED_ALIAS_GROUPS = f"""
WITH RECURSIVE {CLEAN_ROSTER_CTE}, {ALIASES_CTE},
edges AS (SELECT DISTINCT roster_pos, lower(alias) AS k FROM aliases),
pairs AS (SELECT DISTINCT a.roster_pos AS s, b.roster_pos AS d FROM edges a JOIN edges b USING (k)),
reach(s, d) AS (
    SELECT s, d FROM pairs
    UNION
    SELECT r.s, p.d FROM reach r JOIN pairs p ON r.d = p.s
)
SELECT s AS roster_pos, min(d) AS group_id, count(DISTINCT d) AS group_size
FROM reach GROUP BY s HAVING count(DISTINCT d) >= 2
"""

WRITE_LINK_STATE = f"""
SELECT roster_pos,
       nullif(author_name, '') AS author_name, nullif(role, '') AS role,
       nullif(other_names, '') AS other_names, nullif(website, '') AS website,
       nullif(goodreads_page, '') AS goodreads_page, nullif(amazon_page, '') AS amazon_page,
       nullif(audible_page, '') AS audible_page, nullif(verified, '') AS verified
FROM roster
"""

# The roster as the CSV ingest reads it back: empty cells are null and a null
# verified becomes 'No'.
SCAN_ROSTER = """
SELECT roster_pos,
       nullif(author_name, '') AS author_name, nullif(role, '') AS role,
       nullif(other_names, '') AS other_names, nullif(website, '') AS website,
       nullif(goodreads_page, '') AS goodreads_page, nullif(amazon_page, '') AS amazon_page,
       nullif(audible_page, '') AS audible_page, coalesce(nullif(verified, ''), 'No') AS verified
FROM roster
"""

ATTACH_PAGES = f"""
WITH {CLEAN_ROSTER_CTE}, {ALIASES_CTE},
requests AS (SELECT roster_pos, alias_pos, {search_url('alias')} AS search_url FROM aliases)
SELECT r.roster_pos, r.alias_pos, r.search_url, p.status, p.html,
       CASE WHEN p.url IS NULL THEN 'missing' WHEN p.status >= 400 THEN 'http_error' ELSE 'ok' END
           AS fetch_status
FROM requests r LEFT JOIN landed_pages p ON p.url = r.search_url
"""


def _first_link(c: str) -> str:
    usable = f"NOT {blank_or_nan(c)}"
    return f"first({strip(c)} ORDER BY verified IS DISTINCT FROM 'Yes', roster_pos) FILTER ({usable}) AS {c}"


REPAIR_ROSTER = f"""
WITH {CLEAN_ROSTER_CTE}, {ALIASES_CTE},
people AS (
    SELECT lower(author_name) AS k, min(roster_pos) AS roster_pos, arg_min(author_name, roster_pos) AS author_name,
           arg_min(role, roster_pos) AS role, {_first_link("website")}, {_first_link("goodreads_page")},
           {_first_link("amazon_page")}, {_first_link("audible_page")},
           CASE WHEN bool_or(verified = 'Yes') THEN 'Yes' ELSE 'No' END AS verified
    FROM clean_roster GROUP BY 1
),
pen_names AS (
    SELECT lower(author_name) AS k, first(alias ORDER BY roster_pos, alias_pos) AS alias, min((roster_pos, alias_pos)) AS place
    FROM aliases WHERE lower(alias) NOT IN (lower(author_name), 'nan') GROUP BY lower(author_name), lower(alias)
),
names AS (SELECT k, string_agg(alias, ', ' ORDER BY place) AS other_names FROM pen_names GROUP BY k)
SELECT p.roster_pos, p.author_name, p.role, n.other_names, p.website, p.goodreads_page, p.amazon_page, p.audible_page, p.verified
FROM people p LEFT JOIN names n USING (k)
"""
