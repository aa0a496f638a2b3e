"""DuckDB statements of what the catalog, cleaning and reporting jobs return, used to test them."""

from __future__ import annotations

from backshelf.plans.sql_fragments import CLEAN_ROSTER_CTE, USPACE, blank_or_nan, clean, strip

ORDER = "batch_id, roster_pos, alias_pos, book_pos"

# Title forms 'T (N, #1)', 'T (N #1)' and 'T (X)', tried in that order.
TITLE_A = r"(?i)^(.*?)" + USPACE + r"*\(" + USPACE + r"*([^,]+)," + USPACE + r"*(?:#|Book" + USPACE + r"+)(\d+)\)"
TITLE_B = (
    r"(?i)^(.*?)" + USPACE + r"*\(" + USPACE + r"*([^#]+?)" + USPACE + r"*(?:#|Book" + USPACE + r"+)(\d+)\)"
)
TITLE_C = r"(?i)^(.*?)" + USPACE + r"*\(" + USPACE + r"*([^)]+)\)"
SERIES_WORDS = ["series", "saga", "chronicles", "trilogy", "duology"]


def _part(pattern: str, idx: int) -> str:
    return strip(f"regexp_extract(t, '{pattern}', {idx})")


_HAS_WORD = " OR ".join(f"contains(lower({_part(TITLE_C, 2)}), '{w}')" for w in SERIES_WORDS)

# Per backlist row: its positions, stripped title t and the three parsed parts.
TITLE_PARTS_CTE = f"""
titled AS (SELECT *, {strip('book_title')} AS t FROM backlist),
title_parts AS (
    SELECT *,
        CASE WHEN t IS NULL THEN NULL
             WHEN regexp_matches(t, '{TITLE_A}') THEN nullif({_part(TITLE_A, 1)}, '')
             WHEN regexp_matches(t, '{TITLE_B}') THEN nullif({_part(TITLE_B, 1)}, '')
             WHEN regexp_matches(t, '{TITLE_C}') THEN nullif({_part(TITLE_C, 1)}, '') END AS clean_title,
        CASE WHEN t IS NULL THEN NULL
             WHEN regexp_matches(t, '{TITLE_A}') THEN {_part(TITLE_A, 2)}
             WHEN regexp_matches(t, '{TITLE_B}') THEN {_part(TITLE_B, 2)}
             WHEN regexp_matches(t, '{TITLE_C}') THEN {_part(TITLE_C, 2)} END AS parsed_series,
        CASE WHEN t IS NULL THEN NULL
             WHEN regexp_matches(t, '{TITLE_A}') THEN {_part(TITLE_A, 3)}
             WHEN regexp_matches(t, '{TITLE_B}') THEN {_part(TITLE_B, 3)}
             WHEN regexp_matches(t, '{TITLE_C}') AND ({_HAS_WORD}) THEN '1' END AS parsed_order
    FROM titled
)"""

PARSE_TITLE_SERIES = f"""
WITH {TITLE_PARTS_CTE}
SELECT batch_id, roster_pos, alias_pos, book_pos, book_title, clean_title, parsed_series, parsed_order
FROM title_parts
"""

SERIES_COLUMNS = f"""
    coalesce(clean_title, {clean('book_title')}) AS title,
    coalesce({clean('series_title')}, parsed_series) AS series,
    coalesce({clean('series_order')}, parsed_order) AS series_order,
    CASE WHEN coalesce({clean('series_title')}, parsed_series) IS NOT NULL
          AND lower(coalesce({clean('series_title')}, parsed_series)) <> 'nan'
         THEN 'Series' ELSE 'Standalone' END AS standalone_series"""

RESOLVE_SERIES = f"""
WITH {TITLE_PARTS_CTE}
SELECT batch_id, roster_pos, alias_pos, book_pos, {SERIES_COLUMNS}
FROM title_parts
"""


def _text_year(c: str) -> str:
    s = strip(c)
    y = f"regexp_extract({s}, '\\b(\\d{{4}})\\b', 1)"
    return (
        f"CASE WHEN {c} IS NULL OR {s} IN ('', 'nan', 'None') THEN NULL "
        f"WHEN {y} = '' THEN {s} "
        f"WHEN CAST({y} AS INTEGER) BETWEEN 1900 AND 2030 THEN {y} END"
    )


def _number_year(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NOT NULL AND NOT isnan({c}) AND {c} >= 1900 AND {c} < 2031 "
        f"THEN CAST(CAST(trunc({c}) AS BIGINT) AS VARCHAR) END"
    )


YEAR = f"coalesce({_text_year('published_date')}, {_text_year('release_date')}, {_number_year('publication_date')})"

RESOLVE_YEARS = f"SELECT batch_id, roster_pos, alias_pos, book_pos, {YEAR} AS published_year FROM backlist"

CLEAN_FIELDS = f"""
SELECT batch_id, roster_pos, alias_pos, book_pos,
       {clean('author')} AS author, {clean('book_title')} AS book_title,
       {clean('series_title')} AS series_title, {clean('series_order')} AS series_order,
       {clean('published_date')} AS published_date, {clean('pen_name')} AS pen_name,
       {clean('role')} AS role
FROM backlist
"""


def _escaped(c: str) -> str:
    out = clean(c)
    for raw, entity in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]:
        quoted = raw.replace("'", "''")
        out = f"replace({out}, '{quoted}', '{entity}')"
    return f"{out} AS {c}"


ESCAPE_HTML_FIELDS = f"""
SELECT batch_id, roster_pos, alias_pos, book_pos,
       {_escaped('author')}, {_escaped('book_title')}, {_escaped('series_title')}, {_escaped('pen_name')}
FROM backlist
"""

DISTINCT_AUTHORS = """
SELECT author, row_number() OVER (ORDER BY author) - 1 AS author_rank
FROM (SELECT DISTINCT author FROM backlist WHERE author IS NOT NULL)
"""

CATALOG_BATCH_GROWTH = """
SELECT batch_id, rows, authors, first_at, last_at,
       CAST(sum(rows) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS cumulative_rows
FROM (SELECT batch_id, count(*) AS rows, count(DISTINCT author) AS authors,
             min(scraped_at) AS first_at, max(scraped_at) AS last_at
      FROM backlist GROUP BY batch_id)
"""

DUPLICATE_CATALOG_ROWS = """
SELECT batch_id, roster_pos, alias_pos, book_pos, author, book_title, count(*) AS copies
FROM backlist GROUP BY batch_id, roster_pos, alias_pos, book_pos, author, book_title
HAVING count(*) >= 2
"""

# Spellings, the first cleaned roster row of each name, and the kept spellings.
REPORT_BASE_CTE = f"""
{CLEAN_ROSTER_CTE},
spellings AS (SELECT DISTINCT author AS spelling FROM backlist WHERE author IS NOT NULL),
first_roster AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY author_name ORDER BY roster_pos) AS rn
                   FROM clean_roster) WHERE rn = 1
),
attached AS (
    SELECT s.spelling, f.roster_pos, f.role AS roster_role, f.website, f.goodreads_page,
           f.amazon_page, f.audible_page
    FROM spellings s JOIN first_roster f ON s.spelling = f.author_name
),
key_summary AS (
    SELECT k, count(*) AS book_count,
           {clean('first(role ORDER BY batch_id, roster_pos, alias_pos, book_pos, role NULLS FIRST)')} AS role
    FROM (SELECT lower(author) AS k, * FROM backlist WHERE author IS NOT NULL)
    GROUP BY k
),
reported AS (
    SELECT a.*, ks.book_count, ks.role
    FROM attached a JOIN key_summary ks ON lower(a.spelling) = ks.k
)"""

MATCH_AUTHOR_BOOKS = """
WITH spellings AS (SELECT DISTINCT author AS spelling FROM backlist WHERE author IS NOT NULL)
SELECT s.spelling, b.batch_id, b.roster_pos, b.alias_pos, b.book_pos, b.author, b.book_title
FROM spellings s JOIN backlist b ON lower(b.author) = lower(s.spelling)
"""

ATTACH_ROSTER = f"WITH {REPORT_BASE_CTE} SELECT * FROM attached"

AUTHOR_SUMMARY = f"WITH {REPORT_BASE_CTE} SELECT spelling AS author, role, book_count FROM reported"

BACKLIST_REPORT = f"""
WITH {REPORT_BASE_CTE}, {TITLE_PARTS_CTE},
books AS (
    SELECT batch_id, roster_pos, alias_pos, book_pos, lower(author) AS k,
           {SERIES_COLUMNS},
           {YEAR} AS published_year,
           {clean('formats_available')} AS formats,
           {clean('pen_name')} AS pen_clean
    FROM title_parts WHERE author IS NOT NULL
)
SELECT b.batch_id, b.roster_pos, b.alias_pos, b.book_pos,
       r.spelling AS author_name, r.role, b.title AS book_title, b.standalone_series, b.series,
       b.series_order, b.published_year, b.formats,
       CASE WHEN lower(r.role) = 'narrator' THEN 'Yes'
            WHEN NOT {blank_or_nan('r.audible_page')} THEN 'Maybe' ELSE 'No' END AS audio,
       CASE WHEN lower(b.pen_clean) <> lower(r.spelling) THEN b.pen_clean END AS pen_name
FROM books b JOIN reported r ON b.k = lower(r.spelling)
"""


def _card_link(c: str, label: str) -> str:
    v = strip(c)
    return (
        f"CASE WHEN {c} IS NULL OR {v} = '' THEN NULL "
        f"ELSE struct_pack(kind := '{label}', url := CASE WHEN starts_with({v}, 'http://') "
        f"OR starts_with({v}, 'https://') THEN {v} ELSE 'https://' || {v} END) END"
    )


_CARD_LINKS = (
    "list_filter(["
    + ", ".join(
        _card_link(c, label)
        for c, label in [
            ("website", "Website"),
            ("goodreads_page", "Goodreads"),
            ("amazon_page", "Amazon"),
            ("audible_page", "Audible"),
        ]
    )
    + "], lambda x: x IS NOT NULL)"
)

AUTHOR_PROFILES = f"""
WITH {REPORT_BASE_CTE}
SELECT spelling AS author, role,
       CASE WHEN lower(role) = 'narrator' THEN 'Yes'
            WHEN NOT {blank_or_nan('audible_page')} THEN 'Maybe' ELSE 'No' END AS audio,
       {_CARD_LINKS} AS links,
       CAST(len({_CARD_LINKS}) AS BIGINT) AS link_count,
       book_count
FROM reported
"""

SEARCH_AUTHORS = f"""
WITH {REPORT_BASE_CTE},
matched AS (
    SELECT spelling AS author, role, book_count FROM reported
    WHERE contains(lower(spelling), 'winter') OR coalesce(contains(lower(role), 'winter'), false)
)
SELECT *, count(*) OVER () AS match_count FROM matched
"""

CATALOG_TOTALS = f"""
WITH {REPORT_BASE_CTE},
kept AS (SELECT DISTINCT spelling FROM spellings WHERE spelling IN (SELECT author_name FROM clean_roster)),
per_key AS (SELECT lower(author) AS k, count(*) AS n FROM backlist WHERE author IS NOT NULL GROUP BY 1)
SELECT (SELECT count(*) FROM kept) AS reported_authors,
       CAST((SELECT coalesce(sum(p.n), 0) FROM kept JOIN per_key p ON lower(kept.spelling) = p.k) AS BIGINT)
           AS reported_books,
       (SELECT count(*) FROM backlist) AS catalog_rows,
       (SELECT count(DISTINCT author) FROM backlist) AS catalog_authors,
       (SELECT count(*) FROM roster) AS roster_rows
"""

ORPHAN_CATALOG_AUTHORS = f"""
WITH {CLEAN_ROSTER_CTE}
SELECT author, count(*) AS book_rows FROM backlist
WHERE author IS NOT NULL AND author NOT IN (SELECT author_name FROM clean_roster)
GROUP BY author
"""

CASE_TWIN_AUTHORS = """
WITH per_spelling AS (
    SELECT author, lower(author) AS author_key, count(*) AS spelling_rows
    FROM backlist WHERE author IS NOT NULL GROUP BY author
),
groups AS (
    SELECT author_key, CAST(sum(spelling_rows) AS BIGINT) AS group_rows, count(*) AS spellings
    FROM per_spelling GROUP BY author_key HAVING count(*) >= 2
)
SELECT p.author, p.author_key, p.spelling_rows, g.group_rows, g.spellings
FROM per_spelling p JOIN groups g USING (author_key)
"""

# Labels: forbidden characters removed, long names cut to 28 + '...', and the
# k-th author (k >= 2) sharing a label ignoring case gets '~k' within 31 characters.
AUTHOR_INDEX_CTE = """
firsts AS (
    SELECT author, min((batch_id, roster_pos, alias_pos, book_pos)) AS first_ord
    FROM backlist WHERE author IS NOT NULL GROUP BY author
),
ranked AS (
    SELECT author, row_number() OVER (ORDER BY first_ord, author) - 1 AS first_seen,
           translate(author, '\\/*?:"<>|', '') AS safe
    FROM firsts
),
based AS (
    SELECT author, first_seen,
           CASE WHEN length(safe) > 31 THEN substr(safe, 1, 28) || '...' ELSE safe END AS base
    FROM ranked
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY lower(base) ORDER BY first_seen) AS k FROM based
),
author_index AS (
    SELECT author, first_seen,
           CASE WHEN k = 1 THEN base
                ELSE substr(base, 1, 31 - length('~' || k)) || '~' || k END AS label
    FROM numbered
)"""

AUTHOR_INDEX = f"WITH {AUTHOR_INDEX_CTE} SELECT * FROM author_index"

BACKLIST_WORKBOOK = f"""
WITH {AUTHOR_INDEX_CTE}
SELECT i.author, i.first_seen, i.label, count(*) AS rows
FROM author_index i JOIN backlist b ON b.author = i.author
GROUP BY i.author, i.first_seen, i.label
"""

EXPORT_BY_AUTHOR = f"""
SELECT author,
       row_number() OVER (PARTITION BY author ORDER BY {ORDER}, book_title NULLS FIRST,
           series_title NULLS FIRST, series_order NULLS FIRST, published_date NULLS FIRST,
           formats_available NULLS FIRST) - 1 AS row_in_author,
       book_title, series_title, series_order, published_date, formats_available,
       CAST(NULL AS VARCHAR) AS buy_links, CAST(NULL AS VARCHAR) AS rent_links,
       CAST(NULL AS VARCHAR) AS audiobook_yn, CAST(NULL AS VARCHAR) AS narrators,
       CAST(NULL AS VARCHAR) AS kindle_unlimited_yn, CAST(NULL AS VARCHAR) AS kobo_plus_yn,
       CAST(NULL AS VARCHAR) AS genre, CAST(NULL AS VARCHAR) AS standalone_series,
       CAST(NULL AS VARCHAR) AS other_notes
FROM backlist WHERE author IS NOT NULL
"""

_REPORT_COLUMNS = [
    "author_name",
    "role",
    "book_title",
    "standalone_series",
    "series",
    "series_order",
    "published_year",
    "formats",
    "audio",
    "pen_name",
]

EXPORT_REPORT_CSV = (
    "WITH report AS ("
    + BACKLIST_REPORT
    + ")\nSELECT row_number() OVER (ORDER BY author_name, "
    + ORDER
    + ", "
    + ", ".join(f"{c} NULLS FIRST" for c in _REPORT_COLUMNS[1:])
    + ") - 1 AS line_no, "
    + ", ".join(f"CASE WHEN {c} IS NULL OR {c} = '' THEN '-' ELSE {c} END AS {c}" for c in _REPORT_COLUMNS)
    + " FROM report"
)

# The stored catalog, unchanged: what a snapshot read returns.
WRITE_CATALOG = "SELECT * FROM backlist"
SCAN_CATALOG = "SELECT * FROM backlist"

STALE_PAGES = """
SELECT p.url, p.fetched_at, (SELECT max(a.used_at) FROM page_uses a WHERE a.url = p.url) AS last_used_at,
       count(*) AS uses_since_fetch
FROM landed_pages p JOIN page_uses u ON u.url = p.url AND u.used_at > p.fetched_at
GROUP BY p.url, p.fetched_at
"""

SERIES_GAPS = f"""
WITH {TITLE_PARTS_CTE},
resolved AS (SELECT author, {SERIES_COLUMNS} FROM title_parts),
named AS (
    SELECT author, {strip("regexp_replace(series, '^Series:', '')")} AS series, series_order
    FROM resolved WHERE standalone_series = 'Series'
),
held AS (
    SELECT author, series, CAST(string_split(series_order, '-')[1] AS BIGINT) AS low,
           CAST(string_split(series_order, '-')[-1] AS BIGINT) AS high
    FROM named WHERE series <> '' AND regexp_full_match(series_order, '[0-9]{{1,9}}(-[0-9]{{1,9}})?')
),
ends AS (SELECT author, series, 0 AS high FROM held UNION SELECT author, series, high FROM held WHERE low <= high)
-- A gap opens after an end that no range covers or continues, and closes before the next range.
SELECT * FROM (
    SELECT e.author, e.series, e.high + 1 AS gap_from,
           (SELECT min(n.low) - 1 FROM held n
            WHERE n.author = e.author AND n.series = e.series AND n.low <= n.high AND n.low > e.high) AS gap_to
    FROM ends e
    WHERE NOT EXISTS (SELECT 1 FROM held c WHERE c.author = e.author AND c.series = e.series
                      AND c.low <= e.high + 1 AND c.high >= e.high + 1)
) WHERE gap_to IS NOT NULL
"""

# Columns that make two stored rows the same book; the run that stored them does not count.
BOOK = """author, roster_pos, alias_pos, book_pos, book_title, series_title, series_order, published_date,
    formats_available, standalone_series, pen_name, role, release_date, publication_date, book_url, source_url"""

REPAIR_CATALOG = f"""
WITH {CLEAN_ROSTER_CTE},
names AS (SELECT lower(author_name) AS k, arg_min(author_name, roster_pos) AS named FROM clean_roster GROUP BY 1),
fixed AS (
    SELECT b.* REPLACE (CASE WHEN {strip("author")} IN (SELECT author_name FROM clean_roster) THEN {strip("author")}
                             ELSE coalesce(named, {strip("author")}) END AS author)
    FROM backlist b LEFT JOIN names ON k = lower({strip("author")})
)
SELECT * FROM fixed QUALIFY row_number() OVER (PARTITION BY {BOOK} ORDER BY batch_id, scraped_at) = 1
"""

# Titled books of the repaired catalog, with series and year resolved.
REPAIRED_BOOKS_CTE = f"""
repaired AS ({REPAIR_CATALOG}),
{TITLE_PARTS_CTE.replace("FROM backlist", "FROM repaired")},
books AS (
    SELECT * FROM (SELECT author, {strip('role')} AS role, {SERIES_COLUMNS}, {YEAR} AS published_year FROM title_parts)
    WHERE title <> 'Unknown Title'
)"""

READER_GUIDE = f"""
WITH {REPAIRED_BOOKS_CTE},
listed AS (
    SELECT author, title, nullif(regexp_extract(series_order, '^[0-9]+(\\.[0-9]+)?'), '')::DOUBLE AS number,
           CASE WHEN standalone_series = 'Series' THEN nullif({strip("regexp_replace(series, '^Series:', '')")}, '') END AS series,
           CASE WHEN regexp_full_match(published_year, '[0-9]{{4}}') THEN published_year::INTEGER END AS y
    FROM books
),
once AS (
    SELECT author, series, title, CASE WHEN series IS NOT NULL THEN min(number) END AS order_number, min(y) AS first_year
    FROM listed GROUP BY author, series, title
)
SELECT author, series, title,
       row_number() OVER (PARTITION BY author, series
                          ORDER BY order_number NULLS LAST, first_year NULLS LAST, title) AS reading_pos,
       order_number, first_year
FROM once
"""

BOOK_NARRATORS = f"""
WITH {REPAIRED_BOOKS_CTE},
dated AS (SELECT *, coalesce(lower(role) = 'narrator', false) AS narrates FROM books WHERE regexp_full_match(published_year, '[0-9]{{4}}')),
voices AS (
    SELECT title, published_year, list(DISTINCT author ORDER BY author) AS narrators
    FROM dated WHERE narrates AND author IS NOT NULL GROUP BY ALL
)
SELECT DISTINCT author, title, published_year, narrators
FROM dated JOIN voices USING (title, published_year) WHERE NOT narrates
"""
