"""Pieces shared by the DuckDB statements that state what each job returns.

The statements run over the tables registered as views under their names
(roster, backlist, landed_pages, search_results, link_cache). DuckDB's
regular expressions are RE2: ``\\s`` is ASCII only and ``(?U)`` means
ungreedy, so white space is spelled out as a character class here.
"""

from __future__ import annotations

# White space removed when stripping: tab, line feed, vertical tab, form
# feed, carriage return, the separators 0x1C-0x1F, space, next line,
# no-break space, Ogham space mark, U+2000-U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# White space as a Unicode-aware '\s' sees it (no 0x1C-0x1F).
USPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

SEARCH_PREFIX = "https://books.example.com/search?q="
SEARCH_SUFFIX = "&search_type=authors"
AUTHOR_BASE = "https://books.example.com"

# A well-formed web link (see functions.urls.WELL_FORMED_URL).
LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?"
WELL_FORMED = r"^[Hh][Tt][Tt][Pp][Ss]?://(?:" + LABEL + r"\.)+[A-Za-z]+(?::[0-9]+)?(?:[/?#].*)?\z"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def clean(x: str) -> str:
    """Strip; '', 'nan' and 'None' (exact case) become null."""
    s = strip(x)
    return f"(CASE WHEN {s} IN ('', 'nan', 'None') THEN NULL ELSE {s} END)"


def blank_or_nan(x: str) -> str:
    """True when null, empty after stripping, or 'nan'/'none' in any case."""
    return f"({x} IS NULL OR lower({strip(x)}) IN ('', 'nan', 'none'))"


def well_formed(x: str) -> str:
    return (
        f"coalesce(regexp_matches({x}, '{WELL_FORMED}') AND NOT regexp_matches({x}, '{WS}'), false)"
    )


def search_url(x: str) -> str:
    return f"('{SEARCH_PREFIX}' || replace({x}, ' ', '+') || '{SEARCH_SUFFIX}')"


CLEAN_ROSTER_CTE = f"""
clean_roster AS (
    SELECT roster_pos,
           {strip('author_name')} AS author_name,
           CASE WHEN role IS NULL OR {strip('role')} = '' THEN 'Author' ELSE {strip('role')} END AS role,
           other_names, website, goodreads_page, amazon_page, audible_page, verified
    FROM roster
    WHERE author_name IS NOT NULL
      AND {strip('author_name')} <> ''
      AND lower({strip('author_name')}) <> 'nan'
)"""

ALIASES_CTE = f"""
alias_lists AS (
    SELECT roster_pos, author_name, role,
           list_concat([author_name],
               list_filter(list_transform(string_split(coalesce(other_names, ''), ','),
                                          lambda x: {strip('x')}),
                           lambda x: x <> '')) AS names
    FROM clean_roster
),
aliases AS (
    SELECT roster_pos, CAST(i AS INTEGER) AS alias_pos, author_name, role, names[i + 1] AS alias
    FROM (SELECT *, unnest(range(len(names))) AS i FROM alias_lists)
)"""

SLICE_CTE = """
roster_slice AS (
    SELECT roster_pos, author_name, role, other_names, website, goodreads_page, amazon_page,
           audible_page, verified
    FROM (SELECT *, row_number() OVER (ORDER BY roster_pos) - 1 AS rk, count(*) OVER () AS n
          FROM roster)
    WHERE rk < floor(n * 0.5)
)"""

COVERED_CTE = f"""
covered AS (
    SELECT * FROM roster_slice
    WHERE author_name IS NOT NULL AND {strip('author_name')} <> ''
      AND verified IS DISTINCT FROM 'Yes'
)"""
