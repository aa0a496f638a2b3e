"""Text cleaning as native column expressions.

Names typed into spreadsheets arrive padded with tabs, no-break spaces,
ideographic spaces and newlines. Spark's ``trim`` only removes ASCII spaces,
so stripping here removes every Unicode white-space character at both ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that counts as white space when stripping text: ASCII tab,
# line feed, vertical tab, form feed and carriage return, the four ASCII
# separators 0x1C-0x1F, space, next line, no-break space, Ogham space mark,
# the typographic spaces U+2000-U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex class for the same characters, for patterns run by Spark (Java regex).
WS_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Placeholder values a spreadsheet round trip leaves in empty text cells.
PLACEHOLDERS = ["", "nan", "None"]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def blank_to_null(c) -> Column:
    """Strip, then turn an empty result into null."""
    s = ustrip(c)
    return F.when(s != F.lit(""), s)


def clean_text(c) -> Column:
    """Strip, then blank the placeholders '', 'nan' and 'None' (exact case)."""
    s = ustrip(c)
    return F.when(~s.isin(*PLACEHOLDERS), s)


def is_blank_or_nan(c) -> Column:
    """True when the stripped value is empty or 'nan'/'none' in any case (null is blank)."""
    s = F.lower(ustrip(c))
    return F.coalesce(s.isin("", "nan", "none"), F.lit(True))


def escape_html(c) -> Column:
    """Escape & < > " ' for safe display; '&' goes first so it is not doubled."""
    out = col_of(c)
    for raw, entity in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def has_text(c) -> Column:
    """True when the value is not null and not empty after stripping."""
    return F.coalesce(ustrip(c) != F.lit(""), F.lit(False))
