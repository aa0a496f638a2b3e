"""URL rules as native column expressions.

URLs are split with regular expressions rather than ``parse_url``, which
fails on spaces and other characters people paste into spreadsheets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from backshelf.functions.text import col_of, ustrip

# http or https in any case, then the authority (up to / ? #) and the path (up to ? #).
_HTTP_URL = r"(?s)^([Hh][Tt][Tt][Pp][Ss]?)://([^/?#]*)([^?#]*)"

# A well-formed web link: http(s) scheme in any case, two or more dot-separated
# labels of ASCII letters, digits and inner hyphens with an alphabetic last
# label, an optional numeric port, then optionally / ? or # and anything else.
# No white space anywhere; \z so that a trailing newline cannot slip past.
_LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?"
WELL_FORMED_URL = (
    r"^[Hh][Tt][Tt][Pp][Ss]?://(?:" + _LABEL + r"\.)+[A-Za-z]+(?::[0-9]+)?(?:[/?#].*)?\z"
)
_ANY_WHITESPACE = r"(?U)[\s\x{1C}-\x{1F}\x{85}]"


def display_url(c) -> Column:
    """Strip; blank gives null; add 'https://' unless it starts with lower-case http:// or https://."""
    s = ustrip(c)
    keep = s.startswith("http://") | s.startswith("https://")
    return F.when(s == "", F.lit(None).cast("string")).when(keep, s).otherwise(
        F.concat(F.lit("https://"), s)
    )


def canonical_url(c) -> Column:
    """Scheme (lower-cased), authority and path of an http(s) URL.

    The last path segment loses its ';params'; query and fragment are dropped.
    Other schemes and scheme-less values pass through; null or '' gives null.
    """
    u = col_of(c)
    scheme = F.lower(F.regexp_extract(u, _HTTP_URL, 1))
    authority = F.regexp_extract(u, _HTTP_URL, 2)
    path = F.regexp_replace(F.regexp_extract(u, _HTTP_URL, 3), r";[^/]*\z", "")
    return (
        F.when(u.isNull() | (u == ""), F.lit(None).cast("string"))
        .when(u.rlike(_HTTP_URL), F.concat(scheme, F.lit("://"), authority, path))
        .otherwise(u)
    )


def is_well_formed_url(c) -> Column:
    """True when the raw value is a well-formed http(s) link; null is not."""
    u = col_of(c)
    ok = u.rlike(WELL_FORMED_URL) & ~u.rlike(_ANY_WHITESPACE)
    return F.coalesce(ok, F.lit(False))


def authority(c) -> Column:
    """Text after the first '://' up to '/', '?', '#' or the end; '' without '://'."""
    return F.regexp_extract(col_of(c), r"(?s)://([^/?#]*)", 1)
