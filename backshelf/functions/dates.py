"""Publication dates and years as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from backshelf.functions.text import PLACEHOLDERS, col_of, ustrip

# Date forms that follow the word 'published' (any case): 'Month D, YYYY', 'YYYY', 'Month YYYY'.
PUBLISHED_DAY = r"(?iU)published\s+([A-Za-z]+\s+\d{1,2},\s+\d{4})"
PUBLISHED_YEAR = r"(?iU)published\s+(\d{4})"
PUBLISHED_MONTH = r"(?iU)published\s+([A-Za-z]+\s+\d{4})"
# Forms looked for in fragments that do not say 'published'.
BARE_DAY = r"(?U)\b([A-Za-z]+\s+\d{1,2},\s+\d{4})\b"
BARE_YEAR = r"(?U)\b(\d{4})\b"

YEAR_MIN, YEAR_MAX = 1900, 2030


def _found(text: Column, pattern: str) -> Column:
    v = F.regexp_extract(text, pattern, 1)
    return F.when(v != "", v)


def _in_range(year_text: Column, lo: int, hi: int) -> Column:
    return year_text.try_cast("int").between(lo, hi)


def fragment_date(fragment: Column, lo: int = YEAR_MIN, hi: int = YEAR_MAX) -> Column:
    """The date text one grey-text fragment yields, or null to try the next fragment."""
    low = F.lower(fragment)
    year = _found(fragment, BARE_YEAR)
    return (
        F.when(
            low.contains("published"),
            F.coalesce(
                _found(fragment, PUBLISHED_DAY),
                _found(fragment, PUBLISHED_YEAR),
                _found(fragment, PUBLISHED_MONTH),
            ),
        )
        .when(low.contains("rate this book") | ustrip(low).endswith("editions"), F.lit(None))
        .otherwise(
            F.coalesce(
                _found(fragment, BARE_DAY),
                F.when(~low.contains("avg rating") & _in_range(year, lo, hi), year),
            )
        )
    )


def published_date(fragments, lo: int = YEAR_MIN, hi: int = YEAR_MAX) -> Column:
    """First value any fragment of the array yields, in order; null when none does."""
    found = F.array_compact(F.transform(col_of(fragments), lambda x: fragment_date(x, lo, hi)))
    return F.get(found, 0)


def _text_year(value: Column, lo: int, hi: int) -> Column:
    s = ustrip(value)
    year = F.regexp_extract(s, BARE_YEAR, 1)
    usable = s.isNotNull() & ~s.isin(*PLACEHOLDERS)
    return F.when(usable & (year == ""), s).when(usable & _in_range(year, lo, hi), year)


def _number_year(value: Column, lo: int, hi: int) -> Column:
    d = value.cast("double")
    ok = d.isNotNull() & ~F.isnan(d) & (d >= lo) & (d < hi + 1)
    return F.when(ok, F.floor(d).cast("int").cast("string"))


def resolved_year(
    df_schema, columns: Sequence[str], lo: int = YEAR_MIN, hi: int = YEAR_MAX
) -> Column:
    """The first usable year among ``columns``, tried in order.

    Empty, NaN and zero values move on. Numbers are truncated and accepted in
    range. Text gives its first word-bounded four-digit number when in range
    (out of range moves on) and is returned as it is when it has none.
    """
    types = {f.name: f.dataType for f in df_schema.fields}
    candidates = []
    for name in columns:
        if name not in types:
            continue
        c = F.col(name)
        if isinstance(types[name], NumericType):
            candidates.append(_number_year(c, lo, hi))
        else:
            candidates.append(_text_year(c, lo, hi))
    if not candidates:
        return F.lit(None).cast("string")
    return F.coalesce(*candidates)
