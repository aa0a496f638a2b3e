"""Series information from scraped notes and from book titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backshelf.functions.text import col_of, ustrip


def series_note_parts(note) -> tuple[Column, Column]:
    """Split a note such as 'Series: Tides (UK) (#2.5)' into ('Tides (UK)', '2.5').

    A note without the case-sensitive word 'Series' gives nulls. Every
    'Series:' is removed and the rest is split at its last '('; the right side
    loses ')' and '#'. Without '(' the title is the whole note, prefix
    included, and the order is null.
    """
    n = col_of(note)
    has_series = n.contains("Series")
    body = ustrip(F.replace(n, F.lit("Series:"), F.lit("")))
    has_paren = body.contains("(")
    left = F.regexp_extract(body, r"(?s)^(.*)\(", 1)
    right = F.regexp_extract(body, r"(?s)\(([^(]*)\z", 1)
    order = ustrip(F.replace(F.replace(right, F.lit(")"), F.lit("")), F.lit("#"), F.lit("")))
    null = F.lit(None).cast("string")
    title = F.when(~has_series | n.isNull(), null).when(has_paren, ustrip(left)).otherwise(ustrip(n))
    order_out = F.when(~has_series | n.isNull(), null).when(has_paren, order).otherwise(null)
    return title, order_out


# Title forms, tried in order, ignoring case and anchored at the start. In each,
# the clean title is the shortest text before a '(' that lets the form match.
# (?d): '.' stops only at '\n'; (?U): Unicode white space, digits and case.
TITLE_SERIES_COMMA = r"(?idU)^(.*?)\s*\(\s*([^,]+),\s*(?:#|Book\s+)(\d+)\)"
TITLE_SERIES_PLAIN = r"(?idU)^(.*?)\s*\(\s*([^#]+?)\s*(?:#|Book\s+)(\d+)\)"
TITLE_PARENTHESIS = r"(?idU)^(.*?)\s*\(\s*([^)]+)\)"

# Words that mark a parenthesised title suffix as a series, giving order 1.
SERIES_WORDS = ["series", "saga", "chronicles", "trilogy", "duology"]
# Any of the words anywhere in the text (a plain regex keeps the projection code-generated).
SERIES_WORD_PATTERN = "|".join(SERIES_WORDS)


_T, _FORM, _PARTS = "__title_stripped", "__title_form", "__title_parts"


def with_title_parts(df: DataFrame, title: str = "book_title") -> DataFrame:
    """Add clean_title, parsed_series and parsed_order, read from 'Title (Series, #1)' and its variants.

    Computed in stages, each its own projection: the stripped title, then
    the first form that matches, then only that form's groups. Each regular
    expression runs once per row and the generated code stays small.
    """
    t = F.col(_T)

    def part(pattern: str, idx: int) -> Column:
        return ustrip(F.regexp_extract(t, pattern, idx))

    def nonempty(c: Column) -> Column:
        return F.when(c != "", c)

    a, b, c = TITLE_SERIES_COMMA, TITLE_SERIES_PLAIN, TITLE_PARENTHESIS
    staged = df.withColumn(_T, ustrip(F.col(title))).withColumn(
        _FORM, F.when(t.rlike(a), 1).when(t.rlike(b), 2).when(t.rlike(c), 3)
    )
    inner = part(c, 2)
    has_word = F.lower(inner).rlike(SERIES_WORD_PATTERN)
    form = F.col(_FORM)

    def parts(clean: Column, series: Column, order: Column) -> Column:
        return F.struct(clean.alias("clean"), series.alias("series"), order.alias("order"))

    null = F.lit(None).cast("string")
    staged = staged.withColumn(
        _PARTS,
        F.when(form == 1, parts(nonempty(part(a, 1)), part(a, 2), part(a, 3)))
        .when(form == 2, parts(nonempty(part(b, 1)), part(b, 2), part(b, 3)))
        .when(form == 3, parts(nonempty(part(c, 1)), inner, F.when(has_word, F.lit("1")).otherwise(null))),
    )
    return staged.withColumns(
        {
            "clean_title": F.col(f"{_PARTS}.clean"),
            "parsed_series": F.col(f"{_PARTS}.series"),
            "parsed_order": F.col(f"{_PARTS}.order"),
        }
    ).drop(_T, _FORM, _PARTS)
