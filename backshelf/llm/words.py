"""Words and local bindings as Spark column expressions, and input columns out of an operator's way."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of ASCII white space part words; any other character belongs to a word.
GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; null gives none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with the value computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def set_aside(
    docs: DataFrame, operate: Callable[[DataFrame, Callable[[str], str]], DataFrame], *added: str
) -> DataFrame:
    """``docs`` after ``operate``, which adds the columns ``added``, whatever names the input columns have.

    The operator sees the columns under names that it does not use, and asks for
    them by their own. Input columns named like an added one are replaced.
    """
    names = [c for c in docs.columns if c not in added]
    inner = {name: f"in{n}" for n, name in enumerate(names)}
    done = operate(docs.select(*[docs[f"`{name}`"].alias(inner[name]) for name in names]), inner.__getitem__)
    return done.select(*[F.col(inner[name]).alias(name) for name in names], *added)
