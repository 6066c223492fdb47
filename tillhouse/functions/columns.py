"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, coalesce, col, explode, lit


def quote_name(name: str) -> str:
    """Quote a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Escape text as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote_name(name))


def any_null(column_names: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the given columns is null."""
    return reduce(or_, (named(name).isNull() for name in column_names))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a group's non-null values, returning 0 where SQL ``SUM`` would return null."""
    return coalesce(F.sum(column), lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it."""
    # Aggregating an empty array passes the initial value directly to the finish function.
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream operators reuse its result.

    Catalyst inlines a projected expression into every pushed-down filter, which would
    parse the same JSON several times. It never inlines the output of a generator.
    """
    return explode(array(value))
