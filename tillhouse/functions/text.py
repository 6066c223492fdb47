"""String column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collate,
    create_map,
    get,
    length,
    lit,
    octet_length,
    split,
    try_element_at,
    when,
)


def get_split_part(text: Column, separator: str, index: int) -> Column:
    """Split on the ``separator`` regex and return the part at zero-based ``index``, or null."""
    return get(split(text, separator, index + 2), index)


def decode(code: Column, labels: Mapping[str, str]) -> Column:
    """Look up the label for a code by exact match; null if the code is not in ``labels``."""
    return try_element_at(create_map(*map(lit, chain(*labels.items()))), code)


def upper(text: Column) -> Column:
    """Convert to uppercase using Unicode case mapping, independent of the JVM locale."""
    return _convert_case(text, F.upper)


def lower(text: Column) -> Column:
    """Convert to lowercase using Unicode case mapping, independent of the JVM locale."""
    return _convert_case(text, F.lower)


def _convert_case(text: Column, case_fn: Callable[[Column], Column]) -> Column:
    """Apply ``case_fn``, using the slow collation only for non-ASCII text, where Spark uses the locale."""
    is_ascii = octet_length(text) == length(text)
    collated = case_fn(collate(text, "UNICODE")).cast("string")
    return when(is_ascii, case_fn(text)).otherwise(collated)
