"""Column expressions for locating regex matches in text, without shuffles or Python UDFs.

A span has a ``kind``, a ``start`` and an exclusive ``end``. Offsets are zero-based code points.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    format_string,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

from tillhouse.functions.columns import let

_CONTEXT_CHARS = 40


def find_matches(text: Column, pattern: str, prefilter: Column | None = None) -> Column:
    """Return the leftmost non-overlapping matches of a pattern, which must never match empty text.

    Each match is a struct of ``start``, ``end``, ``value``, and the context ``before`` and
    ``after`` it, limited to 40 characters or the adjacent match. The search is skipped for rows
    that fail the cheap ``prefilter`` condition.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, add),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    def build_if_nonempty(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(split(text, pattern), lambda gaps: build_matches(values, gaps)),
        )

    matches = let(regexp_extract_all(text, lit(pattern), 0), build_if_nonempty)
    return coalesce(matches if prefilter is None else when(prefilter, matches), array())


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any of the substrings. Much cheaper than a regex search."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running sums or maxima in log n passes (Hillis and Steele, 1986)."""

    def scan_pass(acc: Column, pass_index: Column) -> Column:
        stride = F.pow(lit(2), pass_index).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(x, acc[i - stride])).otherwise(x),
        )

    def scan(values: Column) -> Column:
        passes = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(passes, values, scan_pass)

    return let(numbers.cast("array<int>"), scan)


def listed(spans: Column) -> Column:
    """Format the spans as a comma-separated string of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. The spans must be sorted by start.

    Overlapping spans are merged into one placeholder with the first span's kind.
    """

    def build_redacted_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = format_string("[%s]", upper(span.kind))
            return when(
                span.start >= max_ends[i],
                concat(slice_text(max_ends[i], span.start), placeholder),
            )

        suffix = slice_text(array_max(max_ends), size(chars))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    max_ends = prefix_scan(
        array_prepend(transform(spans, lambda span: span.end), 0), greatest
    )
    redacted = let(
        split(text, ""),
        lambda chars: let(max_ends, lambda ends: build_redacted_text(chars, ends)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
