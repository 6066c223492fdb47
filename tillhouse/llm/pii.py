"""PII detection and redaction using only built-in DataFrame functions, without a shuffle.

Four strict patterns with validity checks produce the base spans. Loose patterns generate many more
candidates, which may overlap. Boosted trees compiled to SQL score each candidate on its format and
context, and a per-kind threshold, calibrated on held-out examples, selects the ones to redact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_prepend,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_like,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.columns import let, evaluate_once
from tillhouse.llm.boosting import BoostedTrees, fit_trees
from tillhouse.llm.spans import contains_any, find_matches, redact_spans, prefix_scan
from tillhouse.llm.texts import (
    pack_columns,
    unique_column_name,
    unpack_columns,
    text_or_empty,
)


class CandidateGenerator(NamedTuple):
    """A regex with prefilter substrings (every match contains one) and a validity check."""

    kind: str
    pattern: str
    hints: Sequence[str] = "0123456789"
    check: Callable[[Column], Column] = isnotnull


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from the value."""
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether the digits pass the Luhn checksum."""

    def luhn_term(char: Column, index: Column) -> Column:
        weighted = (F.ascii(char) - ord("0")) * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def _make_digit_count_check(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: length(extract_digits(value)).between(min_digits, max_digits)


def _is_card_number(value: Column) -> Column:
    return _make_digit_count_check(16, 19)(value) & passes_luhn(extract_digits(value))


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


# Possessive quantifiers avoid stack overflows on long matches; lookbehinds keep the search linear.
BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", check=_is_ipv4_address
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9]){15,}+", check=_is_card_number),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _make_digit_count_check(8, 15)
    ),
)
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        ("at]", "at)"),
    ),
    CandidateGenerator(
        "email", r"(?<![\w.+-])[\w.+-]++ at [\w-]++(?: dot [\w-]++)++", (" dot ",)
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])", ":"
    ),
    CandidateGenerator(
        "card", r"(?<!\d)\d{4}[ .-]?\d{4,6}[ .-]?\d{4,5}(?:[ .-]?\d{4})?(?!\d)"
    ),
    CandidateGenerator(
        "phone",
        r"\(?(?<!\d)\d{2,5}\)?(?:[ ./-]?\d{2,8}){1,4}(?!\d)",
        check=_make_digit_count_check(7, 15),
    ),
    CandidateGenerator("ssn", r"(?<!\d)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\d)"),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?\b"
    ),
    CandidateGenerator(
        "birthdate", r"(?<!\d)(?:\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4})(?!\d)"
    ),
)
# Keywords that typically precede each kind of PII. Key order sets the output order of spans.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|courriel|correo",
    "ip": "ip|ipv6|address|host|client|server",
    "card": "card|visa|amex|mastercard|carte|karte|tarjeta",
    "phone": "tel|telephone|phone|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "birthdate": "born|birth|birthday|dob|geboren|naissance|nacimiento",
}
PII_KINDS = tuple(_CONTEXT_KEYWORDS)
# Keywords that precede or follow a number that is not PII.
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|serial|version|build|ticket|tracking|part|sku|model|ref|total"
)
_UNIT_KEYWORDS = "bytes|kg|km|ms|units|items|people|views|usd|eur|dollars"
# Number of histogram bins per unit of log odds for held-out scores.
_SCORE_BINS = 1024


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and, for each of ``PII_KINDS``, the minimum score to redact a candidate."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]


def fit_span_model(
    labelled_df: DataFrame, min_probability: float = 0.7, max_candidates: int = 50_000
) -> SpanModel:
    """Train on rows of ``text`` and ground-truth ``spans`` (structs of kind, start and end).

    The trees are fitted on candidates from three quarters of the texts; at most ``max_candidates``
    are sampled by hash and collected to the driver. All candidates from the held-out texts are used
    to calibrate the per-kind thresholds, so that a candidate is selected when isotonic regression
    maps its score to a probability of at least ``min_probability``. A kind with no held-out
    candidates is never selected. Raises ``ValueError`` if there are no training candidates.
    """
    text, candidate = col("text"), col("one")
    candidates_df = labelled_df.select(text_or_empty().alias("text"), "spans").select(
        xxhash64(text).alias("hash"),
        "spans",
        explode(_generate_candidates(text)).alias("one"),
    )
    is_true_span = exists(
        "spans",
        lambda s: (s.kind == candidate.kind)
        & (s.start == candidate.start)
        & (s.end == candidate.end),
    )
    examples_df = candidates_df.select(
        "hash", "one.*", is_true_span.eqNullSafe(True).alias("label")
    )
    is_held_out = col("hash") % 4 == 0
    train_df = (
        examples_df.filter(~is_held_out)
        .orderBy("hash", "start", "kind", "end")
        .limit(max_candidates)
    )
    rows = train_df.collect()
    features, labels = (
        np.array([row[name] for row in rows]) for name in ("features", "label")
    )
    trees = fit_trees(features, labels, trees=40, feature_share=0.8)
    return SpanModel(
        trees,
        _calibrate_thresholds(examples_df.filter(is_held_out), trees, min_probability),
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the PII ``spans`` of each row, sorted by kind and start.

    Each span has ``kind``, ``start``, ``end`` and ``base`` fields. All base spans are included,
    even if they overlap. A selected candidate is dropped if it is fully covered by spans that start
    at or before it. Null texts are treated as empty, and duplicate rows are preserved.
    """
    spans_df = _with_spans(docs.select(pack_columns(keep), "text"), model, "spans")
    sorted_spans = _sort_spans_by(
        col("spans"), lambda span: [_kind_index(span), span.start]
    )
    return unpack_columns(spans_df, sorted_spans.alias("spans"))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``.

    Null texts and other columns are left unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    spans_df = _with_spans(docs, model, spans_col)
    return spans_df.withColumn("text", redact_spans(col("text"), col(spans_col))).drop(
        spans_col
    )


def _with_spans(docs: DataFrame, model: SpanModel, output_col: str) -> DataFrame:
    """Add a column containing the base spans and the selected candidates, sorted by start."""

    def make_span_builder(is_base: bool) -> Callable[[Column], Column]:
        return lambda match: struct(*_span_fields(match), lit(is_base).alias("base"))

    def drop_covered(spans: Column) -> Column:
        def filter_spans(running_max_end: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span.base | (span.end > running_max_end[i])
            )

        return let(
            prefix_scan(array_prepend(spans.getField("end"), 0), greatest), filter_spans
        )

    thresholds_sql = ", ".join(
        f"'{kind}', double('{threshold}')"
        for kind, threshold in zip(PII_KINDS, model.thresholds)
    )
    score_sql = model.trees.sql("proposal.features")
    selected = expr(
        f"filter({output_col}, proposal -> {score_sql} >= map({thresholds_sql})[proposal.kind])"
    )
    base_spans = transform(
        _find_matches(text_or_empty(), BASE_GENERATORS), make_span_builder(True)
    )
    all_spans = concat(base_spans, transform(selected, make_span_builder(False)))
    sorted_spans = _sort_spans_by(
        all_spans, lambda span: [span.start, ~span.base, -span.end]
    )
    candidates_df = docs.withColumn(output_col, _generate_candidates(text_or_empty()))
    return candidates_df.withColumn(
        output_col, evaluate_once(let(sorted_spans, drop_covered))
    )


def _find_matches(text: Column, generators: Sequence[CandidateGenerator]) -> Column:
    def apply_generator(generator: CandidateGenerator) -> Column:
        matches = find_matches(
            text, generator.pattern, contains_any(text, generator.hints)
        )
        valid_matches = F.filter(matches, lambda match: generator.check(match.value))
        return transform(
            valid_matches, lambda match: match.withField("kind", lit(generator.kind))
        )

    return concat(*map(apply_generator, generators))


def _generate_candidates(text: Column) -> Column:
    return transform(
        _find_matches(text, LOOSE_GENERATORS),
        lambda match: struct(
            *_span_fields(match), _extract_features(match).alias("features")
        ),
    )


def _extract_features(match: Column) -> Column:
    value = match.value
    digits = extract_digits(match.value)
    context_template = r"(?iU)\b(?:{})\b[^\d\n]{{0,20}}\z"
    context_patterns = lit(
        [context_template.format(keywords) for keywords in _CONTEXT_KEYWORDS.values()]
    )
    features = [
        *(match.kind == kind for kind in PII_KINDS),
        length(value),
        length(digits),
        size(array_distinct(split(digits, ""))),
        length(regexp_extract(value, r"\d+", 0)),
        length(regexp_extract(reverse(value), r"\d+", 0)),
        F.ascii(digits),
        *(
            regexp_count(value, lit(f"[{separator}]"))
            for separator in (" ", "-", ".", "/", ":", "(")
        ),
        passes_luhn(digits),
        regexp_like(match.before, context_patterns[_kind_index(match)]),
        match.before.rlike(context_template.format(_NON_PII_KEYWORDS)),
        match.before.rlike(r"(?:[\w$€£#+]|\w[./-])\z"),
        match.after.rlike(r"^(?:\w|[.,:/-]\d)"),
        match.after.rlike(rf"(?i)^ ?(?:{_UNIT_KEYWORDS})\b"),
    ]
    return array(*(feature.cast("double") for feature in features))


def _calibrate_thresholds(
    held_out_df: DataFrame, trees: BoostedTrees, min_probability: float
) -> tuple[float, ...]:
    """Calibrate per-kind thresholds, scoring in Spark and collecting only the score histograms."""
    # Inside a lambda the trees are interpreted; they are too large for a single codegen method.
    score = expr(f"transform(array(features), vector -> {trees.sql('vector')})")
    scored_df = held_out_df.select("kind", "label", explode(score).alias("score"))
    histogram_df = scored_df.groupBy("kind", floor(col("score") * _SCORE_BINS)).agg(
        F.min("score").alias("least"),
        F.max("score").alias("greatest"),
        (count_if("label") - min_probability * count("*")).alias("surplus"),
    )
    bins = sorted(histogram_df.collect(), key=lambda row: -row.least)
    return tuple(
        _find_isotonic_threshold([row for row in bins if row.kind == kind])
        for kind in PII_KINDS
    )


def _find_isotonic_threshold(bins: Sequence[Row]) -> float:
    """Return the midpoint of the scores where the isotonic fit crosses the target probability."""
    cumulative_surplus = np.cumsum([row.surplus for row in bins])
    if not bins or cumulative_surplus.max() < 0:
        return float("inf")
    cutoff_bin, *lower_bins = bins[cumulative_surplus.argmax() :]
    return (
        (cutoff_bin.least + lower_bins[0].greatest) / 2
        if lower_bins
        else cutoff_bin.least
    )


def _kind_index(span: Column) -> Column:
    return (array_position(lit(list(PII_KINDS)), span.kind) - 1).cast("int")


def _span_fields(span: Column) -> list[Column]:
    return [span[name].alias(name) for name in ("kind", "start", "end")]


def _sort_spans_by(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    keyed = transform(
        spans, lambda s: struct(struct(*key(s)).alias("key"), s.alias("span"))
    )
    return sort_array(keyed).getField("span")
