"""Quality filters with statistically calibrated cutoffs, using only native DataFrame functions.

Each rule has a grid of cutoffs from lenient to strict. A third of the labelled documents is used to
tune a grid step for every rule and stratum. The other two thirds are the holdout set, on which the
tuned steps, and all of them relaxed by 1, 2, ... steps, are evaluated with an exact binomial test
on the number of good documents that any rule rejects. The smallest relaxation that passes is used
("Learn then Test", Angelopoulos et al., 2021). The relaxations are nested, so testing them in
sequence needs no multiple-testing correction; a Bonferroni correction is applied across strata.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    broadcast,
    btrim,
    col,
    collect_list,
    concat_ws,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.functions.columns import let, named, evaluate_once
from tillhouse.llm.texts import pack_columns, unpack_columns, text_or_empty
from tillhouse.operators.joins import lookup_join, salted_join
from tillhouse.sources.scratch import materialize, temporary_folder


class QualityRule(NamedTuple):
    """A ratio of two counts and its cutoff range. A cutoff rejects values on its lenient side."""

    name: str
    part: str
    whole: str
    lenient: float
    strict: float


RULES = (
    QualityRule("symbols", "n_symbols", "word_chars", 0.4, 0.02),
    QualityRule("capitals", "n_capitals", "word_chars", 0.9, 0.14),
    QualityRule("digits", "n_digits", "word_chars", 0.9, 0.14),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.9, 0.14),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.14),
    QualityRule("long_words", "word_chars", "n_words", 27.0, 8.0),
    QualityRule("short_words", "word_chars", "n_words", 1.1, 3.0),
    QualityRule("few_distinct_words", "n_distinct_words", "n_words", 0.01, 0.2),
)
# Step 0 disables a rule, step 1 is its lenient cutoff and the last step is its strict cutoff.
_NUM_CUTOFF_STEPS = 20
_REPEAT_WINDOW_SIZE = 5
_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20
# Tuning cost of rejecting a good document, relative to keeping a bad one.
_FALSE_REJECTION_COST = 2
_MAX_BROADCAST_STRATA = 100_000


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate cutoffs per ``stratum`` value from all ``labels`` (``doc_id``, ``quality`` 0 or 1).

    With probability ``confidence``, simultaneously for all strata, the combined rules reject at
    most ``max_false_rejection`` of the good documents. A stratum whose holdout set is too small to
    establish this bound is omitted, so no rules apply to it. Null is a separate stratum. Null
    labels are ignored, a document with several labels is good if any is 1, and duplicate rows count
    once.

    Returns ``stratum``, ``steps``, ``cutoffs`` by rule (null if disabled), ``n_holdout``,
    ``n_rejected`` and ``p_value``.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).dropna()
    )
    rejection_steps = _compute_text_metrics(docs, stratum, ["doc_id"]).select(
        "kept.doc_id", "stratum", _first_rejecting_steps().alias("rejected_from")
    )
    with temporary_folder(docs.sparkSession) as temp_dir:
        labelled = materialize(
            rejection_steps.distinct().join(doc_labels, "doc_id"), temp_dir
        )
        is_tuning = pmod(xxhash64(col("doc_id").cast("string")), lit(3)) == 0
        tuned_steps = materialize(
            _tune_cutoff_steps(labelled.filter(is_tuning)), temp_dir
        )
        p_values = _compute_holdout_p_values(
            labelled.filter(~is_tuning & col("good")), tuned_steps, max_false_rejection
        )
        passed = p_values.filter(
            col("p_value") <= (1 - confidence) / max(tuned_steps.count(), 1)
        )
        strictest = min_by(
            struct("steps", "n_holdout", "n_rejected", "p_value"), "loosening"
        )
        selected = (
            passed.groupBy("stratum")
            .agg(strictest.alias("choice"))
            .select("stratum", "choice.*")
        )
        cutoffs = [
            _cutoff_at_step(rule, col("steps")[i]) for i, rule in enumerate(RULES)
        ]
        return materialize(selected.withColumn("cutoffs", struct(*cutoffs)))


def evaluate_quality(
    docs: DataFrame,
    cutoffs: DataFrame,
    stratum: str = "lang",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply the quality rules to each row.

    Words are split on ASCII whitespace, and a null text has no words. Regardless of the cutoffs, a
    text fails if it has fewer than 10 words or if more than 20% of them are in repeated 5-word
    windows; the calibration guarantee does not cover this fixed rule. Duplicate rows are preserved.

    Returns the ``keep`` columns, the text metrics, ``base_failed``, ``kept`` and ``failed_rules``.
    """
    base_metrics = _compute_text_metrics(docs, stratum, keep)
    metrics = base_metrics.withColumn(
        "n_repeat_words", evaluate_once(_count_repeated_words(col("words")))
    )
    metrics = metrics.drop("words")
    steps = cutoffs.select("stratum", "steps")
    if steps.count() <= _MAX_BROADCAST_STRATA:
        joined = metrics.join(broadcast(steps), "stratum", "left")
    else:
        joined = salted_join(materialize(metrics), steps, ["stratum"], "word_chars")
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < _MIN_WORDS) | (
        100 * n_repeat_words > _MAX_REPEAT_PERCENT * n_words
    )
    failed_rules = let(
        _first_rejecting_steps(),
        lambda first_steps: F.filter(
            lit([rule.name for rule in RULES]),
            lambda _, i: first_steps[i] <= col("steps")[i],
        ),
    )
    return unpack_columns(
        joined.withColumn("failed_rules", failed_rules),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (size("failed_rules") == 0)).alias("kept"),
        "failed_rules",
    )


def keep_good(docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged, in one scan."""
    packed = docs.select(
        struct(*map(named, docs.columns)).alias("row"),
        "text",
        named(stratum).alias("stratum"),
    )
    return (
        evaluate_quality(packed, cutoffs, "stratum", ["row"])
        .filter("kept")
        .select("row.*")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial probability of at most ``successes``, summed in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc.term
            + log((trials - k + 1) / k)
            + math.log(probability / (1 - probability))
        )
        log_total = greatest(acc.total, log_term) + log1p(
            exp(-F.abs(acc.total - log_term))
        )
        return when(k == 0, acc).otherwise(
            struct(log_term.alias("term"), log_total.alias("total"))
        )

    log_pmf_zero = trials * math.log1p(-probability)
    initial = struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    return aggregate(
        sequence(lit(0), successes), initial, add_term, lambda acc: exp(acc.total)
    )


def _compute_text_metrics(
    docs: DataFrame, stratum: str, keep: Sequence[str]
) -> DataFrame:
    """Compute the counts used by the rules. The stratum is a struct to make joins null-safe."""
    text = col("text")
    whitespace = lit(" \t\v\f\r")
    tokenized = docs.select(
        pack_columns(keep),
        struct(named(stratum).cast("string").alias("value")).alias("stratum"),
        text_or_empty().alias("text"),
    ).select(
        "kept",
        "stratum",
        evaluate_once(regexp_extract_all(text, lit(r"\S+"), 0)).alias("words"),
        F.filter(split(text, "\n"), lambda line: btrim(line, whitespace) != "").alias(
            "lines"
        ),
        # Removing lowercase letters and whitespace leaves a short string that is cheap to rescan.
        regexp_replace(text, r"[a-z\s]+", "").alias("marks"),
    )

    def count_chars(exclude_pattern: str) -> Column:
        return length(regexp_replace("marks", exclude_pattern, ""))

    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_distinct_words": size(array_distinct("words")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_symbols": count_chars(r"[^#*$%&|<>]+"),
        "n_capitals": count_chars(r"\P{Lu}+"),
        "n_digits": count_chars(r"\P{Nd}+"),
        "n_non_letters": count_chars(r"[\p{L}\p{M}]+"),
    }
    count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    return tokenized.select("kept", "stratum", "words", *count_cols)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Comparing hashes handles the common case where no window repeats. Otherwise the windows are
    sorted so that duplicates are adjacent, then compared word by word.
    """
    n_windows = size(words) - _REPEAT_WINDOW_SIZE + 1

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW_SIZE)]

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def equals_window_at(window: Column, index: Column) -> Column:
            other = get(sorted_windows, index)
            return (window.hash == other.hash) & (window.words == other.words)

        duplicates = F.filter(
            sorted_windows,
            lambda w, i: equals_window_at(w, i - 1) | equals_window_at(w, i + 1),
        )
        return sort_array(duplicates.getField("start"))

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(
                get(starts, i + 1) - start, lit(_REPEAT_WINDOW_SIZE)
            ),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes,
            lambda window_hash, start: struct(
                window_hash.alias("hash"),
                F.slice(words, start + 1, _REPEAT_WINDOW_SIZE).alias("words"),
                start.alias("start"),
            ),
        )
        exact_count = let(
            let(sort_array(windows), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < n_windows, exact_count).otherwise(0)

    hashes = transform(
        sequence(lit(0), n_windows - 1), lambda start: xxhash64(*get_window(start))
    )
    return when(n_windows > 1, let(hashes, count_from_hashes)).otherwise(0).cast("long")


def _cutoff_at_step(rule: QualityRule, step: Column) -> Column:
    return when(step > 0, rule.lenient + (step - 1) * _step_size(rule)).alias(rule.name)


def _step_size(rule: QualityRule) -> float:
    return (rule.strict - rule.lenient) / (_NUM_CUTOFF_STEPS - 1)


def _first_rejecting_steps() -> Column:
    """Return each rule's first step that rejects the text, or the last step + 1 if none does."""

    def first_rejecting_step(rule: QualityRule) -> Column:
        step = (
            floor((try_divide(rule.part, rule.whole) - rule.lenient) / _step_size(rule))
            + 2
        )
        return greatest(least(step, lit(_NUM_CUTOFF_STEPS + 1)), lit(1)).cast("int")

    return array(*map(first_rejecting_step, RULES))


def _tune_cutoff_steps(labelled: DataFrame) -> DataFrame:
    """Select the step with the highest gain for each stratum and rule.

    Ties resolve to the middle tied step. If no step has a positive gain, the step is 0.
    """
    gain = when(col("good"), -_FALSE_REJECTION_COST).otherwise(1)
    step_gains = [
        F.sum(when(col("first") <= step, gain).otherwise(0))
        for step in range(_NUM_CUTOFF_STEPS + 1)
    ]
    per_rule = labelled.select("*", posexplode("rejected_from").alias("rule", "first"))
    gains = per_rule.groupBy("stratum", "rule").agg(array(*step_gains).alias("gains"))
    max_gain = array_max("gains")
    best_steps = F.filter(
        sequence(lit(0), lit(_NUM_CUTOFF_STEPS)),
        lambda step: col("gains")[step] == max_gain,
    )
    step = when(max_gain > 0, best_steps[(size(best_steps) / 2).cast("int")]).otherwise(
        0
    )
    steps = sort_array(collect_list(struct("rule", "step"))).getField("step")
    return gains.withColumn("step", step).groupBy("stratum").agg(steps.alias("steps"))


def _compute_holdout_p_values(
    good_docs: DataFrame, tuned_steps: DataFrame, max_false_rejection: float
) -> DataFrame:
    """Compute a p-value for each stratum and relaxation.

    The null hypothesis is that the false rejection rate exceeds ``max_false_rejection``.
    """
    grouped = lookup_join(
        good_docs.groupBy("stratum", "rejected_from").count(),
        tuned_steps,
        ["stratum"],
        "inner",
    )
    excess = array_max(
        zip_with("steps", "rejected_from", lambda step, first_step: step - first_step)
    )
    relaxation = col("loosening")
    rejected_count = when(col("excess") >= relaxation, col("n")).otherwise(0)
    holdout_counts = (
        grouped.groupBy("stratum", "steps", excess.alias("excess"))
        .agg(F.sum("count").alias("n"))
        .withColumn("loosening", explode(sequence(lit(0), lit(_NUM_CUTOFF_STEPS - 1))))
        .groupBy("stratum", "steps", "loosening")
        .agg(F.sum("n").alias("n_holdout"), F.sum(rejected_count).alias("n_rejected"))
    )
    return holdout_counts.withColumns(
        {
            "steps": transform(
                "steps", lambda step: greatest(step - relaxation, lit(0))
            ),
            "p_value": binomial_cdf(
                col("n_rejected"), col("n_holdout"), max_false_rejection
            ),
        }
    )
