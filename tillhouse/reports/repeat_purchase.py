"""Predict each customer's probability of a repeat purchase in the next quarter.

A logistic regression is trained on historical data only. It is fit on customer snapshots taken one
quarter before the history ends, where the label is known, and then scores snapshots at the end.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    exp,
    least,
    lit,
    log1p,
    struct,
    when,
)

from tillhouse.functions.columns import any_null, sum_or_zero
from tillhouse.functions.temporal import format_month_index, month_index
from tillhouse.plans.gold import SALES_KEY
from tillhouse.sources.scratch import materialize

_HORIZON_MONTHS = 3
# A fixed lookback window keeps features consistent between training and scoring.
_LOOKBACK_MONTHS = 12


def score_repeat_purchase(sales: DataFrame, history_until: str) -> DataFrame:
    """Score each customer who has sales up to the ``yyyy-MM`` month ``history_until``.

    ``bought_again`` is the actual outcome, returned for evaluation. It does not affect ``score``.
    """
    end_month = month_index(lit(history_until))
    snapshots = materialize(
        sales.filter(~any_null(SALES_KEY))
        .withColumn("month", month_index(col("transaction_month")))
        .groupBy("customer_id")
        .agg(
            _snapshot_at(end_month - _HORIZON_MONTHS).alias("then"),
            _snapshot_at(end_month).alias("now"),
        )
        .filter(col("now.months_away").isNotNull())
    )
    training_df = snapshots.select("then.*").filter(col("months_away").isNotNull())
    return snapshots.select("customer_id", "now.*").select(
        "customer_id",
        format_month_index(end_month - col("months_away")).alias("last_month"),
        "bought_again",
        _fit_model(training_df).alias("score"),
    )


def _snapshot_at(cutoff: Column) -> Column:
    """Aggregate a customer's features as of the cutoff month, plus the next-quarter label."""
    months_ago = cutoff - col("month")
    in_lookback = months_ago.between(0, _LOOKBACK_MONTHS - 1)
    return struct(
        F.min(when(months_ago >= 0, months_ago)).alias("months_away"),
        least(F.max(months_ago) + 1, lit(_LOOKBACK_MONTHS)).alias("months_known"),
        count_if(in_lookback).alias("active_months"),
        sum_or_zero(when(in_lookback, col("total_orders"))).alias("orders"),
        bool_or(months_ago.between(-_HORIZON_MONTHS, -1)).alias("bought_again"),
    )


def _features() -> list[Column]:
    recency = least("months_away", lit(_LOOKBACK_MONTHS))
    active_ratio = col("active_months") / col("months_known")
    # Interaction term: inactivity is a stronger signal for customers who used to buy frequently.
    missed_purchases = recency * active_ratio
    return [log1p(recency), active_ratio, log1p("orders"), log1p(missed_purchases)]


def _fit_model(training_df: DataFrame) -> Column:
    """Fit the model and return the predicted probability as a column expression.

    Identical training rows are collapsed into a single row weighted by their count.
    """
    weighted_df = materialize(training_df.groupBy(*training_df.columns).count()).select(
        array_to_vector(array(*_features())).alias("features"),
        col("bought_again").cast("double").alias("label"),
        "count",
    )
    weighted_label_sum = sum_or_zero(col("label") * col("count"))
    positive_count, total_count = weighted_df.agg(
        weighted_label_sum, sum_or_zero("count")
    ).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))
    model = LogisticRegression(weightCol="count", regParam=5 / total_count).fit(
        weighted_df
    )
    log_odds = sum(
        x * coef for x, coef in zip(_features(), model.coefficients.tolist())
    )
    return 1 / (1 + exp(-(log_odds + model.intercept)))
