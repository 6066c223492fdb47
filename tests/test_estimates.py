"""Tests for results with no SQL equivalent, using exact values, brute force or holdout data."""

from __future__ import annotations

import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from tests.support import (
    get_archive_dir,
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    create_dataframe,
    collect_rows,
)
from tillhouse.queries import files, insights, profiles
from tillhouse.queries.expected import inline_dependencies
from tillhouse.reports.repeat_purchase import score_repeat_purchase
from tillhouse.reports.segments import segment_customers

SALES_SCHEMA = "customer_id bigint, transaction_month string, total_orders bigint, total_amount bigint"


@pytest.fixture(params=["sample", "odd"])
def archive(request, odd_archive):
    return get_archive_dir("sf0.01") if request.param == "sample" else odd_archive


def fetch_sql_rows(archive, query):
    return connect_duckdb(archive).sql(inline_dependencies(query)).fetchall()


def fetch_sales(archive):
    query = "SELECT * EXCLUDE (total_items) FROM gold_order_summary_monthly"
    return [row for row in fetch_sql_rows(archive, query) if None not in row[:2]]


def month_number(month):
    return int(month[:4]) * 12 + int(month[5:])


def assert_quantiles(values, estimates, probabilities, error):
    values = sorted(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 1 + error * len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= probability * len(values)
            <= max_rank + tolerance
        )


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_approx_active_customers_within_two_percent(spark, archive):
    sales = fetch_sales(archive)
    estimates = collect_rows(insights.approx_active_customers(spark, archive))
    assert sorted(row[0] for row in estimates) == sorted({row[1] for row in sales})
    for month, *counts in estimates:
        for count, window_months in zip(counts, (1, 3, 10_000), strict=True):
            active_ids = {
                c
                for c, m, *_ in sales
                if 0 <= month_number(month) - month_number(m) < window_months
            }
            assert count == pytest.approx(len(active_ids), rel=0.02)


def test_order_value_quantiles_within_rank_error(spark, archive):
    query = """
        SELECT transaction_month, sum(amount) FROM sold_items
        WHERE order_id IS NOT NULL AND transaction_month IS NOT NULL AND amount IS NOT NULL
        GROUP BY transaction_month, order_id"""
    values_by_month = defaultdict(list)
    for month, value in fetch_sql_rows(archive, query):
        values_by_month[month].append(value)
    estimates = collect_rows(insights.approx_order_value_quantiles(spark, archive))
    assert sorted(row[0] for row in estimates) == sorted(values_by_month)
    for month, count, *quantiles, max_value in estimates:
        assert (count, max_value) == (
            len(values_by_month[month]),
            max(values_by_month[month]),
        )
        assert_quantiles(
            values_by_month[month], quantiles, (0.5, 0.9, 0.99), error=1 / 200
        )


def test_summary_statistics_match_python(spark, archive):
    summary = collect_rows(profiles.profile_summary(spark, archive))
    assert len(summary) == 8
    for column, count, mean, stddev, min_value, *quartiles, max_value in summary:
        table = "raw_refunds" if column == "refund_amount" else "raw_customers"
        values = [
            v
            for (v,) in fetch_sql_rows(archive, f"SELECT {column} FROM {table}")
            if v is not None
        ]
        assert (count, min_value, max_value) == (
            len(values),
            str(min(values)),
            str(max(values)),
        )
        if isinstance(values[0], str):
            assert [mean, stddev, *quartiles] == [None] * 5
        else:
            numeric_values = [float(value) for value in values]
            assert mean == pytest.approx(statistics.mean(numeric_values))
            assert stddev == pytest.approx(statistics.stdev(numeric_values))
            assert_quantiles(
                numeric_values, quartiles, (0.25, 0.5, 0.75), error=1 / 1000
            )


def test_file_metadata_attributes_records_to_source_files(spark, archive):
    file_stats_df = files.scan_file_metadata(spark, archive).filter(
        "file_bytes > row_count"
    )
    query = """
        SELECT source_file, landed_on, count(*) AS row_count,
               count(*) - count(customer_id) AS null_id_rows
        FROM raw_customers GROUP BY ALL"""
    assert_matches_sql(file_stats_df.drop("file_bytes"), connect_duckdb(archive), query)


def test_identity_clusters_match_brute_force_connected_components(spark, archive):
    query = "SELECT customer_id, email, telephone FROM raw_customers WHERE customer_id NOTNULL"
    clusters, first_id_by_contact = {}, {}
    for customer_id, email, telephone in fetch_sql_rows(archive, query):
        clusters.setdefault(customer_id, {customer_id})
        digits = "".join(filter("0123456789".__contains__, telephone or ""))
        contacts = [digits] if digits.strip("0") else []
        contacts += [email.strip(" ").lower()] if "@" in (email or "") else []
        for contact in contacts:
            merged = (
                clusters[customer_id]
                | clusters[first_id_by_contact.setdefault(contact, customer_id)]
            )
            clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (customer_id, min(ids), len(ids)) for customer_id, ids in clusters.items()
    ]
    assert max(size for *_, size in expected) > 2
    assert_rows(insights.customer_identity_clusters(spark, archive), expected)


def test_segments_have_correct_rfm_features_and_are_ordered_by_revenue(spark, archive):
    sales = fetch_sales(archive)
    sales_by_customer = defaultdict(list)
    latest_month = max(month_number(row[1]) for row in sales)
    for customer_id, month, orders, amount in sales:
        sales_by_customer[customer_id].append(
            (latest_month - month_number(month), orders, amount or 0)
        )
    segments_df = insights.customer_segments(spark, archive)
    columns = {
        customer_id: list(zip(*rows)) for customer_id, rows in sales_by_customer.items()
    }
    expected = [
        (c, min(months_ago), sum(counts), sum(amounts))
        for c, (months_ago, counts, amounts) in columns.items()
    ]
    assert_rows(segments_df.drop("segment"), expected)
    segment_ids, means = zip(
        *sorted(collect_rows(segments_df.groupBy("segment").avg("total_revenue")))
    )
    assert segment_ids == tuple(range(1, len(segment_ids) + 1)) and list(
        means
    ) == sorted(means)


def test_segment_cost_is_close_to_best_kmeans_restart(spark):
    rows = np.array(
        collect_rows(insights.customer_segments(spark, get_archive_dir("sf0.01"))),
        float,
    )
    features = np.column_stack(
        [rows[:, 1], np.log1p(rows[:, 2]), np.log1p(rows[:, 3].clip(0))]
    )
    features /= features.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        labels = np.random.default_rng(seed).integers(5, size=len(features))
        for _ in range(60):
            labels = squared_distances(labels).argmin(axis=1)
        return squared_distances(labels).min(axis=1).sum()

    labels = rows[:, 4].astype(int) - 1
    assert set(labels) == set(range(5))
    assert (squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.97
    cost = squared_distances(labels)[np.arange(len(features)), labels].sum()
    assert cost <= 1.15 * min(map(compute_kmeans_cost, range(30)))


def test_repeat_scores_beat_recency_and_constant_baselines_on_holdout(spark):
    archive = get_archive_dir("sf0.01")
    scored_df = insights.repeat_purchase_scores(spark, archive)
    sales = sorted(fetch_sales(archive))
    repeat_ids = {
        customer_id
        for customer_id, month, *_ in sales
        if "2025-04" <= month <= "2025-06"
    }
    last_purchase = {
        customer_id: month for customer_id, month, *_ in sales if month <= "2025-03"
    }
    assert_rows(
        scored_df.drop("score"),
        [(c, month, c in repeat_ids) for c, month in last_purchase.items()],
    )
    _, months, labels, scores = zip(*collect_rows(scored_df))
    recency_auc = area_under_curve(list(map(month_number, months)), labels)
    assert 0 <= min(scores) and max(scores) <= 1
    assert area_under_curve(scores, labels) >= recency_auc
    assert np.mean((np.array(scores) - labels) ** 2) <= np.var(labels)


def test_repeat_scores_do_not_leak_future_data(spark, archive):
    sales_df = create_dataframe(spark, SALES_SCHEMA, fetch_sales(archive))
    history_df = sales_df.filter("transaction_month <= '2025-03'")
    expected = collect_rows(
        score_repeat_purchase(history_df, "2025-03"), "customer_id", "score"
    )
    assert expected and all(0 <= score <= 1 for _, score in expected)
    assert_rows(
        score_repeat_purchase(sales_df, "2025-03").select("customer_id", "score"),
        expected,
    )


def test_repeat_scores_are_stable_when_customers_are_replicated(spark):
    sales_df = create_dataframe(
        spark, SALES_SCHEMA, fetch_sales(get_archive_dir("sf0.01"))
    )
    exploded_df = sales_df.selectExpr("*", "explode(sequence(0, 199)) AS copy")
    replicated_df = exploded_df.selectExpr(
        "customer_id + copy * 1000000000L AS customer_id", *sales_df.columns[1:]
    )
    base_scores, replicated_scores = (
        dict(collect_rows(score_repeat_purchase(df, "2025-03"), "customer_id", "score"))
        for df in (sales_df, replicated_df)
    )
    assert (
        statistics.mean(
            abs(score - replicated_scores[c]) for c, score in base_scores.items()
        )
        < 0.05
    )


@pytest.mark.parametrize("customers", [0, 3])
def test_models_handle_empty_or_constant_training_data(spark, customers):
    sales_df = create_dataframe(
        spark, SALES_SCHEMA, [(n, "2025-03", 1, None) for n in range(customers)]
    )
    assert collect_rows(segment_customers(sales_df), "segment") == [(1,)] * customers
    assert (
        collect_rows(score_repeat_purchase(sales_df, "2025-03"), "score")
        == [(0.5,)] * customers
    )
