"""Test the lookup of refunds and payments affected by a batch."""

from __future__ import annotations

import re

from tests.support import assert_rows, get_executed_plan, settings
from tillhouse.operators import key_filter
from tillhouse.plans.refund_matches import apply_billing, refund_match_table


def test_bloom_filter_handles_large_key_set_without_shuffling_payments(spark):
    payments_df = spark.range(1_000_000).selectExpr(
        "id AS payment_id", "id % 7 AS status"
    )
    keys_df = spark.range(600_000).selectExpr("int(id) AS payment_id")
    filtered_df = key_filter.bloom_filter_by_keys(payments_df, keys_df, ["payment_id"])
    matched_count, total_count = filtered_df.selectExpr(
        "count_if(payment_id < 600000)", "count(*)"
    ).first()
    assert matched_count == 600_000 and total_count < 604_000
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(filtered_df.filter("payment_id < 10"))
    assert re.findall(r"\w+Join\b", plan) == ["BroadcastHashJoin"]


def test_saturated_bloom_filter_causes_no_false_refund_matches(
    spark, lakehouse, monkeypatch
):
    monkeypatch.setattr(key_filter, "_WORDS", 1)
    refunds_df = spark.range(900).selectExpr("id AS refund_id", "id + 5 AS payment_id")
    apply_billing(lakehouse, "refunds", refunds_df)
    for start_id in (5, 6):
        payments_df = spark.range(start_id, 1200, 3).selectExpr(
            "id AS payment_id", "-id AS customer_id"
        )
        apply_billing(lakehouse, "payments", payments_df)
    matches_df = (
        refund_match_table(lakehouse)
        .read()
        .select("refund_id", "matched", "customer_id")
    )
    assert_rows(
        matches_df, [(n, n % 3 < 2, -n - 5 if n % 3 < 2 else None) for n in range(900)]
    )
