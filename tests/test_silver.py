"""Test the Silver cleaning rules, and that results do not depend on how Bronze is batched."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.odd_archive import WINTER
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    create_dataframe,
    item,
    make_order_line,
)
from tillhouse.plans import gold
from tillhouse.plans.archive import Archive
from tillhouse.plans.live import update_silver
from tillhouse.plans.nightly import load_bronze
from tillhouse.plans.silver import SILVER_RULES
from tillhouse.queries.expected import expected_sql


def parse_order_items(spark, *lines):
    return SILVER_RULES["orders"].clean(
        create_dataframe(spark, "value string", [(line,) for line in lines])
    )


def test_latest_profile_is_selected_by_parsed_timestamp_not_string_order(spark):
    versions = [
        (1, "earlier", "2024-06-01T12:00:00+05:00"),
        (1, "later", "2024-06-01 08:00:00"),
        (1, "undated", "soon"),
        (None, "nobody", "2025-01-01"),
    ]
    schema = "customer_id bigint, customer_name string, created_timestamp string"
    silver_df = SILVER_RULES["customers"].clean(
        create_dataframe(spark, schema, versions)
    )
    assert_rows(
        silver_df, [(1, "later", None, None, None, None, datetime(2024, 6, 1, 8))]
    )


def test_payment_cleaning_derives_date_time_and_status_label(spark):
    schema = "payment_id int, payment_date string, payment_status string"
    bronze_df = create_dataframe(
        spark, schema, [(1, "2024-03-15T14:30:00", "3"), (2, None, "9")]
    )
    expected = [
        (1, None, date(2024, 3, 15), "14:30:00", "Cancelled", None),
        (2, *[None] * 5),
    ]
    assert_rows(SILVER_RULES["payments"].clean(bronze_df), expected)


def test_refund_reason_is_split_into_columns(spark):
    schema = "refund_id int, refund_amount double, refund_reason string"
    silver_df = SILVER_RULES["refunds"].clean(
        create_dataframe(spark, schema, [(1, 8.5, "Too small:Shop:note")])
    )
    assert_rows(
        silver_df, [(1, None, None, None, Decimal("8.50"), "Too small", "Shop")]
    )


def test_membership_card_is_keyed_by_file_name_and_preserves_binary_content(spark):
    cards = [
        ("memberships/2024-01/0042.png", b"\x89"),
        ("memberships/2024-01/x42.png", b"\x00"),
    ]
    silver_df = SILVER_RULES["memberships"].clean(
        create_dataframe(spark, "path string, content binary", cards)
    )
    assert_rows(silver_df, [("0042", b"\x89"), ("", b"\x00")])


def test_deduplicates_items_within_order_but_keeps_duplicate_null_key_lines(spark):
    null_key_line = make_order_line(None, item(5), item(5))
    items_df = parse_order_items(
        spark,
        make_order_line(1, item(1, 25, 2), item(1, 25, 2)),
        null_key_line,
        null_key_line,
    )
    assert_rows(
        items_df.select("order_id", "item_id", "quantity"),
        [(1, 1, 2), *[(None, 5, 1)] * 2],
    )


def test_revenue_sums_items_excluding_cancelled_pending_and_null_status_orders(spark):
    excluded_lines = [
        make_order_line(order_id, item(1, 50), order_status=status)
        for order_id, status in enumerate(["Cancelled", "Pending", None], start=2)
    ]
    items_df = parse_order_items(
        spark,
        make_order_line(1, item(1, 12, 3), item(2, 90), total_amount=1),
        *excluded_lines,
    )
    assert_rows(gold.sales_mart(items_df), [(1, "2024-03", 1, 4, 126)])


@pytest.mark.parametrize("feed", SILVER_RULES)
def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, lakehouse, odd_archive, feed
):
    full_archive = Archive(spark, odd_archive)
    for archive in (full_archive.split_at(WINTER)[1], full_archive):
        SILVER_RULES[feed].upsert(lakehouse.silver_table(feed), archive.bronze(feed))
    silver_df = lakehouse.silver(feed)
    if feed == "memberships":
        silver_df = silver_df.selectExpr(
            "customer_id",
            "bigint(length(membership_card)) AS byte_count",
            "sha2(membership_card, 256) AS card_sha256",
        )
    assert_matches_sql(
        silver_df, connect_duckdb(odd_archive), expected_sql(f"silver_{feed}")
    )


def test_backfill_of_already_loaded_files_is_idempotent(spark, lakehouse, odd_archive):
    archive = Archive(spark, odd_archive)
    archive.replay("orders", lakehouse.landing_folder("orders"))
    load_bronze(lakehouse, "orders")
    update_silver(lakehouse, "orders")
    SILVER_RULES["orders"].upsert(
        lakehouse.silver_table("orders"), archive.bronze("orders")
    )
    expected = expected_sql("silver_orders")
    assert_matches_sql(
        lakehouse.silver("orders"), connect_duckdb(odd_archive), expected
    )


@pytest.mark.parametrize("routes", [(None, "one", "two", "two"), ("one", None, "two")])
def test_null_key_rows_are_not_duplicated_when_file_is_loaded_whole_and_in_parts(
    spark, lakehouse, routes
):
    schema = (
        "payment_method string, source_file string, landed_on date, file_path string"
    )
    row_counts = {None: 3, "one": 1, "two": 2}
    for file_path in routes:
        bronze_df = create_dataframe(
            spark,
            schema,
            [("card", "p.csv", WINTER, file_path)] * row_counts[file_path],
        )
        SILVER_RULES["payments"].upsert(lakehouse.silver_table("payments"), bronze_df)
    assert lakehouse.silver("payments").count() == 3
