"""Test reports on a few synthetic orders, payments and profiles against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.odd_archive import with_file_metadata, write_archive
from tests.support import assert_rows, item, make_order_line
from tillhouse.queries import dashboard, insights, orders, quality

FIRST = date(2024, 5, 1)
SECOND = date(2024, 5, 11)
APRIL_ORDER_FIELDS = {"transaction_timestamp": "2024-04-02T10:00:00"}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    def make_profile(customer_id, name, date_of_birth, created_timestamp):
        return (
            customer_id,
            name,
            date_of_birth,
            None,
            None,
            None,
            created_timestamp,
            None,
        )

    def make_payment(payment_id, customer_id, month, day, hour, second, status):
        return (
            payment_id,
            customer_id,
            datetime(2024, month, day, hour, 0, second),
            status,
            "card",
        )

    first_orders = (
        make_order_line(1, item(1, 10, 2), item(2, 1.5)),
        make_order_line(2, item(1, 40), customer_id=2),
        make_order_line(3, item(1, 30), **APRIL_ORDER_FIELDS),
    )
    later_orders = (
        make_order_line(2, item(1, 40), customer_id=2, order_status="Cancelled"),
        make_order_line(4, item(1, 5), customer_id=2, payment_method="wallet"),
    )
    profiles = (
        make_profile(1, "Ann", "1990-02-30", "2024-01-01"),
        make_profile(1, "Anne", "1990-02-03", "2024-02-01"),
        make_profile(2, "Bo", None, "2024-01-01"),
    )
    addresses = [
        (n, "billing", None, None, state, None)
        for n, state in ((1, "Ost"), (2, "West"))
    ]
    payments = (
        make_payment(1, 1, 3, 5, 10, 0, "1"),
        make_payment(2, 1, 3, 5, 11, 0, "1"),
        make_payment(3, 1, 3, 5, 11, 1, "1"),
        make_payment(4, 2, 3, 5, 10, 9, "1"),
        make_payment(5, 1, 4, 2, 10, 1, "4"),
        make_payment(6, 1, 4, 2, 10, 2, "1"),
    )
    tables = {
        "raw_orders": with_file_metadata("a", FIRST, *first_orders)
        + with_file_metadata("b", SECOND, *later_orders),
        "raw_customers": with_file_metadata("a", FIRST, *profiles),
        "raw_addresses": with_file_metadata("a", FIRST, *addresses),
        "raw_payments": with_file_metadata("a", FIRST, *payments),
    }
    return write_archive(tmp_path_factory.mktemp("shop"), tables)


def test_order_items_includes_every_version(spark, shop):
    versions_df = orders.order_items(spark, shop).select(
        "order_id", "item_id", "price", "source_file"
    )
    first_file_rows = [
        (1, 1, 10, "a"),
        (1, 2, None, "a"),
        (2, 1, 40, "a"),
        (3, 1, 30, "a"),
    ]
    assert_rows(versions_df, [*first_file_rows, (2, 1, 40, "b"), (4, 1, 5, "b")])


def test_profile_version_is_valid_until_next_version(spark, shop):
    january = datetime(2024, 1, 1)
    february = datetime(2024, 2, 1)
    history_df = insights.customer_profile_history(spark, shop)
    assert_rows(
        history_df.select("customer_name", "valid_from", "valid_to"),
        [("Ann", january, february), ("Anne", february, None), ("Bo", january, None)],
    )


def test_order_status_changes_reports_transition_and_elapsed_days(spark, shop):
    changes_df = insights.order_status_changes(spark, shop)
    assert_rows(changes_df, [("Delivered", "Cancelled", 1, 10.0, 10)])


def test_cohort_retention_counts_returning_customers(spark, shop):
    cohorts_df = insights.cohort_retention(spark, shop)
    assert_rows(cohorts_df, [("2024-03", 0, 2, 25, 1.0), ("2024-03", 1, 1, 30, 0.5)])


def test_conversion_losses_report_invalid_date_and_fractional_price(spark, shop):
    assert_rows(
        quality.dq_conversion_losses(spark, shop).filter("lost_values > 0"),
        [
            ("customers", "date_of_birth", 2, 1, "1990-02-30"),
            ("orders", "price", 6, 1, "1.5"),
        ],
    )


def test_cancellation_and_late_arriving_order_restate_monthly_revenue(spark, shop):
    initial_rows = [(FIRST, "2024-03", 0, 60, 60), (FIRST, "2024-04", 0, 30, 30)]
    restatements_df = quality.revenue_restatements(spark, shop)
    assert_rows(restatements_df, [*initial_rows, (SECOND, "2024-03", 60, 25, -35)])


def test_reconciliation_matches_payments_up_to_one_hour_after_order(spark, shop):
    assert_rows(
        quality.order_payment_reconciliation(spark, shop),
        [
            (1, None, 1, 2, 2, "paid_twice"),
            (2, None, 2, 1, 1, "charged_without_sale"),
            (3, None, 1, 2, 1, "ok"),
            (4, None, 2, 0, 0, "unpaid"),
            (None, 3, 1, 1, 1, "no_order"),
        ],
    )


@pytest.mark.parametrize(
    "visual",
    [
        dashboard.kpi_cards,
        dashboard.revenue_by_month,
        dashboard.kpi_revenue_mom,
        dashboard.revenue_by_state,
        dashboard.top_customers,
        dashboard.customer_detail,
    ],
)
def test_month_and_state_filters_apply_to_every_visual(spark, shop, visual):
    filtered_df = visual(spark, shop, months=("2024-03", "2024-03"), states=["Ost"])
    assert_rows(filtered_df.select("total_revenue"), [(20,)])


def test_month_over_month_uses_previous_month_outside_filter_range(spark, shop):
    april_df = dashboard.kpi_revenue_mom(spark, shop, ("2024-04", "2024-04"), ["Ost"])
    assert_rows(april_df, [(date(2024, 4, 1), 30, 20, 0.5)])
