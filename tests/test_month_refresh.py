"""Tests for refreshing the sales mart after a large batch."""

from __future__ import annotations

from datetime import date

from tests.support import assert_rows, create_dataframe, item, make_order_line
from tillhouse.plans import running_sales


def sale(order_id, month, **overrides):
    timestamp = month and f"2024-{month:02d}-15T00:00:00"
    return make_order_line(
        order_id,
        item(1),
        customer_id=order_id,
        transaction_timestamp=timestamp,
        **overrides,
    )


def test_large_batch_recomputes_only_affected_months_in_full(
    spark, lakehouse, monkeypatch
):
    lookup_columns = []
    original_items_of_groups = running_sales.items_of_groups

    def spy_items_of_groups(order_items, groups):
        lookup_columns.append(groups.columns)
        return original_items_of_groups(order_items, groups)

    monkeypatch.setattr(running_sales, "items_of_groups", spy_items_of_groups)
    monkeypatch.setattr(running_sales, "_FEW_ITEMS", 2)
    batches = [
        [sale(2**24, 1), sale(1, 2), sale(2, 3), sale(3, 3)],
        [sale(1, 4), sale(2, 3, order_status="Cancelled"), sale(4, None)],
    ]
    for day, lines in enumerate(batches, start=1):
        rows = [(line, date(2024, 5, day)) for line in lines]
        running_sales.apply_orders(
            lakehouse, create_dataframe(spark, "value string, landed_on date", rows)
        )
    totals_df = lakehouse.sales_mart().select(
        "customer_id", "transaction_month", "total_amount"
    )
    month_by_customer = {2**24: "2024-01", 1: "2024-04", 3: "2024-03", 4: None}
    assert_rows(
        totals_df,
        [(customer_id, month, 10) for customer_id, month in month_by_customer.items()],
    )
    assert lookup_columns == [["transaction_month"]]
    marker = lakehouse.sales_table().marker()
    assert [
        folder[7:] for folder in marker.folders if int(folder[:6]) < marker.batch
    ] == ["month=202401"]
