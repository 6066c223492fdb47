"""Tests for tables updated by streams. Ids are spread out so each batch touches few partitions."""

from __future__ import annotations

import pyarrow.parquet as pq

from tests.support import (
    assert_rows,
    create_dataframe,
    item,
    make_order_line,
    write_landing_file,
    collect_rows,
    settings,
)
from tillhouse.plans import gold, live, running_sales
from tillhouse.plans.refund_matches import refund_match_table
from tillhouse.queries.dashboard import kpi_totals

LARGE_ID = 2**30
PAYMENT_HEADER = "payment_id,customer_id,payment_date,payment_status\n"
REFUND_HEADER = "refund_id,payment_id,refund_timestamp\n"


def test_incremental_mart_matches_full_rebuild_after_corrections(
    lakehouse, monkeypatch
):
    running_sales.sync_sales_mart(lakehouse)
    monkeypatch.delattr(running_sales, "rebuild_sales_mart")
    january = {"transaction_timestamp": "2024-01-15T00:00:00"}
    batches = [
        [
            *(
                make_order_line(LARGE_ID * n, item(1), customer_id=9, **january)
                for n in range(1, 6)
            ),
            make_order_line(1, item(1, 10, 2), item(2, 5, -2)),
            make_order_line(2, item(1), customer_id=2),
            make_order_line(5, item(1), transaction_timestamp="2024-02-15T00:00:00"),
            make_order_line(3, item(1, 7, 3), customer_id=3),
            make_order_line(4, item(1, None, None), customer_id=4),
        ],
        [
            make_order_line(1, item(1, 10, 2), customer_id=None),
            make_order_line(2, item(1), customer_id=2, order_status="Cancelled"),
            make_order_line(3, item(1, 7, None), customer_id=3),
            make_order_line(4, item(1, 0, 0), customer_id=4),
            make_order_line(None, item(1), transaction_timestamp=None),
            "a damaged line, made up for the test",
        ],
    ]
    for day, lines in enumerate(batches, start=1):
        write_landing_file(
            local(lakehouse, "orders"),
            f"landed_on=2024-04-0{day}/orders.json",
            "\n".join(lines),
        )
        live.start_sales_stream(lakehouse).awaitTermination()
        rebuilt_df = gold.sales_mart(lakehouse.silver("orders"))
        assert_rows(lakehouse.sales_mart(), collect_rows(rebuilt_df))
    marker = lakehouse.sales_table().marker()
    rewritten_partitions = [
        folder[7:] for folder in marker.folders if int(folder[:6]) == marker.batch
    ]
    assert rewritten_partitions == ["month=-1", "month=202403"]


def test_silver_group_lookup_is_skipped_only_for_first_batch(
    spark, lakehouse, monkeypatch
):
    lookups = []
    original_items_of_groups = running_sales.items_of_groups

    def spy_items_of_groups(order_items, groups):
        lookups.append(collect_rows(groups, "customer_id"))
        return original_items_of_groups(order_items, groups)

    monkeypatch.setattr(running_sales, "items_of_groups", spy_items_of_groups)
    for order_id in (1, 2):
        line = make_order_line(order_id, item(1, 10 * order_id), customer_id=order_id)
        running_sales.apply_orders(
            lakehouse, create_dataframe(spark, "value string", [(line,)])
        )
        totals_df = lakehouse.sales_mart().select("customer_id", "total_amount")
        assert_rows(totals_df, [(1, 10), (2, 20)][:order_id])
    assert lookups == [[(2,)]]


def test_refresh_pushes_down_utc_month_range_filter(spark, tmp_path):
    timestamps = [
        "2024-02-29 23:59:59Z",
        "2024-03-01 00:00:00Z",
        "2024-03-31 23:59:59.999999Z",
    ]
    raw_df = create_dataframe(
        spark,
        "id int, time string",
        enumerate([*timestamps, "2024-04-01 00:00:00Z", None]),
    )
    items_df = raw_df.selectExpr(
        "id", "7L AS customer_id", "timestamp(time) AS transaction_timestamp"
    )
    items_df.coalesce(1).write.parquet(f"{tmp_path}/items")
    metadata = pq.read_metadata(next(tmp_path.glob("items/*.parquet")))
    assert metadata.row_group(0).column(2).statistics.has_min_max

    def read_items(*months):
        groups = [(7, month) for month in months]
        groups_df = create_dataframe(
            spark, "customer_id long, transaction_month string", groups
        )
        return running_sales.items_of_groups(
            spark.read.parquet(f"{tmp_path}/items"), groups_df
        )

    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_rows(read_items("2024-03").select("id"), [(1,), (2,)])
        assert_rows(
            read_items("2024-02", "2024-04", None).select("id"), [(0,), (3,), (4,)]
        )
        assert_rows(read_items(None).select("id"), [(4,)])
        assert_rows(read_items(), [])
    plan = read_items("2024-03")._jdf.queryExecution().sparkPlan().toString()
    assert "GreaterThanOrEqual(transaction_timestamp" in plan


def test_sales_reach_bronze_and_reports_across_stream_restart(spark, lakehouse):
    write_landing_file(
        local(lakehouse, "orders"), "a.json", make_order_line(1, item(1, 60))
    )
    live.start_sales_stream(lakehouse).awaitTermination()
    write_landing_file(
        local(lakehouse, "orders"),
        "b.json",
        make_order_line(2, item(1, 40), customer_id=2),
    )
    live.start_bronze_stream(lakehouse, "orders").awaitTermination()
    live.update_silver(lakehouse, "orders")
    write_landing_file(
        local(lakehouse, "orders"), "c.json", make_order_line(3, item(1, 50))
    )
    live.start_sales_stream(lakehouse).awaitTermination()
    mart_table = lakehouse.table_name("gold", gold.SALES_MART)
    assert collect_rows(kpi_totals(spark, lakehouse), "total_revenue") == [(150,)]
    assert collect_rows(spark.sql(f"SELECT sum(total_amount) FROM {mart_table}")) == [
        (150,)
    ]
    assert lakehouse.bronze("orders").count() == 3


def test_refunds_match_late_arriving_and_corrected_payments(lakehouse):
    def refresh_matches():
        live.start_refund_match_stream(lakehouse).awaitTermination()
        matches_df = refund_match_table(lakehouse).read()
        return matches_df.select(
            "refund_id", "matched", "payment_status", "days_to_refund"
        )

    refunds = f"1,{LARGE_ID},2024-03-04\n{LARGE_ID},1,2024-03-09\n{2 * LARGE_ID},,2024-03-09\n"
    write_landing_file(
        local(lakehouse, "refunds"),
        "landed_on=2024-04-01/r.csv",
        REFUND_HEADER + refunds,
    )
    payments_dir = local(lakehouse, "payments")
    write_landing_file(
        payments_dir,
        "landed_on=2024-04-01/p.csv",
        PAYMENT_HEADER + "1,7,2024-03-01,2\n",
    )
    unmatched_row = (2 * LARGE_ID, False, None, None)
    assert_rows(
        refresh_matches(),
        [(1, False, None, None), (LARGE_ID, True, "Pending", 8), unmatched_row],
    )

    late_payments = f"1,7,2024-03-02,1\n{LARGE_ID},8,2024-03-05,4\n"
    write_landing_file(
        payments_dir, "landed_on=2024-04-08/p.csv", PAYMENT_HEADER + late_payments
    )
    assert_rows(
        refresh_matches(),
        [(1, True, "Failed", -1), (LARGE_ID, True, "Success", 7), unmatched_row],
    )


def local(lakehouse, feed):
    return lakehouse.landing_folder(feed).removeprefix("file:")
