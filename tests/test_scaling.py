"""Test scalability requirements: balanced partitions, pruned scans and no recomputation."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import get_executed_plan, collect_rows, settings
from tillhouse.operators.as_of import join_as_of
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join, salted_join
from tillhouse.operators.latest import latest_per_key
from tillhouse.plans.archive import Archive
from tillhouse.queries import baskets, dashboard, insights, quality
from tillhouse.queries.rehearsal import DEFAULT_CUTOFF_DATE
from tillhouse.sources.landing import write_lines

NUM_ROWS = 90_000

# Lower the thresholds so adaptive query execution (AQE) treats the test data as production-sized.
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows have key 0 and another third a null key."""
    with settings(spark, SCALED_DOWN_CONF):
        key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
        yield spark.range(NUM_ROWS, numPartitions=8).selectExpr(
            key_expr, "md5(string(id)) AS value"
        )


def max_partition_rows(df):
    """Return the row count of the largest partition in the final stage."""
    partition_ids = df.select(spark_partition_id().alias("task"), "*").toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def test_lookup_join_distributes_hot_and_null_keys(spark, skewed):
    lookup_df = (
        spark.range(NUM_ROWS)
        .groupBy(col("id").alias("key"))
        .agg(count("*").alias("name"))
    )
    assert max_partition_rows(lookup_join(skewed, lookup_df, ["key"])) < NUM_ROWS / 6


def test_salted_join_distributes_hot_and_null_keys_without_aqe(spark, skewed):
    lookup_df = spark.range(NUM_ROWS).selectExpr("id AS key", "-id AS name")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(skewed, lookup_df, ["key"], "value")
        assert max_partition_rows(joined_df) < NUM_ROWS / 12
        assert joined_df.filter("name <=> -key").count() == NUM_ROWS


def test_connected_components_avoids_skew_on_star_graph(spark, skewed):
    edges_df = skewed.select(
        lit(0).cast("long").alias("a"), xxhash64("value").alias("b")
    )
    components_df = connected_components(edges_df)
    assert max_partition_rows(components_df) < NUM_ROWS / 3
    assert collect_rows(components_df.select("size").distinct()) == [(NUM_ROWS + 1,)]


def test_as_of_join_distributes_hot_key_and_matches_latest_row_within_tolerance(
    spark, skewed
):
    left_df = spark.range(NUM_ROWS).selectExpr("0 AS key", "id AS time")
    right_df = left_df.filter("time % 13 = 0").selectExpr(
        "*", "explode(array(time, -1))"
    )
    joined_df = join_as_of(left_df, right_df, ["key"], "time", tolerance=9)
    assert max_partition_rows(joined_df) < NUM_ROWS / 6
    assert (
        joined_df.filter("col <=> IF(time % 13 <= 9, time - time % 13, NULL)").count()
        == NUM_ROWS
    )


def test_latest_per_key_aggregates_before_shuffle_and_distributes_null_key_duplicates(
    skewed,
):
    latest_df = latest_per_key(
        skewed.withColumn("value", lit("same")), ["key"], ["value"]
    )
    assert re.search(
        r"Exchange hashpartitioning.*partial_max",
        get_executed_plan(latest_df),
        re.DOTALL,
    )
    with settings(
        skewed.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert max_partition_rows(latest_df) < NUM_ROWS / 6


def test_write_lines_splits_skewed_file_into_parts(spark, skewed, tmp_path):
    file_name = when(col("key") > 0, "other.csv").otherwise("hot.csv")
    write_lines(
        skewed,
        str(tmp_path),
        folder=lit("a"),
        name=file_name,
        line=skewed.value,
        header="v",
    )
    assert len(list(tmp_path.rglob("hot.csv"))) > 2
    landed_df = spark.read.csv(f"{tmp_path}/a/*/*", "v string", header=True)
    assert collect_rows(landed_df.agg(count("*"), count_distinct("v"))) == [
        (NUM_ROWS, NUM_ROWS)
    ]


@pytest.mark.parametrize(
    "query",
    [
        dashboard.kpi_month_state_grid,
        quality.revenue_reconciliation,
        insights.customer_360,
    ],
)
def test_order_lines_are_read_and_parsed_once_in_the_jvm(spark, odd_archive, query):
    plan = get_executed_plan(query(spark, odd_archive))
    assert len([line for line in plan.splitlines() if "from_json" in line]) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_filters_and_column_selection_are_pushed_down_to_scan(spark, odd_archive):
    payers_df = Archive(spark, odd_archive, since=DEFAULT_CUTOFF_DATE).silver(
        "payments", ["customer_id"]
    )
    plan = get_executed_plan(payers_df)
    single_payment_df = (
        Archive(spark, odd_archive).silver("payments").filter("payment_id = 7")
    )
    assert (
        "EqualTo(payment_id,7)"
        in single_payment_df._jdf.queryExecution().sparkPlan().toString()
    )
    assert "GreaterThanOrEqual(landed_on,2025-01-01)" in plan
    assert (
        "ReadSchema: struct<payment_id:bigint,customer_id:bigint,landed_on:date>"
        in plan
    )


def test_basket_total_prunes_items_to_price_and_avoids_shuffle(spark, odd_archive):
    plan = get_executed_plan(baskets.basket_total(spark, odd_archive))
    assert "items:array<struct<price:int>>" in plan and "Exchange" not in plan
