"""Tests that partition, file and task counts stay bounded as the number of ids grows."""

from __future__ import annotations

from pathlib import Path

from tests.support import assert_rows, settings
from tillhouse.operators import joins
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.sources.keyed import id_range_partitioning
from tillhouse.sources.upsert import upsert

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def people(spark, name, *range_args):
    return spark.range(*range_args).selectExpr("id", f"'{name}' AS name")


def test_large_upsert_writes_one_file_per_partition(spark, lakehouse, monkeypatch):
    monkeypatch.setattr(joins, "_BROADCAST_KEYS", 0)
    table = lakehouse.keyed_table(
        "silver", "people", ["id"], id_range_partitioning("id", width=100)
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        for batch_df in (people(spark, "old", 500), people(spark, "new", 0, 500, 2)):
            upsert(table, batch_df)
            assert len(table.read().inputFiles()) == 5
    assert_rows(table.read(), [(n, "old" if n % 2 else "new") for n in range(500)])


def test_narrow_ranges_are_coalesced_and_upsert_rewrites_only_affected_partition(
    spark, lakehouse
):
    table = lakehouse.keyed_table(
        "silver", "people", ["id"], id_range_partitioning("id", width=2)
    )
    upsert(table, people(spark, "old", 20))
    upsert(table, people(spark, "new", 15, 600))
    folders_before = table.marker().folders
    upsert(table, people(spark, "last", 77, 78))
    assert (
        len(folders_before) == 19
        and len(set(table.marker().folders) - set(folders_before)) == 1
    )
    expected = [
        (n, "old" if n < 15 else "last" if n == 77 else "new") for n in range(600)
    ]
    assert_rows(table.read(), expected)
    assert_rows(spark.table(table.name).select("id", "name"), expected)
    assert_rows(table.rows_matching(spark.range(3, 600, 74)), expected[3::74])


def test_partition_discovery_parallelism_is_capped_in_default_session(spark, tmp_path):
    default_session = spark.newSession()
    conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    for name in ("threshold", "parallelism"):
        default_session.conf.unset(f"{conf_prefix}.{name}")
    lakehouse = Lakehouse(default_session, "listed", str(tmp_path))
    table = lakehouse.keyed_table(
        "silver", "people", ["id"], id_range_partitioning("id", width=1)
    )
    upsert(table, people(default_session, "old", 40))
    assert len(list(Path(tmp_path).rglob("*.parquet"))) == 40
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    table.read()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    assert [
        tracker.getStageInfo(stage_id).numTasks
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ] == [32]
