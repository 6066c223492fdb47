"""Tests for ingesting many small image files."""

from __future__ import annotations

from tests.support import assert_rows, write_landing_file, settings
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.live import start_bronze_stream
from tillhouse.plans.nightly import load_bronze


def test_small_images_are_packed_into_few_files_without_changing_session_conf(
    spark, lakehouse
):
    # The images are synthetic.
    images = {f"2024-01/{i}.png": b"card %d" % i for i in range(120)}
    for name, content in images.items():
        write_landing_file(
            lakehouse.landing_folder("memberships").removeprefix("file:"), name, content
        )
    file_conf = {
        "maxPartitionBytes": "16m",
        "minPartitionNum": "2",
        "openCostInBytes": "4m",
    }
    with settings(
        spark, {f"spark.sql.files.{name}": value for name, value in file_conf.items()}
    ):
        spark.conf.unset("spark.sql.files.openCostInBytes")
        original_conf = spark.conf.getAll
        load_bronze(lakehouse, "memberships")
        assert spark.conf.getAll == original_conf
    bronze_df = lakehouse.bronze("memberships").select("path", "content")
    assert len(bronze_df.inputFiles()) <= 3
    assert_rows(
        bronze_df,
        [(f"memberships/{name}", content) for name, content in images.items()],
    )


def test_image_load_runs_no_file_listing_job(spark, tmp_path):
    default_session = spark.newSession()
    default_session.conf.unset("spark.sql.sources.parallelPartitionDiscovery.threshold")
    lakehouse = Lakehouse(default_session, "cards", str(tmp_path))
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    # The images are synthetic.
    file_names = [f"shop{i}/{i}.png" for i in range(40)]
    for name in file_names:
        write_landing_file(lakehouse.landing_folder("memberships"), name, b"card")

    def load_and_count_jobs(job_group):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        query = start_bronze_stream(lakehouse, "memberships")
        sc.setLocalProperty("spark.jobGroup.id", None)
        query.awaitTermination()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return sum(
            len(tracker.getJobIdsForGroup(group_id))
            for group_id in (job_group, query.runId)
        )

    assert [
        load_and_count_jobs("new images"),
        load_and_count_jobs("no new images"),
    ] == [1, 0]
    bronze_df = lakehouse.bronze("memberships").select("path")
    assert_rows(bronze_df, [(f"memberships/{name}",) for name in file_names])


def test_file_status_cache_is_disabled_only_for_image_stream(spark, lakehouse):
    def has_file_status_cache(session):
        cache_factory = (
            spark._jvm.org.apache.spark.sql.execution.datasources.FileStatusCache
        )
        return (
            "NoopCache"
            not in cache_factory.getOrCreate(session._jsparkSession)
            .getClass()
            .getName()
        )

    assert not has_file_status_cache(
        lakehouse.source("memberships").open(spark).sparkSession
    )
    assert has_file_status_cache(spark)
