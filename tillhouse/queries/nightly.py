"""End-to-end runs of the nightly job on replayed deliveries."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.reshape import union_by_name
from tillhouse.plans.archive import Archive
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.nightly import run_nightly, build_table_report
from tillhouse.plans.quality import ChecksFailedError
from tillhouse.queries.rehearsal import DEFAULT_CUTOFF_DATE, land_feeds, rehearsal
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)


def nightly_lakehouse_run(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Process all deliveries in one nightly run, and report on each of the 15 tables."""
    with rehearsal(spark) as lakehouse:
        land_feeds(Archive(spark, archive_dir), lakehouse)
        run_nightly_warn_only(lakehouse)
    return build_table_report(lakehouse)


def nightly_run_incremental(
    spark: SparkSession, archive_dir: str, second_night: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Run the nightly job three times on one lakehouse, and report on the tables after each run.

    The last run has no new files.
    """
    reports = []
    with rehearsal(spark) as lakehouse:
        batches = (*Archive(spark, archive_dir).split_at(second_night), None)
        for run_number, batch in enumerate(batches, start=1):
            if batch:
                land_feeds(batch, lakehouse)
            run_nightly_warn_only(lakehouse)
            report = build_table_report(lakehouse).drop("failed_checks")
            run_report = report.select(lit(run_number).alias("run_number"), "*")
            reports.append(materialize(run_report.repartition(1)))
    return union_by_name(reports)


def run_nightly_warn_only(lakehouse: Lakehouse) -> None:
    """Run the nightly job, only warning on failed checks since the audit table records them."""
    try:
        run_nightly(lakehouse, retry_wait=0)
    except ChecksFailedError as error:
        log.warning("%s", error)
