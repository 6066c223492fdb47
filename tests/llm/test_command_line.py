"""Tests for running a report from the command line."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_rows, collect_rows
from tillhouse.llm.__main__ import main
from tillhouse.llm.queries import benchmark_contamination


def test_writes_report_and_refuses_to_overwrite_output(spark, sample, tmp_path):
    output = str(tmp_path / "report")
    main(["benchmark_contamination", sample, output])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["benchmark_contamination", sample, output])
    assert_rows(
        spark.read.parquet(output), collect_rows(benchmark_contamination(spark, sample))
    )
