"""Fixtures for the sample corpus."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.support import get_archive_dir


@pytest.fixture(scope="session")
def sample() -> str:
    return get_archive_dir("sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample):
    """Return a function that reads selected columns of a sample table as tuples."""

    def read_rows(table: str, *columns: str) -> list[tuple]:
        arrow_table = pq.read_table(f"{sample}/{table}.parquet", columns=list(columns))
        return list(zip(*arrow_table.to_pydict().values()))

    return read_rows
