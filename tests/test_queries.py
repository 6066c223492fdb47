"""Test every predefined query against its reference SQL."""

from __future__ import annotations

import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import get_archive_dir, assert_matches_sql, connect_duckdb
from tillhouse import queries
from tillhouse.queries.expected import expected_sql, list_expected_queries

QUERY_MODULES = [
    import_module(module.name)
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
]


def get_query(name: str):
    return next(
        getattr(module, name) for module in QUERY_MODULES if hasattr(module, name)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_archive):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle.

    The edge-case archive is read in a non-UTC session, which must not affect the results.
    """
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    archives = {
        "sample": (spark, get_archive_dir("sf0.01")),
        "odd": (non_utc_session, odd_archive),
    }

    def compare(name: str, archive: str) -> None:
        session, archive_dir = archives[archive]
        assert_matches_sql(
            get_query(name)(session, archive_dir),
            connect_duckdb(archive_dir),
            expected_sql(name),
        )

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            test: pool.submit(compare, **test.callspec.params)
            for test in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_expected_queries())
@pytest.mark.parametrize("archive", ["sample", "odd"])
def test_query_matches_reference_sql(request, comparisons, name, archive):
    comparisons[request.node].result()
