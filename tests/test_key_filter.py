"""Tests that only conflicting keys are deduplicated and a saturated filter gives the same rows."""

from __future__ import annotations

import pytest

from tests.support import assert_rows, create_dataframe, collect_rows
from tillhouse.operators import key_filter
from tillhouse.plans import silver
from tillhouse.plans.archive import Archive
from tillhouse.queries.rehearsal import DEFAULT_CUTOFF_DATE
from tillhouse.sources import keyed


@pytest.fixture(autouse=True)
def every_batch_is_large(monkeypatch):
    monkeypatch.setattr(keyed, "_FEW_ROWS", 0)


def make_profiles(spark, name, year, *range_args):
    created_expr = f"'{year}-01-01T00:00:00' AS created_timestamp"
    return spark.range(*range_args).selectExpr(
        "id AS customer_id", f"'{name}' AS customer_name", created_expr
    )


@pytest.mark.parametrize(
    ("words", "compared"), [(key_filter._WORDS, [1000, 1000]), (1, [2500, 3000])]
)
def test_deduplicates_only_conflicting_keys_unless_filter_is_saturated(
    spark, lakehouse, monkeypatch, words, compared
):
    row_counts = []
    original_latest_per_key = silver.latest_per_key

    def spy_latest_per_key(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_latest_per_key(df, *args, **kwargs)

    monkeypatch.setattr(silver, "latest_per_key", spy_latest_per_key)
    monkeypatch.setattr(key_filter, "_WORDS", words)
    initial_df = make_profiles(spark, "old", 2020, 2000).union(
        make_profiles(spark, "newest", 2024, 1250, 1750)
    )
    for batch_df in (initial_df, make_profiles(spark, "new", 2022, 1500, 2500)):
        silver.SILVER_RULES["customers"].upsert(
            lakehouse.silver_table("customers"), batch_df
        )
    expected = [
        (n, "old" if n < 1250 else "newest" if n < 1750 else "new") for n in range(2500)
    ]
    assert_rows(
        lakehouse.silver("customers", ["customer_id", "customer_name"]), expected
    )
    assert row_counts == compared


def test_detects_conflicts_with_null_keys_and_mixed_key_types(spark, tmp_path):
    existing_df = create_dataframe(
        spark, "a long, b long", [(1, 1), (2, None), (None, None), (3, 3), (3, 3)]
    )
    incoming_df = create_dataframe(
        spark, "a int, b int", [(2, None), (None, None), (4, 4), (4, 4), (1, 2)]
    )
    existing_conflicts_df, incoming_conflicts_df, non_conflicting_df = (
        key_filter.split_key_conflicts(
            existing_df, incoming_df, ["a", "b"], str(tmp_path)
        )
    )
    assert_rows(existing_conflicts_df, [(2, None), (None, None)])
    assert_rows(
        incoming_conflicts_df, [*collect_rows(existing_conflicts_df), (4, 4), (4, 4)]
    )
    assert_rows(non_conflicting_df, [(1, 1), (3, 3), (3, 3), (1, 2)])


@pytest.mark.parametrize("feed", silver.SILVER_RULES)
def test_overlapping_large_batches_match_full_load(spark, lakehouse, odd_archive, feed):
    archive = Archive(spark, odd_archive)
    rule = silver.SILVER_RULES[feed]
    for source in (archive.split_at(DEFAULT_CUTOFF_DATE)[0], archive):
        rule.upsert(lakehouse.silver_table(feed), source.bronze(feed))
    assert_rows(lakehouse.silver(feed), collect_rows(rule.clean(archive.bronze(feed))))
