"""Test the generic operators against plain Python references or small known results."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests.support import assert_rows, create_dataframe
from tillhouse.operators import checks, profile
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import diff_rows, lookup_join
from tillhouse.operators.latest import max_per_key, latest_per_key
from tillhouse.operators.periods import with_period_end
from tillhouse.operators.reshape import conform_to_schema, pivot_max


def nulls_first_key(*values):
    return [(value is not None, value or 0) for value in values]


@pytest.mark.parametrize("seed", [1, 2])
def test_latest_per_key_matches_brute_force_in_full_and_incremental_runs(spark, seed):
    choice = random.Random(seed).choice
    rows = [tuple(choice([None, 1, 2, 3]) for _ in range(5)) for _ in range(400)]
    versions_by_key = defaultdict(list)
    expected = [row for row in rows if None in row[:2]]
    for row in rows:
        if None not in row[:2]:
            versions_by_key[row[:2]].append(row)
    for versions in versions_by_key.values():
        expected.append(
            max(versions, key=lambda row: nulls_first_key(row[4], row[2], row[3]))
        )

    def deduplicate(df):
        return latest_per_key(df.repartition(3), ["a", "b"], ["day"])

    schema = "a int, b int, `x.y` int, z int, day int"
    first_df = create_dataframe(spark, schema, rows[:150])
    second_df = create_dataframe(spark, schema, rows[150:])
    assert_rows(deduplicate(first_df.union(second_df)), expected)
    assert_rows(deduplicate(deduplicate(second_df).union(first_df)), expected)


def test_max_per_key_aggregates_columns_independently_and_groups_null_keys(spark):
    df = create_dataframe(
        spark, "k int, x int, y int", [(None, 1, 9), (None, 2, None), (1, None, None)]
    )
    assert_rows(max_per_key(df, ["k"]), [(None, 2, 9), (1, None, None)])


def test_pivot_max_creates_columns_for_absent_pivot_values(spark):
    df = create_dataframe(
        spark, "k int, kind string, v int", [(1, "a", 1), (1, "a", 2), (2, "c", 3)]
    )
    pivoted_df = pivot_max(df, ["k"], "kind", ["a", "b"], ["v"])
    assert pivoted_df.columns == ["k", "a_v", "b_v"]
    assert_rows(pivoted_df, [(1, 2, None), (2, None, None)])


def test_conform_to_schema_casts_adds_and_drops_columns(spark):
    df = create_dataframe(spark, "ID string, extra int", [("7", 1), ("seven", 2)])
    assert_rows(
        conform_to_schema(df, "absent date, id bigint"), [(None, 7), (None, None)]
    )


def test_lookup_join_does_not_match_null_keys(spark):
    df = create_dataframe(spark, "k int", [(1,), (1,), (2,), (None,)])
    lookup_df = create_dataframe(
        spark, "k int, name string", [(1, "one"), (None, "x"), (None, "y")]
    )
    assert_rows(
        lookup_join(df, lookup_df, ["k"]),
        [(1, "one"), (1, "one"), (2, None), (None, None)],
    )
    assert_rows(lookup_join(df, lookup_df, ["k"], "left_anti"), [(2,), (None,)])


def test_diff_rows_uses_null_safe_equality(spark):
    old_df = create_dataframe(spark, "k int, v int", [(None, 1), (1, None), (2, 2)])
    new_df = create_dataframe(
        spark, "k int, v int", [(None, None), (1, None), (3, None)]
    )
    changes_df = diff_rows(old_df, new_df, ["k"]).select("k", "change_type")
    assert_rows(changes_df, [(None, "changed"), (2, "removed"), (3, "added")])


def test_period_end_equals_next_start_within_and_across_hours(spark):
    rng, expected = random.Random(3), []
    for key, count in enumerate([1, 2, 30, 200]):
        minutes = sorted(rng.sample(range(2_000), count))
        starts = [None] * (key % 2) + [
            datetime(2024, 1, 1) + timedelta(minutes=m) for m in minutes
        ]
        expected += [
            (key, start, end) for start, end in zip(starts, [*starts[1:], None])
        ]
    versions_df = create_dataframe(
        spark, "k int, since timestamp", [row[:2] for row in reversed(expected)]
    )
    assert_rows(with_period_end(versions_df, ["k"], "since", "until"), expected)


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(100, 300), 200)
    star = [(999, leaf) for leaf in range(500, 600)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
        (8, None),
    ]
    components = [chain, [999, *range(500, 600)], [1, 2, 3]]
    expected = [
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    ]
    assert_rows(
        connected_components(create_dataframe(spark, "a bigint, b bigint", edges)),
        expected,
    )


def test_checks_count_invalid_rows_duplicate_keys_and_row_count_differences(spark):
    rows = [(1, "ok"), (1, "bad"), (1, None), (None, "ok"), (None, "OK"), (2, "ok")]
    df = create_dataframe(spark, "id int, status string", rows)
    rules = [
        checks.not_null("id"),
        checks.no_duplicates("id"),
        checks.no_duplicates("id", "status"),
        checks.valid_values("status", ["ok"]),
        checks.reconciles_with(spark.range(9)),
        checks.reconciles_with(spark.range(5)),
    ]
    results_df = checks.evaluate_checks(df, rules, layer="silver", table_name="it's")
    assert_rows(
        results_df,
        [
            ("not_null", "silver", "it's", "id", "FAIL", 2),
            ("no_duplicates", "silver", "it's", "id", "FAIL", 2),
            ("no_duplicates", "silver", "it's", "id,status", "PASS", 0),
            ("valid_values", "silver", "it's", "status", "FAIL", 2),
            ("row_count_reconciliation", "silver", "it's", "*", "PASS", 3),
            ("row_count_reconciliation", "silver", "it's", "*", "FAIL", 1),
        ],
    )


def test_empty_table_passes_checks_and_is_still_profiled(spark):
    empty_df = create_dataframe(spark, "id int", [])
    rules = [checks.not_null("id"), checks.no_duplicates("id")]
    results_df = checks.evaluate_checks(empty_df, rules, layer="gold", table_name="t")
    assert_rows(results_df.select("status", "row_count"), [("PASS", 0)] * 2)
    assert_rows(
        profile.column_profiles(empty_df), [("id", "int", 0, 0, 0, None, None, None, 0)]
    )
