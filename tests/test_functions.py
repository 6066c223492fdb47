"""Edge case tests for column expressions. The malformed JSON is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, to_json

from tests.support import create_dataframe, collect_rows, settings
from tillhouse.functions import json_text, nested, temporal, text
from tillhouse.operators.reshape import as_schema
from tillhouse.plans.sql_functions import FULL_NAME, register_functions


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Yield a helper that checks a column function against ``(value, expected)`` pairs.

    Runs with ANSI mode on and off, in a session time zone far from UTC.
    """

    def assert_cases(func, data_type, cases):
        input_df = create_dataframe(
            spark, f"value {data_type}", [(value,) for value, _ in cases]
        )
        results = collect_rows(input_df.select(func(col("value"))))
        assert [(case[0], result[0]) for case, result in zip(cases, results)] == cases

    time_zone_conf = {"spark.sql.session.timeZone": "Pacific/Auckland"}
    with settings(spark, {"spark.sql.ansi.enabled": request.param, **time_zone_conf}):
        yield assert_cases


def test_iso_timestamps_without_offset_default_to_utc(check):
    expected = datetime(2024, 3, 5, 10)
    cases = [
        ("2024-03-05T10:00:00", expected),
        ("\t2024-03-05 10:00:00 \n", expected),
        ("2024-03-05T10:00:00Z", expected),
        ("2024-03-05T15:30:00+05:30", expected),
        ("2024-03-05T05:00-0500", expected),
        ("2024-03-05T10:00:00.25", expected.replace(microsecond=250_000)),
        ("2024-03-05", datetime(2024, 3, 5)),
    ]
    check(temporal.parse_instant, "string", cases)


def test_invalid_timestamps_and_dates_parse_to_null(check):
    invalid_values = [
        "2024",
        "12:30",
        "05/03/2024",
        "2024-02-30",
        "0000-00-00",
        "2024-3-5",
        "now",
        "",
        None,
    ]
    null_cases = [(value, None) for value in invalid_values]
    check(
        temporal.parse_instant, "string", [*null_cases, ("2024-03-05T25:00:00", None)]
    )
    check(
        temporal.parse_day,
        "string",
        [*null_cases, (" 1815-12-10 ", date(1815, 12, 10))],
    )


def test_extracts_utc_date_and_time_from_timestamp(check):
    late = datetime(1969, 12, 31, 23, 59, 59, 900_000)
    early = datetime(2024, 9, 29, 2, 3, 4)
    check(
        temporal.utc_day,
        "timestamp",
        [(late, late.date()), (early, early.date()), (None, None)],
    )
    check(
        temporal.utc_clock,
        "timestamp",
        [(late, "23:59:59"), (early, "02:03:04"), (None, None)],
    )


def test_month_index_is_contiguous_across_year_boundary(check):
    def next_month(month):
        return temporal.format_month_index(temporal.month_index(month) + 1)

    check(next_month, "string", [("2024-11", "2024-12"), ("2024-12", "2025-01")])


def test_split_part_distinguishes_missing_from_empty(check):
    cases = [("a: b :c", " b "), ("a:", ""), ("a", None), (None, None)]
    check(lambda value: text.get_split_part(value, ":", 1), "string", cases)


def test_case_conversion_follows_unicode_rules(check):
    check(
        text.upper,
        "string",
        [(" mini ", " MINI "), ("straße é", "STRASSE É"), (None, None)],
    )
    check(text.lower, "string", [("MINI", "mini"), ("ÉI", "éi")])


def test_quotes_bare_date_only_after_single_space(check):
    unchanged = ['{"on":2024-01-02}', '{"on":  2024-01-02}', '{"on": "2024-01-02"}']
    cases = [('{"on": 2024-01-02}', '{"on": "2024-01-02"}'), *zip(unchanged, unchanged)]
    check(lambda value: json_text.quote_bare_date(value, "on"), "string", cases)


def test_is_object_accepts_only_a_single_valid_json_object(check):
    valid = ["{}", ' {"a": [1, {"b": null}]} ']
    invalid = [
        "{}{}",
        "{} x",
        "{}}",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        "[{}]",
        "null",
        "",
    ]
    check(
        json_text.is_object,
        "string",
        [(value, value in valid) for value in valid + invalid],
    )


def test_type_mismatch_does_not_affect_sibling_fields(check):
    schema = as_schema("parts array<struct<n bigint, s string>>, id bigint")
    null_part = {"n": None, "s": None}
    valid_part = {"n": 7, "s": None}
    cases = [
        (
            '{"parts": [{"n": 1.5, "s": "x"}], "id": 1}',
            {"parts": [null_part | {"s": "x"}], "id": 1},
        ),
        (
            '{"parts": [3, {"n": 7}], "id": 1}',
            {"parts": [null_part, valid_part], "id": 1},
        ),
        ('{"parts": {"n": 7}, "id": 9223372036854775808}', {"parts": None, "id": None}),
        ('{"parts": [{"n": 1.5,}], "id": 1}', None),
    ]
    check(lambda value: json_text.parse_object(value, schema), "string", cases)


def test_get_json_at_returns_json_with_strings_quoted(check):
    cases = [
        ('{"a": [{"b": 1.5}]}', '{"b":1.5}'),
        ('{"a": [[1, 2]]}', "[1,2]"),
        ('{"a": ["null"]}', '"null"'),
        ('{"a": [null]}', None),
        ('{"a": []}', None),
    ]
    check(lambda value: json_text.get_json_at(value, "$.a[0]"), "string", cases)


def test_get_value_at_returns_null_when_cast_fails(check):
    cases = [
        ('{"a": 7}', 7),
        ('{"a": "7"}', 7),
        ('{"a": 7.5}', None),
        ('{"a": 3000000000}', None),
    ]
    check(lambda value: json_text.get_value_at(value, "$.a", "int"), "string", cases)


def test_tax_is_exact_and_totals_do_not_overflow_int32(check):
    max_int = 2**31 - 1
    check(
        nested.with_tax,
        "int",
        [(699, Decimal("768.90")), (max_int, Decimal("2362232011.70"))],
    )
    check(
        nested.total,
        "array<int>",
        [([max_int, max_int], 2 * max_int), ([], 0), ([1, None], None)],
    )


def test_upper_keys_keeps_highest_price_on_key_collision(check):
    def upper_keys_to_json(prices):
        return to_json(nested.upper_keys(prices))

    cases = [([("tv", 5), ("Tv", None), ("TV", 9)], '{"TV":9}'), (None, None)]
    check(upper_keys_to_json, "map<string,int>", cases)


def test_sql_functions_can_be_replaced_called_and_described(spark):
    register_functions(spark)
    register_functions(spark)
    select_list = "get_full_name('o''NEIL', 'du-BOIS'), get_full_name('a', NULL), get_payment_status(3)"
    assert collect_rows(spark.sql(f"SELECT {select_list}")) == [
        ("O'neil Du-bois", None, "Cancelled")
    ]
    assert any("initcap" in line for (line,) in collect_rows(FULL_NAME.describe(spark)))
