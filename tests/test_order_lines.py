"""Fuzz test order parsing against Python's JSON parser, using randomly corrupted lines."""

from __future__ import annotations

import json
import random
import re

import pytest

from tests.odd_archive import SPRING, with_file_metadata, write_archive
from tests.support import assert_rows, item, make_order_line, collect_rows
from tillhouse.queries import orders

INVALID_VALUES = (None, 1.5, "7", "", True, [], [1], {}, 2**63, -(2**63))
ITEM_NUMERIC_FIELDS = ("item_id", "price", "quantity")


def make_random_order_line(rng: random.Random) -> str:
    def maybe_corrupt(value: object) -> object:
        return rng.choice(INVALID_VALUES) if rng.random() < 0.1 else value

    items = [
        maybe_corrupt(
            item(*(maybe_corrupt(rng.randint(1, 2)) for _ in ITEM_NUMERIC_FIELDS))
        )
        for _ in range(rng.randint(0, 4))
    ]
    line = make_order_line(
        maybe_corrupt(rng.randint(1, 99)), items=maybe_corrupt(items)
    )
    for _ in range(rng.choice([0, 0, 1, 2])):
        start = rng.choice([match.start() for match in re.finditer(r"\W|$", line)])
        end = start + rng.choice([0, 1, 1, 9, 999])
        line = line[:start] + rng.choice(["", " ", *'{}[],:"\\0é']) + line[end:]
    return line


def parsed(line: str) -> dict | None:
    try:
        order = json.loads(
            re.sub(r'(?<="order_date": )\d{4}-\d\d-\d\d', r'"\g<0>"', line)
        )
    except ValueError:
        return None
    return order if isinstance(order, dict) else None


def get_long_field(record: object, name: str) -> int | None:
    value = record.get(name) if isinstance(record, dict) else None
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def get_order_items(order: dict | None) -> list | None:
    items = (order or {}).get("items")
    return items if isinstance(items, list) else None


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(5)
    trailing_data_lines = [
        '{"order_id": 1}, "more": 2',
        '{"order_id": 1}, {"order_id": 2}',
    ]
    suffixes = (
        '],"x":[1',
        '],"closed":true} junk',
        ',{"closed":""}]} junk',
        '],"documents":[{}',
    )
    trailing_data_lines += [make_order_line(1, item(1)) + suffix for suffix in suffixes]
    return [*trailing_data_lines, *(make_random_order_line(rng) for _ in range(20_000))]


@pytest.fixture(scope="module")
def archive(tmp_path_factory, lines):
    tables = {"raw_orders": with_file_metadata("orders.json", SPRING, *lines)}
    return write_archive(tmp_path_factory.mktemp("damaged"), tables)


def test_readable_flag_and_typed_fields_match_python_parser(spark, archive, lines):
    expected = []
    for order in map(parsed, lines):
        items = get_order_items(order)
        item_count = None if items is None else len(items)
        first_item = items[0] if items else None
        expected.append(
            (
                order is not None,
                get_long_field(order, "order_id"),
                item_count,
                get_long_field(first_item, "price"),
            )
        )
    columns = ("readable", "order_id", "item_count", "first_item_price")
    assert_rows(orders.orders_parsed(spark, archive).select(*columns), expected)


def test_every_line_is_rejected_or_exploded_into_items(spark, archive, lines):
    expected_rejected = [(line,) for line in lines if not get_order_items(parsed(line))]
    assert_rows(
        orders.orders_rejected(spark, archive).select("value"), expected_rejected
    )
    expected_items = {
        (
            get_long_field(order, "order_id"),
            *(get_long_field(entry, name) for name in ITEM_NUMERIC_FIELDS),
        )
        for order in map(parsed, lines)
        for entry in get_order_items(order) or ()
    }
    assert (
        set(
            collect_rows(
                orders.order_items(spark, archive), "order_id", *ITEM_NUMERIC_FIELDS
            )
        )
        == expected_items
    )


def test_json_path_extraction_preserves_source_values(spark, archive, lines):
    expected = []
    for order in map(parsed, lines):
        first_item, second_item, *_ = *(get_order_items(order) or ()), None, None
        expected.append(repr([first_item, second_item, (order or {}).get("items")]))
    rows = collect_rows(
        orders.json_item_paths(spark, archive), "item_1", "item_2", "all_items"
    )
    actual = [repr([text and json.loads(text) for text in row]) for row in rows]
    assert sorted(actual) == sorted(expected)
