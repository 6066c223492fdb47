"""A small feed archive of edge-case rows. All people, addresses and malformed lines are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import item, make_order_line

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_INGESTION_FIELDS = {"source_file": _TEXT, "landed_on": pa.date32()}
_PROFILE_COLUMNS = (
    "customer_name",
    "date_of_birth",
    "email",
    "member_since",
    "telephone",
)
_ADDRESS_COLUMNS = ("address_type", "address_line_1", "city", "state", "postcode")
_SCHEMAS = {
    "raw_customers": {
        "customer_id": _ID,
        **dict.fromkeys(
            (*_PROFILE_COLUMNS, "created_timestamp", "extra_fields"), _TEXT
        ),
        **_INGESTION_FIELDS,
    },
    "raw_addresses": {
        "customer_id": _ID,
        **dict.fromkeys(_ADDRESS_COLUMNS, _TEXT),
        **_INGESTION_FIELDS,
    },
    "raw_orders": {"value": _TEXT, **_INGESTION_FIELDS},
    "raw_payments": {
        "payment_id": _ID,
        "customer_id": _ID,
        "payment_date": _TIME,
        "payment_status": _TEXT,
        "payment_method": _TEXT,
        **_INGESTION_FIELDS,
    },
    "raw_refunds": {
        "refund_id": _ID,
        "payment_id": _ID,
        "refund_timestamp": _TIME,
        "refund_amount": pa.decimal128(10, 2),
        "refund_reason": _TEXT,
        **_INGESTION_FIELDS,
    },
    "membership_cards": {
        "path": _TEXT,
        "content": pa.binary(),
        "landed_on": pa.date32(),
    },
    "priced_baskets": {
        "order_id": _ID,
        "items": pa.list_(pa.struct({"name": _TEXT, "price": pa.int32()})),
    },
}


def write_archive(archive_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write a Parquet archive and return its directory. Tables not in ``tables`` are written empty."""
    for table_name, fields in _SCHEMAS.items():
        rows = [
            dict(zip(fields, row, strict=True)) for row in tables.get(table_name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            archive_dir / f"{table_name}.parquet",
        )
    return str(archive_dir)


def with_file_metadata(
    source_file: str, landed_on: date, *rows: tuple | str
) -> list[tuple]:
    """Append the source file name and landing date to each row."""
    return [
        (*(row if isinstance(row, tuple) else (row,)), source_file, landed_on)
        for row in rows
    ]


SPRING = date(2024, 3, 11)
AUTUMN = date(2024, 11, 4)
WINTER = date(2025, 2, 3)
BIG_ID = 2**40 + 2**26
_NOON = datetime(2024, 3, 5, 12)
_VALID_ORDER_LINE = make_order_line(1, item(1, 10, 2), item(2, 5))

TABLES = {
    "raw_customers": [
        *with_file_metadata(
            "customers_2024_03.json",
            SPRING,
            (
                1,
                "ann lee",
                "1990-01-31",
                "a@x.test",
                "2020-01-01",
                "1-2",
                "2024-03-01 10:00",
                None,
            ),
            (
                2,
                "Bo",
                "1990-02-30",
                " A@X.test ",
                "01/02/2020",
                "000",
                "yesterday",
                "{}",
            ),
            (
                3,
                " élo  DE-la ",
                "0000-00-00",
                "",
                None,
                "none",
                "2024-03-01",
                '{"store_code": 7}',
            ),
            (None, "No Id", None, "a@x.test", None, None, None, "[1]"),
            (None, None, None, None, None, None, None, None),
            (None, None, None, None, None, None, None, None),
        ),
        *with_file_metadata(
            "customers_2024_10.json",
            AUTUMN,
            (
                1,
                "Ann Tie",
                None,
                None,
                None,
                "12",
                "2024-03-01T12:00:00+02:00",
                "{broken",
            ),
            (
                4,
                'Cy "C" \\',
                " 1980-05-05 ",
                "none",
                None,
                "1 2",
                "2024-10-01T00:00:00.5Z",
                None,
            ),
            (
                4,
                "Cy Later",
                None,
                "none",
                None,
                "0 0",
                "2024-10-01T00:20:00",
                '{"score": 1.5}',
            ),
        ),
        *with_file_metadata(
            "customers 2025+02%.json",
            WINTER,
            (
                1,
                "Ann Older",
                None,
                None,
                None,
                None,
                "2023-01-01T00:00:00",
                '{"score": 2}',
            ),
            (2, "Bo Two", None, "b@x.test", None, None, None, '{"newsletter": true}'),
            (
                BIG_ID,
                "ann lee",
                None,
                None,
                None,
                None,
                "",
                '{"store_code": "N\\u00e9\\n1"}',
            ),
            (
                5,
                "Di Nowhere",
                None,
                None,
                None,
                None,
                "2025-02-30T00:00:00",
                '{"tier": null}',
            ),
        ),
    ],
    "raw_addresses": [
        *with_file_metadata(
            "addresses_1.tsv",
            SPRING,
            (1, "shipping", ' 1 "Elm", \\ Rd\t', "Zeal", "Osmerra", "00123"),
            (1, "billing", "two\nlines", "Zeal", "Valdrenn", ""),
            (2, "pickup", "Kiosk", None, None, None),
            (3, "Billing", "Case Rd", "Ayr", "Osmerra", "1"),
            (None, "billing", "Nobody's", None, "osmerra ", None),
            (None, None, None, None, None, None),
        ),
        *with_file_metadata(
            "addresses [2].tsv",
            WINTER,
            (1, "shipping", "9 Ünïon St", "Ayr", None, "00007"),
            (BIG_ID, "billing", "#1", "", "Tirhollow", "99999"),
            (BIG_ID, "billing", "#1", "", "Tirhollow", "99999"),
            (77, "billing", "Unknown", None, "Osmerra", None),
            (None, "shipping", '"', None, None, None),
        ),
    ],
    "raw_orders": [
        *with_file_metadata(
            "orders_1.json",
            SPRING,
            _VALID_ORDER_LINE,
            _VALID_ORDER_LINE,
            "",
            "   ",
            "not JSON",
            "[1]",
            "null",
            _VALID_ORDER_LINE[:-30],
            _VALID_ORDER_LINE + " junk",
            _VALID_ORDER_LINE + _VALID_ORDER_LINE,
            f"[{_VALID_ORDER_LINE}]",
            _VALID_ORDER_LINE.replace('"order_date": ', '"order_date":'),
            _VALID_ORDER_LINE.replace('"', "'"),
            "{}",
            make_order_line(2),
            make_order_line(3, items=None),
            make_order_line(4, items="none"),
            make_order_line(5, items=item(1)),
            make_order_line(
                6, item(1), item(1), item(2, 3, 1), item(2, 3, 4), gift_note='é "x"\n'
            ),
            make_order_line(
                7, item(1, 1.5), item(2, "7"), item(3, 4, None), item(4, 9, -1)
            ),
            make_order_line(8, item(None), item(None), item(None, 3), customer_id=None),
            make_order_line(
                None, item(1), item(1, details=None), item(1, details={}), customer_id=2
            ),
            make_order_line(
                9, "stray", None, item(2**40), total_amount=1.5, customer_id=3
            ),
            make_order_line(10, item(1), order_status=None),
            make_order_line(
                11, item("12"), order_status="pending", transaction_timestamp="5/3/2024"
            ),
            make_order_line(12, item(1, None), customer_id=4, total_amount=None),
        ),
        *with_file_metadata(
            "orders_2.json",
            AUTUMN,
            make_order_line(
                13, item(1), transaction_timestamp="2024-10-31T23:30:00-05:00"
            ),
            make_order_line(
                14,
                item(1, 70),
                customer_id=5,
                transaction_timestamp="2024-10-02 08:00:00",
            ),
            make_order_line(
                BIG_ID, item(1, 900), customer_id=BIG_ID, order_date="2024-03-05"
            ),
        ),
        *with_file_metadata(
            "orders_1.json",
            WINTER,
            make_order_line(1, item(1, 10, 1), order_status="Returned", customer_id=2),
            make_order_line(14, item(1, 70), customer_id=5, order_status="Cancelled"),
            make_order_line(None, item(1), customer_id=2),
            make_order_line(
                15, item(1, 40), transaction_timestamp="2024-12-31T23:59:59"
            ),
            make_order_line(
                16, item(1, 20), transaction_timestamp="2025-01-01T00:00:00"
            ),
            make_order_line(
                17, item(1, 30), transaction_timestamp="2025-05-01T00:00:00Z"
            ),
        ),
    ],
    "raw_payments": [
        *with_file_metadata(
            "payments_1.csv",
            SPRING,
            (1, 1, datetime(2024, 2, 29, 23, 59, 59, 999999), "2", "card"),
            (2, 1, _NOON, "1", ' "gift", card '),
            (2, 1, _NOON, "4", "card"),
            (3, None, None, "01", None),
            (BIG_ID, 77, datetime(1969, 12, 31, 23, 0, 0, 500000), " 4", "cash"),
            (None, 2, _NOON, "1", "card"),
            (None, 2, _NOON, "1", "card"),
            (None, None, None, None, None),
        ),
        *with_file_metadata(
            "payments_2.csv",
            WINTER,
            (1, 1, _NOON, "1", None),
            (1, 1, _NOON, "1", None),
            (1, None, _NOON, "3", "card"),
            (4, 3, _NOON, "paid", "cash"),
            (4, 3, _NOON, "", "cash"),
            (None, 2, _NOON, "1", "card"),
        ),
    ],
    "raw_refunds": [
        *with_file_metadata(
            "refunds_1.csv",
            SPRING,
            (1, 1, _NOON, Decimal("5.10"), "Damaged:Carrier"),
            (2, 1, _NOON, Decimal("-0.01"), ' Late : Shop:"a, \\b"'),
            (3, 4, datetime(2024, 3, 1, 0, 0, 0, 1), None, "No colon"),
            (4, 99, None, Decimal("99999999.99"), ":"),
            (None, 2, _NOON, Decimal("1.00"), ""),
            (None, None, None, None, None),
        ),
        *with_file_metadata(
            "refunds_2.csv",
            WINTER,
            (1, 1, _NOON, Decimal("4.00"), "Damaged:"),
            (BIG_ID, None, _NOON, Decimal("2.50"), None),
        ),
    ],
    "membership_cards": [
        ("memberships/2024-03/1.png", b"first", SPRING),
        ("memberships/2025-02/1.png", b"renewed", WINTER),
        ("memberships/2024-03/002.png", b"zeros", SPRING),
        ("memberships/2024-03/3.png", b"", SPRING),
        ("memberships/2024-03/4.PNG", b"suffix", SPRING),
        ("memberships/2024-03/_5.png", b"hidden", SPRING),
        ("memberships/2024-03/old/5.png", b"deep", SPRING),
        ("memberships/5.png", b"shallow", SPRING),
        ("memberships/2024-03/scan é 5.png", b"no id", SPRING),
        ("memberships/2024-04/5_copy.png", b"no id either", SPRING),
        ("memberships/2024-03/77.png", b"unknown", SPRING),
        (f"memberships/2024-03/{10**30}.png", b"huge", SPRING),
    ],
    "priced_baskets": [
        (
            1,
            [
                ("smart tv", 501),
                ("Smart TV", 700),
                ("smart tv", 500),
                (" café monitor", -5),
            ],
        ),
        (2, [(None, 3), ("lamp", None)]),
        (3, [None, ("desk", 2**31 - 1), ("desk", 2**31 - 1)]),
        (4, [("desk", 2**31 - 1), ("chair", 500)]),
        (5, []),
        (6, None),
    ],
}
