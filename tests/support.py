"""Test helpers for asserting on DataFrames and building small inputs."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_archive_dir(scale: str) -> str:
    """Return the directory of the sample archive for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def connect_duckdb(
    archive_dir: str, landed_before: date | None = None
) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view per archive table, optionally filtered by landing date."""
    connection = duckdb.connect()
    for table_path in Path(archive_dir).glob("*.parquet"):
        relation = connection.read_parquet(str(table_path))
        if landed_before and "landed_on" in relation.columns:
            relation = relation.filter(f"landed_on < DATE '{landed_before}'")
        relation.create_view(table_path.stem)
    return connection


def create_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows, treating naive timestamps as UTC."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    _assert_rows_close(collect_rows(df), list(expected))


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query."""
    actual = df.toArrow()
    expected = pa.table(connection.sql(sql))
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    _assert_rows_close(_to_tuples(actual), _to_tuples(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_task_failure(df: DataFrame) -> DataFrame:
    """The rows, failing with "lost executor" in any task that handles them."""
    return df.where(assert_true(spark_partition_id() < 0, "lost executor").isNull())


def write_landing_file(
    landing_dir: Path | str, name: str, content: str | bytes
) -> None:
    """Write a file to the landing directory, creating parent directories as needed."""
    path = Path(landing_dir, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def item(
    item_id: int | None, price: object = 10, quantity: object = 1, **others: object
) -> dict:
    """Build an order item for ``make_order_line``."""
    fields = {
        "item_id": item_id,
        "name": f"item {item_id}",
        "price": price,
        "quantity": quantity,
    }
    return (
        {"category": "Garden", "details": {"brand": "Fernly", "color": "moss"}}
        | fields
        | others
    )


def make_order_line(order_id: int | None, *items: object, **others: object) -> str:
    """Build a JSON line in the order export's format, which leaves ``order_date`` unquoted."""
    order = {
        "customer_id": 1,
        "items": list(items),
        "order_date": "DATE",
        "order_id": order_id,
        "order_status": "Delivered",
        "payment_method": "card",
        "total_amount": 10,
        "transaction_timestamp": "2024-03-05T10:00:00",
    }
    return json.dumps(order | others, sort_keys=True).replace('"DATE"', "2024-03-05")


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    def to_naive_utc(value: object) -> object:
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return value

    return list(
        zip(
            *(
                [to_naive_utc(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _assert_rows_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and the rest exactly."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
        return left == right

    pairs = zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key))
    if len(actual) != len(expected) or not all(
        len(left) == len(right) and all(map(values_match, left, right))
        for left, right in pairs
    ):
        actual_counts = Counter(map(repr, actual))
        expected_counts = Counter(map(repr, expected))
        raise AssertionError(
            f"{len(actual)} rows against {len(expected)} expected\n"
            f"unexpected: {sorted(actual_counts - expected_counts)[:3]}\nmissing: {sorted(expected_counts - actual_counts)[:3]}"
        )
