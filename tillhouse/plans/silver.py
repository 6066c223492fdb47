"""Silver layer: cast, flatten and deduplicate each feed to the current version of every key.

The current version depends only on the data, never on load order. Full loads, nightly incremental
loads and repeated loads of the same Bronze data therefore produce the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    greatest,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from tillhouse.functions.columns import any_null
from tillhouse.functions.temporal import utc_clock, utc_day
from tillhouse.functions.text import decode, get_split_part
from tillhouse.operators.latest import max_per_key, latest_per_key
from tillhouse.operators.reshape import conform_to_schema, pivot_max, union_by_name
from tillhouse.plans.feeds import FEEDS
from tillhouse.plans.orders import ITEM_KEY, line_items
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.tables import Progress

# The billing system's status codes.
PAYMENT_STATUSES = {"1": "Success", "2": "Pending", "3": "Cancelled", "4": "Failed"}

ADDRESS_TYPES = ("shipping", "billing")
ADDRESS_PARTS = ("address_line_1", "city", "state", "postcode")

# Metadata columns stored with the data so that later batches can be deduplicated against it.
_SOURCE_FILE_COLUMNS = ("source_file", "file_path")
_METADATA_COLUMNS = ("landed_on", "path", *_SOURCE_FILE_COLUMNS)


@dataclass(frozen=True)
class SilverRule:
    """Transformation and deduplication rule for one feed's Silver table.

    ``prepare`` casts the Bronze rows. For each key, the row with the highest ``newest_by`` values
    is kept. Without ``newest_by``, each column is aggregated to its maximum independently.
    """

    feed: str
    keys: tuple[str, ...]
    prepare: Callable[[DataFrame], DataFrame]
    newest_by: tuple[str, ...] = ()

    def clean(self, bronze: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Transform Bronze rows into deduplicated Silver rows, optionally selecting ``columns``."""
        rows = self.prepare(FEEDS[self.feed].expected(bronze)).drop(
            *_SOURCE_FILE_COLUMNS
        )
        if not columns:
            return drop_metadata_columns(self._current(rows))
        # Ties are broken in column order, so columns after the last requested one cannot affect
        # the result. Prune them here, since Catalyst cannot infer this and would shuffle them.
        tie_breakers = [
            name for name in rows.columns if name not in (*self.keys, *self.newest_by)
        ]
        unused_columns = takewhile(
            lambda name: name not in columns, reversed(tie_breakers)
        )
        return self._current(rows.drop(*unused_columns)).select(*columns)

    def candidates(self, bronze: DataFrame) -> DataFrame:
        """Return all record versions in the Bronze rows, in the stored table's schema."""
        rows = self.prepare(FEEDS[self.feed].expected(bronze))
        file_columns = (name for name in _SOURCE_FILE_COLUMNS if name in rows.columns)
        return rows.withColumns(
            {name: when(any_null(self.keys), col(name)) for name in file_columns}
        )

    def upsert(
        self, table: KeyedTable, bronze: DataFrame, progress: Progress | None = None
    ) -> None:
        """Upsert complete Bronze files into the table, creating it if needed. Never deletes."""
        self.store(table, self.candidates(bronze), progress)

    def store(
        self, table: KeyedTable, candidates: DataFrame, progress: Progress | None
    ) -> None:
        """Upsert rows that have already been prepared by ``candidates``."""
        if table.marker().folders:
            table.merge_versions(candidates, self._resolve, progress)
        else:
            table.merge_versions(
                candidates, lambda _stored, rows: self._current(rows), progress
            )

    def _current(self, rows: DataFrame) -> DataFrame:
        if self.newest_by:
            return latest_per_key(rows, self.keys, self.newest_by, spread=False)
        return max_per_key(rows, self.keys)

    def _resolve(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        combined_df = stored.unionByName(incoming)
        has_null_key = any_null(self.keys)
        if "file_path" not in incoming.columns:
            return self._current(combined_df)
        null_key_df = _deduplicate_redelivered_files(
            stored.filter(has_null_key), incoming.filter(has_null_key)
        )
        return self._current(combined_df.filter(~has_null_key)).unionByName(null_key_df)


def _deduplicate_redelivered_files(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Deduplicate null-key rows across redeliveries, preserving duplicates within a file.

    A file is identified by its landing date and name. It arrives either complete from the archive,
    with a null ``file_path``, or from Bronze as part files that each have a ``file_path`` and may
    span batches. Archive rows act as placeholders for part files that have not arrived yet.
    """
    content_columns = [name for name in stored.columns if name != "file_path"]
    tagged_dfs = (
        rows.withColumn("_new", lit(is_new))
        for is_new, rows in enumerate((stored, incoming))
    )
    counts = (F.sum(1 - col("_new")).alias("_stored"), F.sum("_new").alias("_incoming"))
    content_window = Window.partitionBy(*content_columns)
    is_archived = col("file_path").isNull()
    max_count = greatest("_stored", "_incoming")
    count_in_parts = F.sum(when(is_archived, 0).otherwise(max_count)).over(
        content_window
    )
    count_in_file = greatest(F.sum("_stored").over(content_window), "_incoming")
    return (
        union_by_name(tagged_dfs)
        .groupBy(*stored.columns)
        .agg(*counts)
        .withColumn(
            "_copies",
            when(is_archived, count_in_file - count_in_parts)
            .otherwise(max_count)
            .cast("int"),
        )
        .withColumn("_copy", explode(array_repeat(lit(True), col("_copies"))))
        .select(*stored.columns)
    )


def drop_metadata_columns(stored: DataFrame) -> DataFrame:
    """Drop the ingestion metadata columns from stored Silver rows."""
    return stored.drop(*_METADATA_COLUMNS)


def _prepare_customers(bronze: DataFrame) -> DataFrame:
    return conform_to_schema(
        bronze.filter(col("customer_id").isNotNull()),
        "customer_id bigint, customer_name string, date_of_birth date, email string, "
        "member_since date, telephone string, created_timestamp timestamp",
    )


def _prepare_addresses(bronze: DataFrame) -> DataFrame:
    return pivot_max(
        bronze, ["customer_id"], "address_type", ADDRESS_TYPES, ADDRESS_PARTS
    )


def _prepare_memberships(bronze: DataFrame) -> DataFrame:
    """Extract the customer ID from the file name, as a string to preserve leading zeros.

    File names that do not match ``<digits>.png`` produce an empty ID.
    """
    file_name = substring_index("path", "/", -1)
    return bronze.select(
        regexp_extract(file_name, r"^(\d+)\.png\z", 1).alias("customer_id"),
        col("content").alias("membership_card"),
        "landed_on",
        "path",
    )


def _prepare_payments(bronze: DataFrame) -> DataFrame:
    paid_at = col("payment_date")
    return bronze.select(
        "payment_id",
        "customer_id",
        utc_day(paid_at).alias("payment_date"),
        utc_clock(paid_at).alias("payment_time"),
        decode(col("payment_status"), PAYMENT_STATUSES).alias("payment_status"),
        "payment_method",
        "landed_on",
        *_SOURCE_FILE_COLUMNS,
    )


def _prepare_refunds(bronze: DataFrame) -> DataFrame:
    """Split the refund timestamp and the billing system's ``reason:source`` field into columns.

    The source is the party responsible for the refund.
    """
    refunded_at = col("refund_timestamp")
    raw_reason = col("refund_reason")
    return bronze.select(
        "refund_id",
        "payment_id",
        utc_day(refunded_at).alias("refund_date"),
        utc_clock(refunded_at).alias("refund_time"),
        "refund_amount",
        get_split_part(raw_reason, ":", 0).alias("refund_reason"),
        get_split_part(raw_reason, ":", 1).alias("refund_source"),
        "landed_on",
        *_SOURCE_FILE_COLUMNS,
    )


SILVER_RULES = {
    rule.feed: rule
    for rule in (
        SilverRule(
            "customers", ("customer_id",), _prepare_customers, ("created_timestamp",)
        ),
        SilverRule("addresses", ("customer_id",), _prepare_addresses),
        SilverRule(
            "memberships", ("customer_id",), _prepare_memberships, ("landed_on", "path")
        ),
        SilverRule("orders", ITEM_KEY, line_items, ("landed_on",)),
        SilverRule("payments", ("payment_id",), _prepare_payments, ("landed_on",)),
        SilverRule("refunds", ("refund_id",), _prepare_refunds, ("landed_on",)),
    )
}
