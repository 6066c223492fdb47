"""The feed archive: all historical deliveries, stored as one Parquet table per feed.

Each row records its source file name in ``source_file`` and its arrival date in ``landed_on``.
The archive can therefore be used in place of Bronze, or replayed: written back out as the
original files to bootstrap a new environment or to test a change against real deliveries.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    raise_error,
    regexp_replace,
    rtrim,
    struct,
    substr,
    to_csv,
    to_json,
    translate,
    when,
)

from tillhouse.functions.json_text import is_object
from tillhouse.plans.feeds import FEEDS
from tillhouse.plans.layers import Layers
from tillhouse.sources import storage
from tillhouse.sources.export import CSV_WRITE_OPTIONS
from tillhouse.sources.landing import write_blobs, write_lines
from tillhouse.sources.lineage import DELIVERY_PREFIX
from tillhouse.streaming.delimited import DelimitedFormat
from tillhouse.streaming.formats import JsonLinesFormat

# Archive table name for each feed, and the metadata columns that follow the feed's own fields.
_DELIVERY_FIELDS = "source_file string, landed_on date"
_TABLES = {
    "customers": ("raw_customers", f"extra_fields string, {_DELIVERY_FIELDS}"),
    "addresses": ("raw_addresses", _DELIVERY_FIELDS),
    "orders": ("raw_orders", _DELIVERY_FIELDS),
    "payments": ("raw_payments", _DELIVERY_FIELDS),
    "refunds": ("raw_refunds", _DELIVERY_FIELDS),
    "memberships": ("membership_cards", "landed_on date"),
}
_BASKET_FIELDS = "order_id bigint, items array<struct<name string, price int>>"

_CARD_FOLDER = "memberships/"
# Card files the loader ingests: one folder deep, not hidden, and with a lowercase extension.
_CARD_PATH_PATTERN = rf"^{_CARD_FOLDER}[^/]+/[^/._][^/]*\.png\z"


@dataclass(frozen=True)
class Archive(Layers):
    """Archived deliveries in ``folder``, from ``since`` (inclusive) to ``before`` (exclusive)."""

    spark: SparkSession
    folder: str
    since: date | None = None
    before: date | None = None

    def split_at(self, cutoff_date: date) -> tuple[Archive, Archive]:
        """Split the archive into deliveries before ``cutoff_date`` and those on or after it."""
        return replace(self, before=cutoff_date), replace(self, since=cutoff_date)

    def rows(self, feed: str) -> DataFrame:
        """Read a feed's archived rows within the date range, as stored."""
        table_name, metadata_fields = _TABLES[feed]
        df = self._table(table_name, f"{FEEDS[feed].fields}, {metadata_fields}")
        if self.since:
            df = df.filter(col("landed_on") >= self.since)
        if self.before:
            df = df.filter(col("landed_on") < self.before)
        return df

    def baskets(self) -> DataFrame:
        """Read the telephone orders, each with an array of priced ``items``."""
        return self._table("priced_baskets", _BASKET_FIELDS)

    def bronze(self, feed: str) -> DataFrame:
        df = self.rows(feed)
        if feed == "memberships":
            df = df.filter(
                col("path").rlike(_CARD_PATH_PATTERN) & (length("content") > 0)
            )
        return FEEDS[feed].expected(df)

    def replay(self, feed: str, landing_folder: str) -> int:
        """Write the feed's deliveries as files under ``landing_folder``; return the file count."""
        return replay_rows(self.rows(feed), feed, landing_folder)

    def _table(self, name: str, schema: str) -> DataFrame:
        path = storage.escape_glob(f"{self.folder}/{name}.parquet")
        return self.spark.read.schema(schema).parquet(path)


def replay_rows(df: DataFrame, feed: str, landing_folder: str) -> int:
    """Write archived rows as files in the feed's format and return the file count.

    Fails if a delivery date already exists in ``landing_folder``, as it would be ingested twice.
    """
    file_format = FEEDS[feed].file_format
    delivery_dir = _delivery_folder(df.sparkSession, landing_folder)
    if feed == "memberships":
        cards_df = df.filter(col("path").startswith(_CARD_FOLDER))
        path = concat(delivery_dir, substr("path", lit(len(_CARD_FOLDER))))
        return write_blobs(cards_df, landing_folder, path=path, content=col("content"))
    data_columns = df.drop("source_file", "landed_on", "extra_fields").columns
    line, header = col("value"), ""
    if isinstance(file_format, JsonLinesFormat):
        line = _json_record(struct(*data_columns), col("extra_fields"))
    elif isinstance(file_format, DelimitedFormat):
        line = to_csv(
            struct(*data_columns), {**CSV_WRITE_OPTIONS, "sep": file_format.separator}
        )
        header = file_format.separator.join(data_columns)
    file_name = col("source_file")
    return write_lines(
        df,
        landing_folder,
        folder=delivery_dir,
        name=file_name,
        line=line,
        header=header,
    )


def _delivery_folder(spark: SparkSession, landing_folder: str) -> Column:
    folder = concat(lit(DELIVERY_PREFIX), col("landed_on").cast("string"))
    already_landed = folder.isin(storage.names_in(spark, landing_folder))
    duplicate_error = raise_error(
        concat(lit("This delivery has landed already: "), folder)
    )
    return when(already_landed, duplicate_error).otherwise(folder)


def _json_record(fields: Column, extra_fields: Column) -> Column:
    """Serialize ``fields`` to JSON, merging in ``extra_fields`` if it is a JSON object."""
    record = to_json(fields, {"ignoreNullFields": "false"})
    extra_members = translate(
        regexp_replace(extra_fields, r"^\s*\{", ","), "\r\n", "  "
    )
    merged_record = concat(rtrim(record, lit("}")), extra_members)
    has_extra_members = extra_fields.contains('"') & is_object(extra_fields)
    return when(has_extra_members, merged_record).otherwise(record)
