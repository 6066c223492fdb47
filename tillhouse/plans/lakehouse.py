"""Table definitions and storage layout for one environment."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.reshape import empty_dataframe
from tillhouse.plans.feeds import FEEDS
from tillhouse.plans.gold import CUSTOMER_MART, SALES_KEY, SALES_MART
from tillhouse.plans.layers import Layers
from tillhouse.plans.silver import SILVER_RULES, drop_metadata_columns
from tillhouse.sources.catalog import create_schema
from tillhouse.sources.keyed import KeyedTable, Partitioning, id_range_partitioning
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import AppendTable, SnapshotTable, Table
from tillhouse.streaming.ingest import MAX_FILES_PER_BATCH, FileSource

LAYERS = ("bronze", "silver", "gold", "audit")
AUDIT_LOG = "dq_results"

# Default number of IDs per Silver partition. Sized for a small shop; override for a large one.
RANGE_WIDTHS = {
    "customers": 2**12,
    "addresses": 2**12,
    "memberships": 2**12,
    "orders": 2**14,
    "payments": 2**14,
    "refunds": 2**11,
}
_MONTH_PARTITIONING = Partitioning(
    "month", "nvl(try_cast(replace(transaction_month, '-') AS INT), -1)"
)


@dataclass(frozen=True)
class Lakehouse(Layers):
    """An environment that stores table ``<namespace>_<layer>.<name>`` at ``<root>/<layer>/<name>``.

    A feed's files land in ``<root>/landing/<feed>`` unless overridden in ``landing_folders``.
    ``stream_options`` are passed to Spark's file streams. ``range_widths`` overrides
    ``RANGE_WIDTHS`` per feed; a width should cover a few weeks of IDs and cannot be changed once
    the table has rows.
    """

    spark: SparkSession
    namespace: str
    root: str
    landing_folders: Mapping[str, str] = field(default_factory=dict)
    stream_options: Mapping[str, str] = field(default_factory=dict)
    range_widths: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", self.namespace, re.ASCII):
            raise ValueError(
                f"The namespace must be a plain SQL name, not {self.namespace!r}"
            )
        if not self.root:
            raise ValueError("The storage root must be given")
        if unknown_feeds := {*self.landing_folders, *self.range_widths} - set(FEEDS):
            raise ValueError(
                f"Settings were given for unknown feeds: {sorted(unknown_feeds)}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Return a new, empty lakehouse in the cluster's shared scratch folder."""
        root = new_scratch_path(spark)
        return cls(spark, f"scratch_{root[-12:]}", root)

    def landing_folder(self, feed: str) -> str:
        """Return the path of the feed's landing folder."""
        return self.landing_folders.get(feed, f"{self.root}/landing/{feed}")

    def source(
        self, feed: str, files_per_batch: int = MAX_FILES_PER_BATCH
    ) -> FileSource:
        """Return a streaming file source for the feed's landing folder."""
        folder = self.landing_folder(feed)
        file_format = FEEDS[feed].file_format
        return FileSource(folder, file_format, files_per_batch, self.stream_options)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location where the stream tracks processed files."""
        return f"{self.root}/checkpoints/{stream_name}"

    def create_schemas(self) -> None:
        """Create each layer's catalog schema if it does not exist."""
        for layer in LAYERS:
            create_schema(self.spark, self.schema_name(layer), f"{self.root}/{layer}")

    def schema_name(self, layer: str) -> str:
        """Return the catalog schema name for a layer."""
        return f"{self.namespace}_{layer}"

    def table_name(self, layer: str, name: str) -> str:
        """Return the schema-qualified table name."""
        return f"{self.schema_name(layer)}.{name}"

    def bronze_table(self, name: str) -> AppendTable:
        """Return an append-only Bronze table."""
        return AppendTable(*self._place("bronze", name))

    def silver_table(self, feed: str) -> KeyedTable:
        """Return a feed's Silver table, partitioned by ID range."""
        keys = SILVER_RULES[feed].keys
        width = self.range_widths.get(feed, RANGE_WIDTHS[feed])
        return self.keyed_table(
            "silver", feed, keys, id_range_partitioning(keys[0], width)
        )

    def sales_table(self, merge_keys: Sequence[str] = SALES_KEY) -> KeyedTable:
        """Return the sales mart table, partitioned by month so refreshes skip unaffected months."""
        return self.keyed_table("gold", SALES_MART, merge_keys, _MONTH_PARTITIONING)

    def gold_table(self, name: str) -> SnapshotTable:
        """Return a Gold table that is fully overwritten on each refresh."""
        return SnapshotTable(*self._place("gold", name))

    def audit_table(self, name: str = AUDIT_LOG) -> AppendTable:
        """Return an audit log table, by default the data quality results."""
        return AppendTable(*self._place("audit", name))

    def quarantine_table(self) -> SnapshotTable:
        """Return the table of rejected order lines, which produce no Silver rows."""
        return SnapshotTable(*self._place("audit", "rejected_orders"))

    def keyed_table(
        self,
        layer: str,
        name: str,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
    ) -> KeyedTable:
        """Return a table that supports merging by key."""
        return KeyedTable(*self._place(layer, name), keys, partitioning)

    def declare_silver(self, feed: str) -> KeyedTable:
        """Create or attach a feed's Silver table so it is readable even if no batch arrives."""
        table = self.silver_table(feed)
        if table.marker().batch:
            table.attach()
        else:
            table.create(
                SILVER_RULES[feed]
                .candidates(empty_dataframe(self.spark, FEEDS[feed].fields))
                .schema
            )
        return table

    def nightly_tables(self) -> dict[tuple[str, str], Table]:
        """Return the nightly job's fifteen tables, keyed by layer and name."""
        return {
            **{("bronze", feed): self.bronze_table(feed) for feed in FEEDS},
            **{("silver", feed): self.silver_table(feed) for feed in FEEDS},
            ("gold", CUSTOMER_MART): self.gold_table(CUSTOMER_MART),
            ("gold", SALES_MART): self.sales_table(),
            ("audit", AUDIT_LOG): self.audit_table(),
        }

    def bronze(self, feed: str) -> DataFrame:
        return FEEDS[feed].expected(self.bronze_table(feed).read())

    def silver(self, feed: str, columns: Sequence[str] = ()) -> DataFrame:
        return drop_metadata_columns(self.silver_table(feed).read()).select(
            *columns or "*"
        )

    def customer_mart(self) -> DataFrame:
        return self.gold_table(CUSTOMER_MART).read()

    def sales_mart(self) -> DataFrame:
        return self.sales_table().read()

    def _place(self, layer: str, name: str) -> tuple[SparkSession, str, str]:
        return self.spark, self.table_name(layer, name), f"{self.root}/{layer}/{name}"
