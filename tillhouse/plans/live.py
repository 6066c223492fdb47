"""Streaming queries that keep the tables up to date between nightly runs.

Each stream ingests files into Bronze using the nightly job's checkpoint, then propagates Bronze
data to Silver and Gold. State lives in the tables rather than Spark's state store, because
corrections can arrive arbitrarily late and no watermark could bound them. Every step of a batch is
idempotent. The streams write to the same tables as the nightly job, so do not run both at once.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.refund_matches import sync_refund_matches, apply_billing
from tillhouse.plans.running_sales import sync_sales_mart, apply_orders
from tillhouse.plans.silver import SILVER_RULES
from tillhouse.sources.tables import Progress
from tillhouse.streaming.ingest import MAX_FILES_PER_BATCH, start_load


@dataclass(frozen=True)
class StreamGroup:
    """A group of streaming queries that are awaited and stopped together."""

    streams: Sequence[StreamingQuery]

    def awaitTermination(self) -> None:
        """Block until all queries terminate. If one fails, stop the others."""
        try:
            while False in [stream.awaitTermination(1) for stream in self.streams]:
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries."""
        for stream in self.streams:
            stream.stop()


def update_silver(
    lakehouse: Lakehouse,
    feed: str,
    apply: Callable[[DataFrame, Progress], None] | None = None,
) -> None:
    """Upsert unprocessed Bronze batches into Silver, delegating to ``apply`` if provided."""
    bronze_table = lakehouse.bronze_table(feed)
    silver_table = lakehouse.silver_table(feed)
    apply = apply or partial(SILVER_RULES[feed].upsert, silver_table)
    bronze_marker = bronze_table.marker()
    last_processed_batch = silver_table.progress("bronze")
    if bronze_marker.batch > last_processed_batch:
        apply(
            bronze_table.read_after(last_processed_batch, bronze_marker),
            {"bronze": bronze_marker.batch},
        )
    else:
        lakehouse.declare_silver(feed)


def start_bronze_stream(
    lakehouse: Lakehouse,
    feed: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    poll_every: str | None = None,
    follow_up: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a stream that appends a feed's landing files to Bronze.

    ``follow_up`` runs after each batch, and at startup to catch up on previously loaded batches.
    """
    source = lakehouse.source(feed, files_per_batch)
    table = lakehouse.bronze_table(feed)
    if follow_up and table.marker().batch:
        follow_up()
    checkpoint = lakehouse.checkpoint(f"bronze_{feed}")
    return start_load(
        source, table, checkpoint, poll_every=poll_every, after_batch=follow_up
    )


def start_customer_stream(
    lakehouse: Lakehouse,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    poll_every: str | None = None,
) -> StreamingQuery:
    """Stream customer files into Silver. An older profile never overwrites a newer one."""
    lakehouse.declare_silver("customers")
    after_batch = partial(update_silver, lakehouse, "customers")
    return start_bronze_stream(
        lakehouse, "customers", files_per_batch, poll_every, after_batch
    )


def start_sales_stream(
    lakehouse: Lakehouse,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    poll_every: str | None = None,
) -> StreamingQuery:
    """Stream order files into Silver and the sales mart used by reports."""
    sync_sales_mart(lakehouse)
    after_batch = partial(
        update_silver, lakehouse, "orders", partial(apply_orders, lakehouse)
    )
    return start_bronze_stream(
        lakehouse, "orders", files_per_batch, poll_every, after_batch
    )


def start_refund_match_stream(
    lakehouse: Lakehouse,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    poll_every: str | None = None,
) -> StreamGroup:
    """Stream payment and refund files into Silver and the refund matches table."""
    sync_refund_matches(lakehouse)
    write_lock = threading.Lock()

    def start_feed_stream(feed: str) -> StreamingQuery:
        def after_batch() -> None:
            with write_lock:
                update_silver(lakehouse, feed, partial(apply_billing, lakehouse, feed))

        return start_bronze_stream(
            lakehouse, feed, files_per_batch, poll_every, after_batch
        )

    return StreamGroup([start_feed_stream("payments"), start_feed_stream("refunds")])
