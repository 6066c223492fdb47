"""Exactly-once ingestion of files from a landing folder.

The stream's checkpoint records the files in each micro-batch, and the table records how many
batches it has committed. A batch that Spark replays after a restart is therefore written only once.
Keep a table and its checkpoint together: a new checkpoint reloads every file.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.session import with_defaults
from tillhouse.sources import storage
from tillhouse.sources.tables import AppendTable, Progress
from tillhouse.streaming.columns import SchemaEvolutionPolicy
from tillhouse.streaming.delimited import DelimitedFormat
from tillhouse.streaming.formats import (
    BINARY_FILE_SCHEMA,
    FileFormat,
    JsonLinesFormat,
    TextLinesFormat,
    FixedSchemaFormat,
    normalize_options,
)

MAX_FILES_PER_BATCH = 50_000

# By default, Spark skips files more than a week older than the newest file, which can drop
# late-arriving copies that preserve their modification time.
_UNLIMITED_FILE_AGE = "36500d"

# PySpark initializes its callback server for the first stream, and that setup is not thread-safe.
_STREAM_START_LOCK = threading.Lock()


def file_format(
    name: str, options: Mapping[str, object] | None = None, columns: str = ""
) -> FileFormat:
    """Return the ``FileFormat`` for a Spark format name, configured with reader ``options``.

    ``columns`` declares the schema as DDL. It is optional for CSV and JSON, which add undeclared
    columns as strings.
    """
    options = options or {}
    policy = SchemaEvolutionPolicy(columns)
    known_formats = {
        "csv": DelimitedFormat(policy=policy, options=options),
        "json": JsonLinesFormat(policy, options),
        "text": TextLinesFormat(options),
        "binaryfile": FixedSchemaFormat(name, BINARY_FILE_SCHEMA, options),
    }
    if name.lower() not in known_formats and not columns:
        raise ValueError(f"A stream of {name} files needs declared columns")
    return known_formats.get(name.lower(), FixedSchemaFormat(name, columns, options))


@dataclass(frozen=True)
class FileSource:
    """A streaming source that recursively reads files of one format from a landing folder."""

    folder: str
    file_format: FileFormat
    files_per_batch: int = MAX_FILES_PER_BATCH
    stream_options: Mapping[str, str] = field(default_factory=dict)

    def open(self, spark: SparkSession) -> DataFrame:
        """Return a stream of new files in the raw form expected by ``file_format.parse``."""
        if "maxfileage" in normalize_options(self.stream_options):
            raise ValueError("maxFileAge would skip late files without a word")
        storage.make_folder(spark, self.folder)
        folder = storage.qualify_path(spark, self.folder)
        reader = (
            with_defaults(spark, self.file_format.session_defaults(folder))
            .readStream.options(
                recursiveFileLookup=True,
                maxFileAge=_UNLIMITED_FILE_AGE,
                maxFilesPerTrigger=self.files_per_batch,
            )
            .options(**self.stream_options)
        )
        return self.file_format.open(reader, folder)


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame, Progress], None],
    poll_every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch(batch_df, progress)`` per micro-batch.

    A replayed batch receives the same progress value. By default, the query processes all
    available data and terminates. With ``poll_every``, such as ``"1 minute"``, it triggers at that
    interval until stopped.
    """

    def write_with_progress(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "Streams need PySpark's pinned thread mode (PYSPARK_PIN_THREAD)"
            )
        write_batch(batch_df, {f"stream {query_id}": batch_id + 1})

    trigger = {"processingTime": poll_every} if poll_every else {"availableNow": True}
    with _STREAM_START_LOCK:
        writer = stream_df.writeStream.foreachBatch(write_with_progress)
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def start_load(
    source: FileSource,
    table: AppendTable,
    checkpoint_path: str,
    *,
    poll_every: str | None = None,
    extra_columns: Mapping[str, Column] | None = None,
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start appending new files to the table, with lineage, ingestion time and ``extra_columns``.

    ``after_batch`` is called after each batch is committed, and again if the batch is replayed.
    """
    added_columns = {"ingested_at": current_timestamp(), **(extra_columns or {})}

    def append_batch(batch_df: DataFrame, progress: Progress) -> None:
        stored_fields = [
            column
            for column in table.marker().schema
            if column.name not in added_columns
        ]
        parsed_df = source.file_format.parse(batch_df, StructType(stored_fields))
        table.append(parsed_df.withColumns(added_columns), progress)
        if after_batch:
            after_batch()

    table.create(source.file_format.declared_schema())
    return start_foreach_batch(
        source.open(table.spark), checkpoint_path, append_batch, poll_every
    )


def load_new_files(
    source: FileSource,
    table: AppendTable,
    checkpoint_path: str,
    *,
    extra_columns: Mapping[str, Column] | None = None,
) -> None:
    """Append all pending files to the table, blocking until they are committed."""
    start_load(
        source, table, checkpoint_path, extra_columns=extra_columns
    ).awaitTermination()


def wait_until_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has committed every file that arrived before this call."""
    # The first call can return based on a directory listing started before the last file arrived.
    query.processAllAvailable()
    query.processAllAvailable()
