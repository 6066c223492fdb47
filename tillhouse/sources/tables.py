"""Named Parquet tables with overwrite or append semantics.

Each write saves its rows to a new folder, writes a commit marker with its batch number, and points
the catalog at the folder, so an interrupted write loses no data. Columns are matched by name: new
columns extend the schema and are null in older rows. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructField, StructType

from tillhouse.operators.reshape import as_schema, empty_dataframe
from tillhouse.session import limit_listing_parallelism
from tillhouse.sources import storage
from tillhouse.sources.catalog import CatalogEntry

# The offset that a write reaches in each named source, such as ``{"bronze": 12}``.
Progress = Mapping[str, int]

# Data folders written by this run and not yet deleted, keyed by table location.
_written_in_this_run: dict[str, set[str]] = {}


@dataclass(frozen=True)
class CommitMarker:
    """Metadata for a committed write. Batch 0 means that the table does not exist yet.

    ``progress`` is committed atomically with the rows, so the two stay consistent after a failure.
    Overwritten tables list their current ``folders``; append-only tables list their aborted batches
    in ``stopped``. In a keyed table, ``span`` is the number of adjacent id ranges per folder.
    """

    batch: int = 0
    schema: StructType = field(default_factory=StructType)
    progress: Progress = field(default_factory=dict)
    folders: Sequence[str] = ()
    stopped: Sequence[int] = ()
    span: int = 1

    def has_reached(self, progress: Progress | None) -> bool:
        """Return whether the given source offsets have already been committed."""
        return bool(progress) and all(
            self.progress.get(s, 0) >= n for s, n in progress.items()
        )


class Table(ABC):
    """Base class for tables. Storage is the source of truth; the catalog mirrors it for SQL."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        partition_column: str | None = None,
    ):
        limit_listing_parallelism(spark)
        self.spark = spark
        self.name = name
        self.location = storage.qualify_path(spark, location)
        self._entry = CatalogEntry(spark, name, self.location, partition_column)

    def create(self, schema: StructType | str) -> None:
        """Create the table if it does not exist, and sync its catalog entry."""

        def create_batch_folder(marker: CommitMarker) -> CommitMarker:
            storage.make_folder(
                self.spark, f"{self.location}/{self._folder(marker.batch)}"
            )
            return marker

        if (marker := self.marker()).batch:
            self._publish(marker)
        else:
            self._write(marker, as_schema(schema), create_batch_folder)

    def attach(self) -> None:
        """Register or refresh the catalog entry if the table exists in storage."""
        if (marker := self.marker()).batch:
            self._publish(marker)

    def marker(self) -> CommitMarker:
        """Return the latest commit marker, using binary search as batch numbers are contiguous."""

        def is_unused(batch: int) -> bool:
            return not storage.exists(self.spark, self._marker_folder(batch))

        upper_bound = 4
        while not is_unused(upper_bound):
            upper_bound *= 4
        for batch in range(
            bisect_left(range(1, upper_bound), True, key=is_unused), 0, -1
        ):
            if storage.exists(
                self.spark, path := f"{self._marker_folder(batch)}/done.json"
            ):
                payload = json.loads(storage.read_text(self.spark, path))
                return CommitMarker(
                    **payload | {"schema": StructType.fromJson(payload["schema"])}
                )
        return CommitMarker()

    def progress(self, source: str) -> int:
        """Return the committed offset for ``source``, or 0 before the first write from it."""
        return self.marker().progress.get(source, 0)

    def read(self) -> DataFrame:
        """Read the table. The DataFrame stays valid through the next write, but no longer."""
        marker = self._created()
        return self._scan(marker.schema, marker.folders)

    def unused_folders(self) -> list[str]:
        """Return the data folders that were superseded or left by aborted writes."""
        marker = self.marker()
        batches = (
            n for n in storage.names_in(self.spark, self.location) if n.isdecimal()
        )
        written = (
            f for n in batches if int(n) < marker.batch for f in self._folders_in(n)
        )
        return [
            f"{self.location}/{name}"
            for name in sorted(set(written) - set(marker.folders))
        ]

    def _write(
        self,
        previous: CommitMarker,
        schema: StructType,
        write_data: Callable[[CommitMarker], CommitMarker],
        progress: Progress | None = None,
    ) -> CommitMarker:
        """Commit the next batch. ``write_data`` writes its rows and returns the final marker."""
        batch = previous.batch + 1
        while storage.exists(self.spark, self._marker_folder(batch)):
            batch += 1
        storage.make_folder(self.spark, self._marker_folder(batch))
        progress = {**previous.progress, **(progress or {})}
        aborted_batches = [*previous.stopped, *range(previous.batch + 1, batch)]
        schema = _merge_schemas(previous.schema, schema)
        marker = write_data(
            CommitMarker(batch, schema, progress, previous.folders, aborted_batches)
        )
        marker_json = json.dumps(vars(marker) | {"schema": schema.jsonValue()})
        storage.write_text(
            self.spark, f"{self._marker_folder(batch)}/done.json", marker_json
        )
        self._publish(marker)
        self._remove_own_copies(set(previous.folders), set(marker.folders))
        return marker

    def _remove_own_copies(
        self, previous_folders: set[str], current_folders: set[str]
    ) -> None:
        """Delete superseded folders written by this run. Folders from earlier runs are retained."""
        run_folders = _written_in_this_run.setdefault(self.location, set())
        for name in run_folders - previous_folders - current_folders:
            file_system, folder = storage.hadoop_path(
                self.spark, f"{self.location}/{name}"
            )
            file_system.delete(folder, True)
            run_folders.remove(name)
        run_folders |= current_folders - previous_folders

    def _publish(self, marker: CommitMarker) -> None:
        published_batch = self._entry.shown_batch()
        if published_batch == marker.batch:
            return
        if published_batch is None:
            self._entry.create(marker.schema, self._folder(marker.batch))
        else:
            self._entry.add_columns(marker.schema)
        self._point_catalog(marker, published_batch or 0)
        self._entry.mark_shown(marker.batch)

    @abstractmethod
    def _point_catalog(self, marker: CommitMarker, published_batch: int) -> None:
        """Point the catalog at the folders written after ``published_batch``."""

    def _created(self) -> CommitMarker:
        if not (marker := self.marker()).batch:
            raise FileNotFoundError(
                f"{self.name} has not been created at {self.location}"
            )
        return marker

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [storage.escape_glob(f"{self.location}/{name}") for name in folders]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _marker_folder(self, batch: int) -> str:
        return f"{self.location}/_batches/{batch}"

    def _folder(self, batch: int) -> str:
        return f"{batch:06d}"

    def _folders_in(self, batch_folder: str) -> list[str]:
        return [batch_folder]


class SnapshotTable(Table):
    """A table that is fully overwritten on each write."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Readers see the old rows until the write commits."""

        def write_data(marker: CommitMarker) -> CommitMarker:
            folder = self._folder(marker.batch)
            df.to(marker.schema).write.parquet(f"{self.location}/{folder}")
            return replace(marker, folders=[folder])

        self._write(self.marker(), df.schema, write_data)

    def _point_catalog(self, marker: CommitMarker, published_batch: int) -> None:
        for name in marker.folders:
            self._entry.point_at(name)


class AppendTable(Table):
    """An append-only table partitioned by ``load_id``, the batch number."""

    PARTITION_COLUMN = "load_id"

    def __init__(self, spark: SparkSession, name: str, location: str):
        super().__init__(spark, name, location, self.PARTITION_COLUMN)

    def append(self, df: DataFrame, progress: Progress | None = None) -> DataFrame:
        """Append ``df`` as one batch and return the rows as stored.

        If ``progress`` has already been committed, skip the write and return ``df`` unchanged.
        """

        def write_data(marker: CommitMarker) -> CommitMarker:
            df.to(marker.schema).write.parquet(
                f"{self.location}/{self._folder(marker.batch)}"
            )
            return marker

        previous = self.marker()
        if previous.has_reached(progress):
            self._publish(previous)
            return df
        committed = self._write(previous, df.schema, write_data, progress)
        return self._scan(committed.schema, [self._folder(committed.batch)])

    def read(self) -> DataFrame:
        """Read all committed batches."""
        marker = self._created()
        load_id = col(self.PARTITION_COLUMN)
        schema = StructType(
            [*marker.schema, StructField(self.PARTITION_COLUMN, IntegerType())]
        )
        is_committed = (load_id <= marker.batch) & ~load_id.isin(list(marker.stopped))
        return self._scan(schema, [""]).filter(is_committed).drop(self.PARTITION_COLUMN)

    def read_after(self, batch: int, marker: CommitMarker) -> DataFrame:
        """Read the batches after ``batch`` up to ``marker``, without listing other partitions."""
        return self._scan(marker.schema, self._folders_after(batch, marker))

    def unused_folders(self) -> list[str]:
        return [
            f"{self.location}/{self._folder(batch)}" for batch in self.marker().stopped
        ]

    def _point_catalog(self, marker: CommitMarker, published_batch: int) -> None:
        self._entry.add_partitions(self._folders_after(published_batch, marker))

    def _folders_after(self, batch: int, marker: CommitMarker) -> list[str]:
        new_batches = range(batch + 1, marker.batch + 1)
        return [
            self._folder(number)
            for number in new_batches
            if number not in marker.stopped
        ]

    def _folder(self, batch: int) -> str:
        return f"{self.PARTITION_COLUMN}={batch}"


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    existing = {name.lower() for name in stored.names}
    added = [
        StructField(f.name, f.dataType)
        for f in incoming
        if f.name.lower() not in existing
    ]
    return StructType([*stored, *added]).toNullable()
