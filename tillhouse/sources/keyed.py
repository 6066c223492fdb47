"""Parquet tables that support upserts by key, rewriting only the partitions a batch affects."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod

from tillhouse.functions.columns import named, quote_name
from tillhouse.operators.joins import split_by_keys
from tillhouse.operators.key_filter import split_key_conflicts
from tillhouse.operators.reshape import empty_dataframe, union_by_name
from tillhouse.sources import storage
from tillhouse.sources.scratch import cached, temporary_folder
from tillhouse.sources.tables import CommitMarker, Progress, Table

# Each folder adds a file, a listing and a catalog call to every write. Above the target count,
# adjacent ranges are coalesced into one folder, up to a limit of _IDS_PER_FOLDER IDs.
_TARGET_FOLDER_COUNT = 64
_IDS_PER_FOLDER = 2**20
_TEXT_BUCKETS = 16
# For batches up to this size, the jobs that isolate key conflicts cost more time than they save.
_FEW_ROWS = 250_000


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the SQL expression deriving its non-null integer value from the key.

    Up to ``max_span`` adjacent values may share a folder, which is named after the lowest one.
    """

    column: str
    expression: str
    max_span: int = 1

    @property
    def value(self) -> Column:
        """The column expression that computes a row's partition value."""
        return expr(self.expression)


def id_range_partitioning(
    key: str, width: int = 2**14, num_ranges: int = 4096
) -> Partitioning:
    """Partition by ID range. Non-numeric keys are hashed into negative partition values.

    IDs increase over time, so a nightly batch affects only a few ranges, whereas it would affect
    every hash bucket. Choose a ``width`` that covers a few weeks of IDs. Ranges wrap around after
    ``num_ranges``, which bounds the partition count even for sparse IDs. Ranges that turn out to
    be too narrow are coalesced.
    """
    quoted_key = quote_name(key)
    range_expr = f"pmod(try_cast({quoted_key} AS BIGINT) div {width}, {num_ranges})"
    hash_expr = f"-1 - pmod(hash(string({quoted_key})), {_TEXT_BUCKETS})"
    max_span = max(_IDS_PER_FOLDER // width, 1)
    return Partitioning(
        f"{key}_range_{width}x{num_ranges}",
        f"int(nvl({range_expr}, {hash_expr}))",
        max_span,
    )


class KeyedTable(Table):
    """A table that stores all rows with the same key in the same partition."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
    ):
        if not keys:
            raise ValueError(f"{name} needs at least one key column to be merged into")
        self.keys = list(keys)
        self.partitioning = partitioning or id_range_partitioning(keys[0])
        super().__init__(spark, name, location, self.partitioning.column)

    def replace(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        marker = self.marker()
        if self.partitioning.max_span == 1:
            self._replace_folders(marker, marker.folders, rows, 1, progress)
            return
        with cached(rows):
            span = self._span_for(self._sizes(rows))
            self._replace_folders(marker, marker.folders, rows, span, progress)

    def merge(
        self,
        source_df: DataFrame,
        resolve: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Upsert by key, replacing matched rows with ``resolve(matched_df, source_df)``.

        Key matching is null-safe. Unmatched rows in affected partitions are copied unchanged, and
        other partitions are not read. A batch whose ``progress`` is already committed is skipped.
        The whole table is rewritten only when a batch causes its ranges to be coalesced.
        """
        marker = self._created()
        if marker.has_reached(progress):
            self._publish(marker)
            return
        with cached(source_df):
            row_counts = self._sizes(source_df)
            folders, span = self._to_rewrite(marker, row_counts)
            target_df = self._scan(marker.schema, folders)
            matched_df, unmatched_df = split_by_keys(
                target_df, source_df, self.keys, sum(row_counts.values())
            )
            merged_df = union_by_name([unmatched_df, resolve(matched_df, source_df)])
            self._replace_folders(marker, folders, merged_df, span, progress)

    def merge_versions(
        self,
        source_df: DataFrame,
        resolve: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Upsert like ``merge``, for a ``resolve`` that only selects among each key's versions.

        In a large batch, rows with no key conflict are shuffled only once, for the write.
        ``resolve`` may still receive some of these rows and must return them. The table is created
        if it does not exist.
        """
        marker = self.marker()
        if marker.has_reached(progress):
            self._publish(marker)
            return
        with cached(source_df), temporary_folder(
            self.spark, self.location
        ) as scratch_dir:
            row_counts = self._sizes(source_df)
            folders, span = self._to_rewrite(marker, row_counts)
            empty_df = empty_dataframe(source_df.sparkSession, source_df.schema)
            target_df = (
                self._scan(marker.schema, folders) if marker.folders else empty_df
            )
            if (batch_size := sum(row_counts.values())) > _FEW_ROWS:
                matched_df, candidates_df, passthrough_df = split_key_conflicts(
                    target_df, source_df, self.keys, scratch_dir
                )
            else:
                matched_df, passthrough_df = split_by_keys(
                    target_df, source_df, self.keys, batch_size
                )
                candidates_df = source_df
            merged_df = union_by_name(
                [passthrough_df, resolve(matched_df, candidates_df)]
            )
            self._replace_folders(marker, folders, merged_df, span, progress)

    def rows_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys are in ``keys_df``, scanning only their partitions."""
        marker = self._created()
        row_counts = self._sizes(keys_df)
        stored_df = self._scan(marker.schema, self._touched(marker, row_counts))
        return split_by_keys(stored_df, keys_df, self.keys, sum(row_counts.values()))[0]

    def rows_near(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the partitions that the keys in ``keys_df`` map to."""
        marker = self._created()
        return self._scan(marker.schema, self._touched(marker, self._sizes(keys_df)))

    def _to_rewrite(
        self, marker: CommitMarker, values: Collection[int]
    ) -> tuple[Sequence[str], int]:
        """Return the folders to rewrite for these partition values, and the new folders' span."""
        affected_folders = self._touched(marker, values)
        span = self._span_for(
            [*values, *map(_partition_value, marker.folders)], marker.span
        )
        return affected_folders if span == marker.span else marker.folders, span

    def _sizes(self, rows: DataFrame) -> dict[int, int]:
        """Return the row count for each partition value."""
        return dict(rows.groupBy(self.partitioning.value).count().collect())

    def _touched(self, marker: CommitMarker, values: Collection[int]) -> list[str]:
        """Return the existing folders that these partition values map to."""
        column = self.partitioning.column
        if any(f"/{column}=" not in name for name in marker.folders):
            raise ValueError(
                f"{self.name} is stored with another partitioning than {column}"
            )
        folder_values = {value - value % marker.span for value in values}
        return [
            name for name in marker.folders if _partition_value(name) in folder_values
        ]

    def _span_for(self, values: Collection[int], span: int = 1) -> int:
        """Return the number of values per folder. It grows up to 4x a step to keep changes rare."""
        while len({value // span for value in values}) > _TARGET_FOLDER_COUNT:
            if (factor := min(self.partitioning.max_span // span, 4)) < 2:
                break
            span *= factor
        return span

    def _replace_folders(
        self,
        before: CommitMarker,
        folders: Collection[str],
        rows: DataFrame,
        span: int,
        progress: Progress | None,
    ) -> None:
        """Replace ``folders`` with ``rows``, one task per folder. AQE splits oversized ones."""

        def write_batch(marker: CommitMarker) -> CommitMarker:
            column = self.partitioning.column
            folder = self._folder(marker.batch)
            value = self.partitioning.value
            output_df = rows.to(marker.schema).withColumn(
                column, value - pmod(value, lit(span))
            )
            rebalanced_df = output_df.hint("rebalance", named(column))
            rebalanced_df.write.parquet(f"{self.location}/{folder}", partitionBy=column)
            unchanged_folders = sorted(set(marker.folders) - set(folders))
            return replace(
                marker,
                folders=[*unchanged_folders, *self._folders_in(folder)],
                span=span,
            )

        self._write(before, rows.schema, write_batch, progress)

    def _point_catalog(self, marker: CommitMarker, published_batch: int) -> None:
        new_folders = [
            name
            for name in marker.folders
            if int(name.partition("/")[0]) > published_batch
        ]
        self._entry.show_partitions(marker.folders, new_folders)

    def _folders_in(self, batch_folder: str) -> list[str]:
        names = storage.names_in(self.spark, f"{self.location}/{batch_folder}")
        return [f"{batch_folder}/{name}" for name in names if "=" in name]


def _partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])
