"""Helpers for processing text in size-bounded Arrow batches and building document keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache, reduce
from operator import ior

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.functions.columns import named

# Small enough for arrays with one element per character to fit in the CPU cache.
DEFAULT_CHUNK_SIZE = 1 << 18
_HASH_BASE = 0x100000001B3


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(named(name).cast("string"), lit(""))


def document_key() -> Column:
    """Build a key from the ID and text hash, to distinguish documents with null or duplicate IDs.

    Null text has a null hash, which also makes the key's type match a key read from Parquet.
    Otherwise, joining the two would add a cast and reshuffle texts already partitioned by the key.
    """
    text_hash = when(col("text").isNotNull(), xxhash64(text_or_empty()))
    return struct(col("doc_id"), text_hash.alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def columns_except(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded_names = {name.lower() for name in names}
    return [column for column in df.columns if column.lower() not in excluded_names]


def pack_columns(names: Sequence[str]) -> Column:
    """Pack columns into a ``kept`` struct to avoid name collisions with temporary columns."""
    return struct(*map(named, names)).alias("kept")


def unpack_columns(df: DataFrame, *result_cols: Column | str) -> DataFrame:
    """Expand the ``pack_columns`` struct and append ``result_cols``, replacing same-name columns."""
    passthrough_cols = columns_except(
        df.select("kept.*"), df.select(*result_cols).columns
    )
    return df.select(
        *(col("kept")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def map_chunks(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str],
    chunk_size: int = 1 << 20,
) -> DataFrame:
    """Apply ``func`` in chunks, returning the ``keep`` and ``schema`` columns for each input row.

    ``func`` takes one Arrow array per input column and returns one sequence per new column. The
    first input must be binary or a list. Each chunk holds about ``chunk_size`` of its bytes or
    elements; larger values are not split. A new column replaces a ``keep`` column of the same name.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        named(name) for name in columns_except(df, added_schema.names) if name in keep
    ]
    output_schema = StructType([*df.select(*passthrough_cols).schema, *added_schema])
    output_names = output_schema.names
    num_passthrough = len(passthrough_cols)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, num_passthrough, chunk_size):
            values = map(
                _to_arrow_array, func(*chunk.columns[num_passthrough:]), arrow_types
            )
            yield pa.RecordBatch.from_arrays(
                [*chunk.columns[:num_passthrough], *values], output_names
            )

    udf_cols = [
        column.alias(f"c{i}")
        for i, column in enumerate([*passthrough_cols, *input_cols])
    ]
    return df.select(*udf_cols).mapInArrow(process_batches, output_schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    chunk_size: int = 1 << 20,
) -> DataFrame:
    """Run ``map_chunks`` on the UTF-8 bytes of ``text``, treating null as empty."""
    return map_chunks(
        docs, [text_or_empty().cast("binary")], func, schema, keep, chunk_size
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], col_index: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about ``size`` bytes or list elements of the given column."""
    for batch in batches:
        values = batch.column(col_index)
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        for start, end in chunk_ranges(
            length_func(values).fill_null(0).to_numpy(), size
        ):
            yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so each, except possibly the last, has at least ``min_rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def chunk_ranges(sizes: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Return index ranges that each total less than ``chunk_size``, excluding their last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // chunk_size, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the inclusive ranges ``start .. start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: pa.Array | np.ndarray, sizes: Sequence[int]) -> pa.ListArray:
    """Split a flat array into lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 output function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def substring_hashes(
    chars: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each substring from the prefix sums of a polynomial hash."""
    use_cache = len(chars) <= 2 * DEFAULT_CHUNK_SIZE
    powers, inverses = (
        _default_hash_powers() if use_cache else _hash_powers(len(chars))
    )[:, : len(chars)]
    prefix_sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(chars * powers, out=prefix_sums[1:])
    return splitmix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def _hash_powers(size: int) -> np.ndarray:
    """Return ``size`` powers of the hash base (row 0) and of its modular inverse (row 1)."""
    bases = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 2**64)]], np.uint64)
    return np.broadcast_to(bases, (2, size)).cumprod(axis=1)


@cache
def _default_hash_powers() -> np.ndarray:
    return _hash_powers(2 * DEFAULT_CHUNK_SIZE)


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative integers, returning the sorted values and their original indices.

    If each value and its index fit in one int64, they are bit-packed and sorted directly, which is
    much faster than an argsort.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(values, kind="stable")
        return values[order].astype(np.int64), order
    packed = values.astype(np.int64)
    packed <<= index_bits
    packed |= np.arange(len(values))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end index of the last."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = reduce(ior, (values[1:] != values[:-1] for values in columns))
    return np.flatnonzero(is_boundary)


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
