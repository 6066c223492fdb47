"""Writers for custom output file names, which Spark's built-in writers do not support.

Spark serializes, shuffles and sorts the rows; the Python tasks only copy Arrow buffers to storage.
Each file is renamed to its final path once complete, so a running stream never reads a partial
file, and task retries are idempotent.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    encode,
    lit,
    spark_partition_id,
    xxhash64,
)

from tillhouse.sources.storage import make_folder, qualify_path


def write_lines(
    df: DataFrame,
    root: str,
    *,
    folder: Column,
    name: Column,
    line: Column,
    header: str = "",
    encoding: str = "UTF-8",
) -> int:
    """Write each row's ``line`` to ``root/folder/piece=N/name`` and return the file count.

    Rows are rebalanced by output file. A file is normally written as a single piece, but a skewed
    one is split across tasks, and each piece starts with the header.
    """
    text = concat(line, lit("\n"))
    content = text.cast("binary") if encoding == "UTF-8" else encode(text, encoding)
    rebalanced_df = (
        df.select(folder.alias("folder"), name.alias("name"), content.alias("content"))
        .hint("rebalance", "folder", "name")
        .sortWithinPartitions(xxhash64("folder", "name"), "folder", "name")
    )
    piece_dir = concat(lit("piece="), spark_partition_id().cast("string"))
    chunks_df = rebalanced_df.select(
        concat_ws("/", "folder", piece_dir, "name").alias("path"), "content"
    )
    return _write_chunks(
        chunks_df, root, f"{header}\n".encode(encoding) if header else b""
    )


def write_blobs(df: DataFrame, root: str, *, path: Column, content: Column) -> int:
    """Write each row's ``content`` to its own file at ``root/path`` and return the file count."""
    blobs_df = df.select(path.alias("path"), content.alias("content"))
    # Per-file overhead dominates, so repartition across all cores regardless of data size.
    repartitioned_df = blobs_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return _write_chunks(repartitioned_df, root, b"")


def _write_chunks(chunks_df: DataFrame, root: str, header_bytes: bytes) -> int:
    make_folder(chunks_df.sparkSession, root)
    uri = re.sub(
        r"^s3[an]:",
        "s3:",
        quote(qualify_path(chunks_df.sparkSession, root), safe="/:@="),
    )
    file_counts_df = chunks_df.mapInArrow(
        _make_chunk_writer(uri, header_bytes), "files long"
    )
    return file_counts_df.agg(F.sum("files")).first()[0] or 0


def _make_chunk_writer(uri: str, header_bytes: bytes) -> Callable:
    """Build the ``mapInArrow`` function as a closure, so executors need not import this package."""

    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        """Yield the path and concatenated content of consecutive rows with the same path."""
        for batch in batches:
            paths = pc.run_end_encode(batch["path"])
            content = batch["content"]
            grouped = pa.ListArray.from_arrays(
                [0, *paths.run_ends.to_pylist()], content
            )
            concatenated = pc.binary_join(grouped, pa.scalar(b"", content.type))
            yield from zip(
                paths.values.to_pylist(), (data.as_buffer() for data in concatenated)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        file_count = 0
        for path, chunks in groupby(iter_chunks(batches), key=lambda chunk: chunk[0]):
            if ".." in path.split("/"):
                raise ValueError(f"The path {path!r} leads out of {root}")
            folder = f"{root}/{path}".rpartition("/")[0]
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            fs.create_dir(folder)
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(header_bytes)
                for _, data in chunks:
                    stream.write(data)
            fs.move(temp_path, f"{root}/{path}")
            file_count += 1
        yield pa.record_batch({"files": pa.array([file_count], pa.int64())})

    return write_partition
