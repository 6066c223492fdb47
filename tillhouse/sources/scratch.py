"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import storage

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that all executors can access and that survives executor loss."""
    return storage.qualify_path(
        spark, f"{_get_scratch_root(spark)}/tillhouse-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(
    spark: SparkSession, hidden_in: str | None = None
) -> Iterator[str]:
    """Create a scratch folder and delete it on exit.

    If ``hidden_in`` is set, the folder is created there with a name that Spark's readers ignore.
    """
    path = (
        f"{hidden_in}/_staging-{uuid.uuid4().hex}"
        if hidden_in
        else new_scratch_path(spark)
    )
    fs, fs_path = storage.hadoop_path(spark, path)
    fs.mkdirs(fs_path)
    try:
        yield path
    finally:
        fs.delete(fs_path, True)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back to truncate its lineage.

    Unlike caching, this survives executor loss and gives downstream joins accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(storage.escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context. Lost cache blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as it finishes, for the duration of the context.

    Otherwise, shuffle files accumulate until the driver runs garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
