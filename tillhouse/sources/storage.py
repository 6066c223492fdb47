"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import re
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    fs_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return fs_path.getFileSystem(_settings(spark.sparkContext)), fs_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves the same on every node and in the catalog."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toString()


def escape_glob(path: str) -> str:
    """Escape wildcard characters in ``path`` for readers that accept glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, fs_path = hadoop_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    statuses = fs.listStatus(fs_path)
    # Fetch all paths from the JVM as a single string to avoid one Py4J call per path.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a folder."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.getContentSummary(fs_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and any missing parents."""
    fs, fs_path = hadoop_path(spark, path)
    fs.mkdirs(fs_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file by writing to a temporary path and renaming it once complete."""
    fs, fs_path = hadoop_path(spark, path)
    temp_path = fs_path.suffix(".unfinished")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(fs_path) or not fs.rename(temp_path, fs_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, fs_path = hadoop_path(spark, path)
    stream = fs.open(fs_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read the first ``size`` bytes of a file, decompressing it based on its extension."""
    fs, fs_path = hadoop_path(spark, path)
    codec = _get_codec_factory(spark.sparkContext).getCodec(fs_path)
    stream = fs.open(fs_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def commit_staged_file(spark: SparkSession, staged: str, path: str) -> None:
    """Rename a staged file to ``path``, falling back to a copy that overwrites any existing file."""
    fs, source = hadoop_path(spark, staged)
    _, target = hadoop_path(spark, path)
    if not fs.rename(source, target):
        copy = _java_class(spark, "org.apache.hadoop.fs.FileUtil").copy
        copy(fs, source, fs, target, False, True, fs.getConf())


def _java_class(spark: SparkSession, name: str):
    return _get_jvm_class(spark.sparkContext, name)


# Cache these lookups: each is a Py4J call, and a single load would otherwise make thousands.
@cache
def _get_jvm_class(context: SparkContext, name: str):
    return getattr(context._jvm, name)


@cache
def _settings(context: SparkContext):
    return context._jsc.hadoopConfiguration()


@cache
def _get_codec_factory(context: SparkContext):
    factory_class = _get_jvm_class(
        context, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    return factory_class(_settings(context))
