"""Input file formats for feeds.

A Spark file stream needs its schema before it starts, so ``open`` streams files with a fixed raw
schema and ``parse`` resolves the columns of each micro-batch. New fields therefore need no
restart, and only new files are scanned to discover them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    create_map,
    decode,
    desc,
    explode,
    from_json,
    json_object_keys,
    lit,
    map_filter,
    map_keys,
    regexp_replace,
    size,
    split,
    substr,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.functions.columns import evaluate_once
from tillhouse.functions.json_text import parse_string_map
from tillhouse.operators.reshape import as_schema
from tillhouse.sources.lineage import DELIVERY_PREFIX, LINEAGE_SCHEMA, lineage_columns
from tillhouse.sources.storage import escape_glob
from tillhouse.streaming.columns import SchemaEvolutionPolicy

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Reader options that control how a file is split into records, not how a record is parsed.
FILE_OPTIONS = ("charset", "encoding", "header", "linesep", "multiline")
# Other file systems, such as object stores, have lookups so slow that listing must be distributed.
_FAST_LISTING_SCHEMES = ("file:", "hdfs:")


class FileFormat(ABC):
    """Base class for reading a feed's files into rows with lineage columns."""

    @abstractmethod
    def declared_schema(self) -> StructType:
        """Return the schema that is known before any file has landed."""

    @abstractmethod
    def open(self, reader: DataStreamReader, folder: str) -> DataFrame:
        """Return a streaming DataFrame over the files under ``folder``."""

    def parse(self, batch_df: DataFrame, table_schema: StructType) -> DataFrame:
        """Parse one micro-batch into rows for a table that currently has ``table_schema``."""
        return batch_df

    def session_defaults(self, folder: str) -> Mapping[str, str]:
        """Return Spark config defaults for ``folder``. If any, the stream gets its own session."""
        return {}


@dataclass(frozen=True)
class TextLinesFormat(FileFormat):
    """Plain text, with one unparsed line per row in ``value``. ``options`` may set an encoding."""

    options: Mapping[str, object] = field(default_factory=dict)

    def declared_schema(self) -> StructType:
        return as_schema(f"value string, {LINEAGE_SCHEMA}")

    def open(self, reader: DataStreamReader, folder: str) -> DataFrame:
        options = normalize_options(self.options)
        line = col("value")
        if "encoding" in options:
            options.setdefault("linesep", "\n")
            line = regexp_replace(
                decode_line(line, options["encoding"]), "^\ufeff|\r\\z", ""
            )
        lines_df = reader.load(escape_glob(folder), "text", **options)
        return lines_df.withColumns({"value": line, **lineage_columns()})


@dataclass(frozen=True)
class BinaryFileFormat(FileFormat):
    """One row per non-empty file that matches ``name_pattern`` and is ``depth`` folders deep.

    ``path`` starts with the name of the feed's folder. Delivery folders are omitted from the path
    and do not count towards the depth.
    """

    name_pattern: str = "*"
    depth: int = 0

    def declared_schema(self) -> StructType:
        return as_schema(f"path string, content binary, {LINEAGE_SCHEMA}")

    def open(self, reader: DataStreamReader, folder: str) -> DataFrame:
        files_df = reader.load(
            escape_glob(folder) + "/*" * (self.depth + 1),
            format="binaryFile",
            schema="path string, modificationTime timestamp, length bigint, content binary",
            pathGlobFilter=self.name_pattern,
        ).withColumns(lineage_columns())
        subpath = substr("path", lit(len(folder) + 2))
        relative_path = regexp_replace(subpath, f"^{DELIVERY_PREFIX}[^/]*/", "")
        is_included = (size(split(relative_path, "/")) == self.depth + 1) & (
            col("length") > 0
        )
        path = concat(lit(folder.rpartition("/")[2] + "/"), relative_path)
        return (
            files_df.filter(is_included)
            .withColumn("path", path)
            .select(*self.declared_schema().names)
        )

    def session_defaults(self, folder: str) -> Mapping[str, str]:
        defaults = {
            # By default, Spark would start a task and write a Parquet file for every few images.
            "spark.sql.files.openCostInBytes": "8k",
            # Block locations inflate the listing sent to the driver and do not help for images.
            "spark.sql.sources.ignoreDataLocality": "true",
            # A stream never reuses a listing, but the driver would still size and cache each one.
            "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
        }
        if folder.startswith(_FAST_LISTING_SCHEMES):
            # The stream keeps its file list on the driver. Parallel listing jobs would send the
            # driver a copy of that list twice per run, plus each batch's subset once more.
            defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = str(
                2**31 - 1
            )
        return defaults


@dataclass(frozen=True)
class JsonLinesFormat(FileFormat):
    """One row per JSON object, with its top-level fields as columns. Blank lines are skipped.

    ``options`` are Spark JSON reader options. With ``multiLine``, each file is read whole and
    contains one object or one array of objects.
    """

    policy: SchemaEvolutionPolicy = SchemaEvolutionPolicy()
    options: Mapping[str, object] = field(default_factory=dict)

    def declared_schema(self) -> StructType:
        return self.policy.declared_schema()

    def open(self, reader: DataStreamReader, folder: str) -> DataFrame:
        return TextLinesFormat({**self.options, "wholetext": self._whole_files}).open(
            reader, folder
        )

    def parse(self, batch_df: DataFrame, table_schema: StructType) -> DataFrame:
        value, fields = col("value"), col("fields")
        options = {
            k: v
            for k, v in normalize_options(self.options).items()
            if k not in FILE_OPTIONS
        }
        records_df = batch_df.filter(btrim(value, lit(" \r\n")) != "")
        if self._whole_files:
            elements = coalesce(
                from_json(value, "array<string>", options), array(value)
            )
            records_df = records_df.withColumn("value", explode(elements))
        schema = self.policy.columns(
            table_schema, lambda: self._field_names(records_df, options)
        )
        extra_fields = map_filter(fields, lambda name, _: ~name.isin(schema.names))
        return records_df.select(
            "*", evaluate_once(parse_string_map(value, options)).alias("fields")
        ).select(
            *self.policy.fill(
                schema,
                text_of=fields.getItem,
                others=coalesce(extra_fields, create_map()),
                corrupt=when(fields.isNull(), value),
                options=options,
            ),
            *lineage_columns(),
        )

    @property
    def _whole_files(self) -> bool:
        return normalize_options(self.options).get("multiline") == "true"

    def _field_names(
        self, records_df: DataFrame, options: Mapping[str, str]
    ) -> list[str]:
        """Return the batch's field names, most frequent first. Raise if over ``max_columns``."""
        value = col("value")
        keys = (
            map_keys(parse_string_map(value, options))
            if options
            else json_object_keys(value)
        )
        counts_df = (
            records_df.select(explode(keys).alias("name")).groupBy("name").count()
        )
        top_fields = counts_df.orderBy(desc("count"), "name").take(
            self.policy.max_columns + 1
        )
        return self.policy.within_limit([row["name"] for row in top_fields])


@dataclass(frozen=True)
class FixedSchemaFormat(FileFormat):
    """Any other Spark file format, such as Parquet or ORC, with a fixed schema in ``fields``."""

    format_name: str
    fields: str
    options: Mapping[str, object] = field(default_factory=dict)

    def declared_schema(self) -> StructType:
        return as_schema(f"{self.fields}, {LINEAGE_SCHEMA}")

    def open(self, reader: DataStreamReader, folder: str) -> DataFrame:
        df = reader.load(
            escape_glob(folder), self.format_name, self.fields, **self.options
        )
        return df.withColumns(lineage_columns())


def normalize_options(options: Mapping[str, object]) -> dict[str, str]:
    """Convert reader options to strings as Spark sees them, lowercasing names and booleans."""
    as_strings = {name.lower(): str(value) for name, value in options.items()}
    return {
        n: v.lower() if v.lower() in ("true", "false") else v
        for n, v in as_strings.items()
    }


def decode_line(line: Column, encoding: str) -> Column:
    """Decode a line from Spark's text reader, which passes the file's bytes through unchanged."""
    return (
        line if encoding.upper() == "UTF-8" else decode(line.cast("binary"), encoding)
    )
