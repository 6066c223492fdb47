"""Delimited file parsing that tolerates new columns, reordered columns and malformed lines.

Files are read line by line, so any file can be split across tasks and a malformed line cannot
corrupt other records. Lines are joined into multiline records only when a file has line breaks
inside quotes and its quoting is valid throughout.
"""

from __future__ import annotations

import codecs
import csv
import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    create_map,
    every,
    from_csv,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    sort_array,
    struct,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.functions.columns import evaluate_once
from tillhouse.operators.reshape import as_schema, empty_dataframe, union_by_name
from tillhouse.sources import storage
from tillhouse.sources.export import CSV_DIALECT
from tillhouse.sources.lineage import lineage_columns
from tillhouse.streaming.columns import CORRUPT_RECORD_COLUMN, SchemaEvolutionPolicy
from tillhouse.streaming.formats import (
    BINARY_FILE_SCHEMA,
    FILE_OPTIONS,
    FileFormat,
    decode_line,
    normalize_options,
)

_HEADER_READER_THREADS = 8
_MAX_FIRST_LINE_BYTES = 16 << 20
_BLOCK_KEYS = ["file_path", "block"]


class _FileLayout(NamedTuple):
    """Layout detected from the start of a file. Files with the same layout are read together."""

    names: tuple[str, ...]
    header_line: str | None
    encoding: str
    line_end: str


@dataclass(frozen=True)
class DelimitedFormat(FileFormat):
    """Delimited text, with columns matched case-insensitively by each file's own header.

    ``options`` are Spark CSV reader options and override ``separator``. If ``header`` is false,
    files must have the declared columns in order. Setting ``multiLine`` to false treats every line
    as a record, which saves a pass over the files. A line with malformed quoting becomes a row of
    nulls with its raw text in ``_rescued_data``. Blank lines and repeated headers are skipped.
    """

    separator: str = ","
    policy: SchemaEvolutionPolicy = SchemaEvolutionPolicy()
    options: Mapping[str, object] = field(default_factory=dict)

    def declared_schema(self) -> StructType:
        return self.policy.declared_schema()

    def open(self, reader: DataStreamReader, folder: str) -> DataFrame:
        files_df = reader.load(
            storage.escape_glob(folder), "binaryFile", BINARY_FILE_SCHEMA
        )
        return files_df.select("_metadata.file_path")

    def parse(self, batch_df: DataFrame, table_schema: StructType) -> DataFrame:
        spark, files_by_layout = batch_df.sparkSession, {}
        uris = sorted(uri for (uri,) in batch_df.collect())
        with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
            for uri, layout in zip(uris, pool.map(partial(self._layout, spark), uris)):
                if layout:
                    files_by_layout.setdefault(layout, []).append(uri)
        if not files_by_layout:
            return empty_dataframe(spark, self.declared_schema())
        names = [name for layout in files_by_layout for name in layout.names]
        schema = self.policy.columns(table_schema, lambda: names)
        return union_by_name(
            self._rows(self._records(spark, files, layout), layout, schema)
            for layout, files in files_by_layout.items()
        )

    @cached_property
    def _settings(self) -> dict[str, str]:
        overrides = normalize_options(self.options)
        defaults = {
            "header": "true",
            "quote": '"',
            "encoding": overrides.get("charset", "UTF-8"),
        }
        separator = overrides.get(
            "sep", overrides.get("delimiter", self.separator)
        ).replace("\\t", "\t")
        return (
            normalize_options(CSV_DIALECT) | defaults | overrides | {"sep": separator}
        )

    def _layout(
        self, spark: SparkSession, uri: str, size: int = 4096
    ) -> _FileLayout | None:
        """Read enough of the file to detect its layout from the first line; None if it has none."""
        if size > _MAX_FIRST_LINE_BYTES:
            raise ValueError(
                f"{uri} has no line end in its first {_MAX_FIRST_LINE_BYTES} bytes"
            )
        settings = self._settings
        head = storage.read_first_bytes(spark, unquote(uri), size)
        encoding = settings["encoding"]
        if encoding.upper() == "UTF-16":
            encoding += "LE" if head.startswith(codecs.BOM_UTF16_LE) else "BE"
        text = head.decode(encoding, "replace").removeprefix("\ufeff")
        line_end = settings.get("linesep") or (
            "\r" if "\n" not in text and "\r" in text else "\n"
        )
        *lines, rest = text.split(line_end)
        complete_lines = [
            line.removesuffix("\r") for line in lines + [rest] * (len(head) < size)
        ]
        comment = settings.get("comment") or ()
        first_line = next(
            (x for x in complete_lines if x.strip(" ") and not x.startswith(comment)),
            None,
        )
        if first_line is None or len(head) == size and text.endswith("\r"):
            return self._layout(spark, uri, 16 * size) if len(head) == size else None
        names = self._split(first_line)
        if settings["header"] == "true":
            return _FileLayout(
                _disambiguate_column_names(names), first_line, encoding, line_end
            )
        declared = as_schema(self.policy.declared).names or [
            f"_c{n}" for n in range(len(names))
        ]
        return _FileLayout(tuple(declared), None, encoding, line_end)

    def _split(self, line: str) -> list[str]:
        """Split a header into column names.

        The separator is swapped for a placeholder, as ``csv.reader`` needs a single character.
        """
        settings, placeholder = self._settings, "\x1f"
        normalized = [line.replace(settings["sep"], placeholder).replace("\r", "")]
        (names,) = csv.reader(
            normalized, delimiter=placeholder, quotechar=settings["quote"] or None
        )
        should_trim = "true" in (
            settings[f"ignore{end}whitespace"] for end in ("leading", "trailing")
        )
        return [
            name.replace(placeholder, settings["sep"]).strip(" " * should_trim)
            for name in names
        ]

    def _records(
        self, spark: SparkSession, files: list[str], layout: _FileLayout
    ) -> DataFrame:
        """Return one row per record, with its raw text in ``value`` and its lineage columns."""
        lines_df = _read_lines(spark, files, layout)
        lineage = list(lineage_columns())
        is_single_line = self._settings.get("multiline") == "false"
        if is_single_line or not (
            multiline_files := self._with_quoted_breaks(lines_df, layout)
        ):
            return lines_df
        parity_df = _add_position_and_quote_parity(
            _read_lines(spark, multiline_files, layout), self._has_odd_quotes()
        )
        parity_df = parity_df.withColumn("flipped", _has_odd_quotes_before_line())
        blocks_df = _aggregate_blocks(
            parity_df, count_if(~col("flipped")), count_if("flipped"), "starts"
        )
        blocks_df = blocks_df.select(
            *_BLOCK_KEYS, "open", _sum_over_preceding_blocks("starts").alias("earlier")
        )
        # The files are read twice, and the counts are valid only if both reads use the same splits.
        block_offset = coalesce(
            "earlier", raise_error("A file was split anew while it was read")
        )
        record_in_block = count_if(col("flipped") == col("open")).over(
            _running_block_window()
        )
        ordered_lines = sort_array(collect_list(struct("position", "value"))).getField(
            "value"
        )
        multiline_df = (
            parity_df.join(broadcast(blocks_df), _BLOCK_KEYS, "left")
            .withColumn("record", block_offset + record_in_block)
            .groupBy(*lineage, "record")
            .agg(array_join(ordered_lines, layout.line_end).alias("value"))
        )
        single_line_files = sorted(set(files) - set(multiline_files))
        return (
            union_by_name([multiline_df, _read_lines(spark, single_line_files, layout)])
            if single_line_files
            else multiline_df
        )

    def _with_quoted_breaks(
        self, lines_df: DataFrame, layout: _FileLayout
    ) -> list[str]:
        """Return the files that have line breaks inside quotes and valid quoting throughout."""
        if not self._settings["quote"]:
            return []
        line = col("value")
        quote = lit(self._settings["quote"])
        has_odd_quotes = self._has_odd_quotes()
        candidates = [
            uri
            for (uri,) in lines_df.filter(has_odd_quotes)
            .select("file_path")
            .distinct()
            .collect()
        ]
        if not candidates:
            return []
        prefixed_line = concat(quote, line)
        # Validate each line after balancing any quotes left open at either end.
        checked_df = _add_position_and_quote_parity(
            _read_lines(lines_df.sparkSession, candidates, layout), has_odd_quotes
        ).select(
            *_BLOCK_KEYS,
            "position",
            "odd",
            line.contains(quote).alias("has_quote"),
            self._is_sound(
                when(has_odd_quotes, concat(line, quote)).otherwise(line)
            ).alias("outside"),
            self._is_sound(
                when(has_odd_quotes, prefixed_line).otherwise(
                    concat(prefixed_line, quote)
                )
            ).alias("inside"),
        )
        is_flipped = col("flipped")
        valid_inside = col("inside")
        valid_outside = col("outside")
        blocks_df = _aggregate_blocks(
            checked_df.filter("has_quote").withColumn(
                "flipped", _has_odd_quotes_before_line()
            ),
            every(when(is_flipped, valid_inside).otherwise(valid_outside)),
            every(when(is_flipped, valid_outside).otherwise(valid_inside)),
            "sound",
        )
        is_valid = every("sound") & (F.sum("odd") % 2 == 0)
        file_validity_df = blocks_df.groupBy("file_path").agg(is_valid.alias("sound"))
        return [uri for uri, _ in file_validity_df.filter("sound").collect()]

    def _has_odd_quotes(self) -> Column:
        line = col("value")
        quote = self._settings["quote"]
        escape = self._settings["escape"]
        escape_pattern = f"{re.escape(escape)}."
        stripped = (
            line if escape in ("", quote) else regexp_replace(line, escape_pattern, "")
        )
        quote_count = length(stripped) - length(replace(stripped, lit(quote)))
        return line.contains(quote) & (quote_count % 2 == 1)

    def _is_sound(self, record: Column) -> Column:
        """Check that every value that starts with a quote also ends with one."""
        if not self._settings["quote"]:
            return lit(True)
        q, e, sep = (
            re.escape(self._settings[name]) for name in ("quote", "escape", "sep")
        )
        escape_pattern = f"{q}{q}" if e in ("", q) else f"{q}{q}|{e}."
        value_pattern = (
            f"(?:{q}(?:[^{q}{e}]++|{escape_pattern})*+{q} *+|(?!{q})(?:(?!{sep}).)*+)"
        )
        record_pattern = rf"(?s)^{value_pattern}(?:{sep}{value_pattern})*+\r?\z"
        return ~record.contains(self._settings["quote"]) | record.rlike(record_pattern)

    def _rows(
        self, records_df: DataFrame, layout: _FileLayout, schema: StructType
    ) -> DataFrame:
        settings = self._settings
        line = col("value")
        parsed = col("parsed")
        has_bom_or_cr = line.endswith("\r") | line.startswith("\ufeff")
        stripped = when(
            has_bom_or_cr, regexp_replace(line, "^\ufeff|\r\\z", "")
        ).otherwise(line)
        is_data_row = (trim(line) != "") & ~line.eqNullSafe(layout.header_line)
        if comment := settings.get("comment"):
            is_data_row &= ~line.startswith(comment)
        csv_schema = ", ".join(
            f"c{index} string" for index in range(len(layout.names) + 1)
        )
        options = {
            name: value for name, value in settings.items() if name not in FILE_OPTIONS
        }
        corrupt_column = options["columnnameofcorruptrecord"] = f"c{len(layout.names)}"
        values = when(self._is_sound(line), from_csv(line, csv_schema, options))

        raw_values = {
            name.lower(): parsed[f"c{index}"] for index, name in enumerate(layout.names)
        }
        known_names = {name.lower() for name in schema.names}
        extra_names = [name for name in layout.names if name.lower() not in known_names]
        output_columns = self.policy.fill(
            schema,
            text_of=lambda name: raw_values.get(name.lower(), lit(None).cast("string")),
            others=create_map(
                *(c for n in extra_names for c in (lit(n), raw_values[n.lower()]))
            ),
            corrupt=when(parsed.isNull(), line).otherwise(parsed[corrupt_column]),
            options=settings,
        )
        cleaned_df = records_df.withColumn("value", stripped).filter(is_data_row)
        return cleaned_df.withColumn("parsed", evaluate_once(values)).select(
            *output_columns, *lineage_columns()
        )


def _read_lines(
    spark: SparkSession, uris: Sequence[str], layout: _FileLayout
) -> DataFrame:
    paths = [storage.escape_glob(unquote(uri)) for uri in uris]
    raw_df = spark.read.option("encoding", layout.encoding).text(
        paths, lineSep=layout.line_end
    )
    text = decode_line(col("value"), layout.encoding)
    block = struct("_metadata.file_block_start", "_metadata.file_block_length")
    return raw_df.withColumns({"value": text, "block": block, **lineage_columns()})


def _add_position_and_quote_parity(
    lines_df: DataFrame, has_odd_quotes: Column
) -> DataFrame:
    """Add ``position``, a sort key for a file's lines, and ``odd``, 1 for an odd quote count."""
    position = struct("block", monotonically_increasing_id())
    return lines_df.withColumns(
        {"position": position, "odd": has_odd_quotes.cast("int")}
    )


def _running_block_window() -> WindowSpec:
    return Window.partitionBy(*_BLOCK_KEYS).orderBy("position")


def _has_odd_quotes_before_line() -> Column:
    """Check whether an odd number of quotes precedes the line within its block."""
    return (F.sum("odd").over(_running_block_window()) - col("odd")) % 2 == 1


def _aggregate_blocks(
    lines_df: DataFrame, if_closed: Column, if_open: Column, output_column: str
) -> DataFrame:
    """Aggregate each block with ``if_open`` if it starts inside quotes, else ``if_closed``.

    The quote state goes in ``open`` and the result in ``output_column``. Both aggregates are
    computed up front, so the per-file window processes only one row per block.
    """
    blocks_df = lines_df.groupBy(*_BLOCK_KEYS).agg(
        F.sum("odd").alias("odd"),
        if_closed.alias("if_closed"),
        if_open.alias("if_open"),
    )
    result = when(col("open"), col("if_open")).otherwise(col("if_closed"))
    return blocks_df.withColumn(
        "open", _sum_over_preceding_blocks("odd") % 2 == 1
    ).withColumn(output_column, result)


def _sum_over_preceding_blocks(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy("file_path").orderBy("block")) - col(
        column
    )


def _disambiguate_column_names(header: Sequence[str]) -> tuple[str, ...]:
    """Append the column position to each name that is empty, duplicated or reserved by Spark."""
    names = []
    used_names = {"", CORRUPT_RECORD_COLUMN, "_metadata"}
    for position, name in enumerate(header):
        while name.lower() in used_names:
            name += f"_{position}"
        used_names.add(name.lower())
        names.append(name)
    return tuple(names)
