"""Schema evolution and rescued data handling for feeds with schema drift."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from enum import Enum
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    create_map,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_keys,
    size,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.casts import cast_text
from tillhouse.functions.columns import let
from tillhouse.operators.reshape import as_schema
from tillhouse.sources.lineage import LINEAGE_SCHEMA
from tillhouse.sources.tables import AppendTable

RESCUED_DATA_COLUMN = "_rescued_data"
CORRUPT_RECORD_COLUMN = "_corrupt_record"

# Columns reserved for the loader. Source fields with these names are rescued, never made columns.
LOADER_COLUMNS = frozenset(
    {"source_file", "landed_on", "file_path", "ingested_at", "_metadata"}
    | {RESCUED_DATA_COLUMN, CORRUPT_RECORD_COLUMN, AppendTable.PARTITION_COLUMN}
)


class NewFieldMode(Enum):
    """How to handle a field that is not in the table schema."""

    ADD = "add"
    RESCUE = "rescue"
    FAIL = "fail"
    IGNORE = "ignore"


class UnexpectedFieldsError(ValueError):
    """Raised when files contain new fields that the schema evolution policy does not allow."""


@dataclass(frozen=True)
class SchemaEvolutionPolicy:
    """A feed's ``declared`` schema, as DDL, and its mode for handling ``new_fields``.

    New columns are strings, so no data is lost when a field changes type. Data that maps to no
    column is kept as text in the ``_rescued_data`` JSON object, including values that cannot be
    cast to their declared type and JSON keys that differ from a column only in case. A batch that
    would take the table past ``max_columns``, for example when a producer puts data in field
    names, fails and can be reloaded.
    """

    declared: str = ""
    new_fields: NewFieldMode = NewFieldMode.ADD
    max_columns: int = 10_000

    def declared_schema(self) -> StructType:
        """Return the declared columns followed by the rescued data and lineage columns."""
        loader_schema = as_schema(f"{RESCUED_DATA_COLUMN} string, {LINEAGE_SCHEMA}")
        return StructType([*as_schema(self.declared), *loader_schema])

    def columns(
        self, table_schema: StructType, find_fields: Callable[[], Iterable[str]]
    ) -> StructType:
        """Resolve the feed's schema for a batch, calling ``find_fields`` only when needed."""
        known_fields = {}
        for field in (*table_schema, *as_schema(self.declared)):
            if field.name.lower() not in LOADER_COLUMNS:
                known_fields.setdefault(field.name.lower(), field)
        if self.new_fields is NewFieldMode.ADD or not known_fields:
            for name in find_fields():
                if name and name.lower() not in LOADER_COLUMNS:
                    known_fields.setdefault(
                        name.lower(), StructField(name, StringType())
                    )
            self.within_limit(list(known_fields))
        elif self.new_fields is NewFieldMode.FAIL:
            if unexpected := {
                name for name in find_fields() if name.lower() not in known_fields
            }:
                raise UnexpectedFieldsError(
                    f"The files hold new fields: {sorted(unexpected)}"
                )
        return StructType(list(known_fields.values()))

    def within_limit(self, names: list[str]) -> list[str]:
        """Return ``names``, or raise an error if there are more than ``max_columns``."""
        if excess := names[self.max_columns :]:
            raise UnexpectedFieldsError(
                f"Over {self.max_columns} fields, such as {excess[:20]}"
            )
        return names

    def fill(
        self,
        schema: StructType,
        text_of: Callable[[str], Column],
        others: Column,
        corrupt: Column,
        options: Mapping[str, str],
    ) -> list[Column]:
        """Build the column expressions for ``schema`` and ``_rescued_data``.

        ``text_of`` returns a field's raw string by name, ``others`` is a map of the fields not in
        the schema, and ``corrupt`` is the raw record when parsing failed. The reader ``options``
        may specify date and timestamp formats.
        """
        values = []
        invalid_values = {CORRUPT_RECORD_COLUMN: corrupt}
        for field in schema:
            value = text = text_of(field.name)
            if field.dataType != StringType():
                pattern = options.get(f"{field.dataType.typeName()}format")
                value = cast_text(text, field.dataType, pattern)
                invalid_values[field.name] = when(value.isNull(), text)
            values.append(value.alias(field.name))
        map_args = (
            arg for name, text in invalid_values.items() for arg in (lit(name), text)
        )
        rescued = map_filter(create_map(*map_args), lambda _, text: text.isNotNull())
        needs_rescue = reduce(
            or_, (text.isNotNull() for text in invalid_values.values())
        )
        if self.new_fields is not NewFieldMode.IGNORE:
            rescued = map_concat(rescued, let(others, _deduplicate_fields))
            needs_rescue |= size(others) > 0
        return [
            *values,
            when(needs_rescue, to_json(rescued)).alias(RESCUED_DATA_COLUMN),
        ]


def _deduplicate_fields(fields: Column) -> Column:
    """Drop duplicate keys from a record's field map, as they would make ``map_concat`` fail."""
    names = array_distinct(map_keys(fields))
    return map_from_arrays(names, transform(names, lambda name: fields[name]))
