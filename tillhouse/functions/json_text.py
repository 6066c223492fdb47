"""Strict JSON parsing.

Spark's JSON functions stop after the first value and accept single quotes, so concatenated
records, or a record with trailing garbage, would be treated as valid. This module wraps the text
in an array inside an envelope object. The text is valid if the array has exactly one element
before a sentinel. The array and the sentinel use a random key, so the input cannot spoof them.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from tillhouse.functions.columns import let

_STRICT_JSON_OPTIONS = {"allowsinglequotes": "false", "allownonnumericnumbers": "false"}
_SENTINEL = f"m{secrets.token_hex(8)}"


def quote_bare_date(text: Column, field: str) -> Column:
    """Add quotes around an unquoted ``yyyy-MM-dd`` value that follows ``"field": ``."""
    # Java regex search is several times faster when the pattern starts with a literal, not a group.
    pattern = rf'"{re.escape(field)}": (\d{{4}}-\d{{2}}-\d{{2}})'
    return regexp_replace(text, pattern, f'"{field}": "$1"')


def parse_string_fields(text: Column, names: Sequence[str]) -> Column:
    """Parse the named top-level fields into a struct of strings; null unless ``text`` is one JSON object."""
    return _parse_if_well_formed(
        text, StructType([StructField(name, StringType()) for name in names])
    )


def parse_string_map(text: Column, options: Mapping[str, str] | None = None) -> Column:
    """Parse all top-level fields into a map of strings; null unless ``text`` is one JSON object."""
    return _parse_if_well_formed(text, MapType(StringType(), StringType()), options)


def is_object(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON object."""
    return parse_string_fields(text, ["any"]).isNotNull()


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse the text into a struct matching ``schema``; null unless it is one JSON object.

    A value of the wrong type becomes null without affecting sibling fields. Only inputs with a
    type mismatch or malformed syntax are parsed more than once.
    """
    fallback = when(is_object(text), _parse_by_element(text, schema))
    return coalesce(_parse_if_well_formed(text, schema), fallback)


def get_text_at(text: Column, path: str) -> Column:
    """Extract the value at a JSON path such as ``$.items[0].name`` as an unquoted string.

    Like the other ``*_at`` functions, this assumes the text is valid JSON.
    """
    return get_json_object(text, path)


def get_json_at(text: Column, path: str) -> Column:
    """Extract the value at a JSON path as JSON text; null if it is missing or JSON null."""
    # Spark only preserves string quotes under a wildcard path, so wrap the text in an array.
    extracted = get_json_object(concat(lit("["), text, lit("]")), f"$[*]{path[1:]}")
    return let(extracted, lambda value: when(value != "null", value))


def get_value_at(text: Column, path: str, data_type: str) -> Column:
    """Cast the value at a JSON path, quoted or not, to ``data_type``; null if the cast fails."""
    return get_text_at(text, path).try_cast(data_type)


def _parse_if_well_formed(
    text: Column,
    data_type: StructType | MapType,
    options: Mapping[str, str] | None = None,
) -> Column:
    comment_end = "\n" if options and "allowcomments" in options else ""
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f'{comment_end},{{"{_SENTINEL}":""}}]}}')
    )
    is_struct = isinstance(data_type, StructType)
    element_type = (
        StructType([*data_type, StructField(_SENTINEL, StringType())])
        if is_struct
        else data_type
    )
    schema = StructType().add(_SENTINEL, ArrayType(element_type)).add("fault", "string")
    options = {
        **_STRICT_JSON_OPTIONS,
        **(options or {}),
        "columnnameofcorruptrecord": "fault",
    }

    def unwrap_if_valid(parsed: Column) -> Column:
        elements = parsed[_SENTINEL]
        is_terminated = (size(elements) == 2) & get(elements, 1)[_SENTINEL].isNotNull()
        record = elements[0].dropFields(_SENTINEL) if is_struct else elements[0]
        return when(parsed["fault"].isNull() & is_terminated, record)

    return let(from_json(envelope, schema, options), unwrap_if_valid)


def _parse_by_element(text: Column, schema: StructType) -> Column:
    """Parse struct arrays per element, since Spark nulls the whole array if one is invalid."""
    element_schemas = {
        field.name: field.dataType.elementType
        for field in schema
        if isinstance(field.dataType, ArrayType)
        and isinstance(field.dataType.elementType, StructType)
    }
    outer_schema = StructType(
        [
            (
                StructField(f.name, ArrayType(StringType()))
                if f.name in element_schemas
                else f
            )
            for f in schema
        ]
    )

    def parse_field(parsed: Column, name: str) -> Column:
        if name not in element_schemas:
            return parsed[name]
        return transform(
            parsed[name],
            lambda item: from_json(item, element_schemas[name], _STRICT_JSON_OPTIONS),
        )

    return let(
        from_json(text, outer_schema, _STRICT_JSON_OPTIONS),
        lambda parsed: struct(
            *(parse_field(parsed, name).alias(name) for name in schema.names)
        ),
    )
