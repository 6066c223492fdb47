"""Safe casts that return null for invalid values instead of failing the job."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, try_to_timestamp
from pyspark.sql.types import DataType, DateType, TimestampType

from tillhouse.functions.temporal import parse_day, parse_instant, utc_day


def cast_text(text: Column, data_type: DataType, pattern: str | None = None) -> Column:
    """Cast a string column to ``data_type``.

    Dates and timestamps are parsed with ``pattern`` if given, otherwise as ISO 8601. The time
    zone defaults to UTC.
    """
    if pattern:
        if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
            text = concat(text, lit(" Z"))
            pattern = f"{pattern} X"
        timestamp = try_to_timestamp(text, lit(pattern))
        return utc_day(timestamp) if isinstance(data_type, DateType) else timestamp
    if isinstance(data_type, TimestampType):
        return parse_instant(text)
    if isinstance(data_type, DateType):
        return parse_day(text)
    return text.try_cast(data_type)
