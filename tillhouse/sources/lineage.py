"""Row-level lineage columns derived from source file metadata.

A producer may place its files under a ``landed_on=yyyy-MM-dd`` folder. Otherwise, the landing date
defaults to the UTC date on which the file was last modified.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring,
    substring_index,
    url_decode,
    when,
)

from tillhouse.functions.temporal import utc_day

DELIVERY_PREFIX = "landed_on="
LINEAGE_SCHEMA = "source_file string, landed_on date, file_path string"


def lineage_columns() -> dict[str, Column]:
    """Return the ``LINEAGE_SCHEMA`` column expressions for a file-based DataFrame."""
    path = col("_metadata.file_path")
    partition_date = substring(substring_index(path, f"/{DELIVERY_PREFIX}", -1), 1, 10)
    modified_date = utc_day(col("_metadata.file_modification_time"))
    return {
        "source_file": _url_decode(col("_metadata.file_name")),
        "landed_on": coalesce(partition_date.try_cast("date"), modified_date),
        "file_path": path,
    }


def _url_decode(file_name: Column) -> Column:
    """Decode a URI-encoded file name as reported by Spark, preserving literal plus signs."""
    decoded = url_decode(replace(file_name, lit("+"), lit("%2B")))
    return when(file_name.contains("%"), decoded).otherwise(file_name)
