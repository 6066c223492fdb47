"""External Parquet tables in the session catalog that expose stored data to SQL users."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from tillhouse.functions.columns import quote_name, quote_text
from tillhouse.sources import storage

_BATCH_PROPERTY = "tillhouse.batch"


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog schema if it does not exist."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {quote_text(location)}")


def rewrite_table(name: str, df: DataFrame) -> None:
    """Replace the contents of a table created outside this library with ``df``.

    The data is written to a new sibling folder in the table's format and layout, and the catalog
    location is then updated, so an interrupted write loses no data. Old files are not deleted.
    """
    spark, suffix = df.sparkSession, uuid.uuid4().hex
    details = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    if "Location" not in details or _BATCH_PROPERTY in details.get(
        "Table Properties", ""
    ):
        raise ValueError(
            f"{name} is no ordinary table of files; write it through its own class"
        )
    base_path = details["Location"].rstrip("/").partition(".rewritten-")[0]
    folder = f"{base_path}.rewritten-{suffix}"
    staging_table = f"{quote_name(details['Database'])}.twin_{suffix}"
    spark.sql(f"CREATE TABLE {staging_table} LIKE {name} LOCATION {quote_text(folder)}")
    try:
        df.write.insertInto(staging_table)
        if "# Partition Information" in details:
            listings = (
                spark.sql(f"SHOW PARTITIONS {table}").collect()
                for table in (name, staging_table)
            )
            for (path,) in set().union(*listings):
                partition, location = _partition_clause(path), quote_text(
                    f"{folder}/{path}"
                )
                storage.make_folder(spark, f"{folder}/{path}")
                spark.sql(
                    f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} LOCATION {location}"
                )
                spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION {location}")
        spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_text(folder)}")
    finally:
        spark.sql(f"DROP TABLE {staging_table}")
    spark.catalog.refreshTable(name)


@dataclass(frozen=True)
class CatalogEntry:
    """DDL operations for one catalog table. A table property records the published batch.

    Folder paths are relative to the table's ``location``.
    """

    spark: SparkSession
    name: str
    location: str
    partition_column: str | None

    def shown_batch(self) -> int | None:
        """Return the published batch number: 0 during creation, None if the table is missing."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        location, _, batch_number = properties.get(_BATCH_PROPERTY, "").rpartition("#")
        if location != self.location:
            raise ValueError(
                f"{self.name} exists, but is not the table at {self.location}"
            )
        return int(batch_number)

    def create(self, schema: StructType, folder: str) -> None:
        """Create the table and its parent schema if missing, without registering partitions."""
        if namespace := self.name.rpartition(".")[0]:
            create_schema(self.spark, namespace, self.location.rpartition("/")[0])
        fields, partitioned_by = list(schema), ""
        if self.partition_column:
            fields.append(StructField(self.partition_column, IntegerType()))
            partitioned_by = f"PARTITIONED BY ({self.partition_column})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_to_ddl(fields)}) USING parquet {partitioned_by} "
            f"{self._located(folder)} TBLPROPERTIES ({self._shows(0)})"
        )

    def add_columns(self, schema: StructType) -> None:
        """Add any columns in ``schema`` that are missing from the catalog table."""
        existing_columns = self.spark.table(self.name).columns
        if missing_fields := [
            field for field in schema if field.name not in existing_columns
        ]:
            self._alter(f"ADD COLUMNS ({_to_ddl(missing_fields)})")

    def point_at(self, folder: str) -> None:
        """Set the table location to ``folder``."""
        self._alter(f"SET {self._located(folder)}")

    def add_partitions(self, folders: Sequence[str]) -> None:
        """Register folders as additional partitions. Their names must end in ``column=value``."""
        clauses = (
            f"PARTITION ({_partition_name(folder)}) {self._located(folder)}"
            for folder in folders
        )
        if folders:
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def show_partitions(
        self, folders: Sequence[str], new_folders: Sequence[str]
    ) -> None:
        """Sync partitions to ``folders``. All except ``new_folders`` must already be registered."""
        registered = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        for folder in new_folders:
            if _partition_name(folder) in registered:
                self._alter(
                    f"PARTITION ({_partition_name(folder)}) SET {self._located(folder)}"
                )
        self.add_partitions(
            [
                folder
                for folder in new_folders
                if _partition_name(folder) not in registered
            ]
        )
        # The table is external, so dropping a partition does not delete its files.
        if stale := registered - set(map(_partition_name, folders)):
            self._alter(f"DROP {', '.join(f'PARTITION ({name})' for name in stale)}")

    def mark_shown(self, batch_number: int) -> None:
        """Record the batch as published. Call this last so an interrupted publish is retried."""
        self._alter(f"SET TBLPROPERTIES ({self._shows(batch_number)})")
        self.spark.catalog.refreshTable(self.name)

    def _shows(self, batch_number: int) -> str:
        return f"{quote_text(_BATCH_PROPERTY)} = {quote_text(f'{self.location}#{batch_number}')}"

    def _located(self, folder: str) -> str:
        return f"LOCATION {quote_text(f'{self.location}/{folder}')}"

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def _partition_name(folder: str) -> str:
    return folder.rpartition("/")[2]


def _partition_clause(path: str) -> str:
    def to_literal(value: str) -> str:
        return (
            "NULL"
            if value == "__HIVE_DEFAULT_PARTITION__"
            else quote_text(unquote(value))
        )

    pairs = (part.split("=") for part in path.split("/"))
    return f"PARTITION ({', '.join(f'{quote_name(unquote(c))} = {to_literal(v)}' for c, v in pairs)})"


def _to_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in fields
    )
