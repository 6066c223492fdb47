"""CSV exports for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources import storage
from tillhouse.sources.scratch import temporary_folder

# Use RFC 4180 quoting and preserve whitespace. By default, Spark uses backslash escapes and trims.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_csv(df: DataFrame, folder: str, *, single_file: bool = False) -> None:
    """Write ``df`` to ``export-00000.csv``, ``export-00001.csv``, ... each with a header.

    Files are staged in a hidden folder and overwrite existing files of the same name only after
    all are complete. Surplus files from a previous export are truncated to just the header.
    Nothing else in the folder is modified. ``single_file`` writes from a single task, so use it
    only for small exports.
    """
    spark = df.sparkSession

    def stage_csv(output_df: DataFrame, path: str) -> list[str]:
        output_df.write.options(**CSV_WRITE_OPTIONS).csv(
            path, header=True, compression="none"
        )
        return [
            f"{path}/{name}"
            for name in storage.names_in(spark, path)
            if name.endswith(".csv")
        ]

    existing_names = set(storage.names_in(spark, folder))
    with temporary_folder(spark, hidden_in=folder) as staging_dir:
        part_files = stage_csv(
            df.repartition(1) if single_file else df, f"{staging_dir}/rows"
        )
        staged_files = {
            f"export-{i:05d}.csv": part_file for i, part_file in enumerate(part_files)
        }
        header = None
        while (name := f"export-{len(staged_files):05d}.csv") in existing_names:
            header = header or storage.read_text(
                spark, *stage_csv(df.limit(0), f"{staging_dir}/none")
            )
            staged_files[name] = f"{staging_dir}/{name}"
            storage.write_text(spark, staged_files[name], header)
        for name, part_file in staged_files.items():
            storage.commit_staged_file(spark, part_file, f"{folder}/{name}")


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export, failing on any value or header that does not match the schema."""
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(
        f"{storage.escape_glob(folder)}/export-*.csv", header=True, multiLine=True
    )
