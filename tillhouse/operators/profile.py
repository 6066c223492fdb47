"""Column profiling for exploring a source feed. Each profile scans the table once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    inline,
    lit,
    percentile_approx,
    schema_of_variant,
    stddev_samp,
    struct,
    try_variant_get,
    when,
)
from pyspark.sql.types import NumericType, StructField

from tillhouse.functions.columns import named
from tillhouse.operators.reshape import union_by_name

# Limits the relative rank error of each quartile to 1/10,000.
_QUARTILE_ACCURACY = 10_000


def null_counts(rows: DataFrame, column_aliases: Mapping[str, str]) -> DataFrame:
    """Return one row with ``total_rows`` and each column's null count under its given alias."""
    count_exprs = (
        count_if(named(name).isNull()).alias(alias)
        for name, alias in column_aliases.items()
    )
    return rows.agg(count("*").alias("total_rows"), *count_exprs)


def key_uniqueness(rows: DataFrame, key: str) -> DataFrame:
    """Return one row with the ``total_records`` and ``unique_keys`` counts for non-null keys."""
    return rows.filter(named(key).isNotNull()).agg(
        count("*").alias("total_records"),
        count_distinct(named(key)).alias("unique_keys"),
    )


def summary_statistics(rows: DataFrame) -> DataFrame:
    """Return each column's count, min and max, plus mean, stddev and approximate quartiles if numeric."""

    def build_stats(field: StructField) -> Column:
        value = named(field.name)
        mean = stddev = lit(None).cast("double")
        quartiles = lit(None).cast("array<double>")
        if isinstance(field.dataType, NumericType):
            numeric_value = value.cast("double")
            mean = avg(numeric_value)
            stddev = stddev_samp(numeric_value)
            quartiles = percentile_approx(
                numeric_value, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY
            )
        return struct(
            lit(field.name).alias("column_name"),
            count(value).alias("value_count"),
            mean.alias("mean"),
            stddev.alias("stddev"),
            F.min(value).cast("string").alias("min_value"),
            *(quartiles[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))),
            F.max(value).cast("string").alias("max_value"),
        )

    stats_df = rows.agg(array(*map(build_stats, rows.schema)).alias("columns"))
    return stats_df.select(inline("columns"))


def column_profiles(rows: DataFrame) -> DataFrame:
    """Return each column's type, row count, null count, exact distinct count, min, max and mode.

    All columns are counted in a single shuffle on (column, value). Values are unpivoted into one
    column per data type, so numbers are still compared numerically.
    """
    data_types = list(dict.fromkeys(field.dataType for field in rows.schema))
    value_cols = [f"_slot_{i}" for i in range(len(data_types))]

    def build_cell(position: int, field: StructField) -> Column:
        values = (
            (
                named(field.name) if dtype == field.dataType else lit(None).cast(dtype)
            ).alias(value_col)
            for value_col, dtype in zip(value_cols, data_types)
        )
        return struct(lit(position).alias("_position"), *values)

    def coalesce_as_string(col_func) -> Column:
        return coalesce(
            *(col_func(value_col).cast("string") for value_col in value_cols)
        )

    unpivoted_df = rows.select(
        inline(array(*(build_cell(*entry) for entry in enumerate(rows.schema))))
    )
    value_counts = unpivoted_df.groupBy("_position", *value_cols).agg(
        count("*").alias("_rows")
    )
    # Add a zero count per column so an empty table still yields a profile row for each column.
    zero_counts = rows.sparkSession.range(0, len(rows.columns), numPartitions=1).select(
        col("id").cast("int").alias("_position"), lit(0).cast("bigint").alias("_rows")
    )
    is_not_null = coalesce_as_string(col).isNotNull()
    most_frequent = F.min(
        when(is_not_null, struct((-col("_rows")).alias("rarity"), *value_cols))
    )
    profiles_df = (
        union_by_name([value_counts, zero_counts])
        .groupBy("_position")
        .agg(
            F.sum("_rows").alias("row_count"),
            F.sum(when(~is_not_null, col("_rows"))).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            coalesce_as_string(F.min).alias("min_value"),
            coalesce_as_string(F.max).alias("max_value"),
            coalesce_as_string(most_frequent.getField).alias("top_value"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
        )
    )
    column_name, type_name = (
        lit(list(labels))[col("_position")] for labels in zip(*rows.dtypes)
    )
    labelled_df = profiles_df.select(
        column_name.alias("column_name"), type_name.alias("data_type"), "*"
    )
    return labelled_df.drop("_position")


def json_field_types(df: DataFrame, variant_col: str) -> DataFrame:
    """Return the ``inferred_type`` and ``filled_rows`` of each top-level field of a variant column.

    Field names are grouped as ordinary values, so a merged schema of all fields is never built.
    """
    fields = try_variant_get(named(variant_col), "$", "map<string,variant>")
    type_counts = (
        df.select(explode(fields).alias("field_name", "value"))
        .groupBy("field_name", schema_of_variant("value").alias("kind"))
        .agg(count("*").alias("rows"))
    )
    value_type = col("kind")
    # Variants store integers that overflow 64 bits as decimals with 19 or more digits.
    is_integer = value_type.rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$")
    inferred_type = (
        when(every(is_integer), "bigint")
        .when(every(value_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")), "double")
        .when(every(value_type == "BOOLEAN"), "boolean")
        .otherwise("string")
    )
    return (
        type_counts.filter(value_type != "VOID")
        .groupBy("field_name")
        .agg(inferred_type.alias("inferred_type"), F.sum("rows").alias("filled_rows"))
    )
