"""Reshape DataFrames: conform to a schema, pivot and union."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tillhouse.functions.casts import cast_text
from tillhouse.functions.columns import named, quote_name


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a (possibly empty) DDL string."""
    return (
        schema
        if isinstance(schema, StructType)
        else StructType(list(_parse_ddl(schema)))
    )


@cache
def _parse_ddl(ddl: str) -> tuple[StructField, ...]:
    return tuple(StructType.fromDDL(ddl)) if ddl else ()


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast the columns of ``schema``. Missing columns and failed casts become null."""
    source_fields = {field.name.lower(): field for field in df.schema}

    def conform_column(target: StructField) -> Column | str:
        source = source_fields.get(target.name.lower())
        if source is None:
            return expr(_null_column_sql(target))
        if source.dataType == target.dataType:
            return quote_name(target.name)
        if isinstance(source.dataType, (StringType, TimestampNTZType)):
            return cast_text(named(source.name).cast("string"), target.dataType).alias(
                target.name
            )
        return named(source.name).try_cast(target.dataType).alias(target.name)

    return df.select(*map(conform_column, as_schema(schema)))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).selectExpr(*map(_null_column_sql, as_schema(schema))).limit(0)


def _null_column_sql(field: StructField) -> str:
    return f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_name(field.name)}"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pivot_max(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    pivot_values: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key, with each maximum in a column named ``<pivot_value>_<value_col>``.

    Passing ``pivot_values`` explicitly avoids an extra scan and keeps the output schema stable.
    """
    pivoted_df = (
        df.groupBy(*keys)
        .pivot(pivot_col, list(pivot_values))
        .agg(*(F.max(name) for name in value_cols))
    )
    return pivoted_df.toDF(
        *keys, *(f"{value}_{name}" for value in pivot_values for name in value_cols)
    )
