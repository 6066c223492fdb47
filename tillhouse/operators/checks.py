"""Data quality checks, evaluated together so that they share a single table scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tillhouse.functions.columns import named, quote_text
from tillhouse.operators.reshape import union_by_name

PASS, FAIL = "PASS", "FAIL"
RESULT_COLUMNS = (
    "check_name",
    "layer",
    "table_name",
    "column_name",
    "status",
    "row_count",
)


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality rule that counts invalid rows, duplicate keys or upstream rows."""

    name: str
    columns: tuple[str, ...]
    offending: Column | None = None
    unique: bool = False
    upstream: DataFrame | None = None


def not_null(column: str) -> Check:
    """Build a check that counts rows where ``column`` is null and passes if there are none."""
    return Check("not_null", (column,), offending=named(column).isNull())


def valid_values(column: str, allowed: Sequence[str]) -> Check:
    """Build a check that counts non-null values outside ``allowed`` and passes if there are none."""
    value = named(column)
    return Check(
        "valid_values", (column,), offending=value.isNotNull() & ~value.isin(*allowed)
    )


def no_duplicates(*keys: str) -> Check:
    """Build a check that counts duplicated keys (null-safe) and passes if there are none."""
    if not keys:
        raise ValueError("A duplicate check needs at least one key column")
    return Check("no_duplicates", keys, unique=True)


def reconciles_with(upstream: DataFrame) -> Check:
    """Build a check that reports the row count difference and fails if ``upstream`` is smaller."""
    return Check("row_count_reconciliation", (), upstream=upstream)


def checked_columns(checks: Sequence[Check]) -> list[str]:
    """Return the distinct columns referenced by the checks."""
    return list(dict.fromkeys(name for check in checks for name in check.columns))


def evaluate_checks(
    df: DataFrame, checks: Sequence[Check], *, layer: str, table_name: str
) -> DataFrame:
    """Return one row of ``RESULT_COLUMNS`` per check. Evaluation is lazy."""
    checks_by_alias = {f"_count_{i}": check for i, check in enumerate(checks)}

    def build_result_sql(count_col: str, check: Check) -> str:
        count_sql = count_col
        passed_sql = f"{count_col} = 0"
        if check.upstream is not None:
            count_sql = f"abs({count_col} - _rows)"
            passed_sql = f"_rows <= {count_col}"
        labels = map(
            quote_text, (check.name, layer, table_name, ",".join(check.columns) or "*")
        )
        return ", ".join([*labels, f"IF({passed_sql}, '{PASS}', '{FAIL}')", count_sql])

    results_sql = ", ".join(
        build_result_sql(count_col, check)
        for count_col, check in checks_by_alias.items()
    )
    unpivot_sql = (
        f"stack({len(checks)}, {results_sql}) AS ({', '.join(RESULT_COLUMNS)})"
    )
    return _aggregate_check_counts(df, checks_by_alias).selectExpr(unpivot_sql)


def _aggregate_check_counts(df: DataFrame, checks: dict[str, Check]) -> DataFrame:
    """Return a single row with the total row count (``_rows``) and one count column per check."""
    row_counts = {"_rows": F.count("*")} | {
        count_col: count_if(check.offending)
        for count_col, check in checks.items()
        if check.offending is not None
    }
    count_dfs = []
    for count_col, check in checks.items():
        if check.unique:
            count_dfs.append(
                _count_duplicate_keys(df, check.columns, count_col, row_counts)
            )
            row_counts = {}
        elif check.upstream is not None:
            count_dfs.append(check.upstream.agg(F.count("*").alias(count_col)))
    if row_counts:
        count_dfs.append(
            df.agg(*(count.alias(name) for name, count in row_counts.items()))
        )
    total_exprs = (f"coalesce(sum({name}), 0) AS {name}" for name in ("_rows", *checks))
    return union_by_name(count_dfs).selectExpr(*total_exprs)


def _count_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_col: str, row_counts: dict[str, Column]
) -> DataFrame:
    """Count duplicated keys and compute the ``row_counts`` aggregates in the same shuffle."""
    key_counts = df.groupBy(*map(named, keys)).agg(
        F.count("*").alias(count_col),
        *(count.alias(name) for name, count in row_counts.items()),
    )
    return key_counts.agg(
        count_if(col(count_col) > 1).alias(count_col),
        *(F.sum(name).alias(name) for name in row_counts),
    )
