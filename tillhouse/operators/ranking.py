"""Top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_rows(
    df: DataFrame, n: int, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a 1-based row number in ``rank_col``.

    Each task keeps only its local top rows, which avoids a global sort and passes only ``n`` rows
    to the window.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by)).alias(rank_col)
    return df.orderBy(*order_by).limit(n).select(row_number, "*")
