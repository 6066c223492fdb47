"""SQL user-defined functions (UDFs) for analysts who query the tables directly."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.functions.sql_functions import SqlFunction
from tillhouse.plans.silver import PAYMENT_STATUSES

FULL_NAME = SqlFunction(
    name="get_full_name",
    parameters="firstname STRING, surname STRING",
    returns="STRING",
    body="initcap(firstname || ' ' || surname)",
    comment="First name and surname in title case; null if either is null",
)

_STATUS_MAP_ARGS = ", ".join(
    f"{code}, '{label}'" for code, label in PAYMENT_STATUSES.items()
)
PAYMENT_STATUS = SqlFunction(
    name="get_payment_status",
    parameters="payment_status INT",
    returns="STRING",
    body=f"map({_STATUS_MAP_ARGS})[payment_status]",
    comment="The label of a payment status code; null for an unknown code",
)


def register_functions(spark: SparkSession, schema: str | None = None) -> None:
    """Create or replace both UDFs in ``schema``, or as temporary functions if it is None."""
    for function in (FULL_NAME, PAYMENT_STATUS):
        function.register(spark, schema)
