"""The shop's six source feeds: their file formats and the fields that downstream layers use."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.reshape import as_schema, conform_to_schema
from tillhouse.sources.lineage import LINEAGE_SCHEMA
from tillhouse.streaming.columns import SchemaEvolutionPolicy
from tillhouse.streaming.delimited import DelimitedFormat
from tillhouse.streaming.formats import (
    BinaryFileFormat,
    FileFormat,
    JsonLinesFormat,
    TextLinesFormat,
)


@dataclass(frozen=True)
class Feed:
    """A feed's file format and its expected schema as a DDL string."""

    file_format: FileFormat
    fields: str

    @property
    def field_names(self) -> list[str]:
        """The names of the expected fields."""
        return as_schema(self.fields).names

    def expected(self, bronze_df: DataFrame) -> DataFrame:
        """Conform Bronze rows to the expected schema plus lineage, dropping any other columns."""
        return conform_to_schema(bronze_df, f"{self.fields}, {LINEAGE_SCHEMA}")


# Schemas of the billing system's two extracts. Bronze stores the columns with these types.
_PAYMENT_FIELDS = (
    "payment_id bigint, customer_id bigint, payment_date timestamp, "
    "payment_status string, payment_method string"
)
_REFUND_FIELDS = (
    "refund_id bigint, payment_id bigint, refund_timestamp timestamp, "
    "refund_amount decimal(10,2), refund_reason string"
)

FEEDS = {
    "orders": Feed(TextLinesFormat(), "value string"),
    "payments": Feed(
        DelimitedFormat(",", SchemaEvolutionPolicy(_PAYMENT_FIELDS)), _PAYMENT_FIELDS
    ),
    "refunds": Feed(
        DelimitedFormat(",", SchemaEvolutionPolicy(_REFUND_FIELDS)), _REFUND_FIELDS
    ),
    "customers": Feed(
        JsonLinesFormat(),
        "customer_id bigint, customer_name string, date_of_birth string, email string, "
        "member_since string, telephone string, created_timestamp string",
    ),
    "addresses": Feed(
        DelimitedFormat("\t"),
        "customer_id bigint, address_type string, address_line_1 string, "
        "city string, state string, postcode string",
    ),
    "memberships": Feed(
        BinaryFileFormat("*.png", depth=1), "path string, content binary"
    ),
}
