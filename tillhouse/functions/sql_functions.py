"""SQL UDFs. Catalyst inlines their bodies, so they add no overhead compared to built-ins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.columns import quote_text


@dataclass(frozen=True)
class SqlFunction:
    """A scalar function that analysts can call from SQL."""

    name: str
    parameters: str
    returns: str
    body: str
    comment: str

    def register(self, spark: SparkSession, schema: str | None = None) -> str:
        """Create or replace the function and return its name. It is temporary if no ``schema`` is set."""
        name = self._name_in(schema)
        spark.sql(
            f"CREATE OR REPLACE {'' if schema else 'TEMPORARY'} FUNCTION {name}({self.parameters}) "
            f"RETURNS {self.returns} COMMENT {quote_text(self.comment)} RETURN {self.body}"
        )
        return name

    def describe(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Return the catalog metadata for the registered function, including its body."""
        return spark.sql(f"DESCRIBE FUNCTION EXTENDED {self._name_in(schema)}")

    def _name_in(self, schema: str | None) -> str:
        return f"{schema}.{self.name}" if schema else self.name
