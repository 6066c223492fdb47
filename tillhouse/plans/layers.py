"""Read-only interface to the three medallion layers, used by quality checks and reports."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.plans import gold
from tillhouse.plans.feeds import FEEDS
from tillhouse.plans.silver import SILVER_RULES


class Layers(ABC):
    """Bronze, Silver and Gold as DataFrames. Non-materialized layers are derived on the fly."""

    @abstractmethod
    def bronze(self, feed: str) -> DataFrame:
        """Return a feed's raw rows with their lineage columns."""

    def fields(self, feed: str) -> DataFrame:
        """Return a feed's raw rows without lineage columns."""
        return self.bronze(feed).select(*FEEDS[feed].field_names)

    def silver(self, feed: str, columns: Sequence[str] = ()) -> DataFrame:
        """Return a feed's cleaned, current rows, optionally selecting only ``columns``."""
        return SILVER_RULES[feed].clean(self.bronze(feed), columns)

    def customer_mart(self) -> DataFrame:
        """Return one row per customer with an address."""
        return gold.customer_mart(self.silver("customers"), self.silver("addresses"))

    def sales_mart(self) -> DataFrame:
        """Return one row per customer and month with sales."""
        return gold.sales_mart(self.silver("orders", gold.SALE_COLUMNS))
