"""Resolve a report's data source: stored lakehouse tables or layers derived from a feed archive."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.plans.archive import Archive
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.layers import Layers

Source = str | Layers


def resolve_layers(spark: SparkSession, source: Source) -> Layers:
    """Return ``source`` if it is a ``Layers`` instance, otherwise the archive at that path."""
    return source if isinstance(source, Layers) else Archive(spark, source)


def resolve_lakehouse(spark: SparkSession, source: Source) -> Lakehouse:
    """Return the lakehouse to write results to: ``source`` if it is one, else a scratch one."""
    return source if isinstance(source, Lakehouse) else Lakehouse.scratch(spark)
