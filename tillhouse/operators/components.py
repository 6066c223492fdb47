"""Connected components using randomized contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the neighbour with the minimum hash. This removes a constant
fraction of the nodes regardless of topology, so a chain of n nodes takes about log n iterations,
and converged components add no further cost. Neighbours are only aggregated, never collected into
lists or expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize, temporary_folder


def edges_by_shared_value(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges ``(a, b)`` connecting all nodes that share a non-null value.

    Each node is linked to the minimum node with that value, so n nodes need only n - 1 edges.
    """
    hubs = (
        df.groupBy(value_col)
        .agg(F.min(node_col).alias("b"), F.max(node_col).alias("_greatest"))
        .filter(col("b") != col("_greatest"))
    )
    joined_df = lookup_join(df, hubs, [value_col], "inner")
    return joined_df.select(col(node_col).alias("a"), "b").filter(col("a") != col("b"))


def connected_components(
    edges: DataFrame,
    choose_parents: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Return the ``component`` and its ``size`` for each ``node`` with an edge ``(a, b)`` to another.

    The component ID is its minimum node. Each iteration is materialized to shared storage, so
    losing an executor recomputes at most part of one iteration. ``choose_parents(edges, seed)``
    optionally overrides the step that assigns each ``node`` a connected ``parent`` to merge into.
    """
    choose_parents = choose_parents or _min_hash_neighbours
    with temporary_folder(edges.sparkSession) as scratch_dir:
        remaining_edges = materialize(_normalize_edges(edges), scratch_dir)
        parent_maps = []
        while not parent_maps or not remaining_edges.isEmpty():
            parent_maps.append(
                materialize(
                    choose_parents(remaining_edges, len(parent_maps)), scratch_dir
                )
            )
            remaining_edges = materialize(
                _contract_edges(remaining_edges, parent_maps[-1]), scratch_dir
            )
        roots = parent_maps.pop()
        for parents in reversed(parent_maps):
            roots = _resolve_parents(parents, roots)
        roots = materialize(roots)
    components = roots.groupBy("parent").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(roots, components, ["parent"]).select(
        "node", "component", "size"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(col("a") != col("b"))
    return valid_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    a_hash, b_hash = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(a_hash <= b_hash, col("a")).otherwise(col("b")).alias("parent"),
        least(a_hash, b_hash).alias("hash"),
    )
    return candidates.groupBy("node").agg(min_by("parent", "hash").alias("parent"))


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, parents.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
        )
    return _normalize_edges(edges.select("new_a", "new_b").toDF("a", "b"))


def _resolve_parents(parents: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each parent with its root from later iterations, if it has one."""
    joined_df = lookup_join(parents, roots.toDF("parent", "root"), ["parent"])
    return joined_df.select("node", coalesce("root", "parent").alias("parent"))
