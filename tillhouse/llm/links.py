"""Connected components of a link graph, with most of the work done by task-local union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from tillhouse.operators.components import connected_components


def find_linked_components(
    links: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Compute the ``connected_components`` of the links ``(a, b)`` in far fewer iterations.

    In each iteration, a task buffers ``links_per_task`` links at a time and merges all the nodes
    they connect, whereas the default algorithm only merges direct neighbours.
    """

    def propose_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _find_local_components(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _find_local_components(pa.concat_batches(buffer))

    def choose_parents(edges: DataFrame, seed: int) -> DataFrame:
        hashed_df = edges.select(
            "a", "b", *(xxhash64(lit(seed), endpoint) for endpoint in "ab")
        )
        schema = edges.selectExpr(
            "a AS node", "b AS parent", "0L AS hash"
        ).schema.toNullable()
        candidates_df = hashed_df.coalesce(
            edges.count() // links_per_task + 1
        ).mapInArrow(propose_parents, schema)
        return candidates_df.groupBy("node").agg(
            min_by("parent", "hash").alias("parent")
        )

    return connected_components(links, choose_parents)


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. Every index points directly to the smallest index in its set."""
    while (unconnected := roots[left] != roots[right]).any():
        left = roots[left[unconnected]]
        right = roots[right[unconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _find_local_components(links: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the node with the smallest hash in its component within this batch."""
    endpoints = pa.concat_arrays(links.columns[:2])
    endpoint_hashes = pa.concat_arrays(links.columns[2:])
    hashes, first_indices, inverse = np.unique(
        endpoint_hashes, return_index=True, return_inverse=True
    )
    roots = union_pairs(np.arange(len(hashes)), *inverse.reshape(2, -1))
    columns = [
        endpoints.take(first_indices),
        endpoints.take(first_indices[roots]),
        hashes[roots],
    ]
    return pa.record_batch(columns, ["node", "parent", "hash"])
