"""Connected components of a graph stored as an edge list of 64-bit node ids, ``a`` and ``b``."""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tabulark.storage import stage

_EDGES_PER_FOREST = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in ``edges`` with its ``component``, identified by a representative node id.

    Randomised contraction (Bögeholz, Brand and Todor 2020): each node is replaced by the minimum of itself and its
    neighbours in a pseudo-random order, until no edges remain. This takes O(log n) iterations, even on long chains.
    Representatives use map-side aggregation, and both join sides are materialized so Spark can split skewed hub keys.
    """
    edges, mappings = stage(edges.distinct()), []
    for iteration in count():
        endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
        a_rank, b_rank = (xxhash64(lit(iteration), col_name) for col_name in "ab")
        representative = min_by(
            when(a_rank < b_rank, col("a")).otherwise(col("b")), least(a_rank, b_rank)
        )
        mappings.append(
            stage(endpoints.groupBy("node").agg(representative.alias("component")))
        )
        relabelled = edges.join(mappings[-1].toDF("a", "new_a"), "a").join(
            mappings[-1].toDF("b", "new_b"), "b"
        )
        canonical = relabelled.select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        edges = stage(canonical.filter(col("a") != col("b")).distinct())
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "later"), "component", "left")
        labels = joined.select(
            "node", coalesce("later", "component").alias("component")
        )
    return labels


def spanning_forests(edge_batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Reduce a task's edges, given as ``(2, n)`` arrays, to spanning forests with the same connectivity."""
    buffer, n_buffered = [], 0
    for batch in edge_batches:
        buffer.append(_spanning_forest(batch))
        n_buffered += buffer[-1].shape[1]
        if n_buffered >= _EDGES_PER_FOREST:
            yield _spanning_forest(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _spanning_forest(np.hstack(buffer))


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return edges that connect each node directly to the smallest node id in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes[roots], nodes])[:, nodes[roots] != nodes]
