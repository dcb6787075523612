"""Connected components over a distributed edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from plaintscope.llm.frames import look_up, store
from plaintscope.sources.scratch import Scratch


def connected_components(
    edges: DataFrame, scratch: Scratch, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node id in its connected component.

    `edges` must have two integer columns. Each task contracts its own partition, then large-star and
    small-star steps merge components across partitions in at most a polylogarithmic number of rounds
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Each round is checkpointed
    to `scratch`.
    """
    edges = store(edges.toDF("node", "root"), scratch)
    while True:
        partitioned = edges.repartition(edges.count() // links_per_task + 1)
        edges = store(
            partitioned.mapInArrow(_contract_edges, "node long, root long"), scratch
        )
        if _is_star_forest(edges):
            return edges
        edges = store(_small_star(store(_large_star(edges), scratch)), scratch)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one edge from each non-root node to the smallest node in its partition-local component."""
    edge_arrays = [
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("node", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return degrees.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    neighbours = _symmetrize_edges(edges)
    minima = neighbours.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("root")
    )
    larger = neighbours.filter(col("neighbour") > col("node"))
    return (
        look_up(larger, minima, "node", "neighbour")
        .select(col("neighbour").alias("node"), "root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    minima = edges.groupBy("node").agg(F.min("root").alias("least"))
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        look_up(edges, minima, "node", "root")
        .select(source.alias("node"), col("least").alias("root"))
        .distinct()
    )
