"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is polylogarithmic in the node count rather than linear in the graph diameter, and the
edge count never grows. Between iterations, each task contracts the edges in its own partition,
which acts as a map-side combine and eliminates most iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.execution import written
from landfall.operators.joins import prepare_lookup, materialize_with_size

BYTES_PER_CONTRACTION = 32 * 1024 * 1024
# Number of Arrow batches contracted together. Bounds a task's memory usage.
_BATCHES_PER_CONTRACTION = 256


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two bigint columns. Roots, including isolated nodes, get no output row.
    """
    links = edges.toDF("node", "root").filter(F.col("node") != F.col("root"))
    while True:
        links, size_bytes = materialize_with_size(links)
        # Larger partitions contract more edges locally; a small graph needs only this step.
        n_partitions = max(1, math.ceil(size_bytes / BYTES_PER_CONTRACTION))
        links = written(
            links.coalesce(n_partitions).mapInArrow(
                _contract_edges, "node bigint, root bigint"
            )
        )
        if _is_star_forest(links.coalesce(n_partitions)):
            return links
        links = _small_star(_large_star(links)).distinct()


def _reverse_edges(links: DataFrame) -> DataFrame:
    return links.select(F.col("root").alias("node"), F.col("node").alias("root"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour."""
    parents = _reverse_edges(links).groupBy("root").agg(F.min("node").alias("smallest"))
    joined = links.join(prepare_lookup(parents), "root", "left")
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("smallest"))
    source = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = links.join(prepare_lookup(min_neighbours), "node")
    return joined.select(source.alias("node"), F.col("smallest").alias("root"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    endpoints = links.withColumn("upward", F.lit(True)).union(
        _reverse_edges(links).withColumn("upward", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("upward").alias("upward"), F.count("*").alias("n")
    )
    return degrees.filter(F.col("upward") & (F.col("n") > 1)).isEmpty()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Use union-find to link each node directly to the smallest node in its local component."""
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        table = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([column.to_numpy() for column in table.columns])
        nodes, indices = np.unique(endpoints, return_inverse=True)
        left, right = np.split(indices, 2)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            left, right = root[left], root[right]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
        is_non_root = nodes != nodes[root]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[root][is_non_root]}
        )
