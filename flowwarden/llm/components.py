"""Connected components of a graph represented as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.operators.joins import lookup_join
from flowwarden.runtime import materialize, materialize_and_count

EDGES_PER_TASK = 1_000_000


def connected_components(
    df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (``node``, ``root``) for each non-root node, where ``root`` is the smallest id in its component.

    ``df`` is an edge list with two columns of node ids. Each task first reduces a bounded partition
    to star graphs. Each iteration then applies small-star and large-star (Kiveris et al., 2014)
    across partitions, so a path of n nodes takes about log n iterations and the edge count never
    grows. Minima are pre-aggregated and high-degree nodes are salted, so no task has to hold all
    neighbours of a node.
    """
    df, n_edges = materialize_and_count(df.toDF("node", "root"))
    if not n_edges:
        return df
    edges = materialize(
        df.repartition(math.ceil(n_edges / edges_per_task)).mapInArrow(
            _find_local_components, df.schema
        )
    )
    while True:
        min_neighbours = materialize(
            edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        # Small-star: keep each node's edge to its minimum neighbour and attach its other smaller neighbours there.
        is_non_minimum = F.col("root") != F.col("lowest")
        small_star_edges = lookup_join(
            edges, min_neighbours, ["node"], "root", n_keys=n_edges
        ).select(
            F.when(is_non_minimum, F.col("root"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("lowest").alias("root"),
            is_non_minimum.alias("moved"),
        )
        # Large-star: replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller still.
        large_star_edges = (
            lookup_join(
                small_star_edges,
                min_neighbours.withColumnRenamed("node", "root"),
                ["root"],
                "node",
                "left",
                n_edges,
            )
            .groupBy("node", F.coalesce("lowest", "root").alias("root"))
            .agg(F.bool_or(F.col("moved") | F.col("lowest").isNotNull()).alias("moved"))
        )
        edges, n_edges, n_changed = materialize_and_count(
            large_star_edges, F.col("moved")
        )
        if not n_changed:
            return edges.drop("moved")


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each non-root node to the smallest node reachable within its partition."""
    if not (batches := list(batches)):
        return
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in pa.concat_batches(batches)],
        return_inverse=True,
    )
    root = np.arange(len(nodes))
    while (
        endpoints := root[endpoints[:, root[endpoints[0]] != root[endpoints[1]]]]
    ).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})
