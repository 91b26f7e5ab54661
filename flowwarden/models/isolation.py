"""Isolation forest (Liu, Ting and Zhou, 2008), which Spark ML does not provide.

Anomalous flows take fewer random splits to isolate than normal ones. Each tree needs only a small
random sample, so training filters the flows and fits each tree on one small group.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.config import SEED
from flowwarden.errors import EmptyInputError
from flowwarden.functions.numbers import uniform
from flowwarden.functions.vectors import to_matrix
from flowwarden.models.trees import Forest, pack_nodes, with_leaf_means
from flowwarden.operators.quantiles import exact_quantiles
from flowwarden.runtime import materialize
from flowwarden.schema import NODES_TYPE

ROWS_PER_TREE = 256


def _expected_path_length(n_rows: int) -> float:
    """Return the average number of additional random splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return n_rows - 1.0
    return 2 * (math.log(n_rows - 1) + np.euler_gamma - (n_rows - 1) / n_rows)


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> pa.ListArray:
    max_depth = math.ceil(math.log2(len(sample)))
    expected_depth = _expected_path_length(len(sample))
    queue, nodes = [(sample, 0)], []
    for rows, depth in queue:
        low, high = rows.min(axis=0), rows.max(axis=0)
        candidates = np.flatnonzero(low < high)
        feature, threshold = -1, 0.0
        if depth < max_depth and len(candidates):
            feature = candidates[rng.integers(len(candidates))]
            threshold = min(
                rng.uniform(low[feature], high[feature]),
                np.nextafter(high[feature], -np.inf),
            )
            goes_left = rows[:, feature] <= threshold
            queue += [(rows[goes_left], depth + 1), (rows[~goes_left], depth + 1)]
        path_length = (
            (depth + _expected_path_length(len(rows))) / expected_depth
            if expected_depth
            else 1.0
        )
        nodes.append((feature, threshold, len(rows), path_length))
    return pack_nodes(*map(np.array, zip(*nodes)))


def fit_isolation_forest(
    benign_flows: DataFrame, n_trees: int = 100, seed: int = SEED
) -> Forest:
    """Fit an isolation forest on ``benign_flows``. Leaves hold the normalised path length."""
    n_flows = benign_flows.count()
    if n_flows == 0:
        raise EmptyInputError(
            "there are no benign flows to train an isolation forest on"
        )

    def grow_tree(key: tuple[pa.Scalar, ...], candidates: pa.Table) -> pa.Table:
        sample = to_matrix(candidates.sort_by("ticket")["features"][:ROWS_PER_TREE])
        rng = np.random.default_rng([seed, key[0].as_py()])
        return pa.table({"tree_id": key, "nodes": _grow_tree(sample, rng)})

    # All trees share one random pool, from which each receives about twice the rows it needs.
    pool_size = min(n_flows, max(n_trees, 4) * ROWS_PER_TREE)
    tree_ids = F.sequence(F.lit(0), F.lit(n_trees - 1)).cast("array<bigint>")
    trees = (
        benign_flows.where(uniform(seed, "pool", "flow_id") < pool_size / n_flows)
        .select("flow_id", "features", F.explode(tree_ids).alias("tree_id"))
        .withColumn("ticket", uniform(seed, "tree", "flow_id", "tree_id"))
        .where(F.col("ticket") < 2 * ROWS_PER_TREE / pool_size)
        .groupBy("tree_id")
        .applyInArrow(grow_tree, f"tree_id bigint, nodes {NODES_TYPE}")
    )
    return Forest(materialize(trees))


def anomaly_score(offset: float = 0.0) -> Column:
    """Compute the anomaly score from the mean ``path_length``. With a fitted ``offset``, negative is anomalous."""
    return -F.pow(2.0, -F.col("path_length")) - offset


def with_path_length(flows: DataFrame, forest: Forest) -> DataFrame:
    """Add each flow's mean normalised ``path_length``."""
    return with_leaf_means(flows, {"path_length": forest})


def score_offsets(
    benign_flows: DataFrame, contaminations: Sequence[float]
) -> list[float]:
    """Return the offsets that flag the given fractions of ``benign_flows``, based on their ``path_length``."""
    scores = benign_flows.select(
        F.lit("normal").alias("flows"), anomaly_score().alias("value")
    )
    # Scores lie between -1 and 0, so narrow equal-width buckets leave few values to sort exactly.
    quantiles = exact_quantiles(
        materialize(scores),
        ["flows"],
        contaminations,
        lambda value: F.floor(value * 2**15),
    )
    return quantiles.first().quantiles
