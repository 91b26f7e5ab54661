"""Binary class balancing of cleaned training flows by oversampling or undersampling.

The neighbour-based methods measure distance on ``features``, so scale the flows first.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.config import SEED
from flowwarden.functions.numbers import uniform
from flowwarden.operators.joins import lookup_join
from flowwarden.operators.neighbours import farthest, nearest, nearest_others
from flowwarden.operators.ordered import with_running_values
from flowwarden.operators.sampling import class_counts
from flowwarden.runtime import broadcast_if_small, materialize, n_tasks

_COPIES_PER_ROW = 10_000


@dataclass(frozen=True)
class _Imbalance:
    """Flows split into minority and majority classes. ATTACK is the minority in a tie."""

    minority: DataFrame
    majority: DataFrame
    n_minority: int
    shortfall: int

    @classmethod
    def of(cls, flows: DataFrame, ratio: float = 1.0) -> "_Imbalance":
        if not 0 < ratio <= 1:
            raise ValueError(
                f"the ratio of minority to majority must lie in (0, 1], not {ratio}"
            )
        n_attacks, n_benign = class_counts(flows)
        is_minority = F.col("is_attack") == (n_attacks <= n_benign)
        n_minority, n_majority = sorted([n_attacks, n_benign])
        shortfall = max(int(n_majority * ratio) - n_minority, 0)
        return cls(
            flows.where(is_minority), flows.where(~is_minority), n_minority, shortfall
        )

    def draws(self, needs: int, seed: int) -> DataFrame:
        """Sample ``shortfall`` minority flows with replacement, returning a 1-based ``draw_no`` and ``flow_id``.

        The result is empty if there are fewer than ``needs`` minority flows.
        """
        n_samples = self.shortfall if self.n_minority >= needs else 0
        sampled_idx = (
            F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(self.n_minority, 1))) + 1
        )
        indexed_minority = with_running_values(
            self.minority.select("flow_id"), [], ["flow_id"], number="slot"
        )
        spark = self.minority.sparkSession
        return (
            spark.range(1, n_samples + 1, numPartitions=n_tasks(spark))
            .select(F.col("id").alias("draw_no"), sampled_idx.alias("slot"))
            .join(broadcast_if_small(indexed_minority, self.n_minority), "slot")
            .drop("slot")
        )


def random_oversample(
    flows: DataFrame, seed: int = SEED, ratio: float = 1.0
) -> DataFrame:
    """Randomly duplicate minority flows up to ``ratio`` of the majority count. Originals have ``copy_no`` 0."""
    classes = _Imbalance.of(flows, ratio)
    copy_counts = classes.draws(needs=1, seed=seed).groupBy("flow_id").count()
    sampled = classes.minority.join(
        broadcast_if_small(copy_counts, classes.n_minority), "flow_id"
    )
    chunk_starts = F.sequence(F.lit(1), F.col("count"), F.lit(_COPIES_PER_ROW))
    sampled = sampled.withColumn("first", F.explode(chunk_starts))
    if classes.shortfall > classes.n_minority * _COPIES_PER_ROW:
        sampled = sampled.repartition(n_tasks(flows.sparkSession))
    chunk_end = F.least(F.col("first") + _COPIES_PER_ROW - 1, F.col("count"))
    copy_no = F.explode(F.sequence("first", chunk_end).cast("array<int>"))
    copies = sampled.select(*flows.columns, copy_no.alias("copy_no"))
    return flows.withColumn("copy_no", F.lit(0)).unionByName(copies)


def smote(
    scaled_flows: DataFrame, k: int = 5, seed: int = SEED, ratio: float = 1.0
) -> DataFrame:
    """Generate synthetic flows by interpolating between a random minority flow and one of its ``k`` nearest neighbours.

    Enough are generated to bring the minority to ``ratio`` of the majority count.
    Based on Chawla et al., "SMOTE: Synthetic Minority Over-sampling Technique", 2002.
    """
    classes = _Imbalance.of(scaled_flows, ratio)
    vectors = materialize(classes.minority.select("flow_id", "is_attack", "features"))
    base_flows = nearest_others(vectors, k).select(
        "flow_id", F.col("neighbours.flow_id").alias("near")
    )
    base_flows = base_flows.join(
        vectors.withColumnRenamed("features", "base"), "flow_id"
    )
    neighbour_idx = uniform(seed, "neighbour", "draw_no") * F.size("near")
    pairs = (
        classes.draws(needs=2, seed=seed)
        .join(
            broadcast_if_small(base_flows, classes.n_minority, row_bytes=800), "flow_id"
        )
        .withColumn("neighbour_flow_id", F.get("near", neighbour_idx.cast("int")))
        .withColumn("gap", uniform(seed, "gap", "draw_no"))
    )
    neighbour_vectors = vectors.select(
        F.col("flow_id").alias("neighbour_flow_id"), "features"
    )
    interpolated = F.zip_with(
        "base", "features", lambda a, b: a + F.col("gap") * (b - a)
    )
    return lookup_join(
        materialize(pairs), neighbour_vectors, ["neighbour_flow_id"], "draw_no"
    ).select(
        F.col("draw_no").alias("synthetic_id"),
        F.col("flow_id").alias("base_flow_id"),
        "neighbour_flow_id",
        "gap",
        interpolated.alias("features"),
        "is_attack",
    )


def union_synthetic(scaled_flows: DataFrame, synthetic_flows: DataFrame) -> DataFrame:
    """Union original and synthetic flows into a balanced table. Each row has a ``flow_id`` or a ``synthetic_id``."""
    original_flows = scaled_flows.select("flow_id", "is_attack", "features")
    return original_flows.unionByName(synthetic_flows, allowMissingColumns=True)


def _mean_distance() -> Column:
    total = F.aggregate("neighbours.distance", F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size("neighbours"))


def near_miss_undersample(
    scaled_flows: DataFrame, version: int = 1, k: int = 3
) -> DataFrame:
    """Keep all minority flows and at most as many majority flows, selected by ``mean_distance`` to the minority.

    Version 1 keeps the majority flows closest to their ``k`` nearest minority flows, and version 2
    those closest to their ``k`` farthest. Version 3 takes each minority flow's ``k`` nearest majority
    flows as candidates and keeps the most distant ones. Based on Mani and Zhang, "kNN Approach to
    Unbalanced Data Distributions", 2003.
    """
    if version not in (1, 2, 3):
        raise ValueError(f"NearMiss has the versions 1, 2 and 3, not {version}")
    classes = _Imbalance.of(
        materialize(scaled_flows.select("flow_id", "is_attack", "features"))
    )
    candidates = classes.majority
    if version == 3:
        neighbours = nearest(classes.minority, classes.majority, k)
        neighbours = neighbours.select(
            F.explode("neighbours.flow_id").alias("flow_id")
        ).distinct()
        candidate_ids = broadcast_if_small(neighbours, k * classes.n_minority)
        candidates = candidates.join(candidate_ids, "flow_id", "left_semi")

    distances = (farthest if version == 2 else nearest)(candidates, classes.minority, k)
    distances = distances.select(
        "flow_id", "is_attack", _mean_distance().alias("mean_distance")
    )
    rounded_distance = F.round("mean_distance", 9)
    sort_keys = [
        rounded_distance.desc() if version == 3 else rounded_distance,
        "flow_id",
    ]
    majority_sample = with_running_values(
        materialize(distances), [], sort_keys, number="place"
    )
    majority_sample = majority_sample.where(F.col("place") <= classes.n_minority).drop(
        "place"
    )
    minority = classes.minority.select("flow_id", "is_attack")
    return majority_sample.unionByName(minority, allowMissingColumns=True)
