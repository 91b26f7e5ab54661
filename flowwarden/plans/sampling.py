"""Queries that split, sample and balance the flows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.config import SEED, TEST_DAYS, TRAIN_DAYS
from flowwarden.functions.labels import class_name
from flowwarden.jobs.preparation import oversample
from flowwarden.operators import balancing, sampling
from flowwarden.operators.features import Scaler
from flowwarden.operators.neighbours import nearest_others
from flowwarden.plans.inputs import read_clean_flows, scan_clean_flows
from flowwarden.runtime import run_concurrently, materialize, get_output_dir
from flowwarden.sources.storage import SnapshotTable


def _select_sampling_columns(clean_flows: DataFrame) -> DataFrame:
    """Materialize only the sampling columns so that later passes do not rescan the features."""
    return materialize(
        clean_flows.select("flow_id", "is_attack", "binary_label", "capture_day")
    )


def _scaled_train(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_clean_flows(spark, data_dir, TRAIN_DAYS)
    return Scaler.fit(train).apply(train)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a random 80/20 train/test split with exact proportions in each class."""
    flows = sampling.with_holdout(
        _select_sampling_columns(scan_clean_flows(spark, data_dir))
    )
    split_name = (
        F.when(F.col("held_out"), "test").otherwise("train").alias("split_name")
    )
    split_assignments = flows.select("flow_id", "binary_label", split_name)
    return SnapshotTable(spark, get_output_dir(spark, "split")).publish(
        split_assignments
    )


def stratified_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 300,000 training flows, preserving class proportions."""
    sample = sampling.proportional_sample(
        _select_sampling_columns(scan_clean_flows(spark, data_dir, TRAIN_DAYS))
    )
    return sample.select("flow_id", "binary_label", "capture_day")


def class_quota_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balanced, attack-boosted and uniform samples of test flows for analyst review."""
    test = _select_sampling_columns(scan_clean_flows(spark, data_dir, TEST_DAYS))
    samplers = {
        "balanced": lambda: sampling.quota_sample(test, 500, 500, SEED),
        "boosted": lambda: sampling.boosted_sample(test, 300, seed=SEED + 1),
        "uniform": lambda: sampling.uniform_sample(test, 200, SEED + 2),
    }
    samples = [
        sample.select(
            F.lit(name).alias("sample_name"), "flow_id", "binary_label", "capture_day"
        )
        for name, sample in zip(samplers, run_concurrently(spark, *samplers.values()))
    ]
    return reduce(DataFrame.union, samples)


def random_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training flows by randomly oversampling the minority class."""
    train = read_clean_flows(spark, data_dir, TRAIN_DAYS)
    return oversample(train, get_output_dir(spark, "oversampled")).drop("features")


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a SMOTE-balanced training table and return its synthetic minority flows."""
    train = _scaled_train(spark, data_dir)
    balanced = balancing.union_synthetic(train, balancing.smote(train))
    snapshot = SnapshotTable(spark, get_output_dir(spark, "smote")).publish(balanced)
    return snapshot.where("synthetic_id IS NOT NULL").select(
        "synthetic_id", "base_flow_id", "neighbour_flow_id", "gap", "features"
    )


def _near_miss(spark: SparkSession, data_dir: str, version: int) -> DataFrame:
    return balancing.near_miss_undersample(
        _scaled_train(spark, data_dir), version
    ).select(
        "flow_id", class_name(F.col("is_attack")).alias("binary_label"), "mean_distance"
    )


def nearmiss_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance classes with NearMiss-1: keep the majority flows closest to their nearest minority flows."""
    return _near_miss(spark, data_dir, 1).drop("mean_distance")


def nearmiss_farthest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance classes with NearMiss-2: keep the majority flows closest to their farthest minority flows."""
    return _near_miss(spark, data_dir, 2)


def nearmiss_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample with NearMiss-3: keep minority flows and the most distant of their majority neighbours."""
    return _near_miss(spark, data_dir, 3).drop("mean_distance")


def attack_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each training attack's five exact nearest neighbours among the other attacks."""
    attacks = _scaled_train(spark, data_dir).where("is_attack")
    return (
        nearest_others(
            materialize(attacks.select("flow_id", "is_attack", "features")), k=5
        )
        .select("flow_id", F.posexplode("neighbours").alias("index", "neighbour"))
        .select(
            "flow_id",
            (F.col("index") + 1).alias("rank_no"),
            F.col("neighbour.flow_id").alias("neighbour_flow_id"),
            "neighbour.distance",
        )
    )
