"""Queries that measure feature drift between the training and test days."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.config import TEST_DAYS, TRAIN_DAYS, WEEKDAYS
from flowwarden.operators import drift
from flowwarden.operators.cleaning import on_days
from flowwarden.plans.inputs import read_clean_flows, scan_clean_flows


def mean_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean shift and classify it as OK, WARNING or ALERT."""
    return drift.mean_shift(
        scan_clean_flows(spark, data_dir, WEEKDAYS), is_live=on_days(TEST_DAYS)
    )


def psi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index and classify it as STABLE, MODERATE or SIGNIFICANT."""
    flows = read_clean_flows(spark, data_dir, WEEKDAYS)
    baseline = drift.DriftBaseline.fit(flows.where(on_days(TRAIN_DAYS)))
    return baseline.compare(flows.where(on_days(TEST_DAYS))).select(
        "feature", "psi", "status"
    )


def kl_divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kullback-Leibler divergence KL(training || live) for each feature."""
    return drift.kl_divergence(
        read_clean_flows(spark, data_dir, WEEKDAYS), is_live=on_days(TEST_DAYS)
    )
