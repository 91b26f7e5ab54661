"""Data profiling queries run on the flows before modelling."""

import logging

from pyspark.sql import DataFrame, SparkSession

from flowwarden.operators import profile
from flowwarden.operators.cleaning import split_by_day
from flowwarden.plans.inputs import scan_clean_flows
from flowwarden.runtime import materialize
from flowwarden.sources.tables import read_table

log = logging.getLogger(__name__)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and infinite values per feature, before cleaning."""
    return profile.missing_values(read_table(spark, data_dir, "flows"))


def per_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, rows dropped by cleaning and attack percentage per capture day."""
    return profile.cleaning_summary(read_table(spark, data_dir, "flows"))


def class_balance_and_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts, imbalance ratio and class weights for the train and test splits."""
    return profile.class_balance(split_by_day(scan_clean_flows(spark, data_dir)))


def attack_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows per attack type, flagging rare types and labels outside the taxonomy."""
    return profile.attack_types(scan_clean_flows(spark, data_dir))


def feature_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean, standard deviation, min and max for attack and benign flows."""
    return profile.feature_summary(scan_clean_flows(spark, data_dir))


def label_correlation_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by absolute correlation with the attack label."""
    return profile.label_correlation(scan_clean_flows(spark, data_dir))


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count train and test flows per calendar date and log whether any date is in both splits."""
    date_counts = materialize(
        profile.dates_by_split(split_by_day(scan_clean_flows(spark, data_dir)))
    )
    passed, overlapping_dates = profile.summarize_leakage(date_counts).first()
    if passed:
        log.info("leakage audit passed")
    else:
        log.warning(
            "leakage audit failed on %s", ", ".join(map(str, overlapping_dates))
        )
    return date_counts
