"""Production monitoring queries: rules, alerts, feeds, latency and feedback."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.decisions import (
    forest_flag,
    has_valid_scores,
    hourly_threshold,
)
from flowwarden.functions.labels import class_name
from flowwarden.functions.measures import MACRO_METRICS
from flowwarden.operators import adaptive, detections, feedback, site_rules
from flowwarden.operators.cleaning import filter_finite_flows
from flowwarden.runtime import run_concurrently, get_output_dir
from flowwarden.sources.outcome_table import OutcomeTable
from flowwarden.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detections")


def _read_detections_and_verdicts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_detections(spark, data_dir), read_table(spark, data_dir, "verdicts")


def daily_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate model and signature alerts by date and severity."""
    return detections.daily_alerts(_read_detections(spark, data_dir))


def rule_override_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detection's matched signatures and its decision before and after rule overrides."""
    decisions = detections.with_signatures(
        _read_detections(spark, data_dir).where(has_valid_scores())
    )
    columns = (
        "detection_id",
        "model_decision",
        "rule_matches",
        "rule_override",
        "final_decision",
    )
    return decisions.select(*columns).distinct()


def configured_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows that match the site's declarative rules, and log any enabled but invalid rules."""
    rules = read_table(spark, data_dir, "detection_rules")
    for rule in site_rules.invalid_rules(rules).toLocalIterator():
        log.warning(
            "rule %s is enabled but cannot apply: %s", rule.rule_name, rule.problem
        )
    return site_rules.rule_hits(
        filter_finite_flows(read_table(spark, data_dir, "flows")), rules
    )


def hourly_threshold_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each detection using both the business-hours threshold profile and the static threshold."""
    hour = F.hour("scored_at")
    return detections.valid_detections(_read_detections(spark, data_dir)).select(
        "detection_id",
        hour.alias("hour_of_day"),
        hourly_threshold(hour).alias("threshold"),
        class_name(F.col("attack_prob") >= hourly_threshold(hour)).alias(
            "hourly_decision"
        ),
        class_name(forest_flag()).alias("static_decision"),
    )


def running_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count of predicted attacks per sensor and model."""
    return detections.running_counts(_read_detections(spark, data_dir))


def feed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attacks, random forest predictions, confidence and latency over each sensor's latest 200 detections."""
    return detections.feed_summary(
        detections.get_latest_detections(_read_detections(spark, data_dir))
    )


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of random forest confidence over each sensor's latest 200 detections."""
    return detections.confidence_bins(
        detections.get_latest_detections(_read_detections(spark, data_dir))
    )


def attack_indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest 20 decisions, oldest first."""
    return detections.attack_series(_read_detections(spark, data_dir))


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scoring latency statistics per sensor, including tail latency."""
    return detections.latency_statistics(_read_detections(spark, data_dir))


def monitoring_input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, non-finite, out-of-range and unmatched values in scores and feedback."""
    return feedback.count_invalid_inputs(
        *_read_detections_and_verdicts(spark, data_dir)
    )


def acceptance_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the deployed detector meets the acceptance criteria for quality and latency."""
    return feedback.check_acceptance_criteria(
        *_read_detections_and_verdicts(spark, data_dir)
    )


def rolling_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling metrics over each sensor's last 1,000 labelled detections after every verdict."""
    rolling_metrics = feedback.rolling_measures(
        feedback.outcomes(*_read_detections_and_verdicts(spark, data_dir))
    )
    return rolling_metrics.select(
        "verdict_id", "sensor_id", "n_window", *MACRO_METRICS, "degraded"
    )


def adaptive_threshold_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each sensor's threshold as it adapts to feedback to target a 2% false-positive rate."""
    outcomes = feedback.outcomes(*_read_detections_and_verdicts(spark, data_dir))
    return adaptive.threshold_trace(adaptive.run_segments(outcomes))


def labelled_outcomes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add detections and upsert verdicts into the outcome table, then return each detection's outcome."""
    table = OutcomeTable(spark, get_output_dir(spark, "outcomes"))
    raw_detections, verdicts = _read_detections_and_verdicts(spark, data_dir)
    run_concurrently(
        spark,
        lambda: table.add_detections(raw_detections),
        lambda: table.upsert_verdicts(verdicts),
    )
    return table.read()
