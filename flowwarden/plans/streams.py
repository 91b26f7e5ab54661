"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.config import TRAIN_DAYS
from flowwarden.models.detectors import Detectors, load_catalog
from flowwarden.operators.cleaning import on_days, prepare_working_set
from flowwarden.operators.drift import DriftBaseline
from flowwarden.plans.inputs import read_flows
from flowwarden.runtime import get_output_dir
from flowwarden.sources.tables import stream_table
from flowwarden.streaming import drift, feedback, feeds, ingest, monitoring, scoring


def stream_capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest capture files as they arrive and count each file's stored rows and attacks."""
    _, headers = load_catalog(spark, data_dir)
    job = ingest.CaptureIngest(spark, get_output_dir(spark, "curated"), headers)
    return job.catch_up(stream_table(spark, data_dir, "capture_files"))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score single-flow JSON requests as they arrive."""
    detectors = Detectors.load(spark, data_dir)
    job = scoring.RequestScoring(spark, get_output_dir(spark, "requests"), detectors)
    return job.catch_up(stream_table(spark, data_dir, "score_requests"))


def stream_detect_and_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming flows with both detectors, apply signature rules and emit alerts with a severity."""
    detectors = Detectors.load(spark, data_dir)
    job = scoring.LiveDetection(spark, get_output_dir(spark, "detection"), detectors)
    return job.catch_up(stream_table(spark, data_dir, "flows")).select(
        "flow_id",
        "alert_id",
        "sensor_id",
        "captured_at",
        "attack_prob",
        "if_score",
        "rule_matches",
        "severity",
    )


def stream_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running confusion matrix counts for the saved detectors on the labelled test days."""
    detectors = Detectors.load(spark, data_dir)
    job = scoring.OutcomeCounts(spark, get_output_dir(spark, "counts"), detectors)
    return job.catch_up(stream_table(spark, data_dir, "flows"))


def stream_latest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live feed of the latest 200 scoring results per sensor."""
    job = feeds.LatestFeed(spark, get_output_dir(spark, "feed"))
    return job.catch_up(stream_table(spark, data_dir, "detections"))


def stream_alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a queue of the latest 500 alerts per sensor, with their severity."""
    job = feeds.AlertQueue(spark, get_output_dir(spark, "queue"))
    return job.catch_up(stream_table(spark, data_dir, "detections"))


def stream_hourly_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by severity and event-time hour, handling late and duplicate events."""
    job = feeds.HourlyAlertCounts(spark, get_output_dir(spark, "counts"))
    return job.catch_up(stream_table(spark, data_dir, "detections"))


def _fit_drift_baseline(spark: SparkSession, data_dir: str) -> DriftBaseline:
    return DriftBaseline.fit(
        prepare_working_set(read_flows(spark, data_dir), TRAIN_DAYS, labelled=False)
    )


def _stream_live_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "flows").where(~on_days(TRAIN_DAYS))


def _run_drift_job(spark: SparkSession, data_dir: str, job_type):
    job = job_type(
        spark, get_output_dir(spark, "drift"), _fit_drift_baseline(spark, data_dir)
    )
    job.start(_stream_live_flows(spark, data_dir)).awaitTermination()
    return job


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sensor's latest 500 flows against the training baseline and list drifted features."""
    return _run_drift_job(spark, data_dir, drift.DriftMonitor).result()


def stream_sensor_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-feature population stability index (PSI) and mean shift for each sensor's latest 500 flows."""
    return _run_drift_job(spark, data_dir, drift.DriftMonitor).feature_reports()


def stream_hourly_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature PSI for each hour with at least 50 flows."""
    return _run_drift_job(spark, data_dir, drift.HourlyDrift).result()


def stream_score_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score flows outside the training days and summarise feed, quality and drift metrics per sensor."""
    detectors = Detectors.load(spark, data_dir)
    baseline = _fit_drift_baseline(spark, data_dir)
    job = monitoring.MonitoredScoring(
        spark, get_output_dir(spark, "monitoring"), detectors, baseline
    )
    return job.catch_up(_stream_live_flows(spark, data_dir)).selectExpr(
        "sensor_id",
        "n_scored",
        "n_attacks AS feed_attacks",
        "macro_f1",
        "degraded",
        "n_flagged_shift AS n_shifted",
    )


def _run_feedback_job(spark: SparkSession, data_dir: str, job_type) -> DataFrame:
    job = job_type(spark, get_output_dir(spark, "feedback"))
    return job.catch_up(
        *(stream_table(spark, data_dir, name) for name in ("detections", "verdicts"))
    )


def stream_verdict_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the detection and verdict streams, matching verdicts given within 24 hours of scoring."""
    return _run_feedback_job(spark, data_dir, feedback.VerdictMatching)


def stream_quality_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rolling quality metrics and the number of degradation alerts per sensor."""
    return _run_feedback_job(spark, data_dir, feedback.QualityTracker)


def stream_adaptive_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's adaptive decision threshold after processing all available feedback."""
    return _run_feedback_job(spark, data_dir, feedback.AdaptiveThresholds)


def stream_metric_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quality snapshot for each hour from the metric history."""
    return _run_feedback_job(spark, data_dir, feedback.MetricSnapshots)
