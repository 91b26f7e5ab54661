"""A single streaming job that scores flows and monitors each sensor's feed, quality and drift."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.decisions import ensemble_or_flag
from flowwarden.functions.measures import cell_counts
from flowwarden.functions.signatures import SignatureSet
from flowwarden.models.detectors import Detectors
from flowwarden.operators.cleaning import (
    filter_finite_flows,
    has_finite_features,
    with_binary_labels,
)
from flowwarden.operators.detections import (
    ALERT_SCHEMA,
    FEED_SIZE,
    feed_summary,
    flow_alerts,
    to_detections,
)
from flowwarden.operators.drift import DriftBaseline, DriftLimits
from flowwarden.operators.feedback import (
    DEGRADED_F1_THRESHOLD,
    QUALITY_WINDOW,
    is_degraded,
    quality_measures,
)
from flowwarden.runtime import run_concurrently, materialize, spread
from flowwarden.schema import FEATURES, TABLES
from flowwarden.sources.storage import AppendOnlyTable, StateTable
from flowwarden.sources.tables import table_path
from flowwarden.streaming.base import SensorWindows, StreamJob, get_affected_buckets
from flowwarden.streaming.drift import DRIFT_WINDOW, DriftMonitor
from flowwarden.streaming.feeds import LatestFeed

_FLOW_COLUMNS = ("sensor_id", "flow_id", "captured_at")
_OUTCOME_SCHEMA = "sensor_id bigint, flow_id bigint, captured_at timestamp_ntz, is_attack boolean, alerted boolean"
_STATUS_SCHEMA = (
    "sensor_id bigint, n_scored bigint, n_total bigint, n_attacks bigint, n_benign bigint, attack_pct double,"
    " avg_confidence double, avg_latency_ms double, macro_precision double, macro_recall double, macro_f1 double,"
    " degraded boolean, has_drift boolean, flagged_features array<string>, n_flagged_psi int, n_flagged_shift int,"
    " top_psi double"
)


@dataclass(frozen=True)
class MonitorLimits(DriftLimits):
    """Drift thresholds, per-sensor window sizes and the macro F1 degradation threshold."""

    feed_size: int = FEED_SIZE
    quality_window: int = QUALITY_WINDOW
    drift_window: int = DRIFT_WINDOW
    degraded_below: float = DEGRADED_F1_THRESHOLD


class MonitoredScoring(StreamJob):
    """Scores flows, writes ``detections`` and ``alerts``, and publishes each sensor's status after every batch.

    The job's folder can be used as the data folder for the monitoring queries. Flows that cannot be
    scored are written to ``quarantine``. Quality metrics are computed on labelled flows only.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        detectors: Detectors,
        baseline: DriftBaseline,
        limits: MonitorLimits = MonitorLimits(),
    ):
        super().__init__(spark, folder)
        self.detectors = detectors
        self.limits = limits
        self.detections = AppendOnlyTable(
            spark, table_path(folder, "detections"), TABLES["detections"]
        )
        self.alerts = AppendOnlyTable(spark, f"{folder}/alerts", ALERT_SCHEMA)
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", TABLES["flows"]
        )
        self.feed = LatestFeed(spark, f"{folder}/feed", limits.feed_size)
        self.drift = DriftMonitor(
            spark, f"{folder}/drift", baseline, limits.drift_window, limits
        )
        self._judged = SensorWindows(
            spark,
            f"{folder}/quality",
            _OUTCOME_SCHEMA,
            "captured_at",
            "flow_id",
            limits.quality_window,
        )
        self._status = StateTable(
            spark, f"{folder}/status", _STATUS_SCHEMA, "sensor_id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        scored = materialize(
            self.detectors.score(
                spread(filter_finite_flows(batch_df).drop(*FEATURES)), timed=True
            )
        )
        buckets = get_affected_buckets(scored)
        detections = to_detections(scored)
        outcomes = with_binary_labels(scored).select(
            *_FLOW_COLUMNS, "is_attack", ensemble_or_flag().alias("alerted")
        )
        feed, drift, *_ = run_concurrently(
            self.spark,
            lambda: self.feed.windows.update(self.feed.prepare(detections), batch_id),
            lambda: self.drift.update(
                scored.select(*_FLOW_COLUMNS, "features"), batch_id
            ),
            lambda: self._judged.update(outcomes, batch_id),
            lambda: self.detections.append(detections, batch_id),
            lambda: self.alerts.append(flow_alerts(scored, SignatureSet(())), batch_id),
            lambda: self.quarantine.append(
                batch_df.where(~has_finite_features()), batch_id
            ),
        )
        counts = (
            self._status.read(batch_id, buckets)
            .select("sensor_id", "n_scored")
            .union(scored.select("sensor_id", F.lit(1)))
            .groupBy("sensor_id")
            .agg(F.sum("n_scored").alias("n_scored"))
        )
        confusion_counts = cell_counts(F.col("is_attack"), F.col("alerted"))
        quality = (
            self._judged.read(batch_id + 1, buckets)
            .groupBy("sensor_id")
            .agg(*confusion_counts)
        )
        summaries = feed_summary(feed), quality.withColumns(quality_measures()), drift
        status = reduce(
            lambda acc, df: acc.join(df, "sensor_id", "left"), summaries, counts
        )
        status = status.fillna(
            {"has_drift": False, "n_flagged_psi": 0, "n_flagged_shift": 0}
        )
        self._status.publish(
            status.withColumn("degraded", is_degraded(self.limits.degraded_below)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._status.read()
