"""Streaming jobs for logged detections: live feeds, alert queues and hourly alert counts."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwarden.functions.clock import hour_start
from flowwarden.functions.decisions import (
    ensemble_or_flag,
    has_valid_scores,
    prediction_columns,
    severity,
)
from flowwarden.functions.numbers import is_finite
from flowwarden.operators.detections import FEED_SIZE, feed_columns, to_alerts
from flowwarden.runtime import materialize
from flowwarden.sources.storage import StateTable
from flowwarden.streaming.base import SensorWindows, StreamJob

QUEUE_SIZE = 500

_DETECTION_SCHEMA = (
    "sensor_id bigint, detection_id bigint, scored_at timestamp_ntz, attack_prob double,"
    " if_score double, latency_ms double"
)
_DETECTION_COLUMNS = (
    "sensor_id",
    "detection_id",
    "scored_at",
    "attack_prob",
    "if_score",
    "latency_ms",
)


class LatestFeed(StreamJob):
    """Maintains each sensor's latest detections."""

    def __init__(self, spark: SparkSession, folder: str, size: int = FEED_SIZE):
        super().__init__(spark, folder)
        self.windows = SensorWindows(
            spark, folder, _DETECTION_SCHEMA, "scored_at", "detection_id", size
        )

    def prepare(self, detections: DataFrame) -> DataFrame:
        return detections.where(has_valid_scores()).select(*_DETECTION_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.update(batch_df, batch_id)

    def reset(self, sensor_ids: Collection[int] | None = None) -> None:
        """Clear the feeds of the given sensors (default: all). Safe to call while the stream is running."""
        self.windows.reset(sensor_ids)

    def result(self) -> DataFrame:
        feed = self.windows.read().withColumns(feed_columns("scored_at"))
        return feed.select(
            "sensor_id",
            F.col("position").alias("feed_position"),
            "detection_id",
            "clock_time",
            "final_decision",
            "rf_prediction",
            "rf_confidence",
            "attack_prob",
            "if_prediction",
            "if_score",
            F.when(is_finite("latency_ms"), F.col("latency_ms")).alias("latency_ms"),
        )


class AlertQueue(LatestFeed):
    """Maintains each sensor's latest alerts, classified by severity."""

    def __init__(self, spark: SparkSession, folder: str, size: int = QUEUE_SIZE):
        super().__init__(spark, folder, size)

    def prepare(self, detections: DataFrame) -> DataFrame:
        return super().prepare(detections.where(ensemble_or_flag()))

    def result(self) -> DataFrame:
        alerts = to_alerts(
            self.windows.read().withColumns(prediction_columns()),
            "detection_id",
            "scored_at",
        )
        return alerts.select(
            "sensor_id",
            F.col("position").alias("queue_position"),
            "alert_id",
            "ts_human",
            "severity",
            F.count("*")
            .over(Window.partitionBy("sensor_id", "severity"))
            .alias("n_same_severity"),
        )


class HourlyAlertCounts(StreamJob):
    """Counts alerts by severity per hour of event time; late alerts update the hour they were scored in."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = StateTable(
            spark,
            f"{folder}/counts",
            "hour_start timestamp_ntz, severity string, n_alerts bigint, max_attack_prob double",
        )

    def prepare(self, detections: DataFrame) -> DataFrame:
        alerts = detections.where(has_valid_scores() & ensemble_or_flag()).select(
            *_DETECTION_COLUMNS
        )
        deduplicated_alerts = alerts.dropDuplicates(["detection_id"])
        return deduplicated_alerts.select(
            hour_start("scored_at"), severity(), F.lit(1), "attack_prob"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        totals = (
            self.counts.read(before=batch_id)
            .union(materialize(batch_df))
            .groupBy("hour_start", "severity")
            .agg(
                F.sum("n_alerts").alias("n_alerts"),
                F.max("max_attack_prob").alias("max_attack_prob"),
            )
        )
        self.counts.publish(totals, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()
