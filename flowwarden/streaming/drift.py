"""Streaming jobs that monitor incoming flows for drift from the training distribution."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.clock import hour_start
from flowwarden.operators.cleaning import filter_finite_flows
from flowwarden.operators.drift import DriftBaseline, DriftLimits, drift_verdicts
from flowwarden.runtime import materialize
from flowwarden.sources.storage import AppendOnlyTable, StateTable
from flowwarden.streaming.base import SensorWindows, StreamJob

DRIFT_WINDOW = 500


class DriftMonitor(StreamJob):
    """Maintains per-feature drift reports and a drift verdict over each sensor's latest flows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: DriftBaseline,
        size: int = DRIFT_WINDOW,
        limits: DriftLimits = DriftLimits(),
    ):
        super().__init__(spark, folder)
        self.baseline = baseline
        self.limits = limits
        schema = "sensor_id bigint, flow_id bigint, captured_at timestamp_ntz, features array<double>"
        self._windows = SensorWindows(
            spark, folder, schema, "captured_at", "flow_id", size
        )
        self._reports = StateTable(
            spark,
            f"{folder}/reports",
            "sensor_id bigint, feature string, n_flows bigint, psi double, status string,"
            " ref_mean double, live_mean double, abs_shift double, rel_shift double,"
            " shift_status string, batch_id bigint",
            "sensor_id",
        )

    def prepare(self, flows: DataFrame) -> DataFrame:
        return filter_finite_flows(flows).select(
            "sensor_id", "flow_id", "captured_at", "features"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.update(batch_df, batch_id)

    def update(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store a micro-batch and return drift verdicts for the sensors in the affected buckets."""
        report = self.baseline.compare(
            self._windows.update(batch_df, batch_id), ["sensor_id"], self.limits
        )
        report = self._reports.publish(
            report.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )
        return drift_verdicts(report, ["sensor_id"], self.limits)

    def reset(self, sensor_ids: Collection[int] | None = None) -> None:
        """Clear the windows of the given sensors (default: all). Safe to call while the stream is running."""
        self._windows.reset(sensor_ids)

    def feature_reports(self) -> DataFrame:
        """Return the population stability index (PSI) and mean shift per feature in each sensor's window."""
        return self._windows.resets.surviving(
            self._reports.read(), "batch_id", "feature"
        ).drop("batch_id")

    def result(self) -> DataFrame:
        return drift_verdicts(self.feature_reports(), ["sensor_id"], self.limits)


class HourlyDrift(StreamJob):
    """Tracks each feature's population stability index (PSI) per hour of event time.

    The state is one histogram per hour and feature regardless of traffic volume, so no watermark
    is needed and late flows are never dropped. Each micro-batch appends its updated hours to a changelog.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: DriftBaseline,
        limits: DriftLimits = DriftLimits(),
    ):
        super().__init__(spark, folder)
        self.baseline = baseline
        self.limits = limits
        self.changes = AppendOnlyTable(
            spark,
            f"{folder}/changes",
            "hour_start timestamp_ntz, feature string, n_flows bigint, psi double, status string",
        )

    def prepare(self, flows: DataFrame) -> DataFrame:
        hourly_flows = filter_finite_flows(flows).withColumn(
            "hour_start", hour_start("captured_at")
        )
        return (
            self.baseline.compare(hourly_flows, ["hour_start"], self.limits)
            .where(F.col("n_flows") >= self.limits.min_flows)
            .select("hour_start", "feature", "n_flows", "psi", "status")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits the aggregation state, so materialize it even if it was already written.
        self.changes.append(materialize(batch_df).coalesce(1), batch_id)

    def result(self) -> DataFrame:
        latest = F.max_by(F.struct("n_flows", "psi", "status"), "load").alias("latest")
        hourly_reports = (
            self.changes.read().groupBy("hour_start", "feature").agg(latest)
        )
        return hourly_reports.select("hour_start", "feature", "latest.*")
