"""Streaming jobs for delayed ground truth: verdict matching, live quality, thresholds and metric history.

A per-key stateful function would send all rows of a high-volume sensor to one task. To avoid this skew,
these jobs run the skew-resistant batch operators on each micro-batch and keep one state row per sensor.
"""

from abc import abstractmethod
from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.clock import hour_start
from flowwarden.functions.decisions import (
    ENSEMBLE_OR,
    ensemble_or_flag,
    has_valid_scores,
)
from flowwarden.functions.labels import class_name
from flowwarden.functions.measures import (
    CONFUSION_CELLS,
    MACRO_METRICS,
    cell_counts,
    metric_column,
)
from flowwarden.operators.adaptive import STATE_TYPE, ThresholdController, run_segments
from flowwarden.operators.feedback import (
    ARRIVAL_ORDER,
    DEGRADED_F1_THRESHOLD,
    QUALITY_WINDOW,
    is_definite_verdict,
    quality_measures,
    rolling_measures,
)
from flowwarden.operators.joins import lookup_join
from flowwarden.operators.ordered import newest
from flowwarden.runtime import materialize, materialize_and_count
from flowwarden.schema import ATTACK
from flowwarden.sources.metric_store import MetricStore, metric_value
from flowwarden.sources.storage import AppendOnlyTable, StateTable, bucket_of
from flowwarden.streaming.base import SensorResets, StreamJob, get_affected_buckets

VERDICT_SALT_BUCKETS = 4
EXPECTED_LATENESS = timedelta(hours=36)

_ARRIVAL_SCHEMA = "labelled_at timestamp_ntz, verdict_id bigint"


def _join_verdicts_to_detections(
    detections: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Deduplicate and join definite verdicts and valid detections, regardless of which arrives first.

    The join key is salted to reduce skew: each detection is replicated across all salt buckets.
    """
    salted_detections = (
        detections.where(has_valid_scores())
        .select(
            "detection_id",
            "sensor_id",
            "scored_at",
            "attack_prob",
            ensemble_or_flag().alias("alerted"),
        )
        .dropDuplicates(["detection_id"])
        .withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(VERDICT_SALT_BUCKETS - 1)))
        )
    )
    salted_verdicts = (
        verdicts.where(is_definite_verdict())
        .select(
            *ARRIVAL_ORDER,
            "detection_id",
            (F.col("verdict") == ATTACK).alias("is_attack"),
        )
        .dropDuplicates(["verdict_id"])
        .withColumn("salt", F.pmod(F.hash("verdict_id"), F.lit(VERDICT_SALT_BUCKETS)))
    )
    return salted_verdicts.join(salted_detections, ["detection_id", "salt"]).drop(
        "salt"
    )


class VerdictMatching(StreamJob):
    """Joins verdicts to their detections, keeping those labelled within ``horizon`` after scoring."""

    def __init__(
        self, spark: SparkSession, folder: str, horizon: timedelta = timedelta(hours=24)
    ):
        super().__init__(spark, folder)
        self.horizon = horizon
        self.pairs = AppendOnlyTable(
            spark,
            f"{folder}/pairs",
            "verdict_id bigint, detection_id bigint, sensor_id bigint, decision string,"
            " truth string, delay_seconds double",
        )

    def prepare(self, detections: DataFrame, verdicts: DataFrame) -> DataFrame:
        delay_seconds = (
            F.timestamp_diff("MICROSECOND", "scored_at", "labelled_at") / 1e6
        )
        return (
            _join_verdicts_to_detections(detections, verdicts)
            .where(delay_seconds.between(0, self.horizon.total_seconds()))
            .select(
                "verdict_id",
                "detection_id",
                "sensor_id",
                class_name(F.col("alerted")).alias("decision"),
                class_name(F.col("is_attack")).alias("truth"),
                delay_seconds.alias("delay_seconds"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pairs.append(materialize(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read().drop("load")


class _FeedbackJob(StreamJob):
    """Base class for jobs that consume outcomes. Stored detections are also streamed, so each is read only once."""

    def prepare(self, detections: DataFrame, verdicts: DataFrame) -> DataFrame:
        outcome_columns = (
            "sensor_id",
            *ARRIVAL_ORDER,
            "is_attack",
            "alerted",
            "attack_prob",
        )
        return _join_verdicts_to_detections(detections, verdicts).select(
            *outcome_columns
        )


class _SensorTracker(_FeedbackJob):
    """Aggregates each sensor's outcomes, ordered by label time, into one state row.

    A sensor's state is updated incrementally if all new outcomes follow the last one processed.
    Otherwise it rolls back to its *anchor*, a state snapshot that lags by ``lateness``. Only an outcome
    older than the snapshot forces a full history replay. Arrival order affects the cost, never the result.
    """

    state_columns: str

    def __init__(self, spark: SparkSession, folder: str, lateness: timedelta):
        super().__init__(spark, folder)
        self.lateness = lateness
        outcome_schema = f"sensor_id bigint, {_ARRIVAL_SCHEMA}, is_attack boolean, alerted boolean, attack_prob double"
        state_schema = f"sensor_id bigint, last struct<{_ARRIVAL_SCHEMA}>, since_batch bigint, {self.state_columns}"
        self.history = AppendOnlyTable(
            spark, f"{folder}/outcomes", f"{outcome_schema}, bucket int"
        )
        self._resets = SensorResets(spark, f"{folder}/resets")
        self._states = StateTable(spark, f"{folder}/sensors", state_schema, "sensor_id")
        self._anchors = StateTable(
            spark, f"{folder}/anchors", f"{state_schema}, next_load bigint", "sensor_id"
        )

    @abstractmethod
    def advance(self, pending: DataFrame, states: DataFrame) -> DataFrame:
        """Return ``sensor_id`` and the updated ``state_columns`` for sensors with pending outcomes."""

    def states(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Return the state of every sensor with outcomes since its last reset."""
        return self._resets.surviving(
            self._states.read(before, buckets), "since_batch", "sensor_id"
        )

    def reset(self, sensor_ids: Collection[int] | None = None) -> None:
        """Reset the state of the given sensors (default: all). Safe to call while the stream is running."""
        self._resets.request(self._states, sensor_ids)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        bucketed_df = (
            materialize(batch_df)
            .withColumn("bucket", bucket_of("sensor_id"))
            .sortWithinPartitions("bucket")
        )
        pending = self.history.read_loads(self.history.append(bucketed_df, batch_id))
        buckets = get_affected_buckets(pending)
        states = self.states(batch_id, buckets)
        if batch_id > 0:
            pending, states = self._rewind(pending, states, batch_id, buckets)
        self._states.publish(self._fold(pending, states), batch_id)

    def _fold(self, pending: DataFrame, states: DataFrame) -> DataFrame:
        """Apply the pending outcomes to ``states``, adding state rows for new sensors."""
        bounds = pending.select(
            "sensor_id", F.struct(*ARRIVAL_ORDER).alias("last"), "load"
        )
        bounds = (
            bounds.union(states.select("sensor_id", "last", "since_batch"))
            .groupBy("sensor_id")
            .agg(F.max("last").alias("last"), F.min("load").alias("since_batch"))
        )
        unchanged_states = states.join(
            pending.select("sensor_id").distinct(), "sensor_id", "left_anti"
        )
        return (
            self.advance(pending, states)
            .join(bounds, "sensor_id")
            .unionByName(unchanged_states)
        )

    def _rewind(
        self,
        pending: DataFrame,
        states: DataFrame,
        batch_id: int,
        buckets: Collection[int],
    ) -> tuple[DataFrame, DataFrame]:
        """Roll reset or out-of-order sensors back to their anchors; return the outcomes to apply and the states."""
        earliest = pending.groupBy("sensor_id").agg(
            F.min(F.struct(*ARRIVAL_ORDER)).alias("first")
        )

        def filter_before_pending(df: DataFrame) -> DataFrame:
            return (
                df.join(earliest, "sensor_id", "left")
                .where("first IS NULL OR first > last")
                .drop("first")
            )

        states = materialize(filter_before_pending(states))
        rollbacks = self._states.read(batch_id, buckets).join(
            states, "sensor_id", "left_anti"
        )
        anchors = self._resets.surviving(
            self._anchors.read(batch_id, buckets), "since_batch", "sensor_id"
        )
        rollbacks, n_rollbacks = materialize_and_count(
            rollbacks.select(
                "sensor_id",
                (F.col("last.labelled_at") - self.lateness).alias("settled_at"),
            )
            .join(filter_before_pending(anchors), "sensor_id", "left")
            .fillna(0, ["next_load"])
        )
        if not n_rollbacks:
            return pending, states

        first_load, buckets = rollbacks.agg(
            F.min("next_load"), F.collect_set(bucket_of("sensor_id"))
        ).first()
        history = self.history.read_loads(*range(first_load, batch_id + 1)).where(
            F.col("bucket").isin(buckets)
        )
        bounds = rollbacks.select("sensor_id", "last", "settled_at")
        history = lookup_join(
            history, bounds, ["sensor_id"], "verdict_id", n_keys=n_rollbacks
        )
        history = history.where(
            F.isnull("last") | (F.struct(*ARRIVAL_ORDER) > F.col("last"))
        ).drop("last")
        is_settled = F.col("labelled_at") < F.col("settled_at")
        history, _, n_settled = materialize_and_count(
            self._resets.surviving(history, "load", "verdict_id"), is_settled
        )

        restored = rollbacks.where("last IS NOT NULL").select(states.columns)
        recent = history.where(~is_settled)
        if n_settled:
            next_loads = recent.groupBy("sensor_id").agg(
                F.min("load").alias("next_load")
            )
            restored = materialize(self._fold(history.where(is_settled), restored))
            unchanged = anchors.where(bucket_of("sensor_id").isin(buckets)).join(
                bounds, "sensor_id", "left_anti"
            )
            self._anchors.publish(
                restored.join(next_loads, "sensor_id", "left").unionByName(unchanged),
                batch_id,
            )
        in_order = lookup_join(
            pending, bounds, ["sensor_id"], "verdict_id", "left", n_rollbacks
        ).where("settled_at IS NULL")
        return in_order.select(pending.columns).union(
            recent.select(pending.columns)
        ), states.unionByName(restored)


class QualityTracker(_SensorTracker):
    """Evaluates each sensor's rolling quality metrics after every outcome and counts degradation alerts."""

    state_columns = (
        "n_window int, macro_precision double, macro_recall double, macro_f1 double,"
        " degraded boolean, n_degradation_alerts bigint,"
        f" recent array<struct<{_ARRIVAL_SCHEMA}, is_attack boolean, alerted boolean>>"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: int = QUALITY_WINDOW,
        degraded_below: float = DEGRADED_F1_THRESHOLD,
        lateness: timedelta = EXPECTED_LATENESS,
    ):
        super().__init__(spark, folder, lateness)
        self.window = window
        self.degraded_below = degraded_below

    def advance(self, pending: DataFrame, states: DataFrame) -> DataFrame:
        outcome_columns = [*ARRIVAL_ORDER, "is_attack", "alerted"]
        stored_outcomes = states.select("sensor_id", F.inline("recent"), F.lit(False))
        outcomes = pending.select(
            "sensor_id", *outcome_columns, F.lit(True).alias("is_new")
        ).union(stored_outcomes)
        quality_checks = (
            rolling_measures(outcomes, self.window, self.degraded_below)
            .where("is_new")
            .groupBy("sensor_id")
            .agg(
                F.max_by(
                    F.struct("n_window", *MACRO_METRICS, "degraded"), "step_no"
                ).alias("check"),
                F.count_if("degraded").alias("n_new_alerts"),
            )
        )
        recent_outcomes = (
            newest(outcomes, ["sensor_id"], *ARRIVAL_ORDER, self.window - 1)
            .groupBy("sensor_id")
            .agg(F.collect_list(F.struct(*outcome_columns)).alias("recent"))
        )
        n_alerts = F.col("n_new_alerts") + F.coalesce("n_degradation_alerts", F.lit(0))
        return (
            quality_checks.join(recent_outcomes, "sensor_id", "left")
            .join(
                states.select("sensor_id", "n_degradation_alerts"), "sensor_id", "left"
            )
            .select(
                "sensor_id", "check.*", n_alerts.alias("n_degradation_alerts"), "recent"
            )
        )

    def result(self) -> DataFrame:
        return self.states().drop("last", "since_batch", "recent")


class AdaptiveThresholds(_SensorTracker):
    """Adjusts each sensor's decision threshold based on its feedback."""

    state_columns = f"n_outcomes bigint, state {STATE_TYPE}"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        controller: ThresholdController = ThresholdController(),
        lateness: timedelta = EXPECTED_LATENESS,
    ):
        super().__init__(spark, folder, lateness)
        self.controller = controller

    def advance(self, pending: DataFrame, states: DataFrame) -> DataFrame:
        n_outcomes = F.col("n_new") + F.coalesce("n_outcomes", F.lit(0))
        return (
            run_segments(pending, self.controller, states)
            .groupBy("sensor_id")
            .agg(
                F.sum(F.size("steps")).alias("n_new"),
                F.max_by("run.end", "segment").alias("state"),
            )
            .join(states.select("sensor_id", "n_outcomes"), "sensor_id", "left")
            .select("sensor_id", n_outcomes.alias("n_outcomes"), "state")
        )

    def result(self) -> DataFrame:
        return self.states().select(
            "sensor_id",
            "n_outcomes",
            F.size("state.recent").alias("window_size"),
            (F.col("state.level") / 100).alias("current_threshold"),
        )


class MetricSnapshots(_FeedbackJob):
    """Appends a quality snapshot to ``metrics`` for every hour that receives feedback."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.metrics = MetricStore(spark, f"{folder}/metrics")
        self._counts = StateTable(
            spark,
            f"{folder}/counts",
            "hour_start timestamp_ntz, tp bigint, fp bigint, fn bigint, tn bigint, changed_in bigint",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            materialize(batch_df)
            .groupBy(hour_start("labelled_at").alias("hour_start"))
            .agg(
                *cell_counts(F.col("is_attack"), F.col("alerted")),
                F.lit(batch_id).alias("changed_in"),
            )
            .union(self._counts.read(before=batch_id))
            .groupBy("hour_start")
            .agg(
                *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS),
                F.max("changed_in").alias("changed_in"),
            )
        )
        updated_counts = self._counts.publish(counts, batch_id).where(
            F.col("changed_in") == batch_id
        )
        snapshot = {
            "model": F.lit(ENSEMBLE_OR),
            "n_outcomes": metric_column("n_rows"),
            **quality_measures(),
        }
        json_body = F.to_json(
            F.struct(*(value.alias(name) for name, value in snapshot.items()))
        )
        epoch_hour = F.unix_date(F.to_date("hour_start")) * 24 + F.hour("hour_start")
        self.metrics.append(
            updated_counts.select(
                (F.shiftleft("changed_in", 32) + epoch_hour).alias("report_id"),
                F.col("hour_start").alias("reported_at"),
                F.lit("hourly_feedback").alias("reporter"),
                json_body.alias("json_body"),
            )
        )

    def result(self) -> DataFrame:
        metric_columns = [metric_value(name).alias(name) for name in MACRO_METRICS]
        snapshot = F.struct(
            metric_value("n_outcomes").cast("bigint").alias("n_outcomes"),
            *metric_columns,
        )
        return (
            self.metrics.reports()
            .groupBy(F.col("reported_at").alias("hour_start"))
            .agg(F.max_by(snapshot, "report_id").alias("latest"))
            .select("hour_start", "latest.*")
        )
