"""Decisions, alerts and per-sensor summaries derived from the detection log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowwarden.functions.clock import clock_time, human_time
from flowwarden.functions.decisions import (
    DEFAULT_THRESHOLD,
    confidence,
    ensemble_or_flag,
    ensemble_flag,
    forest_flag,
    has_valid_scores,
    isolation_flag,
    prediction_columns,
    severity,
)
from flowwarden.functions.labels import class_name
from flowwarden.functions.numbers import is_finite
from flowwarden.functions.signatures import (
    BUILT_IN,
    FeatureReader,
    SignatureSet,
    snapshot_feature,
)
from flowwarden.functions.vectors import feature_of
from flowwarden.operators.ordered import newest, with_running_values
from flowwarden.operators.quantiles import values_at_ranks
from flowwarden.runtime import materialize
from flowwarden.schema import ATTACK, SNAPSHOT_FEATURES, SNAPSHOT_TYPE

FEED_SIZE = 200
ALERT_SCHEMA = (
    "flow_id bigint, alert_id string, sensor_id bigint, captured_at timestamp_ntz,"
    " ts_human string, severity string, final_decision string, rf_prediction string,"
    " rf_confidence double, attack_prob double, if_prediction string, if_score double,"
    f" rule_matches array<string>, feature_snapshot {SNAPSHOT_TYPE}, latency_ms double"
)


def valid_detections(detections: DataFrame) -> DataFrame:
    """Return detections with valid scores, deduplicated by ``detection_id``."""
    return detections.where(has_valid_scores()).dropDuplicates(["detection_id"])


def score_range(scored: DataFrame) -> tuple[float, float]:
    """Return the min and max of ``if_score``, used to rescale it for the weighted vote."""
    return tuple(scored.agg(F.min("if_score"), F.max("if_score")).fillna(0.0).first())


def with_signatures(
    scored: DataFrame,
    signatures: SignatureSet = BUILT_IN,
    feature_reader: FeatureReader = snapshot_feature,
    model_flag: Column | None = None,
) -> DataFrame:
    """Add the model decision and matching signatures; any match sets the final decision to ATTACK."""
    model_flag = ensemble_or_flag() if model_flag is None else model_flag
    has_rule_match = F.array_size("rule_matches") > 0
    return scored.withColumn(
        "rule_matches", signatures.matches(feature_reader)
    ).withColumns(
        {
            "model_decision": class_name(model_flag),
            "rule_override": has_rule_match,
            "final_decision": class_name(model_flag | has_rule_match),
        }
    )


def to_alerts(decisions: DataFrame, id_col: str, time_col: str) -> DataFrame:
    """Keep rows whose ``final_decision`` is ATTACK and add a stable ID, formatted time and severity."""
    return decisions.where(F.col("final_decision") == ATTACK).withColumns(
        {
            "alert_id": F.concat(F.lit("ALT-"), id_col),
            "ts_human": human_time(time_col),
            "severity": severity(),
        }
    )


def _feature_snapshot() -> Column:
    return F.struct(*(feature_of(name).alias(name) for name in SNAPSHOT_FEATURES))


def to_detections(scored: DataFrame) -> DataFrame:
    """Convert scored flows with latencies to ``detections`` rows, logged at the current UTC time."""
    return scored.select(
        F.col("flow_id").alias("detection_id"),
        "sensor_id",
        F.col("captured_at").alias("scored_at"),
        F.convert_timezone(None, F.lit("UTC"), F.current_timestamp()).alias(
            "logged_at"
        ),
        "attack_prob",
        "if_score",
        "latency_ms",
        _feature_snapshot().alias("feature_snapshot"),
    )


def flow_alerts(
    scored: DataFrame,
    signatures: SignatureSet = BUILT_IN,
    threshold: float = DEFAULT_THRESHOLD,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build an ``ALERT_SCHEMA`` row for each flow flagged by a model or a signature.

    The input must include the model scores and ``latency_ms``.
    """
    decisions = with_signatures(
        scored, signatures, feature_of, ensemble_flag("or", threshold)
    )
    context_cols = {
        "rf_prediction": class_name(forest_flag(threshold)),
        "rf_confidence": confidence(),
        "if_prediction": class_name(isolation_flag()),
        "feature_snapshot": _feature_snapshot(),
    }
    alerts = to_alerts(decisions, "flow_id", "captured_at").withColumns(context_cols)
    return alerts.select(*StructType.fromDDL(ALERT_SCHEMA).names, *extra_cols)


def daily_alerts(
    detections: DataFrame, signatures: SignatureSet = BUILT_IN
) -> DataFrame:
    """Count total and signature-only alerts per date and severity."""
    decisions = with_signatures(detections.where(has_valid_scores()), signatures)
    return (
        to_alerts(decisions, "detection_id", "scored_at")
        .select(
            "detection_id",
            F.to_date("scored_at").alias("alert_date"),
            "severity",
            "attack_prob",
            (F.col("model_decision") != ATTACK).alias("rule_only"),
        )
        .distinct()
        .groupBy("alert_date", "severity")
        .agg(
            F.count("*").alias("n_alerts"),
            F.count_if("rule_only").alias("n_rule_only"),
            F.avg("attack_prob").alias("avg_attack_prob"),
        )
    )


def running_counts(detections: DataFrame) -> DataFrame:
    """Compute per-sensor running counts of detections and of attacks predicted by each model."""
    sums = {
        "rf_attacks": forest_flag(),
        "if_attacks": isolation_flag(),
        "ensemble_attacks": ensemble_or_flag(),
    }
    valid_df = valid_detections(detections).select(
        "detection_id", "sensor_id", "scored_at", "attack_prob", "if_score"
    )
    counts = with_running_values(
        valid_df,
        ["sensor_id"],
        ["scored_at", "detection_id"],
        number="step_no",
        sums=sums,
    )
    return counts.select("detection_id", "sensor_id", "step_no", *sums)


def get_latest_detections(detections: DataFrame, size: int = FEED_SIZE) -> DataFrame:
    """Return the latest ``size`` valid detections per sensor; ``position`` 1 is the most recent."""
    valid_df = detections.where(has_valid_scores())
    return newest(valid_df, ["sensor_id"], "scored_at", "detection_id", size)


def feed_columns(time_col: str) -> dict[str, Column]:
    """Return the display columns shown alongside a flow's raw scores in the live feed."""
    return {
        "clock_time": clock_time(time_col),
        "rf_confidence": confidence(),
        **prediction_columns(),
    }


def _has_latency() -> Column:
    return is_finite("latency_ms") & (F.col("latency_ms") >= 0)


def feed_summary(feed: DataFrame) -> DataFrame:
    """Summarise the feed per sensor: decisions, forest predictions, mean confidence and mean latency."""
    avg_latency = F.avg(F.when(_has_latency(), F.col("latency_ms")))
    return feed.groupBy("sensor_id").agg(
        F.count("*").alias("n_total"),
        F.count_if(ensemble_or_flag()).alias("n_attacks"),
        F.count_if(~ensemble_or_flag()).alias("n_benign"),
        (100 * F.count_if(ensemble_or_flag()) / F.count("*")).alias("attack_pct"),
        F.count_if(forest_flag()).alias("rf_attacks"),
        F.count_if(~forest_flag()).alias("rf_benign"),
        F.avg(confidence()).alias("avg_confidence"),
        F.coalesce(avg_latency, F.lit(0.0)).alias("avg_latency_ms"),
    )


def confidence_bins(feed: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute a per-sensor histogram of the forest's confidence on [0, 1], including empty bins."""
    bin_no = F.least(
        F.floor(confidence().cast("decimal(5, 4)") * n_bins), F.lit(n_bins - 1)
    )
    counts = [F.count_if(F.col("bin_no") == i) for i in range(n_bins)]
    return (
        feed.select("sensor_id", bin_no.alias("bin_no"))
        .groupBy("sensor_id")
        .agg(F.array(*counts).alias("counts"))
        .select("sensor_id", F.posexplode("counts").alias("bin_no", "n_rows"))
        .select(
            "sensor_id",
            "bin_no",
            (F.col("bin_no") / n_bins).alias("bin_start"),
            "n_rows",
        )
    )


def attack_series(detections: DataFrame, length: int = 20) -> DataFrame:
    """Return each sensor's last ``length`` decisions as an array of 0/1 attack flags, oldest first."""
    decision = F.struct("position", ensemble_or_flag().cast("int").alias("attack"))
    return (
        get_latest_detections(detections, length)
        .groupBy("sensor_id")
        .agg(
            F.sort_array(F.collect_list(decision), asc=False)["attack"].alias(
                "attack_series"
            ),
            F.max("scored_at").alias("last_scored_at"),
        )
    )


def latency_statistics(
    detections: DataFrame, by: Sequence[str] = ("sensor_id",)
) -> DataFrame:
    """Compute mean, min, max, exact median and nearest-rank p95 and p99 scoring latency per group."""
    latencies = materialize(
        detections.where(_has_latency())
        .dropDuplicates(["detection_id"])
        .select(*by, F.col("latency_ms").alias("value"))
    )

    def quantile_ranks(n: Column) -> list[Column]:
        return [
            F.floor(rank) for rank in ((n - 1) / 2, n / 2, 95 * n / 100, 99 * n / 100)
        ]

    summary = latencies.groupBy(*by).agg(
        F.avg("value").alias("mean_ms"),
        F.min("value").alias("min_ms"),
        F.max("value").alias("max_ms"),
    )
    rank_values = F.col("found")
    return summary.join(
        values_at_ranks(latencies, by, quantile_ranks), list(by)
    ).select(
        *by,
        F.col("n_values").alias("n_rows"),
        "mean_ms",
        ((rank_values[0] + rank_values[1]) / 2).alias("median_ms"),
        rank_values[2].alias("p95_ms"),
        rank_values[3].alias("p99_ms"),
        "min_ms",
        "max_ms",
    )


def detection_coverage(
    scored: DataFrame, signatures: SignatureSet = BUILT_IN
) -> DataFrame:
    """Count scored flows per label that are flagged by each model, by signatures, or not at all."""
    rule_flag = F.col("rule_override")
    model_flag = ensemble_or_flag()
    return (
        with_signatures(scored, signatures, feature_of)
        .groupBy("label")
        .agg(
            F.count("*").alias("n_flows"),
            F.count_if(forest_flag()).alias("n_forest"),
            F.count_if(isolation_flag()).alias("n_isolation"),
            F.count_if(rule_flag).alias("n_rules"),
            F.count_if(rule_flag & ~model_flag).alias("n_rules_only"),
            F.count_if(~rule_flag & ~model_flag).alias("n_unflagged"),
        )
    )
