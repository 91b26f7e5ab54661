"""Delayed ground truth: joining verdicts to detections and measuring live model quality."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.decisions import (
    ENSEMBLE_OR,
    RANDOM_FOREST,
    ensemble_or_flag,
    has_valid_scores,
    model_flags,
    model_scores,
)
from flowwarden.functions.measures import (
    CONFUSION_CELLS,
    MACRO_METRICS,
    confusion_conditions,
    metric_column,
    metric_columns,
)
from flowwarden.functions.numbers import is_infinite, is_missing
from flowwarden.operators.confusion import confusion_counts
from flowwarden.operators.curves import compute_roc_auc
from flowwarden.operators.detections import latency_statistics, valid_detections
from flowwarden.operators.joins import lookup_join
from flowwarden.operators.ordered import with_running_values
from flowwarden.runtime import run_concurrently, materialize, create_local_df
from flowwarden.schema import ATTACK, CLASS_ORDER

ARRIVAL_ORDER = ("labelled_at", "verdict_id")
QUALITY_WINDOW = 1000
MIN_OUTCOMES = 10
DEGRADED_F1_THRESHOLD = 0.85

# Acceptance thresholds that a detector must meet to stay deployed.
MINIMUM_QUALITY = {
    "macro_f1": 0.9,
    "macro_recall": 0.92,
    "macro_precision": 0.85,
    "auc": 0.95,
}
MAXIMUM_P95_LATENCY_MS = 10.0


def is_definite_verdict() -> Column:
    """Check whether the verdict is exactly ATTACK or BENIGN."""
    return F.col("verdict").isin(*CLASS_ORDER)


def latest_verdict() -> Column:
    """Return an aggregate for the group's latest verdict, as a struct that sorts by arrival order."""
    return F.max(F.struct(*ARRIVAL_ORDER, "verdict"))


def outcomes(detections: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Join labels to predictions, returning one row per definite verdict on a valid detection."""
    labels = verdicts.where(is_definite_verdict()).select(
        "detection_id", *ARRIVAL_ORDER, (F.col("verdict") == ATTACK).alias("is_attack")
    )
    predictions = valid_detections(detections).select(
        "detection_id", "sensor_id", "attack_prob", ensemble_or_flag().alias("alerted")
    )
    matched_df = lookup_join(labels, predictions, ["detection_id"], "verdict_id")
    return matched_df.drop("detection_id").dropDuplicates(["verdict_id"])


def quality_measures() -> dict[str, Column]:
    """Build macro metrics from confusion counts; they are null below ``MIN_OUTCOMES`` rows."""
    has_min_outcomes = metric_column("n_rows") >= MIN_OUTCOMES
    return {
        name: F.when(has_min_outcomes, metric_column(name)) for name in MACRO_METRICS
    }


def is_degraded(threshold: float = DEGRADED_F1_THRESHOLD) -> Column:
    """Check whether ``macro_f1`` is non-null and below ``threshold`` by more than a rounding error."""
    return (F.round("macro_f1", 9) < threshold).eqNullSafe(True)


def rolling_measures(
    labelled_df: DataFrame,
    window: int = QUALITY_WINDOW,
    f1_threshold: float = DEGRADED_F1_THRESHOLD,
) -> DataFrame:
    """Compute rolling metrics over each sensor's last ``window`` outcomes, including the current row.

    Window counts are the cumulative counts minus those ``window`` rows earlier. The self-join is
    on unique keys, so its cost does not depend on the window size or on skew across sensors.
    """
    cells = confusion_conditions(F.col("is_attack"), F.col("alerted"))
    totals = with_running_values(
        labelled_df, ["sensor_id"], ARRIVAL_ORDER, number="step_no", sums=cells
    )
    lagged_totals = totals.select(
        "sensor_id",
        (F.col("step_no") + window).alias("step_no"),
        F.struct(*CONFUSION_CELLS).alias("expired"),
    )
    return (
        totals.join(lagged_totals, ["sensor_id", "step_no"], "left")
        .withColumns(
            {
                cell: F.col(cell) - F.coalesce(f"expired.{cell}", F.lit(0))
                for cell in CONFUSION_CELLS
            }
        )
        .withColumns(
            {"n_window": metric_column("n_rows").cast("int"), **quality_measures()}
        )
        .withColumn("degraded", is_degraded(f1_threshold))
        .drop("expired", *CONFUSION_CELLS)
    )


def count_invalid_inputs(detections: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count the scores and verdicts that fail data quality checks, one row per check."""

    def count_failures(
        df: DataFrame, failure_conditions: Mapping[str, Column], weight: Column
    ) -> DataFrame:
        def sum_weights(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, weight)), F.lit(0))

        checks = [
            F.struct(
                F.lit(name).alias("check_name"),
                sum_weights(F.lit(True)).alias("n_checked"),
                sum_weights(is_failure).alias("n_failed"),
            )
            for name, is_failure in failure_conditions.items()
        ]
        return df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))

    unique_detections = detections.dropDuplicates(["detection_id"])
    score_checks = {
        "prob_missing": is_missing("attack_prob"),
        "prob_out_of_range": ~F.isnan("attack_prob")
        & ~F.col("attack_prob").between(0, 1),
        "score_missing": is_missing("if_score"),
        "score_infinite": is_infinite("if_score"),
    }
    # Pre-aggregate per detection so that a detection with many verdicts does not skew the join.
    verdict_counts = (
        verdicts.select(
            "verdict_id",
            "detection_id",
            is_definite_verdict().eqNullSafe(True).alias("valid"),
        )
        .distinct()
        .groupBy("detection_id", "valid")
        .count()
        .join(
            unique_detections.select("detection_id", F.lit(True).alias("known")),
            "detection_id",
            "left",
        )
    )
    verdict_checks = {
        "verdict_invalid": ~F.col("valid"),
        "verdict_unmatched": F.isnull("known"),
    }
    return (
        count_failures(unique_detections, score_checks, F.lit(1))
        .union(count_failures(verdict_counts, verdict_checks, F.col("count")))
        .withColumn("passed", F.col("n_failed") == 0)
    )


def check_acceptance_criteria(
    detections: DataFrame,
    verdicts: DataFrame,
    minimum_quality: Mapping[str, float] = MINIMUM_QUALITY,
    maximum_latency_ms: float = MAXIMUM_P95_LATENCY_MS,
) -> DataFrame:
    """Check live quality and latency against the acceptance thresholds; an undefined metric fails."""

    def compute_quality() -> DataFrame:
        labels = (
            verdicts.where(is_definite_verdict())
            .groupBy("detection_id")
            .agg((latest_verdict()["verdict"] == ATTACK).alias("is_attack"))
        )
        labelled_df = valid_detections(detections).join(labels, "detection_id")
        labelled_df = materialize(
            labelled_df.select("is_attack", "attack_prob", "if_score")
        )
        macro_df = confusion_counts(labelled_df, model_flags(ENSEMBLE_OR)).select(
            *metric_columns(*MACRO_METRICS)
        )
        auc_df = compute_roc_auc(labelled_df, model_scores(RANDOM_FOREST)).select(
            F.lit("auc"), "auc"
        )
        return macro_df.unpivot([], list(MACRO_METRICS), "metric", "observed").union(
            auc_df
        )

    def compute_latency() -> DataFrame:
        valid_df = detections.where(has_valid_scores()).withColumn(
            "metric", F.lit("p95_latency_ms")
        )
        return latency_statistics(valid_df, ["metric"]).select("metric", "p95_ms")

    spark = detections.sparkSession
    quality_df, latency_df = run_concurrently(spark, compute_quality, compute_latency)
    criteria = [
        (metric, threshold, False) for metric, threshold in minimum_quality.items()
    ]
    criteria.append(("p95_latency_ms", maximum_latency_ms, True))
    observed = F.col("observed")
    required = F.col("required")
    passed = F.when(F.col("is_maximum"), observed <= required).otherwise(
        observed >= required
    )
    return (
        create_local_df(
            spark, criteria, "metric string, required double, is_maximum boolean"
        )
        .join(quality_df.union(latency_df), "metric", "left")
        .select("metric", observed, required, passed.eqNullSafe(True).alias("passed"))
    )
