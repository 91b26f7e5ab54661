"""Single-scan confusion counts for multiple models, and the reports derived from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.functions.measures import (
    MACRO_METRICS,
    cell_counts,
    metric_column,
    metric_columns,
    two_class_metric,
)
from flowwarden.functions.numbers import safe_divide
from flowwarden.operators.ordered import with_rank
from flowwarden.schema import ATTACK, BENIGN


def confusion_counts(
    scored: DataFrame, flags: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` against ``is_attack`` per group and ``model_name``."""
    model_structs = [
        F.struct(
            F.lit(name).alias("model_name"), *cell_counts(F.col("is_attack"), flagged)
        )
        for name, flagged in flags.items()
    ]
    counts = scored.groupBy(*by).agg(F.array(*model_structs).alias("models"))
    return counts.select(*by, F.inline("models"))


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Return one row per model and confusion matrix cell, with its share of the true class."""
    cell_specs = [
        (ATTACK, ATTACK, "tp", "attack_recall"),
        (ATTACK, BENIGN, "fn", "fnr"),
        (BENIGN, ATTACK, "fp", "fpr"),
        (BENIGN, BENIGN, "tn", "benign_recall"),
    ]
    cells = [
        F.struct(
            F.lit(true_label).alias("true_label"),
            F.lit(predicted_label).alias("predicted_label"),
            F.col(cell).alias("n_rows"),
            metric_column(rate_metric).alias("row_share"),
        )
        for true_label, predicted_label, cell, rate_metric in cell_specs
    ]
    return counts.select("model_name", F.inline(F.array(*cells)))


def class_report(counts: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per model and observed class.

    Each model also gets a macro average row and a weighted average row.
    """
    attacks = metric_column("n_attacks")
    total = metric_column("n_rows")
    benign = total - attacks

    def build_row(name: str, metric_fn, support: Column, filter_expr: str) -> Column:
        values = [
            metric_fn(metric).alias(f"class_{metric}")
            for metric in ("precision", "recall", "f1")
        ]
        return F.struct(
            F.lit(name).alias("class_name"),
            *values,
            support.alias("support"),
            F.expr(filter_expr).alias("shown"),
        )

    def weighted_average(metric: str) -> Column:
        return safe_divide(
            metric_column(f"attack_{metric}") * attacks
            + metric_column(f"benign_{metric}") * benign,
            total,
        )

    report_rows = F.array(
        build_row(
            ATTACK,
            lambda metric: metric_column(f"attack_{metric}"),
            attacks,
            "tp + fp + fn > 0",
        ),
        build_row(
            BENIGN,
            lambda metric: metric_column(f"benign_{metric}"),
            benign,
            "tn + fp + fn > 0",
        ),
        build_row(
            "macro avg", lambda metric: metric_column(f"macro_{metric}"), total, "true"
        ),
        build_row("weighted avg", weighted_average, total, "true"),
    )
    return (
        counts.where(total > 0)
        .select("model_name", F.inline(report_rows))
        .where("shown")
        .drop("shown")
    )


def rank_models(counts: DataFrame) -> DataFrame:
    """Compute the full set of metrics per model and rank the models by macro F1."""
    metrics = counts.select(
        "model_name",
        *metric_columns("accuracy", *MACRO_METRICS, "mcc"),
        two_class_metric("fpr").alias("fpr"),
        two_class_metric("fnr").alias("fnr"),
        two_class_metric("attack_recall").alias("detection_rate"),
    )
    ranking = with_rank(metrics, F.desc("macro_f1"), "model_name")
    return ranking.select("model_name", "rank_no", *metrics.columns[1:])


def add_daily_deltas(
    daily: DataFrame, baseline_day: str, deltas: Mapping[str, str]
) -> DataFrame:
    """Add each day's change from ``baseline_day``; ``deltas`` maps output to source columns."""
    baseline = daily.where(F.col("capture_day") == baseline_day).select(
        F.struct(*deltas.values())
    )
    delta_cols = {
        delta: F.col(name) - F.col("baseline")[name] for delta, name in deltas.items()
    }
    return (
        daily.withColumn("baseline", baseline.scalar())
        .withColumns(delta_cols)
        .drop("baseline")
    )


def compute_recall_drops(
    daily_counts: DataFrame, baseline_day: str, later_days: Sequence[str]
) -> DataFrame:
    """Compute each model's attack recall drop from ``baseline_day`` to the worst of ``later_days``."""
    day = F.col("capture_day")
    recall = F.try_divide("tp", metric_column("n_attacks"))
    day_no = F.array_position(F.lit(list(later_days)), day)
    later_recall = F.when(
        (day_no > 0) & recall.isNotNull(), F.struct(recall.alias("recall"), day_no, day)
    )
    return (
        daily_counts.groupBy("model_name")
        .agg(
            F.max(F.when(day == baseline_day, recall)).alias("baseline_recall"),
            F.min(later_recall)["capture_day"].alias("worst_day"),
            F.min(later_recall)["recall"].alias("worst_recall"),
        )
        .withColumn("recall_drop", F.col("baseline_recall") - F.col("worst_recall"))
    )


def transpose_model_metrics(
    model_metrics: DataFrame, models: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Transpose model metrics to one row per ``metric`` and one column per model."""
    values = [F.col(metric).cast("double") for metric in metrics]
    return (
        model_metrics.select("model_name", *values)
        .unpivot("model_name", list(metrics), "metric", "value")
        .groupBy("metric")
        .pivot("model_name", list(models))
        .agg(F.max("value"))
    )


def label_confusion(predictions: DataFrame) -> DataFrame:
    """Count flows per (``label``, ``predicted_label``) pair and add each pair's share of the label."""
    counts = predictions.groupBy("label", "predicted_label").agg(
        F.count("*").alias("n_flows")
    )
    support = F.sum("n_flows").over(Window.partitionBy("label"))
    return counts.withColumn("row_share", F.col("n_flows") / support)


def label_report(confusion: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per label from :func:`label_confusion` output."""
    is_true_label = F.col("name") == F.col("label")
    is_predicted_label = F.col("name") == F.col("predicted_label")

    def count_flows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_flows")).otherwise(0))

    tp = count_flows(is_true_label & is_predicted_label)
    support = count_flows(is_true_label)
    n_predicted = count_flows(is_predicted_label)
    return (
        confusion.withColumn(
            "name", F.explode(F.array_distinct(F.array("label", "predicted_label")))
        )
        .groupBy("name")
        .agg(
            safe_divide(tp, n_predicted).alias("class_precision"),
            safe_divide(tp, support).alias("class_recall"),
            safe_divide(2 * tp, support + n_predicted).alias("class_f1"),
            support.alias("support"),
        )
        .withColumnRenamed("name", "label")
    )
