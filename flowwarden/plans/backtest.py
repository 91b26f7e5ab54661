"""Queries that evaluate detection quality from stored scores and ground-truth labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.decisions import (
    ENSEMBLE_AND,
    ENSEMBLE_OR,
    RANDOM_FOREST,
    ISOLATION_FOREST,
    ensemble_flag,
    has_valid_scores,
    model_flags,
    model_scores,
    vote_score,
)
from flowwarden.functions.labels import class_name
from flowwarden.functions.measures import (
    MACRO_METRICS,
    metric_column,
    metric_columns,
    two_class_metric,
)
from flowwarden.operators import bootstrap, confusion, curves, thresholds
from flowwarden.operators.detections import score_range
from flowwarden.plans.inputs import read_backtest
from flowwarden.runtime import get_output_dir
from flowwarden.sources.storage import write_report
from flowwarden.sources.tables import read_table

BASELINE_DAY = "Tuesday"
LATER_DAYS = ("Wednesday", "Thursday", "Friday")


def _anomaly_score() -> Column:
    return model_scores(ISOLATION_FOREST)[ISOLATION_FOREST]


def _counts(
    spark: SparkSession, data_dir: str, *models: str, by: tuple = ()
) -> DataFrame:
    return confusion.confusion_counts(
        read_backtest(spark, data_dir), model_flags(*models), by
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and row-normalised confusion matrices for both detectors and their ensemble."""
    return confusion.confusion_matrix(
        _counts(spark, data_dir, RANDOM_FOREST, ISOLATION_FOREST, ENSEMBLE_OR)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per detector and class, with macro and weighted averages."""
    return confusion.class_report(
        _counts(spark, data_dir, RANDOM_FOREST, ISOLATION_FOREST, ENSEMBLE_OR)
    )


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four decision rules by macro F1 and write the ranking as CSV and JSON."""
    ranking = confusion.rank_models(
        _counts(
            spark, data_dir, RANDOM_FOREST, ISOLATION_FOREST, ENSEMBLE_OR, ENSEMBLE_AND
        )
    )
    return write_report(
        ranking, get_output_dir(spark, "ranking"), formats=("csv", "json")
    )


def metrics_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily random forest metrics and their deltas from the baseline day."""
    daily_auc = curves.compute_roc_auc(
        read_backtest(spark, data_dir), model_scores(RANDOM_FOREST), ["capture_day"]
    )
    daily_metrics = _counts(spark, data_dir, RANDOM_FOREST, by=("capture_day",)).join(
        daily_auc, "capture_day"
    )
    daily_metrics = daily_metrics.select(
        "capture_day",
        metric_column("n_rows").alias("n_flows"),
        *metric_columns("n_attacks", *MACRO_METRICS),
        "auc",
        two_class_metric("attack_recall").alias("detection_rate"),
        two_class_metric("fpr").alias("fpr"),
    )
    deltas = {
        f"delta_{name.removeprefix('macro_')}": name for name in (*MACRO_METRICS, "fpr")
    }
    return confusion.add_daily_deltas(daily_metrics, BASELINE_DAY, deltas)


def recall_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure concept drift as the drop in attack recall from the baseline day to the worst later day."""
    daily_counts = _counts(
        spark,
        data_dir,
        RANDOM_FOREST,
        ISOLATION_FOREST,
        ENSEMBLE_OR,
        by=("capture_day",),
    )
    return confusion.compute_recall_drops(daily_counts, BASELINE_DAY, LATER_DAYS)


def ensemble_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's predicted class under the OR, AND and weighted-vote rules."""
    scored_df = read_table(spark, data_dir, "backtest_scores").where(has_valid_scores())
    score_bounds = score_range(scored_df)
    return scored_df.select(
        "score_id",
        class_name(ensemble_flag("or")).alias("or_decision"),
        class_name(ensemble_flag("and")).alias("and_decision"),
        vote_score(score_bounds).alias("vote_score"),
        class_name(ensemble_flag("weighted", score_range=score_bounds)).alias(
            "vote_decision"
        ),
    )


def score_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly score's mean, standard deviation, median and 95th percentile per class."""
    return curves.class_score_summary(read_backtest(spark, data_dir), _anomaly_score())


def score_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly score's empirical CDF per class."""
    return curves.class_ecdf(read_backtest(spark, data_dir), _anomaly_score())


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the anomaly score's density per class to show where the classes overlap."""
    return curves.class_density(read_backtest(spark, data_dir), _anomaly_score())


def score_ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic between attack and benign scores."""
    return curves.ks_statistics(
        read_backtest(spark, data_dir), model_scores(RANDOM_FOREST, ISOLATION_FOREST)
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for both detectors."""
    return curves.roc_points(
        read_backtest(spark, data_dir), model_scores(RANDOM_FOREST, ISOLATION_FOREST)
    )


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attack precision, recall and F1 at every possible threshold for both detectors."""
    scores = model_scores(RANDOM_FOREST, ISOLATION_FOREST)
    return curves.precision_recall_points(read_backtest(spark, data_dir), scores)


def curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's exact ROC AUC, PR AUC, average precision and lift."""
    return curves.curve_summary(
        read_backtest(spark, data_dir), model_scores(RANDOM_FOREST, ISOLATION_FOREST)
    )


def approx_daily_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each detector's daily ROC AUC to within 0.005, without ranking the scores."""
    scores = model_scores(RANDOM_FOREST, ISOLATION_FOREST)
    return curves.approximate_roc_auc(
        read_backtest(spark, data_dir), scores, ["capture_day"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert count, attack recall, FPR and macro F1 at 1,000 random forest thresholds."""
    counts = thresholds.grid_counts(read_backtest(spark, data_dir))
    return counts.select(
        "point_no",
        "threshold",
        *metric_columns("n_flags", "attack_recall", "fpr", "macro_f1"),
    )


def threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest threshold that maximises macro F1 with common fixed thresholds."""
    scored_df = read_backtest(spark, data_dir)
    named_thresholds = {f"fixed_{percent}": percent / 100 for percent in (30, 40, 50)}
    named_thresholds["optimal"] = thresholds.best_threshold(scored_df)
    return thresholds.compare_thresholds(scored_df, named_thresholds)


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the random forest's ROC AUC and macro precision, recall and F1."""
    n_iter = 500
    intervals = bootstrap.metric_intervals(read_backtest(spark, data_dir), n_iter)
    return intervals.withColumnRenamed("quantity", "metric").withColumn(
        "n_iter", F.lit(n_iter)
    )


def bootstrap_threshold_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the random forest's optimal threshold."""
    n_iter = 200

    def get_statistic(quantity: str, column: str) -> Column:
        return F.max(F.when(F.col("quantity") == quantity, F.col(column)))

    return bootstrap.threshold_interval(read_backtest(spark, data_dir), n_iter).agg(
        get_statistic("threshold", "point_estimate").alias("best_threshold"),
        get_statistic("f1", "point_estimate").alias("best_f1"),
        get_statistic("threshold", "mean_bootstrap").alias("mean_threshold"),
        get_statistic("threshold", "ci_lower").alias("ci_lower"),
        get_statistic("threshold", "ci_upper").alias("ci_upper"),
        F.lit(n_iter).alias("n_iter"),
    )


def bootstrap_anomaly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the anomaly score's F1- and F2-optimal operating points."""
    intervals = bootstrap.cutoff_intervals(
        read_backtest(spark, data_dir), _anomaly_score()
    )
    return intervals.drop("std_bootstrap")
