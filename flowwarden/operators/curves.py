"""Exact ROC and precision-recall curves, their AUCs, and score distributions.

Rows are first counted per distinct score, which combines ties map-side. Cumulative counts are
then computed per score range, so no step sorts all of a model's scores in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.functions.labels import class_name
from flowwarden.functions.measures import metric_column, metric_columns
from flowwarden.operators.ordered import with_running_values
from flowwarden.operators.quantiles import exact_quantiles
from flowwarden.runtime import materialize, create_local_df


def _unpivot_model_scores(
    scored: DataFrame, scores: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    score_structs = [
        F.struct(F.lit(name).alias("model_name"), score.alias("threshold"))
        for name, score in scores.items()
    ]
    return scored.select(*by, "is_attack", F.inline(F.array(*score_structs)))


def class_count_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's ``attacks`` and ``benign`` row counts."""
    is_attack = F.col("is_attack")
    return [
        F.count_if(is_attack).alias("attacks"),
        F.count_if(~is_attack).alias("benign"),
    ]


def score_curve(
    scored: DataFrame, scores: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, model and distinct score, using the score as ``threshold``.

    ``attacks`` and ``benign`` count the rows with that score; ``tp`` and ``fp`` count those at or
    above it. ``point_no`` starts at 1 and is ordered by descending threshold.
    """
    keys = [*by, "model_name"]
    counts = (
        _unpivot_model_scores(scored, scores, by)
        .groupBy(*keys, "threshold")
        .agg(*class_count_aggregates())
    )
    sums = {"tp": F.col("attacks"), "fp": F.col("benign")}
    return with_running_values(
        counts, keys, [F.desc("threshold")], number="point_no", sums=sums
    )


def with_negative_counts(curve: DataFrame) -> DataFrame:
    """Add ``fn`` and ``tn`` to an ungrouped curve so that any metric can be computed per point."""
    class_totals = curve.groupBy("model_name").agg(
        F.max("tp").alias("fn"), F.max("fp").alias("tn")
    )
    return curve.join(F.broadcast(class_totals), "model_name").withColumns(
        {"fn": F.col("fn") - F.col("tp"), "tn": F.col("tn") - F.col("fp")}
    )


def _create_model_names_df(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return create_local_df(
        df.sparkSession, [(name,) for name in names], "model_name string"
    )


def _with_origin(
    points: DataFrame, models: Sequence[str], **values: float
) -> DataFrame:
    origin = {name: F.lit(value) for name, value in {"point_no": 0, **values}.items()}
    return points.unionByName(
        _create_model_names_df(points, models).withColumns(origin),
        allowMissingColumns=True,
    )


def roc_points(scored: DataFrame, scores: Mapping[str, Column]) -> DataFrame:
    """Return each model's full ROC curve, starting at the origin."""
    points = with_negative_counts(score_curve(scored, scores)).select(
        "model_name",
        "point_no",
        "threshold",
        "tp",
        "fp",
        metric_column("attack_recall").alias("tpr"),
        *metric_columns("fpr"),
    )
    return _with_origin(points, list(scores), tp=0, fp=0, tpr=0.0, fpr=0.0)


def precision_recall_points(
    scored: DataFrame, scores: Mapping[str, Column]
) -> DataFrame:
    """Return each model's full precision-recall curve, starting at precision 1 and recall 0."""
    start_point = {"attack_precision": 1.0, "attack_recall": 0.0, "attack_f1": 0.0}
    curve = with_negative_counts(score_curve(scored, scores))
    points = curve.select(
        "model_name", "point_no", "threshold", *metric_columns(*start_point)
    )
    return _with_origin(points, list(scores), **start_point)


def _pair_fraction(attacks: Column) -> Column:
    """Return ``sum(benign * attacks)`` as a fraction of all attack-benign pairs."""
    n_pairs = F.sum("attacks").cast("double") * F.sum("benign")
    return F.try_divide(F.sum(F.col("benign") * attacks), n_pairs)


def _roc_auc() -> Column:
    return _pair_fraction(F.col("tp") - F.col("attacks") / 2)


def compute_roc_auc(
    scored: DataFrame, scores: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC ``auc`` per group and model.

    Tied pairs count as half. The result is null unless both classes are present.
    """
    return (
        score_curve(scored, scores, by)
        .groupBy(*by, "model_name")
        .agg(_roc_auc().alias("auc"))
    )


def approximate_roc_auc(
    scored: DataFrame,
    scores: Mapping[str, Column],
    by: Sequence[str],
    tolerance: float = 0.005,
) -> DataFrame:
    """Estimate ``roc_auc`` within ``tolerance`` from a bounded-size histogram.

    Only pairs in the same bucket can be misranked, so their share bounds the error. If the bound
    exceeds the tolerance for any group or model, fall back to the exact computation.
    """
    keys = [*by, "model_name"]
    score = F.col("threshold")
    bucket_window = Window.partitionBy(*keys).orderBy(F.desc("bucket"))
    aggregates = [
        F.sum("attacks").alias("n_attacks"),
        F.sum("benign").alias("n_benign"),
        _roc_auc().alias("roc_auc"),
    ]
    estimates = materialize(
        _unpivot_model_scores(scored, scores, by)
        .groupBy(*keys, F.floor(score / (1 + F.abs(score)) * 8192).alias("bucket"))
        .agg(*class_count_aggregates(), (F.min(score) < F.max(score)).alias("mixed"))
        .withColumn("tp", F.sum("attacks").over(bucket_window))
        .groupBy(*keys)
        .agg(
            *aggregates,
            _pair_fraction(F.when(F.col("mixed"), F.col("attacks") / 2)).alias("error"),
        )
    )
    if estimates.where(F.col("error") > tolerance).isEmpty():
        return estimates.drop("error")
    return score_curve(scored, scores, by).groupBy(*keys).agg(*aggregates)


def curve_summary(scored: DataFrame, scores: Mapping[str, Column]) -> DataFrame:
    """Compute ROC AUC, PR AUC, average precision, no-skill baseline and lift per model."""
    attacks = F.col("attacks")
    precision = metric_column("attack_precision")
    prev_n_flags = metric_column("n_flags") - attacks - F.col("benign")
    prev_precision = F.coalesce(
        F.try_divide(F.col("tp") - attacks, prev_n_flags), F.lit(1.0)
    )

    def integrate_over_recall(height: Column) -> Column:
        return F.try_divide(F.sum(attacks * height), F.sum(attacks))

    summary = (
        score_curve(scored, scores)
        .groupBy("model_name")
        .agg(
            _roc_auc().alias("roc_auc"),
            integrate_over_recall((precision + prev_precision) / 2).alias("pr_auc"),
            integrate_over_recall(precision).alias("average_precision"),
            (F.sum(attacks) / F.sum(attacks + F.col("benign"))).alias("no_skill"),
        )
        .dropna()
        .withColumn("lift", F.try_divide("pr_auc", "no_skill"))
    )
    return _create_model_names_df(scored, list(scores)).join(
        summary, "model_name", "left"
    )


def ks_statistics(scored: DataFrame, scores: Mapping[str, Column]) -> DataFrame:
    """Compute each model's Kolmogorov-Smirnov statistic between classes and the score it occurs at."""
    n_attacks = metric_column("n_attacks")
    n_benign = F.col("fp") + F.col("tn")
    # Compare CDF gaps as integers so that rounding errors cannot break ties.
    cumulative_attacks = (F.col("fn") + F.col("attacks")).cast("decimal(17, 0)")
    cumulative_benign = (F.col("tn") + F.col("benign")).cast("decimal(17, 0)")
    gap = F.abs(cumulative_attacks * n_benign - cumulative_benign * n_attacks)
    n_pairs = F.sum("attacks").cast("double") * F.sum("benign")
    max_gap_score = F.max_by("threshold", F.struct(gap, -F.col("threshold")))
    statistics = (
        with_negative_counts(score_curve(scored, scores))
        .groupBy("model_name")
        .agg(
            F.sum("attacks").alias("n_attacks"),
            F.sum("benign").alias("n_benign"),
            F.try_divide(F.max(gap), n_pairs).alias("ks_statistic"),
            F.when(n_pairs > 0, max_gap_score).alias("at_score"),
        )
    )
    all_model_stats = _create_model_names_df(scored, list(scores)).join(
        statistics, "model_name", "left"
    )
    return all_model_stats.fillna(0, ["n_attacks", "n_benign"])


def find_best_thresholds(
    scored: DataFrame, score: Column, objectives: Mapping[str, str]
) -> DataFrame:
    """Return the optimal threshold and its confusion counts for each ``setting``.

    The threshold is the lowest observed score that maximises the setting's metric.
    """
    point = F.struct("threshold", "tp", "fp", "fn", "tn")
    optima = [
        F.struct(
            F.lit(setting).alias("setting"),
            F.max_by(point, F.struct(metric_column(metric), "point_no")).alias("best"),
        )
        for setting, metric in objectives.items()
    ]
    return (
        with_negative_counts(score_curve(scored, {"score": score}))
        .agg(F.array(*optima).alias("optima"))
        .select(F.inline("optima"))
        .select("setting", "best.*")
        .fillna(0, ["tp", "fp", "fn", "tn"])
    )


def class_ecdf(scored: DataFrame, score: Column) -> DataFrame:
    """Compute the empirical CDF of ``score`` per class."""
    counts = scored.groupBy("is_attack", score.alias("score")).count()
    cumulative_counts = with_running_values(
        counts,
        ["is_attack"],
        ["score"],
        number="point_no",
        sums={"n_at_or_below": F.col("count")},
    )
    class_totals = cumulative_counts.groupBy("is_attack").agg(
        F.sum("count").alias("n_rows")
    )
    return cumulative_counts.join(F.broadcast(class_totals), "is_attack").select(
        class_name(F.col("is_attack")).alias("binary_label"),
        "point_no",
        "score",
        "n_at_or_below",
        (F.col("n_at_or_below") / F.col("n_rows")).alias("ecdf"),
    )


def class_score_summary(scored: DataFrame, score: Column) -> DataFrame:
    """Compute the mean, population standard deviation, exact median and p95 of ``score`` per class."""
    values = scored.select("is_attack", score.alias("value"))
    moments = values.groupBy("is_attack").agg(
        F.count("*").alias("n_rows"),
        F.avg("value").alias("mean_score"),
        F.stddev_pop("value").alias("std_score"),
    )
    return moments.join(
        exact_quantiles(values, ["is_attack"], [0.5, 0.95]), "is_attack"
    ).select(
        class_name(F.col("is_attack")).alias("binary_label"),
        *moments.columns[1:],
        F.col("quantiles")[0].alias("median_score"),
        F.col("quantiles")[1].alias("p95_score"),
    )


def class_density(scored: DataFrame, score: Column, n_bins: int = 100) -> DataFrame:
    """Compute a density histogram of ``score`` per class, including empty bins.

    Bins have equal width and span the combined score range of both classes.
    """
    low, high = scored.agg(F.min(score), F.max(score)).fillna(0.0).first()
    bin_width = (high - low) / n_bins or 1.0
    bin_no = F.least(F.floor((score - low) / bin_width), F.lit(n_bins - 1)).cast("int")
    n_rows = F.coalesce(F.col("counts")[F.col("bin_no")], F.lit(0))
    return (
        scored.groupBy("is_attack", bin_no.alias("bin_no"))
        .count()
        .groupBy("is_attack")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("total"),
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
        .select(
            class_name(F.col("is_attack")).alias("binary_label"),
            "bin_no",
            (low + F.col("bin_no") * bin_width).alias("bin_start"),
            n_rows.alias("n_rows"),
            (n_rows / F.col("total") / bin_width).alias("density"),
        )
    )
