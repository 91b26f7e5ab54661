"""Profiling reports on flows: data quality, class balance and feature statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.functions.labels import (
    attack_type,
    class_name,
    is_attack,
    taxonomy_class,
)
from flowwarden.functions.numbers import is_infinite, is_missing, safe_divide
from flowwarden.functions.vectors import feature_name, feature_vector
from flowwarden.operators.cleaning import feature_values, is_clean
from flowwarden.operators.ordered import with_rank, with_running_values
from flowwarden.runtime import materialize


def missing_values(flows: DataFrame) -> DataFrame:
    """Count missing and infinite values per feature in raw flows, omitting features with neither."""
    total_invalid = F.col("nan_count") + F.col("inf_count")
    return (
        feature_values(flows.select(feature_vector().alias("features")))
        .groupBy("feature_pos")
        .agg(
            F.count("*").alias("n_flows"),
            F.count_if(is_missing("value")).alias("nan_count"),
            F.count_if(is_infinite("value")).alias("inf_count"),
        )
        .where(total_invalid > 0)
        .select(
            feature_name().alias("feature"),
            "nan_count",
            "inf_count",
            total_invalid.alias("total_bad"),
            (100 * total_invalid / F.col("n_flows")).alias("pct_bad"),
        )
    )


def cleaning_summary(flows: DataFrame, by: str = "capture_day") -> DataFrame:
    """Count, per group, the raw flows dropped by cleaning and the remaining flows in each class."""
    return (
        flows.select(by, is_clean().alias("clean"), is_attack().alias("is_attack"))
        .groupBy(by)
        .agg(
            F.count("*").alias("n_raw"),
            F.count_if(~F.col("clean")).alias("n_dropped"),
            F.count_if("clean").alias("n_rows"),
            F.count_if(F.col("clean") & F.col("is_attack")).alias("n_attacks"),
            F.count_if(F.col("clean") & ~F.col("is_attack")).alias("n_benign"),
        )
        .withColumn("attack_pct", safe_divide(100 * F.col("n_attacks"), "n_rows"))
    )


def class_balance(clean_flows: DataFrame, by: str = "split_name") -> DataFrame:
    """Compute class counts and balanced class weights per group."""
    group_window = Window.partitionBy(by)
    n_flows = F.col("n_flows")
    total = F.sum(n_flows).over(group_window)
    n_attacks = F.sum(F.when(F.col("is_attack"), n_flows)).over(group_window)
    return (
        clean_flows.groupBy(by, "is_attack")
        .agg(F.count("*").alias("n_flows"))
        .select(
            by,
            class_name(F.col("is_attack")).alias("binary_label"),
            n_flows,
            (100 * n_flows / total).alias("pct"),
            (total / (F.count("*").over(group_window) * n_flows)).alias("class_weight"),
            ((total - n_attacks) / n_attacks).alias("benign_per_attack"),
        )
    )


def attack_types(clean_flows: DataFrame, rare_pct: float = 0.1) -> DataFrame:
    """Rank attack types by descending flow count, flagging rare types and unknown labels."""
    counts = materialize(
        clean_flows.groupBy(attack_type().alias("attack_type")).agg(
            F.count("*").alias("n_flows")
        )
    )
    pct = 100 * F.col("n_flows") / counts.agg(F.sum("n_flows")).scalar()
    return with_running_values(
        counts, [], [F.desc("n_flows"), "attack_type"], number="rank_no"
    ).select(
        "attack_type",
        F.col("rank_no").cast("int"),
        "n_flows",
        pct.alias("pct"),
        (pct < rare_pct).alias("is_rare"),
        taxonomy_class(F.col("attack_type")).alias("taxonomy_class"),
    )


def feature_summary(clean_flows: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation, min and max of each feature per class."""
    return (
        feature_values(clean_flows, "is_attack")
        .groupBy("is_attack", "feature_pos")
        .agg(
            class_name(F.col("is_attack")).alias("binary_label"),
            feature_name().alias("feature"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .drop("is_attack", "feature_pos")
    )


def label_correlation(clean_flows: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` features by absolute Pearson correlation with the attack label."""
    # F.corr raises on a constant column in ANSI mode; constant features get null here.
    stddev_product = F.stddev_pop("value") * F.stddev_pop("attack")
    correlations = (
        feature_values(clean_flows, F.col("is_attack").cast("double").alias("attack"))
        .groupBy("feature_pos")
        .agg(
            F.abs(F.try_divide(F.covar_pop("value", "attack"), stddev_product)).alias(
                "abs_correlation"
            )
        )
        .withColumn("feature", feature_name())
    )
    return (
        with_rank(
            correlations, F.round("abs_correlation", 9).desc_nulls_last(), "feature"
        )
        .where(F.col("rank_no") <= top_n)
        .select("feature", "rank_no", "abs_correlation")
    )


def dates_by_split(split_flows: DataFrame) -> DataFrame:
    """Count train and test flows per calendar date; ``in_both`` flags leakage across the split."""
    return (
        split_flows.groupBy(F.to_date("captured_at").alias("captured_on"))
        .agg(
            F.count_if(F.col("split_name") == "train").alias("n_train"),
            F.count_if(F.col("split_name") == "test").alias("n_test"),
        )
        .withColumn("in_both", (F.col("n_train") > 0) & (F.col("n_test") > 0))
    )


def summarize_leakage(date_counts: DataFrame) -> DataFrame:
    """Aggregate :func:`dates_by_split` output into one row with a pass flag and the overlapping dates."""
    return date_counts.where("in_both").agg(
        (F.count("*") == 0).alias("passed"),
        F.sort_array(F.collect_list("captured_on")).alias("overlapping_dates"),
    )
