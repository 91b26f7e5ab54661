"""Queries that apply the saved detectors, and evaluate and explain them on the test days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.config import TEST_DAYS
from flowwarden.functions.decisions import forest_flag
from flowwarden.jobs import evaluation, scoring
from flowwarden.models import shapley
from flowwarden.models.detectors import Detectors
from flowwarden.models.trees import Forest
from flowwarden.operators.detections import detection_coverage
from flowwarden.operators.features import Scaler
from flowwarden.plans.inputs import read_clean_flows, read_flows
from flowwarden.runtime import repartition_by_row_count, get_output_dir


def _score_test_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    detectors = Detectors.load(spark, data_dir)
    return evaluation.labelled_scores(
        detectors, read_clean_flows(spark, data_dir, TEST_DAYS)
    )


def _load_explanation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Forest, Scaler]:
    detectors = Detectors.load(spark, data_dir)
    flows = repartition_by_row_count(
        read_clean_flows(spark, data_dir, TEST_DAYS), shapley.FLOWS_PER_TASK
    )
    return flows, detectors.forest, detectors.scaler


def score_all_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved detectors' scores and decisions for every flow with finite features."""
    return scoring.score_flows(
        read_flows(spark, data_dir), Detectors.load(spark, data_dir)
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job and return metrics for both detectors and their OR ensemble."""
    results_dir = get_output_dir(spark, "results")
    return evaluation.evaluate(read_flows(spark, data_dir), data_dir, results_dir)


def model_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two detectors, with one row per metric."""
    results_dir = get_output_dir(spark, "results")
    return evaluation.compare_detectors(_score_test_flows(spark, data_dir), results_dir)


def ensemble_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the detectors with their OR, AND and weighted-vote ensembles."""
    results_dir = get_output_dir(spark, "results")
    return evaluation.compare_ensembles(_score_test_flows(spark, data_dir), results_dir)


def anomaly_threshold_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the isolation forest's saved threshold with the F1-optimal and F2-optimal thresholds."""
    results_dir = get_output_dir(spark, "results")
    return evaluation.compare_anomaly_cutoffs(
        _score_test_flows(spark, data_dir), results_dir
    )


def coverage_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows per attack type flagged by each detector, by the signature rules, or by none."""
    return detection_coverage(
        Detectors.load(spark, data_dir).score(
            read_clean_flows(spark, data_dir, TEST_DAYS)
        )
    )


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values for each test flow's attack probability."""
    attributions = shapley.with_contributions(
        *_load_explanation_inputs(spark, data_dir)
    )
    return attributions.select("flow_id", "attack_prob", "base_value", "contributions")


def shap_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by mean absolute SHAP value."""
    return shapley.global_ranking(*_load_explanation_inputs(spark, data_dir)).where(
        "rank_no <= 20"
    )


def shap_alert_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 SHAP features and their direction for each random forest attack prediction."""
    return shapley.explain(
        *_load_explanation_inputs(spark, data_dir), chosen=forest_flag(), top=10
    )


def shap_benign_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 SHAP features for each of the random forest's true negatives."""
    is_true_negative = ~forest_flag() & ~F.col("is_attack")
    return shapley.explain(
        *_load_explanation_inputs(spark, data_dir), chosen=is_true_negative, top=15
    )


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP dependence for the top feature, using the second-ranked as the interaction feature."""
    explanation_inputs = _load_explanation_inputs(spark, data_dir)
    top_feature, interaction_feature = shapley.strongest_features(
        *explanation_inputs, count=2
    )
    return shapley.dependence(*explanation_inputs, top_feature, interaction_feature)


def shap_vs_impurity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap between the top 20 features by SHAP and by impurity importance."""
    return shapley.ranking_overlap(*_load_explanation_inputs(spark, data_dir))
