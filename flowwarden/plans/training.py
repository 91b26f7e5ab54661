"""Queries that train and tune models on the flows."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.config import DEFAULTS, TEST_DAYS, TRAIN_DAYS
from flowwarden.functions.decisions import (
    RANDOM_FOREST,
    ISOLATION_FOREST,
    forest_flag,
    isolation_flag,
)
from flowwarden.functions.labels import class_name
from flowwarden.jobs import training
from flowwarden.jobs.batch_run import run_batch_pipeline
from flowwarden.jobs.lifecycle import run_lifecycle
from flowwarden.jobs.preparation import prepare
from flowwarden.jobs.retraining import DAILY_REPORT, retrain_on_drift
from flowwarden.models import isolation, tuning
from flowwarden.models.baselines import compare_baselines, neighbour_vote
from flowwarden.models.binning import to_examples
from flowwarden.models.detectors import load_catalog, save_models
from flowwarden.models.forest import fit_forest, with_attack_prob
from flowwarden.operators.cleaning import on_days, split_by_day
from flowwarden.operators.confusion import label_confusion, label_report
from flowwarden.operators.features import Scaler
from flowwarden.plans.inputs import (
    empty_without_clean_flows,
    read_clean_flows,
    read_flows,
)
from flowwarden.runtime import materialize, get_output_dir, spread
from flowwarden.sources.tables import read_table, stream_table

_COUNTS_SCHEMA = (
    "n_test bigint, n_attacks bigint, tp bigint, fp bigint, fn bigint, tn bigint"
)
_QUALITY_SCHEMA = f"{_COUNTS_SCHEMA}, macro_precision double, macro_recall double, macro_f1 double, auc double"


def _scaled_splits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    flows = split_by_day(read_clean_flows(spark, data_dir))
    scaled = Scaler.fit(flows.where(on_days(TRAIN_DAYS))).apply(flows)
    scaled = materialize(
        scaled.select("flow_id", "split_name", "is_attack", "features")
    )
    return scaled.where("split_name = 'train'"), scaled.where("split_name = 'test'")


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, label and scale both splits, fitting the scaler on the training days only."""
    flows = read_table(spark, data_dir, "flows", verify=True)
    return prepare(flows, get_output_dir(spark, "prepared"))


@empty_without_clean_flows(f"model_name string, n_train bigint, {_QUALITY_SCHEMA}")
def train_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both detectors and return their test metrics."""
    return training.train(read_flows(spark, data_dir), get_output_dir(spark, "models"))


@empty_without_clean_flows(
    "flow_id bigint, binary_label string, attack_prob double, prediction string"
)
def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, then predict each test flow's attack probability."""
    flows = read_clean_flows(spark, data_dir)
    forest = fit_forest(to_examples(flows.where(on_days(TRAIN_DAYS))))
    save_models(
        get_output_dir(spark, "models"),
        {RANDOM_FOREST: forest},
        metadata=asdict(DEFAULTS),
    )
    return with_attack_prob(flows.where(on_days(TEST_DAYS)), forest).select(
        "flow_id",
        "binary_label",
        "attack_prob",
        class_name(forest_flag()).alias("prediction"),
    )


@empty_without_clean_flows(
    "flow_id bigint, split_name string, binary_label string, if_score double, prediction string"
)
def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on benign training flows, save it and score both splits."""
    flows = split_by_day(read_clean_flows(spark, data_dir))
    is_benign_train = "split_name = 'train' AND NOT is_attack"
    forest = isolation.fit_isolation_forest(flows.where(is_benign_train))
    passthrough_cols = ["flow_id", "split_name", "binary_label"]
    path_lengths = isolation.with_path_length(flows, forest).select(
        *passthrough_cols, "is_attack", "path_length"
    )
    path_lengths = materialize(path_lengths)
    (offset,) = isolation.score_offsets(
        path_lengths.where(is_benign_train), [DEFAULTS.contamination]
    )
    save_models(
        get_output_dir(spark, "models"),
        {ISOLATION_FOREST: forest},
        offset=offset,
        metadata=asdict(DEFAULTS),
    )
    scored = path_lengths.select(
        *passthrough_cols, isolation.anomaly_score(offset).alias("if_score")
    )
    return scored.withColumn("prediction", class_name(isolation_flag()))


@empty_without_clean_flows(
    "contamination double, n_test bigint, train_share double, n_flags bigint,"
    " attack_recall double, fpr double, macro_precision double, macro_recall double,"
    " macro_f1 double, is_best boolean"
)
def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the isolation forest's test metrics for each candidate contamination value."""
    results = training.tune_contamination(
        read_flows(spark, data_dir), get_output_dir(spark, "models")
    )
    return results.drop("score_offset")


@empty_without_clean_flows(
    "capture_day string, n_flows bigint, n_attacks bigint, attack_types array<string>,"
    " rf_recall double, rf_macro_f1 double, rf_fpr double,"
    " if_recall double, if_macro_f1 double, if_fpr double"
)
def cross_day_drift_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how detectors trained on Monday and Tuesday degrade as new attack types appear."""
    return training.study_decay(
        read_flows(spark, data_dir), get_output_dir(spark, "results")
    )


@empty_without_clean_flows(
    f"variant_name string, n_features int, {_COUNTS_SCHEMA}, attack_recall double, macro_f1 double"
)
def port_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ablation study of the random forest's destination port feature."""
    return training.study_port_reliance(read_flows(spark, data_dir))


@empty_without_clean_flows(
    "flow_id bigint, label string, held_out boolean, predicted_label string"
)
def multiclass_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multiclass forest with a 20% holdout and predict each training-day flow's attack type."""
    flows = read_clean_flows(spark, data_dir, TRAIN_DAYS)
    return training.study_attack_naming(flows, get_output_dir(spark, "results"))


def multiclass_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the multiclass forest's per-label precision, recall, F1 and support on the holdout set."""
    return label_report(
        label_confusion(multiclass_forest(spark, data_dir).where("held_out"))
    )


@empty_without_clean_flows(tuning.CROSS_VALIDATION)
def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stratified 5-fold cross-validation of the random forest on all training flows."""
    return tuning.cross_validate(read_clean_flows(spark, data_dir, TRAIN_DAYS))


@empty_without_clean_flows(tuning.TRIALS)
def forest_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 20 random hyperparameter combinations, then refit and save the best forest."""
    trials, best_forest = tuning.random_search(
        read_clean_flows(spark, data_dir, TRAIN_DAYS)
    )
    metadata = {
        **trials.where("is_best").first().asDict(),
        "seed": DEFAULTS.seed,
        "train_days": TRAIN_DAYS,
    }
    save_models(
        get_output_dir(spark, "models"), {RANDOM_FOREST: best_forest}, metadata=metadata
    )
    return trials


@empty_without_clean_flows(f"model_name string, {_QUALITY_SCHEMA}")
def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the six baseline classifiers used to benchmark the random forest."""
    return compare_baselines(*_scaled_splits(spark, data_dir))


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test flow by majority vote of its five nearest training flows."""
    return neighbour_vote(*_scaled_splits(spark, data_dir)).select(
        "flow_id",
        class_name(F.col("is_attack")).alias("binary_label"),
        F.col("neighbours.flow_id").alias("neighbour_ids"),
        "attack_share",
        class_name(F.col("attack_share") >= 0.5).alias("prediction"),
    )


@empty_without_clean_flows(DAILY_REPORT)
def drift_triggered_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the days in order, retraining and registering the forest after significant drift."""
    return retrain_on_drift(
        read_flows(spark, data_dir), get_output_dir(spark, "retraining")
    )


def raw_files_to_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the capture files, prepare the data, train on the earlier days and evaluate on the later ones."""
    _, headers = load_catalog(spark, data_dir)
    capture_files = spread(read_table(spark, data_dir, "capture_files"))
    return run_batch_pipeline(
        capture_files, get_output_dir(spark, "batch"), feature_headers=headers
    )


def raw_files_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the capture files, train, tune and register models, then stream alerts with explanations."""
    _, headers = load_catalog(spark, data_dir)
    capture_files = spread(read_table(spark, data_dir, "capture_files"))
    flow_stream = stream_table(spark, data_dir, "flows")
    alerts = run_lifecycle(
        capture_files, flow_stream, get_output_dir(spark, "lifecycle"), headers
    )
    return alerts.select(
        "flow_id",
        "alert_id",
        "sensor_id",
        "captured_at",
        "severity",
        "attack_prob",
        "if_score",
        "rule_matches",
        F.col("reasons.feature").alias("top_features"),
        F.col("reasons.contribution").alias("top_contributions"),
    )
