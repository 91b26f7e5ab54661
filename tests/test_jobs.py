"""End-to-end job tests, mostly run through the CLI."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowwarden import cli
from flowwarden.config import TEST_DAYS, TRAIN_DAYS, WEEKDAYS
from flowwarden.errors import MissingArtifactError
from flowwarden.models.detectors import Detectors
from flowwarden.schema import FEATURES
from flowwarden.sources.registry import Registry
from flowwarden.sources.tables import read_table
from tests.by_hand import quality
from tests.support import QUERIES, clean_with_pandas, table


def read_latest_report(output_dir: str, name: str) -> pd.DataFrame:
    return pd.read_csv(max(Path(output_dir).glob(f"{name}/csv/*/*.csv")), index_col=0)


def create_drop_folder(data_dir: str, parent_dir: Path) -> str:
    files = pd.read_parquet(f"{data_dir}/capture_files.parquet").sort_values(
        ["arrived_at", "file_id"]
    )
    (parent_dir / "drop").mkdir()
    for file in files.itertuples():
        (parent_dir / "drop" / file.file_name).write_bytes(
            (file.csv_text or "").encode()
        )
    return str(parent_dir / "drop")


def test_prepared_flows_are_scaled_with_training_statistics_only(spark, tiny_dir):
    prepared = (
        QUERIES["prepare_training_data"](spark, tiny_dir)
        .toPandas()
        .set_index("flow_id")
        .sort_index()
    )
    flows = clean_with_pandas(tiny_dir, WEEKDAYS)
    train_features = clean_with_pandas(tiny_dir, TRAIN_DAYS)[list(FEATURES)]
    expected = (flows[list(FEATURES)] - train_features.mean()) / train_features.std(
        ddof=0
    ).replace(0, 1)
    np.testing.assert_allclose(
        np.stack(prepared.scaled), expected, rtol=1e-6, atol=1e-9
    )
    assert (prepared.class_code == (flows.label == "BENIGN")).all()
    assert ((prepared.split_name == "test") == flows.capture_day.isin(TEST_DAYS)).all()


def test_reloaded_models_reproduce_training_run_metrics(
    spark, tiny_dir, tmp_path, folder
):
    models_dir = str(tmp_path / "models")
    train_args = [
        "train",
        "--data",
        tiny_dir,
        "--output",
        models_dir,
        "--forest-trees",
        "9",
        "--contamination",
        "0.1",
    ]
    cli.main(train_args)
    for _ in range(2):
        cli.main(
            ["evaluate", "--data", tiny_dir, "--models", models_dir, "--output", folder]
        )
    original_f1 = read_latest_report(models_dir, "test_quality").macro_f1
    reloaded_f1 = read_latest_report(folder, "evaluation").macro_f1
    assert original_f1["random_forest"] == reloaded_f1["RandomForest"]
    assert original_f1["isolation_forest"] == reloaded_f1["IsolationForest"]
    detectors = Detectors.load(spark, models_dir)
    assert (
        detectors.forest.n_trees,
        detectors.metadata["seed"],
        detectors.metadata["train_days"],
    ) == (9, 42, list(TRAIN_DAYS))
    detectors.save(f"{models_dir}-copy", owner="night shift")
    assert {"owner", "contamination", "feature_fingerprint"} < set(
        Detectors.load(spark, f"{models_dir}-copy").metadata
    )
    assert len(list(Path(folder).glob("scaled_test/*/*"))) == 1
    with pytest.raises(FileExistsError):
        cli.main(train_args)


def test_staged_jobs_and_run_batch_produce_same_report_from_csv(
    spark, data_dir, tmp_path, folder
):
    landing_dir = create_drop_folder(data_dir, tmp_path)
    curated_dir = f"{folder}/curated"
    models_dir = f"{folder}/models"
    small_model_args = ["--forest-trees", "9", "--isolation-trees", "9"]
    cli.main(["ingest", "--csv-files", "--data", landing_dir, "--output", curated_dir])
    cli.main(
        [
            "prepare",
            "--curated",
            "--data",
            curated_dir,
            "--output",
            f"{folder}/prepared",
        ]
    )
    cli.main(
        [
            "train",
            "--curated",
            "--data",
            curated_dir,
            "--output",
            models_dir,
            *small_model_args,
        ]
    )
    cli.main(
        [
            "evaluate",
            "--curated",
            "--data",
            curated_dir,
            "--models",
            models_dir,
            "--output",
            folder,
        ]
    )
    cli.main(
        [
            "run-batch",
            "--csv-files",
            "--data",
            landing_dir,
            "--output",
            folder,
            *small_model_args,
        ]
    )
    staged_report = read_latest_report(folder, "evaluation")
    batch_report = read_latest_report(folder, "runs/*/evaluation")
    pd.testing.assert_frame_equal(staged_report, batch_report, atol=0.01)
    tp, fp, fn, tn = batch_report.loc["RandomForest", ["tp", "fp", "fn", "tn"]].astype(
        int
    )
    y_true, y_pred = (
        np.repeat(labels, [tp, fp, fn, tn]) > 0
        for labels in ([1, 0, 1, 0], [1, 1, 0, 0])
    )
    assert batch_report.macro_f1["RandomForest"] == pytest.approx(
        quality(y_true, y_pred)["macro_f1"]
    )
    assert (
        len(y_true)
        == spark.read.parquet(f"{folder}/prepared/scaled")
        .where("split_name = 'test'")
        .count()
    )


def test_load_error_identifies_missing_artifact(spark, tiny_dir, folder):
    with pytest.raises(MissingArtifactError, match="scaler"):
        Detectors.load(spark, folder)
    read_table(spark, tiny_dir, "feature_catalog").write.parquet(
        f"{folder}/feature_catalog.parquet"
    )
    trees_df = read_table(spark, tiny_dir, "model_trees").where(
        "model_name = 'random_forest'"
    )
    trees_df.write.parquet(f"{folder}/model_trees.parquet")
    with pytest.raises(MissingArtifactError, match="isolation_forest"):
        Detectors.load(spark, folder)


@pytest.mark.parametrize("command", [["ingest"], ["stream", "ingest"]], ids=" ".join)
def test_ingestion_is_idempotent(spark, tiny_dir, tmp_path, folder, command):
    landing_dir = create_drop_folder(tiny_dir, tmp_path)
    for _ in range(2):
        cli.main([*command, "--csv-files", "--data", landing_dir, "--output", folder])
    expected_count = (
        QUERIES["capture_file_report"](spark, tiny_dir).agg(F.sum("n_kept")).first()[0]
    )
    assert spark.read.parquet(f"{folder}/lines").count() == expected_count


def test_full_pipeline_emits_explained_alerts_for_unseen_attacks(
    spark, data_dir, folder
):
    cli.main(["query", "raw_files_to_alerts", "--data", data_dir, "--output", folder])
    alerts = pd.read_parquet(f"{folder}/result").set_index("flow_id")
    registry = Registry(spark, f"{folder}/lifecycle/registry")
    assert (
        Detectors.load(
            spark, registry.model_dir(registry.best("detectors").model_version)
        ).forest.n_trees
        == 150
    )
    flows = clean_with_pandas(data_dir, WEEKDAYS)
    is_high_confidence = flows.index.isin(alerts.index[alerts.attack_prob > 0.7])
    assert flows.index.isin(alerts.index)[flows.label != "BENIGN"].mean() > 0.75
    assert (flows.label[is_high_confidence] != "BENIGN").mean() > 0.85
    assert (alerts.top_features.map(len) == 3).all()
