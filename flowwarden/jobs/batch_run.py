"""Batch pipeline from raw capture files to a test report; each stage reads persisted upstream output."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.config import DEFAULTS, Settings
from flowwarden.functions.labels import class_code
from flowwarden.functions.measures import CONFUSION_CELLS, metric_column, metric_columns
from flowwarden.jobs.evaluation import evaluate_scaled
from flowwarden.jobs.preparation import prepare
from flowwarden.models.detectors import Detectors, load_catalog
from flowwarden.operators.cleaning import prepare_working_set
from flowwarden.schema import HEADER_NAMES
from flowwarden.sources.captures import CuratedFlows
from flowwarden.sources.storage import write_report


def run_batch_pipeline(
    capture_files: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    feature_headers: tuple[str, ...] = HEADER_NAMES,
) -> DataFrame:
    """Ingest, prepare, train and evaluate, returning each detector's test-set counts and macro F1.

    ``output_dir`` holds the curated table, whose manifest lists rejected files and dropped lines.
    Each run writes its prepared splits, models and reports to a new directory under ``runs``, so a
    rerun reflects the current input files.
    """
    spark = capture_files.sparkSession
    curated = CuratedFlows(spark, f"{output_dir}/curated", feature_headers)
    curated.upsert(capture_files)
    run_dir = f"{output_dir}/runs/{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
    write_report(curated.summary(), f"{run_dir}/ingestion")

    flows = curated.read()
    # Use double precision: rounding to float could move a value across a tree's split threshold.
    prepared_df = prepare(flows, f"{run_dir}/prepared", settings, precision="double")
    scaler, _ = load_catalog(spark, f"{run_dir}/prepared")
    Detectors.fit(
        prepare_working_set(flows, settings.train_days), settings, scaler=scaler
    ).save(f"{run_dir}/models")

    test_df = prepared_df.where("split_name = 'test'").select(
        (F.col("class_code") == class_code(F.lit(True))).alias("is_attack"),
        F.col("scaled").alias("features"),
    )
    n_train = F.lit(prepared_df.where("split_name = 'train'").count()).cast("bigint")
    return evaluate_scaled(
        Detectors.load(spark, f"{run_dir}/models"), test_df, run_dir
    ).select(
        "model_name",
        n_train.alias("n_train"),
        metric_column("n_rows").alias("n_test"),
        *metric_columns("n_attacks"),
        *CONFUSION_CELLS,
        "macro_f1",
    )
