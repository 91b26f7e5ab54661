"""Batch scoring of stored flows, uploaded CSV files and JSON batch requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.decisions import prediction_columns
from flowwarden.models.detectors import Detectors
from flowwarden.operators.cleaning import prepare_working_set
from flowwarden.runtime import run_concurrently
from flowwarden.schema import ATTACK
from flowwarden.sources.requests import parse_batch_requests
from flowwarden.sources.storage import SnapshotTable
from flowwarden.sources.uploads import parse_upload_lines, with_original_columns

PARSE_ERROR_LABEL = "ERR"


def score_flows(flows: DataFrame, detectors: Detectors) -> DataFrame:
    """Return detector scores, predictions and the final decision for each flow with finite features."""
    scored_df = detectors.score(prepare_working_set(flows, labelled=False))
    return scored_df.select("flow_id", "attack_prob", "if_score").withColumns(
        prediction_columns()
    )


def score_upload_lines(uploads: DataFrame, detectors: Detectors) -> DataFrame:
    """Score every uploaded line; malformed lines get ERR predictions and zero scores."""
    prediction_cols = prediction_columns()
    return (
        detectors.score(parse_upload_lines(uploads, detectors.header_names))
        .withColumns(prediction_cols)
        .fillna(PARSE_ERROR_LABEL, list(prediction_cols))
        .fillna(0.0, ["attack_prob", "if_score"])
        .drop("features")
    )


def summarize_uploads(results: DataFrame) -> DataFrame:
    """Count flows, attacks and parse errors per upload."""
    return results.groupBy("upload_id").agg(
        F.count("*").alias("n_flows"),
        F.count_if(F.col("final_decision") == ATTACK).alias("n_attacks"),
        F.count_if(F.col("final_decision") == PARSE_ERROR_LABEL).alias("n_errors"),
    )


def score_uploads(
    uploads: DataFrame, detectors: Detectors, output_dir: str
) -> DataFrame:
    """Score uploads and write the results, a CSV export with the original columns, and a summary."""
    spark = uploads.sparkSession
    scored_df = SnapshotTable(spark, f"{output_dir}/results").publish(
        score_upload_lines(uploads, detectors)
    )
    results = scored_df.drop("names", "fields")
    export_df = with_original_columns(scored_df, detectors.header_names)
    run_concurrently(
        spark,
        lambda: SnapshotTable(spark, f"{output_dir}/export", file_format="csv").publish(
            export_df
        ),
        lambda: SnapshotTable(spark, f"{output_dir}/summary").publish(
            summarize_uploads(results)
        ),
    )
    return results


def score_batches(
    requests: DataFrame, detectors: Detectors, output_dir: str
) -> DataFrame:
    """Score every flow in the batch requests and write results and errors to the same table."""
    results = (
        detectors.score(parse_batch_requests(requests))
        .withColumn("final_decision", prediction_columns()["final_decision"])
        .drop("features")
        .distinct()
    )
    return SnapshotTable(requests.sparkSession, f"{output_dir}/results").publish(
        results
    )
