"""Queries on incoming data: capture files, uploads and scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.functions.vectors import feature_vector
from flowwarden.jobs.scoring import (
    score_batches,
    score_uploads,
    score_upload_lines,
    summarize_uploads,
)
from flowwarden.models.detectors import Detectors, load_catalog
from flowwarden.operators.cleaning import with_binary_labels
from flowwarden.runtime import get_output_dir, spread
from flowwarden.sources.captures import CuratedFlows, delivery_report
from flowwarden.sources.requests import find_batch_errors
from flowwarden.sources.tables import read_table
from flowwarden.sources.uploads import check_columns


def _ingest_captures(spark: SparkSession, data_dir: str) -> CuratedFlows:
    _, headers = load_catalog(spark, data_dir)
    curated = CuratedFlows(spark, get_output_dir(spark, "curated"), headers)
    curated.upsert(spread(read_table(spark, data_dir, "capture_files")))
    return curated


def ingest_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, clean and load capture files into a curated table by day, and return its labelled rows."""
    columns = (
        "file_id",
        "line_no",
        "file_name",
        "capture_day",
        "features",
        "label",
        "binary_label",
    )
    flows = with_binary_labels(_ingest_captures(spark, data_dir).read())
    return flows.withColumn("features", feature_vector()).select(*columns)


def capture_ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest capture files and return the latest delivery per file name, with missing columns if rejected."""
    return _ingest_captures(spark, data_dir).manifest().drop("load")


def capture_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's validation status and the number of lines dropped during cleaning."""
    _, headers = load_catalog(spark, data_dir)
    return delivery_report(
        spread(read_table(spark, data_dir, "capture_files")), headers
    )


def upload_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload for missing model input columns and a matching schema fingerprint."""
    _, headers = load_catalog(spark, data_dir)
    return check_columns(read_table(spark, data_dir, "uploads"), headers)


def score_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every line of every upload with the saved detectors and export the results."""
    uploads = spread(read_table(spark, data_dir, "uploads"))
    return score_uploads(
        uploads, Detectors.load(spark, data_dir), get_output_dir(spark, "uploads")
    )


def upload_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows, predicted attacks and malformed lines per upload."""
    uploads = spread(read_table(spark, data_dir, "uploads"))
    return summarize_uploads(
        score_upload_lines(uploads, Detectors.load(spark, data_dir))
    )


def validate_batch_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid batches and feature vectors, with the error reason and the first invalid indices."""
    return find_batch_errors(spread(read_table(spark, data_dir, "score_requests")))


def score_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flow in the JSON batch requests and include per-flow errors in the results."""
    requests = spread(read_table(spark, data_dir, "score_requests"))
    return score_batches(
        requests, Detectors.load(spark, data_dir), get_output_dir(spark, "batches")
    )
