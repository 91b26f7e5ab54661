"""Queries on the metric history and the model registry."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.runtime import run_concurrently, get_output_dir
from flowwarden.sources import metric_store, registry
from flowwarden.sources.storage import SnapshotTable
from flowwarden.sources.tables import read_table


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_store.parse_reports(read_table(spark, data_dir, "metric_reports"))


def metric_store_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append metric reports to a JSON Lines store and return all stored numeric metrics."""
    store = metric_store.MetricStore(spark, get_output_dir(spark, "metrics"))
    store.append(read_table(spark, data_dir, "metric_reports"))
    return store.numbers()


def metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the F1 history per reporter, with the change between consecutive reports."""
    return metric_store.compute_metric_trend(_reports(spark, data_dir), "f1")


def latest_metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 metric records, numbered from oldest to newest."""
    return metric_store.get_latest_reports(_reports(spark, data_dir), 100).select(
        "report_id",
        "step_no",
        "reported_at",
        "reporter",
        metric_store.model_name().alias("model_name"),
        metric_store.metric_value("f1").alias("f1"),
    )


def model_registry_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply events to a stored registry, publish unmatched deletions and return the active entries."""
    events = read_table(spark, data_dir, "registry_events")
    model_registry = registry.Registry(spark, get_output_dir(spark, "registry"))
    unknown_deletions_table = SnapshotTable(
        spark, f"{model_registry.folder}/unknown_deletions"
    )
    run_concurrently(
        spark,
        lambda: model_registry.apply(events),
        lambda: unknown_deletions_table.publish(registry.unknown_deletions(events)),
    )
    return model_registry.entries().drop(*registry.EXTRA_COLUMN_TYPES)


def unknown_version_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return no-op delete events, whose version was already removed or not yet registered."""
    return registry.unknown_deletions(read_table(spark, data_dir, "registry_events"))


def best_registered_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's best active version by highest F1 and by lowest false-positive rate."""
    entries = registry.get_active_entries(
        read_table(spark, data_dir, "registry_events")
    )
    return registry.get_best_entries(entries, {"f1": True, "fpr": False})
