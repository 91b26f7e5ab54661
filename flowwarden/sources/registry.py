"""The model registry: an event log of registrations and deletions, and the manifest derived from it.

An entry is active unless a later event removes it, so building the manifest needs no ordered replay.
Registrations are compared with the latest deletion per version and the latest replacement per tag.
"""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowwarden.errors import MissingArtifactError
from flowwarden.functions.numbers import is_finite
from flowwarden.functions.text import fingerprint
from flowwarden.functions.vectors import name_array
from flowwarden.operators.joins import lookup_join
from flowwarden.operators.ordered import with_running_values
from flowwarden.runtime import create_local_df
from flowwarden.schema import FEATURES, TABLES
from flowwarden.sources.storage import AppendOnlyTable, SnapshotTable

HIGHER_IS_BETTER = {"f1": True, "recall": True, "fpr": False, "auc": True}

# Columns that Registry.register records in addition to those of the event table.
EXTRA_COLUMN_TYPES = {"feature_fingerprint": "string", "metrics": "map<string, double>"}

_EXTRA_COLUMNS_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in EXTRA_COLUMN_TYPES.items()
)
_MANIFEST_SCHEMA = (
    "event_id bigint, model_name string, model_version string, model_tag string,"
    " registered_at timestamp_ntz, f1 double, recall double, fpr double, auc double,"
    f" {_EXTRA_COLUMNS_SCHEMA}"
)


def _event_sort_key() -> Column:
    return F.struct("happened_at", "event_id")


def _is_register_event() -> Column:
    return (F.col("event_kind") == "register") & F.col("model_name").isNotNull()


def _is_delete_event() -> Column:
    return F.col("event_kind") == "delete"


def _normalise_events(events: DataFrame) -> DataFrame:
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in EXTRA_COLUMN_TYPES.items()
        if name not in events.columns
    }
    return events.withColumns(missing_cols).fillna("", ["model_tag"])


def get_active_entries(events: DataFrame) -> DataFrame:
    """Return the registrations that have not been deleted or replaced by a later event."""
    events = _normalise_events(events)
    entries = events.where(_is_register_event())
    removals = [
        (["model_version"], events.where(_is_delete_event())),
        (["model_name", "model_tag"], entries.where("replaces")),
    ]
    for join_keys, removal_events in removals:
        latest_removals = removal_events.groupBy(*join_keys).agg(
            F.max(_event_sort_key()).alias("removed")
        )
        entries = lookup_join(entries, latest_removals, join_keys, "event_id", "left")
        entries = entries.where(
            F.isnull("removed") | (F.col("removed") <= _event_sort_key())
        ).drop("removed")
    metrics = [
        F.nanvl(f"quality.{name}", F.lit(None)).alias(name) for name in HIGHER_IS_BETTER
    ]
    return entries.select(
        "event_id",
        "model_name",
        "model_version",
        "model_tag",
        F.col("happened_at").alias("registered_at"),
        *metrics,
        *EXTRA_COLUMN_TYPES,
    ).dropDuplicates(["event_id"])


def unknown_deletions(events: DataFrame) -> DataFrame:
    """Return the delete events whose version was already removed or not yet registered."""
    events = (
        _normalise_events(events)
        .where(_is_register_event() | _is_delete_event())
        .drop("quality", *EXTRA_COLUMN_TYPES)
        .distinct()
    )
    descending_order = [F.desc("happened_at"), F.desc("event_id")]
    replacement = {
        "next_replacement": F.when(
            _is_register_event() & F.col("replaces"), _event_sort_key()
        )
    }
    deletion = {"next_deletion": F.when(_is_delete_event(), _event_sort_key())}
    events = with_running_values(
        events, ["model_name", "model_tag"], descending_order, previous=replacement
    )
    events = with_running_values(
        events, ["model_version"], descending_order, previous=deletion
    )
    matched_deletions = (
        events.where(_is_register_event())
        .where("next_replacement IS NULL OR next_deletion < next_replacement")
        .select("next_deletion.event_id")
        .distinct()
    )
    deletions = events.where(_is_delete_event()).select(
        "event_id", "happened_at", "model_version"
    )
    return deletions.join(matched_deletions, "event_id", "left_anti")


def get_best_entries(
    entries: DataFrame, higher_is_better: Mapping[str, bool]
) -> DataFrame:
    """Return the entry with the best finite value per model and metric, breaking ties by earliest registration."""
    id_cols = ["model_name", "event_id", "model_version", "registered_at"]
    is_maximised = F.col("metric").isin(
        [name for name, maximise in higher_is_better.items() if maximise]
    )
    loss = F.when(is_maximised, -F.col("metric_value")).otherwise(F.col("metric_value"))
    candidate = F.struct(
        loss, "registered_at", "event_id", "model_version", "metric_value"
    )
    return (
        entries.unpivot(id_cols, list(higher_is_better), "metric", "metric_value")
        .where(is_finite("metric_value"))
        .groupBy("model_name", "metric")
        .agg(F.min(candidate).alias("best"))
        .select(
            "model_name",
            "metric",
            "best.event_id",
            "best.model_version",
            "best.metric_value",
        )
    )


class Registry:
    """A directory of versioned models and their quality metrics. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir
        schema = f"{TABLES['registry_events']}, {_EXTRA_COLUMNS_SCHEMA}"
        self._events = AppendOnlyTable(spark, f"{base_dir}/events", schema)
        self._manifest = SnapshotTable(spark, f"{base_dir}/manifest", _MANIFEST_SCHEMA)

    def apply(self, events: DataFrame) -> None:
        """Merge a batch of events into the manifest, ignoring events that were already applied."""
        new_events = events.join(
            self._events.read(), "event_id", "left_anti"
        ).dropDuplicates(["event_id"])
        self._events.append(_normalise_events(new_events))
        self._manifest.publish(get_active_entries(self._events.read()))

    def entries(self) -> DataFrame:
        """Return the active model versions."""
        return self._manifest.read()

    def unknown_deletions(self) -> DataFrame:
        """Return the applied delete events that matched no active entry."""
        return unknown_deletions(self._events.read())

    def model_dir(self, version: str) -> str:
        """Return the artifact directory of a version created by :meth:`register`."""
        return f"{self.folder}/models/{version}"

    def register(
        self,
        name: str,
        save_fn: Callable[[str], None],
        metrics: Mapping[str, float | None],
        tag: str = "",
        replaces: bool = False,
    ) -> str:
        """Save a model to a new directory with ``save_fn``, register it with its metrics, and return its version."""
        version = datetime.now(UTC).strftime("%Y%m%d_%H%M%S_%f")
        save_fn(self.model_dir(version))
        standard_metrics = {metric: metrics.get(metric) for metric in HIGHER_IS_BETTER}
        event = self._event(
            "register", version, name, tag, replaces, standard_metrics, dict(metrics)
        )
        self.apply(
            event.withColumn("feature_fingerprint", fingerprint(name_array(FEATURES)))
        )
        return version

    def delete(self, version: str) -> bool:
        """Remove a version from the manifest but keep its files. Return False if it was not found."""
        found = not self.entries().where(F.col("model_version") == version).isEmpty()
        self.apply(self._event("delete", version, None, None, None, None, None))
        return found

    def best(
        self, name: str, metric: str = "f1", higher_is_better: bool | None = None
    ) -> Row:
        """Return the model's best entry by ``metric``; raise ``MissingArtifactError`` if no version has it."""
        maximise = (
            HIGHER_IS_BETTER.get(metric, True)
            if higher_is_better is None
            else higher_is_better
        )
        value = (
            F.col(metric) if metric in HIGHER_IS_BETTER else F.col("metrics")[metric]
        )
        entries = (
            self.entries()
            .where(F.col("model_name") == name)
            .withColumn("chosen", value)
        )
        best_entry = (
            get_best_entries(entries, {"chosen": maximise})
            .withColumn("metric", F.lit(metric))
            .first()
        )
        if best_entry is None:
            raise MissingArtifactError(
                f"no version of the model {name!r} has the metric {metric!r}"
            )
        return best_entry

    def _event(self, *fields) -> DataFrame:
        last_id = self._events.read().agg(F.max("event_id")).first()[0] or 0
        now = datetime.now(UTC).replace(tzinfo=None)
        schema = f"{TABLES['registry_events']}, metrics {EXTRA_COLUMN_TYPES['metrics']}"
        return create_local_df(self.spark, [(last_id + 1, now, *fields)], schema)
