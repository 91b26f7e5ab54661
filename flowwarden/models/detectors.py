"""Fit, save, load and apply the two deployable detectors and their shared scaler."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.config import DEFAULTS, Settings
from flowwarden.errors import MissingArtifactError
from flowwarden.functions.decisions import RANDOM_FOREST, ISOLATION_FOREST
from flowwarden.functions.text import fingerprint
from flowwarden.functions.vectors import name_array
from flowwarden.models.binning import to_examples
from flowwarden.models.forest import ForestSpec, fit_forest
from flowwarden.models.isolation import (
    anomaly_score,
    fit_isolation_forest,
    score_offsets,
    with_path_length,
)
from flowwarden.models.trees import Forest, with_leaf_means
from flowwarden.operators.features import Scaler
from flowwarden.runtime import run_concurrently, create_local_df
from flowwarden.schema import CLASS_ORDER, FEATURES, HEADER_NAMES, TABLES
from flowwarden.sources.storage import exists
from flowwarden.sources.tables import read_table, table_path


def _read_model_table(
    spark: SparkSession, model_dir: str, table: str, artifact_name: str
) -> DataFrame:
    if not exists(spark, table_path(model_dir, table)):
        raise MissingArtifactError(
            f"{artifact_name} not found: {table_path(model_dir, table)} is missing"
        )
    return read_table(spark, model_dir, table)


def load_catalog(spark: SparkSession, model_dir: str) -> tuple[Scaler, tuple[str, ...]]:
    """Load the saved scaler and the feature names used in CSV and JSON."""
    catalog_df = _read_model_table(spark, model_dir, "feature_catalog", "scaler")
    rows = catalog_df.orderBy("feature_pos").take(len(FEATURES) + 1)
    if tuple(row.feature for row in rows) != FEATURES:
        missing_features = sorted(set(FEATURES) - {row.feature for row in rows})
        raise MissingArtifactError(
            f"the scaler in {model_dir} has other features; missing: {missing_features}"
        )
    means, scales, header_names = zip(
        *((r.saved_mean, r.saved_scale, r.header_name) for r in rows)
    )
    return Scaler(means, scales), header_names


def load_forest(
    spark: SparkSession, model_dir: str, model_name: str = RANDOM_FOREST
) -> Forest:
    """Load a saved tree ensemble by name."""
    trees_df = _read_model_table(spark, model_dir, "model_trees", model_name)
    forest = Forest(trees_df.where(F.col("model_name") == model_name))
    if forest.n_trees == 0:
        raise MissingArtifactError(
            f"{model_name} not found: {model_dir} has no trees of it"
        )
    return forest


def load_offset(spark: SparkSession, model_dir: str) -> float:
    """Load the saved isolation forest's anomaly threshold."""
    trees_df = _read_model_table(spark, model_dir, "model_trees", "anomaly cut-off")
    row = (
        trees_df.where(F.col("model_name") == ISOLATION_FOREST)
        .select("score_offset")
        .first()
    )
    if row is None:
        raise MissingArtifactError(
            f"anomaly cut-off not found: {model_dir} has no {ISOLATION_FOREST}"
        )
    return row.score_offset


def load_metadata(spark: SparkSession, model_dir: str) -> dict:
    """Load the metadata saved with the models, or return an empty dict if there is none."""
    path = table_path(model_dir, "model_metadata")
    if not exists(spark, path):
        return {}
    record = spark.read.parquet(path).first().asDict()
    return json.loads(record.pop("details")) | record


def save_scaler(spark: SparkSession, model_dir: str, scaler: Scaler) -> None:
    """Write the scaler, feature order and class order; fails if the directory already has a scaler."""
    features = zip(
        FEATURES, range(len(FEATURES)), HEADER_NAMES, scaler.means, scaler.scales
    )
    rows = [
        (name, position, header, None, mean, scale)
        for name, position, header, mean, scale in features
    ]
    catalog_df = create_local_df(spark, rows, TABLES["feature_catalog"])
    catalog_df.coalesce(1).write.parquet(table_path(model_dir, "feature_catalog"))
    classes_df = create_local_df(
        spark, enumerate(CLASS_ORDER), "class_code int, class_name string"
    )
    classes_df.coalesce(1).write.parquet(table_path(model_dir, "class_order"))


def save_models(
    model_dir: str,
    forests: dict[str, Forest],
    scaler: Scaler = Scaler(),
    offset: float = 0.0,
    metadata: Mapping | None = None,
) -> None:
    """Write named ensembles with their scaler and anomaly threshold to a new directory.

    Also records the save timestamp, the feature fingerprint and any JSON-serializable ``metadata``.
    """
    forest_dfs = [
        forest.trees.withColumns(
            {"model_name": F.lit(name), "score_offset": F.lit(offset)}
        )
        for name, forest in forests.items()
    ]
    trees_df = reduce(DataFrame.union, forest_dfs)
    save_scaler(trees_df.sparkSession, model_dir, scaler)
    trees_df.write.parquet(table_path(model_dir, "model_trees"))
    record = datetime.now(UTC).isoformat(timespec="seconds"), json.dumps(
        dict(metadata or {})
    )
    metadata_df = create_local_df(
        trees_df.sparkSession, [record], "saved_at string, details string"
    )
    metadata_df = metadata_df.withColumn(
        "feature_fingerprint", fingerprint(name_array(FEATURES))
    )
    metadata_df.write.parquet(table_path(model_dir, "model_metadata"))


@dataclass(frozen=True)
class Detectors:
    """A supervised and an unsupervised detector that share the same scaled features."""

    scaler: Scaler
    forest: Forest
    isolation: Forest
    offset: float
    header_names: tuple[str, ...] = HEADER_NAMES
    metadata: Mapping = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        settings: Settings = DEFAULTS,
        is_normal: Column | None = None,
        scaler: Scaler | None = None,
    ) -> "Detectors":
        """Train on cleaned flows; the isolation forest uses only those matching ``is_normal`` (default: benign)."""
        is_normal = ~F.col("is_attack") if is_normal is None else is_normal
        scaler = scaler or Scaler.fit(train_df)

        def fit_supervised() -> Forest:
            spec = ForestSpec(settings.forest_trees, seed=settings.seed)
            return fit_forest(to_examples(train_df).scaled(scaler), spec)

        def fit_unsupervised() -> tuple[Forest, float]:
            normal_df = scaler.apply(train_df).where(is_normal)
            isolation = fit_isolation_forest(
                normal_df, settings.isolation_trees, settings.seed
            )
            offsets = score_offsets(
                with_path_length(normal_df, isolation), [settings.contamination]
            )
            return isolation, offsets[0]

        forest, (isolation, offset) = run_concurrently(
            train_df.sparkSession, fit_supervised, fit_unsupervised
        )
        return cls(scaler, forest, isolation, offset, metadata=asdict(settings))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Detectors":
        """Load saved detectors; fails with the name of the first missing artifact."""
        (scaler, header_names), forest, isolation, offset, metadata = run_concurrently(
            spark,
            lambda: load_catalog(spark, model_dir),
            lambda: load_forest(spark, model_dir, RANDOM_FOREST),
            lambda: load_forest(spark, model_dir, ISOLATION_FOREST),
            lambda: load_offset(spark, model_dir),
            lambda: load_metadata(spark, model_dir),
        )
        return cls(scaler, forest, isolation, offset, header_names, metadata)

    def save(self, model_dir: str, **metadata) -> None:
        """Write the artifacts that :meth:`load` needs, plus any extra ``metadata``, to a new directory."""
        forests = {RANDOM_FOREST: self.forest, ISOLATION_FOREST: self.isolation}
        save_models(
            model_dir, forests, self.scaler, self.offset, {**self.metadata, **metadata}
        )

    def score(
        self, flows: DataFrame, scaled: bool = False, timed: bool = False
    ) -> DataFrame:
        """Add ``attack_prob``, ``if_score`` and, if ``timed``, ``latency_ms``; null for flows without features."""
        forests = {"attack_prob": self.forest, "path_length": self.isolation}
        scored_df = with_leaf_means(
            flows, forests, None if scaled else self.scaler, timed
        )
        return scored_df.withColumn("if_score", anomaly_score(self.offset)).drop(
            "path_length"
        )
