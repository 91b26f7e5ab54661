"""Cleaning, labelling and splitting of flow records.

Most operators take *clean flows*: the input columns plus ``features`` (all features as one
array), ``is_attack`` and ``binary_label``. Columns that a query does not use are pruned.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.config import DEFAULTS, Settings
from flowwarden.functions.labels import class_name, is_attack
from flowwarden.functions.numbers import all_finite, is_finite
from flowwarden.functions.vectors import feature_vector
from flowwarden.runtime import materialize, n_cores, splits_per_core
from flowwarden.schema import FEATURES

FLOWS_PER_PARTITION = 100_000


def has_finite_features() -> Column:
    """Check that no feature is null, NaN or infinite.

    One predicate per column would generate a method too long for the JVM to compile; looping
    over an array runs about twice as fast.
    """
    return F.forall(feature_vector(), is_finite).eqNullSafe(True)


def is_clean() -> Column:
    """Check that the flow has a label and finite features."""
    return F.col("label").isNotNull() & has_finite_features()


def on_days(days: Sequence[str]) -> Column:
    """Check that the flow's ``capture_day`` is in ``days``."""
    return F.col("capture_day").isin(*days)


def filter_finite_flows(flows: DataFrame) -> DataFrame:
    """Add ``features`` and keep the flows, labelled or not, whose features are all finite."""
    # The filter cannot be pushed below a generator, so the vector is built once for both the
    # predicate and the output.
    vectorised = flows.withColumn("vector", feature_vector()).selectExpr(
        "*", "stack(1, vector) AS features"
    )
    return vectorised.where(all_finite("features")).drop("vector")


def with_binary_labels(labelled: DataFrame) -> DataFrame:
    """Drop unlabelled rows and add ``is_attack`` and ``binary_label``."""
    return labelled.where(F.col("label").isNotNull()).withColumns(
        {"is_attack": is_attack(), "binary_label": class_name(is_attack())}
    )


def clean_flows(flows: DataFrame, days: Sequence[str] | None = None) -> DataFrame:
    """Return labelled flows with finite features, optionally filtered to ``days``."""
    return filter_finite_flows(
        with_binary_labels(flows if days is None else flows.where(on_days(days)))
    )


def prepare_working_set(
    flows: DataFrame, days: Sequence[str] | None = None, labelled: bool = True
) -> DataFrame:
    """Prepare flows for a job that scans their ``features`` repeatedly.

    Keeps flows with finite features and, if ``labelled`` is true, a label. A small input is
    cleaned once, repartitioned across all cores and checkpointed. A large input is rescanned on
    each pass, which is cheaper than materializing it.
    """
    selected_flows = flows if days is None else flows.where(on_days(days))
    valid_flows = filter_finite_flows(
        with_binary_labels(selected_flows) if labelled else selected_flows
    ).drop(*FEATURES)
    if splits_per_core(flows) > 1:
        return valid_flows
    # A single input split of highly compressed files can hold millions of flows.
    cores = n_cores(flows.sparkSession)
    partitions_per_core = max(
        math.ceil(selected_flows.count() / FLOWS_PER_PARTITION / cores), 1
    )
    return materialize(valid_flows.repartition(cores * partitions_per_core, "flow_id"))


def split_by_day(flows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter flows to the training and test days and add ``split_name``.

    Unlike a random split, a time-based split prevents later traffic from leaking into training.
    """
    split_name = F.when(on_days(settings.train_days), "train").otherwise("test")
    return flows.where(on_days(settings.train_days + settings.test_days)).withColumn(
        "split_name", split_name
    )


def feature_values(flows: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode ``features`` into one (``feature_pos``, ``value``) row per flow and feature.

    Aggregating this by position profiles every feature in one scan with a small generated loop,
    and only the partial aggregates are shuffled.
    """
    return flows.select(
        *extra_cols, F.posexplode("features").alias("feature_pos", "value")
    )
