"""Feature engineering. Each fitted transform stores a few parameters per feature.

``fit`` computes those parameters by aggregating training flows. ``apply`` is a plain projection
of the ``features`` column, so it needs no shuffle and also works on streaming DataFrames.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.numbers import double_array
from flowwarden.functions.vectors import feature_name, feature_position, subvector
from flowwarden.operators.cleaning import feature_values
from flowwarden.operators.quantiles import exact_quantiles
from flowwarden.runtime import create_local_df
from flowwarden.schema import FEATURE_GROUPS, FEATURES

EPSILON = 1e-9


def aggregate_per_feature(flows: DataFrame, **aggregates: Column) -> list[Row]:
    """Aggregate ``value`` per feature and collect in vector order; empty input returns no rows."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return sorted(
        feature_values(flows).groupBy("feature_pos").agg(*agg_exprs).collect()
    )


def _map_features(flows: DataFrame, transform_fn) -> DataFrame:
    return flows.withColumn("features", F.transform("features", transform_fn))


@dataclass(frozen=True)
class Scaler:
    """Standardises by mean and population standard deviation; a constant feature has scale 1."""

    means: tuple[float, ...] = (0.0,) * len(FEATURES)
    scales: tuple[float, ...] = (1.0,) * len(FEATURES)

    @classmethod
    def fit(cls, flows: DataFrame) -> "Scaler":
        """Fit in one scan. Empty input returns an identity scaler."""
        is_constant = F.min("value") == F.max("value")
        rows = aggregate_per_feature(
            flows,
            mean=F.when(is_constant, F.min("value")).otherwise(F.avg("value")),
            deviation=F.when(~is_constant, F.stddev_pop("value")),
        )
        if not rows:
            return cls()
        return cls(
            tuple(row.mean for row in rows), tuple(row.deviation or 1.0 for row in rows)
        )

    def apply(self, flows: DataFrame) -> DataFrame:
        """Standardise the ``features`` column."""
        means = double_array(self.means)
        scales = double_array(self.scales)
        return _map_features(flows, lambda value, i: (value - means[i]) / scales[i])


@dataclass(frozen=True)
class Clipper:
    """Clips each feature to a range so that outliers cannot dominate a fit."""

    lower: tuple[float, ...]
    upper: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        flows: DataFrame,
        low: float = 0.01,
        high: float = 0.99,
        exclude: Collection[str] = (),
    ) -> "Clipper":
        """Use the exact ``low`` and ``high`` quantiles as bounds for each feature not in ``exclude``."""
        if low > high:
            raise ValueError(f"the lower quantile {low} exceeds the upper one {high}")
        if unknown := set(exclude) - set(FEATURES):
            raise ValueError(f"cannot exclude unknown features: {sorted(unknown)}")
        bounds = [(-math.inf, math.inf)] * len(FEATURES)
        quantiles = exact_quantiles(feature_values(flows), ["feature_pos"], [low, high])
        for position, feature_bounds in quantiles.collect():
            if FEATURES[position] not in exclude:
                bounds[position] = feature_bounds
        return cls(*zip(*bounds))

    def apply(self, flows: DataFrame) -> DataFrame:
        """Clip the ``features`` column to the fitted bounds."""
        lower = double_array(self.lower)
        upper = double_array(self.upper)
        return _map_features(
            flows, lambda value, i: F.least(F.greatest(value, lower[i]), upper[i])
        )


@dataclass(frozen=True)
class LogTransform:
    """Applies ln(1 + value) to the features listed in ``logged``."""

    logged: tuple[str, ...]

    @classmethod
    def fit(cls, flows: DataFrame, max_skewness: float = 3.0) -> "LogTransform":
        """Select non-negative features whose absolute bias-corrected skewness exceeds ``max_skewness``."""
        n = F.count("*").cast("double")
        skewness = F.when(n > 2, F.skewness("value") * F.sqrt(n * (n - 1)) / (n - 2))
        has_variance = F.min("value") < F.max("value")
        rows = aggregate_per_feature(
            flows,
            chosen=has_variance
            & (F.min("value") >= 0)
            & (F.abs(skewness) > max_skewness),
        )
        return cls(tuple(FEATURES[row.feature_pos] for row in rows if row.chosen))

    def apply(self, flows: DataFrame) -> DataFrame:
        """Log-transform the selected elements of the ``features`` column."""
        log_mask = double_array(name in self.logged for name in FEATURES)
        return _map_features(
            flows,
            lambda value, i: F.when(log_mask[i] > 0, F.log1p(value)).otherwise(value),
        )


@dataclass(frozen=True)
class FeatureChain:
    """Pipeline of clipping, log transform and scaling, each fitted on the previous stage's output."""

    clipper: Clipper
    log_transform: LogTransform
    scaler: Scaler

    SCHEMA = (
        "feature_pos int, feature string, lower_bound double, upper_bound double,"
        " is_logged boolean, mean double, scale double"
    )

    @classmethod
    def fit(cls, train_df: DataFrame) -> "FeatureChain":
        """Fit all three stages on training flows."""
        clipper = Clipper.fit(train_df)
        clipped_df = clipper.apply(train_df)
        log_transform = LogTransform.fit(clipped_df)
        return cls(clipper, log_transform, Scaler.fit(log_transform.apply(clipped_df)))

    def apply(self, flows: DataFrame) -> DataFrame:
        """Apply all three stages to the ``features`` column."""
        return self.scaler.apply(self.log_transform.apply(self.clipper.apply(flows)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the fitted state to a DataFrame with one row per feature."""
        rows = zip(
            range(len(FEATURES)),
            FEATURES,
            self.clipper.lower,
            self.clipper.upper,
            [name in self.log_transform.logged for name in FEATURES],
            self.scaler.means,
            self.scaler.scales,
        )
        return create_local_df(spark, rows, self.SCHEMA)

    @classmethod
    def from_table(cls, state_df: DataFrame) -> "FeatureChain":
        """Restore a fitted chain from the output of :meth:`to_table`."""
        _, names, lower, upper, log_mask, means, scales = zip(
            *sorted(state_df.collect())
        )
        log_features = tuple(
            name for name, is_logged in zip(names, log_mask) if is_logged
        )
        return cls(
            Clipper(lower, upper), LogTransform(log_features), Scaler(means, scales)
        )


def approximate_bounds(
    flows: DataFrame, low: float = 0.01, high: float = 0.99, rank_error: float = 0.001
) -> DataFrame:
    """Estimate clipping bounds to within ``rank_error`` in one scan, using mergeable sketches."""
    bounds = F.percentile_approx("value", [low, high], math.ceil(2 / rank_error))
    return (
        feature_values(flows)
        .groupBy("feature_pos")
        .agg(F.count("*").alias("n_flows"), bounds.alias("bounds"))
        .select(
            feature_name().alias("feature"),
            "n_flows",
            F.col("bounds")[0].alias("lower_bound"),
            F.col("bounds")[1].alias("upper_bound"),
        )
    )


def port_category(port: Column) -> Column:
    """Return 0 for well-known, 1 for registered and 2 for dynamic ports."""
    return F.when(port <= 1023, 0).when(port <= 49151, 1).otherwise(2)


def with_ratio_features(flows: DataFrame) -> DataFrame:
    """Add direction, size and volume ratios and the port category; missing columns default to 0."""
    input_columns = set(flows.columns)

    def col_or_zero(name: str) -> Column:
        return F.col(name) if name in input_columns else F.lit(0.0)

    fwd_packets = col_or_zero("total_fwd_packets")
    packets = fwd_packets + col_or_zero("total_backward_packets")
    total_bytes = col_or_zero("total_length_of_fwd_packets") + col_or_zero(
        "total_length_of_bwd_packets"
    )
    return flows.withColumns(
        {
            "fwd_pkt_ratio": F.when(
                packets > 0, fwd_packets / (packets + EPSILON)
            ).otherwise(0.5),
            "bytes_per_packet": F.when(
                packets > 0, total_bytes / (packets + EPSILON)
            ).otherwise(0.0),
            "flow_volume_proxy": col_or_zero("flow_duration")
            * col_or_zero("flow_packets_s"),
            "port_category": port_category(col_or_zero("destination_port")),
        }
    )


def with_group_vectors(flows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add one array column per feature group, holding the group's values in catalog order."""
    known_features = catalog.where(feature_position(F.col("feature")) >= 0)
    entries = sorted(
        known_features.select("feature_pos", "feature", "feature_group").collect()
    )
    return flows.withColumns(
        {
            group: subvector(
                [row.feature for row in entries if row.feature_group == group]
            )
            for group in FEATURE_GROUPS
        }
    )
