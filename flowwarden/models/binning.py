"""Training examples with features binned to one byte each, computed once and reused across fits."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field, replace
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.errors import EmptyInputError
from flowwarden.functions.vectors import to_matrix
from flowwarden.operators.cleaning import feature_values
from flowwarden.operators.features import Scaler
from flowwarden.runtime import materialize_and_release

N_BINS = 128


@dataclass(frozen=True)
class Examples:
    """Binned training examples and their bin edges.

    ``rows`` has the columns ``bins``, ``class_no``, ``copies`` (duplicate count) and ``ticket`` (a hash
    used for sampling). ``cuts`` holds the inclusive upper edge of each bin per feature; the last edge
    is infinity. Excluded features have NaN edges.
    """

    rows: DataFrame
    cuts: np.ndarray
    _layouts: dict = field(default_factory=dict, repr=False, compare=False)
    _lock: Lock = field(default_factory=Lock, repr=False, compare=False)

    @property
    def n_features(self) -> int:
        """Number of features that are not excluded."""
        return int((~np.isnan(self.cuts[:, 0])).sum())

    def where(self, condition: Column | str) -> "Examples":
        """Return the examples that match ``condition``."""
        return Examples(self.rows.where(condition), self.cuts)

    def laid_out(
        self, build_layout: Callable[..., DataFrame], *options: Hashable
    ) -> DataFrame:
        """Return ``build_layout(rows, *options)``, cached across all fits on these rows regardless of ``cuts``."""
        cache_key = build_layout, self.rows, options
        with self._lock:
            if cache_key not in self._layouts:
                self._layouts[cache_key] = build_layout(self.rows, *options)
            return self._layouts[cache_key]

    def using(self, positions: Sequence[int]) -> "Examples":
        """Return a copy that restricts tree splits to the features at ``positions``."""
        bin_edges = np.full_like(self.cuts, np.nan)
        bin_edges[list(positions)] = self.cuts[list(positions)]
        return replace(self, cuts=bin_edges)

    def scaled(self, scaler: Scaler) -> "Examples":
        """Return a copy with scaled bin edges, for trees that will score scaled features."""
        return replace(self, cuts=((self.cuts.T - scaler.means) / scaler.scales).T)


def compute_bin_edges(flows: DataFrame) -> np.ndarray:
    """Compute approximately equal-frequency bin edges over all rows, independent of row order.

    Values are counted on a fixed logarithmic grid whose cells are under 1% wide, which bounds the
    number of cells per feature. Each edge lies midway between two non-empty cells.
    """
    value = F.col("value")
    feature_window = Window.partitionBy("feature_pos")
    ordered_window = feature_window.orderBy("cell")
    cumulative_count = F.sum("size").over(ordered_window)
    quantile = F.floor(
        (cumulative_count - F.col("size") / 2)
        * N_BINS
        / F.sum("size").over(feature_window)
    )
    cells_df = (
        feature_values(flows)
        .groupBy(
            "feature_pos",
            F.floor(F.signum(value) * (F.log(F.abs(value) + 1e-9) + 21) * 128).alias(
                "cell"
            ),
        )
        .agg(
            F.count("*").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumn(
            "bin",
            F.when(F.count("*").over(feature_window) > N_BINS, quantile).otherwise(
                F.col("cell")
            ),
        )
    )
    bins_df = cells_df.groupBy("feature_pos", "bin").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    bins_by_feature = (
        bins_df.toArrow().to_pandas().sort_values("bin").groupby("feature_pos")
    )
    bin_edges = np.full((len(bins_by_feature), N_BINS), np.inf)
    for position, bins in bins_by_feature:
        bin_edges[position, : len(bins) - 1] = (
            bins.high.to_numpy()[:-1] / 2 + bins.low.to_numpy()[1:] / 2
        )
    return bin_edges


def to_examples(
    clean_df: DataFrame, *extra_cols: str, class_no: Column | None = None
) -> Examples:
    """Bin unscaled flows and deduplicate the result, recording each row's count in ``copies``."""
    class_no = (F.col("is_attack") if class_no is None else class_no).cast("bigint")
    bin_edges = compute_bin_edges(clean_df)
    if not len(bin_edges):
        raise EmptyInputError("there are no flows to train a random forest on")

    @F.arrow_udf("binary")
    def to_bins(features: pa.Array) -> pa.Array:
        bins = np.column_stack(
            list(map(np.searchsorted, bin_edges, to_matrix(features).T))
        ).astype(np.uint8)
        return pa.Array.from_buffers(
            pa.binary(len(bin_edges)), len(bins), [None, pa.py_buffer(bins)]
        ).cast(pa.binary())

    binned_df = clean_df.select(
        "flow_id",
        to_bins("features").alias("bins"),
        class_no.alias("class_no"),
        *extra_cols
    )
    deduplicated_df = binned_df.groupBy("bins", "class_no", *extra_cols).agg(
        F.count("*").alias("copies"), F.xxhash64(F.min("flow_id")).alias("ticket")
    )
    return Examples(materialize_and_release(deduplicated_df), bin_edges)
