"""Exact order statistics per group, without a full sort or collecting a group into one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.operators.ordered import with_running_values
from flowwarden.runtime import fits_broadcast, materialize

WINDOW_ROWS = 100_000


def log_bucket(value: Column) -> Column:
    """Assign an order-preserving log bucket about 3% wide; fewer than 50,000 buckets cover all doubles."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 32)


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    ranks_fn: Callable[[Column], Sequence[Column]],
    bucket: Callable[[Column], Column] = log_bucket,
) -> DataFrame:
    """Look up each group's ``value`` at the given ascending ranks; keys must not be null.

    ``ranks_fn`` maps a group's size to a list of 0-based ranks. The result has the keys,
    ``n_values`` and ``found``, a map from each index in that list to the value at that rank.

    The first scan counts values per bucket to locate the bucket containing each rank. The
    second scan sorts only the distinct values in those target buckets.
    """
    value, keys = F.col("value"), list(keys)
    df = df.select(*keys, value, bucket(value).alias("bucket"))
    group_window = Window.partitionBy(*keys)
    target_buckets = materialize(
        df.groupBy(*keys, "bucket")
        .agg(
            F.count("*").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumns(
            {
                "n_values": F.sum("size").over(group_window),
                "below": F.sum("size").over(group_window.orderBy("bucket"))
                - F.col("size"),
            }
        )
        .select(
            "*",
            F.posexplode(F.array(*ranks_fn(F.col("n_values")))).alias("index", "rank"),
        )
        .withColumn("offset", F.col("rank") - F.col("below"))
        .where("offset >= 0 AND offset < size")
    )
    n_targets, max_bucket_size = target_buckets.agg(F.count("*"), F.max("size")).first()
    if fits_broadcast(n_targets):
        candidates = df.select(*keys, value, F.lit(1).alias("count")).join(
            F.broadcast(target_buckets), keys
        )
    else:
        candidates = (
            df.groupBy(*keys, "bucket", value)
            .count()
            .join(target_buckets, [*keys, "bucket"])
        )

    rank_keys = [*keys, "index"]
    counts = (
        candidates.where("value BETWEEN low AND high")
        .groupBy(*rank_keys, "n_values", "offset", value)
        .agg(F.sum("count").alias("count"))
    )
    if (max_bucket_size or 0) <= WINDOW_ROWS:
        counts = counts.withColumn(
            "through", F.sum("count").over(Window.partitionBy(rank_keys).orderBy(value))
        )
    else:
        counts = with_running_values(
            counts, rank_keys, [value], sums={"through": F.col("count")}
        )
    return (
        counts.where("offset >= through - count AND offset < through")
        .groupBy(*keys, "n_values")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("index", value))).alias("found")
        )
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    levels: Sequence[float],
    bucket: Callable[[Column], Column] = log_bucket,
) -> DataFrame:
    """Compute exact ``quantiles`` of ``value`` per group, one per level, with linear interpolation."""
    if not all(0 <= level <= 1 for level in levels):
        raise ValueError(f"quantile levels must lie in [0, 1], not {list(levels)}")

    def get_bounding_ranks(group_size: Column) -> list[Column]:
        return [
            round_fn((group_size - 1) * level)
            for level in levels
            for round_fn in (F.floor, F.ceil)
        ]

    quantiles = []
    for index, level in enumerate(levels):
        low = F.col("found")[2 * index]
        high = F.col("found")[2 * index + 1]
        position = (F.col("n_values") - 1) * level
        quantiles.append(low + (high - low) * (position - F.floor(position)))
    return values_at_ranks(df, keys, get_bounding_ranks, bucket).select(
        *keys, F.array(*quantiles).alias("quantiles")
    )
