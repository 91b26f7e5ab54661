"""Join and cogroup helpers that balance work across partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from flowwarden.runtime import fits_broadcast, n_tasks

HOT_KEY_ROWS = 4_000
MAX_HOT_KEYS = 1_000
_SKEW_SAMPLE_FRACTION = 0.01


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "inner",
    n_keys: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have unique join keys; ``how`` is inner or left.

    Hot keys are detected by sampling ``df``. Their rows are salted and the matching lookup row is
    replicated once per salt. Sampling affects only partition balance, never the result. AQE skew
    join handling is not enough, because it skips joins whose input comes from an aggregation.
    A narrow ``lookup_df`` known to have at most ``n_keys`` rows is broadcast if it is small enough.
    """
    if n_keys is not None and fits_broadcast(n_keys):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        df.select(key_hash.alias("key_hash"))
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy("key_hash")
        .count()
        .where(F.col("count") >= HOT_KEY_ROWS * _SKEW_SAMPLE_FRACTION)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)

    is_hot_key = key_hash.isin([row.key_hash for row in hot_keys])
    n_salts = F.when(is_hot_key, 4 * n_tasks(df.sparkSession)).otherwise(1)
    salt = F.pmod(F.hash(id_col, F.spark_partition_id()), n_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def prefilter_by_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys of a small batch, to avoid shuffling all of it in a later join.

    Return ``df`` unchanged if the batch is too large to broadcast.
    """
    if not fits_broadcast(batch_df.count(), row_bytes=16):
        return df
    return df.join(F.broadcast(batch_df.select(key)), key, "left_semi")


def repartition_and_cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_partitions: int
) -> PandasCogroupedOps:
    """Cogroup for compute-heavy work, with a fixed partition count that AQE does not coalesce by size.

    Each side gets new column IDs to avoid ambiguity, since both may derive from the same DataFrame.
    """
    left, right = (
        df.toDF(*df.columns).repartition(n_partitions, *keys) for df in (left, right)
    )
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))
