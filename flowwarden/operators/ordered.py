"""Skew-resistant ordered computations that avoid sending all rows of a key to one task."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.runtime import materialize

_HEATS = 256


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    number: str | None = None,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running values per key, with rows sorted by ``order``, which must have no ties.

    ``number`` names a 1-based row number column, ``sums`` defines cumulative integer sums including
    the current row, and ``previous`` defines the last non-null values before the current row.

    A window partitioned by key would sort a hot key in a single task. Instead, rows are
    range-partitioned evenly and each partition is accumulated independently. Keys that span
    partitions are then adjusted with the final values from the preceding partitions.
    """
    sums = {**({number: F.lit(1)} if number else {}), **(sums or {})}
    previous = previous or {}

    sum_inputs = {
        name: F.coalesce(value.cast("bigint"), F.lit(0)) for name, value in sums.items()
    }
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    sorted_df = sorted_df.withColumns(
        {
            **sum_inputs,
            **previous,
            "_range": F.spark_partition_id(),
            "_ends_range": F.lit(True),
        }
    )
    accumulate = partial(
        _compute_running_values, list(keys), list(sums), list(previous)
    )
    # Range boundaries are sampled, so materialize to give both consumers below the same partitioning.
    sorted_df = materialize(
        sorted_df.mapInArrow(accumulate, sorted_df.schema.toNullable())
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_exprs = [F.sum(name).over(preceding_window).alias(name) for name in sums]
    for name, value in previous.items():
        carry_exprs.append(
            F.last(F.coalesce(value, name), ignorenulls=True)
            .over(preceding_window)
            .alias(name)
        )
    join_key = F.struct("_range", *keys)
    carry_df = (
        sorted_df.where("_ends_range")
        .select(
            join_key.alias("_piece"),
            F.struct(*carry_exprs).alias("_carried"),
            F.count("*").over(preceding_window).alias("_earlier"),
        )
        .where(F.col("_earlier") > 0)
    )

    adjusted_cols = {
        name: F.col(name) + F.coalesce(f"_carried.{name}", F.lit(0)) for name in sums
    }
    adjusted_cols |= {name: F.coalesce(name, f"_carried.{name}") for name in previous}
    # Safe to broadcast: each boundary splits at most one key, so carry_df has fewer rows than there are partitions.
    return (
        sorted_df.join(F.broadcast(carry_df), join_key == F.col("_piece"), "left")
        .withColumns(adjusted_cols)
        .drop("_range", "_ends_range", "_piece", "_carried", "_earlier")
    )


def _compute_running_values(
    keys: list[str],
    sums: list[str],
    previous: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute running values within one sorted partition; a window would need a second shuffle.

    The last row of each batch is buffered until the next batch shows whether it is the last row
    of its key. It is prepended to that batch as ``carry``, holding the accumulated values.
    """
    carry = buffered_row = None
    for batch in batches:
        batch = (
            batch
            if carry is None
            else pa.concat_batches([carry.cast(batch.schema), batch])
        )
        columns, row_idx = dict(zip(batch.schema.names, batch.columns)), np.arange(
            len(batch)
        )
        is_key_start = row_idx == 0
        for key in keys:
            is_key_start[1:] |= (
                np.diff(columns[key].dictionary_encode("encode").indices.to_numpy())
                != 0
            )
        start_idx, carry_values = np.maximum.accumulate(row_idx * is_key_start), {}
        for name in sums:
            prefix_sums = np.append(0, columns[name].to_numpy().cumsum())
            columns[name] = pa.array(prefix_sums[1:] - prefix_sums[start_idx])
        for name in previous:
            last_valid_idx = np.maximum.accumulate(
                np.append(-1, np.where(columns[name].is_valid(), row_idx, -1))
            )
            values = columns[name].take(
                pa.array(
                    last_valid_idx,
                    mask=last_valid_idx < np.append(start_idx, start_idx[-1]),
                )
            )
            columns[name], carry_values[name] = values[:-1], values[-1:]
            if buffered_row is not None:
                columns[name] = pa.concat_arrays([buffered_row[name], values[1:-1]])
        result = pa.record_batch(
            columns | {"_ends_range": np.append(is_key_start[1:], True)}
        )
        buffered_row = result[-1:]
        carry = pa.record_batch(
            {name: carry_values.get(name, buffered_row[name]) for name in columns}
        )
        yield result[:-1]
    if buffered_row is not None:
        yield buffered_row


def newest(
    df: DataFrame, keys: Sequence[str], time_col: str, id_col: str, limit: int
) -> DataFrame:
    """Return the latest ``limit`` rows per key with a 1-based ``position``, deduplicating redeliveries.

    Spark prunes each input partition to its latest rows before the shuffle. The remaining rows are
    ranked in up to ``_HEATS`` salted groups per key, and only each group's top rows reach the final task.
    """

    def get_latest_rows(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        recency_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc(time_col), F.desc(id_col)
        )
        is_duplicate = F.lag(id_col).over(recency_window).eqNullSafe(F.col(id_col))
        return (
            candidates.withColumn("position", F.dense_rank().over(recency_window))
            .where(F.col("position") <= limit)
            .withColumn("_is_copy", is_duplicate)
            .where("NOT _is_copy")
        )

    latest_per_salt = get_latest_rows(
        df.withColumn("_heat", F.spark_partition_id() % _HEATS), *keys, "_heat"
    )
    return get_latest_rows(latest_per_salt, *keys).drop("_heat", "_is_copy")


def with_rank(
    report: DataFrame, *order: Column | str, name: str = "rank_no"
) -> DataFrame:
    """Add a row number to a fixed-size report, such as one with a row per feature or model."""
    return report.withColumn(name, F.row_number().over(Window.orderBy(*order)))
