"""Bootstrap confidence intervals computed by resampling counts instead of rows.

Sampling n rows with replacement makes the counts per score and class multinomial, and every
metric here depends only on those counts. Sampling runs in two stages so that it also scales with
the number of distinct scores: first sample the row count of each block of adjacent scores, then
sample the per-score counts within each block in parallel. Replicate 0 is the original data and
provides the point estimate.
"""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.config import SEED
from flowwarden.functions.decisions import DEFAULT_THRESHOLD
from flowwarden.functions.measures import CONFUSION_CELLS, metric_column
from flowwarden.operators.curves import score_curve
from flowwarden.operators.joins import repartition_and_cogroup
from flowwarden.operators.thresholds import grid_points
from flowwarden.runtime import materialize, n_tasks, create_local_df

# Block totals are collected to the driver, so cap the number of blocks.
MAX_BLOCKS = 1 << 17
CELLS_PER_TASK = 1 << 21


class ConfusionCounts(NamedTuple):
    """Confusion counts vectorised over thresholds."""

    tp: np.ndarray
    fp: np.ndarray
    fn: np.ndarray
    tn: np.ndarray


def _f_score(tp: np.ndarray, fp: np.ndarray, fn: np.ndarray, beta: int = 1):
    weighted_tp = (1 + beta**2) * tp
    return weighted_tp / np.maximum(weighted_tp + fp + beta**2 * fn, 1)


def _macro_f1(cells: ConfusionCounts) -> np.ndarray:
    tp, fp, fn, tn = cells
    n_classes = np.sign(tp + fp + fn) + np.sign(tn + fp + fn)
    return (_f_score(tp, fp, fn) + _f_score(tn, fn, fp)) / np.maximum(n_classes, 1)


def _advance_counts(
    start: ConfusionCounts, attacks: np.ndarray, benign: np.ndarray
) -> ConfusionCounts:
    """Return the confusion counts after flagging additional attack and benign rows."""
    return ConfusionCounts(
        start.tp + attacks, start.fp + benign, start.fn - attacks, start.tn - benign
    )


def _resample(
    points: DataFrame,
    n_iter: int,
    seed: int,
    summarise_block: Callable[..., pd.DataFrame],
    schema: str,
    block_filter: Callable[..., np.ndarray] | None = None,
) -> DataFrame:
    """Resample a curve's points and summarise them per replicate and block.

    ``summarise_block(thresholds, start, attacks, benign)`` receives one block, with a row per
    replicate and a column per point. ``block_filter(start, attacks, benign)`` receives one
    replicate's block totals and returns a mask of the blocks to process. ``start`` holds the
    confusion counts before the block.
    """
    spark = points.sparkSession
    schema = f"replicate bigint, {schema}"
    n_points = points.count()
    block_size = max(math.isqrt(n_points), math.ceil(n_points / MAX_BLOCKS), 128)
    points = points.select(
        "point_no",
        "threshold",
        "attacks",
        "benign",
        F.expr(f"(point_no - 1) div {block_size} AS block"),
    )
    blocks = sorted(points.groupBy("block").sum("attacks", "benign").collect())
    totals = np.array([block[1:] for block in blocks], dtype=np.int64).reshape(-1, 2)
    if not totals.any():
        return create_local_df(spark, [], schema)
    chunk_size = max(CELLS_PER_TASK // block_size, 1)

    def sample_blocks(batches):
        for batch in batches:
            parts = []
            for replicate in batch["id"]:
                rng = np.random.default_rng([seed, 0, replicate])
                sampled = rng.multinomial(
                    totals.sum(), totals.ravel() / totals.sum()
                ).reshape(-1, 2)
                sampled = sampled if replicate else totals
                offsets = sampled.cumsum(axis=0) - sampled
                start = ConfusionCounts(*offsets.T, *(sampled.sum(axis=0) - offsets).T)
                mask = (
                    block_filter(start, *sampled.T)
                    if block_filter
                    else sampled.any(axis=1)
                )
                keys = np.broadcast_arrays(
                    replicate, replicate // chunk_size, range(len(sampled))
                )
                parts.append(np.column_stack([*keys, sampled, *start])[mask])
            yield pd.DataFrame(np.concatenate(parts))

    def sample_points(key, block_samples, block):
        block, block_samples = block.sort_values("point_no"), block_samples.sort_values(
            "replicate"
        )
        rng = np.random.default_rng([seed, 1, *key])

        def sample_counts(name: str) -> np.ndarray:
            sampled = rng.multinomial(
                block_samples[name], block[name] / max(block[name].sum(), 1)
            )
            sampled[block_samples.replicate == 0] = block[name]
            return sampled

        start = ConfusionCounts(
            *(block_samples[[cell]].to_numpy() for cell in CONFUSION_CELLS)
        )
        summary = summarise_block(
            block.threshold.to_numpy(float),
            start,
            sample_counts("attacks"),
            sample_counts("benign"),
        )
        return summary.assign(
            replicate=block_samples.replicate.to_numpy()[summary.index]
        )

    columns = ("replicate", "chunk", "block", "attacks", "benign", *CONFUSION_CELLS)
    replicates = spark.range(n_iter + 1)
    samples = replicates.mapInPandas(
        sample_blocks, ", ".join(f"{name} bigint" for name in columns)
    )
    samples = materialize(samples)
    block_points = points.join(samples.select("block", "chunk").distinct(), "block")
    return repartition_and_cogroup(
        samples, block_points, ["block", "chunk"], n_tasks(spark)
    ).applyInPandas(sample_points, schema)


def _bootstrap_optimal_thresholds(
    points: DataFrame,
    objectives: Mapping[str, Callable[[ConfusionCounts], np.ndarray]],
    sampled_only: bool,
    n_iter: int,
    seed: int,
) -> DataFrame:
    """Return each replicate's optimal threshold, value and counts as one struct per objective."""

    def is_candidate_block(start, attacks, benign):
        # Flagging all of a block's attacks and none of its benign rows gives an upper bound.
        best_case = _advance_counts(start, attacks, 0)
        end = _advance_counts(start, attacks, benign)
        attainable = end.tp[:-1] + end.fp[:-1] > 0
        candidate_masks = [
            objective(best_case) >= objective(end)[:-1][attainable].max(initial=0)
            for objective in objectives.values()
        ]
        return np.any(candidate_masks, axis=0)

    def summarise_block(thresholds, start, attacks, benign):
        cells = _advance_counts(start, attacks.cumsum(axis=1), benign.cumsum(axis=1))
        eligible = attacks + benign > 0 if sampled_only else ~np.isnan(thresholds)
        optima = []
        for name, objective in objectives.items():
            values = np.where(eligible, objective(cells), -1.0)
            threshold_idx = len(thresholds) - 1 - values[:, ::-1].argmax(axis=1)
            best_idx = np.arange(len(values)), threshold_idx
            best = {
                "objective": name,
                "threshold": thresholds[threshold_idx],
                "value": values[best_idx],
            }
            optima.append(
                pd.DataFrame(
                    best
                    | {cell: n[best_idx] for cell, n in zip(CONFUSION_CELLS, cells)}
                )
            )
        return pd.concat(optima)

    counts_ddl = ", ".join(f"{cell} bigint" for cell in CONFUSION_CELLS)
    schema = f"objective string, threshold double, value double, {counts_ddl}"
    optimum = F.struct("value", -F.col("threshold"), "threshold", *CONFUSION_CELLS)
    return (
        _resample(points, n_iter, seed, summarise_block, schema, is_candidate_block)
        .groupBy("replicate")
        .agg(
            *(
                F.max(F.when(F.col("objective") == name, optimum)).alias(name)
                for name in objectives
            )
        )
    )


def _confidence_intervals(
    replicates: DataFrame, quantities: Mapping[str, Column], level: float
) -> DataFrame:
    value = F.col("value")
    resampled = F.when(F.col("replicate") > 0, value)
    return (
        replicates.select(
            "replicate", *(column.alias(name) for name, column in quantities.items())
        )
        .unpivot("replicate", list(quantities), "quantity", "value")
        .groupBy("quantity")
        .agg(
            F.max(F.when(F.col("replicate") == 0, value)).alias("point_estimate"),
            F.avg(resampled).alias("mean_bootstrap"),
            F.stddev_pop(resampled).alias("std_bootstrap"),
            F.percentile(resampled, (1 - level) / 2).alias("ci_lower"),
            F.percentile(resampled, (1 + level) / 2).alias("ci_upper"),
        )
    )


def metric_intervals(
    scored: DataFrame, n_iter: int = 500, level: float = 0.95, seed: int = SEED
) -> DataFrame:
    """Compute confidence intervals for the forest's macro precision, recall, F1 and ROC AUC."""

    def summarise_block(thresholds, start, attacks, benign):
        flagged = thresholds >= DEFAULT_THRESHOLD
        attacks_above = start.tp + attacks.cumsum(axis=1) - attacks / 2
        return pd.DataFrame(
            {
                "tp": attacks @ flagged,
                "fp": benign @ flagged,
                "fn": attacks @ ~flagged,
                "tn": benign @ ~flagged,
                "ordered_pairs": (benign * attacks_above).sum(axis=1),
            }
        )

    points = score_curve(scored, {"forest": F.col("attack_prob")})
    schema = "tp bigint, fp bigint, fn bigint, tn bigint, ordered_pairs double"
    replicates = (
        _resample(points, n_iter, seed, summarise_block, schema)
        .groupBy("replicate")
        .agg(*(F.sum(name).alias(name) for name in (*CONFUSION_CELLS, "ordered_pairs")))
    )
    quantities = {
        name: metric_column(f"macro_{name}") for name in ("precision", "recall", "f1")
    }
    quantities["auc"] = F.expr("try_divide(ordered_pairs, double(tp + fn) * (fp + tn))")
    return _confidence_intervals(replicates, quantities, level)


def threshold_interval(
    scored: DataFrame, n_iter: int = 200, level: float = 0.95, seed: int = SEED
) -> DataFrame:
    """Compute confidence intervals for the forest's best grid ``threshold`` and its macro ``f1``."""
    optima = _bootstrap_optimal_thresholds(
        grid_points(scored), {"best": _macro_f1}, False, n_iter, seed
    )
    quantities = {"threshold": F.col("best.threshold"), "f1": F.col("best.value")}
    return _confidence_intervals(optima, quantities, level)


def cutoff_intervals(
    scored: DataFrame,
    score: Column,
    n_iter: int = 1000,
    level: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute confidence intervals for the F1-optimal and F2-optimal thresholds of ``score``.

    Both thresholds are re-optimised in every replicate.
    """
    objectives = {
        "f1": lambda cells: _f_score(cells.tp, cells.fp, cells.fn),
        "f2": lambda cells: _f_score(cells.tp, cells.fp, cells.fn, beta=2),
    }
    points = score_curve(scored, {"score": score})
    optima = _bootstrap_optimal_thresholds(
        points, objectives, True, n_iter, seed
    ).where("replicate = 0 OR (f1.tp + f1.fn > 0 AND f1.fp + f1.tn > 0)")
    quantities = {
        "f1_threshold": F.col("f1.threshold"),
        "f1": F.col("f1.value"),
        "precision": metric_column("attack_precision"),
        "recall": metric_column("attack_recall"),
        "f2_threshold": F.col("f2.threshold"),
        "f2": F.col("f2.value"),
    }
    return _confidence_intervals(
        optima.select("*", "f1.tp", "f1.fp", "f1.fn"), quantities, level
    )
