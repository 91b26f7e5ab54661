"""Tests comparing bootstrap intervals and approximate AUC with row-level resampling and ranking."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowwarden.operators import bootstrap, curves
from flowwarden.runtime import create_local_df
from tests.support import QUERIES, pairwise_auc

RNG = np.random.default_rng(11)
ATTACKS = RNG.random(900) < 0.3
SCORES = np.clip(RNG.normal(0.35 + 0.25 * ATTACKS, 0.17), 0, 1).round(3)
RESAMPLES = [np.arange(900), *RNG.integers(900, size=(1200, 900))]


def scored(spark, scores=SCORES, is_attack=ATTACKS):
    return create_local_df(
        spark,
        zip(scores, map(bool, is_attack)),
        "attack_prob double, is_attack boolean",
    )


def compute_confusion_counts(thresholds, indices):
    scores = SCORES[indices]
    is_attack = ATTACKS[indices]
    fn, tn = (
        np.searchsorted(np.sort(scores[mask]), thresholds)
        for mask in (is_attack, ~is_attack)
    )
    return is_attack.sum() - fn, (~is_attack).sum() - tn, fn, tn


def macro_f1(tp, fp, fn, tn):
    return tp / (2 * tp + fp + fn) + tn / (2 * tn + fp + fn)


def assert_matches_bootstrap(intervals, quantity: str, statistic) -> None:
    (interval,) = (row for row in intervals if row.quantity == quantity)
    point_estimate, *replicates = map(statistic, RESAMPLES)
    assert interval.point_estimate == pytest.approx(point_estimate, abs=1e-12)
    assert interval.mean_bootstrap == pytest.approx(
        np.mean(replicates), abs=0.2 * np.std(replicates)
    )
    assert interval.std_bootstrap == pytest.approx(np.std(replicates), rel=0.15)
    assert (
        np.percentile(replicates, 0.5)
        <= interval.ci_lower
        <= np.percentile(replicates, 6)
    )
    assert (
        np.percentile(replicates, 94)
        <= interval.ci_upper
        <= np.percentile(replicates, 99.5)
    )


def test_metric_intervals(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "CELLS_PER_TASK", 20_000)
    intervals = bootstrap.metric_intervals(scored(spark)).collect()
    assert_matches_bootstrap(
        intervals,
        "f1",
        lambda indices: macro_f1(*compute_confusion_counts(0.5, indices)),
    )
    assert_matches_bootstrap(
        intervals,
        "auc",
        lambda indices: pairwise_auc(SCORES[indices], ATTACKS[indices]),
    )


def test_cutoff_intervals(spark):
    def maximize_f_beta(indices, beta):
        thresholds = np.unique(SCORES[indices])
        tp, fp, fn, _ = compute_confusion_counts(thresholds, indices)
        f_scores = (1 + beta**2) * tp / ((1 + beta**2) * tp + fp + beta**2 * fn)
        best_idx = f_scores.argmax()
        return (
            thresholds[best_idx],
            f_scores[best_idx],
            tp[best_idx] / (tp[best_idx] + fp[best_idx]),
        )

    intervals = bootstrap.cutoff_intervals(
        scored(spark), F.col("attack_prob")
    ).collect()
    assert_matches_bootstrap(
        intervals, "f1_threshold", lambda indices: maximize_f_beta(indices, 1)[0]
    )
    assert_matches_bootstrap(
        intervals, "precision", lambda indices: maximize_f_beta(indices, 1)[2]
    )
    assert_matches_bootstrap(
        intervals, "f2_threshold", lambda indices: maximize_f_beta(indices, 2)[0]
    )
    assert_matches_bootstrap(
        intervals, "f2", lambda indices: maximize_f_beta(indices, 2)[1]
    )


def test_single_class_has_null_auc_and_empty_input_has_no_intervals(spark):
    benign_df = scored(spark, [0.1, 0.1, 0.2], [False] * 3)
    estimates = {
        row.quantity: row.mean_bootstrap
        for row in bootstrap.metric_intervals(benign_df, 20).collect()
    }
    assert estimates == {"precision": 1.0, "recall": 1.0, "f1": 1.0, "auc": None}
    assert bootstrap.metric_intervals(benign_df.limit(0)).isEmpty()


@pytest.mark.parametrize("scale", [1, 1e-7], ids=["spread out", "within one bucket"])
def test_approximate_auc_is_within_tolerance(spark, scale):
    auc_df = curves.approximate_roc_auc(
        scored(spark), {"model": F.col("attack_prob") * scale}, by=[]
    )
    assert auc_df.first().roc_auc == pytest.approx(
        pairwise_auc(SCORES, ATTACKS), abs=0.005
    )


def test_approximate_and_bootstrap_queries_match_exact_queries(spark, tiny_dir):
    def run_query(name: str):
        return QUERIES[name](spark, tiny_dir).toPandas()

    daily = (
        run_query("approx_daily_auc")
        .query("model_name == 'random_forest'")
        .merge(run_query("metrics_per_day"))
    )
    np.testing.assert_allclose(daily.roc_auc, daily.auc, atol=0.005)
    optimal = run_query("threshold_comparison").set_index("setting").loc["optimal"]
    interval = run_query("bootstrap_threshold_interval").iloc[0]
    assert (interval.best_threshold, interval.best_f1) == pytest.approx(
        (optimal.threshold, optimal.macro_f1)
    )
    for name, n_rows in {
        "bootstrap_metric_intervals": 4,
        "bootstrap_anomaly_thresholds": 6,
    }.items():
        intervals = run_query(name)
        assert (
            intervals.point_estimate.between(
                intervals.ci_lower, intervals.ci_upper
            ).sum()
            == n_rows
        )
