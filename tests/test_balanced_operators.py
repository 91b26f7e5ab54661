"""Tests for the skew-resistant replacements for windows, joins and percentiles."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowwarden import runtime
from flowwarden.operators import ordered, quantiles
from flowwarden.operators.adaptive import (
    ThresholdController,
    run_segments,
    threshold_trace,
)
from flowwarden.operators.feedback import rolling_measures
from flowwarden.operators.joins import lookup_join
from flowwarden.operators.ordered import newest, with_running_values
from flowwarden.runtime import create_local_df
from tests.support import assert_rows, timestamp_at, configured, get_query_plan

pytestmark = pytest.mark.usefixtures("many_partitions")

OUTCOME_SCHEMA = (
    "sensor_id bigint, verdict_id bigint, labelled_at timestamp_ntz, attack_prob double,"
    " is_attack boolean, alerted boolean"
)


def get_max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_running_values_match_window_functions(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN NULL ELSE id % 7 END AS key",
        "if(id % 611 = 0, id, NULL) AS rare",
    )
    output_spec = {
        "number": "n",
        "sums": {"s": F.col("id") % 5},
        "previous": {"p": F.col("rare")},
    }
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual_df = with_running_values(df, ["key"], [F.desc("id")], **output_spec)
    window = "PARTITION BY key ORDER BY id DESC"
    expected_df = df.selectExpr(
        "*",
        f"row_number() OVER ({window})",
        f"sum(id % 5) OVER ({window})",
        f"last(rare, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    assert_rows(actual_df, expected_df.collect())


def test_running_values_distribute_single_key_across_partitions(spark):
    assert (
        get_max_partition_fraction(
            with_running_values(spark.range(20_000), [], ["id"], number="n")
        )
        < 0.2
    )


def test_running_values_shuffle_input_once(spark, monkeypatch, capsys):
    plans = []
    monkeypatch.setattr(
        ordered,
        "materialize",
        lambda df: plans.append(get_query_plan(df, capsys)) or df,
    )
    with_running_values(
        spark.range(100).selectExpr("id % 3 AS key", "id"), ["key"], ["id"], number="n"
    )
    assert (
        len(re.findall(r"\(\d+\) Exchange", plans[0])) == 1
        and "rangepartitioning" in plans[0]
    )


def test_newest_deduplicates_and_prunes_before_shuffle(spark, capsys):
    df = spark.range(4000, numPartitions=5).selectExpr("if(id % 3 = 0, 3998, id) AS id")
    actual_df = newest(
        df.selectExpr("id", "id % 2 AS key", "id div 10 AS time"),
        ["key"],
        "time",
        "id",
        3,
    )
    expected = [(3998, 1), (3994, 2), (3992, 3), (3997, 1), (3995, 2), (3991, 3)]
    assert_rows(actual_df.select("id", "position"), expected)
    assert re.search(
        r"_heat.*dense_rank\(time.*Partial", get_query_plan(actual_df, capsys)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_skewed_key(spark, how):
    skewed_df = spark.range(40_000).selectExpr("id", "if(id % 2 = 0, 7, id) AS key")
    lookup_df = spark.range(0, 30_000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], "id", how)
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert get_max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("large", [False, True])
def test_quantiles_are_exact(spark, monkeypatch, large):
    if large:
        monkeypatch.setattr(quantiles, "WINDOW_ROWS", 1)
        monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    rng = np.random.default_rng(0)
    groups = {
        "heavy tails": rng.standard_cauchy(1500),
        "one bucket": 1e9 + rng.random(700),
        "mostly tied": np.where(rng.random(900) < 0.9, 0.0, rng.normal(size=900)),
        "extremes": np.array([-1e300, -0.0, 0.0, 5e-324, 1e300]),
        "single": np.array([3.5]),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    levels = [0, 0.01, 0.5, 0.95, 1]
    actual_df = quantiles.exact_quantiles(
        create_local_df(spark, rows, "key string, value double"), ["key"], levels
    )
    assert_rows(
        actual_df,
        [(name, list(np.quantile(values, levels))) for name, values in groups.items()],
    )


def test_rolling_metrics_exclude_outcomes_outside_window(spark):
    rng = np.random.default_rng(1)
    is_attack, alerted = rng.random((2, 300)) < 0.5
    rows = [
        (1, i, timestamp_at(i // 4), 0.5, bool(is_attack[i]), bool(alerted[i]))
        for i in range(300)
    ]
    actual = (
        rolling_measures(create_local_df(spark, rows, OUTCOME_SCHEMA), window=40)
        .orderBy("verdict_id")
        .toPandas()
    )
    indicators = pd.DataFrame(
        {
            "tp": is_attack & alerted,
            "p": is_attack,
            "tn": ~is_attack & ~alerted,
            "n": ~is_attack,
        }
    )
    sums = indicators.rolling(40, min_periods=10).sum()
    np.testing.assert_allclose(
        actual.macro_recall, (sums.tp / sums.p + sums.tn / sums.n) / 2
    )
    assert list(actual.n_window) == [min(i + 1, 40) for i in range(300)]


def adapt_thresholds_sequentially(probabilities, attack_labels) -> dict:
    level, history, flags, levels = 50, [], [], []
    for probability, is_attack in zip(probabilities, attack_labels):
        flags.append(probability >= level / 100)
        history.append(None if is_attack else flags[-1])
        benign_flags = [flag for flag in history[-200:] if flag is not None]
        fpr = sum(benign_flags) / max(len(benign_flags), 1)
        if len(history) >= 20:
            level = min(max(level + (fpr > 0.02) - (fpr < 0.01), 20), 80)
        levels.append(level)
    return {"flags": flags, "levels": levels}


def test_threshold_first_adjusts_on_twentieth_outcome():
    initial_state = pa.array(
        [(50, [])], pa.struct({"level": pa.int32(), "recent": pa.list_(pa.int32())})
    )
    attack_outcomes = pa.array([[{"attack_prob": 0.9, "is_attack": True}] * 60])
    levels = (
        ThresholdController()
        .advance(initial_state, attack_outcomes)[0]["levels"]
        .as_py()
    )
    assert levels[18:21] == [50, 49, 48]
    assert levels[-1] == 20


@pytest.mark.parametrize("noisy", [True, False], ids=["forgetting", "periodic"])
def test_segmented_thresholds_match_sequential_run(spark, noisy):
    rng = np.random.default_rng(2)
    probabilities = rng.beta(1, 5, 6000).round(2).tolist() if noisy else [0.45] * 6000
    attack_labels = (rng.random(6000) < 0.2 * noisy).tolist()
    rows = [
        (1, i, timestamp_at(i // 3), probabilities[i], attack_labels[i], False)
        for i in range(6000)
    ]
    segments = run_segments(
        create_local_df(spark, rows, OUTCOME_SCHEMA), segment_rows=1000
    )
    trace = threshold_trace(segments).orderBy("step_no").collect()
    expected = adapt_thresholds_sequentially(probabilities, attack_labels)
    assert [row.flagged for row in trace] == expected["flags"]
    assert [row.threshold_after for row in trace] == [
        level / 100 for level in expected["levels"]
    ]
