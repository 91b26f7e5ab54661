"""Tests for decisions, signatures, site rules and labels using handcrafted rows."""

import pytest
from pyspark.sql import functions as F

from flowwarden.config import Settings
from flowwarden.functions import decisions, labels
from flowwarden.functions.measures import metric_columns
from flowwarden.operators import site_rules
from flowwarden.operators.cleaning import filter_finite_flows
from flowwarden.runtime import create_local_df
from tests.support import INF, NAN, assert_rows, timestamp_at, flow, table


def values(df, column) -> list:
    return [row[0] for row in df.select(column).collect()]


def create_scores_df(spark, *score_pairs):
    return create_local_df(spark, score_pairs, "attack_prob double, if_score double")


def test_severity_thresholds_are_exclusive(spark):
    scores_df = create_scores_df(
        spark, (0.96, -0.01), (0.95, -0.01), (0.5, -0.06), (0.85, -0.05), (0.7, 0.1)
    )
    assert values(scores_df, decisions.severity()) == [
        "CRITICAL",
        "HIGH",
        "HIGH",
        "MEDIUM",
        "LOW",
    ]


def test_ensemble_flag_selects_rule_by_name(spark):
    scores_df = create_scores_df(
        spark, (0.5, -0.1), (0.9, 0.0), (0.4, -0.1), (0.1, 0.1)
    )
    assert values(scores_df, decisions.ensemble_flag("OR")) == [True, True, True, False]
    assert values(scores_df, decisions.ensemble_flag("And")) == [
        True,
        False,
        False,
        False,
    ]
    weighted_flag = decisions.ensemble_flag("weighted", score_range=(-0.1, 0.1))
    assert values(scores_df, weighted_flag) == [True, True, True, False]
    assert values(scores_df, decisions.vote_score((0.1, 0.1)))[1] == pytest.approx(0.63)


def test_hourly_threshold_uses_default_for_missing_hours(spark):
    hours_df = spark.range(3).select(F.col("id").cast("int"))
    assert values(hours_df, decisions.hourly_threshold(F.col("id"), {1: 0.2})) == [
        0.5,
        0.2,
        0.5,
    ]


@pytest.mark.parametrize(
    "make",
    [
        lambda: decisions.ensemble_flag("xor"),
        lambda: decisions.forest_flag(1.0),
        lambda: decisions.hourly_threshold(F.lit(0), {24: 0.3}),
        lambda: Settings(test_days=("Monday",)),
        lambda: Settings(contamination=0),
    ],
)
def test_invalid_options_raise_value_error(spark, make):
    with pytest.raises(ValueError):
        make()


@pytest.mark.parametrize("rules_per_pass", [10_000, 1])
def test_only_enabled_valid_site_rules_apply(spark, monkeypatch, rules_per_pass):
    monkeypatch.setattr(site_rules, "RULES_PER_PASS", rules_per_pass)
    short_duration = ("flow_duration", "lte", 5.0, None)
    high_idle_ratio = ("idle_min", "ratio_gt", 2.0, "flow_duration")
    conditions_by_rule = [
        [short_duration],
        [short_duration, high_idle_ratio],
        [short_duration, ("flow_duration", "lt", INF, None)],
        [("flow_duration", "lt", NAN, None)],
        [("idle_min", "ratio_gt", -1.0, None)],
        [("Flow_Duration", "lt", 9.0, None)],
        [short_duration, None],
        [],
        None,
    ]
    rules = [
        (i, f"r{i}", True, None, conditions)
        for i, conditions in enumerate(conditions_by_rule)
    ]
    rules = table(
        spark, "detection_rules", [*rules, (9, "off", False, "LOW", [short_duration])]
    )
    flows = [
        flow(1, flow_duration=5.0),
        flow(2, idle_min=3.0),
        flow(3, flow_duration=6.0),
    ]
    hits_df = site_rules.rule_hits(
        filter_finite_flows(table(spark, "flows", flows)), rules
    )
    assert_rows(hits_df.select("flow_id", "rule_id"), [(1, 0), (2, 0), (2, 1)])
    assert values(site_rules.invalid_rules(rules), "rule_id") == list(range(2, 9))


def test_macro_metrics_average_over_observed_classes(spark):
    counts_df = create_local_df(
        spark,
        [("one miss", 1, 0, 1, 2), ("all benign", 0, 0, 0, 5), ("none", 0, 0, 0, 0)],
        "name string, tp bigint, fp bigint, fn bigint, tn bigint",
    )
    expected = [
        ("one miss", 11 / 15, 0.75, 3**-0.5),
        ("all benign", 1.0, 1.0, 0.0),
        ("none", 0.0, 0.0, 0.0),
    ]
    assert_rows(
        counts_df.select("name", *metric_columns("macro_f1", "accuracy", "mcc")),
        expected,
    )


def test_class_codes_decode_to_class_names(spark):
    labels_df = create_local_df(
        spark, [("BENIGN",), (" BENIGN",), (None,)], "label string"
    )
    code = labels.class_code(labels.is_attack())
    assert values(labels_df, code) == [1, 0, None]
    assert values(labels_df, labels.is_attack(trim=True)) == [False, False, None]
    assert values(labels_df, labels.decode_class(code)) == ["BENIGN", "ATTACK", None]
