"""Tests comparing each deterministic query with its DuckDB reference; reports are also checked against pandas."""

import re

import numpy as np
import pandas as pd
import pytest

from flowwarden.runtime import materialize
from tests import by_hand
from tests.support import (
    INF,
    NAN,
    QUERIES,
    assert_matches_sql,
    timestamp_at,
    executed_plans,
    flow,
    get_reference_sql,
    table,
)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_sql_on_sample_data(spark, data_dir, name):
    with executed_plans(spark) as plans:
        result = materialize(QUERIES[name](spark, data_dir))
    assert plans and not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )
    assert_matches_sql(result, name, data_dir)
    if pandas_reference := getattr(by_hand, name, None):
        by_hand.assert_frame_matches(
            result.toPandas(), pd.DataFrame(pandas_reference(data_dir))
        )


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    """Write synthetic tables with ties, boundary values, nulls, non-finite values, duplicates and a skewed key."""
    rng = np.random.default_rng(7)
    output_dir = tmp_path_factory.mktemp("awkward")

    def one_of(*options):
        return options[rng.integers(len(options))]

    def make_scores():
        probability = one_of(
            0.0, 0.3, 0.4, 0.5, 0.55, 0.7, 0.85, 0.95, 0.96, 1.0, 1.1, -0.1, NAN, None
        )
        return probability, one_of(
            -0.2, -0.05, -0.0, 0.0, 0.1, 0.1, 0.2, 0.3, INF, NAN, None
        )

    def make_snapshot():
        return one_of(
            None,
            tuple(
                one_of(None, NAN, INF, -INF, 0.0, 1.0, 2.0, 22.5, 1e7) for _ in range(6)
            ),
        )

    def make_flow(flow_id):
        day = one_of("Monday", "Tuesday", "Thursday", "Friday", "Someday")
        values = {
            "destination_port": one_of(-1.0, 22.0, 1023.5, 49151.0, 70000.0),
            "flow_duration": one_of(*[0.0] * 8, 5.0, 10.0, 3.0, NAN, -INF, None),
            "total_fwd_packets": float(rng.pareto(0.7)) * one_of(0, 1),
            "idle_min": 0.1,
        }
        return flow(
            flow_id,
            day,
            one_of("BENIGN", "BENIGN", " BENIGN", "DDoS", "", None),
            **values,
        )

    def make_registry_event(event_id):
        event_type = one_of("register", "register", "register", "delete", "archive")
        metrics = one_of(
            None,
            *(
                tuple(one_of(0.5, 0.9, NAN, INF, None) for _ in range(4))
                for _ in range(4)
            ),
        )
        entry = (
            one_of("a", "A", None),
            one_of("", None, "x", "X"),
            one_of(*[False] * 6, True, None),
            metrics,
        )
        return (
            event_id,
            timestamp_at(int(rng.integers(20))),
            event_type,
            f"v{rng.integers(25)}",
            *entry,
        )

    def make_detection(i):
        scored_at = timestamp_at(30 * int(rng.integers(48)))
        latency = one_of(2.0, -1.0, NAN, i / 7)
        return (
            i,
            one_of(1, 1, 2, 3),
            scored_at,
            timestamp_at(0),
            *make_scores(),
            latency,
            make_snapshot(),
        )

    def make_verdict(i):
        label = one_of("ATTACK", "BENIGN", "benign", None)
        return (
            i,
            one_of(3, i, i // 2),
            timestamp_at(int(rng.integers(50))),
            label,
            "siem",
            None,
        )

    detections = list(map(make_detection, range(900)))
    verdicts = list(map(make_verdict, range(1000)))
    tables = {
        "flows": [make_flow(i) for i in range(400)],
        "backtest_scores": [(0, "Monday", "BENIGN", 0.1, 0.1)]
        + [
            (
                i,
                one_of("Tuesday", "Friday"),
                one_of("BENIGN", "Bot", None),
                *make_scores(),
            )
            for i in range(1, 300)
        ],
        "detections": detections + detections[:40] * 10,
        "verdicts": verdicts + verdicts[:40] * 10,
        "registry_events": [make_registry_event(i) for i in range(200)] * 2,
    }
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "per_day_summary",
        "label_correlation_top",
        "psi_report",
        "kl_divergence_report",
        "metrics_per_day",
        "roc_curves",
        "curve_areas",
        "score_ks_statistic",
        "threshold_comparison",
        "daily_alert_summary",
        "rule_override_decisions",
        "hourly_threshold_decisions",
        "confidence_histogram",
        "latency_summary",
        "monitoring_input_checks",
        "acceptance_gate",
        "rolling_quality",
        "adaptive_threshold_trace",
        "best_registered_model",
        "unknown_version_deletions",
    ],
)
def test_query_matches_sql_on_edge_cases(spark, awkward_dir, many_partitions, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)
