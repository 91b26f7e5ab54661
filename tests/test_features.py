"""Tests for fitted feature transforms, feature selection and their query plans."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowwarden.operators import features, profile
from flowwarden.operators.cleaning import clean_flows, split_by_day, prepare_working_set
from flowwarden.sources.storage import SnapshotTable
from flowwarden.sources.tables import read_table
from tests.support import INF, NAN, QUERIES, assert_rows, flow, get_query_plan, table


@pytest.fixture(scope="module")
def clean(spark):
    rows = [
        flow(i, flow_duration=float(i), idle_max=float(i), idle_min=0.1)
        for i in range(101)
    ]
    return clean_flows(table(spark, "flows", rows))


@pytest.mark.parametrize("n_splits", [1, 200], ids=["checkpointed", "rescanned"])
def test_cleaning_drops_unlabelled_and_non_finite_flows(spark, n_splits):
    invalid_rows = [
        flow(i, idle_min=value) for i, value in enumerate((None, NAN, INF, -INF))
    ]
    flows_df = table(
        spark,
        "flows",
        [*invalid_rows, flow(4, label=None), flow(5, label=" BENIGN"), flow(6)],
    )
    flows_df = flows_df.repartition(n_splits).checkpoint()
    assert_rows(
        prepare_working_set(flows_df).select("flow_id", "binary_label"),
        [(5, "ATTACK"), (6, "BENIGN")],
    )
    assert prepare_working_set(flows_df, labelled=False).count() == 3


def test_constant_feature_scales_to_exactly_zero(clean):
    scaler = features.Scaler.fit(clean)
    scaled = np.array(
        [row.features for row in scaler.apply(clean).select("features").collect()]
    )
    assert (scaler.scales[-1], set(scaled[:, -1])) == (1.0, {0.0})
    assert (scaled[:, 1].mean(), scaled[:, 1].std()) == pytest.approx((0, 1))


def test_clipper_supports_custom_quantiles_and_exclusions(clean):
    clipper = features.Clipper.fit(clean, 0.105, 0.9, exclude=["idle_max"])
    clipped = np.array(
        [row.features for row in clipper.apply(clean).select("features").collect()]
    )
    assert (clipped[:, 1].min(), clipped[:, 1].max()) == (10.5, 90)
    assert (clipped[:, 76].min(), clipped[:, 76].max()) == (0, 100)
    with pytest.raises(ValueError, match="protocol"):
        features.Clipper.fit(clean, exclude=["protocol"])


def test_feature_chain_round_trips_through_storage(spark, tiny_dir, folder):
    chain = features.FeatureChain.fit(
        prepare_working_set(read_table(spark, tiny_dir, "flows"))
    )
    stored_df = SnapshotTable(spark, folder).publish(chain.to_table(spark))
    assert chain.log_transform.logged
    assert features.FeatureChain.from_table(stored_df) == chain


def test_ratio_features_treat_missing_columns_as_zero(spark):
    assert_rows(features.with_ratio_features(spark.range(1)), [(0, 0.5, 0.0, 0.0, 0)])


def test_leakage_check_reports_overlapping_date(spark):
    flows_df = table(spark, "flows", [flow(1), flow(2, "Friday"), flow(2000, "Friday")])
    passed, overlapping_dates = profile.summarize_leakage(
        profile.dates_by_split(split_by_day(flows_df))
    ).first()
    assert (passed, list(map(str, overlapping_dates))) == (False, ["2025-03-09"])


def test_day_filter_and_column_pruning_are_pushed_down(spark, data_dir, capsys):
    plan = get_query_plan(QUERIES["class_balance_and_weights"](spark, data_dir), capsys)
    assert "In(capture_day" in plan
    assert "source_file" not in plan


def test_large_input_split_is_stored_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(
        "flowwarden.operators.cleaning.FLOWS_PER_PARTITION", 50, raising=False
    )
    n_flows = 3 * 50 * spark.sparkContext.defaultParallelism
    flows_df = table(spark, "flows", map(flow, range(n_flows))).coalesce(1)
    partition_sizes = (
        prepare_working_set(flows_df)
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert partition_sizes.sum() == n_flows
    assert partition_sizes.max() < 2 * 50
