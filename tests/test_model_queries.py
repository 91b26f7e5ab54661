"""Tests for model training and explanation queries: invariants and performance on held-out flows."""

import numpy as np
import pandas as pd
import pytest

from flowwarden.config import TEST_DAYS, TRAIN_DAYS
from flowwarden.runtime import materialize_and_count
from flowwarden.schema import FEATURES
from tests.support import QUERIES, clean_with_pandas, pairwise_auc


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return lambda name, input_dir=data_dir: QUERIES[name](spark, input_dir).toPandas()


@pytest.fixture(scope="module")
def train(data_dir):
    return clean_with_pandas(data_dir, TRAIN_DAYS)


@pytest.fixture(scope="module")
def later(data_dir):
    return clean_with_pandas(data_dir, TEST_DAYS)


def assert_counts_add_up(report: pd.DataFrame, flows: pd.DataFrame) -> None:
    assert (report.tp + report.fn == (flows.label != "BENIGN").sum()).all()
    assert (report.tp + report.fn + report.fp + report.tn == len(flows)).all()


def test_random_forest_detects_known_attack_types(run, train, later):
    is_flagged = (
        run("random_forest_scores").set_index("flow_id").prediction.reindex(later.index)
        == "ATTACK"
    )
    is_benign = later.label == "BENIGN"
    assert is_flagged[~is_benign & later.label.isin(train.label)].mean() > 0.6
    assert is_flagged[is_benign].mean() < 0.06


def test_isolation_forest_flags_one_percent_and_separates_attacks(run):
    scores = run("isolation_forest_scores")
    benign_train_scores = scores.query(
        "split_name == 'train' and binary_label == 'BENIGN'"
    )
    test_scores = scores.query("split_name == 'test'")
    assert (benign_train_scores.prediction == "ATTACK").mean() == pytest.approx(
        0.01, abs=0.001
    )
    assert (
        pairwise_auc(-test_scores.if_score, test_scores.binary_label == "ATTACK") > 0.6
    )


def test_training_summary(run, train, later):
    summary = run("train_detectors").set_index("model_name")
    assert_counts_add_up(summary, later)
    assert summary.n_train["random_forest"] == len(train)
    assert summary.n_train["isolation_forest"] == (train.label == "BENIGN").sum()
    assert (summary.auc > 0.6).all() and summary.macro_f1["random_forest"] > 0.65


def test_higher_contamination_flags_more_flows(run):
    sweep = run("contamination_sweep").sort_values("contamination")
    np.testing.assert_allclose(sweep.train_share, sweep.contamination, atol=0.003)
    assert (
        sweep.n_flags.is_monotonic_increasing
        and sweep.attack_recall.is_monotonic_increasing
    )
    assert (sweep.attack_recall > sweep.fpr)[sweep.contamination >= 0.05].all()
    assert list(sweep.index[sweep.is_best]) == [sweep.macro_f1.idxmax()]


def test_models_trained_on_early_days_degrade_under_drift(run):
    daily_metrics = run("cross_day_drift_study").set_index("capture_day")
    assert daily_metrics.if_fpr["Monday"] == pytest.approx(0.2, abs=0.02)
    assert daily_metrics.rf_recall["Tuesday"] > max(
        0.8, *daily_metrics.rf_recall[["Wednesday", "Thursday", "Friday"]]
    )
    assert len(daily_metrics.attack_types["Monday"]) == 0


def test_random_forest_meets_minimum_f1_without_port_feature(run, later):
    variants = run("port_ablation")
    assert_counts_add_up(variants, later)
    assert sorted(variants.n_features) == [77, 78] and (variants.macro_f1 > 0.6).all()


def test_multiclass_forest_classifies_attack_types(run, train):
    holdout = run("multiclass_forest").query("held_out")
    assert len(holdout) == (train.label.value_counts() / 5).round().sum()
    assert (holdout.label == holdout.predicted_label).mean() >= 0.9


def test_cross_validation_is_stable(run, train):
    metrics = run("forest_cross_validation")
    assert (
        len(metrics) == 4
        and (metrics.n_flows == len(train)).all()
        and (metrics.mean_value > 0.85).all()
    )
    np.testing.assert_allclose(metrics.std_value, metrics.fold_values.map(np.std))


def test_trained_baselines_outperform_dummy_classifiers(spark, run, later):
    # Simulate an earlier job observing metrics, which leaves the SparkSession non-serializable.
    materialize_and_count(spark.range(1))
    baselines = run("baseline_comparison").set_index("model_name")
    assert_counts_add_up(baselines, later)
    assert (baselines.auc["majority"], baselines.auc["stratified"]) == pytest.approx(
        (0.5, 0.5), abs=0.05
    )
    assert (
        baselines.macro_f1[["tree_depth_5", "tree_depth_10", "logistic", "knn_5"]] > 0.6
    ).all()


def test_random_search_evaluates_twenty_distinct_configurations(run, train):
    trials = run("forest_random_search").set_index("trial_no")
    assert len(trials.loc[:, "n_trees":"balanced"].drop_duplicates()) == 20
    assert (trials.n_flows == len(train)).all() and (trials.fold_f1.map(len) == 3).all()
    assert list(trials.index[trials.is_best]) == [trials.mean_f1.idxmax()]
    assert trials.mean_f1.max() > 0.88


def test_label_report_matches_holdout_predictions(run, tiny_dir):
    holdout = run("multiclass_forest", tiny_dir).query("held_out")
    recall = (holdout.label == holdout.predicted_label).groupby(holdout.label).mean()
    report = run("multiclass_label_report", tiny_dir).set_index("label")
    np.testing.assert_allclose(report.class_recall[recall.index], recall)
    assert report.support.sum() == len(holdout)


@pytest.fixture(scope="module")
def attributed(run, tiny_dir):
    return run("shap_values", tiny_dir).set_index("flow_id")


@pytest.fixture(scope="module")
def parts(attributed):
    return pd.DataFrame(
        np.stack(attributed.contributions), attributed.index, FEATURES
    ).sort_index(axis=1)


def test_base_value_plus_shap_values_equals_attack_probability(attributed, parts):
    np.testing.assert_allclose(
        attributed.base_value + parts.sum(axis=1), attributed.attack_prob, atol=1e-12
    )


def test_local_explanations_rank_features_by_absolute_shap_value(
    run, tiny_dir, attributed, parts
):
    is_flagged = attributed.attack_prob >= 0.5
    is_true_negative = ~is_flagged & (
        clean_with_pandas(tiny_dir, TEST_DAYS).label == "BENIGN"
    )
    cases = [
        ("shap_alert_explanations", is_flagged, 10),
        ("shap_benign_explanations", is_true_negative, 15),
    ]
    for name, mask, top_n in cases:
        expected = {
            flow_id: list(row.abs().nlargest(top_n).index)
            for flow_id, row in parts.loc[mask].iterrows()
        }
        top_features = (
            run(name, tiny_dir)
            .sort_values("rank_no")
            .groupby("flow_id")
            .feature.agg(list)
        )
        assert expected and top_features.to_dict() == expected


def test_global_explanations_rank_features_by_mean_absolute_shap_value(
    run, tiny_dir, parts
):
    top_features = list(parts.abs().mean().nlargest(20).index)
    assert (
        list(run("shap_top_features", tiny_dir).sort_values("rank_no").feature)
        == top_features
    )
    overlap = run("shap_vs_impurity_overlap", tiny_dir)
    assert set(overlap.feature[overlap.membership != "impurity_only"]) == set(
        top_features
    )
    dependence = run("shap_dependence", tiny_dir).set_index("flow_id")
    assert set(dependence.partner) == {top_features[1]}
    np.testing.assert_allclose(
        dependence.contribution, parts[top_features[0]][dependence.index]
    )


def test_saved_model_feature_importance_matches_split_gains(run, tiny_dir):
    trees = pd.read_parquet(f"{tiny_dir}/model_trees.parquet")
    tree_importances = []
    for tree in trees.query("model_name == 'random_forest'").nodes:
        nodes = pd.DataFrame(list(tree))
        impurity = (nodes.cover * nodes.node_value * (1 - nodes.node_value)).to_numpy()
        splits = nodes.dropna().astype(int)
        gains = (
            impurity[splits.index]
            - impurity[splits.left_child]
            - impurity[splits.right_child]
        )
        tree_importances.append(
            np.bincount(splits.feature_pos, gains, len(FEATURES)) / gains.sum()
        )
    actual = run("shap_vs_impurity_overlap", tiny_dir).set_index("feature").importance
    np.testing.assert_allclose(
        actual, pd.Series(np.mean(tree_importances, axis=0), FEATURES)[actual.index]
    )
