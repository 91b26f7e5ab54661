"""Tests comparing nearest-neighbour joins and the resampling methods built on them with brute force."""

import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from flowwarden.config import TEST_DAYS, TRAIN_DAYS
from flowwarden.functions.vectors import to_list_array
from flowwarden.operators import balancing
from flowwarden.schema import FEATURES
from tests.support import (
    QUERIES,
    assert_rows,
    clean_with_pandas,
    pairwise_distances,
    create_flows_from_vectors,
)


def generate_edge_case_points(rng, n_rows: int) -> np.ndarray:
    """Generate heavy-tailed points with a tight, distant cluster, exact ties on a grid and one-third duplicates."""
    points = rng.standard_cauchy((n_rows, 4))
    points[::5] = 1e7 + rng.random((len(points[::5]), 4)) * 1e-3
    points[1::5] = rng.integers(3, size=(len(points[1::5]), 4))
    points[::3] = 1.0
    return points


def build_single_cell_table(points: np.ndarray, **constants) -> pa.Table:
    columns = {
        "flow_id": np.arange(len(points)),
        "features": to_list_array(points.ravel(), len(points)),
    }
    constants |= {"is_attack": True, "cell": 0, "is_leaf": True}
    return pa.table(
        columns | {name: [value] * len(points) for name, value in constants.items()}
    )


@pytest.fixture(scope="module")
def train(tiny_dir):
    flows = clean_with_pandas(tiny_dir, TRAIN_DAYS)
    features = flows[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0).replace(0, 1)
    return scaled[flows.label != "BENIGN"], scaled[flows.label == "BENIGN"]


@pytest.mark.parametrize(
    "name", ["nearmiss_nearest", "nearmiss_farthest", "nearmiss_shortlist"]
)
def test_near_miss_matches_brute_force(spark, tiny_dir, train, name):
    minority, majority = train
    distances = pairwise_distances(majority.to_numpy(), minority.to_numpy())
    sorted_distances = np.sort(distances, axis=1)
    means = (
        (
            sorted_distances[:, -3:]
            if name == "nearmiss_farthest"
            else sorted_distances[:, :3]
        )
        .mean(axis=1)
        .round(9)
    )
    order = np.argsort(means, kind="stable")
    if name == "nearmiss_shortlist":
        candidates = np.unique(np.argsort(distances, axis=0, kind="stable")[:3])
        order = candidates[np.argsort(-means[candidates], kind="stable")]
    expected = [(i, "ATTACK") for i in minority.index]
    expected += [(i, "BENIGN") for i in majority.index[order[: len(minority)]]]
    assert_rows(
        QUERIES[name](spark, tiny_dir).select("flow_id", "binary_label"), expected
    )


def test_attack_neighbour_distances_match_brute_force(spark, tiny_dir, train):
    attacks = train[0]
    sorted_distances = np.sort(
        pairwise_distances(attacks.to_numpy(), attacks.to_numpy()), axis=1
    )
    expected = [
        (i, rank, row[rank])
        for i, row in zip(attacks.index, sorted_distances)
        for rank in range(1, 6)
    ]
    assert_rows(
        QUERIES["attack_nearest_neighbours"](spark, tiny_dir).drop("neighbour_flow_id"),
        expected,
    )


def test_smote_interpolates_between_nearest_neighbours(spark, tiny_dir, train):
    minority, majority = train
    kth_distances = np.sort(
        pairwise_distances(minority.to_numpy(), minority.to_numpy()), axis=1
    )[:, 5]
    synthetic = (
        QUERIES["smote_oversample"](spark, tiny_dir).orderBy("synthetic_id").collect()
    )
    assert [row.synthetic_id for row in synthetic] == list(
        range(1, len(majority) - len(minority) + 1)
    )
    assert np.mean([row.gap for row in synthetic]) == pytest.approx(0.5, abs=0.1)
    for _, base_id, neighbour_id, gap, features in synthetic:
        base = minority.loc[base_id]
        neighbour = minority.loc[neighbour_id]
        assert base_id != neighbour_id
        assert (
            np.linalg.norm(base - neighbour)
            <= kth_distances[minority.index.get_loc(base_id)] + 1e-9
        )
        np.testing.assert_allclose(features, base + gap * (neighbour - base), atol=1e-9)


def test_smote_returns_no_rows_for_single_minority_flow(spark):
    assert balancing.smote(
        create_flows_from_vectors(spark, np.eye(4), [True, True, True, False])
    ).isEmpty()


def test_knn_classifier_matches_brute_force(spark, tiny_dir):
    train, test = (
        clean_with_pandas(tiny_dir, days) for days in (TRAIN_DAYS, TEST_DAYS)
    )
    train_features = train[list(FEATURES)]
    test_features = test[list(FEATURES)]
    scale = train_features.std(ddof=0).replace(0, 1)
    distances = pairwise_distances(
        (test_features / scale).to_numpy(), (train_features / scale).to_numpy()
    )
    predictions = (
        QUERIES["knn_classifier"](spark, tiny_dir).orderBy("flow_id").collect()
    )
    assert [prediction.flow_id for prediction in predictions] == list(test.index)
    for prediction, row in zip(predictions, distances):
        neighbour_indices = train.index.get_indexer(prediction.neighbour_ids)
        np.testing.assert_allclose(
            row[neighbour_indices], np.sort(row)[:5], rtol=1e-12, atol=1e-12
        )
        assert len(set(neighbour_indices)) == 5
        assert (
            prediction.attack_share
            == (train.label.iloc[neighbour_indices] != "BENIGN").mean()
        )
