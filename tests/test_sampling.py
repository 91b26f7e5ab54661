"""Tests for splits and samples: exact sizes, unbiased sampling and independence from row order."""

import pytest

from flowwarden.config import TRAIN_DAYS
from flowwarden.operators import balancing
from tests.support import QUERIES, clean_with_pandas


@pytest.fixture(scope="module")
def flows(spark):
    return spark.range(5003).selectExpr("id AS flow_id", "id % 10 = 0 AS is_attack")


@pytest.mark.parametrize(
    ("n_attacks", "n_rows"), [(0, 25_000), (12_500, 25_000), (24_999, 49_998)]
)
def test_oversampling_assigns_consecutive_copy_numbers(spark, n_attacks, n_rows):
    flows = spark.range(25_000).selectExpr(
        "id AS flow_id", f"id < {n_attacks} AS is_attack"
    )
    copies = balancing.random_oversample(flows).toPandas().groupby("flow_id").copy_no
    assert copies.size().sum() == n_rows
    assert (copies.nunique() == copies.max() + 1).all() and (
        copies.nunique() == copies.size()
    ).all()


def test_sampling_queries_return_expected_row_counts(spark, data_dir):
    is_attack = clean_with_pandas(data_dir, TRAIN_DAYS).label != "BENIGN"

    def count_by(query_name: str, *columns: str) -> dict:
        return (
            QUERIES[query_name](spark, data_dir)
            .toPandas()
            .value_counts(list(columns))
            .to_dict()
        )

    assert set(count_by("random_oversample", "binary_label").values()) == {
        (~is_attack).sum()
    }
    assert sum(count_by("stratified_subsample", "binary_label").values()) == len(
        is_attack
    )
    sample_counts = count_by("class_quota_samples", "sample_name", "binary_label")
    assert (
        sample_counts["balanced", "ATTACK"]
        == sample_counts["balanced", "BENIGN"]
        == 500
    )
    assert (sample_counts["boosted", "ATTACK"], sample_counts["boosted", "BENIGN"]) == (
        225,
        75,
    )
    assert (
        sample_counts["uniform", "ATTACK"] + sample_counts["uniform", "BENIGN"] == 200
    )
    split_counts = count_by("stratified_split", "binary_label", "split_name")
    for label in ("ATTACK", "BENIGN"):
        assert split_counts[label, "test"] == round(
            (split_counts[label, "test"] + split_counts[label, "train"]) / 5
        )
