"""Tests for forest training, scoring and feature importance on synthetic vectors."""

import gc
import math
import re
import tracemalloc
from dataclasses import replace
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from flowwarden import runtime
from flowwarden.errors import EmptyInputError
from flowwarden.models import forest as forests
from flowwarden.models import isolation
from flowwarden.models.binning import to_examples
from flowwarden.models.forest import (
    ForestSpec,
    LabelForest,
    Partitioning,
    fit_forest,
    with_attack_prob,
)
from flowwarden.models.growth import TreeGrower, Members, bootstrap
from flowwarden.models.trees import Forest, Trees, impurity_importance
from flowwarden.operators.features import Scaler
from flowwarden.runtime import run_concurrently
from tests.support import (
    executed_plans,
    pairwise_auc,
    get_shuffle_file_sizes,
    create_flows_from_vectors,
)

SPEC = ForestSpec(n_trees=24, max_depth=12)
SMALL_CELLS = Partitioning(cell_rows=600)


def generate_noisy_dataset(n_rows: int, seed: int):
    """Return six features (one constant) and noisy attack labels derived from the first two."""
    rng = np.random.default_rng(seed)
    rows = np.column_stack([rng.normal(size=(n_rows, 5)), np.ones(n_rows)])
    return rows, ((rows[:, 0] > 0.2) & (np.abs(rows[:, 1]) < 1)) ^ (
        rng.random(n_rows) < 0.02
    )


@pytest.fixture(scope="module")
def train(spark):
    return create_flows_from_vectors(spark, *generate_noisy_dataset(4000, 0))


@pytest.fixture(scope="module")
def unseen(spark):
    return create_flows_from_vectors(
        spark, *generate_noisy_dataset(1500, 1), first_id=4000
    )


@pytest.fixture(scope="module")
def forest(train):
    return fit_forest(to_examples(train), SPEC, partitioning=SMALL_CELLS)


@pytest.fixture(scope="module")
def wide(spark):
    """Return flows with 78 random, incompressible features."""
    rows = np.random.default_rng(0).random((3000, 78))
    return create_flows_from_vectors(spark, rows, rows.sum(axis=1) > 39)


def get_shuffle_bytes_since(spark, files_before) -> int:
    return sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in files_before
    )


@pytest.fixture
def shuffle_peaks(spark, monkeypatch):
    """Record the total bytes of new shuffle files on disk just before each shuffle cleanup."""
    files_before = get_shuffle_file_sizes(spark)
    peaks = []
    materialize = runtime.materialize

    def materialize_spy(df):
        materialized_df = materialize(df)
        peaks.append(get_shuffle_bytes_since(spark, files_before))
        return materialized_df

    monkeypatch.setattr(runtime, "materialize", materialize_spy)
    return peaks


@pytest.fixture(scope="module")
def wide_examples(wide):
    return to_examples(wide)


def accuracy(forest, flows) -> float:
    is_correct = (F.col("attack_prob") >= 0.5) == F.col("is_attack")
    return with_attack_prob(flows, forest).agg(F.avg(is_correct.cast("int"))).first()[0]


def expected_value(nodes, row, known_features, node_index: int = 0) -> float:
    node = nodes[node_index]
    if node.left_child is None:
        return node.node_value
    if node.feature_pos in known_features:
        child = (
            node.left_child if row[node.feature_pos] <= node.cut else node.right_child
        )
        return expected_value(nodes, row, known_features, child)
    children = node.left_child, node.right_child
    return (
        sum(
            nodes[i].cover * expected_value(nodes, row, known_features, i)
            for i in children
        )
        / node.cover
    )


def depth(nodes, node_index: int = 0) -> int:
    left = nodes[node_index].left_child
    right = nodes[node_index].right_child
    return 0 if left is None else 1 + max(depth(nodes, left), depth(nodes, right))


def test_root_split_minimizes_weighted_gini():
    rng = np.random.default_rng(0)
    rows = rng.integers(9, size=(200, 4)).astype(float)
    classes = rng.integers(3, size=200)
    draws = rng.integers(1, 4, size=200)
    weights = np.array([1.0, 2.0, 0.5])
    grower = TreeGrower(
        np.arange(4), n_tried=4, class_weights=weights, votes=True, max_depth=1
    )
    members = Members(np.zeros(200, int), np.arange(200), classes, draws.astype(float))
    root = grower.grow(
        rows.T.astype(np.uint8, order="C"), members, seeds=np.array([0]), root=1
    ).iloc[0]

    def impurity(mask):
        weighted_counts = np.bincount(classes[mask], draws[mask], 3) * weights
        return (
            weighted_counts.sum() - (weighted_counts**2).sum() / weighted_counts.sum()
        )

    splits = [
        (feature, bin_index + 0.5) for feature in range(4) for bin_index in range(8)
    ]
    best_split = min(
        splits,
        key=lambda s: impurity(rows[:, s[0]] <= s[1]) + impurity(rows[:, s[0]] > s[1]),
    )
    assert (root.feature_pos, root.last_bin + 0.5) == best_split


def test_partitioned_training_is_as_accurate_as_spark_ml(forest, train, unseen):
    def to_spark_ml_input(flows):
        return flows.select(
            array_to_vector("features").alias("features"),
            F.expr("int(is_attack) AS label"),
        )

    estimator = RandomForestClassifier(
        numTrees=SPEC.n_trees, maxDepth=SPEC.max_depth, seed=1
    )
    model = estimator.fit(to_spark_ml_input(train))
    baseline = (
        model.transform(to_spark_ml_input(unseen))
        .selectExpr("avg(int(prediction = label))")
        .first()[0]
    )
    assert accuracy(forest, unseen) > max(baseline - 0.01, 0.95)


def test_trees_are_well_formed(forest):
    trees = forest.trees.collect()
    assert sorted(tree.tree_id for tree in trees) == list(range(SPEC.n_trees))
    for _, nodes in trees:
        assert depth(nodes) <= SPEC.max_depth
        assert nodes[0].node_value == pytest.approx(expected_value(nodes, None, ()))
        for node in nodes:
            if node.left_child is not None:
                left = nodes[node.left_child]
                right = nodes[node.right_child]
                assert node.cover == pytest.approx(left.cover + right.cover)


def test_forest_is_independent_of_row_order_and_cell_size(forest, train):
    refitted = fit_forest(
        to_examples(train.repartition(3)),
        SPEC,
        partitioning=Partitioning(cell_rows=10**9),
    )
    assert sorted(refitted.trees.collect()) == sorted(forest.trees.collect())


def test_training_leaves_no_per_tree_row_copies_on_disk(spark):
    rows = np.random.default_rng(0).random((3000, 78))
    examples = to_examples(
        create_flows_from_vectors(spark, rows, rows.sum(axis=1) > 39)
    )
    files_before = get_shuffle_file_sizes(spark)
    fit_forest(
        examples,
        ForestSpec(n_trees=30, max_depth=3),
        partitioning=Partitioning(cell_rows=2000),
    )
    assert (
        sum(
            size
            for path, size in get_shuffle_file_sizes(spark).items()
            if path not in files_before
        )
        < rows.size
    )


def test_deep_trunks_and_multiple_shuffles_produce_identical_trees(spark):
    rng = np.random.default_rng(0)
    rows = rng.integers(7, size=(3000, 4)).astype(float)
    rows[::5] = 3.0
    class_no = F.expr("if(flow_id % 7 = 0, flow_id % 300, features[0] + features[1])")
    examples = to_examples(
        create_flows_from_vectors(spark, rows, [True] * 3000), class_no=class_no
    )
    spec = ForestSpec(n_trees=4, max_depth=7, min_leaf_rows=2, balanced=False)
    partitioning = Partitioning(cell_rows=1000, trunk_rows=60, shuffle_copies=0.5)
    expected, actual = (
        fit_forest(examples, spec, votes=True, partitioning=p)
        for p in (Partitioning(), partitioning)
    )
    assert sorted(actual.trees.collect()) == sorted(expected.trees.collect())


def test_partition_count_scales_with_rows_in_cells(spark, train):
    examples = to_examples(train)
    partitioning = Partitioning(cell_rows=3500, trunk_rows=3500, task_draws=500)
    with executed_plans(spark) as plans:
        fit_forest(
            examples,
            ForestSpec(n_trees=2, max_depth=2, max_features="all"),
            partitioning=partitioning,
        )
    (n_partitions,) = set(
        re.findall(
            r"hashpartitioning\(tree\S+ bundle\S+ (\d+)\), REPARTITION", "".join(plans)
        )
    )
    assert int(n_partitions) == pytest.approx(2 * 4000 / 500, abs=1)


def test_fits_on_different_features_share_materialized_examples(spark, train):
    examples = to_examples(train)
    spec = ForestSpec(n_trees=2, max_depth=1, max_features="all", balanced=False)

    def fit_root(subset):
        return min(
            fit_forest(subset, spec, partitioning=SMALL_CELLS).trees.collect()
        ).nodes[0]

    with executed_plans(spark) as plans:
        roots = run_concurrently(
            spark, *(partial(fit_root, examples.using([feature])) for feature in (0, 1))
        )
    assert [node.feature_pos for node in roots] == [0, 1]
    assert sum("hashpartitioning(ticket" in plan for plan in plans) == 1
    assert fit_root(examples.where("ticket % 2 = 0")).cover == pytest.approx(
        2000, rel=0.1
    )


@pytest.mark.parametrize("cell_rows", [2999, 3000], ids=["large trees", "small trees"])
def test_binning_and_assembly_clean_up_shuffle_files(spark, wide, cell_rows):
    files_before = get_shuffle_file_sizes(spark)
    examples = to_examples(
        wide.withColumn(
            "features", F.expr("transform(features, value -> round(value * 9))")
        )
    )
    bytes_after_binning = get_shuffle_bytes_since(spark, files_before)
    files_before = get_shuffle_file_sizes(spark)
    fit_forest(
        examples,
        ForestSpec(n_trees=12),
        partitioning=Partitioning(cell_rows, trunk_rows=cell_rows),
    )
    assert bytes_after_binning < 3000 * 78 * 0.8
    assert get_shuffle_bytes_since(spark, files_before) < 10_000


def test_cells_near_max_depth_receive_only_candidate_features(
    wide_examples, shuffle_peaks
):
    spec = ForestSpec(n_trees=40, max_depth=3)
    partitioning = Partitioning(2999, trunk_rows=2999, shuffle_copies=99)
    partitioned_forest = fit_forest(wide_examples, spec, partitioning=partitioning)
    n_sampled_bins = spec.n_trees * 3000 * (1 - 1 / math.e) * 78
    assert max(shuffle_peaks) < 0.6 * n_sampled_bins
    assert sorted(partitioned_forest.trees.collect()) == sorted(
        fit_forest(wide_examples, spec).trees.collect()
    )


def test_bootstrap_sample_is_reused_across_levels_and_specs(spark, train, monkeypatch):
    examples = to_examples(train)
    n_draws = spark.sparkContext.accumulator(0)
    specs = (
        ForestSpec(3, max_depth=3),
        ForestSpec(2, max_depth=4, max_features="all"),
        ForestSpec(1, 2, seed=1),
    )
    expected = sorted(fit_forest(examples, *specs).trees.collect())

    def bootstrap_spy(seeds, row_keys, copies):
        n_draws.add(len(seeds) * len(row_keys))
        return bootstrap(seeds, row_keys, copies)

    monkeypatch.setattr(forests, "bootstrap", bootstrap_spy)
    assert (
        sorted(fit_forest(examples, *specs, partitioning=SMALL_CELLS).trees.collect())
        == expected
    )
    assert n_draws.value == (3 + 1) * 4000


def test_trunk_levels_clean_up_checkpoints_and_shuffle_files(spark, wide_examples):
    shared_dir = Path(urlsplit(runtime.get_shared_dir(spark)).path)
    partitioning = Partitioning(2999, trunk_rows=1)

    def fit_and_count_checkpoints(max_depth: int) -> int:
        existing_paths = set(shared_dir.iterdir())
        fit_forest(
            wide_examples,
            ForestSpec(n_trees=2, max_depth=max_depth),
            partitioning=partitioning,
        )
        return len(set(shared_dir.iterdir()) - existing_paths)

    # Warm up, because the first fit also materializes the examples.
    fit_and_count_checkpoints(1)
    files_before = get_shuffle_file_sizes(spark)
    assert fit_and_count_checkpoints(4) == fit_and_count_checkpoints(1)
    assert get_shuffle_bytes_since(spark, files_before) < 10_000


def test_routes_rows_to_leaves_with_dense_and_sparse_masks():
    rng = np.random.default_rng(0)
    bins = rng.integers(128, size=(5, 4000), dtype=np.uint8)
    is_sampled = rng.random(4000) < 0.6
    members = Members(
        np.zeros(4000, int),
        np.arange(4000),
        (rng.random(4000) < 0.05).astype(int),
        np.ones(4000),
    )
    trunk = TreeGrower(np.arange(5), n_tried=2, max_depth=14).grow(
        bins, members, np.array([0]), root=1
    )
    splits = {node.node: node for node in trunk.itertuples() if node.feature_pos >= 0}
    targets = trunk.node[trunk.feature_pos < 0].to_numpy()[::2]
    expected = {}
    for row in np.flatnonzero(is_sampled):
        node = 1
        while split := splits.get(node):
            node = 2 * node + int(bins[split.feature_pos, row] > split.last_bin)
        if node in targets:
            expected.setdefault(node, []).append(row)
    assert {
        node: rows.tolist()
        for node, rows in forests._route_to_leaves(
            trunk, targets, bins, is_sampled
        ).items()
    } == expected


def test_spec_applies_to_root_splits_of_large_trees(spark):
    """Attacks are rare: feature 0 flags some with no false positives; feature 1 flags all, with false positives."""
    rng = np.random.default_rng(0)
    is_attack = rng.random(6000) < 0.05
    noise = rng.random(6000)
    rows = np.column_stack(
        [
            is_attack & (noise < 0.3),
            is_attack | (noise < 0.3),
            rng.normal(size=(6000, 7)),
        ]
    )
    specs = [
        ForestSpec(20, 1, max_features="all", balanced=balanced)
        for balanced in (False, True)
    ]
    stumps = fit_forest(
        to_examples(create_flows_from_vectors(spark, rows, is_attack)),
        *specs,
        ForestSpec(20, 1),
        partitioning=SMALL_CELLS,
    )
    root_features = [
        nodes[0].feature_pos for _, nodes in sorted(stumps.trees.collect())
    ]
    assert (set(root_features[:20]), set(root_features[20:40])) == ({0}, {1})
    assert len(set(root_features[40:])) > 3


@pytest.mark.parametrize("copies", [1, 5, 32, 1000])
def test_bootstrap_draws_have_poisson_mean_and_variance(copies):
    draws = bootstrap(np.arange(2), np.arange(50_000), np.full(50_000, copies))
    assert (draws.mean(), draws.var()) == pytest.approx((copies, copies), rel=0.02)
    assert abs(np.corrcoef(draws)[0, 1]) < 0.02


def test_label_forest_supports_hundreds_of_classes(spark):
    label = np.arange(3000) % 300
    flows = create_flows_from_vectors(
        spark, np.column_stack([label // 20, label % 20]).astype(float), label > 0
    )
    flows = flows.withColumn("label", F.expr("concat('type ', flow_id % 300)"))
    forest = LabelForest.fit(
        flows, ForestSpec(n_trees=5, max_depth=None, max_features="all", balanced=False)
    )
    assert forest.predict(flows).where("predicted_label = label").count() == 3000


def test_label_encoding_does_not_shuffle_features(spark, wide, many_partitions):
    flows = wide.withColumn("label", F.expr("concat('type ', flow_id % 3)"))
    with executed_plans(spark) as plans:
        LabelForest.fit(flows, ForestSpec(n_trees=2, max_depth=2))
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert exchange_inputs and not any(
        "features#" in columns for columns in exchange_inputs
    )


def test_packed_votes_from_chunked_trees_match_majority_vote(
    train, unseen, monkeypatch
):
    flows = train.withColumn(
        "class_no", F.expr("if(features[0] > 1, 15, flow_id % 16)")
    )
    labels = flows.selectExpr("string(class_no) AS label", "class_no").distinct()
    examples = to_examples(flows, class_no=F.col("class_no"))
    spec = ForestSpec(24, max_depth=6, balanced=False)
    chunked = Forest(
        fit_forest(
            examples, spec, votes=True, partitioning=Partitioning(3000, row_nodes=20)
        ).trees,
        1500,
    )
    table = chunked.trees.toArrow()
    rows = generate_noisy_dataset(1500, 1)[0]
    assert len(table) > chunked.n_trees and len(chunked.shards) > 1
    trees = Trees.of(table["tree_id"].to_numpy(), table["nodes"].combine_chunks())
    votes = (trees.value.take(trees.leaves(rows)) @ np.eye(24)[trees.ids]).astype(int)
    vector_lengths = []
    with_tree_means = forests.with_tree_means

    def with_tree_means_spy(flows, named_forests, compute_votes):
        vector_lengths.append(compute_votes(trees, rows).shape[1])
        return with_tree_means(flows, named_forests, compute_votes)

    monkeypatch.setattr(forests, "with_tree_means", with_tree_means_spy)
    predictions = (
        LabelForest(labels, chunked).predict(unseen).orderBy("flow_id").collect()
    )
    assert [int(row.predicted_label) for row in predictions] == [
        np.bincount(row_votes).argmax() for row_votes in votes
    ]
    assert vector_lengths == [3]


def test_trees_respect_size_limits_and_count_all_rows(spark):
    rows, is_attack = generate_noisy_dataset(3000, 2)
    rows[::3] = 7.0
    examples = to_examples(create_flows_from_vectors(spark, rows, is_attack))
    spec = ForestSpec(4, None, min_split_rows=30, min_leaf_rows=8, balanced=False)
    examples_pdf = examples.rows.toPandas()
    seeds = np.random.default_rng(spec.seed).integers(1 << 62, size=4)
    n_draws = bootstrap(
        seeds, examples_pdf.ticket.to_numpy(), examples_pdf.copies.to_numpy()
    ).sum(axis=1)
    assert examples_pdf.copies.sum() == 3000
    for tree_id, nodes in fit_forest(
        examples, spec, partitioning=Partitioning(cell_rows=500)
    ).trees.collect():
        assert nodes[0].cover == n_draws[tree_id]
        assert all(
            node.cover >= (8 if node.left_child is None else 30) for node in nodes
        )
    shallow_forest = fit_forest(
        examples, replace(spec, max_depth=2), partitioning=Partitioning(cell_rows=100)
    )
    for tree_id, nodes in shallow_forest.trees.collect():
        assert (depth(nodes), nodes[0].cover) == (2, n_draws[tree_id])


def test_fit_accepts_single_class_and_rejects_empty_input(spark):
    benign = create_flows_from_vectors(spark, [[1.0, 2.0]] * 3, [False] * 3)
    scored = with_attack_prob(benign, fit_forest(to_examples(benign), ForestSpec(2)))
    assert {row.attack_prob for row in scored.collect()} == {0.0}
    with pytest.raises(EmptyInputError):
        fit_forest(to_examples(benign.limit(0)))


@pytest.mark.parametrize(
    "nodes_per_shard", [10**6, 4000], ids=["one shard", "several shards"]
)
def test_scores_match_naive_tree_traversal(forest, unseen, nodes_per_shard):
    trees = [tree.nodes for tree in forest.trees.collect()]
    flows = unseen.where("flow_id < 4040").selectExpr(
        "if(flow_id % 7 = 0, NULL, features) AS features"
    )
    sharded = Forest(forest.trees, nodes_per_shard)
    assert (len(sharded.shards) > 1) == (nodes_per_shard == 4000)
    for row in with_attack_prob(flows, sharded).collect():
        expected = row.features and np.mean(
            [expected_value(nodes, row.features, range(6)) for nodes in trees]
        )
        assert row.attack_prob == pytest.approx(expected)


def test_sharded_scoring_does_not_shuffle_features(
    spark, forest, wide, many_partitions
):
    files_before = get_shuffle_file_sizes(spark)
    scores = with_attack_prob(wide, Forest(forest.trees, 4000)).select(
        "flow_id", "attack_prob"
    )
    assert len(scores.collect()) == 3000
    assert get_shuffle_bytes_since(spark, files_before) < 3000 * 78 * 8 / 4


@pytest.mark.parametrize("nodes_per_shard", [4000, 2000])
def test_aggregation_tasks_scale_with_shard_count(
    forest, unseen, monkeypatch, many_partitions, nodes_per_shard
):
    monkeypatch.setattr("flowwarden.models.trees.SUMS_PER_TASK", 200, raising=False)
    sharded = Forest(forest.trees, nodes_per_shard)
    scores = (
        with_attack_prob(unseen, sharded)
        .select("attack_prob", F.spark_partition_id().alias("task"))
        .toPandas()
    )
    assert len(scores) == 1500
    assert scores.task.nunique() == math.ceil(1500 * len(sharded.shards) / 200)


def test_importance_ranks_informative_features_first(forest):
    ranking = impurity_importance(forest, tuple("abcdef")).orderBy("rank_no").collect()
    assert [row.feature for row in ranking[:2]] == ["a", "b"]
    assert tuple(ranking[-1]) == ("f", 6, 0.0, pytest.approx(1))


def test_isolation_forest_ranks_injected_outliers_first(spark, train):
    forest = isolation.fit_isolation_forest(train, n_trees=40)
    assert {tree.nodes[0].cover for tree in forest.trees.collect()} == {256}
    rows = generate_noisy_dataset(400, 5)[0]
    is_outlier = np.arange(400) < 20
    rows[is_outlier, :3] += 5
    scored_pdf = isolation.with_path_length(
        create_flows_from_vectors(spark, rows, is_outlier), forest
    ).toPandas()
    assert pairwise_auc(-scored_pdf.path_length, scored_pdf.is_attack) > 0.99

    scored_train = isolation.with_path_length(train, forest)
    (offset,) = isolation.score_offsets(scored_train, [0.05])
    assert scored_train.where(isolation.anomaly_score(offset) < 0).count() == 200


@pytest.mark.parametrize("n_rows", [1, 30])
def test_isolation_trees_use_all_rows_of_small_inputs(train, n_rows):
    forest = isolation.fit_isolation_forest(
        train.where(f"flow_id < {n_rows}"), n_trees=3
    )
    assert [tree.nodes[0].cover for tree in forest.trees.collect()] == [n_rows] * 3
