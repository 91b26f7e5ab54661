"""Distributed random forest training that computes every split from all of its node's rows.

Based on Panda et al., "PLANET", 2009:

1. Large nodes are split using histograms aggregated across all partitions. One scan of the binned
   examples handles a whole level of many trees. These nodes form the *top tree* (or trunk), which is
   deep enough that most rows reach a leaf without being shuffled.
2. The rows of each *small node* (or cell) that is still open for splitting are shuffled in compressed
   blocks to a task that grows its subtree. This runs for a few trees at a time, and each batch's
   shuffle data is then released.
3. The top tree and its subtrees are merged. A large tree is stored across several rows.

A node's size determines where it is processed, never which split is chosen. By contrast, Spark ML's
random forest scans all rows at every level down to the leaves, and has no minimum size for a split.
"""

import io
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.config import SEED
from flowwarden.errors import EmptyInputError
from flowwarden.functions.vectors import to_list_array, to_matrix
from flowwarden.models.binning import N_BINS, Examples, to_examples
from flowwarden.models.growth import MAX_DEPTH, TreeGrower, Members, bootstrap
from flowwarden.models.trees import (
    NODES_PER_SHARD,
    Forest,
    Trees,
    pack_nodes,
    with_leaf_means,
    with_tree_means,
)
from flowwarden.operators.joins import lookup_join
from flowwarden.operators.ordered import with_running_values
from flowwarden.runtime import (
    materialize,
    materialize_and_release,
    n_cores,
    n_tasks,
    release_shuffles,
    create_local_df,
)
from flowwarden.schema import NODES_TYPE

_ROWS_PER_STEP = 1 << 17
_ROWS_PER_CHUNK = 500_000
_SLOTS_PER_BUNDLE = 1 << 19
_SPARSE_IN_CHUNK, _SPARSE_IN_LIST = 1 / 4, 1 / 2
_NO_SEED = -1
_EXAMPLE = ("bins", "class_no", "copies", "ticket")
_NODE = ("node", "feature_pos", "last_bin", "cover", "node_value")
_NODE_FIELDS = (
    "node bigint, feature_pos bigint, last_bin bigint, cover double, node_value double"
)
_TREES = f"tree_id bigint, nodes {NODES_TYPE}"
_SUBTREES = f"tree_id bigint, root bigint, subtree array<struct<{_NODE_FIELDS}>>"
_BLOCKS = "tree bigint, bundle bigint, block binary"


@dataclass(frozen=True)
class ForestSpec:
    """Random forest hyperparameters; ``balanced`` gives each class the same total weight."""

    n_trees: int = 150
    max_depth: int | None = 20
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    max_features: str = "sqrt"
    balanced: bool = True
    seed: int = SEED

    def __post_init__(self):
        if self.max_features not in ("sqrt", "log2", "all"):
            raise ValueError(
                f"max_features must be 'sqrt', 'log2' or 'all', not {self.max_features!r}"
            )
        if min(self.n_trees, self.depth_limit, self.min_leaf_rows) < 1:
            raise ValueError("n_trees, max_depth and min_leaf_rows must be at least 1")

    @property
    def depth_limit(self) -> int:
        """``max_depth`` capped at ``MAX_DEPTH``, or ``MAX_DEPTH`` if it is None."""
        return MAX_DEPTH if self.max_depth is None else min(self.max_depth, MAX_DEPTH)

    def features_per_split(self, n_features: int) -> int:
        """Return the number of candidate features sampled for each split."""
        options = {
            "sqrt": math.sqrt(n_features),
            "log2": math.log2(n_features),
            "all": n_features,
        }
        return max(int(options[self.max_features]), 1)


@dataclass(frozen=True)
class Partitioning:
    """Size limits that control how training is distributed; they do not affect predictions.

    A task holds at most ``cell_rows`` examples, and a stored row about ``row_nodes`` nodes. For larger
    inputs, each top tree level has up to ``trunk_width`` nodes of over ``trunk_rows`` bootstrap draws
    each, and one shuffle of small nodes holds about ``shuffle_copies`` times as many draws as there
    are flows. Each task reads up to about ``task_draws`` of those draws.
    """

    cell_rows: int = 1_000_000
    row_nodes: int = 500_000
    trunk_width: int = 1024
    trunk_rows: int = 2_000
    shuffle_copies: float = 12
    task_draws: int = 2_000_000

    def cell_draws(self, n_flows: int) -> float:
        """Return the maximum number of bootstrap draws in a small node."""
        return min(max(n_flows / self.trunk_width, self.trunk_rows), self.cell_rows)


def _spec_index_per_tree(specs: Sequence[ForestSpec]) -> np.ndarray:
    return np.arange(len(specs)).repeat([spec.n_trees for spec in specs])


def _to_bin_matrix(rows: pa.Table) -> np.ndarray:
    """Convert the ``bins`` column to a matrix with one row per example."""
    packed = rows["bins"].cast(pa.binary(len(rows["bins"][0].as_py()))).combine_chunks()
    return np.frombuffer(
        packed.buffers()[1], np.uint8, len(rows) * packed.type.byte_width
    ).reshape(len(rows), -1)


def _is_open_leaf(nodes: pd.DataFrame) -> np.ndarray:
    return (nodes.is_open & (nodes.feature_pos < 0)).to_numpy()


def _encode_block(*arrays: np.ndarray, **keys: int) -> pa.RecordBatch:
    """Encode non-negative integer arrays as one row with the given keys and a compressed ``block``."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        for array in arrays:
            np.save(
                stream, array.astype(np.min_scalar_type(int(array.max())), copy=False)
            )
    return pa.record_batch(
        {name: [key] for name, key in keys.items()}
        | {"block": [sink.getvalue().to_pybytes()]}
    )


def _decode_block(block: pa.BinaryScalar, n_arrays: int) -> list[np.ndarray]:
    stream = io.BytesIO(pa.input_stream(block.as_buffer(), "zstd").read())
    return [np.load(stream) for _ in range(n_arrays)]


def _gather(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Select values at row indices known to be in range. Wrap mode is twice as fast as bounds checking."""
    return values.take(rows, axis=-1, mode="wrap")


def _route_to_leaves(
    top_tree: pd.DataFrame,
    targets: np.ndarray,
    bins: np.ndarray,
    is_sampled: np.ndarray,
) -> dict[int, np.ndarray]:
    """Map each target leaf of a top tree to the sampled rows that reach it, omitting empty leaves.

    Most splits separate only a few rows, so a node is represented as a mask over an ancestor's rows
    (initially the whole chunk). Its row indices are materialized only once that mask becomes sparse.
    """
    on_path = np.isin(
        top_tree.node.to_numpy(),
        targets[:, None] >> np.arange(int(targets.max()).bit_length()),
    )
    nodes, *columns = (
        top_tree[name].to_numpy()[on_path].tolist() for name in (*_NODE[:3], "draws")
    )
    path_nodes = dict(zip(nodes, zip(*columns)))
    leaf_rows = {}
    stack = [(1, None, is_sampled, path_nodes[1][-1] * _SPARSE_IN_CHUNK)]
    while stack:
        node, rows, mask, sparse_threshold = stack.pop()
        feature, last_bin, draws = path_nodes[node]
        if feature < 0 or draws < sparse_threshold:
            (idx,) = mask.nonzero()
            rows, mask, sparse_threshold = (
                idx if rows is None else _gather(rows, idx),
                None,
                draws * _SPARSE_IN_LIST,
            )
        if feature < 0:
            leaf_rows[node] = rows
            continue
        goes_left = (
            bins[feature] if rows is None else _gather(bins[feature], rows)
        ) <= last_bin
        if mask is not None:
            goes_left &= mask
        if 2 * node in path_nodes:
            stack.append((2 * node, rows, goes_left, sparse_threshold))
        if 2 * node + 1 in path_nodes:
            stack.append(
                (
                    2 * node + 1,
                    rows,
                    ~goes_left if mask is None else mask ^ goes_left,
                    sparse_threshold,
                )
            )
    return {node: rows for node, rows in leaf_rows.items() if len(rows)}


def _to_chunks(rows: DataFrame, n_rows: int, seeds: Sequence[int]) -> DataFrame:
    """Pack the examples into one partition (chunk) per task, materialized for repeated scans.

    A chunk's first block holds the examples sorted by class, in columnar layout. One block of bootstrap
    draws per seed follows, since reading them is much faster than resampling. Every chunk emits its own
    histograms, so the chunk count is the smallest that balances the load across all cores.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            chunk = pa.Table.from_batches(buffered).sort_by(
                [("class_no", "ascending"), ("bins", "ascending")]
            )
            class_no, row_hashes, copies = (
                chunk[name].to_numpy() for name in ("class_no", "ticket", "copies")
            )
            yield _encode_block(_to_bin_matrix(chunk).T.copy(), class_no, seed=_NO_SEED)
            for seed in seeds:
                yield _encode_block(
                    *bootstrap(np.array([seed]), row_hashes, copies), seed=seed
                )

    cores = n_cores(rows.sparkSession)
    partitioned_df = rows.select(*_EXAMPLE).repartition(
        cores * math.ceil(n_rows / cores / _ROWS_PER_CHUNK), "ticket", "bins"
    )
    return materialize_and_release(
        partitioned_df.mapInArrow(encode_partition, "seed bigint, block binary")
    )


@dataclass(frozen=True)
class _ForestTrainer:
    """Executor-side training steps. Tree ids are assigned sequentially across the specs.

    A tree's open leaves are processed in *bundles*: groups of bounded size determined solely by its
    top tree. Each chunk emits one block per bundle.
    """

    growers: Sequence[TreeGrower]
    seeds: np.ndarray
    cuts: np.ndarray
    n_classes: int
    cell_draws: float

    def tally(
        self, top_trees: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute each chunk's partial histograms for the large open leaves, by node and class."""
        for tree, bundle, leaf_rows, bins, class_no, draws in self._route(
            top_trees.value, batches, large=True
        ):
            candidate_features = self.growers[tree].tried(
                self.seeds[[tree]], np.array(list(leaf_rows))
            )
            node_hists = []
            for (node, rows), features in zip(
                leaf_rows.items(), candidate_features.tolist()
            ):
                class_nos, weights = _gather(class_no, rows), _gather(
                    draws, rows
                ).astype(float)
                bounds = np.concatenate(
                    [
                        [0],
                        (class_nos[1:] != class_nos[:-1]).nonzero()[0] + 1,
                        [len(rows)],
                    ]
                )
                size = (len(bounds) - 1) * N_BINS
                offsets = np.arange(
                    0, size, N_BINS, np.min_scalar_type(size - 1)
                ).repeat(bounds[1:] - bounds[:-1])
                hists = np.array(
                    [
                        np.bincount(offsets + _gather(bins[pos], rows), weights, size)
                        for pos in features
                    ]
                )
                hists = hists.reshape(len(features), -1, N_BINS).swapaxes(0, 1)
                node_hists.append(([node] * len(hists), class_nos[bounds[:-1]], hists))
            yield _encode_block(
                *map(np.concatenate, zip(*node_hists)), tree=tree, bundle=bundle
            )

    def split(
        self, key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge a bundle's partial histograms and yield its nodes with their best splits and children."""
        tree, merged_hists = key[0].as_py(), {}
        for batch in batches:
            for block in batch["block"]:
                hist_nodes, class_nos, hists = _decode_block(block, 3)
                for hist_key, hist in zip(
                    zip(hist_nodes.tolist(), class_nos.tolist()), hists
                ):
                    merged_hists[hist_key] = merged_hists.get(hist_key, 0.0) + hist
        (parents, parent_idx), (classes, class_idx) = (
            np.unique(keys, return_inverse=True) for keys in zip(*merged_hists)
        )
        grower = self.growers[tree]
        candidate_features = grower.tried(self.seeds[[tree]], parents)
        hists = np.zeros((len(classes), *candidate_features.shape, N_BINS))
        hists[class_idx, parent_idx] = list(merged_hists.values())
        class_ids = classes[:, None].repeat(len(parents), axis=1)
        feature, last_bin = grower.best_splits(
            candidate_features, hists.reshape(class_ids.size, -1, N_BINS), class_ids
        )

        best_hists = hists[
            :,
            np.arange(len(parents)),
            (candidate_features == feature[:, None]).argmax(axis=1),
        ]
        total = best_hists.sum(axis=2)
        left = best_hists.sum(axis=2, where=np.arange(N_BINS) <= last_bin[:, None])
        node_ids = np.concatenate([parents, 2 * parents, 2 * parents + 1])
        counts = np.hstack([total, left, total - left])
        node_idx = np.arange(len(node_ids)).repeat(len(classes))
        nodes = grower.describe(
            node_ids, node_idx, np.tile(classes, len(node_ids)), counts.T.ravel()
        )
        is_split = (feature >= 0) & nodes["is_open"][: len(parents)]
        nodes["is_open"][: len(parents)] = False
        nodes["feature_pos"][: len(parents)] = np.where(is_split, feature, -1)
        nodes["last_bin"][: len(parents)] = np.where(is_split, last_bin, 0)
        keep_mask = np.concatenate([np.ones(len(parents), bool), is_split, is_split])
        yield pa.record_batch({"tree": np.full(len(node_ids), tree), **nodes}).filter(
            keep_mask
        )

    def deal(
        self,
        top_trees: Broadcast,
        tree_ids: list[int],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Emit each chunk's examples for these trees' small nodes. Unusable bins are zeroed to compress well."""
        selected_trees = {tree: top_trees.value[tree] for tree in tree_ids}
        for tree, bundle, leaf_rows, bins, class_no, draws in self._route(
            selected_trees, batches, large=False
        ):
            roots = np.array(list(leaf_rows))
            sizes = list(map(len, leaf_rows.values()))
            rows = np.concatenate(list(leaf_rows.values()))
            row_bins = _gather(bins, rows)
            row_bins *= (
                self.growers[tree]
                .needed(self.seeds[tree], roots, len(bins))
                .view(np.uint8)
                .repeat(sizes, axis=1)
            )
            yield _encode_block(
                roots.repeat(sizes),
                row_bins,
                class_no.take(rows),
                draws.take(rows),
                tree=tree,
                bundle=bundle,
            )

    def finish(self, key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        """Grow the subtrees for a bundle of small nodes."""
        tree = key[0].as_py()
        columns = zip(*(_decode_block(block, 4) for block in blocks["block"]))
        node_ids, bins, class_no, draws = (
            np.concatenate(column, axis=-1) for column in columns
        )
        roots, root_idx = np.unique(node_ids.astype(int), return_inverse=True)
        members = Members(
            root_idx,
            np.arange(len(root_idx)),
            class_no.astype(int),
            draws.astype(float),
        )
        nodes = self.growers[tree].grow(
            bins, members, self.seeds[[tree] * len(roots)], roots
        )
        nodes = nodes.sort_values("tree", kind="stable")
        node_structs = pa.StructArray.from_arrays(
            [nodes[name].to_numpy() for name in _NODE], _NODE
        )
        subtrees = pa.ListArray.from_arrays(
            np.searchsorted(nodes.tree, np.arange(len(roots) + 1)), node_structs
        )
        return pa.table(
            {"tree_id": np.full(len(roots), tree), "root": roots, "subtree": subtrees}
        )

    def grow_whole(self, tree_ids: range, rows: pa.Table) -> pa.Table:
        """Grow entire trees within one task. They share the same rows, so they are grown in batches."""
        bins, packed = _to_bin_matrix(rows).T.copy(), []
        for _, same_spec_ids in groupby(tree_ids, lambda tree: id(self.growers[tree])):
            for batch_ids in map(
                np.array, batched(same_spec_ids, max(_ROWS_PER_STEP // len(rows), 1))
            ):
                nodes = self.growers[batch_ids[0]].grow(
                    bins, self._draw(batch_ids, rows), self.seeds[batch_ids], root=1
                )
                tree_idx, *columns = (
                    nodes[name].to_numpy() for name in ("tree", *_NODE[1:])
                )
                packed += [
                    self._pack(*(column[tree_idx == i] for column in columns))
                    for i in range(len(batch_ids))
                ]
        return pa.table({"tree_id": tree_ids, "nodes": pa.concat_arrays(packed)})

    def graft(
        self, top_trees: Broadcast, key: tuple[pa.Scalar, ...], rows: pa.Table
    ) -> pa.Table:
        """Merge a top tree with some of its subtrees into one row. A tree's output is the sum over its rows.

        In part 0, the roots of the remaining subtrees are leaves. Later parts store only their subtrees'
        deltas from those leaf values.
        """
        tree, part = (value.as_py() for value in key)
        top_tree, subtrees = top_trees.value[tree], rows["subtree"].combine_chunks()
        subtree_nodes = pa.Table.from_struct_array(subtrees.flatten()).to_pandas()
        if part:
            sizes = subtrees.value_lengths().to_numpy()
            top_tree = top_tree.assign(node_value=0.0)
            subtree_nodes.node_value -= subtree_nodes.node_value.to_numpy()[
                sizes.cumsum() - sizes
            ].repeat(sizes)
        _, level_order = np.unique(
            np.concatenate([subtree_nodes.node, top_tree.node]), return_index=True
        )
        columns = (
            np.concatenate([subtree_nodes[name], top_tree[name]])[level_order]
            for name in _NODE[1:]
        )
        return pa.table({"tree_id": [tree], "nodes": self._pack(*columns)})

    def _pack(
        self,
        feature: np.ndarray,
        last_bin: np.ndarray,
        cover: np.ndarray,
        value: np.ndarray,
    ) -> pa.ListArray:
        return pack_nodes(feature, self.cuts[feature, last_bin], cover, value)

    def _draw(self, tree_ids: np.ndarray, rows: pa.Table) -> Members:
        draws = bootstrap(
            self.seeds[tree_ids], rows["ticket"].to_numpy(), rows["copies"].to_numpy()
        )
        tree_idx, row_idx = np.nonzero(draws)
        return Members(
            tree_idx,
            row_idx,
            rows["class_no"].to_numpy()[row_idx],
            draws[tree_idx, row_idx],
        )

    def _bundles(
        self, tree: int, top_tree: pd.DataFrame, large: bool
    ) -> list[np.ndarray]:
        """Group either the large or the small open leaves of a top tree into bundles."""
        draws = top_tree.draws.to_numpy()
        is_selected = _is_open_leaf(top_tree) & ((draws > self.cell_draws) == large)
        if large:
            load = np.full(
                is_selected.sum(),
                self.n_classes
                * self.growers[tree].n_tried
                * N_BINS
                / _SLOTS_PER_BUNDLE,
            )
        else:
            load = draws[is_selected] / _ROWS_PER_STEP
        bundle_starts = np.flatnonzero(
            np.diff(np.floor(load.cumsum() - load), prepend=-1)
        )
        return np.split(top_tree.node.to_numpy()[is_selected], bundle_starts)[1:]

    def _route(
        self,
        top_trees: dict[int, pd.DataFrame],
        batches: Iterator[pa.RecordBatch],
        large: bool,
    ) -> Iterator:
        """Per chunk, tree and bundle, yield each node's rows sorted by class, plus all rows' bins, classes and draws."""
        trees_by_seed = {}
        for tree, top_tree in top_trees.items():
            if bundles := self._bundles(tree, top_tree, large):
                trees_by_seed.setdefault(int(self.seeds[tree]), []).append(
                    (tree, bundles)
                )
        for seed, block in (
            row
            for batch in batches
            for row in zip(batch["seed"].to_pylist(), batch["block"])
        ):
            if seed == _NO_SEED:
                bins, class_no = _decode_block(block, 2)
            elif seed in trees_by_seed:
                (draws,) = _decode_block(block, 1)
            for tree, bundles in trees_by_seed.get(seed, ()):
                leaf_rows = _route_to_leaves(
                    top_trees[tree], np.concatenate(bundles), bins, draws > 0
                )
                for bundle, nodes in enumerate(bundles):
                    if bundle_rows := {
                        node: leaf_rows[node]
                        for node in nodes.tolist()
                        if node in leaf_rows
                    }:
                        yield tree, bundle, bundle_rows, bins, class_no, draws


def _grow_top_trees(
    chunks_df: DataFrame, n_flows: int, trainer: _ForestTrainer, tree_ids: Sequence[int]
) -> Broadcast:
    """Grow each tree down to its small nodes, using one scan per level, and broadcast the result."""

    def split_nodes(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return trainer.split(key, batches)

    spark = chunks_df.sparkSession
    schema = f"tree bigint, {_NODE_FIELDS}, draws double, is_open boolean"
    root = {
        "node": 1,
        "feature_pos": -1,
        "last_bin": 0,
        "draws": float(n_flows),
        "cover": 1.0,
        "node_value": 0.0,
    }
    nodes = pd.DataFrame({"tree": tree_ids, **root, "is_open": True})
    while True:
        top_trees = spark.sparkContext.broadcast(dict(iter(nodes.groupby("tree"))))
        is_large = _is_open_leaf(nodes) & (nodes.draws > trainer.cell_draws)
        if not is_large.any():
            return top_trees
        histograms_df = chunks_df.mapInArrow(partial(trainer.tally, top_trees), _BLOCKS)
        level_df = histograms_df.groupBy("tree", "bundle").applyInArrow(
            split_nodes, schema
        )
        new_nodes = level_df.toArrow().to_pandas()
        release_shuffles(level_df)
        nodes = pd.concat([new_nodes, nodes.assign(is_open=nodes.is_open & ~is_large)])
        nodes = nodes.drop_duplicates(["tree", "node"]).sort_values(
            ["tree", "node"], ignore_index=True
        )
        top_trees.destroy()


def _grow_subtrees(
    chunks_df: DataFrame,
    n_flows: int,
    trainer: _ForestTrainer,
    top_trees: Broadcast,
    partitioning: Partitioning,
) -> DataFrame:
    """Grow the subtrees of all small nodes, using the top trees' draw counts to bound shuffle and task sizes."""

    def grow_bundle(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        return trainer.finish(key, blocks)

    spark = chunks_df.sparkSession
    draws = pd.Series(
        {
            tree: top_tree.draws[_is_open_leaf(top_tree)].sum()
            for tree, top_tree in top_trees.value.items()
        }
    )
    subtree_dfs = []
    for _, batch_draws in draws.groupby(
        (draws.cumsum() - draws) // (partitioning.shuffle_copies * n_flows)
    ):
        n_partitions = max(
            n_tasks(spark), math.ceil(batch_draws.sum() / partitioning.task_draws)
        )
        blocks_df = chunks_df.mapInArrow(
            partial(trainer.deal, top_trees, batch_draws.index.tolist()), _BLOCKS
        )
        blocks_df = blocks_df.repartition(n_partitions, "tree", "bundle")
        subtree_dfs.append(
            materialize_and_release(
                blocks_df.groupBy("tree", "bundle").applyInArrow(grow_bundle, _SUBTREES)
            )
        )
    return reduce(DataFrame.union, subtree_dfs)


def _grow_small_trees(rows: DataFrame, trainer: _ForestTrainer) -> DataFrame:
    """Build the tree table when the rows fit in one task: each core gets a copy and grows a subset of the trees."""
    n_trees = len(trainer.seeds)
    n_partitions = min(n_trees, n_cores(rows.sparkSession))

    def grow_trees(key: tuple[pa.Scalar, ...], partition_rows: pa.Table) -> pa.Table:
        return trainer.grow_whole(
            range(key[0].as_py(), n_trees, n_partitions), partition_rows
        )

    replicated_df = rows.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
    )
    grouped = replicated_df.repartitionById(n_partitions, "share").groupBy("share")
    return materialize_and_release(grouped.applyInArrow(grow_trees, _TREES))


def _grow_large_trees(
    chunks_df: DataFrame,
    n_flows: int,
    trainer: _ForestTrainer,
    tree_ids: Sequence[int],
    partitioning: Partitioning,
) -> DataFrame:
    """Build the tree table for ``tree_ids`` by growing their top trees and subtrees, then merging them."""
    spark = chunks_df.sparkSession
    top_trees = _grow_top_trees(chunks_df, n_flows, trainer, tree_ids)

    def merge_subtrees(key: tuple[pa.Scalar, ...], subtrees: pa.Table) -> pa.Table:
        return trainer.graft(top_trees, key, subtrees)

    subtrees_df = _grow_subtrees(chunks_df, n_flows, trainer, top_trees, partitioning)
    n_nodes = F.size("subtree")
    node_offset = (
        F.sum(n_nodes).over(Window.partitionBy("tree_id").orderBy("root")) - n_nodes
    )
    part_ids_df = subtrees_df.select(
        "tree_id", "root", F.floor(node_offset / partitioning.row_nodes).alias("part")
    )
    placeholder_df = create_local_df(
        spark, [(tree, 0, [], 0) for tree in tree_ids], f"{_SUBTREES}, part bigint"
    )
    parts_df = (
        subtrees_df.join(part_ids_df, ["tree_id", "root"])
        .union(placeholder_df)
        .repartition(n_tasks(spark), "tree_id", "part")
    )
    return materialize_and_release(
        parts_df.groupBy("tree_id", "part").applyInArrow(merge_subtrees, _TREES)
    )


def fit_forest(
    examples: Examples,
    *specs: ForestSpec,
    votes: bool = False,
    partitioning: Partitioning = Partitioning(),
) -> Forest:
    """Train a random forest. The result is deterministic regardless of row order and partitioning.

    Each leaf stores its weighted attack fraction or, with ``votes``, its majority class. Multiple specs
    share their scans and one tree table; :func:`with_attack_probs` scores them separately.
    """
    specs = specs or (ForestSpec(),)
    rows = examples.rows.select(*_EXAMPLE)
    class_counts = rows.groupBy("class_no").agg(F.sum("copies"), F.count("*")).toArrow()
    if not len(class_counts):
        raise EmptyInputError("there are no flows to train a random forest on")
    class_nos, n_flows, n_examples = (
        column.to_numpy() for column in class_counts.columns
    )
    class_weights = np.ones(class_nos.max() + 1)
    n_rows = int(n_examples.sum())
    class_weights[class_nos] = n_flows.sum() / (len(class_nos) * n_flows)

    features = np.flatnonzero(np.isfinite(examples.cuts[:, 0]))
    growers = [
        TreeGrower(
            features,
            spec.features_per_split(examples.n_features),
            class_weights if spec.balanced else None,
            votes,
            spec.depth_limit,
            spec.min_split_rows,
            spec.min_leaf_rows,
        )
        for spec in specs
    ]
    seeds = np.concatenate(
        [
            np.random.default_rng(spec.seed).integers(1 << 62, size=spec.n_trees)
            for spec in specs
        ]
    )
    total_flows = int(n_flows.sum())
    tree_growers = [growers[spec_idx] for spec_idx in _spec_index_per_tree(specs)]
    trainer = _ForestTrainer(
        tree_growers,
        seeds,
        examples.cuts,
        len(class_nos),
        partitioning.cell_draws(total_flows),
    )

    if n_rows <= partitioning.cell_rows:
        return Forest(_grow_small_trees(rows, trainer))
    chunks_df = examples.laid_out(_to_chunks, n_rows, tuple(np.unique(seeds).tolist()))
    # Batch the trees so each batch's top trees fit in a broadcast, given the limit on large nodes per level.
    max_width = total_flows / trainer.cell_draws
    max_top_nodes = 1 + 2 * sum(
        min(2**depth, max_width)
        for depth in range(max(spec.depth_limit for spec in specs))
    )
    tree_batches = batched(
        range(len(seeds)), math.ceil(NODES_PER_SHARD / max_top_nodes)
    )
    tree_dfs = [
        _grow_large_trees(chunks_df, total_flows, trainer, tree_ids, partitioning)
        for tree_ids in tree_batches
    ]
    return Forest(reduce(DataFrame.union, tree_dfs))


def with_attack_prob(flows: DataFrame, forest: Forest) -> DataFrame:
    """Add an ``attack_prob`` column. The forest must have been trained on the same feature representation."""
    return with_leaf_means(flows, {"attack_prob": forest})


def with_attack_probs(
    flows: DataFrame, forest: Forest, specs: Sequence[ForestSpec]
) -> DataFrame:
    """Add an ``attack_probs`` column with one probability for each of the specs trained together."""
    membership = np.eye(len(specs))[_spec_index_per_tree(specs)]
    weights = membership / membership.mean(axis=0)

    def sum_by_spec(trees: Trees, rows: np.ndarray) -> np.ndarray:
        blocks = np.array_split(rows, min(len(rows), len(specs)))
        return np.vstack(
            [
                trees.value.take(trees.leaves(block)) @ weights[trees.ids]
                for block in blocks
            ]
        )

    return with_tree_means(flows, {"attack_probs": forest}, sum_by_spec)


def _estimate_broadcast_rows(labels: DataFrame) -> int:
    """Estimate the labels' broadcast size in narrow-row equivalents, since they are free text of any length."""
    return labels.agg(F.sum(1 + F.floor(F.octet_length("label") / 32))).first()[0] or 0


@dataclass(frozen=True)
class LabelForest:
    """A forest that predicts the attack type by majority vote; ``labels`` maps each label to its ``class_no``."""

    labels: DataFrame
    forest: Forest

    @classmethod
    def fit(cls, clean_df: DataFrame, spec: ForestSpec) -> "LabelForest":
        """Train with one class per distinct ``label``, with no limit on the number of classes."""
        indexed_df = with_running_values(
            clean_df.select("label").distinct(), [], ["label"], number="class_no"
        )
        labels = materialize(indexed_df.withColumn("class_no", F.col("class_no") - 1))
        flows = lookup_join(
            clean_df,
            labels,
            ["label"],
            "flow_id",
            "left",
            _estimate_broadcast_rows(labels),
        )
        return cls(
            labels,
            fit_forest(
                to_examples(flows, class_no=F.col("class_no")), spec, votes=True
            ),
        )

    def predict(self, flows: DataFrame) -> DataFrame:
        """Replace ``features`` with ``predicted_label``; ties go to the label that sorts first.

        Every shard of a large forest emits a vote vector per flow. To keep it compact, the votes of several
        trees are bit-packed into one number, which stays small enough to be summed exactly as a double.
        """
        n_trees = self.forest.n_trees
        n_bits = max(self.labels.count() - 1, 1).bit_length()
        word_idx, slot = np.divmod(
            np.arange(n_trees), max((52 - n_trees.bit_length()) // n_bits, 1)
        )
        packing_weights = (
            n_trees
            * np.eye(word_idx[-1] + 1)[word_idx]
            * 2.0 ** (slot * n_bits)[:, None]
        )

        def pack_votes(trees: Trees, rows: np.ndarray) -> np.ndarray:
            return trees.value.take(trees.leaves(rows)) @ packing_weights[trees.ids]

        @F.arrow_udf("bigint")
        def majority_vote(packed: pa.Array) -> pa.Array:
            votes = (
                to_matrix(packed).astype(np.int64).take(word_idx, axis=1)
                >> slot * n_bits
            ) & (2**n_bits - 1)
            sorted_votes = np.sort(votes)
            positions = np.arange(n_trees)
            run_offsets = positions - np.maximum.accumulate(
                positions * (np.diff(sorted_votes, prepend=-1) != 0), axis=1
            )
            return pa.array(
                sorted_votes[np.arange(len(sorted_votes)), run_offsets.argmax(axis=1)]
            )

        scored_df = with_tree_means(flows, {"votes": self.forest}, pack_votes)
        scored_df = materialize(
            scored_df.withColumn("class_no", majority_vote("votes")).drop(
                "votes", "features"
            )
        )
        lookup_df = self.labels.withColumnRenamed("label", "predicted_label")
        return lookup_join(
            scored_df,
            lookup_df,
            ["class_no"],
            "flow_id",
            n_keys=_estimate_broadcast_rows(self.labels),
        ).drop("class_no")
