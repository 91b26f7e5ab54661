"""Tree ensembles as tables, and their application to flows.

An ensemble is a table of ``tree_id`` and ``nodes``; a large tree has several rows, whose values add
up. To score flows it is broadcast as flat arrays and walked for a whole Arrow batch at a time, so
the flows are not shuffled. An ensemble too large for one broadcast is applied shard by shard, one
scan of the flows each, and only row numbers and partial sums pass between the scans.
"""

import math
import time
from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.functions.vectors import to_list_array, to_matrix
from flowwarden.operators.features import Scaler
from flowwarden.operators.ordered import with_rank
from flowwarden.runtime import materialize, n_tasks, create_local_df
from flowwarden.schema import FEATURES

NODES_PER_SHARD = 4_000_000
SUMS_PER_TASK = 250_000
_ROWS_PER_TILE = 512
_WALKS_PER_TILE = 12_800
_STEPS_PER_CHECK = 8


class Trees(NamedTuple):
    """Trees as flat arrays over all their nodes. A leaf has itself as both children."""

    ids: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def of(cls, ids: np.ndarray, trees: pa.ListArray) -> "Trees":
        """Flatten the ``nodes`` column of a tree table."""
        sizes = trees.value_lengths().to_numpy().astype(np.intp)
        roots = sizes.cumsum() - sizes
        nodes = trees.flatten()

        def field(name: str) -> np.ndarray:
            return nodes.field(name).fill_null(0).to_numpy()

        is_leaf = nodes.field("left_child").is_null().to_numpy(zero_copy_only=False)
        linked = np.stack([field("left_child"), field("right_child")]) + roots.repeat(
            sizes
        )
        children = np.where(is_leaf, np.arange(len(nodes)), linked).T.copy()
        depth, level = 0, roots
        while len(level := children[level[~is_leaf[level]]].ravel()):
            depth += 1
        values = field("cover"), field("node_value")
        return cls(
            ids, roots, field("feature_pos"), field("cut"), children, *values, depth
        )

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The node that each row reaches in each tree, found in tiles that fit the processor's cache."""
        n_rows = max(_ROWS_PER_TILE, _WALKS_PER_TILE // len(self.roots))
        n_trees = max(_WALKS_PER_TILE // min(len(rows), n_rows), 1)
        groups = np.split(self.roots, range(n_trees, len(self.roots), n_trees))
        blocks = np.split(rows, range(n_rows, len(rows), n_rows))
        return np.block(
            [[self._walk(block, roots) for roots in groups] for block in blocks]
        )

    def _walk(self, rows: np.ndarray, roots: np.ndarray) -> np.ndarray:
        reached = np.tile(roots, len(rows))
        walking = np.arange(len(reached))
        while len(walking):
            at = reached[walking]
            row_starts = walking // len(roots) * rows.shape[1]
            for _ in range(min(self.depth, _STEPS_PER_CHECK)):
                goes_right = rows.take(
                    row_starts + self.feature.take(at)
                ) > self.cut.take(at)
                at = self.children.take(2 * at + goes_right)
            reached[walking] = at
            walking = walking[self.children.take(2 * at) != at]
        return reached.reshape(len(rows), -1)


def pack_nodes(
    feature_pos: np.ndarray, cut: np.ndarray, cover: np.ndarray, node_value: np.ndarray
) -> pa.ListArray:
    """One tree's ``nodes`` from its nodes in level order, leaves having a negative feature."""
    is_leaf = feature_pos < 0
    right = 2 * np.cumsum(~is_leaf)
    fields = {
        "feature_pos": pa.array(feature_pos, pa.int32(), mask=is_leaf),
        "cut": pa.array(cut, pa.float64(), mask=is_leaf),
        "left_child": pa.array(right - 1, pa.int32(), mask=is_leaf),
        "right_child": pa.array(right, pa.int32(), mask=is_leaf),
        "cover": pa.array(cover, pa.float64()),
        "node_value": pa.array(node_value, pa.float64()),
    }
    return to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), 1
    )


TreeSum = Callable[[Trees, np.ndarray], np.ndarray]


def _rebatch(batches: Iterator[pa.Array], n_rows: int) -> Iterator[pa.Array]:
    """The same values in arrays of ``n_rows``, and one for the rest. None is kept once it is handed on."""
    held = []
    for batch in batches:
        while len(batch) >= (room := n_rows - sum(map(len, held))):
            held = [pa.concat_arrays([*held, batch[:room]])]
            batch = batch[room:]
            yield held.pop()
        held.append(batch)
    if any(map(len, held)):
        held = [pa.concat_arrays(held)]
        yield held.pop()


class Forest:
    """A table of ``tree_id`` and ``nodes``, divided into shards that each fit a broadcast."""

    def __init__(self, trees: DataFrame, nodes_per_shard: int = NODES_PER_SHARD):
        self.trees = trees.select("tree_id", "nodes")
        self.shards: list[list[tuple[int, int]]] = []
        self._only_shard = None
        # A hash of the nodes tells the rows of one tree apart.
        self._rows = self.trees.withColumn(
            "digest", F.xxhash64("nodes.cover", "nodes.node_value")
        )
        self.n_nodes = room = 0
        for tree_id, digest, n_nodes in sorted(
            self._rows.select("tree_id", "digest", F.size("nodes")).collect()
        ):
            if n_nodes > room:
                self.shards.append([])
                room = nodes_per_shard
            self.shards[-1].append((tree_id, digest))
            self.n_nodes += n_nodes
            room -= n_nodes
        self.n_trees = len({tree_id for shard in self.shards for tree_id, _ in shard})

    def _broadcast(self, shard_no: int):
        if self._only_shard:
            return self._only_shard
        first, last = (
            "({}L AS tree_id, {}L AS digest)".format(*self.shards[shard_no][at])
            for at in (0, -1)
        )
        table = (
            self._rows.where(f"(tree_id, digest) BETWEEN {first} AND {last}")
            .toArrow()
            .sort_by("tree_id")
        )
        trees = Trees.of(table["tree_id"].to_numpy(), table["nodes"].combine_chunks())
        shard = self.trees.sparkSession.sparkContext.broadcast(tuple(trees))
        if len(self.shards) == 1:
            self._only_shard = shard
        return shard

    def shard_sum(
        self,
        shard_no: int,
        tree_sum: TreeSum,
        scaler: Scaler | None,
        pass_rows: int | None = None,
    ) -> Column:
        """``tree_sum`` of one shard for every flow; null where ``features`` is."""
        shard = self._broadcast(shard_no)
        means, scales = (scaler.means, scaler.scales) if scaler else (0.0, 1.0)

        def walk_trees(features: pa.Array) -> pa.Array:
            present = features.is_valid().to_numpy(zero_copy_only=False)
            if not present.any():
                return pa.nulls(len(features), pa.list_(pa.float64()))
            sums = tree_sum(
                Trees(*shard.value), (to_matrix(features.drop_null()) - means) / scales
            )
            positions = pa.array(present.cumsum() - 1, mask=~present)
            return to_list_array(sums.ravel(), len(sums)).take(positions)

        def walk_in_passes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(walk_trees, _rebatch(batches, pass_rows))

        walk = F.arrow_udf(walk_in_passes if pass_rows else walk_trees, "array<double>")
        # Otherwise a filter on the score is pushed below the UDF, which then runs twice.
        return walk.asNondeterministic()("features")


def _add_arrays(one: Column, other: Column) -> Column:
    return F.coalesce(F.zip_with(one, other, lambda a, b: a + b), other)


def with_tree_means(
    flows: DataFrame,
    forests: Mapping[str, Forest],
    tree_sum: TreeSum,
    scaler: Scaler | None = None,
    pass_rows: int | None = None,
) -> DataFrame:
    """Add one array column per forest: the mean over its trees of what ``tree_sum`` adds up.

    ``tree_sum`` gets ``pass_rows`` flows of a task at a time, or else one Arrow batch.
    """
    sums = {
        name: forest.shard_sum(0, tree_sum, scaler, pass_rows)
        for name, forest in forests.items()
    }
    sharded = {
        name: forest for name, forest in forests.items() if len(forest.shards) > 1
    }
    numbered = (
        materialize(flows.withColumn("_row", F.monotonically_increasing_id()))
        if sharded
        else flows
    )
    # Every shard is applied before the joins, so they carry the features only for a caller who keeps them.
    flows = numbered.withColumns(sums)
    for name, forest in sharded.items():
        further = (
            forest.shard_sum(at, tree_sum, scaler, pass_rows)
            for at in range(1, len(forest.shards))
        )
        parts = reduce(
            DataFrame.union,
            (numbered.select("_row", part.alias("sum")) for part in further),
        )
        # Flows and shards both grow with the input, and the tasks have to grow with their product.
        width = math.ceil(numbered.count() * len(forest.shards) / SUMS_PER_TASK)
        parts = parts.repartition(max(width, n_tasks(flows.sparkSession)), "_row")
        total = F.aggregate(
            F.sort_array(F.collect_list("sum")),
            F.lit(None).cast("array<double>"),
            _add_arrays,
        )
        flows = flows.join(parts.groupBy("_row").agg(total.alias("_further")), "_row")
        flows = flows.withColumn(
            name, F.zip_with("_further", name, lambda a, b: a + b)
        ).drop("_further")
    return flows.drop("_row").withColumns(
        {
            name: F.expr(f"transform({name}, total -> total / {forest.n_trees})")
            for name, forest in forests.items()
        }
    )


def with_leaf_means(
    flows: DataFrame,
    forests: Mapping[str, Forest],
    scaler: Scaler | None = None,
    timed: bool = False,
) -> DataFrame:
    """Add one column per forest: the mean ``node_value`` of the leaves that the flow reaches.

    ``timed`` also adds ``latency_ms``: the time that the flow's batch spent in the trees, per flow.
    """

    def leaf_sum(trees: Trees, rows: np.ndarray) -> np.ndarray:
        started = time.perf_counter()
        sums = trees.value.take(trees.leaves(rows)).sum(axis=1)
        return np.column_stack(
            [
                sums,
                np.full(len(rows), 1e3 * (time.perf_counter() - started) / len(rows)),
            ]
        )

    results = {name: F.col(name)[0] for name in forests}
    if timed:
        results["latency_ms"] = sum(
            F.col(name)[1] * forest.n_trees for name, forest in forests.items()
        )
    return with_tree_means(flows, forests, leaf_sum, scaler).withColumns(results)


def impurity_importance(forest: Forest, names: tuple[str, ...] = FEATURES) -> DataFrame:
    """Rank a two-class forest's features by their share of a tree's Gini gains, on average."""

    def gain(node: Column) -> Column:
        """The gain depends only on the children's difference, which a tree's further rows preserve."""
        left, right = (
            F.get("nodes", node[side]) for side in ("left_child", "right_child")
        )
        gain = (
            left.cover
            * right.cover
            / node.cover
            * (left.node_value - right.node_value) ** 2
        )
        return F.struct(node.feature_pos.alias("feature_pos"), gain.alias("gain"))

    splits = F.transform(
        F.filter("nodes", lambda node: node.left_child.isNotNull()), gain
    )
    shares = (
        forest.trees.select("tree_id", F.inline(splits))
        .groupBy("tree_id", "feature_pos")
        .agg(F.sum("gain").alias("gain"))
        .withColumn(
            "share",
            F.try_divide("gain", F.sum("gain").over(Window.partitionBy("tree_id"))),
        )
        .groupBy("feature_pos")
        .agg(F.sum("share").alias("share"))
    )
    features = create_local_df(
        shares.sparkSession, enumerate(names), "feature_pos int, feature string"
    )
    share = F.greatest("share", F.lit(0.0))
    importance = F.coalesce(
        F.try_divide(share, F.sum(share).over(Window.partitionBy())), F.lit(0.0)
    )
    report = features.join(shares, "feature_pos", "left").select(
        "feature", importance.alias("importance")
    )
    return with_rank(report, F.desc("importance"), "feature").select(
        "feature",
        "rank_no",
        "importance",
        F.sum("importance")
        .over(Window.orderBy("rank_no"))
        .alias("cumulative_importance"),
    )
