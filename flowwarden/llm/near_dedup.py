"""Near-duplicate detection using similarity sketches, LSH banding, exact verification and connected components.

Documents with identical shingle sets collapse into one node. Nodes that share a sketch band are
candidates, but the full set of pairs in a bucket is never materialized. Instead, components grow
iteratively: each selects its best candidate pairs with other components, the pairs are verified on
the full shingle sets, and matching components are merged. Pairs within a component are skipped, so
a large cluster of near duplicates costs about one comparison per member. The budget per component
grows with each iteration, and the search ends only after an iteration that defers no candidates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.llm.arrays import split_by_size, concat_ranges, to_bytes_and_offsets
from flowwarden.llm.components import connected_components
from flowwarden.llm.frames import filter_kept_documents, map_texts, row_key
from flowwarden.llm.sketches import (
    SKETCH_SCHEMA,
    Similarity,
    symmetric_difference_lower_bounds,
)
from flowwarden.operators.joins import lookup_join
from flowwarden.runtime import (
    broadcast_if_small,
    fits_broadcast,
    materialize,
    materialize_and_count,
    n_tasks,
    spread,
)

BLOCK_NODES = 256
_BUDGET_GROWTH_FACTOR = 256
_PAIRS_PER_SALT = 16
_PAIRS_PER_BATCH = 1 << 18
_CANDIDATE_SCHEMA = "bucket bigint, component bigint, node bigint, other_component bigint, other bigint, doubt double"


def mark_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    yields a single shingle of all its words; a text with no words matches nothing. ``component_id``
    is the smallest ID in the component, and is null only if all its IDs are null. Identical rows get
    the same result. ``block_nodes`` sets the block size for splitting large buckets and does not
    affect the result.
    """
    return _mark_duplicates(documents, similarity, block_nodes).drop("key")


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` keeps, unchanged.

    The result has exactly one row per component, even if the input contains identical rows.
    """
    return filter_kept_documents(
        documents, _mark_duplicates(documents, similarity, BLOCK_NODES)
    )


def _mark_duplicates(
    documents: DataFrame, similarity: Similarity, block_nodes: int
) -> DataFrame:
    keyed_texts = documents.select(row_key().alias("key"), "text")
    sketch = map_texts(similarity.summarise, SKETCH_SCHEMA).alias("summary")
    sketches = materialize(
        spread(keyed_texts).select("key", sketch).select("key", "summary.*")
    )
    sketch_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "parity", "buckets")
    )
    nodes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(_min_row_key().alias("key"), F.count("*").alias("n_rows"), *sketch_aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )
    labels, n_labels = _assign_components(nodes, keyed_texts, similarity, block_nodes)

    grouped_nodes, n_grouped = materialize_and_count(
        nodes.join(broadcast_if_small(labels, n_labels), "node", "left")
        .where("component IS NOT NULL OR n_rows > 1")
        .select(
            "fingerprint", "key", F.coalesce("component", "node").alias("component")
        )
    )
    canonical_keys = grouped_nodes.groupBy("component").agg(
        _min_row_key().alias("winner")
    )
    canonical_keys = lookup_join(
        grouped_nodes, canonical_keys, ["component"], "key", n_keys=n_grouped
    ).select("fingerprint", "winner")
    canonical_key = F.coalesce("winner", "key")
    return lookup_join(
        sketches, canonical_keys, ["fingerprint"], "key", "left", n_grouped
    ).select(
        "key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("kept"),
        "key",
    )


def _min_row_key() -> Column:
    return F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key"))


def _assign_components(
    nodes: DataFrame, keyed_texts: DataFrame, similarity: Similarity, block_nodes: int
) -> tuple[DataFrame, int]:
    """Return (``node``, ``component``) for nodes that share a bucket with another node, and the row count."""
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    shared_buckets, n_buckets = materialize_and_count(
        members.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    members = materialize(
        members.join(
            broadcast_if_small(shared_buckets, n_buckets), "bucket", "left_semi"
        )
    )
    candidate_nodes, n_nodes = materialize_and_count(
        nodes.join(members.select("node").distinct(), "node").select(
            "node", "key", "n_shingles", "parity"
        )
    )
    texts = materialize(
        keyed_texts.join(
            broadcast_if_small(candidate_nodes.select("key", "node"), n_nodes), "key"
        )
        .select("node", F.make_valid_utf8("text").cast("binary").alias("text"))
        .dropDuplicates(["node"])
    )

    labelled_nodes = candidate_nodes.drop("key").withColumn("component", F.col("node"))
    budget = 1
    while True:
        bucket_nodes = materialize(members.join(labelled_nodes, "node"))
        exceeds_budget = F.col("n_blocks") > budget
        buckets, n_buckets, n_over_budget = materialize_and_count(
            _find_multi_component_buckets(bucket_nodes, block_nodes), exceeds_budget
        )
        block_pairs = _build_block_pairs(
            lookup_join(bucket_nodes, buckets, ["bucket"], "node", n_keys=n_buckets),
            budget,
        )
        candidates = materialize(
            block_pairs.mapInArrow(
                partial(_generate_candidates, similarity, budget + 1), _CANDIDATE_SCHEMA
            )
        )
        pairs, n_pairs, n_postponed = materialize_and_count(
            _select_candidates(candidates, budget), F.col("postponed")
        )
        if n_pairs:
            edges = _verify_candidates(
                pairs.where("NOT postponed"), n_pairs, texts, similarity
            )
            roots = connected_components(edges).toDF("component", "root")
            merged = lookup_join(
                labelled_nodes, roots, ["component"], "node", "left", n_pairs
            )
            labelled_nodes = materialize(
                merged.withColumn("component", F.coalesce("root", "component")).drop(
                    "root"
                )
            )
        if not n_postponed and not n_over_budget:
            return labelled_nodes.select("node", "component"), n_nodes

        pending_buckets = (
            candidates.select("bucket")
            .union(buckets.where(exceeds_budget).select("bucket"))
            .distinct()
        )
        members = lookup_join(
            bucket_nodes.select("bucket", "node"),
            pending_buckets,
            ["bucket"],
            "node",
            n_keys=n_buckets,
        )
        budget *= _BUDGET_GROWTH_FACTOR


def _find_multi_component_buckets(
    bucket_nodes: DataFrame, block_nodes: int
) -> DataFrame:
    """Return the buckets that contain more than one component.

    Each row has the bucket's ``largest`` component, the block count for all its nodes (``n_blocks``),
    and the block count for the nodes outside the largest component (``n_seeker_blocks``).
    """
    bucket_size = F.sum("count")
    largest_size = F.max("count")
    return (
        bucket_nodes.groupBy("bucket", "component")
        .agg(
            F.count("*").alias("count"),
            F.bool_or(F.col("node") != F.col("component")).alias("has_grown"),
        )
        .groupBy("bucket")
        .agg(
            F.max_by(
                "component", F.struct("count", "has_grown", -F.col("component"))
            ).alias("largest"),
            F.ceil(bucket_size / block_nodes).alias("n_blocks"),
            F.ceil((bucket_size - largest_size) / block_nodes).alias("n_seeker_blocks"),
        )
        .where("n_seeker_blocks > 0")
    )


def _build_block_pairs(bucket_nodes: DataFrame, max_blocks: int) -> DataFrame:
    """Pair each probe block with its bucket's first ``max_blocks`` target blocks, one bounded-size row per pair.

    Probes (flagged by ``seeks``) are the nodes outside the bucket's largest component. Every
    cross-component pair includes at least one probe.
    """

    def assign_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node", "bucket"), F.col(count_col))

    def list_blocks(n_blocks: Column) -> Column:
        return F.sequence(F.lit(0).cast("long"), n_blocks - 1)

    def make_entry(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_probe).alias("seeks")
        )

    probe_entries = F.transform(
        list_blocks(F.least("n_blocks", F.lit(max_blocks))),
        lambda column: make_entry(assign_block("n_seeker_blocks"), column, True),
    )
    target_entries = F.transform(
        list_blocks(F.col("n_seeker_blocks")),
        lambda row: make_entry(row, assign_block("n_blocks"), False),
    )
    entries = F.concat(
        F.when(F.col("component") != F.col("largest"), probe_entries).otherwise(
            F.array()
        ),
        F.when(assign_block("n_blocks") < max_blocks, target_entries).otherwise(
            F.array()
        ),
    )
    member = F.struct("seeks", "node", "component", "n_shingles", "parity")
    return (
        bucket_nodes.select("*", F.inline(entries))
        .repartition(n_tasks(bucket_nodes.sparkSession), "bucket", "row", "column")
        .groupBy("bucket", "row", "column")
        .agg(
            F.sort_array(F.collect_list(member)).alias("members"),
            F.count_if("seeks").alias("n_seekers"),
        )
    )


def _generate_candidates(
    similarity: Similarity, quota: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_probes = batch["n_seekers"].to_numpy()
        n_targets = batch["members"].value_lengths().to_numpy() - n_probes
        for chunk in split_by_size(
            n_probes * n_targets + 16 * (n_probes + n_targets), _PAIRS_PER_BATCH
        ):
            yield _top_candidate_pairs(
                batch[chunk], n_probes[chunk], n_targets[chunk], similarity, quota
            )


def _top_candidate_pairs(
    block_pairs: pa.RecordBatch,
    n_probes: np.ndarray,
    n_targets: np.ndarray,
    similarity: Similarity,
    quota: int,
) -> pa.RecordBatch:
    """Return the top ``quota`` pairs per bucket and component that pass the size and bitmap filters.

    Near-certain matches get a ``doubt`` of 0, and ties are broken by the lowest target node ID. This
    connects a cluster through one hub node, whereas picking nearest neighbours would leave it fragmented.
    """
    members = block_pairs["members"].flatten()
    node, component, size = (
        members.field(name).to_numpy() for name in ("node", "component", "n_shingles")
    )
    bucket = np.repeat(block_pairs["bucket"].to_numpy(), n_probes + n_targets)
    probe_starts = np.cumsum(n_probes + n_targets) - n_probes
    fan_out = np.repeat(n_targets, n_probes)
    left = np.repeat(concat_ranges(probe_starts, n_probes), fan_out)
    right = concat_ranges(np.repeat(probe_starts - n_targets, n_probes), fan_out)

    min_size = np.minimum(size[left], size[right])
    max_size = np.maximum(size[left], size[right])
    is_candidate = (component[left] != component[right]) & similarity.reached(
        min_size, max_size
    )
    left, right, total_size = (
        left[is_candidate],
        right[is_candidate],
        (min_size + max_size)[is_candidate],
    )
    bitmaps, offsets = to_bytes_and_offsets(members.field("parity"))
    min_diff = symmetric_difference_lower_bounds(
        bitmaps.view(np.uint64), offsets // 8, left, right
    )
    can_match = similarity.reached(total_size - min_diff, total_size + min_diff)
    left, right, total_size, min_diff = (
        values[can_match] for values in (left, right, total_size, min_diff)
    )
    padded_diff = min_diff + min_diff // 8 + 2
    uncertainty = np.where(
        similarity.reached(total_size - padded_diff, total_size + padded_diff),
        0,
        (min_diff + 1) / total_size,
    )

    sort_idx = np.lexsort((node[right], uncertainty, component[left], bucket[left]))
    is_group_start = np.ones(len(sort_idx), bool)
    is_group_start[1:] = (np.diff(component[left[sort_idx]]) != 0) | (
        np.diff(bucket[left[sort_idx]]) != 0
    )
    position = np.arange(len(sort_idx))
    top_idx = sort_idx[
        position - np.maximum.accumulate(position * is_group_start) < quota
    ]
    return pa.record_batch(
        {
            "bucket": bucket[left[top_idx]],
            "component": component[left[top_idx]],
            "node": node[left[top_idx]],
            "other_component": component[right[top_idx]],
            "other": node[right[top_idx]],
            "doubt": uncertainty[top_idx],
        }
    )


def _select_candidates(candidates: DataFrame, budget: int) -> DataFrame:
    """Select up to ``budget`` top distinct pairs per component, plus some flagged ``postponed`` if more remain.

    A larger budget adds salt values (``lane``) rather than pairs per salt, which distributes a
    component across tasks.
    """
    pairs_per_salt = min(budget, _PAIRS_PER_SALT)
    rank_window = Window.partitionBy("component", "lane").orderBy(
        "doubt", "other", "node"
    )
    return (
        candidates.drop("bucket")
        .distinct()
        .withColumn(
            "lane", F.pmod(F.xxhash64("node", "other"), F.lit(budget // pairs_per_salt))
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= pairs_per_salt + 1)
        .withColumn("postponed", F.col("rank") > pairs_per_salt)
    )


def _verify_candidates(
    pairs: DataFrame, n_pairs: int, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return an edge between components for each pair whose exact Jaccard similarity meets the threshold."""

    def is_match(text: pa.Scalar, other_text: pa.Scalar) -> bool:
        shingles = similarity.shingles(text.as_py())
        other_shingles = similarity.shingles(other_text.as_py())
        n_shared = len(shingles & other_shingles)
        return similarity.reached(
            n_shared, len(shingles) + len(other_shingles) - n_shared
        )

    def filter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            match_mask = pa.array(
                map(is_match, batch["text"], batch["other_text"]), pa.bool_()
            )
            yield batch.select(["component", "other_component"]).filter(match_mask)

    if fits_broadcast(2 * n_pairs):
        pair_nodes = pairs.select(F.explode(F.array("node", "other")).alias("node"))
        texts = texts.join(F.broadcast(pair_nodes), "node", "left_semi")
    pairs_with_texts = lookup_join(
        pairs, texts.toDF("other", "other_text"), ["other"], "node"
    ).join(texts, "node")
    return pairs_with_texts.mapInArrow(
        filter_matches, "component bigint, other_component bigint"
    )
