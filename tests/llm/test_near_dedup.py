"""Tests for near-duplicate detection, similarity sketches and connected components, using synthetic documents."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flowwarden import runtime
from flowwarden.llm.arrays import lengths_to_offsets, to_bytes_and_offsets
from flowwarden.llm.components import connected_components
from flowwarden.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from flowwarden.llm.sketches import (
    Similarity,
    symmetric_difference_lower_bounds,
    parity_bitmaps,
    similarity_sketches,
)
from flowwarden.runtime import create_local_df
from tests.llm.support import (
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def deduplicate_brute_force(texts, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[i]
        and 100 * len(shingle_sets[i] & shingle_sets[j])
        >= 80 * len(shingle_sets[i] | shingle_sets[j])
    ]
    roots = find_connected_components(range(len(shingle_sets)), edges)
    return sort_rows(
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in roots.items()
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def test_components_match_brute_force_near_similarity_threshold(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    rng = random.Random(0)
    edit_chain = [prose(1, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 5, rng))
    borderline_texts = [
        apply_random_edits(prose(2, 100), rng.randint(2, 5), rng) for _ in range(120)
    ]
    shared_prefix_texts = [
        f"{prose(3, 60)} {prose(100 + seed, rng.randint(5, 30))}" for seed in range(80)
    ]
    texts = edit_chain + borderline_texts + shared_prefix_texts + borderline_texts[:9]
    rng.shuffle(texts)
    marked_df = mark_near_duplicates(
        documents(spark, texts), Similarity(shingle_words=2), block_nodes=8
    )
    assert collect_sorted_rows(marked_df) == deduplicate_brute_force(texts, 2)


def test_edge_case_texts_match_brute_force(spark):
    long_text = prose(4, 60_000)
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "ONE\n",
        "one two",
        "one\vtwo",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    texts += [long_text, f"{long_text} end"]
    texts += [
        long_text[: len(long_text) // 2],
        "a b c d e f g h",
        "a b c d e f g h i",
        "x " * 50,
        "x " * 70,
        "q r s t u v w",
    ]
    assert collect_sorted_rows(
        mark_near_duplicates(with_conflicting_columns(documents(spark, texts)))
    ) == deduplicate_brute_force(texts, 5)


def test_keeps_exactly_one_unchanged_row_per_component(spark):
    text_a = prose(5, 200)
    text_b = prose(6, 200)
    text_c = prose(7, 200)
    rows = [
        (2, text_a),
        (2, text_a),
        (None, f"{text_a} x"),
        (9, f"y {text_a}"),
        (9, text_b),
        (None, text_c),
    ]
    rows += [(None, text_c), (3, None), (4, "")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        with_conflicting_columns(
            documents(spark, [rows[index] for index in (0, 4, 5, 7, 8)])
        )
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [1, 10, 100, 5_000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(
        1 << 63, size=(60, 3 * size), dtype=np.uint64
    )
    hashes = np.concatenate(
        [elements[:, : 2 * size], elements[:, size:]], axis=1
    ).ravel()
    sketches = similarity_sketches(hashes, np.arange(121) * 2 * size, bins=252)
    jaccard_estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert sketches.max() < np.iinfo(np.uint64).max
    assert jaccard_estimates.mean() == pytest.approx(1 / 3, abs=0.015)
    assert jaccard_estimates.std() < 1.25 * (2 / 9 / 252) ** 0.5


def test_summary_is_independent_of_other_texts_in_batch():
    texts = pa.array(["a b", prose(8, 300), "", prose(9, 7)])
    batch_summaries = Similarity().summarise(texts).to_pylist()
    assert batch_summaries == [
        Similarity().summarise(texts[index : index + 1])[0].as_py()
        for index in range(4)
    ]


def test_parity_bitmaps_give_lower_bound_on_symmetric_difference():
    rng = np.random.default_rng(0)
    hash_pool = rng.integers(1 << 63, size=700, dtype=np.uint64)
    hash_sets = [
        hash_pool[:size][rng.random(size) < 0.95]
        for size in rng.integers(20, 700, size=40)
    ]
    bitmaps, offsets = to_bytes_and_offsets(
        parity_bitmaps(
            np.concatenate(hash_sets),
            lengths_to_offsets([len(hashes) for hashes in hash_sets]),
        )
    )
    left, right = np.triu_indices(len(hash_sets), 1)
    lower_bounds = symmetric_difference_lower_bounds(
        bitmaps.view(np.uint64), offsets // 8, left, right
    )
    exact_sizes = np.array(
        [len(np.setxor1d(hash_sets[i], hash_sets[j])) for i, j in zip(left, right)]
    )
    assert (lower_bounds <= exact_sizes).all()
    assert (
        lower_bounds[exact_sizes < 50].sum() > 0.8 * exact_sizes[exact_sizes < 50].sum()
    )


@pytest.mark.parametrize("links_per_task", [10, 1_000])
def test_connected_components_of_paths_stars_and_loops(spark, links_per_task):
    nodes = random.Random(1).sample(range(120), 120)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *((nodes[60], leaf) for leaf in nodes[61:100]),
        (500, 500),
    ]
    edges += [(nodes[101], nodes[102]), (nodes[102], nodes[101])]
    expected = find_connected_components([*nodes, 500], edges)
    components_df = connected_components(
        create_local_df(spark, edges, "one bigint, other bigint"), links_per_task
    )
    assert collect_sorted_rows(components_df) == sort_rows(
        (node, root) for node, root in expected.items() if node != root
    )
