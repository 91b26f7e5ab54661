"""Tests for benchmark decontamination on synthetic documents."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowwarden.llm.automaton import ItemAutomaton
from flowwarden.llm.decontamination import SHARD_BYTES, BenchmarkIndex, Limits
from flowwarden.runtime import create_local_df
from tests.llm.support import (
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

QUESTION, OTHER = prose(1, 30), prose(2, 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION.upper()),
    (9, QUESTION),
    (3, OTHER),
    (None, "Größe 42?"),
    (4, None),
    (5, "..."),
]


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_contamination_brute_force(text, items, thresholds=Limits()):
    """Return the word count, the positions of matched words and the IDs of the matching benchmark items."""
    text, hit_positions, matched_ids = words(text), set(), set()
    for item_id, item in (
        (item_id, words(item)) for item_id, item in items if words(item)
    ):
        width = thresholds.window_words(len(item))
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        }
        for start in (
            start
            for start in range(len(text))
            if tuple(text[start : start + width]) in ngrams
        ):
            hit_positions.update(range(start, start + width))
            matched_ids.add("" if item_id is None else str(item_id))
    return len(text), hit_positions, sorted(matched_ids)


def benchmark(spark, items, **options):
    return BenchmarkIndex(
        with_conflicting_columns(
            create_local_df(spark, items, "item_id bigint, text string")
        ),
        **options,
    )


def slice_words(text, start, stop):
    return " ".join(text.split()[start:stop])


repetitive_texts = st.lists(
    st.lists(st.sampled_from("aabbc"), max_size=14).map(" ".join),
    min_size=1,
    max_size=5,
)


@settings(max_examples=400, deadline=None, database=None)
@given(
    repetitive_texts, repetitive_texts, st.integers(1, 6), st.sampled_from([1.0, 0.6])
)
def test_automaton_matches_brute_force(items, texts, min_words, coverage):
    thresholds = Limits(min_words, coverage)
    ids = pa.array(map(str, range(len(items))))
    matches = ItemAutomaton(ids, pa.array(items), thresholds.window_words).match(
        pa.array(texts)
    )
    for text, match in zip(texts, matches.to_pylist()):
        hit_positions = [
            pos
            for span in match["spans"]
            for pos in range(span["first_word"], span["end_word"])
        ]
        assert (
            match["n_words"],
            set(hit_positions),
            match["item_ids"],
        ) == find_contamination_brute_force(text, enumerate(items), thresholds)
        assert len(hit_positions) == len(set(hit_positions))


@pytest.mark.parametrize(
    "part_bytes", [SHARD_BYTES, 300], ids=["one automaton", "several automata"]
)
def test_scan_matches_brute_force(spark, part_bytes):
    texts = [
        None,
        "",
        "?!",
        slice_words(QUESTION, 3, 12),
        slice_words(QUESTION, 3, 13).replace(" ", ",\n"),
        "die größe: 42",
    ]
    texts += ["GRÖSSE 42", f"{prose(3, 100_000)} {OTHER} {QUESTION} größe 42"]
    pairs = [*enumerate(texts), (4, texts[4]), (None, OTHER), (4, OTHER)]
    scanned_df = benchmark(spark, BENCHMARK_ITEMS, part_bytes=part_bytes).scan(
        with_conflicting_columns(documents(spark, pairs))
    )
    expected = (
        (doc_id, *find_contamination_brute_force(text, BENCHMARK_ITEMS))
        for doc_id, text in pairs
    )
    assert collect_sorted_rows(
        scanned_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == sort_rows(
        (doc_id, n_words, len(hits), item_ids, bool(hits))
        for doc_id, n_words, hits, item_ids in expected
    )
    longest = scanned_df.where("doc_id = 7").first()
    assert (longest.longest_match, len(longest.spans), longest.clean_text) == (
        30,
        1,
        f"{prose(3, 100_000)} ",
    )


def test_removes_contaminated_spans_and_preserves_clean_documents(spark):
    prefix = f"Ünï {prose(4, 40)}: "
    suffix = f". {prose(5, 40)}"
    nested_match_text = f"{prefix}{slice_words(OTHER, 0, 6)} {QUESTION} {slice_words(OTHER, 6, 12)}{suffix}"
    texts = [
        None,
        "",
        prefix + suffix,
        prefix + QUESTION + suffix,
        f"See {QUESTION}",
        nested_match_text,
    ]
    cleaned_df = benchmark(spark, BENCHMARK_ITEMS).decontaminate(
        with_conflicting_columns(documents(spark, texts))
    )
    assert collect_sorted_rows(cleaned_df) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, [*texts[:3], prefix + suffix]))
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        benchmark(spark, BENCHMARK_ITEMS).decontaminate(documents(spark, [])).isEmpty()
    )
    assert collect_sorted_rows(
        benchmark(spark, []).scan(documents(spark, [QUESTION])), "n_words", "n_hit"
    ) == [(30, 0)]
