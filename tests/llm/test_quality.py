"""Tests for the byte-level quality classifier, using clean and corrupted synthetic text."""

import numpy as np
import pyarrow as pa
import pytest

from flowwarden.llm.arrays import offsets_to_parent_indices
from flowwarden.llm.byte_network import CHUNK_BYTES, ByteNetwork, split_into_chunks
from flowwarden.llm.quality import QualityClassifier
from flowwarden.runtime import create_local_df
from tests.llm.support import (
    documents,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def sample(seed: int) -> str:
    """Return clean text for even seeds and deliberately corrupted text for odd seeds."""
    text = prose(seed, 20 + seed % 90)
    return (
        text
        if seed % 2 == 0
        else text.upper() if seed % 4 == 1 else text.replace(" ", " | ")
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        *enumerate(map(sample, range(200))),
        (0, sample(0)),
        (None, "x"),
        (200, None),
    ]
    labels = [(seed, 1 - seed % 2) for seed in range(201)] + [
        (0, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (999, 0),
    ]
    return with_conflicting_columns(documents(spark, rows)), with_conflicting_columns(
        create_local_df(spark, labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def classifier(training):
    return QualityClassifier.fit(*training, max_rows=150, steps=150)


@pytest.mark.parametrize("size", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 250])
def test_chunks_cover_every_convolution_window(size):
    text = bytes(range(size))
    chunks, offsets = split_into_chunks(pa.array([b"before", text, b"after"]))
    text_chunks = [
        chunk.tobytes().rstrip(b"\xff") for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[start : start + 8] in chunk for chunk in text_chunks)
        for start in range(size)
    )


def test_gradients_match_finite_differences():
    network = ByteNetwork()
    rng = np.random.default_rng(0)
    for name in (
        "embedding",
        "filters",
        "hidden",
        "hidden_bias",
        "output",
        "output_bias",
    ):
        setattr(network, name, rng.normal(0, 0.3, getattr(network, name).shape))
    batch = split_into_chunks(pa.array([sample(1), "", sample(2)]))
    labels = np.array([0.0, 1.0, 0.5])

    def compute_loss():
        scores = network.probabilities(*batch)
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for parameter, gradient in zip(
        network.parameters, network.gradients(*batch, labels)
    ):
        perturbation = rng.normal(0, 1e-7, parameter.shape)
        loss_before = compute_loss()
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=0
        )


def test_classifies_unseen_texts(spark, classifier):
    scored_df = classifier.score(
        documents(spark, [(seed, sample(seed)) for seed in range(1_000, 1_200)])
    )
    assert scored_df.where("predicted = 1 - doc_id % 2").count() >= 196


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, classifier):
    clean_text = prose(0, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (None, clean_text + 20 * clean_text.upper()),
    ]
    scored_df = classifier.score(
        with_conflicting_columns(documents(spark, rows)), threshold=0.3
    )
    (
        (_, null_score),
        (_, empty_score),
        (_, clean_score),
        (_, duplicate_score),
        (_, corrupted_score),
    ) = collect_sorted_rows(scored_df, "doc_id", "score")
    assert 0 <= null_score == empty_score <= 1
    assert corrupted_score < 0.3 < clean_score == duplicate_score
    assert classifier.score(documents(spark, [])).isEmpty()


def test_training_sample_is_independent_of_row_order(training, classifier):
    refitted = QualityClassifier.fit(
        *(df.repartition(3) for df in training), max_rows=150, steps=150
    )
    np.testing.assert_array_equal(refitted.network.filters, classifier.network.filters)


def test_learns_defects_anywhere_in_long_texts(spark):
    def corrupt_text(text):
        # Synthetic defect: uppercase everything except twelve evenly spaced spans.
        return "".join(
            char if index % 1_200 < CHUNK_BYTES else char.upper()
            for index, char in enumerate(text)
        )

    clean_texts = [prose(seed, 2_000)[: 11 * 1_200 + CHUNK_BYTES] for seed in range(15)]
    docs_df = documents(
        spark,
        [variant for text in clean_texts for variant in (corrupt_text(text), text)],
    )
    labels_df = create_local_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(20)], LABELS_SCHEMA
    )
    scored_df = QualityClassifier.fit(docs_df, labels_df, steps=150).score(
        docs_df.where("doc_id >= 20")
    )
    assert scored_df.where("abs(score - doc_id % 2) < 0.2").count() == 10


def test_fit_matches_in_memory_training(spark):
    texts = ["", prose(0, 20_000), *map(sample, range(200))]
    labels_df = create_local_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(len(texts))], LABELS_SCHEMA
    )
    network, (chunks, offsets) = ByteNetwork(), split_into_chunks(pa.array(texts))
    network.train(
        chunks, offsets_to_parent_indices(offsets) % 2, network.draw_steps(offsets, 10)
    )
    fitted = QualityClassifier.fit(documents(spark, texts), labels_df, steps=10)
    np.testing.assert_array_equal(fitted.network.filters, network.filters)


def test_scores_default_to_half_without_labels(spark):
    docs_df = documents(spark, ["text", None])
    assert (
        collect_sorted_rows(
            QualityClassifier.fit(
                docs_df, create_local_df(spark, [], LABELS_SCHEMA)
            ).score(docs_df),
            "score",
        )
        == [(0.5,)] * 2
    )
