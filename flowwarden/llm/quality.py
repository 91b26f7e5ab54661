"""Quality scores from a byte-level convolutional network, fitted on a bounded labelled sample."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    struct_array,
)
from flowwarden.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    count_chunks,
    split_into_chunks,
)
from flowwarden.llm.frames import map_texts, text_or_empty, with_fields
from flowwarden.runtime import broadcast_if_small, materialize


class QualityClassifier:
    """Binary classifier that scores whole documents for the positive class, using only their text."""

    def __init__(self, network: ByteNetwork):
        self.network = network

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_rows: int = 16_384,
        steps: int = 800,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on the 0/1 column ``label_col`` of ``labels``, joined to ``documents`` on ``doc_id``.

        Up to ``max_rows`` whole labelled documents are sampled by hash. The chunks for every training
        step are sampled up front, so only those are collected to the driver: at most 15 MB with the
        defaults, regardless of text length. Null labels and ids are ignored, and a document's
        conflicting labels are averaged. If there are no labelled documents, every score is 0.5.
        """
        sample_hash = F.xxhash64("doc_id", F.lit(seed))
        sampled_labels = materialize(
            labels.where(F.isnotnull(label_col))
            .groupBy("doc_id")
            .agg(F.avg(F.col(label_col).cast("double")).alias("target"))
            .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
            .orderBy(sample_hash)
            .limit(max_rows)
        )

        # Deduplicate to one text per doc_id.
        sample = materialize(
            documents.select("doc_id", "text")
            .join(broadcast_if_small(sampled_labels, max_rows), "doc_id")
            .groupBy("doc_id", "target")
            .agg(F.max(F.make_valid_utf8(text_or_empty())).alias("text"))
        )
        metadata = (
            sample.select("doc_id", "target", F.octet_length("text").alias("size"))
            .toArrow()
            .sort_by("doc_id")
        )
        network = ByteNetwork(seed)
        if len(metadata):
            offsets = lengths_to_offsets(count_chunks(metadata["size"].to_numpy()))
            batches = network.draw_steps(offsets, steps)
            chunk_ids = np.unique(batches)
            doc_indices = offsets.searchsorted(chunk_ids, "right") - 1
            chunk_indices = list_array(
                chunk_ids - offsets[doc_indices], chunk_ids.searchsorted(offsets)
            )
            chunks = _collect_chunks(
                sample,
                pa.table({"doc_id": metadata["doc_id"], "numbers": chunk_indices}),
            )
            network.train(
                chunks,
                metadata["target"].to_numpy()[doc_indices],
                chunk_ids.searchsorted(batches),
            )
        return cls(network)

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add a ``score`` in [0, 1] for every text, and ``predicted``: 1 if ``score >= threshold``, else 0."""
        network = self.network

        def score_slice(texts: pa.Array) -> pa.Array:
            scores = network.probabilities(*split_into_chunks(texts))
            return struct_array(
                score=scores, predicted=(scores >= threshold).astype(np.int32)
            )

        return with_fields(
            documents, map_texts(score_slice, "score double, predicted int")
        )


def _collect_chunks(sample: DataFrame, selection: pa.Table) -> np.ndarray:
    """Collect each document's chunks at the indices in ``selection["numbers"]``, ordered by ``doc_id``."""

    @F.arrow_udf("binary")
    def select_chunks(texts: pa.Array, chunk_indices: pa.Array) -> pa.Array:
        (chunks, offsets), counts = (
            split_into_chunks(texts),
            chunk_indices.value_lengths().to_numpy(),
        )
        selected = chunks[
            np.repeat(offsets[:-1], counts) + chunk_indices.flatten().to_numpy()
        ]
        return binary_array(selected.ravel(), lengths_to_offsets(counts) * CHUNK_BYTES)

    joined = sample.join(
        broadcast_if_small(
            sample.sparkSession.createDataFrame(selection), len(selection)
        ),
        "doc_id",
    )
    collected = (
        joined.select("doc_id", select_chunks("text", "numbers").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    return to_bytes_and_offsets(collected["chunks"].combine_chunks())[0].reshape(
        -1, CHUNK_BYTES
    )
