"""Extract the main text of web pages by classifying blocks with a conditional random field."""

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.errors import EmptyInputError
from flowwarden.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    slice_texts,
    struct_array,
)
from flowwarden.llm.crf import ChainCrf, Sequences
from flowwarden.llm.frames import map_texts, text_or_empty, with_fields
from flowwarden.llm.page_blocks import Page
from flowwarden.llm.page_features import FEATURES, N_TRANSITION_TYPES, describe
from flowwarden.llm.page_layouts import generate_synthetic_pages

MAX_TRAINING_PAGES = 3_000
MAX_SEQUENCE_BLOCKS = 500
_SEQUENCES_PER_STEP = 50


class MainTextExtractor:
    """Separates article text from boilerplate such as menus, notices, adverts, forms and comments."""

    def __init__(self, model: ChainCrf):
        self.model = model

    @classmethod
    def fit(
        cls, training_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
    ) -> "MainTextExtractor":
        """Train on ``html`` and its expected ``main_text``, which has one line per block.

        Executors convert the pages to labelled sequences, splitting any page with more than
        ``MAX_SEQUENCE_BLOCKS`` blocks. The model is fitted on at most ``max_pages`` sequences,
        sampled by hash. Raises ``EmptyInputError`` if no page has any text.
        """
        pages = training_df.select(
            *(
                F.make_valid_utf8(text_or_empty(name)).alias(name)
                for name in ("html", "main_text")
            )
        )
        sequences = pages.mapInArrow(_encode_labelled_sequences, "sequence binary")
        sample = (
            sequences.orderBy(F.xxhash64("sequence"))
            .limit(max_pages)
            .toArrow()["sequence"]
            .combine_chunks()
        )
        if not len(sample):
            raise EmptyInputError("there are no labelled blocks to learn from")
        model = ChainCrf(len(FEATURES), N_TRANSITION_TYPES)
        starts = range(0, len(sample), _SEQUENCES_PER_STEP)
        model.train(
            [
                _build_training_batch(sample[start : start + _SEQUENCES_PER_STEP])
                for start in starts
            ]
        )
        return cls(model)

    @classmethod
    def from_layouts(cls, spark: SparkSession) -> "MainTextExtractor":
        """Train a general-purpose extractor on synthetic pages."""
        return cls.fit(generate_synthetic_pages(spark, MAX_TRAINING_PAGES))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add ``text`` (the main content blocks of the full ``html``, one per line) and ``n_chars``.

        Character references are decoded, and whitespace within a block is collapsed to single spaces.
        Pages that are null, empty or have no main text produce an empty string.
        """
        model = self.model

        def extract_slice(html_slice: pa.Array) -> pa.Array:
            parsed_pages = [Page(html) for html in html_slice.to_pylist()]
            sequences = describe(parsed_pages)
            labels = np.split(model.decode(sequences), sequences.offsets[1:-1])
            main_blocks = (
                compress(page.blocks, is_main)
                for page, is_main in zip(parsed_pages, labels)
            )
            texts = [
                "\n".join(block.text for block in blocks) for blocks in main_blocks
            ]
            return struct_array(text=texts, n_chars=list(map(len, texts)))

        return with_fields(
            pages, map_texts(extract_slice, "text string, n_chars bigint", "html")
        )


def _encode_labelled_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode each sequence as a binary value with one row of bytes per block: features, transition type, label."""
    for batch in batches:
        main_texts = iter(batch["main_text"])
        for html_slice in slice_texts(batch["html"]):
            pages = [Page(html) for html in html_slice.to_pylist()]
            features, transition_types, offsets = describe(pages)
            labels = np.concatenate(
                [_label_blocks(page, next(main_texts).as_py()) for page in pages]
            )
            rows = np.column_stack(
                [features, transition_types.astype(np.uint8), labels]
            )
            starts = [
                np.arange(start, end, MAX_SEQUENCE_BLOCKS)
                for start, end in zip(offsets, offsets[1:])
            ]
            sequence_offsets = np.concatenate([*starts, offsets[-1:]])
            yield pa.record_batch(
                {
                    "sequence": binary_array(
                        rows.ravel(), sequence_offsets * rows.shape[1]
                    )
                }
            )


def _label_blocks(page: Page, main_text: str) -> np.ndarray:
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matcher = SequenceMatcher(
        None, [block.text for block in page.blocks], lines, autojunk=False
    )
    labels = np.zeros(len(page.blocks), np.uint8)
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = 1
    return labels


def _build_training_batch(sequences: pa.Array) -> tuple[Sequences, np.ndarray]:
    data, offsets = to_bytes_and_offsets(sequences)
    rows = data.reshape(-1, len(FEATURES) + 2)
    return Sequences(rows[:, :-2], rows[:, -2], offsets // rows.shape[1]), rows[:, -1]
