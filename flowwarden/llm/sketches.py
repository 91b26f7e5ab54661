"""Executor-side summaries of shingle sets: similarity sketches, LSH band keys and parity bitmaps."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from flowwarden.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
    struct_array,
)
from flowwarden.llm.words import ASCII_WHITE_SPACE, split_words

SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint binary, parity binary, buckets array<bigint>"
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_PARITY_BITS_PER_SHINGLE = 4
_MAX_PARITY_WORDS = 1024


@dataclass(frozen=True)
class Similarity:
    """Shingle size, similarity threshold and LSH banding parameters for near-duplicate detection.

    Two sets of Jaccard similarity j share no band with probability about (1 - j^rows)^bands. For the
    defaults that is 3e-6 at j = 0.8, and 2e-9 at j = 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    rows: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError("sizes must be positive and the threshold in (0, 1]")

    def reached(self, intersection, union):
        """Return whether ``intersection / union`` is at least the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * ratio.denominator >= union * ratio.numerator

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's exact shingle set, as word tuples rather than hashes."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def summarise(self, texts: pa.Array) -> pa.StructArray:
        """Compute a ``SKETCH_SCHEMA`` struct per text; equal shingle sets have equal 128-bit fingerprints."""
        hashes, offsets = shingle_hashes(texts, self.shingle_words)
        sketches = similarity_sketches(hashes, offsets, self.bands * self.rows)
        band_keys = mix64(np.arange(self.bands, dtype=np.uint64))
        for row in range(self.rows):
            band_keys = mix64(band_keys + sketches[:, row :: self.rows])
        return struct_array(
            n_shingles=np.diff(offsets),
            fingerprint=[
                xxhash.xxh3_128_digest(text_hashes)
                for text_hashes in np.split(hashes, offsets[1:-1])
            ],
            parity=parity_bitmaps(hashes, offsets),
            buckets=list_array(
                band_keys.view(np.int64).ravel(), np.arange(len(texts) + 1) * self.bands
            ),
        )


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    words = split_words(texts, ASCII_WHITE_SPACE)
    vocabulary = words.distinct.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for positions in (starts + shift for shift in range(shingle_size)):
        hashes = mix64(
            hashes + word_hashes.take(positions, mode="clip") * (positions < text_ends)
        )

    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ends[1:] != text_ends[:-1])
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def similarity_sketches(
    hashes: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), one row per set.

    Each round hashes every element to a value and a bin, and a bin keeps the minimum value from the
    earliest round that hit it. From round ``bins`` on, the round number determines the bin, so all
    bins are filled after ``2 * bins`` rounds. Two sketches match in a bin with probability equal to
    the Jaccard similarity, and the number of matches obeys Chernoff bounds. Processing of a set stops
    once its sketch is full, after about ``size + bins * log(bins)`` hash evaluations.
    """
    sketches = np.full((len(offsets) - 1, bins), _EMPTY_BIN)
    set_indices = offsets_to_parent_indices(offsets)
    next_round = 0
    while len(hashes):
        rounds = np.arange(
            next_round, min(next_round + 1 + next_round // 2, 2 * bins), dtype=np.uint64
        )[:, None]
        round_hashes = mix64(hashes + mix64(rounds + 1))
        bin_indices = np.where(
            rounds < bins, ((round_hashes & 0xFFFF) * bins) >> 16, rounds - bins
        ).view(np.int64)
        values = (rounds << 48) | (round_hashes >> 16)
        np.minimum.at(
            sketches.reshape(-1),
            (set_indices * bins + bin_indices).ravel(),
            values.ravel(),
        )
        is_active = (sketches == _EMPTY_BIN).any(axis=1)[set_indices]
        hashes = hashes[is_active]
        set_indices = set_indices[is_active]
        next_round = next_round + len(rounds)
    return sketches


def parity_bitmaps(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a bitmap per set in which each element flips one bit; its width is a power of two."""
    sizes = np.diff(offsets)
    n_words = np.clip(sizes * _PARITY_BITS_PER_SHINGLE / 64, 1, _MAX_PARITY_WORDS)
    widths = 64 << np.ceil(np.log2(n_words)).astype(np.int64)
    bit_offsets = lengths_to_offsets(widths)
    bit_indices = np.repeat(bit_offsets[:-1], sizes) + (
        hashes.view(np.int64) & np.repeat(widths - 1, sizes)
    )
    flip_counts = np.bincount(bit_indices, minlength=bit_offsets[-1]).astype(np.uint8)
    return binary_array(np.packbits(flip_counts & 1), bit_offsets // 8)


def symmetric_difference_lower_bounds(
    bitmap_words: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each pair of sets, from their parity bitmaps.

    Shared elements cancel, so each differing bit implies an element of the symmetric difference.
    The wider bitmap of a pair is first XOR-folded to the width of the narrower one.
    """
    widths = np.diff(offsets)
    min_widths = np.minimum(widths[left], widths[right])
    bounds = np.zeros(len(left), np.int64)
    for width in np.flatnonzero(np.bincount(min_widths)):
        pairs = np.flatnonzero(min_widths == width)
        is_used = np.zeros(len(widths), bool)
        is_used[left[pairs]] = is_used[right[pairs]] = True
        segments = bitmap_words[
            concat_ranges(offsets[:-1][is_used], widths[is_used])
        ].reshape(-1, width)
        folded = np.bitwise_xor.reduceat(
            segments, lengths_to_offsets(widths[is_used] // width)[:-1]
        )
        row_ids = np.cumsum(is_used) - 1
        for batch in np.array_split(pairs, 1 + len(pairs) * width // (1 << 18)):
            bounds[batch] = np.bitwise_count(
                folded[row_ids[left[batch]]] ^ folded[row_ids[right[batch]]]
            ).sum(axis=1)
    return bounds
