"""Split a slice of texts into dictionary-encoded words, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowwarden.llm.arrays import binary_array, lengths_to_offsets, to_bytes_and_offsets

ASCII_WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a slice of texts.

    Word ``i`` is ``distinct[codes[i]]``, and text ``t`` has the words ``offsets[t]:offsets[t + 1]``.
    ``starts`` and ``ends`` are byte offsets relative to the text containing the word.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase ASCII letters and split the texts into maximal runs of bytes not in ``separators``."""
    data, text_offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    in_word = is_word_byte.take(data)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.flatnonzero(in_word[boundaries[:-1]])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]

    encoded = binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets,
        starts - text_starts,
        ends - text_starts,
    )
