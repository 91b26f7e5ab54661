"""Byte-level BPE encoding and decoding for tokenizer files in the ``tokenizers`` library format."""

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flowwarden.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
)
from flowwarden.llm.bpe import MergeRules

# Split pattern for tokenizers with an end-of-word suffix. Others use ByteLevel's built-in pattern.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOWERCASE = {"type": "Lowercase"}
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWERCASE,
]
_PLAIN_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Vocabularies map visible Latin-1 bytes to themselves and all other bytes to code points from U+0100 up.
_INVISIBLE = [
    byte for byte in range(256) if byte <= 32 or 127 <= byte <= 160 or byte == 173
]
_CODEPOINT_TO_BYTE = {256 + index: byte for index, byte in enumerate(_INVISIBLE)}
_BYTE_TO_CHAR = [
    chr(256 + _INVISIBLE.index(byte) if byte in _INVISIBLE else byte)
    for byte in range(256)
]


class Codec:
    """Encodes and decodes Arrow batches, processing each distinct word once per batch.

    Plain Latin words take a fast path. Other text goes through the library's normaliser and
    pre-tokenizer so that the Unicode tables match the library's. All BPE merges are applied here.
    """

    def __init__(self, description: str):
        spec = json.loads(description)
        tokenizer = Tokenizer.from_str(description)
        _validate_tokenizer_spec(spec)
        vocab = spec["model"]["vocab"]
        word_suffix = spec["model"]["end_of_word_suffix"] or ""
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.normaliser = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.lowercases = _LOWERCASE in _get_component_steps(spec["normalizer"])
        self.drops_space = _WORD_SPLIT in _get_component_steps(spec["pre_tokenizer"])
        self.inner_ids = np.array([vocab[char] for char in _BYTE_TO_CHAR], np.int32)
        self.final_ids = np.array(
            [vocab[char + word_suffix] for char in _BYTE_TO_CHAR], np.int32
        )

        tokens = {token_id: token for token, token_id in (vocab | self.special).items()}
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        self.rules = MergeRules(
            np.array(rules, np.int32).reshape(-1, 3), max(tokens) + 1
        )

        # Without a decoder, decoding joins the raw vocabulary tokens with spaces.
        self.separator, to_bytes = (
            (b"", _token_to_bytes) if spec["decoder"] else (b" ", str.encode)
        )
        id_to_bytes = {
            i: token.encode() if token in self.special else to_bytes(token)
            for i, token in tokens.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special token strings map to their special token ids."""
        chunks, chunk_offsets = self._chunks(texts)
        chunks = chunks.dictionary_encode()
        is_plain = pc.match_substring_regex(chunks.dictionary, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words = chunks.dictionary.filter(is_plain)
        words = pc.utf8_lower(words) if self.lowercases else words
        words = pc.ascii_ltrim_whitespace(words) if self.drops_space else words
        encoded = pa.concat_arrays(
            [
                self._encode_words(words),
                self._encode_mixed(chunks.dictionary.filter(~is_plain)),
            ]
        )
        encoded_indices = (
            np.where(is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain))
            - 1
        )
        return _concat_lists(
            encoded.take(encoded_indices).take(chunks.indices), chunk_offsets
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, skipping null and unknown ids and replacing invalid UTF-8."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < len(self.spellings))
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = pc.binary_join(
            list_array(self.spellings.take(ids[is_known]), offsets), self.separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split at boundaries common to all supported pre-tokenizers; return chunks and per-text chunk offsets."""
        data, text_offsets = to_bytes_and_offsets(texts)
        punct = set(string.punctuation).difference(*self.special)
        is_letter, is_space, is_punct = (
            _is_in(data, chars) for chars in (string.ascii_letters, " \t\n\r", punct)
        )
        ends_non_space = (data > 32) & (data < 127)
        ends_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (ends_non_space[:-1] & is_space[1:]) | (
            is_letter[:-1] & is_punct[1:]
        )
        is_boundary[2:-1] |= (
            ends_non_space[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, text_offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = words.dictionary_encode()
        data, offsets = to_bytes_and_offsets(words.dictionary)
        symbols = self.inner_ids[data]
        symbols[offsets[1:] - 1] = self.final_ids[data[offsets[1:] - 1]]
        return list_array(*self.rules.encode(symbols, offsets)).take(words.indices)

    def _encode_mixed(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks that may contain any number of words and special tokens."""
        special_re = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.special, key=len, reverse=True))) or '(?!)'})"
        )
        special_to_index = {token: index for index, token in enumerate(self.special)}
        word_to_index, indices, offsets = {}, [], [0]
        for chunk in chunks.to_pylist():
            for part in special_re.split(chunk):
                if part in special_to_index:
                    indices.append(special_to_index[part])
                    continue
                normalised = (
                    self.normaliser.normalize_str(part)
                    if self.normaliser is not None
                    else part
                )
                for word, _ in self.splitter.pre_tokenize_str(normalised):
                    indices.append(
                        word_to_index.setdefault(
                            word, len(special_to_index) + len(word_to_index)
                        )
                    )
            offsets.append(len(indices))
        specials = pa.array(
            [[token_id] for token_id in self.special.values()], pa.list_(pa.int32())
        )
        words = self._encode_words(
            pa.array(map(_token_to_bytes, word_to_index), pa.binary())
        )
        return _concat_lists(
            pa.concat_arrays([specials, words]).take(np.array(indices, np.int64)),
            np.array(offsets),
        )


def _is_in(data: np.ndarray, characters) -> np.ndarray:
    lookup = np.zeros(256, bool)
    lookup[[ord(char) for char in characters]] = True
    return lookup[data]


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _get_component_steps(component: dict | None) -> list[dict]:
    if component is None:
        return []
    return component.get("normalizers") or component.get("pretokenizers") or [component]


def _validate_tokenizer_spec(spec: dict) -> None:
    """Raise ``ValueError`` for settings under which the encoding could differ from the library's."""
    model, (*splits, byte_level) = spec["model"], _get_component_steps(
        spec["pre_tokenizer"]
    ) or [{}]
    matching_options = ("single_word", "lstrip", "rstrip", "normalized")
    supported = {
        "model": model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer": all(
            step in _NORMALISERS for step in _get_component_steps(spec["normalizer"])
        )
        and (spec["normalizer"] is None or splits == [_WORD_SPLIT]),
        "pre_tokenizer": byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and splits == ([] if byte_level.get("use_regex", True) else [_WORD_SPLIT]),
        "decoder": spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel",
        "added_tokens": not any(
            re.search(r"\s", token["content"]) or any(map(token.get, matching_options))
            for token in spec["added_tokens"]
        ),
    }
    if unsupported := [
        section for section, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(f"unsupported tokenizer settings in: {', '.join(unsupported)}")
