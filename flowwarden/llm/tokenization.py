"""Document tokenization. The vocabulary is broadcast, so documents are encoded without a shuffle."""

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from flowwarden.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    struct_array,
)
from flowwarden.llm.codec import Codec
from flowwarden.llm.frames import broadcast_model, map_texts, with_fields
from flowwarden.runtime import BROADCAST_BYTES

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Larger than the default, because bigger slices have a higher proportion of repeated words.
_SLICE_BYTES = 2 << 20


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from a file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.

    Token ids and decoded texts match those of the tokenizers library without added special tokens,
    truncation or padding. ``version`` combines the file name and a hash of its content.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        tokenizer_json = file_path.read_bytes()
        if len(tokenizer_json) > BROADCAST_BYTES:
            raise ValueError(f"{file_path} is too large to send to every executor")
        self.version = (
            f"{file_path.stem}@{hashlib.sha256(tokenizer_json).hexdigest()[:12]}"
        )
        self._codec = broadcast_model(spark, Codec(tokenizer_json.decode()))

    def encode(
        self, documents: DataFrame, packed: bool = False, round_trip: bool = False
    ) -> DataFrame:
        """Add ``n_tokens`` and ``token_ids``; a null or empty text has no tokens.

        ``packed`` stores the ids as little-endian unsigned 32-bit integers in one binary value.
        ``round_trip`` also adds ``decoded``, as ``decode`` would, within the same pass.
        """
        codec = self._codec

        def encode_slice(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            fields = {
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "token_ids": _pack(ids) if packed else ids,
            }
            return struct_array(
                **fields, **({"decoded": codec.value.decode(ids)} if round_trip else {})
            )

        schema = f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
        schema += ", decoded string" if round_trip else ""
        return with_fields(
            documents, map_texts(encode_slice, schema, slice_bytes=_SLICE_BYTES)
        )

    def count(self, documents: DataFrame) -> DataFrame:
        """Add only ``n_tokens``, which avoids serializing the token ids back to the JVM."""
        codec = self._codec

        def count_slice(texts: pa.Array) -> pa.Array:
            return struct_array(
                n_tokens=codec.value.encode(texts).value_lengths().cast(pa.int64())
            )

        return with_fields(
            documents,
            map_texts(count_slice, "n_tokens bigint", slice_bytes=_SLICE_BYTES),
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode array or packed ``token_ids`` into a ``decoded`` column; null ids decode to an empty string."""
        codec = self._codec
        is_packed = encoded.schema["token_ids"].dataType == BinaryType()

        @F.arrow_udf("string")
        def decode_batch(token_ids: pa.Array) -> pa.Array:
            return codec.value.decode(
                _unpack_token_ids(token_ids) if is_packed else token_ids
            )

        return encoded.withColumn("decoded", decode_batch("token_ids"))


def _pack(ids: pa.ListArray) -> pa.Array:
    data = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
    return binary_array(data, 4 * lengths_to_offsets(ids.value_lengths().to_numpy()))


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = to_bytes_and_offsets(packed.fill_null(b""))
    return list_array(data.view("<i4"), offsets // 4)
