"""Tests for BPE against the tokenizers library and sequential merging, and for incremental token totals."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowwarden.llm.arrays import lengths_to_offsets
from flowwarden.llm.bpe import MergeRules
from flowwarden.llm.codec import Codec
from flowwarden.llm.token_counts import (
    TokenTotals,
    deletion_deltas,
    count_document_tokens,
    update_deltas,
)
from flowwarden.llm.tokenization import DEFAULT_TOKENIZER, BpeTokenizer
from flowwarden.runtime import create_local_df
from tests.llm.support import (
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

# Synthetic edge cases: special tokens, unusual whitespace, length-changing case mappings and very long words.
TEXT_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "</w>",
        "'s",
        "'LL",
        "'",
        "don't",
        "Word",
        "é",
    ),
    *("e\u0301", "\u212b", "\u3000", "\ufeff"),
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\u2028",
        "\x1c",
        "\x85",
        "\x00",
        "\u200b",
        "\u00ad",
        "\u0338",
    ),
    *(
        "ΟΔΟΣ",
        "İ",
        "ẞ",
        "ǅ",
        "Å",
        "×",
        "ÿ",
        "中文",
        "😀",
        "42",
        "²",
        ".",
        "!!",
        "=",
        "a" * 70,
        "ab" * 40,
    ),
]


def read_tokenizer_file(filename: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text()


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def codec_and_library(request):
    return Codec(read_tokenizer_file(request.param)), Tokenizer.from_str(
        read_tokenizer_file(request.param)
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BpeTokenizer(spark)


def assert_matches_reference_tokenizer(codec, reference_tokenizer, texts):
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference_tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_arbitrary_text_matches_reference_tokenizer(codec_and_library, texts):
    assert_matches_reference_tokenizer(*codec_and_library, texts)


def test_edge_case_pairs_and_long_words_match_reference_tokenizer(codec_and_library):
    texts = [
        f"{prefix}{left}{right}x"
        for left in TEXT_FRAGMENTS
        for right in TEXT_FRAGMENTS
        for prefix in ("", "a")
    ]
    texts += [f" {chr(code_point)}a{chr(code_point)} b" for code_point in range(0x800)]
    assert_matches_reference_tokenizer(
        *codec_and_library, [*texts, "a" * 5_001, prose(0, 3_000).replace(" ", "")]
    )


def apply_merges_sequentially(word, rules):
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(rules)
    }
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]:
        (_, merged), index = min(candidates)
        word = [*word[:index], merged, *word[index + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(10))
def test_proposed_tokenization_passes_verification_iff_correct(seed):
    rng, pairs = random.Random(seed), []
    while len(pairs) < 25:
        pair = tuple(rng.randrange(rng.randint(3, 3 + len(pairs))) for _ in range(2))
        pairs += [pair] * (pair not in pairs)
    merges = [(*pair, 3 + rank) for rank, pair in enumerate(pairs)]
    rules = MergeRules(np.array(merges), 28)
    words = [rng.choices(range(3), k=1 + n % 12) for n in range(300)]
    words.append(rng.choices(range(3), k=400))
    symbols = np.concatenate(words, dtype=np.int32)
    offsets = lengths_to_offsets([len(word) for word in words])

    tokens, token_offsets = rules.encode(symbols, offsets)
    proposals = [
        slots[slots >= 0]
        for slots in np.split(rules.propose(symbols, offsets), offsets[1:-1])
    ]
    for word, encoded, proposal in zip(
        words, np.split(tokens, token_offsets[1:-1]), proposals
    ):
        assert encoded.tolist() == apply_merges_sequentially(word, merges)
        assert rules.compatible(proposal[:-1], proposal[1:]).all() == (
            proposal.tolist() == encoded.tolist()
        )


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(read_tokenizer_file(DEFAULT_TOKENIZER))
    with pytest.raises(ValueError, match="normalizer"):
        Codec(json.dumps(config | {"normalizer": {"type": "NFKC"}}))


@pytest.mark.parametrize("packed", [False, True])
def test_encodes_and_decodes_documents(spark, tokenizer, packed):
    input_rows = [
        (1, None),
        (2, ""),
        (3, "Hi <|endoftext|>"),
        (3, "Hi <|endoftext|>"),
        (None, prose(1, 50_000)),
    ]
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_file(DEFAULT_TOKENIZER))
    encoded_df = tokenizer.encode(
        with_conflicting_columns(documents(spark, input_rows)), packed, round_trip=True
    )
    decoded_rows = tokenizer.decode(
        encoded_df.withColumnRenamed("decoded", "in_one_pass")
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in decoded_rows) == sort_rows(
        input_rows
    )
    for row in decoded_rows:
        ids = reference_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.token_ids) == (
            len(ids),
            np.array(ids, "<u4").tobytes() if packed else ids,
        )
        assert (
            row.decoded
            == row.in_one_pass
            == reference_tokenizer.decode(ids, skip_special_tokens=False)
        )


def test_decode_handles_nulls_unknown_ids_and_empty_input(spark, tokenizer):
    edge_cases_df = create_local_df(
        spark, [(None,), ([],), ([None, 320, -1, 10**6],)], "token_ids array<int>"
    )
    assert collect_sorted_rows(tokenizer.decode(edge_cases_df), "decoded") == [
        ("",),
        ("",),
        ("a</w>",),
    ]
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).isEmpty()


def test_totals_apply_inserts_deletes_and_updates_exactly_once(
    spark, folder, tokenizer
):
    def count_tokens(texts, langs):
        return count_document_tokens(
            with_conflicting_columns(documents(spark, texts, langs)), tokenizer
        )

    def read_totals(as_of=None):
        return collect_sorted_rows(
            TokenTotals(spark, folder).read(as_of),
            "lang",
            "n_documents",
            "n_tokens",
            "n_bytes",
        )

    store = TokenTotals(spark, folder, fold_every=2)
    assert read_totals() == []
    rows = [(1, "a b c"), (1, "a b c"), (2, None), (None, "a " * 9_000), (4, "a")]
    initial_counts_df = count_tokens(rows, ["en", "en", "en", None, "de"])
    assert store.commit(0, initial_counts_df) and not store.commit(0, initial_counts_df)
    store.commit(1, count_tokens([], []))
    store.commit(3, deletion_deltas(count_tokens(["a"], ["de"])))
    store.commit(
        4,
        update_deltas(count_tokens(["a b c"], ["en"]), count_tokens(["a b"], ["fr"])),
        count_tokens([""], ["fr"]),
    )
    assert not store.commit(3, initial_counts_df)

    assert read_totals(as_of=1) == [
        ("de", 1, 1, 1),
        ("en", 3, 6, 10),
        (None, 1, 9_000, 18_000),
    ]
    assert read_totals() == [("en", 2, 3, 5), ("fr", 2, 2, 3), (None, 1, 9_000, 18_000)]
    assert collect_sorted_rows(
        store.read().select("source", "tokenizer").distinct()
    ) == [("web", tokenizer.version)]
    with pytest.raises(ValueError, match="before batch 4"):
        store.commit(2, initial_counts_df)
