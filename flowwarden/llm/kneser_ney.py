"""Interpolated Kneser-Ney character 4-gram models, trained in Spark and scored in memory or with joins.

Each character is encoded as a 16-bit symbol, so an n-gram packs into one 64-bit integer with its last
character in the low bits. A right shift gives its context, and a bit mask gives its suffix.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    mix64,
    slice_texts,
    struct_array,
)
from flowwarden.llm.frames import map_texts
from flowwarden.operators.joins import lookup_join
from flowwarden.runtime import materialize, materialize_and_count, spread

ORDER = 4
_BITS = 16
_SPACE, _BORDER = ord(" "), 0
_SURROGATES = range(0xD800, 0xE000)
# Code lengths are rounded to multiples of this step so that their sum does not depend on summation order.
# The step matches the precision of the float32 weights.
_BIT_STEP = 2.0**-24


def extract_char_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the n-grams ending at each symbol, and each text's offset into it.

    Letters and combining marks are lowercased. Each run of other characters collapses to a single
    space, and a space also terminates the text.
    """
    code_points = np.frombuffer(
        "".join(f"{' ' * (ORDER - 1)}{text} " for text in texts).encode("utf-32-le"),
        "<i4",
    )
    symbol_table = np.bincount(code_points)
    seen_code_points = np.flatnonzero(symbol_table)
    symbol_table[seen_code_points] = [
        _encode_character(chr(code_point)) for code_point in seen_code_points
    ]
    symbols = symbol_table.astype(np.uint16).take(code_points)
    starts = lengths_to_offsets([len(text) + ORDER for text in texts])[:-1]
    symbols[starts[:, None] + np.arange(ORDER - 1)] = _BORDER
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] > _SPACE
    symbols = symbols[keep_mask]

    is_content = symbols != _BORDER
    padded_offsets = np.append(np.flatnonzero(~is_content)[:: ORDER - 1], len(symbols))
    reversed_symbols = np.maximum(symbols, _SPACE)[::-1].astype("<u2")
    windows = np.ndarray(
        len(symbols) - ORDER + 1,
        "<u8",
        reversed_symbols,
        strides=reversed_symbols.strides,
    )[::-1]
    return windows[is_content[ORDER - 1 :]], padded_offsets - (ORDER - 1) * np.arange(
        len(padded_offsets)
    )


def _encode_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point < 1 << _BITS
        else _SURROGATES[code_point % len(_SURROGATES)]
    )


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Aggregate (``model``, ``text``) rows into (``model``, ``gram``, ``count``); ``model`` is an integer ID."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model_ids = batch["model"].to_numpy()
            for model_id in np.unique(model_ids):
                chunks = slice_texts(batch["text"].filter(model_ids == model_id))
                chunk_counts = [
                    np.unique(
                        extract_char_ngrams(chunk.to_pylist())[0], return_counts=True
                    )
                    for chunk in chunks
                ]
                ngrams, counts = map(np.concatenate, zip(*chunk_counts))
                ngrams, ngram_idx = np.unique(
                    ngrams.view(np.int64), return_inverse=True
                )
                counts = np.bincount(ngram_idx, counts).astype(np.int64)
                yield pa.record_batch(
                    {
                        "model": np.full(len(ngrams), model_id),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    partial_counts = spread(texts).mapInArrow(
        count_batches, "model int, gram bigint, count bigint"
    )
    return partial_counts.groupBy("model", "gram").agg(F.sum("count").alias("count"))


def fit_kneser_ney(counts: DataFrame) -> DataFrame:
    """Return the ``backoff`` weight and all observed ``grams`` per ``model``, ``order`` and ``context``.

    Lower orders use continuation counts: the number of distinct characters that precede an n-gram.
    Each order's discount is estimated from the number of n-grams that occur once and twice.
    """
    counts_by_order = [
        counts.select("model", F.lit(ORDER).alias("order"), "gram", "count")
    ]
    for order in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND((1 << _BITS * order) - 1).alias("gram")
        counts_by_order.append(
            counts_by_order[-1]
            .groupBy("model", F.lit(order).alias("order"), suffix)
            .count()
        )
    ngrams = materialize(reduce(DataFrame.union, counts_by_order))

    n1, n2 = (F.count_if(F.col("count") == frequency) + 1 for frequency in (1, 2))
    discounts = ngrams.groupBy("model", "order").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    discounts, n_discounts = materialize_and_count(discounts)
    return (
        lookup_join(ngrams, discounts, ["model", "order"], "gram", n_keys=n_discounts)
        .withColumn("mass", F.col("count") - F.col("discount"))
        .groupBy("model", "order", F.shiftrightunsigned("gram", _BITS).alias("context"))
        .agg(
            F.sum("count").alias("total"),
            (1 - F.sum("mass") / F.sum("count")).alias("backoff"),
            F.collect_list(F.struct("gram", "mass")).alias("grams"),
        )
    )


class _NgramLookup:
    """Map n-grams to values by binary search over their sorted hashes. The hash is collision-free."""

    def __init__(self, ngrams: np.ndarray, values: np.ndarray, default: float):
        hashes = mix64(ngrams.view(np.uint64))
        sort_idx = np.argsort(hashes)
        self.hashes = np.append(hashes[sort_idx], np.iinfo(np.uint64).max)
        self.values = np.append(values[sort_idx], default).astype(np.float32)
        self.default = default

    def get(self, hashes: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(self.hashes, hashes)
        return np.where(self.hashes[idx] == hashes, self.values[idx], self.default)


class InMemoryNgramModels:
    """Score texts in memory with selected models from the collected output of ``fit_kneser_ney``."""

    def __init__(self, estimates: pa.Table, models: Sequence[int]):
        self.n_models, self.levels = len(models), []
        model_ids = estimates["model"].to_numpy()
        orders = estimates["order"].to_numpy()
        for order in range(1, ORDER + 1):
            contexts = (
                estimates.filter((model_ids == model_id) & (orders == order))
                for model_id in models
            )
            self.levels.append(list(map(_build_order_lookups, contexts)))

    def probabilities(self, ngrams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Return P(last character | context) for each model and n-gram."""
        if not order:
            return np.full((self.n_models, len(ngrams)), 2.0**-_BITS)
        suffixes, suffix_idx = np.unique(
            ngrams & ((1 << _BITS * (order - 1)) - 1), return_inverse=True
        )
        contexts, context_idx = np.unique(mix64(ngrams >> _BITS), return_inverse=True)
        hashes, hash_idx = np.unique(mix64(ngrams), return_inverse=True)
        return np.array(
            [
                probs.get(hashes)[hash_idx]
                + backoffs.get(contexts)[context_idx] * suffix_probs[suffix_idx]
                for (probs, backoffs), suffix_probs in zip(
                    self.levels[order - 1], self.probabilities(suffixes, order - 1)
                )
            ]
        )

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy (bits per symbol) under each model, and its symbol count."""
        ngrams, offsets = extract_char_ngrams(texts.to_pylist())
        encoded = pa.array(ngrams).dictionary_encode()
        sizes = np.diff(offsets)
        ngram_idx = encoded.indices.to_numpy().astype(np.intp)
        bits = np.zeros((len(texts), self.n_models))
        for model_idx, probabilities in enumerate(
            self.probabilities(encoded.dictionary.to_numpy())
        ):
            code_lengths = np.rint(-np.log2(probabilities) / _BIT_STEP) * _BIT_STEP
            bits[sizes > 0, model_idx] = np.add.reduceat(
                code_lengths.take(ngram_idx), offsets[:-1][sizes > 0]
            )
        return bits / np.maximum(sizes, 1)[:, None], sizes


def _build_order_lookups(contexts: pa.Table) -> tuple[_NgramLookup, _NgramLookup]:
    """Build the lookups for one order: discounted probability by n-gram and backoff weight by context."""
    ngram_lists = contexts["grams"].combine_chunks()
    ngrams = ngram_lists.flatten()
    totals = np.repeat(
        contexts["total"].to_numpy(), ngram_lists.value_lengths().to_numpy()
    )
    return (
        _NgramLookup(
            ngrams.field("gram").to_numpy(),
            ngrams.field("mass").to_numpy() / totals,
            default=0,
        ),
        _NgramLookup(
            contexts["context"].to_numpy(), contexts["backoff"].to_numpy(), default=1
        ),
    )


class DistributedNgramModels:
    """Score texts by joining against selected models from the output of ``fit_kneser_ney``.

    The estimates stay in a DataFrame, so they can be any size. Scores match ``InMemoryNgramModels``.
    """

    def __init__(self, estimates: DataFrame, models: Sequence[int]):
        model_idx = (
            F.array_position(F.lit(list(models)).cast("array<int>"), F.col("model")) - 1
        )
        self.n_models = len(models)
        self.estimates = estimates.withColumn("model", model_idx.cast("int")).where(
            F.col("model") >= 0
        )

    def probabilities(self, ngrams: DataFrame, order: int = ORDER) -> DataFrame:
        """Return each distinct ``gram`` with its ``probabilities``, one per model.

        The number of n-grams that share a context or suffix is bounded by the alphabet size, so these
        joins have no hot keys.
        """
        ngrams = ngrams.select("gram").distinct()
        if not order:
            return ngrams.withColumn(
                "probabilities", F.array_repeat(F.lit(2.0**-_BITS), self.n_models)
            )

        def collect_by_model(weight: Column) -> Column:
            return F.map_from_entries(
                F.collect_list(F.struct("model", weight.cast("float")))
            )

        def interpolate(suffix_prob: Column, model_idx: Column) -> Column:
            discounted_prob = F.try_element_at("shares", model_idx)
            backoff = F.try_element_at("backoffs", model_idx)
            return (
                F.coalesce(discounted_prob, F.lit(0.0))
                + F.coalesce(backoff, F.lit(1.0)) * suffix_prob
            )

        order_estimates = self.estimates.where(F.col("order") == order)
        observed = order_estimates.select("model", "total", F.inline("grams"))
        discounted_probs = observed.groupBy("gram").agg(
            collect_by_model(F.col("mass") / F.col("total")).alias("shares")
        )
        backoffs = order_estimates.groupBy("context").agg(
            collect_by_model(F.col("backoff")).alias("backoffs")
        )
        suffix = F.col("gram").bitwiseAND((1 << _BITS * (order - 1)) - 1)
        suffix_probs = self.probabilities(
            ngrams.select(suffix.alias("gram")), order - 1
        ).toDF("suffix", "shorter")
        return (
            ngrams.withColumns(
                {"suffix": suffix, "context": F.shiftrightunsigned("gram", _BITS)}
            )
            .join(suffix_probs, "suffix")
            .join(backoffs, "context", "left")
            .join(discounted_probs, "gram", "left")
            .select("gram", F.transform("shorter", interpolate).alias("probabilities"))
        )

    def cross_entropies(self, texts: DataFrame) -> DataFrame:
        """Return the per-model ``entropies`` and the ``size`` of each ``text`` by ``key``, which must be unique."""
        ngram_counts = map_texts(
            _count_ngrams_per_text, "array<struct<gram: bigint, count: bigint>>"
        )
        text_ngrams = (
            spread(texts)
            .select("key", ngram_counts.alias("tally"))
            .select("key", F.inline_outer("tally"))
        )
        code_lengths = F.transform(
            "probabilities", lambda prob: F.rint(-F.log2(prob) / _BIT_STEP) * _BIT_STEP
        )
        ngrams = materialize(text_ngrams.select("gram").dropna().distinct())
        scored_ngrams = self.probabilities(ngrams).select(
            "gram", code_lengths.alias("lengths")
        )
        size = F.sum("count")
        entropies = (
            F.sum(F.col("count") * F.col("lengths")[model_idx]) / size
            for model_idx in range(self.n_models)
        )
        return (
            lookup_join(text_ngrams, scored_ngrams, ["gram"], "key", "left")
            .groupBy("key")
            .agg(
                F.array(*map(F.zeroifnull, entropies)).alias("entropies"),
                F.zeroifnull(size).alias("size"),
            )
        )


def _count_ngrams_per_text(texts: pa.Array) -> pa.Array:
    """Return the distinct n-grams of each text with their counts."""
    ngrams, offsets = extract_char_ngrams(texts.to_pylist())
    vocab, ngram_idx = np.unique(ngrams.view(np.int64), return_inverse=True)
    pair_keys, counts = np.unique(
        offsets_to_parent_indices(offsets) * len(vocab) + ngram_idx, return_counts=True
    )
    text_idx, ngram_idx = np.divmod(pair_keys, len(vocab))
    return list_array(
        struct_array(gram=vocab[ngram_idx], count=counts),
        text_idx.searchsorted(np.arange(len(offsets))),
    )
