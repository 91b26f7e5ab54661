"""Tests for language identification, using synthetic languages."""

from collections import Counter

import numpy as np
import pytest

from flowwarden.llm.kneser_ney import (
    InMemoryNgramModels,
    DistributedNgramModels,
    extract_char_ngrams,
    count_ngrams,
    fit_kneser_ney,
)
from flowwarden.llm.language_id import LanguageIdentifier
from flowwarden.runtime import create_local_df
from tests.llm.support import (
    documents,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "pe", "ra"),
    "bb": ("ak", "sch", "ölm", "ier", "nu", "tz"),
    "cc": ("да", "ни", "ко", "𐐨", "ля"),
}


@pytest.fixture(scope="module")
def labelled(spark):
    langs = [*SYLLABLES] * 250
    texts = [
        prose(seed, 5 + seed % 60, SYLLABLES[lang]) for seed, lang in enumerate(langs)
    ]
    edge_case_texts = [None, "123", prose(0, 500, ("xq", "wy"))]
    edge_case_langs = ["dd", "ee", None]
    return with_conflicting_columns(
        documents(spark, texts + edge_case_texts, langs + edge_case_langs)
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.fit(labelled)


def fit_language_model(spark, texts):
    counts_df = count_ngrams(
        create_local_df(spark, [(0, text) for text in texts], "model int, text string")
    )
    return fit_kneser_ney(counts_df).toArrow()


def test_probabilities_match_kneser_ney_recursion(spark):
    texts = [prose(seed, 20) for seed in range(5)]
    counts = {
        4: Counter(
            f"   {text} "[start : start + 4]
            for text in texts
            for start in range(len(text) + 1)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram):
        if not ngram:
            return 2.0**-16
        order_counts = counts[len(ngram)]
        n1, n2 = (
            1 + list(order_counts.values()).count(frequency) for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        successor_counts = [
            n for candidate, n in order_counts.items() if candidate[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return compute_probability(ngram[1:])
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * compute_probability(ngram[1:])
        ) / sum(successor_counts)

    text = f"{prose(9, 10)} qkaq"
    models = InMemoryNgramModels(fit_language_model(spark, texts), range(1))
    actual = models.probabilities(
        extract_char_ngrams([f"1. {text.upper().replace(' ', ', ')}!"])[0]
    )
    np.testing.assert_allclose(
        actual[0],
        [compute_probability(f"   {text} "[n : n + 4]) for n in range(len(text) + 1)],
        1e-5,
    )


def test_model_keeps_all_ngrams_and_probabilities_sum_to_one(spark):
    text = prose(0, 500)
    estimates = fit_language_model(spark, [text])
    padded = f"   {text} "
    expected_ngrams = {
        padded[end - order : end]
        for end in range(4, len(padded) + 1)
        for order in (1, 2, 3, 4)
    }
    assert len(estimates["grams"].combine_chunks().flatten()) == len(expected_ngrams)
    for context in extract_char_ngrams(["kalomi xyz"])[0] >> 16:
        ngrams = context << 16 | np.arange(1 << 16, dtype=np.uint64)
        assert InMemoryNgramModels(estimates, range(1)).probabilities(
            ngrams
        ).sum() == pytest.approx(1, abs=1e-5)


def test_identifies_language_of_word_seen_once_in_large_corpus(spark):
    corpus_df = documents(
        spark,
        ["kalo " * 200_000 + rare_words for rare_words in ("abcd xbcy", "abcy xbcd")],
        ["aa", "bb"],
    )
    predictions_df = LanguageIdentifier.fit(corpus_df).identify(
        documents(spark, ["abcd", "abcy"])
    )
    assert collect_sorted_rows(predictions_df, "text", "lang_pred") == [
        ("abcd", "aa"),
        ("abcy", "bb"),
    ]


def test_broadcast_threshold_does_not_change_results(spark, labelled, many_partitions):
    texts = [
        prose(2_000 + n, 1 + n, SYLLABLES[lang])
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    texts += [
        None,
        "",
        "12 + 3 \u0301",
        "한국어 kalo",
        prose(1, 50, ("xq", "wy", "ol", "im")),
        prose(2, 20_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])])
    )
    distributed, in_memory = (
        LanguageIdentifier.fit(labelled, max_grams=threshold)
        for threshold in (100, 10**9)
    )
    assert isinstance(distributed.models, DistributedNgramModels) and isinstance(
        in_memory.models, InMemoryNgramModels
    )
    assert distributed.usual + distributed.margins == pytest.approx(
        in_memory.usual + in_memory.margins
    )
    join_rows, broadcast_rows = (
        model.identify(docs_df).orderBy("doc_id").collect()
        for model in (distributed, in_memory)
    )
    assert {row.rejected for row in broadcast_rows} == {False, True}
    assert [row.asDict() for row in join_rows] == [
        pytest.approx(row.asDict()) for row in broadcast_rows
    ]


def test_identifies_unseen_texts_regardless_of_label(spark, identifier):
    langs = [*SYLLABLES] * 40
    texts = [
        prose(1_000 + n, 200_000 if n == 0 else 4 + n, SYLLABLES[lang])
        for n, lang in enumerate(langs)
    ]
    predictions = (
        identifier.identify(with_conflicting_columns(documents(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert identifier.languages == [*SYLLABLES]
    assert [row.lang_pred for row in predictions] == langs
    assert all(
        0.9 < row.score <= 1 and not row.rejected and row.language == "mine"
        for row in predictions
    )


def test_rejects_unknown_languages_and_texts_without_letters(spark, identifier):
    known_lang_text = prose(1, 50, SYLLABLES["aa"])
    unknown_lang_text = prose(1, 50, ("xq", "wy", "ol", "im"))
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \u0301"),
        (4, unknown_lang_text),
        (5, known_lang_text),
        (5, known_lang_text),
        (None, known_lang_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    predictions_df = identifier.identify(docs_df)
    assert (
        collect_sorted_rows(
            predictions_df.where("doc_id < 4"), "lang_pred", "score", "rejected"
        )
        == [("und", 0.0, True)] * 3
    )
    assert predictions_df.where("doc_id = 4").first().lang_pred in SYLLABLES
    assert collect_sorted_rows(
        identifier.drop_rejected(docs_df)
    ) == collect_sorted_rows(with_conflicting_columns(documents(spark, rows[4:])))
    assert identifier.drop_rejected(documents(spark, [])).isEmpty()


def test_duplicate_calibration_texts_do_not_change_rejection_thresholds(
    labelled, identifier
):
    calibration_doc_df = (
        labelled.where("lang = 'aa' AND pmod(xxhash64(text), 10) = 0")
        .orderBy("doc_id")
        .limit(1)
    )
    duplicates_df = calibration_doc_df.selectExpr(
        "*", "explode(sequence(1, 400)) AS copy"
    ).drop("copy")
    refitted = LanguageIdentifier.fit(labelled.union(duplicates_df))
    assert refitted.usual + refitted.margins == pytest.approx(
        identifier.usual + identifier.margins
    )


def test_breaks_ties_alphabetically(spark):
    duplicates_df = documents(spark, ["same text", "same text"], ["zz", "yy"])
    assert (
        collect_sorted_rows(
            LanguageIdentifier.fit(duplicates_df).identify(duplicates_df),
            "lang_pred",
            "score",
        )
        == [("yy", 0.5)] * 2
    )


def test_breaks_ties_alphabetically_without_broadcast(spark):
    duplicates_df = documents(spark, [prose(0, 300)] * 2, ["zz", "yy"])
    predictions_df = LanguageIdentifier.fit(duplicates_df, max_grams=1).identify(
        duplicates_df
    )
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "score") == [("yy", 0.5)] * 2
    )


def test_empty_training_set_rejects_only_texts_without_letters(spark):
    predictions_df = LanguageIdentifier.fit(documents(spark, [])).identify(
        documents(spark, ["words", "42"])
    )
    assert collect_sorted_rows(
        predictions_df, "doc_id", "lang_pred", "score", "rejected"
    ) == [(0, "und", 0, False), (1, "und", 0, True)]
