"""Tests for the built-in corpus queries, using the sample tables."""

import hashlib
import html
import os
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from flowwarden.llm import queries, queries_sql
from flowwarden.llm.tokenization import DEFAULT_TOKENIZER
from tests.llm.support import sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def corpus(tiny_dir):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    documents = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    ids = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            list(documents.text), add_special_tokens=False
        )
    ]
    return documents.assign(
        ids=ids,
        decoded=reference_tokenizer.decode_batch(ids, skip_special_tokens=False),
    )


@pytest.mark.parametrize(
    "name", ["exact_duplicate_groups", "near_duplicate_components", "benchmark_overlap"]
)
def test_queries_match_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        actual_df = getattr(queries, name)(spark, data_dir)
        expected = connection.sql(getattr(queries_sql, name.upper()))
        assert actual_df.columns == expected.columns
        assert collect_sorted_rows(actual_df) == sort_rows(expected.fetchall())


def test_main_texts_match_article_content(spark, data_dir):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>",
            re.sub(r"<br?>", "", re.search("<article>(.*)</article>", markup, re.S)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pd.read_parquet(f"{data_dir}/pages.parquet")
    texts = pages.html.map(extract_article_text)
    expected = zip(pages.page_id, pages.url, texts, texts.map(len))
    assert collect_sorted_rows(queries.page_main_texts(spark, data_dir)) == sort_rows(
        expected
    )


def test_token_digests_match_reference_tokenizer(spark, tiny_dir, corpus):
    assert collect_sorted_rows(queries.token_digests(spark, tiny_dir)) == sort_rows(
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in zip(corpus.doc_id, corpus.ids, corpus.decoded)
    )


def test_token_totals_match_reference_counts(spark, tiny_dir, corpus):
    totals = (
        queries.token_totals(spark, tiny_dir)
        .toPandas()
        .set_index(["source", "lang"])
        .sort_index()
    )
    expected = (
        corpus.ids.map(len).groupby([corpus.source, corpus.lang]).agg(["count", "sum"])
    )
    np.testing.assert_array_equal(totals[["n_documents", "n_tokens"]], expected)
    assert (totals.n_tokens_clean <= totals.n_tokens).all()
    assert (
        0.9 * totals.n_tokens.sum()
        < totals.n_tokens_clean.sum()
        < totals.n_tokens.sum()
    )


def test_predicts_quality_of_held_out_documents(spark, data_dir):
    scores = queries.quality_scores(spark, data_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    eval_set = scores[scores.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert (eval_set.predicted == eval_set.quality).groupby(
        eval_set.quality
    ).mean().min() > 0.8


def test_predicts_language_of_held_out_documents(spark, data_dir):
    predictions = queries.language_predictions(spark, data_dir).toPandas()
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    eval_set = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{data_dir}/documents.parquet")
    )
    assert (eval_set.lang_pred == eval_set.lang).mean() > 0.98
    assert eval_set.rejected.mean() < 0.01
