"""Predefined corpus queries, each applying one operator to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.llm.decontamination import BenchmarkIndex
from flowwarden.llm.exact_dedup import mark_exact_duplicates
from flowwarden.llm.extraction import MainTextExtractor
from flowwarden.llm.frames import read_corpus_table, text_or_empty
from flowwarden.llm.language_id import LanguageIdentifier
from flowwarden.llm.near_dedup import mark_near_duplicates
from flowwarden.llm.quality import QualityClassifier
from flowwarden.llm.sketches import Similarity
from flowwarden.llm.token_counts import (
    GROUP_KEYS,
    MEASURES,
    TokenTotals,
    count_document_tokens,
    update_deltas,
)
from flowwarden.llm.tokenization import BpeTokenizer
from flowwarden.runtime import materialize, new_scratch_dir


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and text digest, marking the largest id per group as kept."""
    documents = _read_texts(spark, data_dir).withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    groups = mark_exact_duplicates(documents, keep="largest")
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return (
        MainTextExtractor.from_layouts(spark)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = BpeTokenizer(spark).encode(
        _read_texts(spark, data_dir), packed=True, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, tokens and bytes per source, language and tokenizer, before and after decontamination.

    The first batch inserts the corpus. The second deletes documents that are mostly benchmark text
    and updates those with a passage removed, so only contaminated documents are re-tokenized. Totals
    after the second batch are in the columns with the ``_clean`` suffix.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "text"
    )
    tokenizer = BpeTokenizer(spark)
    totals = TokenTotals(spark, new_scratch_dir(spark, "token-totals"))
    totals.commit(0, count_document_tokens(documents, tokenizer))

    benchmark = BenchmarkIndex(read_corpus_table(spark, data_dir, "benchmark"))
    contaminated = materialize(
        benchmark.scan(documents).where("contaminated").select(*documents.columns)
    )
    cleaned = benchmark.decontaminate(contaminated)
    totals.commit(
        1,
        update_deltas(
            count_document_tokens(contaminated, tokenizer),
            count_document_tokens(cleaned, tokenizer),
        ),
    )

    raw_totals = totals.read(as_of=0).withColumn("key", F.struct(*GROUP_KEYS))
    clean_totals = totals.read().select(
        F.struct(*GROUP_KEYS).alias("key"),
        *(F.col(m).alias(f"{m}_clean") for m in MEASURES),
    )
    return raw_totals.join(clean_totals, "key", "left").drop("key").fillna(0)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components at word-bigram Jaccard similarity >= 0.8, marking each one's smallest id as kept."""
    return mark_near_duplicates(
        _read_texts(spark, data_dir), Similarity(shingle_words=2)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    documents = _read_texts(spark, data_dir)
    held_out = _in_fold(0, of=5)
    classifier = QualityClassifier.fit(
        documents, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = classifier.score(documents, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams (or whole shorter items), and the matched items."""
    scanned = BenchmarkIndex(read_corpus_table(spark, data_dir, "benchmark")).scan(
        _read_texts(spark, data_dir)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageIdentifier.fit(documents.where(~held_out)).identify(
        _read_texts(spark, data_dir)
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` folds in total. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
