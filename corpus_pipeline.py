"""Corpus pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage takes a session, the previous stage's output and the data directory. Every stage except
the last preserves the input columns. Null text is treated as empty, all other columns are
nullable, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.llm.decontamination import BenchmarkIndex
from flowwarden.llm.exact_dedup import drop_exact_duplicates
from flowwarden.llm.frames import limit_arrow_batches, read_corpus_table
from flowwarden.llm.language_id import LanguageIdentifier
from flowwarden.llm.near_dedup import drop_near_duplicates
from flowwarden.llm.tokenization import BpeTokenizer
from flowwarden.runtime import new_scratch_dir
from flowwarden.sources.storage import SnapshotTable
from flowwarden.sources.tables import table_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on ``lang`` and drop documents with no matching language or no letters."""
    limit_arrow_batches(spark)
    return LanguageIdentifier.fit(docs).drop_rejected(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster (80% five-word shingle similarity)."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in the ``benchmark`` table and drop mostly contaminated documents."""
    limit_arrow_batches(spark)
    return BenchmarkIndex(read_corpus_table(spark, sf_dir, "benchmark")).decontaminate(
        docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``token_ids`` and the round-tripped text in ``decoded``."""
    limit_arrow_batches(spark)
    return BpeTokenizer(spark).encode(docs, round_trip=True).drop("text")


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to Parquet for the next stage to read.

    Results are written to ``output``, or to a new directory under ``spark.checkpoint.dir``. Reusing
    the ``output`` of an interrupted run resumes after its last completed stage. If the input files
    have changed, every stage is recomputed under a new version.
    """
    version = _get_input_version(spark, sf_dir, output) if output else 0
    output = output or new_scratch_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = SnapshotTable(spark, f"{output}/{name}")
        docs = (
            table.read()
            if table.newest() == version
            else table.publish(stage(spark, docs, sf_dir), version)
        )
    return docs


def _get_input_version(spark: SparkSession, sf_dir: str, output: str) -> int:
    """Return the input version, incrementing it if file paths, sizes or modification times changed."""
    paths = [table_path(sf_dir, name) for name in ("documents", "benchmark")]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    current_digest = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("digest")
    )
    digest_table = SnapshotTable(spark, f"{output}/input", "digest bigint")
    if digest_table.read().first() != current_digest.first():
        digest_table.publish(current_digest)
    return digest_table.newest()
