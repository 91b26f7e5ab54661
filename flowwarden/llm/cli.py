"""CLI for the corpus operators. Each command reads ``--input`` and writes Parquet to a new ``--output``."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowwarden.llm.archives import convert_archives, list_archives
from flowwarden.llm.chat import build_reply_examples
from flowwarden.llm.decontamination import BenchmarkIndex, Limits
from flowwarden.llm.exact_dedup import drop_exact_duplicates
from flowwarden.llm.extraction import MainTextExtractor
from flowwarden.llm.frames import limit_arrow_batches
from flowwarden.llm.language_id import LanguageIdentifier
from flowwarden.llm.near_dedup import drop_near_duplicates
from flowwarden.llm.quality import QualityClassifier
from flowwarden.llm.sketches import Similarity
from flowwarden.llm.token_counts import (
    TokenTotals,
    deletion_deltas,
    count_document_tokens,
)
from flowwarden.llm.tokenization import BpeTokenizer
from flowwarden.runtime import build_session


def convert_arc(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert a directory of ARC files to WARC and report the result for each file."""
    return convert_archives(
        list_archives(spark, options.input), options.warc, options.min_revisit_bytes
    )


def extract(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace each page's HTML with its extracted main text."""
    if options.learn_from:
        extractor = MainTextExtractor.fit(spark.read.parquet(options.learn_from))
    else:
        extractor = MainTextExtractor.from_layouts(spark)
    return extractor.extract(spark.read.parquet(options.input)).drop("html")


def identify_language(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add each document's language and flag documents that match no known language."""
    identifier = LanguageIdentifier.fit(
        spark.read.parquet(options.learn_from or options.input)
    )
    return identifier.identify(spark.read.parquet(options.input))


def score_quality(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add each document's quality score."""
    training_df = spark.read.parquet(options.learn_from or options.input)
    classifier = QualityClassifier.fit(
        training_df, spark.read.parquet(options.labels), options.label
    )
    return classifier.score(spark.read.parquet(options.input))


def drop_copies(spark: SparkSession, options: Namespace) -> DataFrame:
    """Drop exact duplicates, keeping one document per distinct text."""
    return drop_exact_duplicates(spark.read.parquet(options.input))


def drop_near_copies(spark: SparkSession, options: Namespace) -> DataFrame:
    """Drop near duplicates, keeping one document per cluster of similar texts."""
    similarity = Similarity(options.shingle_words, options.similarity)
    return drop_near_duplicates(spark.read.parquet(options.input), similarity)


def decontaminate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Remove passages that match benchmark items from the documents."""
    benchmark = BenchmarkIndex(
        spark.read.parquet(options.benchmark),
        Limits(options.min_words, options.min_coverage),
    )
    return benchmark.decontaminate(spark.read.parquet(options.input))


def tokenize(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace each text with its token ids."""
    return (
        BpeTokenizer(spark, options.tokenizer)
        .encode(spark.read.parquet(options.input))
        .drop("text")
    )


def count_tokens(spark: SparkSession, options: Namespace) -> DataFrame:
    """Idempotently add a batch of documents to the stored token totals and output the totals."""
    tokenizer = BpeTokenizer(spark, options.tokenizer)
    totals = TokenTotals(spark, options.totals)
    deltas = [count_document_tokens(spark.read.parquet(options.input), tokenizer)]
    if options.removed:
        deltas.append(
            deletion_deltas(
                count_document_tokens(spark.read.parquet(options.removed), tokenizer)
            )
        )
    totals.commit(options.batch, *deltas)
    return totals.read()


def format_chats(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert conversations into one training example per reply."""
    return build_reply_examples(spark.read.parquet(options.input))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    argument_specs = {
        "--input": {
            "required": True,
            "help": "Parquet table to work on, or the folder of ARC files",
        },
        "--output": {
            "required": True,
            "help": "folder for the result; it must not exist yet",
        },
        "--warc": {"required": True, "help": "folder for the WARC files"},
        "--min-revisit-bytes": {
            "type": int,
            "default": 0,
            "help": "store smaller payloads even if they repeat",
        },
        "--learn-from": {"help": "Parquet table of labelled rows to fit the model on"},
        "--labels": {
            "required": True,
            "help": "Parquet table of doc_id and a 0/1 label",
        },
        "--label": {"default": "quality", "help": "the label's column"},
        "--shingle-words": {"type": int, "default": Similarity.shingle_words},
        "--similarity": {"type": float, "default": Similarity.threshold},
        "--benchmark": {"required": True, "help": "Parquet table of item_id and text"},
        "--min-words": {"type": int, "default": Limits.min_words},
        "--min-coverage": {"type": float, "default": Limits.min_coverage},
        "--tokenizer": {
            "help": "tokenizer file (default: the standard one in $TOKENIZER_DIR)"
        },
        "--totals": {"required": True, "help": "folder in which the totals are kept"},
        "--batch": {
            "required": True,
            "type": int,
            "help": "number of this batch; a repeated one is ignored",
        },
        "--removed": {
            "help": "Parquet table of deleted documents and of the old versions of revised ones"
        },
    }
    commands = {
        convert_arc: ["--warc", "--min-revisit-bytes"],
        extract: ["--learn-from"],
        identify_language: ["--learn-from"],
        score_quality: ["--labels", "--label", "--learn-from"],
        drop_copies: [],
        drop_near_copies: ["--shingle-words", "--similarity"],
        decontaminate: ["--benchmark", "--min-words", "--min-coverage"],
        tokenize: ["--tokenizer"],
        count_tokens: ["--totals", "--batch", "--removed", "--tokenizer"],
        format_chats: [],
    }
    parser = argparse.ArgumentParser(
        prog="flowwarden.llm", description="Preparation of text corpora."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, flags in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in ["--input", "--output", *flags]:
            subparser.add_argument(flag, **argument_specs[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and write its result."""
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    limit_arrow_batches(spark)
    options.run(spark, options).write.parquet(options.output)
