"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.llm.frames import text_or_empty
from flowwarden.llm.tokenization import BpeTokenizer
from flowwarden.sources.storage import AppendOnlyTable, SnapshotTable, exists

GROUP_KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_documents", "n_tokens", "n_bytes")
_SCHEMA = ", ".join(
    [
        *(f"{key} string" for key in GROUP_KEYS),
        *(f"{measure} bigint" for measure in MEASURES),
    ]
)


def count_document_tokens(documents: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return each row's ``doc_id``, grouping keys and measures, which can be committed as insert deltas.

    A null or empty text counts as a document with zero tokens. Rows are not deduplicated.
    """
    return tokenizer.count(documents.select("doc_id", "source", "lang", "text")).select(
        "doc_id",
        "source",
        "lang",
        F.lit(tokenizer.version).alias("tokenizer"),
        F.lit(1).cast("long").alias("n_documents"),
        "n_tokens",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
    )


def deletion_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that subtract ``counts`` from the totals."""
    return counts.select(
        *GROUP_KEYS, *((-F.col(measure)).alias(measure) for measure in MEASURES)
    )


def update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas that replace the old counts with the new; a document's source or language may change."""
    return deletion_deltas(old_counts).union(new_counts.select(*GROUP_KEYS, *MEASURES))


class TokenTotals:
    """Additive totals stored in a directory and updated incrementally, without rescanning the corpus.

    Each batch of deltas is written atomically under its batch id, with one row per affected key, so
    commits are idempotent. A snapshot of the totals is written every ``fold_every`` batches, and
    readers apply only the later deltas to it. Null keys are grouped like any other key, null
    measures count as 0, and keys whose measures are all 0 are omitted.
    """

    def __init__(self, spark: SparkSession, path: str, fold_every: int = 32):
        self._deltas = AppendOnlyTable(spark, f"{path}/deltas", _SCHEMA)
        self._folded = SnapshotTable(spark, f"{path}/totals", _SCHEMA)
        self._fold_every = fold_every

    def commit(self, batch_id: int, *deltas: DataFrame) -> bool:
        """Commit a batch and return True, or False if it was already committed. New batch ids must increase."""
        if exists(self._deltas.spark, self._deltas.folder(batch_id)):
            return False
        latest_batch_id = self._deltas.newest()
        if latest_batch_id is not None and batch_id < latest_batch_id:
            raise ValueError(
                f"batch {batch_id} is new, but comes before batch {latest_batch_id}"
            )
        batch_deltas = reduce(
            DataFrame.union, (delta.select(*GROUP_KEYS, *MEASURES) for delta in deltas)
        )
        self._deltas.append(_aggregate_deltas(batch_deltas), batch_id)
        if batch_id - (self._folded.newest() or 0) >= self._fold_every:
            self._folded.publish(self.read(), batch_id)
        return True

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the current totals, or the totals up to and including batch ``as_of``."""
        end_batch_id = None if as_of is None else as_of + 1
        snapshot_id = self._folded.newest(end_batch_id)
        deltas = self._deltas.read(end_batch_id)
        if snapshot_id is None:
            return _aggregate_deltas(deltas)
        deltas_since_snapshot = deltas.where(F.col("load") > snapshot_id).drop("load")
        return _aggregate_deltas(
            self._folded.read(snapshot_id + 1).unionByName(deltas_since_snapshot)
        )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy(*(F.col(key).cast("string") for key in GROUP_KEYS)).agg(
        *(F.coalesce(F.sum(measure), F.lit(0)).alias(measure) for measure in MEASURES)
    )
    return totals.where(" OR ".join(f"{measure} != 0" for measure in MEASURES))
