"""DataFrame utilities shared by the text operators."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.llm.arrays import SLICE_BYTES, slice_texts
from flowwarden.runtime import broadcast_if_small, materialize_and_count, spread
from flowwarden.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``benchmark``, ``labels`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(column, F.lit(""))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    The JVM and each Python worker retain buffers several times the size of their largest batch so far.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(conf_key, spark.conf.get(conf_key, None) or "3500k")


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to size-limited slices of a text column using an Arrow UDF.

    Only the text column is sent to Python, always as non-null, valid UTF-8.
    """

    @F.arrow_udf(return_type)
    def text_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(kernel, slice_texts(texts, slice_bytes))
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Catalyst does not duplicate the call in each filter on its result.
    return text_kernel.asNondeterministic()(F.make_valid_utf8(text_or_empty(text)))


class _SelfContainedPickle:
    """Unpickles as the wrapped object, even where its class cannot be imported."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, together with its code, once per executor."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def unpack_row(packed: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or overwriting those given in ``results``.

    Operators keep the caller's columns in this struct to avoid name collisions with internal columns.
    """
    row = F.col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    return packed.select(row.alias("row")).select("row.*")


def with_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any with the same name."""
    packed = spread(df).select(F.struct("*").alias("row"), result.alias("result"))
    return unpack_row(
        packed,
        **{
            name: F.col("result")[name]
            for name in packed.schema["result"].dataType.names
        }
    )


def row_key() -> Column:
    """Build a key that identifies a document across scans, even if its id is null or reused for another text."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def filter_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked as kept in ``keep_flags``, deduplicated by key.

    ``keep_flags`` has one (``key``, ``kept``) row per document row. Among rows with the same id and
    text, the one whose JSON representation sorts first is kept.
    """
    key_stats = keep_flags.groupBy("key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_keys, n_affected, n_dup_keys = materialize_and_count(
        key_stats.where("NOT kept OR n_rows > 1"), F.col("kept")
    )
    keyed_df = documents.select(F.struct("*").alias("row"), row_key().alias("key"))
    retained_df = keyed_df.join(
        broadcast_if_small(affected_keys, n_affected), "key", "left_anti"
    )
    if n_dup_keys:
        duplicates = keyed_df.join(
            broadcast_if_small(affected_keys.where("kept"), n_dup_keys),
            "key",
            "left_semi",
        )
        deduped_df = duplicates.groupBy("key").agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
        retained_df = retained_df.unionByName(deduped_df)
    return retained_df.select("row.*")
