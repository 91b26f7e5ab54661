"""Exact deduplication: group texts by 128-bit hash, then confirm with a byte-for-byte comparison."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.frames import text_or_empty, unpack_row
from flowwarden.operators.joins import lookup_join
from flowwarden.runtime import (
    broadcast_if_small,
    fits_broadcast,
    materialize,
    materialize_and_count,
)


def md5_bytes(text: Column) -> Column:
    """Compute the default content hash. MD5 collisions are harmless because the texts are also compared."""
    return F.unhex(F.md5(text))


def mark_exact_duplicates(
    documents: DataFrame,
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return every row with ``text`` dropped and ``keep_id``, ``group_size`` and ``kept`` added.

    Rows with byte-identical texts form a group; null is treated as empty. Each group keeps its
    ``"smallest"`` or ``"largest"`` id, and keeps a null id only if it has no other. Repeated rows
    all count towards ``group_size``, and are all marked ``kept`` if their id is selected.
    """
    keep_id = _min_or_max(F.col("doc_id"), keep).alias("keep_id")

    def group_by_text(df: DataFrame) -> DataFrame:
        """Group by hash and text. Partial aggregation shuffles each distinct text only once per task."""
        return df.groupBy("hash", "text").agg(keep_id, F.count("*").alias("group_size"))

    hashed_df = _with_content_hash(documents, content_hash).withColumn(
        "row", F.col("row").dropFields("text")
    )
    index_df = materialize(hashed_df.drop("text"))

    # Texts with a unique hash need no comparison, so exclude them from the shuffle where possible.
    dup_hashes, n_dup_hashes = _find_duplicate_hashes(index_df)
    candidates = (
        hashed_df.join(dup_hashes, "hash", "left_semi")
        if fits_broadcast(n_dup_hashes)
        else hashed_df
    )
    groups = materialize(group_by_text(candidates).drop("text"))

    collisions, n_collisions = _find_duplicate_hashes(groups)
    if not n_collisions:
        return _mark_duplicates(
            lookup_join(
                index_df,
                groups.where("group_size > 1"),
                ["hash"],
                "doc_id",
                "left",
                n_dup_hashes,
            )
        )
    non_colliding_df = index_df.join(collisions, "hash", "left_anti")
    colliding_df = hashed_df.join(collisions, "hash", "left_semi")
    hash_joined_df = lookup_join(non_colliding_df, groups, ["hash"], "doc_id", "left")
    text_joined_df = lookup_join(
        colliding_df, group_by_text(colliding_df), ["hash", "text"], "doc_id"
    )
    return _mark_duplicates(hash_joined_df).union(_mark_duplicates(text_joined_df))


def drop_exact_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """Keep one unchanged row per distinct text, even if rows repeat, selected as in ``mark_exact_duplicates``."""
    hashed_df = _with_content_hash(documents, md5_bytes)
    sort_key = F.struct(
        F.isnull("doc_id") == (keep == "smallest"), "doc_id", F.to_json("row")
    )
    selected_row = _min_or_max(F.col("row"), keep, sort_key).alias("row")

    def deduplicate_by_text(df: DataFrame) -> DataFrame:
        return df.groupBy("hash", "text").agg(selected_row)

    dup_hashes, n_dup_hashes = _find_duplicate_hashes(hashed_df)
    if fits_broadcast(n_dup_hashes):
        unique_df = hashed_df.join(dup_hashes, "hash", "left_anti").drop("doc_id")
        deduped_df = unique_df.unionByName(
            deduplicate_by_text(hashed_df.join(dup_hashes, "hash", "left_semi"))
        )
    else:
        deduped_df = deduplicate_by_text(hashed_df)
    return unpack_row(deduped_df, text=F.concat("row.text", "text"))


def _min_or_max(value: Column, keep: str, sort_key: Column | None = None) -> Column:
    """Build an aggregate that selects the smallest or largest ``value``, ordered by ``sort_key`` if given."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    agg_fn, agg_by_fn = (F.min, F.min_by) if keep == "smallest" else (F.max, F.max_by)
    return agg_fn(value) if sort_key is None else agg_by_fn(value, sort_key)


def _with_content_hash(
    documents: DataFrame, content_hash: Callable[[Column], Column]
) -> DataFrame:
    """Add ``hash`` and keep the text outside the ``row`` struct; ``row.text`` is emptied, preserving nulls."""
    return documents.select(
        F.struct("*").withField("text", F.substring("text", 1, 0)).alias("row"),
        "doc_id",
        text_or_empty().alias("text"),
        content_hash(text_or_empty()).alias("hash"),
    )


def _find_duplicate_hashes(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the hashes found in multiple rows, with a broadcast hint if small enough, and their count."""
    hashes, count = materialize_and_count(
        df.groupBy("hash").count().where("count > 1").select("hash")
    )
    return broadcast_if_small(hashes, count), count


def _mark_duplicates(df: DataFrame) -> DataFrame:
    keep_id = F.coalesce("keep_id", "doc_id")
    group_size = F.coalesce("group_size", F.lit(1))
    return unpack_row(
        df,
        keep_id=keep_id,
        group_size=group_size,
        kept=keep_id.eqNullSafe(F.col("doc_id")),
    )
