"""Tests for exact deduplication on synthetic documents."""

import pytest
from pyspark.sql import functions as F

from flowwarden import runtime
from flowwarden.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    md5_bytes,
)
from tests.llm.support import (
    documents,
    sort_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)

LONG_TEXT = "long " * 400_000
EDGE_CASE_DOCS = [
    *[(5, "same"), (2, "same"), (2, "same"), (None, "same"), (3, "Same"), (4, "same ")],
    *[
        (6, None),
        (7, ""),
        (None, "nameless"),
        (8, LONG_TEXT),
        (9, LONG_TEXT),
        (10, LONG_TEXT[:-1] + "!"),
        (5, "other"),
    ],
]


def deduplicate_brute_force(pairs, select_id):
    for doc_id, text in pairs:
        group_ids = [
            other_id
            for other_id, other_text in pairs
            if (other_text or "") == (text or "")
        ]
        keep_id = select_id(
            (member_id for member_id in group_ids if member_id is not None),
            default=None,
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id


@pytest.mark.parametrize(
    ("keep", "choose", "content_hash"),
    [
        ("smallest", min, md5_bytes),
        ("largest", max, md5_bytes),
        ("smallest", min, F.length),
    ],
    ids=["smallest", "largest", "colliding hashes"],
)
def test_duplicate_groups_match_brute_force(spark, keep, choose, content_hash):
    marked_df = mark_exact_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)), keep, content_hash
    )
    assert collect_sorted_rows(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == sort_rows(deduplicate_brute_force(EDGE_CASE_DOCS, choose))
    assert collect_sorted_rows(marked_df.select("hash", "row").distinct()) == [
        ("mine", "mine")
    ]


@pytest.mark.parametrize("broadcast_bytes", [runtime.BROADCAST_BYTES, 0])
def test_keeps_one_unmodified_row_per_text(
    spark, monkeypatch, many_partitions, broadcast_bytes
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    deduped_df = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))
    )
    expected = [EDGE_CASE_DOCS[index] for index in (1, 4, 5, 6, 8, 9, 11, 12)]
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, expected))
    )


def test_skewed_duplicate_group_is_spread_across_partitions(spark, many_partitions):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    duplicates_df = (
        mark_exact_duplicates(df)
        .withColumn("task", F.spark_partition_id())
        .where("group_size > 1")
    )
    assert collect_sorted_rows(
        duplicates_df.groupBy("keep_id", "group_size").count()
    ) == [(1, 10_000, 10_000)]
    assert duplicates_df.select("task").distinct().count() > 4


def test_handles_empty_input_and_rejects_invalid_keep_option(spark):
    empty_df = documents(spark, [])
    assert mark_exact_duplicates(empty_df).isEmpty()
    assert drop_exact_duplicates(empty_df).dtypes == empty_df.dtypes
    with pytest.raises(ValueError, match="smallest"):
        mark_exact_duplicates(empty_df, keep="first")
