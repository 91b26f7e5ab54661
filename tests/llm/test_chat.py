"""Tests for building training examples from conversations. All turns are synthetic."""

import hashlib
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from flowwarden.llm.chat import (
    ChatTemplate,
    audit_examples,
    build_reply_examples,
    build_reply_examples_by_length,
)
from flowwarden.runtime import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import get_query_plan


def turns(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    rows = [
        (1, 3, "assistant", "B😀"),
        (1, 0, "user", "q"),
        (1, 1, "assistant", "</s>"),
        (1, 2, "user", None),
    ]
    examples = build_reply_examples(
        turns(spark, [*rows, (1, 4, "user", "bye"), (2, 0, "user", "alone")])
    )
    first_example = r"<s>user<|text|>q</s><s>assistant<|text|><\/s></s>"
    assert [
        (row.formatted, row.formatted[row.loss_start : row.loss_end])
        for row in sorted(examples.collect())
    ] == [
        (first_example, r"<\/s>"),
        (f"{first_example}<s>user<|text|></s><s>assistant<|text|>B😀</s>", "B😀"),
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ("$1",))],
)
def test_escaping_removes_control_tokens_and_round_trips(spark, template):
    parts = [
        *template.controls,
        "\\",
        "<",
        "/s>",
        r"<\/s>",
        r"[\\INST]",
        "|im_end|>",
        "a\n",
        "",
    ]
    texts = create_local_df(
        spark,
        [("".join(triple),) for triple in product(parts, repeat=3)],
        "text string",
    )
    escaped = template.escape(F.col("text"))
    parsed = template.parse(template.render(F.col("text"), F.col("text")))
    for text, escaped_text, restored, (turn,) in texts.select(
        "text", escaped, template.unescape(escaped), parsed
    ).collect():
        assert text == restored == turn.role == turn.text
        assert not any(token in escaped_text for token in template.controls)


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="character"):
        ChatTemplate(turn_start="###")


def test_edge_case_and_long_conversations_round_trip(spark, many_partitions):
    conversations = {
        1: [
            (0, None, "no role"),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "user", "tie"),
            (None, "tool", ""),
        ],
        2: [
            (0, "user", "x" * 1_000_000),
            (1, "assistant", None),
            (2, "assistant", "<s>assistant<|text|>"),
        ],
        3: [
            (turn, ("user", "assistant")[turn % 2], f"[INST]{turn}")
            for turn in range(301)
        ],
        4: [(0, "system", "nobody answers")],
        None: [(0, "assistant", "stray")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, conv_turns in conversations.items()
        for turn in reversed(conv_turns)
    ]
    examples = build_reply_examples(turns(spark, rows), keep_unanswered=True)
    audit_by_id = {row.conv_id: row for row in audit_examples(examples).collect()}
    assert audit_by_id.keys() == conversations.keys()
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        replies = "".join(
            text or "" for _, role, text in conv_turns if role == "assistant"
        )
        assert audit_by_id[conv_id][1:5] == (
            len(conv_turns),
            sha256(transcript),
            len(replies),
            sha256(replies),
        )
    long_conv_df = examples.withColumn("task", F.spark_partition_id()).where(
        "conv_id = 3"
    )
    assert (
        long_conv_df.count() == 151
        and long_conv_df.select("task").distinct().count() > 2
    )


def test_skewed_conversation_yields_each_example_once(spark, many_partitions):
    turn_keys = [(0, turn) for turn in range(2_000)] + [
        (1 + n // 4, n % 4) for n in range(4_000)
    ]
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], str(turn))
        for conv_id, turn in turn_keys
    ]
    short_conv_df, long_conv_df = build_reply_examples_by_length(turns(spark, rows))
    reply = F.expr("substr(formatted, loss_start + 1, loss_end - loss_start)")
    actual = long_conv_df.select(
        "n_turns", F.regexp_count("formatted", F.lit("</s>")), reply, "is_whole"
    ).collect()
    assert sorted(actual) == [
        (n, n, str(n - 1), n == 2_000) for n in range(2, 2_001, 2)
    ]
    assert short_conv_df.count() == 2_000


def test_short_conversations_are_expanded_and_audited_with_one_shuffle(spark, capsys):
    short_conv_df, _ = build_reply_examples_by_length(
        turns(spark, [(1, 0, "assistant", "a"), (2, 0, "assistant", "b")])
    )
    assert (
        len(
            re.findall(
                r"hashpartitioning",
                get_query_plan(audit_examples(short_conv_df), capsys),
            )
        )
        == 1
    )


def test_uses_no_python_udfs_and_handles_empty_input(spark, capsys):
    plan = get_query_plan(
        audit_examples(build_reply_examples(turns(spark, [(1, 0, "assistant", "a")]))),
        capsys,
    )
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
    assert audit_examples(build_reply_examples(turns(spark, []))).isEmpty()
