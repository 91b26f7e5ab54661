"""Convert conversations to training examples, one per assistant turn, using only built-in Spark functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.frames import text_or_empty
from flowwarden.runtime import n_tasks

ASSISTANT = "assistant"
EXAMPLES_PER_TASK = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Within roles and texts, these markers and the ``reserved`` strings are escaped by inserting a
    backslash after their first character. Already escaped occurrences get one more backslash.
    Escaping is reversible and leaves all other text unchanged.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        special_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or special_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string must start with a character that occurs in none otherwise"
            )
        if sum(
            control.startswith(prefix)
            for control in self.controls
            for prefix in self.controls
        ) > len(self.controls):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opener(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opener() + r"\\", "$1")

    def render(self, role: Column, text: Column) -> Column:
        """Render a single turn, escaping its role and text."""
        turn_start, text_start, turn_end = map(F.lit, self.controls[:3])
        return F.concat(
            turn_start, self.escape(role), text_start, self.escape(text), turn_end
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (``role``, ``text``) structs, one per turn."""

        def parse_turn(body: Column) -> Column:
            role = F.substring_index(body, self.text_start, 1).substr(
                len(self.turn_start) + 1, 2**31 - 1
            )
            text = F.substring_index(body, self.text_start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def _opener(self) -> str:
        """Build a regex that matches the first character of a control string at any level of escaping."""
        patterns = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"({'|'.join(patterns)})"


def build_reply_examples(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per assistant turn from (``conv_id``, ``turn``, ``role``, ``text``) rows.

    The output columns are ``conv_id``, ``n_turns``, ``formatted`` (all turns through the reply),
    ``loss_start`` and ``loss_end`` (the reply text as a half-open range of code points) and ``is_whole``
    (whether the example contains the full conversation). ``keep_unanswered`` adds an example with an
    empty loss range for each conversation that does not end in a reply.

    Null roles and texts are treated as empty strings. Rows are ordered by turn, nulls last, then by
    role and text. Duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one
    conversation. Each conversation is aggregated once, as it is no larger than its last example. Its
    examples are far larger in total, so those of long conversations are distributed across the cluster.
    """
    short_examples_df, long_examples_df = build_reply_examples_by_length(
        turns_df, template, keep_unanswered
    )
    return short_examples_df.union(long_examples_df)


def build_reply_examples_by_length(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``build_reply_examples`` output separately for short (single-task) and long conversations.

    The first DataFrame is still partitioned by ``conv_id``, so per-conversation operations need no shuffle.
    """
    turn_struct = F.struct(
        F.isnull("turn"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    example_ends = F.transform(
        "turns",
        lambda turn, index: F.when(
            (turn["role"] == ASSISTANT)
            | (F.lit(keep_unanswered) & (index == F.size("turns") - 1)),
            index + 1,
        ),
    )
    conversations_df = (
        turns_df.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .select(
            "conv_id",
            F.transform(
                "turns", lambda turn: template.render(turn["role"], turn["text"])
            ).alias("rendered"),
            F.array_compact(example_ends).alias("ends"),
            F.size("turns").alias("all_turns"),
        )
    )
    is_long = F.size("ends") > EXAMPLES_PER_TASK
    return _explode_examples(
        conversations_df.where(~is_long), template
    ), _explode_examples(
        _shard_conversations(conversations_df.where(is_long)), template
    )


def _shard_conversations(conversations_df: DataFrame) -> DataFrame:
    """Split each conversation's examples into at most ``n_tasks`` shards, each with only the turns it needs."""
    n_partitions = n_tasks(conversations_df.sparkSession)
    shard_size = F.greatest(
        F.lit(EXAMPLES_PER_TASK), F.ceil(F.size("ends") / n_partitions).cast("int")
    )
    shard_starts = F.sequence(
        F.lit(1), F.greatest(F.size("ends"), F.lit(1)), shard_size
    )
    return (
        conversations_df.withColumn("first", F.explode(shard_starts))
        .withColumn("ends", F.slice("ends", F.col("first"), shard_size))
        .withColumn("rendered", F.slice("rendered", 1, F.array_max("ends")))
        .repartition(n_partitions, "conv_id", "first")
    )


def _explode_examples(conversations_df: DataFrame, template: ChatTemplate) -> DataFrame:
    reply_header = f"{template.turn_start}{ASSISTANT}{template.text_start}"
    last_turn = F.element_at("rendered", F.col("n_turns"))
    reply_chars = F.length(last_turn) - len(reply_header) - len(template.turn_end)
    examples_df = conversations_df.withColumn("n_turns", F.explode("ends")).select(
        "conv_id",
        "n_turns",
        F.concat_ws("", F.slice("rendered", 1, F.col("n_turns"))).alias("formatted"),
        F.when(last_turn.startswith(reply_header), reply_chars)
        .otherwise(0)
        .alias("loss_chars"),
        (F.col("n_turns") == F.col("all_turns")).alias("is_whole"),
    )
    loss_end = F.length("formatted") - len(template.turn_end)
    loss_start = loss_end - F.col("loss_chars")
    return examples_df.select(
        "conv_id",
        "n_turns",
        "formatted",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_whole",
    )


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the examples and compute per-conversation counts and checksums to reconcile with the source.

    ``n_turns`` and ``turns_sha256`` (role and text of each turn, each followed by a line feed) come
    from the ``is_whole`` example and are null if there is none. ``loss_chars`` and ``loss_sha256`` cover
    the unescaped text of all loss ranges in order. ``formatted_chars`` is the total length of all examples.
    """
    loss_text = F.col("formatted").substr(
        F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    parsed_df = examples_df.select(
        "conv_id",
        F.when(F.col("is_whole"), template.parse(F.col("formatted"))).alias("turns"),
        F.struct("n_turns", template.unescape(loss_text).alias("text")).alias("target"),
        F.length("formatted").alias("n_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    digests_df = parsed_df.withColumns(
        {
            "n_turns": F.array_size("turns"),
            "digest": F.sha2(F.array_join(lines, ""), 256),
        }
    )
    conversations_df = digests_df.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.concat_ws("", F.sort_array(F.collect_list("target"))["text"]).alias(
            "loss_text"
        ),
        F.sum("n_chars").alias("formatted_chars"),
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
