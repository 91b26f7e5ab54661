"""Detect and remove passages in training documents that match benchmark items.

The items are indexed in a broadcast suffix automaton, so documents are scanned without a shuffle.
A benchmark too large for one broadcast is split into shards, each of which costs one additional
scan.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.automaton import MATCH_SCHEMA, SPANS_TYPE, ItemAutomaton
from flowwarden.llm.frames import (
    broadcast_model,
    map_texts,
    row_key,
    text_or_empty,
    unpack_row,
)
from flowwarden.operators.joins import lookup_join
from flowwarden.runtime import materialize, spread

SHARD_BYTES = 8 << 20


@dataclass(frozen=True)
class Limits:
    """A match must span at least ``min_words`` consecutive words or ``min_coverage`` of an item."""

    min_words: int = 10
    min_coverage: float = 1.0

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError("min_words must be positive and min_coverage in (0, 1]")

    def window_words(self, item_words: int) -> int:
        """Return the minimum match length for an item with ``item_words`` words."""
        return max(
            1, min(self.min_words, math.ceil(round(self.min_coverage * item_words, 9)))
        )


class BenchmarkIndex:
    """Index of benchmark items (``item_id``, ``text``) for detecting contamination in documents.

    Words are runs of digits, a-z and non-ASCII characters, after lowercasing A-Z. Items without
    words match nothing. Ids are reported as strings (null as the empty string), and rows that share
    an id are reported as one item. Each automaton holds at most ``part_bytes`` plus one item.
    """

    def __init__(
        self,
        items: DataFrame,
        thresholds: Limits = Limits(),
        part_bytes: int = SHARD_BYTES,
    ):
        items = items.select(
            text_or_empty(F.col("item_id").cast("string")).alias("item_id"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        )
        n_shards = _count_required_shards(items, part_bytes)
        self._automata = []
        for shard_id in range(n_shards):
            shard = items.where(_shard_id(n_shards) == shard_id).toArrow()
            automaton = ItemAutomaton(
                *(column.combine_chunks() for column in shard.columns),
                thresholds.window_words
            )
            self._automata.append(broadcast_model(items.sparkSession, automaton))

    def scan(self, documents: DataFrame) -> DataFrame:
        """Annotate each document with its benchmark matches.

        Adds ``n_words``; ``n_hit``, the number of matched words; ``spans``, the matches as
        half-open word and UTF-8 byte ranges; ``longest_match``, in words; the sorted ``item_ids``;
        ``contaminated``; and ``clean_text``, the text with the spans removed.
        """
        scanned_df = self._search(
            spread(_pack_rows(documents)), F.col("row.text"), "found"
        )
        spans = F.col("found.spans")
        return unpack_row(
            scanned_df,
            n_words=F.col("found.n_words"),
            n_hit=_count_span_words(spans),
            spans=spans,
            longest_match=F.col("found.longest_match"),
            item_ids=F.sort_array(F.array_distinct("found.item_ids")),
            contaminated=F.size(spans) > 0,
            clean_text=F.coalesce(_remove_spans(F.col("row.text"), spans), "row.text"),
        )

    def decontaminate(
        self, documents: DataFrame, max_match_ratio: float = 0.5
    ) -> DataFrame:
        """Remove matched spans and update ``n_chars`` if present; clean documents are unchanged.

        A document is dropped if more than ``max_match_ratio`` of its words match, or if removing
        the spans creates a new match.
        """
        scanned_df = self._search(
            spread(_pack_rows(documents)), F.col("row.text"), "found"
        )
        spans = F.col("found.spans")
        cleaned_df = scanned_df.withColumn(
            "cut", _remove_spans(F.col("row.text"), spans)
        )
        has_new_match = F.col("found.rejoins")
        if len(self._automata) > 1:
            # No single shard sees all removed spans, so rescan the cleaned texts.
            cleaned_df = self._search(cleaned_df, F.col("cut"), "again")
            has_new_match = F.size("again.spans") > 0
        retained_df = cleaned_df.where(
            (_count_span_words(spans) <= max_match_ratio * F.col("found.n_words"))
            & ~has_new_match
        )
        updates = {"text": F.coalesce("cut", "row.text")}
        if "n_chars" in documents.columns:
            n_chars = F.length("cut").cast(documents.schema["n_chars"].dataType)
            updates["n_chars"] = F.coalesce(n_chars, "row.n_chars")
        return unpack_row(retained_df, **updates)

    def _search(self, df: DataFrame, text: Column, out_col: str) -> DataFrame:
        """Add all shards' matches as one struct column. Shards after the first materialize only their hits."""
        first, *rest = self._automata
        if not rest:
            return df.withColumn(out_col, _find_matches(first, text))
        hits = reduce(
            DataFrame.union,
            (
                df.select("key", _find_matches(shard, text).alias("hit"))
                for shard in rest
            ),
        )
        hits_by_key = materialize(
            hits.where(F.size("hit.spans") > 0)
            .groupBy("key")
            .agg(F.collect_set("hit").alias("others"))
        )
        joined_df = lookup_join(df, hits_by_key, ["key"], "key", "left").withColumn(
            out_col, _find_matches(first, text)
        )
        merged = _merge_matches(F.array_append("others", F.col(out_col)))
        return joined_df.withColumn(
            out_col, F.when(F.isnull("others"), F.col(out_col)).otherwise(merged)
        ).drop("others")


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))


def _count_required_shards(items: DataFrame, part_bytes: int) -> int:
    """Find a shard count at which each shard's measured size is at most ``part_bytes`` plus the largest item."""
    size = F.octet_length("item_id") + F.octet_length("text")
    item_sizes = items.groupBy("item_id", "text").agg(F.sum(size).alias("size"))
    total_bytes, max_item_bytes = item_sizes.agg(F.sum("size"), F.max("size")).first()
    n_shards = math.ceil((total_bytes or 1) / part_bytes)
    while n_shards > 1:
        shard_sizes = item_sizes.groupBy(_shard_id(n_shards)).agg(
            F.sum("size").alias("size")
        )
        if shard_sizes.agg(F.max("size")).first()[0] <= part_bytes + max_item_bytes:
            break
        n_shards = math.ceil(1.2 * n_shards)
    return n_shards


def _pack_rows(documents: DataFrame) -> DataFrame:
    return documents.select(F.struct("*").alias("row"), row_key().alias("key"))


def _find_matches(automaton: Broadcast, text: Column) -> Column:
    return map_texts(lambda texts: automaton.value.match(texts), MATCH_SCHEMA, text)


def _merge_matches(matches: Column) -> Column:
    """Merge a text's per-shard matches into a single result."""

    def merge_span(spans: Column, span: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        extended = last
        for field in ("end_word", "end_byte"):
            extended = extended.withField(field, F.greatest(last[field], span[field]))
        merged = F.array_append(F.slice(spans, 1, F.size(spans) - 1), extended)
        return F.when(span["first_word"] <= last["end_word"], merged).otherwise(
            F.array_append(spans, span)
        )

    return F.struct(
        matches[0]["n_words"].alias("n_words"),
        F.array_max(matches["longest_match"]).alias("longest_match"),
        F.aggregate(
            F.sort_array(F.flatten(matches["spans"])),
            F.array().cast(SPANS_TYPE),
            merge_span,
        ).alias("spans"),
        F.flatten(matches["item_ids"]).alias("item_ids"),
        F.lit(None).cast("boolean").alias("rejoins"),
    )


def _count_span_words(spans: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end_word"] - span["first_word"]
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the text with the spans removed, or null if there are no spans."""
    data = F.make_valid_utf8(text).cast("binary")
    starts = F.array_prepend(spans["end_byte"].cast("array<int>"), 0)
    ends = F.array_append(spans["first_byte"].cast("array<int>"), F.length(data))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, ""))
