"""Helpers for building synthetic texts and documents."""

import random

from pyspark.sql import functions as F

from flowwarden.runtime import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Output and intermediate column names that may collide with columns in a caller's table.
CONFLICTING_COLUMN_NAMES = (
    "row key hash kept count result found cut score node component summary language text_hash n_tokens _salt"
).split()


def documents(spark, texts, langs=None):
    """Create a documents DataFrame from (id, text) pairs, or from plain texts using their index as the ID."""
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    langs = langs or ["en"] * len(pairs)
    rows = [
        (*pair, lang, "web", None if pair[1] is None else len(pair[1]))
        for pair, lang in zip(pairs, langs)
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def prose(
    seed: int,
    n_words: int,
    syllables=("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "ze"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect rows as tuples in a deterministic order so they can be compared as multisets."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
