"""End-to-end tests for the corpus CLI commands. All texts, turns and crawls are synthetic."""

from itertools import count

import pytest

from flowwarden.llm.cli import main
from flowwarden.runtime import create_local_df
from tests.llm.support import documents, prose, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command and reads its output, passing DataFrame options as Parquet paths."""
    paths = (f"{tmp_path}/table-{index}" for index in count())

    def to_cli_argument(value) -> str:
        if isinstance(value, str | int | float):
            return str(value)
        value.write.parquet(path := next(paths))
        return path

    def run_command(command: str, **options):
        arguments = [
            f"--{name.replace('_', '-')}={to_cli_argument(value)}"
            for name, value in options.items()
        ]
        main([command, *arguments, "--output", output := next(paths)])
        return spark.read.parquet(output)

    return run_command


def test_cleaning_commands_can_be_chained(spark, run):
    texts = [
        "a b c d e f",
        "a b c d e f",
        "a b c d e x",
        "g h i j k l m secret test item",
    ]
    exact_deduped_df = run("drop-copies", input=documents(spark, texts))
    assert collect_sorted_rows(exact_deduped_df, "doc_id") == [(0,), (2,), (3,)]
    near_deduped_df = run(
        "drop-near-copies", input=exact_deduped_df, shingle_words=1, similarity=0.7
    )
    benchmark_df = create_local_df(
        spark, [(1, "one secret test item")], "item_id bigint, text string"
    )
    decontaminated_df = run(
        "decontaminate", input=near_deduped_df, benchmark=benchmark_df, min_words=3
    )
    assert collect_sorted_rows(
        run("tokenize", input=decontaminated_df), "doc_id", "n_tokens"
    ) == [(0, 6), (3, 7)]


def test_count_tokens_is_idempotent_per_batch(spark, run, folder):
    batch = {
        "input": documents(spark, ["a b c", "a"]),
        "removed": documents(spark, ["a"]),
        "batch": 0,
    }
    for _ in range(2):
        assert collect_sorted_rows(
            run("count-tokens", totals=folder, **batch), "n_documents", "n_tokens"
        ) == [(1, 3)]


def test_models_train_on_separate_table(spark, run):
    texts = [prose(0, 200), prose(0, 200, ("xq", "wy"))]
    train_df = documents(spark, texts, ["aa", "bb"])
    test_df = documents(spark, [prose(1, 50), prose(1, 50, ("xq", "wy"))])
    language_df = run("identify-language", input=test_df, learn_from=train_df)
    assert collect_sorted_rows(language_df, "doc_id", "lang_pred") == [
        (0, "aa"),
        (1, "bb"),
    ]

    labels_df = create_local_df(spark, [(0, 0), (1, 1)], "doc_id bigint, spam int")
    scored_df = run(
        "score-quality",
        input=test_df,
        learn_from=train_df,
        labels=labels_df,
        label="spam",
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [(0, 0), (1, 1)]

    pages_df = create_local_df(
        spark,
        [(f"<nav>Home</nav><p>{texts[0]}", texts[0])],
        "html string, main_text string",
    )
    assert collect_sorted_rows(
        run("extract", input=pages_df, learn_from=pages_df), "text"
    ) == [(texts[0],)]


def test_format_chats_and_convert_arc_commands(spark, run, tmp_path, folder):
    rows = [(1, 0, "user", "q"), (1, 1, "assistant", "a")]
    turns_df = create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    (example,) = run("format-chats", input=turns_df).collect()
    assert example.formatted == "<s>user<|text|>q</s><s>assistant<|text|>a</s>"

    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "a.arc").write_bytes(
        b"filedesc://a.arc 192.0.2.1 19990102030405 text/plain 4\n1 0\n\n"
    )
    assert collect_sorted_rows(
        run("convert-arc", input=f"{tmp_path}/crawl", warc=folder), "n_records", "error"
    ) == [(1, None)]
