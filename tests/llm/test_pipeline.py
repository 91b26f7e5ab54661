"""Tests for the corpus pipeline, using a synthetic corpus with injected bad records."""

from pathlib import Path

import pytest

import corpus_pipeline
from flowwarden.runtime import create_local_df
from tests.llm.support import (
    documents,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

QUESTION = prose(-1_000, 25)


def write_tables(spark, data_dir, docs_df):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_the_bad_data_it_targets(spark, tmp_path, folder):
    clean_rows = [(seed, prose(seed, 150)) for seed in range(300)] + [
        (None, prose(300, 40_000))
    ]
    bad_rows_by_stage = {
        "language_id": [
            (400, None),
            (401, ""),
            (402, "12345"),
            (403, prose(0, 80, ("xq", "wy", "jh"))),
        ],
        "exact_dedup": [clean_rows[0], (410, clean_rows[1][1])],
        "near_dedup": [
            (420, f"{clean_rows[2][1]} kalo"),
            (421, clean_rows[3][1].upper()),
        ],
        "decontamination": [(430, QUESTION), (431, f"{prose(431, 90)} {QUESTION}")],
    }
    rows = clean_rows + [
        row for bad_rows in bad_rows_by_stage.values() for row in bad_rows
    ]
    langs = ["en"] * len(clean_rows) + [None] * (len(rows) - len(clean_rows))
    docs_df = with_conflicting_columns(documents(spark, rows, langs))
    tokenized_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, docs_df), folder
    )

    for stage_name, bad_rows in bad_rows_by_stage.items():
        for row in bad_rows:
            rows.remove(row)
        rows += [(431, f"{prose(431, 90)} ")] * (stage_name == "decontamination")
        stage_df = spark.read.parquet(f"{folder}/{stage_name}/version=0")
        assert stage_df.dtypes == docs_df.dtypes
        columns = "doc_id", "text", "n_chars"
        assert collect_sorted_rows(stage_df, *columns) == collect_sorted_rows(
            documents(spark, rows), *columns
        )
    assert tokenized_df.where(
        "n_tokens = size(token_ids) AND n_tokens > 0 AND decoded != ''"
    ).count() == len(rows)

    files_before_rerun = sorted(Path(folder).rglob("*"))
    assert corpus_pipeline.run(spark, str(tmp_path), folder).count() == len(rows)
    assert sorted(Path(folder).rglob("*")) == files_before_rerun


def test_rerun_resumes_on_same_input_and_restarts_on_changed_input(
    spark, tmp_path, folder, monkeypatch
):
    executed_stages = []

    def run_first_stage(spark, docs, sf_dir):
        executed_stages.append("first")
        return docs

    def run_second_stage(spark, docs, sf_dir):
        executed_stages.append("second")
        if len(executed_stages) == 2:
            raise InterruptedError
        return docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", run_first_stage), ("second", run_second_stage)],
    )
    data_dir = write_tables(spark, tmp_path, documents(spark, ["old"]))
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, folder)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, folder), "text"
    ) == [("old",)]
    assert executed_stages == ["first", "second", "second"]

    documents(spark, [(1, "new")]).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, folder), "text"
    ) == [("new",), ("old",)]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []))
    ).isEmpty()
