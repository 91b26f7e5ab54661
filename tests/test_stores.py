"""Tests for persisted tables: snapshots, append-only loads, metric history, outcomes and the model registry."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowwarden.errors import MissingArtifactError
from flowwarden.runtime import new_scratch_dir, get_shared_dir
from flowwarden.sources.metric_store import (
    MetricStore,
    get_latest_reports,
    compute_metric_trend,
)
from flowwarden.sources.outcome_table import OutcomeTable
from flowwarden.sources.registry import EXTRA_COLUMN_TYPES, Registry
from flowwarden.sources.storage import AppendOnlyTable, SnapshotTable, write_report
from flowwarden.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows, timestamp_at, table


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_dir(spark, "test")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_write_preserves_latest_snapshot(spark, folder):
    snapshots = SnapshotTable(spark, folder, "id bigint")
    assert snapshots.read().isEmpty()
    snapshots.publish(spark.range(1))
    snapshots.publish(spark.range(2))
    with pytest.raises(Exception, match="broken on purpose"):
        snapshots.publish(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('broken on purpose'), id) AS id"
            )
        )
    assert (snapshots.read().count(), snapshots.read(before=1).count()) == (2, 1)


def test_append_is_idempotent_per_load_id(spark, folder):
    log = AppendOnlyTable(spark, folder, "id bigint")
    for load_id in (0, 0, 10, 2):
        log.append(spark.range(1), load_id)
    assert log.append(spark.range(1)) == 11
    assert_rows(log.read(before=11), [(0, 0), (0, 2), (0, 10)])


def test_reports_are_single_files_with_a_header(spark, folder):
    write_report(
        spark.range(3).selectExpr("id", "array('a,b') AS names"),
        folder,
        ("csv", "json"),
    )
    (csv_path,), (json_path,) = Path(folder).glob("csv/*/*.csv"), Path(folder).glob(
        "json/*/*.json"
    )
    assert list(pd.read_csv(csv_path).names) == ['["a,b"]'] * 3
    assert list(pd.read_json(json_path, lines=True).names) == [["a,b"]] * 3


def test_metric_store(spark, folder):
    # Synthetic reports; the last two are intentionally malformed.
    bodies = [
        '{"model": "m", "f1": 0.1, "f1": 0.5, "note": "text", "n": "7", "ok": true, "cells": [1], "x": null}',
        '{"model": 3, "f1": 0.75, "source": 1e2, "a \\"b\\".c": -2, "gone": 1, "gone": "text"}',
        '{"f1": 0.9',
        "[0.9]",
    ]
    reports = table(
        spark,
        "metric_reports",
        [(i, timestamp_at(i), None, body) for i, body in enumerate(bodies)] * 2,
    )
    store = MetricStore(spark, folder)
    assert store.numbers().isEmpty()
    store.append(reports.where("report_id = 0"))
    store.append(reports)
    second_report_metrics = {"model": 3.0, "f1": 0.75, "source": 100.0, 'a "b".c': -2.0}
    assert_rows(
        store.numbers().select("report_id", "metric", "model_name", "metric_value"),
        [
            (0, "f1", "m", 0.5),
            *((1, name, None, value) for name, value in second_report_metrics.items()),
        ],
    )
    assert "text" not in "".join(
        path.read_text() for path in Path(folder).rglob("*.json")
    )
    history = compute_metric_trend(store.reports(), "f1", reporter="")
    assert_rows(history.select("step_no", "f1_change"), [(1, None), (2, 0.25)])
    assert_rows(
        get_latest_reports(store.reports(), 1).select("report_id", "reported_at"),
        [(1, timestamp_at(1))],
    )

    store.clear()
    assert store.records().isEmpty()
    store.append(reports)
    assert store.records().count() == 2


def test_metric_store_accepts_nested_duplicate_keys_and_rejects_trailing_text(
    spark, folder
):
    # Synthetic reports; the last two are intentionally malformed.
    bodies = ['{"f1":0.9,"cfg":{"a":1,"a":2}}', '{"f1":0.8},{}] junk', '{"f1":0.7},{}']
    session = spark.newSession()
    store = MetricStore(session, folder)
    store.append(
        table(
            session,
            "metric_reports",
            [(i, timestamp_at(i), None, body) for i, body in enumerate(bodies)],
        )
    )
    assert_rows(
        store.numbers().select("report_id", "metric", "metric_value"), [(0, "f1", 0.9)]
    )


def test_outcome_upsert_handles_out_of_order_and_duplicate_batches(
    spark, data_dir, folder
):
    verdicts = read_table(spark, data_dir, "verdicts")
    outcomes = OutcomeTable(spark, folder)
    for batch_index in (2, 0, 1, 2):
        outcomes.upsert_verdicts(verdicts.where(F.col("verdict_id") % 3 == batch_index))
        outcomes.add_detections(read_table(spark, data_dir, "detections"))
    assert_matches_sql(outcomes.read(), "labelled_outcomes_upsert", data_dir)
    assert spark.read.parquet(f"{folder}/truths/load=3").isEmpty()


def test_registry_manifest_handles_incremental_and_duplicate_batches(
    spark, data_dir, folder
):
    events = read_table(spark, data_dir, "registry_events")
    registry = Registry(spark, folder)
    is_january = F.month("happened_at") == 1
    for batch in (
        events.where(is_january),
        events.where(~is_january),
        events.where(is_january),
    ):
        registry.apply(batch)
    assert_matches_sql(
        registry.entries().drop(*EXTRA_COLUMN_TYPES),
        "model_registry_manifest",
        data_dir,
    )
    assert_matches_sql(
        registry.unknown_deletions(), "unknown_version_deletions", data_dir
    )


def test_registry_registers_selects_and_deletes_models(spark, folder):
    registry, saved_dirs = Registry(spark, folder), []
    first_version = registry.register(
        "forest", saved_dirs.append, {"f1": 0.9, "mcc": 0.5}, tag="a"
    )
    second_version = registry.register(
        "forest", saved_dirs.append, {"f1": 0.9, "fpr": 0.1, "mcc": 0.7}, tag="b"
    )
    assert saved_dirs == [
        registry.model_dir(first_version),
        registry.model_dir(second_version),
    ]
    assert registry.best("forest").model_version == first_version
    assert registry.best("forest", "mcc").model_version == second_version
    assert registry.best("forest", "mcc", higher_is_better=False).metric_value == 0.5
    registry.register("forest", saved_dirs.append, {"f1": 0.5}, tag="a", replaces=True)
    assert registry.best("forest").model_version == second_version
    assert (registry.delete(second_version), registry.delete(first_version)) == (
        True,
        False,
    )
    with pytest.raises(MissingArtifactError, match="'forest' has the metric 'fpr'"):
        registry.best("forest", "fpr")
