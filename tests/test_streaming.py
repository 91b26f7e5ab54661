"""Tests that streaming results match the batch SQL regardless of arrival order, batching or restarts."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flowwarden import cli
from flowwarden.models.detectors import Detectors
from flowwarden.runtime import SESSION_DEFAULTS, setting
from flowwarden.sources import storage
from flowwarden.sources.tables import read_table, stream_table
from flowwarden.streaming import drift, feedback, feeds, ingest
from tests.by_hand import quality
from tests.support import (
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    configured,
    table,
)


class StreamingInputDir:
    """A streaming source directory that receives Parquet files during a test."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.n_files = 0

    def deliver(self, name: str, rows) -> None:
        rows = (
            table(self.spark, name, rows).toArrow() if isinstance(rows, list) else rows
        )
        self.n_files += 1
        (self.folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, self.folder / "arriving")
        (self.folder / "arriving").rename(
            self.folder / f"{name}.parquet" / f"{self.n_files}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None):
        return stream_table(self.spark, str(self.folder), name, files_per_batch)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingInputDir(spark, tmp_path / "inbox")


@pytest.fixture
def in_pieces(inbox, data_dir):
    """Return a runner that streams two randomly ordered batches, crashes after writing the second, then restarts."""

    def run(make_job, *table_names: str, where="true"):
        tables = {
            name: pq.read_table(f"{data_dir}/{name}.parquet") for name in table_names
        }
        for batch_index in range(2):
            for seed, (name, rows) in enumerate(tables.items()):
                inbox.deliver(
                    name,
                    rows.take(
                        np.random.default_rng(seed).permutation(len(rows))[
                            batch_index::2
                        ]
                    ),
                )
            streams = [inbox.stream(name).where(where) for name in table_names]
            if batch_index == 0:
                make_job().catch_up(*streams)

        def store_and_crash(batch, batch_id):
            make_job().store(batch, batch_id)
            raise RuntimeError("crashed on purpose")

        failing_job = make_job()
        failing_job.store = store_and_crash
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            failing_job.catch_up(*streams)
        job = make_job()
        job.catch_up(*streams)
        return job

    return run


@pytest.fixture(scope="module")
def detectors(spark, data_dir):
    return Detectors.load(spark, data_dir)


@pytest.mark.parametrize(
    ("name", "job_type", "tables"),
    [
        ("stream_capture_ingest", ingest.CaptureIngest, ["capture_files"]),
        ("stream_latest_feed", feeds.LatestFeed, ["detections"]),
        ("stream_alert_queue", feeds.AlertQueue, ["detections"]),
        ("stream_hourly_alert_counts", feeds.HourlyAlertCounts, ["detections"]),
        (
            "stream_verdict_matching",
            feedback.VerdictMatching,
            ["detections", "verdicts"],
        ),
    ],
)
def test_stream_matches_sql_after_restart(
    spark, data_dir, folder, in_pieces, name, job_type, tables
):
    assert_matches_sql(
        in_pieces(partial(job_type, spark, folder), *tables).result(), name, data_dir
    )


@pytest.mark.parametrize(
    ("name", "job_type"),
    [
        ("stream_quality_tracker", feedback.QualityTracker),
        ("stream_adaptive_threshold", feedback.AdaptiveThresholds),
        ("stream_metric_snapshots", feedback.MetricSnapshots),
    ],
)
def test_feedback_handles_out_of_order_events(
    spark, data_dir, folder, in_pieces, name, job_type
):
    with configured(
        spark,
        {
            name: value
            for name, value in SESSION_DEFAULTS.items()
            if "stateStore" in name
        },
    ):
        job = in_pieces(partial(job_type, spark, folder), "detections", "verdicts")
    assert_matches_sql(job.result(), name, data_dir)


@pytest.mark.parametrize(
    ("name", "job_type"),
    [
        ("stream_quality_tracker", feedback.QualityTracker),
        ("stream_adaptive_threshold", feedback.AdaptiveThresholds),
    ],
)
def test_feedback_resumes_from_state_and_replay_checkpoints(
    spark, data_dir, folder, inbox, name, job_type
):
    verdicts = pq.read_table(f"{data_dir}/verdicts.parquet")
    verdicts = verdicts.sort_by(
        [("labelled_at", "ascending"), ("verdict_id", "ascending")]
    )
    job = job_type(spark, folder)
    # Send in-order rows with duplicates, then slightly late rows that first create replay checkpoints, then use them.
    for indices in (
        np.r_[:1000],
        np.r_[900:1900, 2000:2100],
        np.r_[1900:2000, 2200:2300],
        np.r_[2100 : len(verdicts)],
    ):
        inbox.deliver("verdicts", verdicts.take(indices))
        job.catch_up(
            stream_table(spark, data_dir, "detections"), inbox.stream("verdicts")
        )
    assert_matches_sql(job.result(), name, data_dir)


def test_sensor_reset_clears_quality_window_and_alerts(spark, folder, inbox):
    inbox.deliver(
        "detections",
        [(s, s, timestamp_at(0), timestamp_at(0), 0.9, 0.1, 1.0, None) for s in (1, 2)],
    )
    job = feedback.QualityTracker(spark, folder, window=11)

    def process_false_positives(ids):
        inbox.deliver(
            "verdicts",
            [(i, 1 + i % 2, timestamp_at(i), "BENIGN", "siem", None) for i in ids],
        )
        states = job.catch_up(inbox.stream("detections"), inbox.stream("verdicts"))
        return states.select("sensor_id", "n_window", "n_degradation_alerts")

    assert_rows(process_false_positives(range(24)), [(1, 11, 3), (2, 11, 3)])
    job.reset([1])
    assert_rows(job.result().select("sensor_id"), [(2,)])
    assert_rows(process_false_positives(range(20, 28)), [(1, 2, 0), (2, 11, 5)])


def test_running_stream_picks_up_new_files(spark, folder, inbox):
    job = feeds.HourlyAlertCounts(spark, folder)
    query = job.start(inbox.stream("detections"), every="100 milliseconds")
    try:
        for ids, n_alerts in (([1, 2], 2), ([2, 3], 3)):
            inbox.deliver(
                "detections",
                [
                    (i, 1, timestamp_at(i), timestamp_at(i), 0.9, 0.1, 1.0, None)
                    for i in ids
                ],
            )
            # Wait twice: the first call may return after a trigger that listed the directory before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows(job.result(), [(timestamp_at(0), "HIGH", n_alerts, 0.9)])
    finally:
        query.stop()


def test_alert_queue_accepts_new_alerts_after_reset(spark, folder, inbox):
    job = feeds.AlertQueue(spark, folder, size=3)

    def enqueue_alerts(ids):
        inbox.deliver(
            "detections",
            [
                (i, 1, timestamp_at(i), timestamp_at(i), 0.9, 0.1, 1.0, None)
                for i in ids
            ],
        )
        return job.catch_up(inbox.stream("detections")).select(
            "queue_position", "alert_id"
        )

    assert_rows(enqueue_alerts(range(5)), [(1, "ALT-4"), (2, "ALT-3"), (3, "ALT-2")])
    job.reset()
    assert_rows(enqueue_alerts([7]), [(1, "ALT-7")])


@pytest.fixture
def rows_read(monkeypatch):
    """Return a function that runs a job to completion and counts the stored rows scanned per micro-batch."""
    counts = []
    scan = storage._NumberedPartitionTable._scan

    def scan_spy(table, paths, *args, **kwargs):
        counts[-1] += sum(
            ds.dataset(path).count_rows()
            for path in ([paths] if isinstance(paths, str) else paths)
        )
        return scan(table, paths, *args, **kwargs)

    def run(job, *streams):
        store = job.store
        job.store = lambda batch, batch_id: counts.append(0) or store(batch, batch_id)
        with monkeypatch.context() as patch, setting(
            job.spark, "spark.sql.shuffle.partitions", 1
        ):
            patch.setattr(storage._NumberedPartitionTable, "_scan", scan_spy)
            job.start(*streams).awaitTermination()
        return counts

    return run


@pytest.mark.parametrize(
    "job_type", [partial(feeds.LatestFeed, size=5), feeds.HourlyAlertCounts]
)
def test_rows_scanned_per_batch_stay_constant_with_late_data(
    spark, folder, inbox, rows_read, job_type
):
    inbox.deliver(
        "detections",
        [
            (-sensor, sensor, timestamp_at(0), timestamp_at(0), 0.9, 0.1, 1.0, None)
            for sensor in range(2, 200)
        ],
    )
    for batch_index in range(50):
        ids = [*range(10 * batch_index, 10 * batch_index + 10), 5 * batch_index]
        inbox.deliver(
            "detections",
            [
                (i, 1, timestamp_at(i * 37 % 180), timestamp_at(i), 0.9, 0.1, 1.0, None)
                for i in ids
            ],
        )
    job = job_type(spark, folder)
    counts = rows_read(job, inbox.stream("detections", files_per_batch=1))
    assert len(counts) == 51 and len(set(counts[2:])) == 1 and counts[-1] < 40
    bucket_names = pd.Series(
        [path.name for path in Path(folder).glob("*/version=*/bucket=*")]
    )
    assert bucket_names.value_counts().max() == storage.RETAINED_VERSIONS
    if job_type is feeds.HourlyAlertCounts:
        assert job.result().toPandas().n_alerts.sum() == 198 + 500
    else:
        latest_ids = sorted(range(500), key=lambda i: (i * 37 % 180, i))[-5:]
        assert sorted(job.result().toPandas().detection_id) == sorted(
            [*range(-199, -1), *latest_ids]
        )


def test_late_verdicts_replay_only_recent_history(spark, folder, inbox, rows_read):
    inbox.deliver(
        "detections", [(1, 1, timestamp_at(0), timestamp_at(0), 0.9, 0.1, 1.0, None)]
    )
    for start in range(0, 90, 10):
        minutes = [
            start - 5,
            *(minute for minute in range(start, start + 10) if minute % 10 != 5),
        ]
        inbox.deliver(
            "verdicts",
            [
                (minute, 1, timestamp_at(minute), "BENIGN", "siem", None)
                for minute in minutes
            ],
        )
    inbox.deliver("verdicts", [(-99, 1, timestamp_at(-99), "BENIGN", "siem", None)])
    job = feedback.QualityTracker(
        spark, folder, window=12, lateness=timedelta(minutes=8)
    )
    *counts, very_late_count = rows_read(
        job, inbox.stream("detections"), inbox.stream("verdicts", files_per_batch=1)
    )
    assert len(set(counts[4:])) == 1 and counts[-1] < very_late_count
    assert_rows(job.result().select("n_window", "n_degradation_alerts"), [(12, 91 - 9)])


def test_limits_can_be_set_on_the_command_line(spark, tiny_dir, folder):
    cli.main(
        [
            "stream",
            "monitor",
            "--data",
            tiny_dir,
            "--output",
            folder,
            "--feed-size",
            "2",
            "--degraded-below",
            "2",
        ]
    )
    status = spark.read.parquet(f"{folder}/status").toPandas()
    assert (
        status.n_total.max() == 2
        and status.degraded.any()
        and (status.degraded == status.macro_f1.notna()).all()
    )
