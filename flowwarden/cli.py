"""Command-line interface with one subcommand per job, plus ``query`` for built-in queries."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from flowwarden import plans
from flowwarden.config import DEFAULTS, Settings
from flowwarden.jobs import (
    batch_run,
    evaluation,
    lifecycle,
    preparation,
    retraining,
    scoring,
    training,
)
from flowwarden.models.detectors import Detectors
from flowwarden.operators.cleaning import on_days, prepare_working_set
from flowwarden.operators.drift import DriftBaseline
from flowwarden.plans.inputs import Query
from flowwarden.runtime import OUTPUT_SETTING, build_session, setting, spread
from flowwarden.sources.captures import CuratedFlows, list_capture_folder
from flowwarden.sources.tables import read_table, stream_table
from flowwarden.streaming.drift import DriftMonitor, HourlyDrift
from flowwarden.streaming.feedback import (
    AdaptiveThresholds,
    MetricSnapshots,
    QualityTracker,
    VerdictMatching,
)
from flowwarden.streaming.feeds import AlertQueue, HourlyAlertCounts, LatestFeed
from flowwarden.streaming.ingest import CaptureIngest
from flowwarden.streaming.monitoring import MonitoredScoring, MonitorLimits
from flowwarden.streaming.scoring import LiveDetection, OutcomeCounts, RequestScoring


def available_queries() -> dict[str, Query]:
    """Return the built-in queries, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name != "inputs" and not module_info.name.endswith("_sql"):
            module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            for name, query in inspect.getmembers(module, inspect.isfunction):
                if query.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = query
    return queries


def _dataclass_from_options(cls: type, options: Namespace):
    """Build a settings dataclass from the CLI options that match its fields."""
    values = vars(options)
    return cls(
        **{
            field.name: values[field.name]
            for field in fields(cls)
            if field.name in values
        }
    )


def _build_settings(options: Namespace) -> Settings:
    return _dataclass_from_options(Settings, options)


def _read_flows(spark: SparkSession, options: Namespace) -> DataFrame:
    if vars(options).get("curated"):
        return CuratedFlows(spark, options.data).read()
    return read_table(spark, options.data, "flows", verify=True)


def _read_capture_files(
    spark: SparkSession, options: Namespace, streaming: bool = False
) -> DataFrame:
    if options.csv_files:
        return list_capture_folder(spark, options.data, streaming)
    return (stream_table if streaming else read_table)(
        spark, options.data, "capture_files"
    )


def _detectors(spark: SparkSession, options: Namespace) -> Detectors:
    return Detectors.load(spark, options.models or options.data)


def _baseline(spark: SparkSession, options: Namespace) -> DriftBaseline:
    return DriftBaseline.fit(
        prepare_working_set(
            _read_flows(spark, options), options.train_days, labelled=False
        )
    )


_FEEDBACK_TABLES = ["detections", "verdicts"]
# Streaming job name -> (job class, source tables, dependency factories).
_STREAMING_JOBS = {
    "ingest": (CaptureIngest, ["capture_files"], []),
    "detect": (LiveDetection, ["flows"], [_detectors]),
    "monitor": (MonitoredScoring, ["flows"], [_detectors, _baseline]),
    "requests": (RequestScoring, ["score_requests"], [_detectors]),
    "outcome-counts": (OutcomeCounts, ["flows"], [_detectors]),
    "feed": (LatestFeed, ["detections"], []),
    "alert-queue": (AlertQueue, ["detections"], []),
    "alert-counts": (HourlyAlertCounts, ["detections"], []),
    "sensor-drift": (DriftMonitor, ["flows"], [_baseline]),
    "hourly-drift": (HourlyDrift, ["flows"], [_baseline]),
    "matching": (VerdictMatching, _FEEDBACK_TABLES, []),
    "quality": (QualityTracker, _FEEDBACK_TABLES, []),
    "thresholds": (AdaptiveThresholds, _FEEDBACK_TABLES, []),
    "snapshots": (MetricSnapshots, _FEEDBACK_TABLES, []),
}


def _get_limit_args(job_type: type, limits: MonitorLimits) -> list:
    return {
        MonitoredScoring: [limits],
        LatestFeed: [limits.feed_size],
        DriftMonitor: [limits.drift_window, limits],
        HourlyDrift: [limits],
        QualityTracker: [limits.quality_window, limits.degraded_below],
    }.get(job_type, [])


def ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load capture files into the curated table."""
    curated = CuratedFlows(spark, options.output)
    curated.upsert(spread(_read_capture_files(spark, options)))
    return curated.summary()


def prepare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean, split and scale the flows."""
    prepared = preparation.prepare(
        _read_flows(spark, options), options.output, _build_settings(options)
    )
    return prepared.groupBy("split_name", "class_code").count()


def train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train both detectors into a new model folder."""
    return training.train(
        _read_flows(spark, options), options.output, _build_settings(options)
    )


def evaluate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Evaluate saved detectors on the test days."""
    model_dir = options.models or options.data
    return evaluation.evaluate(
        _read_flows(spark, options), model_dir, options.output, _build_settings(options)
    )


def run_batch(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run ingestion, preparation, training and evaluation end to end."""
    return batch_run.run_batch_pipeline(
        spread(_read_capture_files(spark, options)),
        options.output,
        _build_settings(options),
    )


def score_uploads(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score uploaded CSV files and export the results."""
    uploads = spread(read_table(spark, options.data, "uploads"))
    return scoring.summarize_uploads(
        scoring.score_uploads(uploads, _detectors(spark, options), options.output)
    )


def score_batches(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score JSON batch requests."""
    requests = spread(read_table(spark, options.data, "score_requests"))
    results = scoring.score_batches(
        requests, _detectors(spark, options), options.output
    )
    return results.groupBy("status", "final_decision").count()


def retrain(spark: SparkSession, options: Namespace) -> DataFrame:
    """Process each day in order and retrain the forest after significant drift."""
    return retraining.retrain_on_drift(_read_flows(spark, options), options.output)


def run_lifecycle(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest data, train, tune and register models, and generate flow alerts with explanations."""
    capture_files = spread(read_table(spark, options.data, "capture_files"))
    alerts = lifecycle.run_lifecycle(
        capture_files, stream_table(spark, options.data, "flows"), options.output
    )
    return alerts.groupBy("model_version", "severity").count()


def stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Start or resume a streaming job."""
    job_type, tables, dependency_factories = _STREAMING_JOBS[options.job]
    limits = _get_limit_args(job_type, _dataclass_from_options(MonitorLimits, options))
    job = job_type(
        spark,
        options.output,
        *(factory(spark, options) for factory in dependency_factories),
        *limits,
    )
    if job_type is CaptureIngest:
        streams = [_read_capture_files(spark, options, streaming=True)]
    else:
        streams = [
            stream_table(spark, options.data, name, options.files_per_batch)
            for name in tables
        ]
    if _baseline in dependency_factories:
        streams = [flows.where(~on_days(options.train_days)) for flows in streams]
    job.start(*streams, every=options.every).awaitTermination()
    return job.result()


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a built-in query and write it to ``result``, alongside any models, reports and stores."""
    with setting(spark, OUTPUT_SETTING, options.output):
        available_queries()[options.name](spark, options.data).write.parquet(
            f"{options.output}/result"
        )
    return spark.read.parquet(f"{options.output}/result")


def _days(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    arguments = {
        "--data": {
            "required": True,
            "help": "folder with one <table>.parquet per input table",
        },
        "--output": {"required": True, "help": "folder for what the job writes"},
        "--models": {"help": "folder of saved detectors (default: --data)"},
        "--csv-files": {
            "action": "store_true",
            "help": "--data is a folder of capture CSV files",
        },
        "--curated": {"action": "store_true", "help": "--data is the output of ingest"},
        "--train-days": {
            "type": _days,
            "default": DEFAULTS.train_days,
            "metavar": "DAY,DAY",
        },
        "--test-days": {
            "type": _days,
            "default": DEFAULTS.test_days,
            "metavar": "DAY,DAY",
        },
        "--forest-trees": {"type": int, "default": DEFAULTS.forest_trees},
        "--isolation-trees": {"type": int, "default": DEFAULTS.isolation_trees},
        "--contamination": {"type": float, "default": DEFAULTS.contamination},
        "--seed": {"type": int, "default": DEFAULTS.seed},
        "--every": {
            "help": "keep running at an interval such as '30 seconds' (default: catch up and stop)"
        },
        "--files-per-batch": {"type": int, "help": "limit the size of a micro-batch"},
        "job": {"choices": list(_STREAMING_JOBS)},
        "name": {
            "choices": sorted(available_queries()),
            "metavar": "NAME",
            "help": "one of %(choices)s",
        },
    }
    limit_args = {
        f"--{field.name.replace('_', '-')}": field for field in fields(MonitorLimits)
    }
    arguments |= {
        name: {"type": field.type, "default": field.default}
        for name, field in limit_args.items()
    }
    day_args = ["--train-days", "--test-days"]
    model_args = ["--forest-trees", "--isolation-trees", "--contamination", "--seed"]
    commands = {
        ingest: ["--csv-files"],
        prepare: [*day_args, "--curated"],
        train: [*day_args, "--curated", *model_args],
        evaluate: [*day_args, "--curated", "--models"],
        run_batch: [*day_args, "--csv-files", *model_args],
        score_uploads: ["--models"],
        score_batches: ["--models"],
        retrain: [],
        run_lifecycle: [],
        stream: [
            "job",
            "--models",
            "--csv-files",
            "--train-days",
            "--every",
            "--files-per-batch",
            *limit_args,
        ],
        query: ["name"],
    }
    parser = argparse.ArgumentParser(
        prog="flowwarden", description="Flow analytics and intrusion detection."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arg_names in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in ["--data", "--output", *arg_names]:
            subparser.add_argument(name, **arguments[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its summary."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowwarden").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options).show()
