"""Synthetic test data builders and assertion helpers."""

import importlib
import importlib.util
import math
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from flowwarden.cli import available_queries
from flowwarden.runtime import create_local_df
from flowwarden.schema import FEATURES, TABLES

NAN, INF = math.nan, math.inf
QUERIES = available_queries()


@contextmanager
def configured(spark, settings: dict[str, str]):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def timestamp_at(minutes: float) -> datetime:
    return datetime(2025, 3, 9) + timedelta(minutes=minutes)


def table(spark, table_name: str, rows):
    return create_local_df(spark, rows, TABLES[table_name])


def flow(
    flow_id: int,
    day: str = "Monday",
    label: str | None = "BENIGN",
    sensor: int = 1,
    **features,
):
    """Build a flow row, defaulting unspecified features to 0."""
    values = [features.get(name, 0.0) for name in FEATURES]
    return (
        flow_id,
        sensor,
        f"{day}-test.csv",
        day,
        timestamp_at(flow_id),
        *values,
        label,
    )


def create_flows_from_vectors(spark, feature_matrix, attack_labels, first_id: int = 0):
    """Create a DataFrame of cleaned flows from feature vectors of any dimension."""
    rows = [
        (first_id + i, bool(is_attack), list(vector))
        for i, (vector, is_attack) in enumerate(zip(feature_matrix, attack_labels))
    ]
    return create_local_df(
        spark, rows, "flow_id bigint, is_attack boolean, features array<double>"
    )


def clean_with_pandas(data_dir: str, days) -> pd.DataFrame:
    flows = (
        pd.read_parquet(f"{data_dir}/flows.parquet").set_index("flow_id").sort_index()
    )
    is_valid = np.isfinite(flows[list(FEATURES)]).all(axis=1) & flows.label.notna()
    return flows[is_valid & flows.capture_day.isin(days)]


def pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(((points - query) ** 2).sum(axis=1)) for query in queries])


def pairwise_auc(scores, is_attack) -> float:
    scores = np.asarray(scores)
    is_attack = np.asarray(is_attack)
    return (np.sign(scores[is_attack, None] - scores[~is_attack]).mean() + 1) / 2


def get_reference_sql(query_name: str) -> str | None:
    module_name = QUERIES[query_name].__module__ + "_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query_name.upper(), None
    )


def _values_match(found, expected) -> bool:
    if isinstance(expected, list | tuple) and found is not None:
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return found == expected


def assert_rows(df, expected) -> None:
    """Assert that rows match in any order. Rows must differ in a value other than a double, array or null."""

    def sort_key(row):
        return repr(
            [value for value in row if not isinstance(value, float | list | None)]
        )

    found = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(found, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, query_name: str, data_dir) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        expected = connection.sql(get_reference_sql(query_name))
        assert df.columns == expected.columns
        assert_rows(df, expected.fetchall())


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def executed_plans(spark):
    """Capture the physical plans of all queries run in the block, including checkpoints, writes and micro-batches."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_execution_id = get_last_execution_id()
    yield plans
    executions = map(
        status_store.execution,
        range(previous_execution_id + 1, get_last_execution_id() + 1),
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    """Return the size in bytes of each of the session's shuffle files on disk."""
    disk_block_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = disk_block_manager.localDirsString()
    sizes = {}
    for path in (
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes
