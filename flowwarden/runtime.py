"""Session helpers: shared scratch space, checkpointing and size-checked broadcasts."""

import atexit
import math
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_BYTES = 64 * 1024 * 1024
OUTPUT_SETTING = "spark.flowwarden.output.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Whole-stage codegen over 78 feature columns produces a method that is very slow for the JVM to compile.
    "spark.sql.codegen.maxFields": "60",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state holds every ID seen, so keep it on disk and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "flowwarden") -> SparkSession:
    """Get or create a session with the project defaults; master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, visible to every executor.

    Only a local session may leave the setting out; it then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or posixpath.normpath(urlsplit(configured_dir).path) not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="flowwarden-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def get_output_dir(spark: SparkSession, purpose: str) -> str:
    """Return the directory for models, reports or stores: under ``OUTPUT_SETTING`` if set, else a scratch path."""
    output_root = spark.conf.get(OUTPUT_SETTING, None)
    return (
        f"{output_root}/{purpose}" if output_root else new_scratch_dir(spark, purpose)
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once into a reliable checkpoint, which survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def release_shuffles(frame: DataFrame) -> None:
    """Delete a computed DataFrame's shuffle files without waiting for garbage collection."""
    frame.rdd.cleanShuffleDependencies(blocking=True)


def materialize_and_release(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and delete its shuffle files."""
    checkpointed_df = materialize(frame)
    release_shuffles(frame)
    return checkpointed_df


def materialize_and_count(frame: DataFrame, *conditions: Column) -> tuple:
    """Return the materialized DataFrame, its row count, and the number of rows matching each condition."""
    observation = Observation()
    counts = (
        F.count_if(condition).alias(f"n_{i}")
        for i, condition in enumerate([F.lit(True), *conditions])
    )
    return materialize(frame.observe(observation, *counts)), *observation.get.values()


def n_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def n_tasks(spark: SparkSession) -> int:
    """Return the task count for a large stage: the configured shuffle partitions, at least one per core."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "1")), n_cores(spark))


def fits_broadcast(rows: int, row_bytes: int = 64) -> bool:
    """Return whether a table with this row count is within the broadcast size limit."""
    return rows * row_bytes <= BROADCAST_BYTES


def broadcast_if_small(frame: DataFrame, rows: int, row_bytes: int = 64) -> DataFrame:
    """Add a broadcast hint to ``frame`` if its estimated size is within the limit."""
    return F.broadcast(frame) if fits_broadcast(rows, row_bytes) else frame


def splits_per_core(scan_df: DataFrame) -> float:
    """Return the number of input partitions per core; 1 or less indicates a small input."""
    return scan_df.select().rdd.getNumPartitions() / n_cores(scan_df.sparkSession)


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work; leave large scans unchanged."""
    return (
        scan_df.repartition(n_cores(scan_df.sparkSession))
        if splits_per_core(scan_df) < 1
        else scan_df
    )


def repartition_by_row_count(frame: DataFrame, max_rows: int) -> DataFrame:
    """Repartition evenly if any partition exceeds ``max_rows``.

    The new partition count is a multiple of the core count, with at most about ``max_rows`` rows each.
    """
    partition_sizes = (
        frame.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    total_rows, largest_size = (
        partition_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    cores = n_cores(frame.sparkSession)
    return (
        frame.repartition(cores * math.ceil(total_rows / max_rows / cores))
        if largest_size > max_rows
        else frame
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few tuples, such as fitted parameters or a parameter grid."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable, at_once: int = 4) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
