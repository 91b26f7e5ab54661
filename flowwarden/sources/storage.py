"""Storage layout for the tables that jobs write.

Nothing is overwritten. Each write goes to a hidden staging directory that is renamed to
``load=N`` or ``version=N`` when complete. Readers therefore never see partial writes, and a
micro-batch replayed after a crash skips the write if its directory already exists. Like
Structured Streaming checkpoints, this requires a file system with atomic renames.
"""

import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowwarden.runtime import create_local_df

N_BUCKETS = 32
RETAINED_VERSIONS = 3

_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark can read."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def bucket_of(key: str) -> Column:
    """Return the ``StateTable`` hash bucket for a key column."""
    return F.pmod(F.hash(key), F.lit(N_BUCKETS))


class _NumberedPartitionTable:
    """Base class for tables stored in partition directories named ``<prefix>=<number>``."""

    prefix: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self.partition_by = partition_by

    def newest(self, before: int | None = None) -> int | None:
        """Return the highest commit ID, optionally below ``before``, or None if there is none."""
        if before and exists(self.spark, self.folder(before - 1)):
            return before - 1
        file_system, pattern = _get_filesystem_and_path(self.spark, self.folder("*"))
        dir_names = [
            status.getPath().getName()
            for status in file_system.globStatus(pattern) or []
        ]
        commit_ids = [int(name.partition("=")[2]) for name in dir_names]
        return max(
            (n for n in commit_ids if before is None or n < before), default=None
        )

    def folder(self, commit_id: int | str) -> str:
        """Return the directory path for a commit."""
        return f"{self.path}/{self.prefix}={commit_id}"

    def _commit(self, df: DataFrame, commit_id: int | None) -> int:
        if commit_id is None:
            latest_id = self.newest()
            commit_id = 0 if latest_id is None else latest_id + 1
        file_system, target = _get_filesystem_and_path(
            self.spark, self.folder(commit_id)
        )
        if not file_system.exists(target):
            staging_dir = f"{self.path}/_staging-{uuid.uuid4().hex}"
            writer = df.write.format(self.file_format).partitionBy(*self.partition_by)
            writer.options(**_FORMAT_OPTIONS.get(self.file_format, {})).save(
                staging_dir
            )
            source = _get_filesystem_and_path(self.spark, staging_dir)[1]
            if file_system.exists(target) or not file_system.rename(source, target):
                raise OSError(
                    f"could not commit {self.folder(commit_id)}; is another writer active?"
                )
        return commit_id

    def _scan(
        self, path: str | list[str], schema: StructType | str | None, **options: str
    ) -> DataFrame:
        reader = self.spark.read.options(
            **_FORMAT_OPTIONS.get(self.file_format, {}), **options
        )
        return reader.load(path, self.file_format, schema)


class SnapshotTable(_NumberedPartitionTable):
    """A table written as full snapshots; the latest ``version=N`` directory holds the current data."""

    prefix = "version"

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the given version (by default the next one) and read it back."""
        stored_df = self._scan(self.folder(self._commit(df, version)), df.schema)
        return stored_df.select(*df.columns) if self.partition_by else stored_df

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally below version ``before``.

        If there is none, return an empty DataFrame, or raise ``FileNotFoundError`` if no schema is set.
        """
        version = self.newest(before)
        if version is None:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been published in {self.path}")
            return create_local_df(self.spark, [], self.schema)
        return self._scan(self.folder(version), self.schema)


class StateTable(_NumberedPartitionTable):
    """A streaming state table bucketed by ``key``; each micro-batch replaces only the affected buckets.

    Each bucket is read from the latest version that contains it. Of the versions written by this
    instance, only the latest ``RETAINED_VERSIONS`` per bucket are retained.
    """

    prefix = "version"

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str | None = None
    ):
        super().__init__(spark, path, schema, partition_by=["bucket"])
        self.bucket = bucket_of(key) if key else F.lit(0)
        self._written = defaultdict(list)

    def publish(self, df: DataFrame, version: int) -> DataFrame:
        """Replace the buckets for which ``df`` has rows and read back the stored version."""
        is_new = not exists(self.spark, self.folder(version))
        self._commit(
            df.withColumn("bucket", self.bucket).hint("rebalance", "bucket"), version
        )
        for _, bucket in self._folders(version) if is_new else ():
            self._written[bucket].append(version)
            if len(self._written[bucket]) > RETAINED_VERSIONS:
                self._remove(self._written[bucket].pop(0), bucket)
        return self._scan(self.folder(version), self.schema).drop("bucket")

    def read(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the latest state of all or selected buckets, optionally below version ``before``."""
        latest_versions = {
            bucket: version
            for version, bucket in self._folders("*")
            if before is None or version < before
        }
        paths = [
            f"{self.folder(latest_versions[b])}/bucket={b}"
            for b in latest_versions
            if buckets is None or b in buckets
        ]
        return (
            self._scan(paths, self.schema)
            if paths
            else create_local_df(self.spark, [], self.schema)
        )

    def _folders(self, version: int | str) -> list[tuple[int, int]]:
        file_system, pattern = _get_filesystem_and_path(
            self.spark, f"{self.folder(version)}/bucket=*"
        )
        paths = (
            status.getPath().toString()
            for status in file_system.globStatus(pattern) or []
        )
        return sorted(
            tuple(int(name.partition("=")[2]) for name in path.split("/")[-2:])
            for path in paths
        )

    def _remove(self, version: int, bucket: int) -> None:
        is_last_bucket = len(self._folders(version)) == 1
        file_system, target = _get_filesystem_and_path(
            self.spark,
            self.folder(version) + ("" if is_last_bucket else f"/bucket={bucket}"),
        )
        file_system.delete(target, True)


class AppendOnlyTable(_NumberedPartitionTable):
    """An append-only table, read as the union of its ``load=N`` directories."""

    prefix = "load"

    def append(self, df: DataFrame, load: int | None = None) -> int:
        """Append ``df`` as the given load (by default the next one) and return the load number."""
        return self._commit(df, load)

    def read_loads(self, *loads: int) -> DataFrame:
        """Read the given loads, including the ``load`` column, without listing other directories."""
        return self._read([self.folder(load) for load in loads])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all loads, or those below ``before``, including the ``load`` column; a missing table reads as empty."""
        df = self._read([] if self.newest(before) is None else [self.path])
        return df if before is None else df.where(df["load"] < before)

    def _read(self, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, load bigint"
        return (
            self._scan(paths, schema, basePath=self.path)
            if paths
            else create_local_df(self.spark, [], schema)
        )


def write_report(
    report: DataFrame, path: str, formats: Sequence[str] = ("csv",)
) -> DataFrame:
    """Publish a small report as one file per format and return the stored Parquet copy."""
    spark = report.sparkSession
    stored_df = SnapshotTable(spark, f"{path}/parquet").publish(report.repartition(1))
    csv_df = stored_df.selectExpr(
        *(
            f"to_json({name}) AS {name}" if dtype.startswith("array") else name
            for name, dtype in stored_df.dtypes
        )
    )
    for file_format in formats:
        table = SnapshotTable(spark, f"{path}/{file_format}", file_format=file_format)
        table.publish(csv_df if file_format == "csv" else stored_df)
    return stored_df
