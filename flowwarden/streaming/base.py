"""Shared components for streaming jobs: the base class, per-sensor windows and sensor resets.

The jobs process every row regardless of lateness, so they set no watermark. Deduplication and
stream-stream joins use Spark's state store. Per-sensor state is stored in bucketed tables, and a
micro-batch rewrites only the affected buckets. Every write is versioned by micro-batch ID, which
makes replays after a failure idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowwarden.operators.joins import lookup_join
from flowwarden.operators.ordered import newest
from flowwarden.runtime import n_cores, setting
from flowwarden.sources.storage import AppendOnlyTable, StateTable, bucket_of


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables in one folder."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`store`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch.

        Evaluating a stateful query's batch commits its state, so it must be evaluated exactly once.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or with ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        # State store partitions are never coalesced, so default to one shuffle partition per core.
        conf_key = "spark.sql.shuffle.partitions"
        with setting(
            self.spark,
            conf_key,
            self.spark.conf.get(conf_key, None) or n_cores(self.spark),
        ):
            return writer.foreachBatch(self.store).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()


def get_affected_buckets(df: DataFrame) -> set[int]:
    """Return the bucket IDs of the sensors in ``df``."""
    return {
        bucket for (bucket,) in df.select(bucket_of("sensor_id")).distinct().collect()
    }


class SensorResets(AppendOnlyTable):
    """Log of requests to discard a sensor's data through a given micro-batch, e.g. after retraining."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "sensor_id bigint, through_batch bigint")

    def request(self, state: StateTable, sensor_ids: Collection[int] | None) -> None:
        """Record a reset of the given sensors (all if ``None``) as of the latest version of ``state``."""
        if (batch_id := state.newest()) is None:
            return
        sensors = state.read().select("sensor_id").distinct()
        if sensor_ids is not None:
            sensors = sensors.where(F.col("sensor_id").isin(*sensor_ids))
        self.append(sensors.withColumn("through_batch", F.lit(batch_id).cast("bigint")))

    def surviving(self, df: DataFrame, batch_column: str, id_column: str) -> DataFrame:
        """Return the rows ingested after their sensor's last reset."""
        if self.newest() is None:
            return df
        latest_resets = (
            self.read()
            .groupBy("sensor_id")
            .agg(F.max("through_batch").alias("through_batch"))
        )
        return (
            lookup_join(df, latest_resets, ["sensor_id"], id_column, "left")
            .where(F.col(batch_column) > F.coalesce("through_batch", F.lit(-1)))
            .select(*df.columns)
        )


class SensorWindows:
    """Stores each sensor's latest ``size`` rows by timestamp and then ID, with a 1-based ``position``.

    The latest N of the stored and incoming rows are also the latest N overall, so late and
    redelivered rows need no state beyond the window itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        time_column: str,
        id_column: str,
        size: int,
    ):
        self.time = time_column
        self.identity = id_column
        self.size = size
        self.resets = SensorResets(spark, f"{folder}/resets")
        self._rows = StateTable(
            spark,
            f"{folder}/newest",
            f"{schema}, batch_id bigint, position int",
            "sensor_id",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge a micro-batch into the windows and return the windows in the affected buckets."""
        df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if batch_id > 0:
            df = df.unionByName(
                self.read(batch_id, get_affected_buckets(batch_df)).drop("position")
            )
        return self._rows.publish(
            newest(df, ["sensor_id"], self.time, self.identity, self.size), batch_id
        )

    def read(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Return the stored rows ingested after their sensor's last reset."""
        return self.resets.surviving(
            self._rows.read(before, buckets), "batch_id", self.identity
        )

    def reset(self, sensor_ids: Collection[int] | None = None) -> None:
        """Clear the windows of the given sensors (default: all). Safe to call while the stream is running."""
        self.resets.request(self._rows, sensor_ids)
