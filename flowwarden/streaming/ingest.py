"""Continuous ingestion of capture files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.operators.cleaning import with_binary_labels
from flowwarden.runtime import spread
from flowwarden.schema import HEADER_NAMES
from flowwarden.sources.captures import CuratedFlows
from flowwarden.streaming.base import StreamJob


class CaptureIngest(StreamJob):
    """Upserts incoming capture files into the ``curated`` table, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feature_headers: Sequence[str] = HEADER_NAMES,
    ):
        super().__init__(spark, folder)
        self.curated = CuratedFlows(spark, folder, feature_headers)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.curated.upsert(spread(batch_df))

    def result(self) -> DataFrame:
        per_file = with_binary_labels(self.curated.read()).groupBy(
            "file_name", "file_id"
        )
        return per_file.agg(
            F.count("*").alias("n_rows"), F.count_if("is_attack").alias("n_attacks")
        )
