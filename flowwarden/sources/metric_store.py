"""Evaluation metric history, stored as append-only JSON Lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.clock import iso_time
from flowwarden.functions.text import parse_json_object, json_number, json_text
from flowwarden.operators.ordered import newest, with_rank, with_running_values
from flowwarden.runtime import create_local_df
from flowwarden.sources.storage import AppendOnlyTable, SnapshotTable

_HISTORY_ORDER = ("reported_at", "report_id")


def parse_reports(reports: DataFrame) -> DataFrame:
    """Parse report bodies into ``members``, dropping any that are not JSON objects. Does not deduplicate."""
    # Using explode parses the body once; filtering on a parsed column would parse it again.
    members = F.explode(
        F.array_compact(F.array(parse_json_object(reports, "json_body")))
    )
    return reports.select(
        "report_id",
        "reported_at",
        F.coalesce("reporter", F.lit("")).alias("reporter"),
        members.alias("members"),
    )


def metric_value(name: str) -> Column:
    """Return the named JSON field if it is a number, otherwise null."""
    return json_number(F.col("members")[name])


def model_name() -> Column:
    """Return the JSON field "model" if it is a string, otherwise null."""
    return json_text(F.col("members")["model"])


def compute_metric_trend(
    parsed_df: DataFrame, metric: str, reporter: str | None = None
) -> DataFrame:
    """Return a metric's history per reporter, with the change between consecutive reports."""
    if reporter is not None:
        parsed_df = parsed_df.where(F.col("reporter") == reporter)
    metric_df = parsed_df.select(
        "report_id", "reporter", "reported_at", metric_value(metric).alias("value")
    )
    value = F.col("value")
    metric_df = metric_df.where(value.isNotNull()).distinct()
    trend_df = with_running_values(
        metric_df,
        ["reporter"],
        _HISTORY_ORDER,
        number="step_no",
        previous={"before": value},
    )
    return trend_df.select(
        "report_id",
        "reporter",
        "reported_at",
        "step_no",
        value.alias(metric),
        (value - F.col("before")).alias(f"{metric}_change"),
    )


def get_latest_reports(parsed_df: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` reports, numbered chronologically from 1 in ``step_no``."""
    latest_df = newest(parsed_df, [], *_HISTORY_ORDER, limit).drop("position")
    return with_rank(latest_df, *_HISTORY_ORDER, name="step_no")


class MetricStore:
    """Metric records with a UTC ``timestamp``, a ``source`` and the reported ``members``, partitioned by ``day``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        schema = "report_id bigint, timestamp string, source string, members map<string, variant>, day date"
        self._records = AppendOnlyTable(
            spark, f"{base_dir}/records", schema, "json", partition_by=["day"]
        )
        self._clearings = SnapshotTable(spark, f"{base_dir}/cleared")

    def append(self, reports: DataFrame) -> None:
        """Append reports that are not already stored, dropping JSON string fields other than "model".

        Duplicates of a report share its timestamp, so only the incoming day partitions are checked.
        """
        if self._records.newest() is not None:
            days = [
                day
                for (day,) in reports.select(F.to_date("reported_at"))
                .distinct()
                .collect()
            ]
            reports = reports.join(
                self.records().where(F.col("day").isin(days)), "report_id", "left_anti"
            )
        members = F.map_filter(
            "members", lambda name, value: (name == "model") | json_text(value).isNull()
        )
        records = parse_reports(reports.distinct()).select(
            "report_id",
            iso_time("reported_at").alias("timestamp"),
            F.col("reporter").alias("source"),
            members.alias("members"),
            F.to_date("reported_at").alias("day"),
        )
        self._records.append(records.hint("rebalance", "day"))

    def records(self) -> DataFrame:
        """Return all records appended since the store was last cleared, with their ``load`` number."""
        last_cleared_load = self._clearings.newest()
        records = self._records.read()
        return (
            records
            if last_cleared_load is None
            else records.where(f"load > {last_cleared_load}")
        )

    def reports(self) -> DataFrame:
        """Return the records in the schema expected by :func:`compute_metric_trend` and :func:`get_latest_reports`."""
        return self.records().select(
            "report_id",
            F.substring("timestamp", 1, 19).cast("timestamp_ntz").alias("reported_at"),
            F.col("source").alias("reporter"),
            "members",
        )

    def numbers(self) -> DataFrame:
        """Return one row per record and numeric JSON field."""
        return (
            self.records()
            .withColumn("model_name", model_name())
            .select("*", F.explode("members").alias("metric", "value"))
            .select(
                "report_id",
                "metric",
                F.col("timestamp").alias("recorded_at"),
                F.col("source").alias("reporter"),
                "model_name",
                json_number(F.col("value")).alias("metric_value"),
            )
            .where(F.col("metric_value").isNotNull())
        )

    def clear(self) -> None:
        """Soft-delete all records. The files remain until a retention policy removes them."""
        if (load := self._records.newest()) is not None:
            self._clearings.publish(
                create_local_df(self.spark, [(load,)], "through_load bigint"), load
            )
