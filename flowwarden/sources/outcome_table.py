"""An incrementally updated table with one row per detection and its current ground truth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.decisions import ensemble_or_flag
from flowwarden.functions.labels import class_name
from flowwarden.functions.measures import confusion_conditions
from flowwarden.operators.detections import valid_detections
from flowwarden.operators.feedback import is_definite_verdict, latest_verdict
from flowwarden.operators.joins import prefilter_by_keys
from flowwarden.schema import ATTACK
from flowwarden.sources.storage import AppendOnlyTable


def _get_latest_verdicts(verdicts: DataFrame, output_col: str) -> DataFrame:
    return verdicts.groupBy("detection_id").agg(latest_verdict().alias(output_col))


class OutcomeTable:
    """A merge-on-read table of detection outcomes; each load writes only new or changed rows.

    Data can therefore arrive in any batches and order, including verdicts before their detections.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._decisions = AppendOnlyTable(
            spark, f"{base_dir}/decisions", "detection_id bigint, decision string"
        )
        self._truths = AppendOnlyTable(
            spark,
            f"{base_dir}/truths",
            "detection_id bigint, labelled_at timestamp_ntz, verdict_id bigint, verdict string",
        )

    def add_detections(self, detections: DataFrame) -> None:
        """Insert valid detections that are not already stored."""
        decisions = valid_detections(detections).select(
            "detection_id", class_name(ensemble_or_flag()).alias("decision")
        )
        existing_df = prefilter_by_keys(
            self._decisions.read(), detections, "detection_id"
        )
        self._decisions.append(decisions.join(existing_df, "detection_id", "left_anti"))

    def upsert_verdicts(self, verdicts: DataFrame) -> None:
        """Upsert each detection's latest definite verdict if it is newer than the stored one."""
        existing_df = prefilter_by_keys(self._truths.read(), verdicts, "detection_id")
        updates_df = (
            _get_latest_verdicts(verdicts.where(is_definite_verdict()), "offered")
            .join(_get_latest_verdicts(existing_df, "stored"), "detection_id", "left")
            .where("stored IS NULL OR offered > stored")
        )
        self._truths.append(updates_df.select("detection_id", "offered.*"))

    def read(self) -> DataFrame:
        """Return every detection with its ground truth and outcome: TP, FP, FN, TN or PENDING."""
        ground_truth = F.col("latest.verdict")
        conditions = confusion_conditions(
            ground_truth == ATTACK, F.col("decision") == ATTACK
        )
        outcome = F.coalesce(
            *(F.when(condition, name.upper()) for name, condition in conditions.items())
        )
        return (
            self._decisions.read()
            .join(
                _get_latest_verdicts(self._truths.read(), "latest"),
                "detection_id",
                "left",
            )
            .select(
                "detection_id",
                "decision",
                "latest.verdict_id",
                ground_truth.alias("truth"),
                F.coalesce(outcome, F.lit("PENDING")).alias("outcome"),
            )
        )
