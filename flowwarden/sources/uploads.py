"""Parse uploaded CSV files using each file's own header; columns may be missing, extra or reordered."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.numbers import all_finite
from flowwarden.functions.text import (
    explode_data_lines,
    fingerprint,
    header_names,
    is_decimal_list,
)
from flowwarden.functions.vectors import name_array
from flowwarden.schema import HEADER_NAMES


def check_columns(
    uploads: DataFrame, feature_headers: Sequence[str] = HEADER_NAMES
) -> DataFrame:
    """Compare each upload's columns with the model's features, by name and by fingerprint."""
    expected_cols = name_array(feature_headers)
    missing_cols = F.array_except(expected_cols, "names")
    extra_cols = F.filter("names", lambda name: ~F.array_contains(expected_cols, name))
    return uploads.select("upload_id", header_names("csv_text").alias("names")).select(
        "upload_id",
        F.size(missing_cols).alias("n_missing"),
        F.slice(missing_cols, 1, 10).alias("first_missing"),
        F.size(extra_cols).alias("n_extra"),
        fingerprint(F.col("names")).alias("fingerprint"),
        (fingerprint(F.col("names")) == fingerprint(expected_cols)).alias(
            "is_compatible"
        ),
    )


def _column_index(name: Column) -> Column:
    return F.array_position("names", name).cast("int") - 1


def parse_upload_lines(
    uploads: DataFrame, feature_headers: Sequence[str] = HEADER_NAMES
) -> DataFrame:
    """Return one row per data line with the header ``names``, raw ``fields`` and model ``features``.

    Missing features default to 0. ``features`` is null if the field count does not match the
    header or a feature is not a finite decimal number.
    """
    column_indices = F.transform(name_array(feature_headers), _column_index)
    indexed_df = uploads.withColumn("names", header_names("csv_text")).withColumn(
        "columns", column_indices
    )
    raw_values = F.transform(
        "columns", lambda i: F.coalesce(F.get("fields", i), F.lit("0"))
    )
    is_parseable = (F.size("fields") == F.size("names")) & is_decimal_list(
        F.array_join("texts", ",")
    )
    return (
        explode_data_lines(indexed_df, "upload_id", "names", "columns")
        .withColumn("fields", F.split("line", ","))
        .withColumn("texts", raw_values)
        .withColumn(
            "values", F.when(is_parseable, F.col("texts").try_cast("array<double>"))
        )
        .withColumn("features", F.when(all_finite("values"), F.col("values")))
        .select("upload_id", "line_no", "names", "fields", "features")
    )


def with_original_columns(
    lines: DataFrame, feature_headers: Sequence[str] = HEADER_NAMES
) -> DataFrame:
    """Expand ``names`` and ``fields`` into columns of raw values, using one schema for all uploads.

    Each feature column is named after its header; non-feature columns and any extra fields
    are serialized as JSON in ``other_columns``.
    """
    expected_cols = name_array(feature_headers)
    raw_values = F.transform(
        expected_cols, lambda name: F.get("fields", _column_index(name))
    )
    cells = F.arrays_zip(F.col("names").alias("column"), F.col("fields").alias("value"))
    extra_cells = F.filter(
        cells,
        lambda cell: ~F.array_contains(expected_cols, cell.column).eqNullSafe(True),
    )
    passthrough_cols = lines.drop("names", "fields").columns
    return (
        lines.select(
            *passthrough_cols,
            raw_values.alias("texts"),
            F.to_json(extra_cells).alias("others"),
        )
        .selectExpr(
            *passthrough_cols,
            *(f"get(texts, {i})" for i in range(len(feature_headers))),
            "others",
        )
        .toDF(*passthrough_cols, *feature_headers, "other_columns")
    )
