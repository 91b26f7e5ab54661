"""Batch and streaming readers for the input tables in a data directory, using explicit schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from flowwarden.errors import MissingColumnsError
from flowwarden.schema import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, verify: bool = False
) -> DataFrame:
    """Read a table in batch mode. Missing columns read as null, or raise an error if ``verify`` is set."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    if verify:
        require_columns(spark.read.parquet(table_path(data_dir, name)), df.columns)
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, picking up files as they are added."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts only directories and glob patterns; this glob also matches a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that ``df`` lacks."""
    existing_cols = set(df.columns)
    if missing_cols := [name for name in required_cols if name not in existing_cols]:
        raise MissingColumnsError(
            f"{len(missing_cols)} required column(s) missing: {missing_cols}"
        )
