"""The inputs that several queries share."""

import functools
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flowwarden.errors import EmptyInputError
from flowwarden.functions.decisions import has_valid_scores
from flowwarden.operators.cleaning import (
    clean_flows,
    with_binary_labels,
    prepare_working_set,
)
from flowwarden.runtime import create_local_df
from flowwarden.sources.tables import read_table

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]


def read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uncleaned flows."""
    return read_table(spark, data_dir, "flows")


def read_clean_flows(
    spark: SparkSession, data_dir: str, days: Sequence[str] | None = None
) -> DataFrame:
    """The clean flows of some or all days, for several passes or heavy work on their features."""
    return prepare_working_set(read_flows(spark, data_dir), days)


def scan_clean_flows(
    spark: SparkSession, data_dir: str, days: Sequence[str] | None = None
) -> DataFrame:
    """The clean flows of some or all days, for a single light pass."""
    return clean_flows(read_flows(spark, data_dir), days)


def read_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled backtest rows with usable scores."""
    return with_binary_labels(
        read_table(spark, data_dir, "backtest_scores").where(has_valid_scores())
    )


def empty_without_clean_flows(schema: str) -> Callable[[Query], Query]:
    """Let a query that fits a model return no rows when cleaning leaves no flow at all.

    A table with usable flows but an empty split still fails: that points to wrong settings.
    """

    def decorate(query: Query) -> Query:
        @functools.wraps(query)
        def run(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except EmptyInputError:
                if not scan_clean_flows(spark, data_dir).isEmpty():
                    raise
                log.warning(
                    "%s: cleaning leaves no flows in %s", query.__name__, data_dir
                )
                return create_local_df(spark, [], schema)

        return run

    return decorate
