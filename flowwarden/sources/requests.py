"""Parse and validate JSON scoring requests. An invalid flow gets an error status without affecting other flows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.numbers import all_finite, is_infinite, is_missing
from flowwarden.functions.text import has_non_numeric, json_list, parse_json_object
from flowwarden.functions.vectors import name_array
from flowwarden.schema import FEATURES, HEADER_NAMES

MAX_BATCH_FLOWS = 1000
BATCH_LEVEL_INDEX = -1


def _with_values(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("values", F.col("texts").try_cast("array<double>"))


def _has_wrong_length() -> Column:
    return ~F.array_size("texts").eqNullSafe(len(FEATURES))


def _validate_vectors(vectors: DataFrame, request_error: Column) -> DataFrame:
    """Validate ``texts`` and replace it with ``status`` and ``features`` (null unless the status is "ok")."""
    vector_status = (
        F.when(_has_wrong_length(), "wrong_length")
        .when(
            F.exists("texts", F.isnull) | has_non_numeric("texts", "values"),
            "non_numeric",
        )
        .when(~all_finite("values"), "not_finite")
        .otherwise("ok")
    )
    return (
        _with_values(vectors)
        .withColumn("status", F.coalesce(request_error, vector_status))
        .withColumn("features", F.when(F.col("status") == "ok", F.col("values")))
        .drop("texts", "values")
    )


def parse_single_requests(
    requests: DataFrame, feature_headers: Sequence[str] = HEADER_NAMES
) -> DataFrame:
    """Parse single-flow requests, positional or keyed by name, into ``status`` and ``features``."""
    members = F.col("members")
    names = name_array(feature_headers)
    is_positional = F.map_contains_key(members, "features")
    named_values = F.transform(
        names, lambda name: F.try_variant_get(members[name], "$", "string")
    )
    has_missing_features = ~is_positional & (
        F.size(F.array_except(names, F.map_keys(members))) > 0
    )
    error = F.when(members.isNull() | (F.size(members) == 0), "bad_body")
    vectors = (
        requests.where("request_kind = 'single'")
        .withColumn("members", parse_json_object(requests, "json_body"))
        .withColumn(
            "texts",
            F.when(is_positional, json_list(members["features"], "string")).otherwise(
                named_values
            ),
        )
    )
    return _validate_vectors(
        vectors, error.when(has_missing_features, "missing_features")
    ).drop("members")


def _explode_batches(requests: DataFrame, max_flows: int | None = None) -> DataFrame:
    """Explode each batch into one row per flow; an invalid batch yields a single row with ``fault`` set."""
    batch_size = F.coalesce(F.array_size("flows"), F.lit(0))
    error = F.when(batch_size == 0, "bad_body")
    if max_flows is not None:
        error = error.when(batch_size > max_flows, "too_large")
    exploded_flows = F.posexplode_outer(F.when(error.isNull(), F.col("flows")))
    return (
        requests.where("request_kind = 'batch'")
        .withColumn(
            "flows",
            json_list(
                parse_json_object(requests, "json_body")["flows"], "array<string>"
            ),
        )
        .select("request_id", error.alias("fault"), "flows")
        .select("request_id", "fault", exploded_flows.alias("flow_index", "texts"))
        .fillna(BATCH_LEVEL_INDEX, ["flow_index"])
    )


def parse_batch_requests(requests: DataFrame) -> DataFrame:
    """Parse batch requests into one row per flow, with ``flow_index``, ``status`` and ``features``.

    Redelivered requests are kept because it is cheaper to deduplicate the narrower results downstream.
    """
    return _validate_vectors(_explode_batches(requests), F.col("fault")).drop("fault")


def find_batch_errors(
    requests: DataFrame,
    max_flows: int = MAX_BATCH_FLOWS,
    allow_nan: bool = False,
    allow_infinite: bool = False,
) -> DataFrame:
    """Return the invalid batches and vectors, each with its first error and up to five invalid positions."""

    def find_positions(predicate) -> Column:
        return F.array_compact(
            F.transform("values", lambda value, i: F.when(predicate(value), i))
        )

    error = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.isnull("texts") | has_non_numeric("texts", "values"), "non_numeric")
        .when(_has_wrong_length(), "wrong_length")
        .when(F.exists("values", is_missing) & F.lit(not allow_nan), "nan")
        .when(F.exists("values", is_infinite) & F.lit(not allow_infinite), "infinite")
    )
    bad_positions = (
        F.when(F.col("problem") == "nan", find_positions(is_missing))
        .when(F.col("problem") == "infinite", find_positions(is_infinite))
        .otherwise(F.array())
    )
    return (
        _with_values(_explode_batches(requests, max_flows))
        .withColumn("problem", F.explode(F.array_compact(F.array(error))))
        .select(
            "request_id",
            "flow_index",
            "problem",
            F.slice(bad_positions, 1, 5).alias("bad_positions"),
        )
        .distinct()
    )
