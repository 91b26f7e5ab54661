"""Expressions for parsing CSV and JSON stored in string columns."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
LINE_END = r"\r?\n"


def is_decimal_list(text: Column) -> Column:
    """Check that the entire string is one or more comma-separated decimals, allowing exponents."""
    return text.rlike(rf"\A{DECIMAL}(?:,{DECIMAL})*+\z")


def has_non_numeric(raw_col: str, parsed_col: str) -> Column:
    """Check whether ``raw_col`` has an element other than null, a decimal, NaN or an infinity.

    ``parsed_col`` is ``raw_col`` cast to doubles. The cast also accepts Java's ``1d`` and ``0x1p3``.
    """
    cast_failed = F.size(F.array_compact(parsed_col)) < F.size(F.array_compact(raw_col))
    return cast_failed | F.array_join(raw_col, ",").rlike(r"[dDfFxX](?<=[\d.].)")


def header_names(csv_text: Column | str) -> Column:
    """Parse the header into trimmed names, suffixing duplicates with ".1"; empty if there is none."""

    def suffix_duplicates(names: Column) -> Column:
        return F.transform(
            names,
            lambda name, index: F.when(
                F.array_position(names, name) > index, name
            ).otherwise(F.concat(name, F.lit(".1"))),
        )

    header = F.get(F.split(csv_text, LINE_END, 2), 0)
    trimmed_names = F.transform(F.split(header, ","), lambda name: F.trim(name))
    return F.when(
        header != "", evaluate_once(trimmed_names, suffix_duplicates)
    ).otherwise(F.array())


def count_data_lines(csv_text: str) -> Column:
    """Count the non-empty lines after the header, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(csv_text, F.lit(r"\n(?!\r?\n|\z)")), F.lit(0)
    ).cast("bigint")


def explode_data_lines(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``csv_text`` into ``line`` and 1-based ``line_no``, skipping the header and empty lines."""
    return (
        files.select(
            *keep_cols,
            F.posexplode(F.split("csv_text", LINE_END)).alias("index", "line"),
        )
        .where((F.col("index") > 0) & (F.col("line") != ""))
        .select(*keep_cols, (F.col("index") + 1).alias("line_no"), "line")
    )


def fingerprint(names: Column) -> Column:
    """Hash an ordered list of feature names to eight hex digits."""
    return F.substring(F.sha2(F.array_join(names, "|"), 256), 1, 8)


def evaluate_once(value: Column, func) -> Column:
    """Apply ``func`` with ``value`` bound to a variable, so Spark does not re-evaluate it in lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def parse_json_object(df: DataFrame, json_col: str) -> Column:
    """Parse a JSON object as ``map<string, variant>``, returning null for any other input.

    Unquoted NaN and Infinity are parsed as numbers, and duplicate keys keep their last value. Nested
    objects need a session config for this, which is set on the session of ``df`` as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def deduplicate_keys(json_map: Column) -> Column:
        keys = F.map_keys(json_map)
        entries = F.filter(
            F.map_entries(json_map),
            lambda entry, index: (
                F.array_position(F.reverse(keys), entry.key) == F.size(keys) - index
            ),
        )
        has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
        return F.when(has_unique_keys, json_map).otherwise(F.map_from_entries(entries))

    # from_json ignores trailing content. Append a random sentinel to verify the whole input was parsed.
    sentinel = secrets.token_hex(16)
    parsed = F.from_json(
        F.concat(F.lit("["), F.col(json_col), F.lit(f',{{"{sentinel}":0}}]')),
        "array<map<string, variant>>",
        {"allowSingleQuotes": "false"},
    )
    return evaluate_once(
        parsed,
        lambda pair: F.when(
            F.map_contains_key(F.get(pair, 1), sentinel),
            deduplicate_keys(F.get(pair, 0)),
        ),
    )


def json_list(value: Column, element_type: str) -> Column:
    """Extract a JSON array, returning null for any other JSON value."""
    return F.try_variant_get(value, "$", f"array<{element_type}>")


def json_number(value: Column) -> Column:
    """Extract a JSON number as a double, returning null for other values, including numeric strings."""
    return F.when(
        is_decimal_list(F.to_json(value)), F.try_variant_get(value, "$", "double")
    )


def json_text(value: Column) -> Column:
    """Extract a JSON string, returning null for any other JSON value."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )
