"""Declarative, site-specific signature rules stored in a table.

A single expression evaluates the rules as data for each flow, so the query plan does not grow per rule.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.numbers import is_finite
from flowwarden.functions.vectors import feature_position

RULES_PER_PASS = 10_000


def _is_valid_condition(condition: Column) -> Column:
    is_valid_comparison = F.when(
        condition.comparison == "ratio_gt", feature_position(condition.denominator) >= 0
    ).otherwise(condition.comparison.isin("gt", "lt", "lte"))
    is_valid = (
        (feature_position(condition.feature) >= 0)
        & is_finite(condition.bound)
        & is_valid_comparison
    )
    return is_valid.eqNullSafe(True)


def _is_valid_rule() -> Column:
    return (
        (F.array_size("conditions") > 0) & F.forall("conditions", _is_valid_condition)
    ).eqNullSafe(True)


def _condition_matches(test: Column) -> Column:
    value = F.get("features", test.position)
    return (
        F.when(test.comparison == "gt", value > test.bound)
        .when(test.comparison == "lt", value < test.bound)
        .when(test.comparison == "lte", value <= test.bound)
        .otherwise(
            value / F.greatest(F.get("features", test.divisor), F.lit(1.0)) > test.bound
        )
    )


def invalid_rules(rules: DataFrame) -> DataFrame:
    """Return the enabled rules that fail validation, along with their invalid conditions."""
    invalid_conditions = F.filter(
        "conditions", lambda condition: ~_is_valid_condition(condition)
    )
    reason = F.when(F.array_size("conditions") > 0, "invalid_condition").otherwise(
        "no_conditions"
    )
    return rules.where(F.col("is_enabled") & ~_is_valid_rule()).select(
        "rule_id",
        "rule_name",
        reason.alias("problem"),
        invalid_conditions.alias("faulty_conditions"),
    )


def rule_hits(flows: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per flow and enabled, valid rule whose conditions all match; expects finite features.

    Flows are never shuffled. A rule table too large to send to every task is applied in several passes.
    """

    def compile_condition(condition: Column) -> Column:
        return F.struct(
            feature_position(condition.feature).alias("position"),
            feature_position(condition.denominator).alias("divisor"),
            condition.comparison.alias("comparison"),
            condition.bound.alias("bound"),
        )

    active_rules = rules.where(F.col("is_enabled") & _is_valid_rule())
    compiled_rule = F.struct(
        "rule_id",
        "rule_name",
        "severity",
        F.transform("conditions", compile_condition).alias("tests"),
    )
    n_passes = max(math.ceil(active_rules.count() / RULES_PER_PASS), 1)

    def evaluate_rule_batch(pass_no: int) -> DataFrame:
        rule_batch = active_rules.where(
            F.pmod(F.hash("rule_id"), F.lit(n_passes)) == pass_no
        )
        matching_rules = F.filter(
            "rules", lambda rule: F.forall(rule.tests, _condition_matches)
        )
        return (
            flows.withColumn(
                "rules", rule_batch.agg(F.collect_list(compiled_rule)).scalar()
            )
            .select("flow_id", F.inline(matching_rules))
            .drop("tests")
        )

    return reduce(DataFrame.union, map(evaluate_rule_batch, range(n_passes)))
