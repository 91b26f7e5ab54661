"""Derive predictions and severities from the raw ``attack_prob`` and ``if_score`` columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.functions.labels import class_name
from flowwarden.functions.numbers import double_array, is_finite

RANDOM_FOREST = "random_forest"
ISOLATION_FOREST = "isolation_forest"
ENSEMBLE_OR = "ensemble_or"
ENSEMBLE_AND = "ensemble_and"

DEFAULT_THRESHOLD = 0.5
# Threshold by hour of day: more sensitive during business hours.
BUSINESS_HOURS_PROFILE = {hour: 0.4 if 8 <= hour <= 17 else 0.55 for hour in range(24)}


def has_valid_scores() -> Column:
    """Check that the probability is in [0, 1] and the anomaly score is finite."""
    return F.col("attack_prob").between(0.0, 1.0) & is_finite("if_score")


def forest_flag(threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return true where the random forest predicts an attack."""
    if not 0 < threshold < 1:
        raise ValueError(f"a threshold must lie in (0, 1), not {threshold}")
    return F.col("attack_prob") >= threshold


def isolation_flag() -> Column:
    """Return true where the isolation forest detects an anomaly."""
    return F.col("if_score") < 0.0


def ensemble_or_flag() -> Column:
    """Apply the production OR rule, used because false negatives cost more than false positives."""
    return forest_flag() | isolation_flag()


def model_flags(*names: str) -> dict[str, Column]:
    """Return the attack flags for the named detectors and ensembles."""
    flags = {
        RANDOM_FOREST: forest_flag(),
        ISOLATION_FOREST: isolation_flag(),
        ENSEMBLE_OR: ensemble_flag("or"),
        ENSEMBLE_AND: ensemble_flag("and"),
    }
    return {name: flags[name] for name in names}


def model_scores(*names: str) -> dict[str, Column]:
    """Return the named detectors' scores, oriented so that higher means more suspicious."""
    scores = {
        RANDOM_FOREST: F.col("attack_prob") + 0.0,
        ISOLATION_FOREST: 0.0 - F.col("if_score"),
    }
    return {name: scores[name] for name in names}


def vote_score(
    score_range: tuple[float, float],
    forest_weight: float = 0.7,
    anomaly_weight: float = 0.3,
) -> Column:
    """Compute the weighted mean of the probability and the min-max scaled anomaly score.

    ``score_range`` is fixed at fit time, so a flow's score does not depend on its batch.
    """
    low, high = score_range
    anomaly_score = (
        1 - (F.col("if_score") - low) / (high - low)
        if high - low >= 1e-9
        else F.lit(0.0)
    )
    weighted_sum = forest_weight * F.col("attack_prob") + anomaly_weight * anomaly_score
    return weighted_sum / (forest_weight + anomaly_weight)


def ensemble_flag(
    rule: str, threshold: float = DEFAULT_THRESHOLD, **vote_options
) -> Column:
    """Apply the "or", "and" or "weighted" ensemble rule (case-insensitive)."""
    match rule.lower():
        case "or":
            return forest_flag(threshold) | isolation_flag()
        case "and":
            return forest_flag(threshold) & isolation_flag()
        case "weighted":
            return vote_score(**vote_options) >= threshold
    raise ValueError(
        f"unknown ensemble rule {rule!r}; choose 'or', 'and' or 'weighted'"
    )


def hourly_threshold(
    hour: Column, profile: Mapping[int, float] = BUSINESS_HOURS_PROFILE
) -> Column:
    """Look up the threshold for an hour of day; hours missing from ``profile`` default to 0.5."""
    if invalid_hours := [h for h in profile if h not in range(24)]:
        raise ValueError(f"hours must lie from 0 to 23, not {invalid_hours}")
    return F.get(
        double_array(profile.get(h, DEFAULT_THRESHOLD) for h in range(24)), hour
    )


def confidence() -> Column:
    """Return the random forest's probability for its predicted class."""
    return F.greatest("attack_prob", 1 - F.col("attack_prob"))


def severity() -> Column:
    """Map the scores to an alert severity level for triage."""
    probability = F.col("attack_prob")
    score = F.col("if_score")
    return (
        F.when((probability > 0.95) & (score < 0), "CRITICAL")
        .when((probability > 0.85) | (score < -0.05), "HIGH")
        .when(probability > 0.7, "MEDIUM")
        .otherwise("LOW")
    )


def prediction_columns() -> dict[str, Column]:
    """Return each detector's prediction and the final decision as flat columns."""
    return {
        "rf_prediction": class_name(forest_flag()),
        "if_prediction": class_name(isolation_flag()),
        "final_decision": class_name(ensemble_or_flag()),
    }


def score_response_columns() -> dict[str, Column]:
    """Build the nested scoring response, with a struct for each detector and the ensemble."""
    decision = class_name(ensemble_or_flag())
    return {
        RANDOM_FOREST: F.struct(
            class_name(forest_flag()).alias("prediction"),
            confidence().alias("confidence"),
            F.col("attack_prob"),
            (1 - F.col("attack_prob")).alias("benign_prob"),
        ),
        ISOLATION_FOREST: F.struct(
            class_name(isolation_flag()).alias("prediction"),
            F.col("if_score").alias("anomaly_score"),
        ),
        "ensemble": F.struct(decision.alias("prediction"), F.lit("OR").alias("rule")),
        "final_decision": decision,
    }
