"""Classification metrics from the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``.

ATTACK is the positive class. Division by zero yields 0, and macro metrics average over the classes
present in the labels or predictions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


_METRIC_FORMULAS = {
    "n_rows": "tp + fp + fn + tn",
    "n_attacks": "tp + fn",
    "n_flags": "tp + fp",
    "n_classes": "int(tp + fp + fn > 0) + int(tn + fp + fn > 0)",
    "accuracy": _safe_divide_sql("tp + tn", "tp + fp + fn + tn"),
    "attack_precision": _safe_divide_sql("tp", "tp + fp"),
    "attack_recall": _safe_divide_sql("tp", "tp + fn"),
    "attack_f1": _safe_divide_sql("2 * tp", "2 * tp + fp + fn"),
    "attack_f2": _safe_divide_sql("5 * tp", "5 * tp + fp + 4 * fn"),
    "benign_precision": _safe_divide_sql("tn", "tn + fn"),
    "benign_recall": _safe_divide_sql("tn", "tn + fp"),
    "benign_f1": _safe_divide_sql("2 * tn", "2 * tn + fp + fn"),
    "fpr": _safe_divide_sql("fp", "fp + tn"),
    "fnr": _safe_divide_sql("fn", "fn + tp"),
    "mcc": _safe_divide_sql(
        "double(tp) * tn - double(fp) * fn",
        "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))",
    ),
}
_METRIC_FORMULAS |= {
    f"macro_{name}": _safe_divide_sql(
        _METRIC_FORMULAS[f"attack_{name}"] + " + " + _METRIC_FORMULAS[f"benign_{name}"],
        _METRIC_FORMULAS["n_classes"],
    )
    for name in ("precision", "recall", "f1")
}

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")
MACRO_METRICS = ("macro_precision", "macro_recall", "macro_f1")


def metric_column(name: str) -> Column:
    """Return the expression for a metric such as ``macro_f1``, ``attack_recall``, ``fpr`` or ``mcc``."""
    return F.expr(_METRIC_FORMULAS[name])


def metric_columns(*names: str) -> list[Column]:
    """Return one column per metric, aliased to the metric name."""
    return [metric_column(name).alias(name) for name in names]


def two_class_metric(name: str) -> Column:
    """Return the metric if both classes occur across labels and predictions, otherwise null."""
    return F.when(metric_column("n_classes") == 2, metric_column(name))


def confusion_conditions(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return a row predicate for each confusion matrix cell."""
    return {
        "tp": actual & predicted,
        "fp": ~actual & predicted,
        "fn": actual & ~predicted,
        "tn": ~actual & ~predicted,
    }


def cell_counts(actual: Column, predicted: Column) -> list[Column]:
    """Return the four confusion matrix aggregates from which all metrics are computed."""
    return [
        F.count_if(condition).alias(cell)
        for cell, condition in confusion_conditions(actual, predicted).items()
    ]
