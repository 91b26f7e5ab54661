"""DuckDB SQL equivalents of the saved-detector evaluations, using recursive CTEs for tree traversal."""

from flowwarden.plans.inputs_sql import (
    ENSEMBLE_AND_FLAG,
    CLEAN_FLOWS,
    ENSEMBLE_OR_FLAG,
    FINITE_FLOWS,
    FOREST_FLAG,
    ISOLATION_FLAG,
    MODEL_FLAGS,
    auc,
    confusion_counts_sql,
    decision,
    measured,
    model_metrics_cte,
    rule_matches,
    saved_model_scores_cte,
)

SCORED_TEST_FLOWS = f"""{CLEAN_FLOWS},
{saved_model_scores_cte("SELECT * FROM clean WHERE split_name = 'test'")}"""

SCORE_ALL_FLOWS = f"""
WITH RECURSIVE {FINITE_FLOWS}, {saved_model_scores_cte("SELECT * FROM finite")}
SELECT flow_id, attack_prob, if_score, {decision(FOREST_FLAG)} AS rf_prediction,
    {decision(ISOLATION_FLAG)} AS if_prediction, {decision(ENSEMBLE_OR_FLAG)} AS final_decision
FROM scored
"""

_REPORT_MODEL_FLAGS = {
    "RandomForest": FOREST_FLAG,
    "IsolationForest": ISOLATION_FLAG,
    "Ensemble (OR)": ENSEMBLE_OR_FLAG,
}

EVALUATE_SAVED_MODELS = f"""
WITH RECURSIVE {SCORED_TEST_FLOWS}, {model_metrics_cte(_REPORT_MODEL_FLAGS)}
SELECT model_name, macro_precision, macro_recall, macro_f1,
    if(model_name = 'IsolationForest', NULL, {auc("attack_prob")}) AS auc, fpr, fnr, mcc
FROM measured
"""

MODEL_COMPARISON_TABLE = f"""
WITH RECURSIVE {SCORED_TEST_FLOWS}, {model_metrics_cte(MODEL_FLAGS)},
per_model AS (
    SELECT model_name, accuracy, attack_precision, attack_recall, attack_f1, macro_f1, fpr, fnr,
        if(model_name = 'random_forest', {auc("attack_prob")}, {auc("-if_score")}) AS auc,
        tp::DOUBLE AS tp, fn::DOUBLE AS fn, fp::DOUBLE AS fp
    FROM measured
)
SELECT metric, max(value) FILTER (model_name = 'random_forest') AS random_forest,
    max(value) FILTER (model_name = 'isolation_forest') AS isolation_forest
FROM per_model UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (model_name))))
GROUP BY metric
"""

_NORMALISED_ANOMALY_SCORE = """coalesce(
    ((SELECT max(if_score) FROM scored) - if_score)
        / (SELECT nullif(max(if_score) - min(if_score), 0) FROM scored), 0)"""
_ENSEMBLE_FLAGS = {
    "ensemble_and": ENSEMBLE_AND_FLAG,
    "weighted_vote": f"((0.55 * attack_prob + 0.52 * {_NORMALISED_ANOMALY_SCORE}) / 1.07 >= 0.5)",
}

ENSEMBLE_COMPARISON = f"""
WITH RECURSIVE {SCORED_TEST_FLOWS}, {model_metrics_cte(MODEL_FLAGS | _ENSEMBLE_FLAGS)}
SELECT model_name, tp, fn, fp, attack_precision, attack_recall, attack_f1, macro_f1, accuracy,
    fpr, fnr
FROM measured
"""

_CUTOFF_COUNTS = f"""
SELECT true AS is_saved, 0::DOUBLE AS threshold, {confusion_counts_sql(ISOLATION_FLAG)} FROM scored
UNION ALL
SELECT false, -if_score,
    count(*) FILTER (is_attack) OVER flagged AS tp, count(*) FILTER (NOT is_attack) OVER flagged AS fp,
    count(*) FILTER (is_attack) OVER () - tp, count(*) FILTER (NOT is_attack) OVER () - fp
FROM scored WINDOW flagged AS (ORDER BY if_score)"""

ANOMALY_THRESHOLD_STUDY = f"""
WITH RECURSIVE {SCORED_TEST_FLOWS}, {measured(_CUTOFF_COUNTS)}
SELECT setting, threshold, tp, fn, fp, attack_precision, attack_recall, attack_f1, attack_f2, fpr
FROM (
    SELECT 'saved' AS setting, * FROM measured WHERE is_saved
    UNION ALL
    (SELECT 'f1_optimal', * FROM measured WHERE NOT is_saved ORDER BY attack_f1 DESC, threshold LIMIT 1)
    UNION ALL
    (SELECT 'f2_optimal', * FROM measured WHERE NOT is_saved ORDER BY attack_f2 DESC, threshold LIMIT 1)
    UNION ALL
    SELECT unnest(['f1_optimal', 'f2_optimal']), * REPLACE (NULL AS threshold) FROM measured WHERE n = 0
)
"""

COVERAGE_BY_ATTACK_TYPE = f"""
WITH RECURSIVE {SCORED_TEST_FLOWS}
SELECT label, count(*) AS n_flows, count(*) FILTER {FOREST_FLAG} AS n_forest,
    count(*) FILTER {ISOLATION_FLAG} AS n_isolation, count(*) FILTER (by_rule) AS n_rules,
    count(*) FILTER (by_rule AND NOT {ENSEMBLE_OR_FLAG}) AS n_rules_only,
    count(*) FILTER (NOT by_rule AND NOT {ENSEMBLE_OR_FLAG}) AS n_unflagged
FROM (SELECT *, len({rule_matches("{}")}) > 0 AS by_rule FROM scored) GROUP BY label
"""
