"""DuckDB versions of the deterministic queries on backtest scores."""

from flowwarden.plans.inputs_sql import (
    ENSEMBLE_AND_FLAG,
    ENSEMBLE_OR_FLAG,
    FOREST_FLAG,
    MODEL_FLAGS,
    VALID_SCORES,
    auc,
    confusion_counts_sql,
    decision,
    measured,
    model_metrics_cte,
    share,
)

_SCORED = f"""
scored AS (
    SELECT *, label <> 'BENIGN' AS is_attack,
        if(label = 'BENIGN', 'BENIGN', 'ATTACK') AS binary_label
    FROM backtest_scores WHERE label IS NOT NULL AND {VALID_SCORES}
)"""

CONFUSION_MATRICES = f"""
WITH {_SCORED}, {model_metrics_cte(MODEL_FLAGS)}
SELECT *, {share("n_rows", "sum(n_rows) OVER (PARTITION BY model_name, true_label)")} AS row_share
FROM (
    SELECT model_name, unnest(['ATTACK', 'ATTACK', 'BENIGN', 'BENIGN']) AS true_label,
        unnest(['ATTACK', 'BENIGN', 'ATTACK', 'BENIGN']) AS predicted_label,
        unnest([tp, fn, fp, tn]) AS n_rows
    FROM measured
)
"""

CLASSIFICATION_REPORT = f"""
WITH {_SCORED}, {model_metrics_cte(MODEL_FLAGS)},
classes(model_name, class_name, class_precision, class_recall, class_f1, support) AS (
    SELECT model_name, 'ATTACK', attack_precision, attack_recall, attack_f1, tp + fn
    FROM measured WHERE tn < n
    UNION ALL
    SELECT model_name, 'BENIGN', benign_precision, benign_recall, benign_f1, tn + fp
    FROM measured WHERE tp < n
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(class_precision), avg(class_recall), avg(class_f1),
    sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(class_precision, support),
    weighted_avg(class_recall, support), weighted_avg(class_f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
"""

MODEL_RANKING = f"""
WITH {_SCORED}, {model_metrics_cte(MODEL_FLAGS | {"ensemble_and": ENSEMBLE_AND_FLAG})}
SELECT model_name, row_number() OVER (ORDER BY macro_f1 DESC, model_name)::INT AS rank_no,
    accuracy, macro_precision, macro_recall, macro_f1, mcc,
    if(n_classes = 2, fpr, NULL) AS fpr, if(n_classes = 2, fnr, NULL) AS fnr,
    if(n_classes = 2, attack_recall, NULL) AS detection_rate
FROM measured
"""

METRICS_PER_DAY = f"""
WITH {_SCORED}, {model_metrics_cte({"random_forest": FOREST_FLAG}, by="capture_day,")},
days AS (
    SELECT capture_day, n AS n_flows, tp + fn AS n_attacks, macro_precision, macro_recall, macro_f1,
        {auc("attack_prob", "scored WHERE scored.capture_day = measured.capture_day")} AS auc,
        if(n_classes = 2, attack_recall, NULL) AS detection_rate, if(n_classes = 2, fpr, NULL) AS fpr
    FROM measured
)
SELECT d.*, d.macro_precision - b.macro_precision AS delta_precision,
    d.macro_recall - b.macro_recall AS delta_recall, d.macro_f1 - b.macro_f1 AS delta_f1,
    d.fpr - b.fpr AS delta_fpr
FROM days d LEFT JOIN days b ON b.capture_day = 'Tuesday'
"""

RECALL_DROP = f"""
WITH {_SCORED}, {model_metrics_cte(MODEL_FLAGS, by="capture_day,")},
days AS (
    SELECT *, tp / nullif(tp + fn, 0) AS recall,
        if(tp + fn > 0, list_position(['Wednesday', 'Thursday', 'Friday'], capture_day), NULL) AS later
    FROM measured
)
SELECT model_name, max(recall) FILTER (capture_day = 'Tuesday') AS baseline_recall,
    first(capture_day ORDER BY recall, later) FILTER (later > 0) AS worst_day,
    min(recall) FILTER (later > 0) AS worst_recall, baseline_recall - worst_recall AS recall_drop
FROM days GROUP BY model_name
"""

ENSEMBLE_DECISIONS = f"""
WITH ranged AS (
    SELECT *, min(if_score) OVER () AS low, max(if_score) OVER () AS high
    FROM backtest_scores WHERE {VALID_SCORES}
)
SELECT score_id, {decision(ENSEMBLE_OR_FLAG)} AS or_decision, {decision(ENSEMBLE_AND_FLAG)} AS and_decision,
    0.7 * attack_prob + 0.3 * if(high - low < 1e-9, 0, 1 - (if_score - low) / (high - low))
        AS vote_score,
    {decision("vote_score >= 0.5")} AS vote_decision
FROM ranged
"""

SCORE_SUMMARY_BY_CLASS = f"""
WITH {_SCORED}
SELECT binary_label, count(*) AS n_rows, avg(-if_score) AS mean_score,
    stddev_pop(if_score) AS std_score, median(-if_score) AS median_score,
    quantile_cont(-if_score, 0.95) AS p95_score
FROM scored GROUP BY binary_label
"""

SCORE_ECDF = f"""
WITH {_SCORED}
SELECT DISTINCT binary_label, dense_rank() OVER rising AS point_no, 0 - if_score AS score,
    count(*) OVER rising AS n_at_or_below, cume_dist() OVER rising AS ecdf
FROM scored WINDOW rising AS (PARTITION BY binary_label ORDER BY 0 - if_score)
"""

_CURVES = measured("""
SELECT DISTINCT model_name, dense_rank() OVER falling AS point_no, threshold,
    count(*) FILTER (is_attack) OVER falling AS tp, count(*) FILTER (NOT is_attack) OVER falling AS fp,
    count(*) FILTER (is_attack) OVER model - tp AS fn,
    count(*) FILTER (NOT is_attack) OVER model - fp AS tn
FROM per_model
WINDOW model AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY threshold DESC)
""")

_MODEL_SCORES = f"""{_SCORED},
per_model AS (
    SELECT is_attack, unnest(['random_forest', 'isolation_forest']) AS model_name,
        unnest([attack_prob + 0, 0 - if_score]) AS threshold
    FROM scored
)"""

SCORE_KS_STATISTIC = f"""
WITH {_MODEL_SCORES},
gaps AS (
    SELECT model_name, threshold, count(*) FILTER (is_attack) OVER model AS n_attacks,
        count(*) FILTER (NOT is_attack) OVER model AS n_benign,
        abs(n_benign * count(*) FILTER (is_attack) OVER rising
            - n_attacks * count(*) FILTER (NOT is_attack) OVER rising)
            / nullif(n_attacks * n_benign, 0) AS gap
    FROM per_model
    WINDOW model AS (PARTITION BY model_name), rising AS (PARTITION BY model_name ORDER BY threshold)
)
SELECT model_name, n_attacks, n_benign, max(gap) AS ks_statistic,
    first(threshold ORDER BY gap DESC, threshold) FILTER (gap IS NOT NULL) AS at_score
FROM gaps GROUP BY ALL
"""

ROC_CURVES = f"""
WITH {_MODEL_SCORES}, {_CURVES}
SELECT model_name, point_no, threshold, tp, fp, attack_recall AS tpr, fpr FROM measured
UNION ALL
SELECT unnest(['random_forest', 'isolation_forest']), 0, NULL, 0, 0, 0, 0
"""

PRECISION_RECALL_CURVES = f"""
WITH {_MODEL_SCORES}, {_CURVES}
SELECT model_name, point_no, threshold, attack_precision, attack_recall, attack_f1 FROM measured
UNION ALL
SELECT unnest(['random_forest', 'isolation_forest']), 0, NULL, 1, 0, 0
"""

CURVE_AREAS = f"""
WITH {_MODEL_SCORES}, {_CURVES},
steps AS (
    SELECT *, attack_recall - lag(attack_recall, 1, 0) OVER curve AS gain,
        lag(attack_precision, 1, 1) OVER curve AS precision_before
    FROM measured WINDOW curve AS (PARTITION BY model_name ORDER BY point_no)
)
SELECT model_name,
    if(model_name = 'random_forest', {auc("attack_prob")}, {auc("-if_score")}) AS roc_auc,
    sum(gain * (attack_precision + precision_before) / 2) FILTER (two_classes) AS pr_auc,
    sum(gain * attack_precision) FILTER (two_classes) AS average_precision,
    max((tp + fn) / n) FILTER (two_classes) AS no_skill, pr_auc / no_skill AS lift
FROM (SELECT *, tp + fn > 0 AND fp + tn > 0 AS two_classes FROM steps) GROUP BY model_name
"""

_THRESHOLD_COUNTS = f"""
SELECT setting, threshold, {confusion_counts_sql("(attack_prob >= threshold)")}
FROM scored, (
    SELECT 'optimal' AS setting, if(i = 999, 0.99, 0.01 + i * 0.98 / 999) AS threshold
    FROM range(1000) AS grid(i)
    UNION ALL
    SELECT 'fixed_' || i, i / 100 FROM range(30, 60, 10) AS fixed(i)
) GROUP BY ALL"""

THRESHOLD_COMPARISON = f"""
WITH {_SCORED}, {measured(_THRESHOLD_COUNTS)}
SELECT setting, if(setting = 'optimal' AND macro_f1 = 0, 0.5, threshold) AS threshold,
    macro_precision, macro_recall, macro_f1
FROM measured
QUALIFY row_number() OVER (PARTITION BY setting ORDER BY macro_f1 DESC, measured.threshold) = 1
"""

THRESHOLD_SWEEP = f"""
WITH {_SCORED}, {measured(_THRESHOLD_COUNTS)}
SELECT row_number() OVER (ORDER BY threshold DESC)::INT AS point_no, threshold, tp + fp AS n_flags,
    attack_recall, fpr, macro_f1
FROM measured WHERE setting = 'optimal'
"""

SCORE_DENSITY = f"""
WITH {_SCORED},
bins AS (
    SELECT bin::INT AS bin_no, low + bin * width AS bin_start, low + (bin + 1) * width AS bin_end, width
    FROM (SELECT min(-if_score) AS low, (max(-if_score) - low) / 100 AS width FROM scored),
        range(100) AS numbers(bin)
)
SELECT binary_label, bin_no, bin_start,
    count(*) FILTER (-if_score >= bin_start AND (-if_score < bin_end OR bin_no = 99)) AS n_rows,
    n_rows / count(*) / max(width) AS density
FROM scored, bins GROUP BY binary_label, bin_no, bin_start
"""
