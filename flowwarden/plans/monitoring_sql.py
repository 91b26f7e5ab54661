"""DuckDB SQL equivalents of the monitoring queries."""

from flowwarden.plans.inputs_sql import (
    ENSEMBLE_OR_FLAG,
    FINITE_FLOWS,
    FOREST_FLAG,
    ISOLATION_FLAG,
    OUTCOMES,
    UNNEST_FEATURES,
    SEVERITY,
    VALID_DETECTIONS,
    auc,
    confusion_counts_sql,
    decision,
    measured,
    rule_matches,
    nan_to_null,
)

_SNAPSHOT_MATCHES = rule_matches(nan_to_null("coalesce(feature_snapshot.{0}, 0)"))

DAILY_ALERT_SUMMARY = f"""
WITH {VALID_DETECTIONS}
SELECT scored_at::DATE AS alert_date, {SEVERITY} AS severity, count(*) AS n_alerts,
    count(*) FILTER (NOT {ENSEMBLE_OR_FLAG}) AS n_rule_only, avg(attack_prob) AS avg_attack_prob
FROM usable WHERE {ENSEMBLE_OR_FLAG} OR len({_SNAPSHOT_MATCHES}) > 0 GROUP BY ALL
"""

RULE_OVERRIDE_DECISIONS = f"""
WITH {VALID_DETECTIONS}
SELECT detection_id, {decision(ENSEMBLE_OR_FLAG)} AS model_decision, {_SNAPSHOT_MATCHES} AS rule_matches,
    len(rule_matches) > 0 AS rule_override,
    if(rule_override, 'ATTACK', model_decision) AS final_decision
FROM usable
"""

CONFIGURED_RULE_HITS = f"""
WITH {FINITE_FLOWS},
feature_values AS (SELECT flow_id, {UNNEST_FEATURES} FROM finite),
tests AS (
    SELECT rule_id, rule_name, severity, len(conditions) AS n_conditions,
        unnest(conditions, recursive := true)
    FROM detection_rules WHERE is_enabled
)
SELECT v.flow_id, rule_id, rule_name, severity
FROM tests JOIN feature_values v USING (feature)
LEFT JOIN feature_values d ON d.flow_id = v.flow_id AND d.feature = denominator
WHERE isfinite(bound) AND CASE comparison
    WHEN 'gt' THEN v.value > bound WHEN 'lt' THEN v.value < bound WHEN 'lte' THEN v.value <= bound
    WHEN 'ratio_gt' THEN d.value IS NOT NULL AND v.value / greatest(d.value, 1) > bound END
GROUP BY v.flow_id, rule_id, rule_name, severity HAVING count(*) = max(n_conditions)
"""

HOURLY_THRESHOLD_DECISIONS = f"""
WITH {VALID_DETECTIONS}
SELECT detection_id, hour(scored_at)::INT AS hour_of_day,
    if(hour_of_day BETWEEN 8 AND 17, 0.4, 0.55)::DOUBLE AS threshold,
    {decision("attack_prob >= threshold")} AS hourly_decision, {decision(FOREST_FLAG)} AS static_decision
FROM usable
"""

RUNNING_DETECTIONS = f"""
WITH {VALID_DETECTIONS}
SELECT detection_id, sensor_id, count(*) OVER so_far AS step_no,
    count(*) FILTER {FOREST_FLAG} OVER so_far AS rf_attacks,
    count(*) FILTER {ISOLATION_FLAG} OVER so_far AS if_attacks,
    count(*) FILTER {ENSEMBLE_OR_FLAG} OVER so_far AS ensemble_attacks
FROM usable WINDOW so_far AS (PARTITION BY sensor_id ORDER BY scored_at, detection_id)
"""

FEED_STATS = f"""
WITH {VALID_DETECTIONS}
SELECT sensor_id, count(*) AS n_total, count(*) FILTER {ENSEMBLE_OR_FLAG} AS n_attacks,
    n_total - n_attacks AS n_benign, 100 * n_attacks / n_total AS attack_pct,
    count(*) FILTER {FOREST_FLAG} AS rf_attacks, n_total - rf_attacks AS rf_benign,
    avg(greatest(attack_prob, 1 - attack_prob)) AS avg_confidence,
    coalesce(avg(latency_ms) FILTER (isfinite(latency_ms) AND latency_ms >= 0), 0) AS avg_latency_ms
FROM usable WHERE age <= 200 GROUP BY sensor_id
"""

CONFIDENCE_HISTOGRAM = f"""
WITH {VALID_DETECTIONS}
SELECT sensor_id, bin::INT AS bin_no, bin / 10 AS bin_start,
    count(*) FILTER (least(round(10000 * greatest(attack_prob, 1 - attack_prob))::INT // 1000, 9) = bin)
        AS n_rows
FROM usable, range(10) AS bins(bin) WHERE age <= 200 GROUP BY sensor_id, bin
"""

ATTACK_INDICATOR_SERIES = f"""
WITH {VALID_DETECTIONS}
SELECT sensor_id, list({ENSEMBLE_OR_FLAG}::INT ORDER BY age DESC) AS attack_series,
    max(scored_at) AS last_scored_at
FROM usable WHERE age <= 20 GROUP BY sensor_id
"""

_LATENCIES = """
latencies AS (SELECT DISTINCT * FROM detections WHERE isfinite(latency_ms) AND latency_ms >= 0)"""


def _latency_percentile(percent: int) -> str:
    return f"list(latency_ms ORDER BY latency_ms)[{percent} * count(*) // 100 + 1]"


LATENCY_SUMMARY = f"""
WITH {_LATENCIES}
SELECT sensor_id, count(*) AS n_rows, avg(latency_ms) AS mean_ms, median(latency_ms) AS median_ms,
    {_latency_percentile(95)} AS p95_ms, {_latency_percentile(99)} AS p99_ms, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms
FROM latencies GROUP BY sensor_id
"""

MONITORING_INPUT_CHECKS = """
WITH checks AS (
    SELECT unnest(['prob_missing', 'prob_out_of_range', 'score_missing', 'score_infinite'])
            AS check_name,
        unnest([
            attack_prob IS NULL OR isnan(attack_prob),
            NOT isnan(attack_prob) AND (attack_prob < 0 OR attack_prob > 1),
            if_score IS NULL OR isnan(if_score),
            isinf(if_score)
        ]) AS failed
    FROM (SELECT DISTINCT * FROM detections)
    UNION ALL
    SELECT unnest(['verdict_invalid', 'verdict_unmatched']),
        unnest([
            verdict IS NULL OR verdict NOT IN ('ATTACK', 'BENIGN'),
            detection_id NOT IN (SELECT detection_id FROM detections)
        ])
    FROM (SELECT DISTINCT * FROM verdicts)
)
SELECT check_name, count(*) AS n_checked, count(*) FILTER (failed) AS n_failed, n_failed = 0 AS passed
FROM checks GROUP BY check_name
"""

_LATEST_VERDICTS = f"""{OUTCOMES},
truths AS (
    SELECT * FROM outcomes
    QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY step_no DESC) = 1
)"""

ACCEPTANCE_GATE = f"""
WITH {_LATEST_VERDICTS}, {_LATENCIES}, {measured(f"SELECT {confusion_counts_sql(ENSEMBLE_OR_FLAG)} FROM truths")}
SELECT *,
    coalesce(if(metric = 'p95_latency_ms', observed <= required, observed >= required), false) AS passed
FROM (
    SELECT unnest(['macro_f1', 'macro_recall', 'macro_precision', 'auc', 'p95_latency_ms']) AS metric,
        unnest([
            macro_f1, macro_recall, macro_precision, {auc("attack_prob", "truths")},
            (SELECT {_latency_percentile(95)} FROM latencies SEMI JOIN usable USING (detection_id))
        ]) AS observed,
        unnest([0.9, 0.92, 0.85, 0.95, 10])::DOUBLE AS required
    FROM measured
)
"""

ROLLING_CHECKS = f"""{OUTCOMES}, {measured(f'''
SELECT verdict_id, sensor_id, step_no, {confusion_counts_sql(ENSEMBLE_OR_FLAG, "OVER latest")} FROM outcomes
WINDOW latest AS (PARTITION BY sensor_id ORDER BY step_no ROWS 999 PRECEDING)''')},
checks AS (
    SELECT verdict_id, sensor_id, step_no, n::INT AS n_window,
        if(n >= 10, macro_precision, NULL) AS macro_precision,
        if(n >= 10, macro_recall, NULL) AS macro_recall, if(n >= 10, macro_f1, NULL) AS macro_f1,
        n >= 10 AND round(macro_f1, 9) < 0.85 AS degraded
    FROM measured
)"""

ROLLING_QUALITY = f"WITH {ROLLING_CHECKS} SELECT * EXCLUDE (step_no) FROM checks"

ADAPTIVE_STEPS = f"""{OUTCOMES},
steps AS (
    SELECT DISTINCT NULL::BIGINT AS verdict_id, sensor_id, 0::BIGINT AS step_no,
        NULL::BOOLEAN AS flagged, []::INT[] AS alarms, 50 AS hundredths
    FROM outcomes
    UNION ALL
    SELECT verdict_id, sensor_id, step_no, is_flagged, latest,
        CASE WHEN step_no < 20 THEN hundredths
            WHEN list_avg(latest) > 0.02 THEN least(hundredths + 1, 80)
            WHEN coalesce(list_avg(latest), 0) < 0.01 THEN greatest(hundredths - 1, 20)
            ELSE hundredths END
    FROM (
        SELECT o.verdict_id, o.sensor_id, o.step_no, hundredths,
            attack_prob >= hundredths / 100 AS is_flagged,
            list_prepend(if(is_attack, NULL, is_flagged::INT), alarms)[:200] AS latest
        FROM steps s JOIN outcomes o ON o.sensor_id = s.sensor_id AND o.step_no = s.step_no + 1
    )
)"""

ADAPTIVE_THRESHOLD_TRACE = f"""
WITH RECURSIVE {ADAPTIVE_STEPS}
SELECT verdict_id, sensor_id, step_no, flagged, hundredths / 100 AS threshold_after
FROM steps WHERE step_no > 0
"""

LABELLED_OUTCOMES_UPSERT = f"""
WITH {_LATEST_VERDICTS}
SELECT detection_id, decision, verdict_id, verdict AS truth,
    if(truth IS NULL, 'PENDING', if(truth = decision, 'T', 'F') || if(decision = 'ATTACK', 'P', 'N'))
        AS outcome
FROM (SELECT detection_id, {decision(ENSEMBLE_OR_FLAG)} AS decision FROM usable)
LEFT JOIN truths USING (detection_id)
"""
