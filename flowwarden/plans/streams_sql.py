"""DuckDB batch queries for each streaming job's expected output after it has processed all input."""

from flowwarden.plans.drift_sql import SHIFT, SHIFT_STATUS
from flowwarden.plans.inputs_sql import (
    ENSEMBLE_OR_FLAG,
    FINITE_FLOWS,
    FOREST_FLAG,
    ISOLATION_FLAG,
    OUTCOMES,
    SEVERITY,
    MODEL_FLAGS,
    VALID_DETECTIONS,
    confusion_counts_sql,
    decision,
    measured,
    model_metrics_cte,
    rule_matches,
    saved_model_scores_cte,
    psi_cte,
)
from flowwarden.plans.intake_sql import (
    CAPTURE_LINES,
    HEADERS,
    REQUEST_BODIES,
    VECTOR_PARTS,
    VECTOR_STATUS,
)
from flowwarden.plans.monitoring_sql import ADAPTIVE_STEPS, ROLLING_CHECKS
from flowwarden.plans.saved_models_sql import SCORED_TEST_FLOWS

STREAM_CAPTURE_INGEST = f"""
WITH {CAPTURE_LINES}
SELECT file_name, file_id, count(*) AS n_rows, count(*) FILTER (label <> 'BENIGN') AS n_attacks
FROM capture_lines WHERE is_kept GROUP BY ALL
"""

_SINGLE_FEATURES = f"""
SELECT request_id,
    CASE WHEN coalesce(len(members), 0) = 0 THEN 'bad_body'
        WHEN 'features' NOT IN members AND NOT list_has_all(members, expected) THEN 'missing_features'
        {VECTOR_STATUS} END AS status,
    if(status = 'ok', numbers, NULL) AS features
FROM (
    SELECT *, json_keys(body) AS members,
        if('features' IN members, body -> '$.features',
            to_json([json_extract(body, '$."' || name || '"') FOR name IN expected])) AS vector,
        {VECTOR_PARTS}
    FROM (SELECT *, {HEADERS} AS expected FROM bodies WHERE request_kind = 'single')
)"""

STREAM_SCORE_REQUESTS = f"""
WITH RECURSIVE {REQUEST_BODIES}, {saved_model_scores_cte(_SINGLE_FEATURES)}
SELECT request_id, status, attack_prob, greatest(attack_prob, 1 - attack_prob) AS rf_confidence,
    if_score, {decision(ENSEMBLE_OR_FLAG)} AS final_decision
FROM scored
"""

STREAM_DETECT_AND_ALERT = f"""
WITH RECURSIVE {FINITE_FLOWS}, {saved_model_scores_cte("SELECT * FROM finite")}
SELECT flow_id, 'ALT-' || flow_id AS alert_id, sensor_id, captured_at, attack_prob, if_score,
    {rule_matches("{}")} AS rule_matches, {SEVERITY} AS severity
FROM scored WHERE {ENSEMBLE_OR_FLAG} OR len(rule_matches) > 0
"""

STREAM_OUTCOME_COUNTS = f"""
WITH RECURSIVE {SCORED_TEST_FLOWS}, {model_metrics_cte(MODEL_FLAGS)}
SELECT model_name, tp, fp, fn, tn, attack_precision, attack_recall, attack_f1 FROM measured
"""

STREAM_LATEST_FEED = f"""
WITH {VALID_DETECTIONS}
SELECT sensor_id, age::INT AS feed_position, detection_id,
    strftime(scored_at, '%H:%M:%S') AS clock_time, {decision(ENSEMBLE_OR_FLAG)} AS final_decision,
    {decision(FOREST_FLAG)} AS rf_prediction, greatest(attack_prob, 1 - attack_prob) AS rf_confidence,
    attack_prob, {decision(ISOLATION_FLAG)} AS if_prediction, if_score,
    if(isfinite(latency_ms), latency_ms, NULL) AS latency_ms
FROM usable WHERE age <= 200
"""

STREAM_ALERT_QUEUE = f"""
WITH {VALID_DETECTIONS}
SELECT *, count(*) OVER (PARTITION BY sensor_id, severity) AS n_same_severity
FROM (
    SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY age)::INT AS queue_position,
        'ALT-' || detection_id AS alert_id, strftime(scored_at, '%Y-%m-%d %H:%M:%S') AS ts_human,
        {SEVERITY} AS severity
    FROM usable WHERE {ENSEMBLE_OR_FLAG} QUALIFY queue_position <= 500
)
"""

STREAM_HOURLY_ALERT_COUNTS = f"""
WITH {VALID_DETECTIONS}
SELECT date_trunc('hour', scored_at) AS hour_start, {SEVERITY} AS severity, count(*) AS n_alerts,
    max(attack_prob) AS max_attack_prob
FROM usable WHERE {ENSEMBLE_OR_FLAG} GROUP BY ALL
"""

_TRAIN_FLOWS = "SELECT * FROM finite WHERE split_name = 'train'"
_FROM_LIVE_FLOWS = "FROM finite WHERE split_name IS DISTINCT FROM 'train'"
_SENSOR_WINDOWS = f"""
SELECT *, sensor_id AS live_group {_FROM_LIVE_FLOWS}
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY captured_at DESC, flow_id DESC) <= 500"""
_HOURLY_WINDOWS = (
    f"SELECT *, date_trunc('hour', captured_at) AS live_group {_FROM_LIVE_FLOWS}"
)

STREAM_SENSOR_DRIFT_REPORT = f"""
WITH {FINITE_FLOWS}, {psi_cte(_TRAIN_FLOWS, _SENSOR_WINDOWS)}
SELECT live_group AS sensor_id, feature, n_flows, psi, status, ref_mean, live_mean, {SHIFT},
    {SHIFT_STATUS} AS shift_status
FROM stability
"""

STREAM_DRIFT_MONITOR = f"""
SELECT sensor_id, max(n_flows)::INT AS window_size, bool_or(by_psi OR by_shift) AS has_drift,
    coalesce(list(feature ORDER BY feature) FILTER (by_psi OR by_shift), []) AS flagged_features,
    count(*) FILTER (by_psi)::INT AS n_flagged_psi, count(*) FILTER (by_shift)::INT AS n_flagged_shift,
    max(psi) FILTER (n_flows >= 50) AS top_psi
FROM (
    SELECT *, n_flows >= 50 AND psi > 0.25 AS by_psi, n_flows >= 50 AND rel_shift >= 0.2 AS by_shift
    FROM ({STREAM_SENSOR_DRIFT_REPORT})
) GROUP BY sensor_id
"""

STREAM_HOURLY_PSI = f"""
WITH {FINITE_FLOWS}, {psi_cte(_TRAIN_FLOWS, _HOURLY_WINDOWS)}
SELECT live_group AS hour_start, feature, n_flows, psi, status FROM stability WHERE n_flows >= 50
"""

STREAM_VERDICT_MATCHING = f"""
WITH {OUTCOMES}
SELECT verdict_id, detection_id, sensor_id, {decision(ENSEMBLE_OR_FLAG)} AS decision, verdict AS truth,
    (epoch_us(labelled_at) - epoch_us(scored_at)) / 1e6 AS delay_seconds
FROM outcomes WHERE labelled_at BETWEEN scored_at AND scored_at + INTERVAL 24 HOURS
"""

STREAM_QUALITY_TRACKER = f"""
WITH {ROLLING_CHECKS}
SELECT * EXCLUDE (verdict_id, step_no), count(*) FILTER (degraded) OVER sensor AS n_degradation_alerts
FROM checks WINDOW sensor AS (PARTITION BY sensor_id) QUALIFY step_no = max(step_no) OVER sensor
"""

STREAM_ADAPTIVE_THRESHOLD = f"""
WITH RECURSIVE {ADAPTIVE_STEPS}
SELECT sensor_id, max(step_no) AS n_outcomes, least(n_outcomes, 200)::INT AS window_size,
    arg_max(hundredths, step_no) / 100 AS current_threshold
FROM steps GROUP BY sensor_id
"""

_HOURLY_COUNTS = f"""
SELECT date_trunc('hour', labelled_at) AS hour_start, {confusion_counts_sql(ENSEMBLE_OR_FLAG)} FROM outcomes GROUP BY ALL"""

STREAM_METRIC_SNAPSHOTS = f"""
WITH {OUTCOMES}, {measured(_HOURLY_COUNTS)}
SELECT hour_start, n AS n_outcomes, if(n >= 10, macro_precision, NULL) AS macro_precision,
    if(n >= 10, macro_recall, NULL) AS macro_recall, if(n >= 10, macro_f1, NULL) AS macro_f1
FROM measured
"""
