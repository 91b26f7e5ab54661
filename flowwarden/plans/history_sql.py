"""DuckDB versions of the queries on the metric history and the model registry."""

from flowwarden.plans.inputs_sql import nan_to_null

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT')"

_REPORTS = f"""
reports AS (
    SELECT report_id, reported_at, coalesce(reporter, '') AS reporter, body,
        if(json_type(body, '$.model') = 'VARCHAR', body ->> '$.model', NULL) AS model_name,
        if(json_type(body, '$.f1') IN {_NUMBER_TYPES}, (body ->> '$.f1')::DOUBLE, NULL) AS f1
    FROM (SELECT DISTINCT *, TRY_CAST(json_body AS JSON) AS body FROM metric_reports)
    WHERE json_type(body) = 'OBJECT'
)"""

METRIC_STORE_APPEND = f"""
WITH {_REPORTS}
SELECT report_id, member.key AS metric, strftime(reported_at, '%Y-%m-%dT%H:%M:%SZ') AS recorded_at,
    reporter, model_name, member.value::DOUBLE AS metric_value
FROM reports, json_each(body) AS member WHERE member.type IN {_NUMBER_TYPES}
"""

METRIC_TREND = f"""
WITH {_REPORTS}
SELECT report_id, reporter, reported_at, row_number() OVER history AS step_no, f1,
    f1 - lag(f1) OVER history AS f1_change
FROM reports WHERE f1 IS NOT NULL
WINDOW history AS (PARTITION BY reporter ORDER BY reported_at, report_id)
"""

LATEST_METRIC_RECORDS = f"""
WITH {_REPORTS}
SELECT report_id, row_number() OVER (ORDER BY reported_at, report_id)::INT AS step_no, reported_at,
    reporter, model_name, f1
FROM (SELECT * FROM reports ORDER BY reported_at DESC, report_id DESC LIMIT 100)
"""

_LIFETIMES = """
calls AS (
    SELECT * REPLACE (coalesce(model_tag, '') AS model_tag),
        row_number() OVER (ORDER BY happened_at, event_id) AS step
    FROM (SELECT DISTINCT * FROM registry_events)
),
lifetimes AS (
    SELECT *, (
        SELECT min(later.step) FROM calls later
        WHERE later.step > entry.step AND (
            later.event_kind = 'delete' AND later.model_version = entry.model_version
            OR later.event_kind = 'register' AND later.replaces
                AND later.model_name = entry.model_name AND later.model_tag = entry.model_tag
        )
    ) AS removed_in
    FROM calls entry WHERE event_kind = 'register' AND model_name IS NOT NULL
)"""

MODEL_REGISTRY_MANIFEST = f"""
WITH {_LIFETIMES}
SELECT event_id, model_name, model_version, model_tag, happened_at AS registered_at,
    {nan_to_null("quality.f1")} AS f1, {nan_to_null("quality.recall")} AS recall,
    {nan_to_null("quality.fpr")} AS fpr, {nan_to_null("quality.auc")} AS auc
FROM lifetimes WHERE removed_in IS NULL
"""

UNKNOWN_VERSION_DELETIONS = f"""
WITH {_LIFETIMES}
SELECT event_id, happened_at, model_version
FROM calls ANTI JOIN lifetimes ON calls.step = removed_in WHERE event_kind = 'delete'
"""

BEST_REGISTERED_MODEL = f"""
SELECT model_name, metric, event_id, model_version, metric_value
FROM (
    SELECT *, unnest(['f1', 'fpr']) AS metric, unnest([f1, fpr]) AS metric_value
    FROM ({MODEL_REGISTRY_MANIFEST})
)
WHERE isfinite(metric_value)
QUALIFY row_number() OVER (
    PARTITION BY model_name, metric ORDER BY if(metric = 'f1', -f1, fpr), registered_at, event_id
) = 1
"""
