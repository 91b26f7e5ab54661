"""DuckDB versions of the queries on capture files, uploads and scoring requests."""

from flowwarden.plans.inputs_sql import (
    ENSEMBLE_OR_FLAG,
    FOREST_FLAG,
    ISOLATION_FLAG,
    decision,
    saved_model_scores_cte,
)

HEADERS = "(SELECT list(header_name ORDER BY feature_pos) FROM feature_catalog)"


def _split_csv_lines(table: str) -> str:
    return f"""
    SELECT *, {HEADERS} AS expected,
        string_split(replace(coalesce(csv_text, ''), chr(13) || chr(10), chr(10)), chr(10)) AS lines,
        if(lines[1] = '', [], [trim(name) FOR name IN string_split(lines[1], ',')]) AS trimmed,
        list_transform(
            trimmed, lambda name, i: if(list_position(trimmed, name) < i, name || '.1', name)
        ) AS names
    FROM {table}"""


def _data_lines(from_clause: str, columns: str) -> str:
    return f"""
    SELECT *, string_split(line, ',') AS fields
    FROM (SELECT {columns}, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM {from_clause})
    WHERE line_no > 1 AND line <> ''"""


def _parse_double(expr: str) -> str:
    pattern = r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"
    return (
        f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS DOUBLE), NULL)"
    )


def _all_finite(list_expr: str) -> str:
    return f"len(list_filter({list_expr}, lambda number: isfinite(number))) = 78"


CAPTURE_LINES = f"""
files AS (
    SELECT *, CASE
        WHEN starts_with(file_name, '.') OR NOT ends_with(file_name, '.csv') THEN 'ignored'
        WHEN row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC) > 1
            THEN 'superseded'
        WHEN len(list_filter(lines[2:], lambda line: line <> '')) = 0 THEN 'empty'
        WHEN names <> list_append(expected, 'Label') THEN 'bad_header'
        ELSE 'ok' END AS status
    FROM ({_split_csv_lines("capture_files")})
),
capture_lines AS (
    SELECT *, [{_parse_double("field")} FOR field IN fields[:78]] AS features, fields[79] AS label,
        len(fields) = 79 AND label <> '' AND {_all_finite("features")} AS is_kept
    FROM ({_data_lines("files WHERE status = 'ok'", "file_id, file_name")})
)"""

INGEST_CAPTURE_FILES = f"""
WITH {CAPTURE_LINES}
SELECT file_id, line_no::INT AS line_no, file_name, split_part(file_name, '-', 1) AS capture_day,
    features, label, if(label = 'BENIGN', 'BENIGN', 'ATTACK') AS binary_label
FROM capture_lines WHERE is_kept
"""

CAPTURE_INGEST_MANIFEST = f"""
WITH {CAPTURE_LINES},
counted AS (
    SELECT *, len(list_filter(lines[2:], lambda line: line <> '')) AS n_lines,
        (SELECT count(*) FROM capture_lines l WHERE l.file_id = files.file_id AND is_kept) AS n_kept
    FROM files WHERE status NOT IN ('ignored', 'superseded')
)
SELECT file_name, arrived_at, file_id, status,
    [name FOR name IN list_append(expected, 'Label') IF name NOT IN names] AS missing_columns,
    n_lines, n_lines - n_kept AS n_dropped, n_kept
FROM counted
"""

CAPTURE_FILE_REPORT = f"""
WITH {CAPTURE_LINES}
SELECT file_id, status, n_lines, n_malformed, n_incomplete, n_kept,
    100 * (n_lines - n_kept) / n_lines AS dropped_pct
FROM files LEFT JOIN (
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (len(fields) <> 79) AS n_malformed,
        count(*) FILTER (len(fields) = 79 AND NOT is_kept) AS n_incomplete,
        count(*) FILTER (is_kept) AS n_kept
    FROM capture_lines GROUP BY file_id
) USING (file_id)
"""

UPLOAD_SCHEMA_CHECK = f"""
WITH headed AS (
    SELECT *, [name FOR name IN expected IF name NOT IN names] AS missing
    FROM ({_split_csv_lines("uploads")})
)
SELECT upload_id, len(missing)::INT AS n_missing, missing[:10] AS first_missing,
    len([name FOR name IN names IF name NOT IN expected])::INT AS n_extra,
    sha256(coalesce(array_to_string(names, '|'), ''))[:8] AS fingerprint,
    names = expected AS is_compatible
FROM headed
"""

_UPLOAD_FEATURES = f"""
SELECT upload_id, line_no,
    if(len(fields) = len(names) AND {_all_finite("numbers")}, numbers, NULL) AS features
FROM (
    SELECT *, [
        if(name IN names, {_parse_double("fields[list_position(names, name)]")}, 0) FOR name IN expected
    ] AS numbers
    FROM ({_data_lines(f"({_split_csv_lines('uploads')})", "upload_id, names, expected")})
)"""

SCORE_UPLOADED_FILES = f"""
WITH RECURSIVE {saved_model_scores_cte(_UPLOAD_FEATURES)}
SELECT upload_id, line_no::INT AS line_no,
    coalesce(attack_prob, 0) AS attack_prob, coalesce(if_score, 0) AS if_score,
    coalesce({decision(FOREST_FLAG)}, 'ERR') AS rf_prediction,
    coalesce({decision(ISOLATION_FLAG)}, 'ERR') AS if_prediction,
    coalesce({decision(ENSEMBLE_OR_FLAG)}, 'ERR') AS final_decision
FROM scored
"""

UPLOAD_SCORE_SUMMARY = f"""
SELECT upload_id, count(*) AS n_flows, count(*) FILTER (final_decision = 'ATTACK') AS n_attacks,
    count(*) FILTER (final_decision = 'ERR') AS n_errors
FROM ({SCORE_UPLOADED_FILES}) GROUP BY upload_id
"""

REQUEST_BODIES = """
bodies AS (
    SELECT request_id, request_kind, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS body
    FROM (SELECT DISTINCT *, TRY_CAST(json_body AS JSON) AS parsed FROM score_requests)
)"""

VECTOR_PARTS = """
    if(json_type(vector) = 'ARRAY', json_extract_string(vector, '$[*]'), NULL) AS texts,
    [TRY_CAST(item AS DOUBLE) FOR item IN texts] AS numbers"""

VECTOR_STATUS = f"""
    WHEN len(texts) IS DISTINCT FROM 78 THEN 'wrong_length'
    WHEN list_count(numbers) < 78 THEN 'non_numeric'
    WHEN NOT {_all_finite("numbers")} THEN 'not_finite'
    ELSE 'ok'"""

_BATCH_VECTORS = f"""{REQUEST_BODIES},
batches AS (
    SELECT request_id,
        if(json_type(body, '$.flows') = 'ARRAY', json_extract(body, '$.flows[*]'), []) AS elements
    FROM bodies WHERE request_kind = 'batch'
),
vectors AS (
    SELECT *, {VECTOR_PARTS}
    FROM (
        SELECT request_id, len(elements) AS batch_size, unnest(elements) AS vector,
            (generate_subscripts(elements, 1) - 1)::INT AS flow_index
        FROM batches
    )
)"""

VALIDATE_BATCH_VECTORS = f"""
WITH {_BATCH_VECTORS},
problems AS (
    SELECT *,
        [i FOR i IN range(78) IF coalesce(isnan(numbers[i + 1]), true)] AS missing,
        [i FOR i IN range(78) IF isinf(numbers[i + 1])] AS infinite,
        CASE WHEN texts IS NULL OR list_count(numbers) < list_count(texts) THEN 'non_numeric'
            WHEN len(texts) <> 78 THEN 'wrong_length'
            WHEN len(missing) > 0 THEN 'nan'
            WHEN len(infinite) > 0 THEN 'infinite' END AS problem
    FROM vectors WHERE batch_size <= 1000
)
SELECT request_id, flow_index, problem,
    (CASE problem WHEN 'nan' THEN missing[:5] WHEN 'infinite' THEN infinite[:5] ELSE [] END)::INT[]
        AS bad_positions
FROM problems WHERE problem IS NOT NULL
UNION ALL
SELECT request_id, -1, if(len(elements) = 0, 'bad_body', 'too_large'), []
FROM batches WHERE len(elements) NOT BETWEEN 1 AND 1000
"""

_BATCH_FEATURES = f"""
SELECT request_id, flow_index, CASE {VECTOR_STATUS} END AS status,
    if(status = 'ok', numbers, NULL) AS features
FROM vectors
UNION ALL
SELECT request_id, -1, 'bad_body', NULL FROM batches WHERE len(elements) = 0"""

SCORE_BATCH_REQUESTS = f"""
WITH RECURSIVE {_BATCH_VECTORS}, {saved_model_scores_cte(_BATCH_FEATURES)}
SELECT request_id, flow_index, status, attack_prob, if_score, {decision(ENSEMBLE_OR_FLAG)} AS final_decision
FROM scored
"""
