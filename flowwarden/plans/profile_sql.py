"""DuckDB SQL equivalents of the profiling queries."""

from flowwarden.functions.labels import ATTACK_TYPES
from flowwarden.plans.inputs_sql import (
    CLEAN_FLOWS,
    FEATURE_VALUES,
    UNNEST_FEATURES,
    share,
)
from flowwarden.schema import FEATURES

MISSING_VALUE_REPORT = f"""
SELECT feature, count(*) FILTER (value IS NULL OR isnan(value)) AS nan_count,
    count(*) FILTER (isinf(value)) AS inf_count, nan_count + inf_count AS total_bad,
    100 * total_bad / count(*) AS pct_bad
FROM (SELECT {UNNEST_FEATURES} FROM (SELECT [{", ".join(FEATURES)}] AS features FROM flows))
GROUP BY feature HAVING total_bad > 0
"""

PER_DAY_SUMMARY = f"""
WITH {CLEAN_FLOWS}
SELECT flows.capture_day, count(*) AS n_raw, count(*) - count(is_attack) AS n_dropped,
    count(is_attack) AS n_rows, count(*) FILTER (is_attack) AS n_attacks,
    count(*) FILTER (NOT is_attack) AS n_benign, {share("100 * n_attacks", "n_rows")} AS attack_pct
FROM flows LEFT JOIN clean USING (flow_id) GROUP BY flows.capture_day
"""

CLASS_BALANCE_AND_WEIGHTS = f"""
WITH {CLEAN_FLOWS},
splits AS (
    SELECT split_name, count(*) AS total, count(DISTINCT binary_label) AS n_classes,
        count(*) FILTER (NOT is_attack) / nullif(count(*) FILTER (is_attack), 0) AS benign_per_attack
    FROM clean GROUP BY split_name
)
SELECT split_name, binary_label, n_flows, 100 * n_flows / total AS pct,
    total / (n_classes * n_flows) AS class_weight, benign_per_attack
FROM (SELECT split_name, binary_label, count(*) AS n_flows FROM clean GROUP BY ALL)
JOIN splits USING (split_name)
"""

ATTACK_TYPE_DISTRIBUTION = rf"""
WITH {CLEAN_FLOWS},
types AS (
    SELECT regexp_replace(label, '[\x{{FFFD}}\x{{96}}\x{{2013}}]', '-', 'g') AS attack_type,
        count(*) AS n_flows
    FROM clean GROUP BY ALL
)
SELECT attack_type, row_number() OVER (ORDER BY n_flows DESC, attack_type)::INT AS rank_no, n_flows,
    100 * n_flows / sum(n_flows) OVER () AS pct, pct < 0.1 AS is_rare,
    CASE WHEN attack_type = 'BENIGN' THEN 'BENIGN' WHEN attack_type IN {ATTACK_TYPES} THEN 'ATTACK'
        END AS taxonomy_class
FROM types
"""

FEATURE_SUMMARY_BY_CLASS = f"""
WITH {FEATURE_VALUES}
SELECT binary_label, feature, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, max(value) AS max_value
FROM feature_values GROUP BY ALL
"""

LABEL_CORRELATION_TOP = f"""
WITH {FEATURE_VALUES},
correlations AS (
    SELECT feature, nullif(abs(corr(value, is_attack::INT)), 'nan'::DOUBLE) AS abs_correlation
    FROM feature_values GROUP BY feature
)
SELECT feature,
    row_number() OVER (ORDER BY round(abs_correlation, 9) DESC NULLS LAST, feature)::INT AS rank_no,
    abs_correlation
FROM correlations QUALIFY rank_no <= 20
"""

LEAKAGE_AUDIT = f"""
WITH {CLEAN_FLOWS}
SELECT captured_at::DATE AS captured_on, count(*) FILTER (split_name = 'train') AS n_train,
    count(*) FILTER (split_name = 'test') AS n_test, count(DISTINCT split_name) = 2 AS in_both
FROM clean WHERE split_name IS NOT NULL GROUP BY ALL
"""
