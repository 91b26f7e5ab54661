"""DuckDB versions of the drift reports."""

from flowwarden.plans.inputs_sql import CLEAN_FLOWS, FEATURE_VALUES, psi_cte

SHIFT = """
    abs(live_mean - ref_mean) AS abs_shift, abs_shift / (abs(ref_mean) + 1e-9) AS rel_shift"""
SHIFT_STATUS = """
    CASE WHEN rel_shift >= 0.2 THEN 'ALERT' WHEN rel_shift >= 0.1 THEN 'WARNING' ELSE 'OK' END"""

MEAN_SHIFT_REPORT = f"""
WITH {FEATURE_VALUES}
SELECT *, {SHIFT}, {SHIFT_STATUS} AS status
FROM (
    SELECT feature, avg(value) FILTER (split_name = 'train') AS ref_mean,
        avg(value) FILTER (split_name = 'test') AS live_mean
    FROM feature_values GROUP BY feature HAVING count(DISTINCT split_name) = 2
)
"""

_TRAIN_TEST_PSI = psi_cte(
    "SELECT * FROM clean WHERE split_name = 'train'",
    "SELECT *, split_name AS live_group FROM clean WHERE split_name = 'test'",
)

PSI_REPORT = f"""
WITH {CLEAN_FLOWS}, {_TRAIN_TEST_PSI}
SELECT feature, psi, status FROM stability
"""

KL_DIVERGENCE_REPORT = f"""
WITH {FEATURE_VALUES},
sided AS (SELECT * FROM feature_values WHERE split_name IS NOT NULL),
bins AS (
    SELECT *, low + bin * width AS opens, low + (bin + 1) * width AS closes
    FROM (
        SELECT feature, min(value) AS low, (max(value) - min(value)) / 50 AS width
        FROM sided GROUP BY feature
    ), range(50) AS numbers(bin)
),
densities AS (
    SELECT split_name, feature, bin,
        avg((value >= opens AND (value < closes OR bin = 49))::INT) / nullif(max(width), 0) + 1e-9
            AS density
    FROM sided JOIN bins USING (feature) GROUP BY split_name, feature, bin
),
shares AS (
    SELECT *, density / sum(density) OVER (PARTITION BY split_name, feature) AS share FROM densities
)
SELECT feature, coalesce(sum(p.share * ln(p.share / q.share)), 0) AS kl_divergence
FROM shares p JOIN shares q USING (feature, bin)
WHERE p.split_name = 'train' AND q.split_name = 'test' GROUP BY feature
"""
