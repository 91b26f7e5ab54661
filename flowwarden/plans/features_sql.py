"""DuckDB versions of the deterministic feature queries."""

from flowwarden.plans.inputs_sql import CLEAN_FLOWS, FEATURE_VALUES
from flowwarden.schema import FEATURE_GROUPS

RATIO_AND_PORT_FEATURES = f"""
WITH {CLEAN_FLOWS}
SELECT flow_id, if(packets > 0, total_fwd_packets / (packets + 1e-9), 0.5) AS fwd_pkt_ratio,
    if(packets > 0, (total_length_of_fwd_packets + total_length_of_bwd_packets) / (packets + 1e-9), 0)
        AS bytes_per_packet,
    flow_duration * flow_packets_s AS flow_volume_proxy,
    (destination_port > 1023)::INT + (destination_port > 49151)::INT AS port_category
FROM (SELECT *, total_fwd_packets + total_backward_packets AS packets FROM clean)
"""

_GROUP_LISTS = ", ".join(
    f"list(value ORDER BY feature_pos) FILTER (feature_group = '{group}') AS \"{group}\""
    for group in FEATURE_GROUPS
)

FEATURE_GROUP_VECTORS = f"""
WITH {FEATURE_VALUES}
SELECT flow_id, {_GROUP_LISTS}
FROM feature_values JOIN feature_catalog USING (feature) GROUP BY flow_id
"""

_IS_SKEWED = """
coalesce(min(value) >= 0 AND min(value) < max(value) AND abs(skewness(value)) > 3, false)"""

LOG_TRANSFORM_SKEWED = f"""
WITH {FEATURE_VALUES},
choices AS (SELECT feature, {_IS_SKEWED} AS logged FROM feature_values GROUP BY feature)
SELECT flow_id, list(if(logged, ln(1 + value), value) ORDER BY pos) AS features,
    count(*) FILTER (logged)::INT AS n_logged
FROM feature_values JOIN choices USING (feature) GROUP BY flow_id
"""


def _clipped_cte(fit_predicate: str) -> str:
    return f"""
clipped AS (
    SELECT flow_id, split_name, pos, least(greatest(value, low), high) AS value
    FROM feature_values JOIN (
        SELECT pos, quantile_cont(value, 0.01) AS low, quantile_cont(value, 0.99) AS high
        FROM feature_values WHERE {fit_predicate} GROUP BY pos
    ) USING (pos)
)"""


CLIP_OUTLIERS = f"""
WITH {FEATURE_VALUES}, {_clipped_cte("true")}
SELECT flow_id, list(value ORDER BY pos) AS features FROM clipped GROUP BY flow_id
"""

ENGINEERED_FEATURE_TABLE = f"""
WITH {FEATURE_VALUES}, {_clipped_cte("split_name = 'train'")},
tamed AS (
    SELECT flow_id, split_name, pos, if(logged, ln(1 + value), value) AS value
    FROM clipped JOIN (
        SELECT pos, {_IS_SKEWED} AS logged FROM clipped WHERE split_name = 'train' GROUP BY pos
    ) USING (pos)
)
SELECT flow_id, split_name, list(if(varies, (value - mean) / deviation, 0) ORDER BY pos) AS features
FROM tamed JOIN (
    SELECT pos, avg(value) AS mean, stddev_pop(value) AS deviation, min(value) < max(value) AS varies
    FROM tamed WHERE split_name = 'train' GROUP BY pos
) USING (pos)
WHERE split_name IS NOT NULL GROUP BY ALL
"""

VARIANCE_FILTER = f"""
WITH {FEATURE_VALUES}
SELECT feature, var_pop(value) AS feature_variance, feature_variance > 0.01 AS is_kept
FROM feature_values WHERE split_name = 'train' GROUP BY feature
"""

MUTUAL_INFORMATION_SELECTION = f"""
WITH {FEATURE_VALUES},
binned AS (
    SELECT feature, is_attack,
        10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1)
            // count(*) OVER (PARTITION BY feature) AS bin
    FROM feature_values WHERE split_name = 'train'
),
information AS (
    SELECT feature,
        ln(2) * (entropy(bin) + entropy(is_attack) - entropy(2 * bin + is_attack::INT))
            AS mutual_information
    FROM binned GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY round(mutual_information, 9) DESC, feature)::INT AS rank_no,
    rank_no <= 30 AS is_selected
FROM information
"""
