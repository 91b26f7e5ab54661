"""Shared DuckDB fragments for the SQL versions of the queries. They favour readability over performance."""

from flowwarden.schema import FEATURES

FINITE_FLOWS = f"""
finite AS (
    SELECT *, [{", ".join(FEATURES)}] AS features,
        CASE WHEN capture_day IN ('Monday', 'Tuesday', 'Wednesday') THEN 'train'
            WHEN capture_day IN ('Thursday', 'Friday') THEN 'test' END AS split_name
    FROM flows WHERE {" AND ".join(f"isfinite({name})" for name in FEATURES)}
)"""

CLEAN_FLOWS = f"""{FINITE_FLOWS},
clean AS (
    SELECT *, label <> 'BENIGN' AS is_attack,
        if(label = 'BENIGN', 'BENIGN', 'ATTACK') AS binary_label
    FROM finite WHERE label IS NOT NULL
)"""

UNNEST_FEATURES = f"""
unnest(features) AS value, unnest({list(FEATURES)}) AS feature, unnest(range({len(FEATURES)})) AS pos
"""

FEATURE_VALUES = f"""{CLEAN_FLOWS},
feature_values AS (SELECT flow_id, split_name, is_attack, binary_label, {UNNEST_FEATURES} FROM clean)"""

VALID_SCORES = "attack_prob BETWEEN 0 AND 1 AND isfinite(if_score)"
FOREST_FLAG = "(attack_prob >= 0.5)"
ISOLATION_FLAG = "(if_score < 0)"
ENSEMBLE_OR_FLAG = f"({FOREST_FLAG} OR {ISOLATION_FLAG})"
ENSEMBLE_AND_FLAG = f"({FOREST_FLAG} AND {ISOLATION_FLAG})"
MODEL_FLAGS = {
    "random_forest": FOREST_FLAG,
    "isolation_forest": ISOLATION_FLAG,
    "ensemble_or": ENSEMBLE_OR_FLAG,
}

SEVERITY = """
CASE WHEN attack_prob > 0.95 AND if_score < 0 THEN 'CRITICAL'
    WHEN attack_prob > 0.85 OR if_score < -0.05 THEN 'HIGH'
    WHEN attack_prob > 0.7 THEN 'MEDIUM' ELSE 'LOW' END"""

VALID_DETECTIONS = f"""
usable AS (
    SELECT *, row_number() OVER (
        PARTITION BY sensor_id ORDER BY scored_at DESC, detection_id DESC
    ) AS age
    FROM (SELECT DISTINCT * FROM detections WHERE {VALID_SCORES})
)"""

OUTCOMES = f"""{VALID_DETECTIONS},
outcomes AS (
    SELECT *, verdict = 'ATTACK' AS is_attack,
        row_number() OVER (PARTITION BY sensor_id ORDER BY labelled_at, verdict_id) AS step_no
    FROM (SELECT DISTINCT * FROM verdicts WHERE verdict IN ('ATTACK', 'BENIGN'))
    JOIN usable USING (detection_id)
)"""


def decision(flag: str) -> str:
    """Build an expression that maps true to ATTACK and false to BENIGN, preserving nulls."""
    return f"CASE WHEN {flag} THEN 'ATTACK' WHEN NOT {flag} THEN 'BENIGN' END"


def share(numerator: str, denominator: str) -> str:
    """Build a safe division that returns 0 for a zero denominator or a null operand."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def nan_to_null(expr: str) -> str:
    """Build an expression that replaces NaN with null."""
    return f"if(isnan({expr}), NULL, {expr})"


def confusion_counts_sql(flag: str, over_clause: str = "") -> str:
    """Build the four confusion matrix counts for a prediction flag, as aggregates or over a window."""
    return f"""
    count(*) FILTER (is_attack AND {flag}) {over_clause} AS tp,
    count(*) FILTER (NOT is_attack AND {flag}) {over_clause} AS fp,
    count(*) FILTER (is_attack AND NOT {flag}) {over_clause} AS fn,
    count(*) FILTER (NOT is_attack AND NOT {flag}) {over_clause} AS tn"""


def measured(counts_query: str) -> str:
    """Build the ``measured`` CTE, which adds classification metrics to a query of confusion counts."""
    return f"""
measured AS (
    SELECT *, tp + fp + fn + tn AS n,
        (tp + fp + fn > 0)::INT + (tn + fp + fn > 0)::INT AS n_classes,
        {share("tp + tn", "n")} AS accuracy,
        {share("tp", "tp + fp")} AS attack_precision,
        {share("tp", "tp + fn")} AS attack_recall,
        {share("2 * tp", "2 * tp + fp + fn")} AS attack_f1,
        {share("5 * tp", "5 * tp + 4 * fn + fp")} AS attack_f2,
        {share("tn", "tn + fn")} AS benign_precision,
        {share("tn", "tn + fp")} AS benign_recall,
        {share("2 * tn", "2 * tn + fp + fn")} AS benign_f1,
        {share("attack_precision + benign_precision", "n_classes")} AS macro_precision,
        {share("attack_recall + benign_recall", "n_classes")} AS macro_recall,
        {share("attack_f1 + benign_f1", "n_classes")} AS macro_f1,
        {share("fp", "fp + tn")} AS fpr,
        {share("fn", "fn + tp")} AS fnr,
        (tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn) AS margins,
        {share("tp * tn - fp * fn", "sqrt(margins)")} AS mcc
    FROM ({counts_query})
)"""


def model_metrics_cte(model_flags: dict[str, str], by: str = "") -> str:
    """Build the ``measured`` CTE with per-model metrics from ``scored``; a non-empty ``by`` must end in a comma."""
    return measured(
        " UNION ALL ".join(
            f"SELECT '{name}' AS model_name, * FROM (SELECT {by} {confusion_counts_sql(flag)} FROM scored GROUP BY ALL)"
            for name, flag in model_flags.items()
        )
    )


def auc(score: str, from_clause: str = "scored") -> str:
    """Build a scalar subquery that computes ROC AUC from the mean rank of the attack rows."""
    return f"""(
    SELECT (avg(midrank) FILTER (is_attack) - (count(*) FILTER (is_attack) + 1) / 2)
        / nullif(count(*) FILTER (NOT is_attack), 0)
    FROM (
        SELECT is_attack,
            (rank() OVER (ORDER BY {score}) + count(*) OVER (ORDER BY {score})) / 2 AS midrank
        FROM {from_clause}
    )
)"""


def saved_model_scores_cte(input_query: str) -> str:
    """Build the ``scored`` CTE, which adds both saved models' scores to each row (null if ``features`` is null)."""
    return f"""
to_score AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ({input_query})),
tree_nodes AS (
    SELECT tree_id, model_name, score_offset, generate_subscripts(nodes, 1) - 1 AS node,
        unnest(nodes, recursive := true)
    FROM model_trees
),
standardised AS MATERIALIZED (
    SELECT id, feature_pos, (features[feature_pos + 1] - saved_mean) / saved_scale AS z
    FROM to_score, feature_catalog
),
walk AS (
    SELECT id, tree_id, 0 AS node FROM to_score, model_trees WHERE features IS NOT NULL
    UNION ALL
    SELECT id, tree_id, if(z <= cut, left_child, right_child)
    FROM walk JOIN tree_nodes USING (tree_id, node) JOIN standardised USING (id, feature_pos)
),
leaf_means AS (
    -- Decimals add up alike in any order, so flows that reach the same leaves stay tied.
    SELECT id, model_name, score_offset, sum(node_value::DECIMAL(38, 18))::DOUBLE / count(*) AS mean
    FROM walk JOIN tree_nodes USING (tree_id, node) WHERE left_child IS NULL GROUP BY ALL
),
scored AS MATERIALIZED (
    SELECT * FROM to_score LEFT JOIN (
        SELECT id, max(mean) FILTER (model_name = 'random_forest') AS attack_prob,
            max(-pow(2, -mean) - score_offset) FILTER (model_name = 'isolation_forest') AS if_score
        FROM leaf_means GROUP BY id
    ) USING (id)
)"""


def rule_matches(feature_template: str) -> str:
    """Build an expression listing matched signatures; ``feature_template`` reads the feature named by ``{0}``."""
    syn_count = feature_template.format("syn_flag_count")
    fwd_packets = feature_template.format("total_fwd_packets")
    port = feature_template.format("destination_port")
    return f"""list_filter([
    if({fwd_packets} IS NOT NULL AND {nan_to_null(f"{syn_count} / greatest({fwd_packets}, 1)")} > 0.9,
        'SYN_FLOOD', NULL),
    if({feature_template.format("flow_duration")} < 500000 AND {fwd_packets} <= 2
        AND {port} BETWEEN 1 AND 1023 AND {port} = floor({port}), 'PORT_SCAN', NULL),
    if({feature_template.format("total_length_of_fwd_packets")} > 5000000, 'LARGE_OUTBOUND', NULL),
    if({feature_template.format("flow_packets_s")} > 100000, 'HIGH_PKT_RATE', NULL)
], lambda name: name IS NOT NULL)"""


def psi_cte(baseline_query: str, live_query: str) -> str:
    """Build the ``stability`` CTE with PSI and baseline and live means per ``feature`` and ``live_group``."""
    return f"""
trained AS (SELECT {UNNEST_FEATURES} FROM ({baseline_query})),
live AS (SELECT live_group, {UNNEST_FEATURES} FROM ({live_query})),
bins AS (
    SELECT *, low + (high - low) * bin / 10 AS opens, low + (high - low) * (bin + 1) / 10 AS closes
    FROM (SELECT feature, min(value) AS low, max(value) AS high FROM trained GROUP BY feature),
        range(10) AS numbers(bin)
),
shares AS (
    SELECT live_group, feature, bin, count(*) AS n_flows, avg(value) AS mean,
        1e-6 + avg((low < high AND value >= opens AND if(bin = 9, value <= high, value < closes))::INT)
            AS share
    FROM (FROM live UNION ALL BY NAME FROM trained) JOIN bins USING (feature) GROUP BY ALL
),
stability AS (
    SELECT l.live_group, feature, max(l.n_flows) AS n_flows,
        max(t.mean) AS ref_mean, max(l.mean) AS live_mean,
        sum((l.share - t.share) * ln(l.share / t.share)) AS psi,
        CASE WHEN psi > 0.25 THEN 'SIGNIFICANT' WHEN psi > 0.1 THEN 'MODERATE' ELSE 'STABLE' END
            AS status
    FROM shares l JOIN shares t USING (feature, bin)
    WHERE l.live_group IS NOT NULL AND t.live_group IS NULL GROUP BY l.live_group, feature
)"""
