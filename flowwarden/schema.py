"""Feature names and the schemas of the input tables."""

import re

ATTACK = "ATTACK"
BENIGN = "BENIGN"
# Each class is encoded as its index in this tuple.
CLASS_ORDER = (ATTACK, BENIGN)

# The flow meter's CSV column names in file order; the duplicate column has the suffix ".1".
HEADER_NAMES = (
    "Destination Port",
    "Flow Duration",
    "Total Fwd Packets",
    "Total Backward Packets",
    "Total Length of Fwd Packets",
    "Total Length of Bwd Packets",
    "Fwd Packet Length Max",
    "Fwd Packet Length Min",
    "Fwd Packet Length Mean",
    "Fwd Packet Length Std",
    "Bwd Packet Length Max",
    "Bwd Packet Length Min",
    "Bwd Packet Length Mean",
    "Bwd Packet Length Std",
    "Flow Bytes/s",
    "Flow Packets/s",
    "Flow IAT Mean",
    "Flow IAT Std",
    "Flow IAT Max",
    "Flow IAT Min",
    "Fwd IAT Total",
    "Fwd IAT Mean",
    "Fwd IAT Std",
    "Fwd IAT Max",
    "Fwd IAT Min",
    "Bwd IAT Total",
    "Bwd IAT Mean",
    "Bwd IAT Std",
    "Bwd IAT Max",
    "Bwd IAT Min",
    "Fwd PSH Flags",
    "Bwd PSH Flags",
    "Fwd URG Flags",
    "Bwd URG Flags",
    "Fwd Header Length",
    "Bwd Header Length",
    "Fwd Packets/s",
    "Bwd Packets/s",
    "Min Packet Length",
    "Max Packet Length",
    "Packet Length Mean",
    "Packet Length Std",
    "Packet Length Variance",
    "FIN Flag Count",
    "SYN Flag Count",
    "RST Flag Count",
    "PSH Flag Count",
    "ACK Flag Count",
    "URG Flag Count",
    "CWE Flag Count",
    "ECE Flag Count",
    "Down/Up Ratio",
    "Average Packet Size",
    "Avg Fwd Segment Size",
    "Avg Bwd Segment Size",
    "Fwd Header Length.1",
    "Fwd Avg Bytes/Bulk",
    "Fwd Avg Packets/Bulk",
    "Fwd Avg Bulk Rate",
    "Bwd Avg Bytes/Bulk",
    "Bwd Avg Packets/Bulk",
    "Bwd Avg Bulk Rate",
    "Subflow Fwd Packets",
    "Subflow Fwd Bytes",
    "Subflow Bwd Packets",
    "Subflow Bwd Bytes",
    "Init_Win_bytes_forward",
    "Init_Win_bytes_backward",
    "act_data_pkt_fwd",
    "min_seg_size_forward",
    "Active Mean",
    "Active Std",
    "Active Max",
    "Active Min",
    "Idle Mean",
    "Idle Std",
    "Idle Max",
    "Idle Min",
)
LABEL_HEADER = "Label"

FEATURES = tuple(re.sub(r"\W", "_", name.lower()) for name in HEADER_NAMES)

FEATURE_GROUPS = (
    "flow_volume",
    "flow_timing",
    "flow_rates",
    "tcp_flags",
    "header",
    "bulk_and_subflow",
    "active_idle",
    "window_and_segment",
)

# Features used by the signature rules, logged with every detection and alert.
SNAPSHOT_FEATURES = (
    "destination_port",
    "flow_duration",
    "total_fwd_packets",
    "total_length_of_fwd_packets",
    "flow_packets_s",
    "syn_flag_count",
)

FLOW_RECORD_SCHEMA = ", ".join(f"{name} double" for name in FEATURES) + ", label string"
SNAPSHOT_TYPE = (
    "struct<" + ", ".join(f"{name}: double" for name in SNAPSHOT_FEATURES) + ">"
)
NODES_TYPE = (
    "array<struct<feature_pos: int, cut: double, left_child: int, right_child: int,"
    " cover: double, node_value: double>>"
)

TABLES = {
    "flows": (
        "flow_id bigint, sensor_id bigint, source_file string, capture_day string,"
        f" captured_at timestamp_ntz, {FLOW_RECORD_SCHEMA}"
    ),
    "capture_files": "file_id bigint, file_name string, arrived_at timestamp_ntz, csv_text string",
    "uploads": "upload_id bigint, uploaded_at timestamp_ntz, csv_text string",
    "score_requests": (
        "request_id bigint, sensor_id bigint, received_at timestamp_ntz, request_kind string,"
        " json_body string"
    ),
    "backtest_scores": (
        "score_id bigint, capture_day string, label string, attack_prob double, if_score double"
    ),
    "detections": (
        "detection_id bigint, sensor_id bigint, scored_at timestamp_ntz, logged_at timestamp_ntz,"
        f" attack_prob double, if_score double, latency_ms double, feature_snapshot {SNAPSHOT_TYPE}"
    ),
    "verdicts": (
        "verdict_id bigint, detection_id bigint, labelled_at timestamp_ntz, verdict string,"
        " judged_by string, remark string"
    ),
    "metric_reports": (
        "report_id bigint, reported_at timestamp_ntz, reporter string, json_body string"
    ),
    "registry_events": (
        "event_id bigint, happened_at timestamp_ntz, event_kind string, model_version string,"
        " model_name string, model_tag string, replaces boolean,"
        " quality struct<f1: double, recall: double, fpr: double, auc: double>"
    ),
    "feature_catalog": (
        "feature string, feature_pos int, header_name string, feature_group string,"
        " saved_mean double, saved_scale double"
    ),
    "model_trees": f"tree_id bigint, model_name string, score_offset double, nodes {NODES_TYPE}",
    "detection_rules": (
        "rule_id bigint, rule_name string, is_enabled boolean, severity string, conditions"
        " array<struct<feature: string, comparison: string, bound: double, denominator: string>>"
    ),
}
