"""Reference implementations of the reports in numpy and pandas. Each report function is named after its query."""

from functools import cache

import numpy as np
import pandas as pd

from flowwarden.config import TEST_DAYS, TRAIN_DAYS, WEEKDAYS
from flowwarden.schema import FEATURES
from tests.support import pairwise_auc

NAMES = list(FEATURES)
MODELS = ("random_forest", "isolation_forest", "ensemble_or", "ensemble_and")
CLASSES = {"ATTACK": True, "BENIGN": False}


def assert_frame_matches(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert that every column of ``actual`` matches ``expected``, aligning rows by the leading key columns."""
    list_mask = [isinstance(value, np.ndarray | list) for value in actual.iloc[0]]
    sort_keys = [
        name
        for name, is_list in zip(actual, list_mask)
        if not is_list and actual[name].dtype.kind != "f"
    ][:3]
    actual, expected = actual.sort_values(sort_keys), expected.sort_values(sort_keys)
    for name, is_list in zip(actual, list_mask):
        if is_list or actual[name].dtype.kind == "f":
            values = (
                np.hstack(list(df[name])).astype(float) for df in (actual, expected)
            )
            np.testing.assert_allclose(*values, rtol=1e-7, atol=1e-9, err_msg=name)
        else:
            assert list(actual[name]) == list(expected[name]), name


def read(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else 0.0


def quality(y_true, y_pred) -> dict:
    y_true = np.asarray(y_true)
    y_pred = np.asarray(y_pred)
    tn, fp, fn, tp = np.bincount(2 * y_true + y_pred, minlength=4).tolist()
    per_class = {
        name: (
            safe_divide(class_tp, class_tp + class_fp),
            safe_divide(class_tp, class_tp + class_fn),
            safe_divide(2 * class_tp, 2 * class_tp + fp + fn),
            class_tp + class_fn,
        )
        for name, class_tp, class_fp, class_fn in (
            ("ATTACK", tp, fp, fn),
            ("BENIGN", tn, fn, fp),
        )
        if class_tp + fp + fn
    }
    return {
        **dict(
            tp=tp,
            fp=fp,
            fn=fn,
            tn=tn,
            n_flags=tp + fp,
            per_class=per_class,
            accuracy=(tp + tn) / len(y_true),
        ),
        **dict(
            zip(
                ("macro_precision", "macro_recall", "macro_f1"),
                np.mean(list(per_class.values()), axis=0),
            )
        ),
        **dict(
            zip(
                ("attack_precision", "attack_recall", "attack_f1"),
                per_class.get("ATTACK", (0.0,) * 3),
            )
        ),
        **dict(
            fpr=safe_divide(fp, fp + tn),
            fnr=safe_divide(fn, fn + tp),
            attack_f2=safe_divide(5 * tp, 5 * tp + 4 * fn + fp),
        ),
    }


def with_model_flags(df):
    df = df[df.attack_prob.between(0, 1) & np.isfinite(df.if_score)]
    rf_flags = df.attack_prob >= 0.5
    if_flags = df.if_score < 0
    return df.assign(
        **dict(
            zip(MODELS, (rf_flags, if_flags, rf_flags | if_flags, rf_flags & if_flags))
        )
    )


def with_binary_labels(df):
    return df.assign(
        attack=df.label != "BENIGN",
        binary_label=np.where(df.label == "BENIGN", "BENIGN", "ATTACK"),
    )


def with_rank(rows, value, name):
    rows = pd.DataFrame(rows)
    order = rows.assign(merit=-rows[value].round(9)).sort_values(["merit", name]).index
    return rows.loc[order].assign(rank_no=range(1, len(rows) + 1))


def matches_any_rule(flows):
    port = flows.destination_port
    packets = flows.total_fwd_packets
    return (
        (flows.syn_flag_count / packets.clip(lower=1) > 0.9)
        | ((flows.flow_duration < 500_000) & (packets <= 2) & port.isin(range(1, 1024)))
        | (flows.total_length_of_fwd_packets > 5e6)
        | (flows.flow_packets_s > 1e5)
    )


@cache
def finite(data_dir):
    flows = with_binary_labels(read(data_dir, "flows"))
    split_by_day = dict.fromkeys(TRAIN_DAYS, "train") | dict.fromkeys(TEST_DAYS, "test")
    return flows.assign(split_name=flows.capture_day.map(split_by_day))[
        np.isfinite(flows[NAMES]).all(axis=1)
    ]


def clean(data_dir, days=None):
    flows = finite(data_dir).dropna(subset="label")
    return flows[flows.capture_day.isin(days)] if days else flows


@cache
def saved_scores(data_dir):
    flows = finite(data_dir)
    catalog = read(data_dir, "feature_catalog").set_index("feature")
    scaled = ((flows[NAMES] - catalog.saved_mean) / catalog.saved_scale)[
        NAMES
    ].to_numpy()
    trees = read(data_dir, "model_trees")

    def evaluate_tree(nodes, node_index=0):
        node = nodes[int(node_index)]
        if node["left_child"] is None:
            return np.full(len(flows), node["node_value"])
        child_values = evaluate_tree(nodes, node["left_child"]), evaluate_tree(
            nodes, node["right_child"]
        )
        return np.where(
            scaled[:, int(node["feature_pos"])] <= node["cut"], *child_values
        )

    means = {
        name: np.mean(list(map(evaluate_tree, group.nodes)), axis=0)
        for name, group in trees.groupby("model_name")
    }
    if_score = -(2 ** -means["isolation_forest"]) - trees.score_offset[0]
    return with_model_flags(
        flows.assign(attack_prob=means["random_forest"], if_score=if_score)
    )


def scored_test_days(data_dir):
    return saved_scores(data_dir).loc[clean(data_dir, TEST_DAYS).index]


def load_backtest_predictions(data_dir):
    return with_binary_labels(
        with_model_flags(read(data_dir, "backtest_scores").dropna(subset="label"))
    )


def get_model_scores(df):
    return {"random_forest": df.attack_prob, "isolation_forest": -df.if_score}


def logged(data_dir):
    return (
        read(data_dir, "detections")
        .drop_duplicates("detection_id")
        .sort_values(["scored_at", "detection_id"])
    )


def latencies(detections):
    return np.sort(
        detections.latency_ms[
            np.isfinite(detections.latency_ms) & (detections.latency_ms >= 0)
        ]
    )


def missing_value_report(data_dir):
    for feature, values in read(data_dir, "flows")[NAMES].items():
        if n_invalid := (~np.isfinite(values)).sum():
            counts = dict(
                nan_count=values.isna().sum(),
                inf_count=np.isinf(values).sum(),
                total_bad=n_invalid,
            )
            yield dict(feature=feature, pct_bad=100 * n_invalid / len(values), **counts)


def per_day_summary(data_dir):
    for day, n_raw in read(data_dir, "flows").capture_day.value_counts().items():
        is_attack = clean(data_dir, [day]).attack
        counts = dict(
            n_rows=len(is_attack),
            n_attacks=is_attack.sum(),
            n_benign=(~is_attack).sum(),
        )
        counts |= dict(n_raw=n_raw, n_dropped=n_raw - len(is_attack))
        yield dict(capture_day=day, attack_pct=100 * is_attack.mean(), **counts)


def class_balance_and_weights(data_dir):
    for split, flows in clean(data_dir).groupby("split_name"):
        counts = flows.binary_label.value_counts()
        for label, n in counts.items():
            ratios = dict(
                pct=100 * n / len(flows), class_weight=len(flows) / len(counts) / n
            )
            ratios |= dict(benign_per_attack=counts.BENIGN / counts.ATTACK)
            yield dict(split_name=split, binary_label=label, n_flows=n, **ratios)


def attack_type_distribution(data_dir):
    attack_regex = r"DDoS|PortScan|Bot|Infiltration|Heartbleed|(FTP|SSH)-Patator|Web Attack - (Brute Force|XSS|Sql Injection)"
    attack_regex += "|DoS (slowloris|Slowhttptest|Hulk|GoldenEye)"
    labels = clean(data_dir).label.str.replace("[\ufffd\x96\u2013]", "-", regex=True)
    df = labels.rename("attack_type").value_counts().reset_index(name="n_flows")
    taxonomy = np.select(
        [df.attack_type == "BENIGN", df.attack_type.str.fullmatch(attack_regex)],
        [*CLASSES][::-1],
        None,
    )
    pct = 100 * df.n_flows / len(labels)
    return with_rank(
        df.assign(pct=pct, is_rare=pct < 0.1, taxonomy_class=taxonomy),
        "n_flows",
        "attack_type",
    )


def feature_summary_by_class(data_dir):
    values = (
        clean(data_dir)
        .melt("binary_label", NAMES, "feature")
        .groupby(["binary_label", "feature"])
        .value
    )
    return values.agg(["mean", "std", "min", "max"]).add_suffix("_value").reset_index()


def label_correlation_top(data_dir):
    flows = clean(data_dir)
    non_constant = (name for name in NAMES if flows[name].nunique() > 1)
    rows = [
        dict(
            feature=name,
            abs_correlation=abs(np.corrcoef(flows[name], flows.attack)[0, 1]),
        )
        for name in non_constant
    ]
    return with_rank(rows, "abs_correlation", "feature").head(20)


def feature_group_vectors(data_dir):
    flows = clean(data_dir)
    groups = (
        read(data_dir, "feature_catalog")
        .sort_values("feature_pos")
        .groupby("feature_group")
    )
    return {"flow_id": flows.flow_id} | {
        name: list(flows[list(group.feature)].to_numpy()) for name, group in groups
    }


def engineered_feature_table(data_dir):
    flows = clean(data_dir, WEEKDAYS)
    values = flows[NAMES]
    is_train = flows.split_name == "train"
    values = values.clip(
        values[is_train].quantile(0.01), values[is_train].quantile(0.99), axis=1
    )
    skewed_cols = values.columns[
        (values[is_train].min() >= 0) & (values[is_train].skew().abs() > 3)
    ]
    values[skewed_cols] = np.log1p(values[skewed_cols])
    values = ((values - values[is_train].mean()) / values[is_train].std(ddof=0)).fillna(
        0
    ) * (values[is_train].nunique() > 1)
    return flows.assign(features=list(values.to_numpy()))


def mutual_information_selection(data_dir):
    flows, rows = clean(data_dir, TRAIN_DAYS), []
    for name in NAMES:
        deciles = 10 * (flows[name].rank(method="min") - 1) // len(flows)
        joint = pd.crosstab(deciles, flows.attack, normalize=True).to_numpy()
        lift = joint / np.outer(joint.sum(axis=1), joint.sum(axis=0))
        rows.append(
            dict(
                feature=name,
                mutual_information=joint[joint > 0] @ np.log(lift[joint > 0]),
            )
        )
    return with_rank(rows, "mutual_information", "feature").eval(
        "is_selected = rank_no <= 30"
    )


def mean_shift_report(data_dir):
    ref_mean, live_mean = (
        clean(data_dir, days)[NAMES].mean() for days in (TRAIN_DAYS, TEST_DAYS)
    )
    rel_shift = (live_mean - ref_mean).abs() / (ref_mean.abs() + 1e-9)
    status = np.select([rel_shift >= 0.2, rel_shift >= 0.1], ["ALERT", "WARNING"], "OK")
    shifts = dict(abs_shift=abs(live_mean - ref_mean), rel_shift=rel_shift)
    return dict(
        feature=NAMES, ref_mean=ref_mean, live_mean=live_mean, status=status, **shifts
    )


def kl_divergence_report(data_dir):
    splits = clean(data_dir, TRAIN_DAYS), clean(data_dir, TEST_DAYS)
    for name in NAMES:
        low, high = pd.concat([split[name] for split in splits]).agg(["min", "max"])
        bins = (
            (50 * (split[name] - low) / (high - low or 1)).astype(int).clip(upper=49)
            for split in splits
        )
        p, q = (
            np.bincount(bin_ids, minlength=50) * 50 / len(bin_ids) / (high - low or 1)
            + 1e-9
            for bin_ids in bins
        )
        yield dict(
            feature=name, kl_divergence=p / p.sum() @ np.log(p / p.sum() * q.sum() / q)
        )


def model_comparison_table(data_dir):
    flows = scored_test_days(data_dir)
    metrics_by_model = {
        name: quality(flows.attack, flows[name])
        | {"auc": pairwise_auc(score, flows.attack)}
        for name, score in get_model_scores(flows).items()
    }
    for (
        metric
    ) in "accuracy attack_precision attack_recall attack_f1 macro_f1 fpr fnr auc tp fn fp".split():
        yield {"metric": metric} | {
            name: metrics[metric] for name, metrics in metrics_by_model.items()
        }


def ensemble_comparison(data_dir):
    flows = scored_test_days(data_dir)
    anomaly_score = (flows.if_score.max() - flows.if_score) / np.ptp(flows.if_score)
    flows = flows.assign(
        weighted_vote=(0.55 * flows.attack_prob + 0.52 * anomaly_score) / 1.07 >= 0.5
    )
    return [
        dict(model_name=name, **quality(flows.attack, flows[name]))
        for name in (*MODELS, "weighted_vote")
    ]


def anomaly_threshold_study(data_dir):
    flows = scored_test_days(data_dir)
    score = -flows.if_score
    candidates = [
        dict(threshold=threshold, **quality(flows.attack, score >= threshold))
        for threshold in np.unique(score)
    ]
    yield dict(
        setting="saved", threshold=0.0, **quality(flows.attack, flows.isolation_forest)
    )
    for metric in ("f1", "f2"):
        yield dict(
            setting=f"{metric}_optimal",
            **max(candidates, key=lambda candidate: candidate[f"attack_{metric}"]),
        )


def coverage_by_attack_type(data_dir):
    for label, flows in scored_test_days(data_dir).groupby("label"):
        rule_hits = matches_any_rule(flows)
        model_misses = ~flows.ensemble_or
        masks = dict(
            n_forest=flows.random_forest,
            n_isolation=flows.isolation_forest,
            n_rules=rule_hits,
        )
        masks |= dict(
            n_rules_only=rule_hits & model_misses, n_unflagged=~rule_hits & model_misses
        )
        yield dict(label=label, n_flows=len(flows)) | {
            name: mask.sum() for name, mask in masks.items()
        }


def confusion_matrices(data_dir):
    for true_label, df in load_backtest_predictions(data_dir).groupby("binary_label"):
        for name in MODELS[:3]:
            for predicted_label, flag in CLASSES.items():
                mask = df[name] == flag
                cell = dict(n_rows=mask.sum(), row_share=mask.mean())
                yield dict(
                    model_name=name,
                    true_label=true_label,
                    predicted_label=predicted_label,
                    **cell,
                )


def classification_report(data_dir):
    df = load_backtest_predictions(data_dir)
    columns = ("class_precision", "class_recall", "class_f1", "support")
    for name in MODELS[:3]:
        report = quality(df.attack, df[name])["per_class"]
        class_metrics = np.array(list(report.values()))
        for average, weights in (
            ("macro avg", None),
            ("weighted avg", class_metrics[:, 3]),
        ):
            report[average] = *np.average(
                class_metrics[:, :3], axis=0, weights=weights
            ), len(df)
        yield from (
            dict(zip(columns, values), model_name=name, class_name=label)
            for label, values in report.items()
        )


def model_ranking(data_dir):
    df = load_backtest_predictions(data_dir)
    y_true = df.attack
    metrics = [
        dict(model_name=name, mcc=y_true.corr(df[name]), **quality(y_true, df[name]))
        for name in MODELS
    ]
    return with_rank(metrics, "macro_f1", "model_name").rename(
        columns={"attack_recall": "detection_rate"}
    )


def recall_drop(data_dir):
    for name, recalls in (
        load_backtest_predictions(data_dir)
        .query("attack")
        .groupby("capture_day")[list(MODELS[:3])]
        .mean()
        .items()
    ):
        baseline = recalls["Tuesday"]
        later_recalls = recalls[list(WEEKDAYS[2:])]
        worst = dict(worst_day=later_recalls.idxmin(), worst_recall=later_recalls.min())
        yield dict(
            model_name=name,
            baseline_recall=baseline,
            recall_drop=baseline - later_recalls.min(),
            **worst,
        )


def score_ecdf(data_dir):
    for label, df in load_backtest_predictions(data_dir).groupby("binary_label"):
        for point_no, (score, n) in enumerate(
            (-df.if_score).value_counts().sort_index().cumsum().items(), 1
        ):
            yield dict(
                binary_label=label,
                point_no=point_no,
                score=score,
                n_at_or_below=n,
                ecdf=n / len(df),
            )


def score_density(data_dir):
    edges = np.histogram_bin_edges(-load_backtest_predictions(data_dir).if_score, 100)
    for label, df in load_backtest_predictions(data_dir).groupby("binary_label"):
        bins = zip(
            edges,
            *(
                np.histogram(-df.if_score, edges, density=normalize)[0]
                for normalize in (False, True)
            ),
        )
        for bin_no, (start, n, density) in enumerate(bins):
            yield dict(
                binary_label=label,
                bin_no=bin_no,
                bin_start=start,
                n_rows=n,
                density=density,
            )


def score_ks_statistic(data_dir):
    df = load_backtest_predictions(data_dir)
    for name, score in get_model_scores(df).items():
        ecdf = pd.crosstab(score, df.binary_label, normalize="columns").cumsum()
        ecdf_diff = (ecdf.ATTACK - ecdf.BENIGN).abs()
        counts = dict(n_attacks=df.attack.sum(), n_benign=sum(~df.attack))
        yield dict(
            model_name=name,
            ks_statistic=ecdf_diff.max(),
            at_score=ecdf_diff.idxmax(),
            **counts,
        )


@cache
def precision_recall_curves(data_dir):
    df = load_backtest_predictions(data_dir)
    points = []
    for name, score in get_model_scores(df).items():
        for point_no, threshold in enumerate([np.nan, *np.unique(score)[::-1]]):
            points.append(
                dict(
                    model_name=name,
                    point_no=point_no,
                    threshold=threshold,
                    **quality(df.attack, score >= threshold),
                )
            )
    return pd.DataFrame(points).eval(
        "attack_precision = attack_precision + (point_no == 0)"
    )


def roc_curves(data_dir):
    return precision_recall_curves(data_dir).rename(columns={"attack_recall": "tpr"})


def curve_areas(data_dir):
    df = load_backtest_predictions(data_dir)
    for name, curve in precision_recall_curves(data_dir).groupby("model_name"):
        pr_auc = np.trapezoid(curve.attack_precision, curve.attack_recall)
        prevalence = df.attack.mean()
        areas = dict(
            pr_auc=pr_auc,
            average_precision=(
                curve.attack_precision * curve.attack_recall.diff()
            ).sum(),
        )
        areas |= dict(roc_auc=pairwise_auc(get_model_scores(df)[name], df.attack))
        yield dict(
            model_name=name, no_skill=prevalence, lift=pr_auc / prevalence, **areas
        )


def threshold_sweep(data_dir):
    df = load_backtest_predictions(data_dir)
    for point_no, threshold in enumerate(np.linspace(0.01, 0.99, 1000)[::-1], 1):
        yield dict(
            point_no=point_no,
            threshold=threshold,
            **quality(df.attack, df.attack_prob >= threshold),
        )


def daily_alert_summary(data_dir):
    df = with_model_flags(logged(data_dir))
    features = [
        {name: value or 0.0 for name, value in (snapshot or {}).items()}
        for snapshot in df.feature_snapshot
    ]
    df = df[df.ensemble_or | matches_any_rule(pd.DataFrame(features, df.index))]
    p, s = df.attack_prob, df.if_score
    severities = np.select(
        [(p > 0.95) & (s < 0), (p > 0.85) | (s < -0.05), p > 0.7],
        ["CRITICAL", "HIGH", "MEDIUM"],
        "LOW",
    )
    for (day, severity), alerts in df.groupby([df.scored_at.dt.date, severities]):
        counts = dict(n_alerts=len(alerts), n_rule_only=(~alerts.ensemble_or).sum())
        yield dict(
            alert_date=day,
            severity=severity,
            avg_attack_prob=alerts.attack_prob.mean(),
            **counts,
        )


def feed_stats(data_dir):
    for sensor, feed in (
        with_model_flags(logged(data_dir))
        .groupby("sensor_id")
        .tail(200)
        .groupby("sensor_id")
    ):
        flagged = feed.ensemble_or
        rf_flagged = feed.random_forest
        yield {
            **dict(
                sensor_id=sensor,
                n_total=len(feed),
                n_attacks=flagged.sum(),
                n_benign=(~flagged).sum(),
            ),
            **dict(
                attack_pct=100 * flagged.mean(),
                rf_attacks=rf_flagged.sum(),
                rf_benign=(~rf_flagged).sum(),
            ),
            **dict(
                avg_confidence=0.5 + (feed.attack_prob - 0.5).abs().mean(),
                avg_latency_ms=latencies(feed).mean(),
            ),
        }


def confidence_histogram(data_dir):
    for sensor, df in with_model_flags(logged(data_dir)).groupby("sensor_id"):
        confidence = 5_000 + abs(
            (10_000 * df.attack_prob.tail(200)).round().astype(int) - 5_000
        )
        for bin_no, n in enumerate(
            np.bincount((confidence // 1_000).clip(upper=9), minlength=10)
        ):
            yield dict(sensor_id=sensor, bin_no=bin_no, bin_start=bin_no / 10, n_rows=n)


def attack_indicator_series(data_dir):
    for sensor, df in with_model_flags(logged(data_dir)).groupby("sensor_id"):
        yield dict(
            sensor_id=sensor,
            attack_series=list(df.ensemble_or.tail(20)),
            last_scored_at=df.scored_at.max(),
        )


def latency_summary(data_dir):
    for sensor, df in logged(data_dir).groupby("sensor_id"):
        latencies_ms = latencies(df)
        stats = {
            f"{name}_ms": getattr(np, name)(latencies_ms)
            for name in ("mean", "median", "min", "max")
        }
        stats |= {
            f"p{percentile}_ms": latencies_ms[percentile * len(latencies_ms) // 100]
            for percentile in (95, 99)
        }
        yield dict(sensor_id=sensor, n_rows=len(latencies_ms), **stats)


def monitoring_input_checks(data_dir):
    detections = logged(data_dir)
    verdicts = read(data_dir, "verdicts").drop_duplicates("verdict_id")
    failure_masks = {
        "prob_missing": detections.attack_prob.isna(),
        "prob_out_of_range": (detections.attack_prob < 0)
        | (detections.attack_prob > 1),
        "score_missing": detections.if_score.isna(),
        "score_infinite": np.isinf(detections.if_score),
        "verdict_invalid": ~verdicts.verdict.isin(CLASSES),
        "verdict_unmatched": ~verdicts.detection_id.isin(detections.detection_id),
    }
    for name, failed in failure_masks.items():
        yield dict(
            check_name=name,
            n_checked=len(failed),
            n_failed=failed.sum(),
            passed=not failed.any(),
        )


def acceptance_gate(data_dir):
    detections = with_model_flags(logged(data_dir))
    verdicts = read(data_dir, "verdicts").sort_values(["labelled_at", "verdict_id"])
    labelled = detections.merge(
        verdicts[verdicts.verdict.isin(CLASSES)].drop_duplicates(
            "detection_id", keep="last"
        )
    )
    y_true = labelled.verdict == "ATTACK"
    latencies_ms = latencies(detections)
    metrics = quality(y_true, labelled.ensemble_or) | {
        "auc": pairwise_auc(labelled.attack_prob, y_true)
    }
    for metric, threshold in {
        "macro_f1": 0.9,
        "macro_recall": 0.92,
        "macro_precision": 0.85,
        "auc": 0.95,
    }.items():
        yield dict(
            metric=metric,
            observed=metrics[metric],
            required=threshold,
            passed=metrics[metric] >= threshold,
        )
    p95_latency = latencies_ms[95 * len(latencies_ms) // 100]
    yield dict(
        metric="p95_latency_ms",
        observed=p95_latency,
        required=10.0,
        passed=p95_latency <= 10,
    )
