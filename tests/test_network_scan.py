"""Tests for isolation forest scoring of network flows and the reports derived from it."""

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsieve.analysis import scans
from flowsieve.models import isolation_forest, isolation_trees
from flowsieve.models.isolation_forest import Forest, ForestSettings, fit_forest
from flowsieve.operators.flows import SCAN_FEATURES, zero_fill_features
from flowsieve.plans.network_scan import scan_network_flows
from flowsieve.sources.filesystem import current_version
from flowsieve.sources.tables import read_table
from tests import brute_force, made_up
from tests.brute_force import group_by, is_finite, scan_point
from tests.comparing import assert_same_rows, collect_rows, read_table_rows


def _get_feature_vector(row):
    return tuple(row[name] for name in SCAN_FEATURES)


def _filter_anomalies(rows):
    return [row for row in rows if row["anomaly_score"] == -1]


def _build_trees(nodes):
    feature_indices = {name: i for i, name in enumerate(SCAN_FEATURES)}
    return [
        {
            n["node_no"]: (
                feature_indices.get(n["feature"]),
                n["threshold"],
                n["n_rows"],
            )
            for n in tree
        }
        for tree in group_by(nodes, "tree_no").values()
    ]


def test_forest_is_well_formed(run, data_dir):
    nodes = run("fit_isolation_forest", data_dir)
    assert {node["tree_no"] for node in nodes} == set(range(100))
    for tree in _build_trees(nodes):
        assert tree[1][2] == 256 and max(tree) < 512
        for node_no, (feature, threshold, n_rows) in tree.items():
            assert n_rows > 0 and (feature is None) == (threshold is None)
            assert node_no == 1 or tree[node_no // 2][0] is not None
            assert (
                feature is None
                or n_rows == tree[2 * node_no][2] + tree[2 * node_no + 1][2]
            )


def test_batch_and_streaming_scores_match_fitted_forest(run, data_dir):
    trees = _build_trees(run("fit_isolation_forest", data_dir))

    def score_and_classify(point):
        if not is_finite(point):
            return None, None
        score = brute_force.isolation_score(trees, point)
        return score, -1 if round(score, 9) > 0.5 else 1

    expected = [
        (
            row["flow_id"],
            row["source_ip"],
            *scan_point(row),
            *score_and_classify(scan_point(row)),
        )
        for row in read_table_rows(data_dir, "flow_captures")
    ]
    assert_same_rows(run("scan_network_flows", data_dir), expected)
    expected = [
        (record_id, len(records), *score_and_classify(scan_point(records[0])))
        for record_id, records in group_by(
            read_table_rows(data_dir, "flow_feed"), "record_id"
        ).items()
        if is_finite(scan_point(records[0]))
    ]
    assert_same_rows(run("stream_flow_outliers", data_dir), expected)


def test_scores_approximate_reference_forest(run, data_dir):
    scored = [
        row for row in run("scan_network_flows", data_dir) if row["anomaly_score"]
    ]
    reference_scores = brute_force.reference_isolation_scores(
        list(map(_get_feature_vector, scored))
    )
    errors = [
        abs(row["isolation_score"] - reference_scores[_get_feature_vector(row)])
        for row in scored
    ]
    assert max(errors) < 0.06 and statistics.fmean(errors) < 0.015


@pytest.mark.parametrize("row_id", ["id", None])
def test_sample_pool_is_representative_of_large_table(spark, row_id):
    value = F.when(F.col("id") % 3 == 0, 50.0).otherwise(F.col("id") % 100 + 0.0)
    df = spark.range(300_000).select(
        "id", F.when(F.col("id") == 7, 1e6).otherwise(value)
    )
    df = df.toDF("id", "x")
    nodes_df = fit_forest(df, ["x"], row_id)
    assert_same_rows(
        collect_rows(fit_forest(df.repartition(5), ["x"], row_id)),
        collect_rows(nodes_df),
    )
    scored_df = (
        Forest.from_nodes(nodes_df, ["x"])
        .score(df)
        .select("x", "isolation_score")
        .distinct()
    )
    reference_scores = brute_force.reference_isolation_scores(
        [(x,) for x in df.toArrow()["x"].to_pylist()]
    )
    scores = scored_df.collect()
    assert len(scores) == len(reference_scores) and dict(scores)[1e6] > 0.6
    assert all(
        score == pytest.approx(reference_scores[x,], abs=0.04) for x, score in scores
    )


@pytest.mark.parametrize("tail", [0.1, 5.0])
def test_scores_and_attributions_are_independent_of_batch_size(tail):
    points = np.random.default_rng(1).lognormal(3, tail, (8000, 3)).round(1)
    nodes = isolation_trees.build_trees(points, n_trees=30, sample_size=512, seed=[1])
    boundary_points = np.repeat(nodes.threshold[nodes.is_split, None], 3, axis=1)
    points = np.concatenate(
        [points, boundary_points, [[0, -np.inf, 0], [np.inf, 0, np.nan]]]
    )
    cases = {isolation_trees.score: points, isolation_trees.attribute: points[:-2]}
    for compute, rows in cases.items():
        batched = np.concatenate(
            [compute(nodes, batch) for batch in np.array_split(rows, 200)]
        )
        assert np.array_equal(compute(nodes, rows), batched, equal_nan=True)


def test_splitting_large_group_preserves_scores(spark, odd_dir, monkeypatch):
    flows_df = zero_fill_features(read_table(spark, odd_dir, "flow_captures"))
    flows_df = flows_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(9)))
    ).select(
        (F.col("flow_id") * 10 + F.col("copy")).alias("flow_id"),
        "file_name",
        *SCAN_FEATURES,
    )
    settings = ForestSettings(n_trees=10, sample_size=32)
    expected = collect_rows(scans.score_flows_by(flows_df, "file_name", settings))
    assert (
        max(map(len, group_by(expected, "file_name").values())) > 2 * settings.pool_size
    )
    monkeypatch.setattr(isolation_forest, "ROWS_PER_SLICE", 400)
    assert_same_rows(
        collect_rows(scans.score_flows_by(flows_df, "file_name", settings)), expected
    )


def test_extreme_values_are_scored_and_infinite_values_reported(
    spark, tmp_path, caplog
):
    raw_values = [
        "1.7e308",
        "-1.7e308",
        "5e-324",
        "0",
        "1",
        "1.0000000000000002",
        "inf",
    ]
    captures = [
        made_up.flow(i, bwd_packets=value) for i, value in enumerate(raw_values)
    ]
    input_dir = made_up.write_tables(tmp_path, flow_captures=captures)
    scanned_df = scan_network_flows(spark, input_dir, str(tmp_path / "out"))
    scores = dict(scanned_df.select("flow_id", "isolation_score").collect())
    assert scores.pop(6) is None and all(0 < score < 1 for score in scores.values())
    assert min(scores[0], scores[1]) > max(scores[flow_id] for flow_id in (2, 3, 4, 5))
    assert "1 flows are not scored, as bwd_packets is infinite" in caplog.text
    (unscored,) = spark.read.parquet(
        current_version(spark, f"{tmp_path}/out/unscored")
    ).collect()
    assert (unscored.flow_id, unscored.infinite_columns) == (6, ["bwd_packets"])
    clean_dir = made_up.write_tables(tmp_path / "clean", flow_captures=captures[:6])
    scan_network_flows(spark, clean_dir, str(tmp_path / "out"))
    assert spark.read.parquet(
        current_version(spark, f"{tmp_path}/out/unscored")
    ).isEmpty()


def test_threat_report_returns_one_verdict_per_capture_file(run, tmp_path):
    rng = random.Random(4)
    values_by_file = {
        "same.csv": ["3"] * 20 + ["inf"],
        "one.csv": ["3"],
        "infinite.csv": ["inf", "-inf"],
        "flood.csv": ["3"] * 50 + ["90000"],
    }
    captures = [
        made_up.flow(rng.getrandbits(60), file_name=name, fwd_packets=value)
        for name, raw_values in values_by_file.items()
        for value in raw_values
    ]
    assert_same_rows(
        run(
            "network_threat_report",
            made_up.write_tables(tmp_path, flow_captures=captures),
        ),
        [
            ("same.csv", 21, 1, 0, "healthy", None),
            ("one.csv", 1, 0, 0, "healthy", None),
            ("infinite.csv", 2, 2, 0, "error", None),
            (
                "flood.csv",
                51,
                0,
                1,
                "critical",
                "Network Anomaly (DDoS / Exfiltration)",
            ),
        ],
    )


def test_anomaly_counts_per_file_approximate_reference_forest(run, odd_dir):
    reports = group_by(run("network_threat_report", odd_dir), "file_name")
    for name, rows in group_by(
        read_table_rows(odd_dir, "flow_captures"), "file_name"
    ).items():
        (report,) = reports.pop(name)
        points = list(filter(is_finite, map(scan_point, rows)))
        reference_scores = (
            brute_force.reference_isolation_scores(points) if points else {}
        )
        min_count, max_count = (
            sum(reference_scores[p] > threshold for p in points)
            for threshold in (0.55, 0.45)
        )
        assert (report["n_flows"], report["n_infinite"]) == (
            len(rows),
            len(rows) - len(points),
        )
        assert min_count <= report["n_anomalies"] <= max_count
    assert not reports


def test_charts_match_scan_results(run, data_dir):
    scored = [
        row for row in run("scan_network_flows", data_dir) if row["anomaly_score"]
    ]
    rows_by_point = group_by(scored, "fwd_packets", "bwd_packets")
    expected = [
        (*point, len(rows), len(_filter_anomalies(rows)))
        for point, rows in rows_by_point.items()
    ]
    assert_same_rows(run("packet_profile", data_dir), expected)

    iat_means = [row["flow_iat_mean"] for row in _filter_anomalies(scored)]
    bins = run("anomaly_iat_histogram", data_dir)
    max_edge = max(row["bin_end"] for row in bins)
    assert sum(row["count"] for row in bins) == len(iat_means)
    for _, low, high, count in map(dict.values, bins):
        assert count == sum(
            low <= iat < high or iat == high == max_edge for iat in iat_means
        )


def test_feature_effects_sum_to_log_score(run, data_dir):
    explanations = run("explain_flow_outliers", data_dir)
    anomalies = _filter_anomalies(run("scan_network_flows", data_dir))
    assert (
        group_by(explanations, "flow_id").keys()
        == group_by(anomalies, "flow_id").keys()
    )
    for row in explanations:
        effects = {name: row[f"{name}_effect"] for name in SCAN_FEATURES}
        expected_total = math.log2(2 * row["isolation_score"])
        assert sum(effects.values()) == pytest.approx(expected_total, abs=1e-8)
        assert effects[row["top_feature"]] == max(effects.values())


def test_explanation_identifies_injected_outlier_feature(run, tmp_path):
    rng = random.Random(6)
    captures = [
        made_up.flow(i, **{name: str(rng.gauss(500, 10)) for name in SCAN_FEATURES})
        for i in range(200)
    ]
    captures[0]["bwd_packets"], captures[1]["flow_iat_mean"] = "9000", "0"
    rows = run(
        "explain_flow_outliers", made_up.write_tables(tmp_path, flow_captures=captures)
    )
    explanations = {
        row["flow_id"]: (row["top_feature"], row["top_direction"]) for row in rows
    }
    assert (explanations[0], explanations[1]) == (
        ("bwd_packets", "high"),
        ("flow_iat_mean", "low"),
    )


def test_per_label_metrics_match_unsupervised_scan(run, odd_dir, tmp_path):
    labelled = read_table_rows(odd_dir, "labelled_flows")
    labels = {row["flow_id"]: row["label_name"] for row in labelled}
    scanned = run(
        "scan_network_flows", made_up.write_tables(tmp_path, flow_captures=labelled)
    )
    scored = [
        row | {"label": labels[row["flow_id"]]}
        for row in scanned
        if row["anomaly_score"]
    ]
    expected = [
        (
            label,
            len(rows),
            len(_filter_anomalies(rows)),
            statistics.mean(r["isolation_score"] for r in rows),
        )
        for label, rows in group_by(scored, "label").items()
    ]
    assert_same_rows(run("forest_vs_labels", odd_dir), expected)


def test_returns_top_outliers_missed_by_classifier_per_file(run, data_dir):
    model = brute_force.saved_models(data_dir)[-1]
    anomalies = _filter_anomalies(run("scan_network_flows", data_dir))
    scores = {row["flow_id"]: row["isolation_score"] for row in anomalies}
    probabilities = {
        row["flow_id"]: row["attack_probability"]
        for row in run("classify_flows", data_dir)
    }
    expected = []
    for name, rows in group_by(
        read_table_rows(data_dir, "flow_captures"), "file_name"
    ).items():
        missed_ids = [
            r["flow_id"] for r in rows if r["flow_id"] in scores and not model.flags(r)
        ]
        for rank, flow_id in enumerate(
            sorted(missed_ids, key=lambda i: (-scores[i], i))[:20], start=1
        ):
            expected.append(
                (flow_id, name, rank, scores[flow_id], probabilities.get(flow_id))
            )
    assert_same_rows(run("outliers_missed_by_classifier", data_dir), expected)
