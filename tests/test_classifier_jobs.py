"""Test iterative, sampling and approximate classifier jobs against brute-force references."""

import bisect
import math
import statistics
from collections import Counter
from datetime import timedelta

import pytest

from flowsieve.operators.flows import FEATURES
from flowsieve.plans.model_training import refresh_model_leaves
from flowsieve.plans.monitoring import backfill_alerts
from tests import brute_force, made_up
from tests.brute_force import features, group_by
from tests.comparing import assert_same_rows, collect_rows, read_table_rows


def test_botnet_groups_match_connected_components(run, data_dir):
    model = brute_force.saved_models(data_dir)[-1]
    flagged_flows = [
        row | {"minute": row["started_at"].replace(second=0, microsecond=0)}
        for row in filter(model.flags, read_table_rows(data_dir, "flow_captures"))
        if None not in (row["source_ip"], row["destination_ip"], row["started_at"])
    ]
    groups = group_by(flagged_flows, "destination_ip", "minute").values()
    roots = brute_force.components(
        [row["source_ip"] for row in group] for group in groups
    )
    sizes = Counter(roots.values())
    expected = [(source_ip, root, sizes[root]) for source_ip, root in roots.items()]
    assert_same_rows(run("botnet_groups", data_dir), expected)


def test_calibration_converges_to_optimum(run, data_dir):
    rows = brute_force.training_rows(data_dir)
    n_attacks = sum(row["label_name"] == "DDoS" for row in rows)
    targets = {
        True: (n_attacks + 1) / (n_attacks + 2),
        False: 1 / (len(rows) - n_attacks + 2),
    }
    curves = group_by(run("calibrate_alert_probability", data_dir), "model_id")
    for model in brute_force.saved_models(data_dir):
        (curve,) = curves[model.id]
        assert (curve["n_attacks"], curve["n_others"]) == (
            n_attacks,
            len(rows) - n_attacks,
        )
        slope_grad = intercept_grad = 0
        for row in rows:
            x = model.margin(features(row)) * (1 if model.labels[1] == "DDoS" else -1)
            probability = 1 / (1 + math.exp(-curve["slope"] * x - curve["intercept"]))
            residual = probability - targets[row["label_name"] == "DDoS"]
            slope_grad = slope_grad + residual * x
            intercept_grad = intercept_grad + residual
        assert (slope_grad, intercept_grad) == pytest.approx((0, 0), abs=1e-7)


def test_calibration_handles_separable_and_constant_margins(run, tmp_path):
    flows = [made_up.flow(i, attack=i < 3, bwd_packets="1") for i in range(5003)]
    input_dir = made_up.write_tables(tmp_path, labelled_flows=flows)
    curves = {
        row["model_id"]: row for row in run("calibrate_alert_probability", input_dir)
    }
    assert (curves[9]["slope"], curves[9]["intercept"]) == (None, None)
    for margin, odds in ((0.7, 4), (-0.6, 1 / 5001)):
        fitted_log_odds = curves[4]["slope"] * (margin + 0.04) + curves[4]["intercept"]
        assert fitted_log_odds == pytest.approx(math.log(odds), abs=1e-9)


def test_leaves_are_refitted_per_boosting_round(spark, data_dir, tmp_path):
    model = brute_force.saved_models(data_dir)[-1]
    rows = [
        {"y": 2 * model.labels.index(row["label_name"]) - 1, "margin": 0.0}
        | dict(enumerate(leaf["node_no"] for leaf in model.leaves(features(row))))
        for row in brute_force.training_rows(data_dir)
        if row["label_name"] in model.labels
    ]
    expected = []
    for tree_no, (weight, nodes) in enumerate(zip(model.weights, model.trees)):
        rows_by_leaf = group_by(rows, tree_no)
        for node_no in (
            node_no for node_no, node in nodes.items() if node["feature_no"] is None
        ):
            targets = [
                (
                    4 * row["y"] / (1 + math.exp(2 * row["y"] * row["margin"]))
                    if tree_no
                    else row["y"]
                )
                for row in rows_by_leaf[node_no]
            ]
            value = (
                round(statistics.fmean(targets), 9)
                if targets
                else nodes[node_no]["node_value"]
            )
            expected.append(
                (tree_no, node_no, len(targets), nodes[node_no]["node_value"], value)
            )
            for row in rows_by_leaf[node_no]:
                row["margin"] += weight * value
    assert_same_rows(
        collect_rows(refresh_model_leaves(spark, data_dir, str(tmp_path))), expected
    )
    (saved_model,) = brute_force.saved_models(tmp_path)
    for tree_no, node_no, *_, value in expected:
        assert saved_model.trees[tree_no][node_no]["node_value"] == pytest.approx(
            value, abs=2e-9
        )


def test_permutation_importance_approximates_exact_expectation(run, odd_dir):
    model = brute_force.saved_models(odd_dir)[-1]
    rows = brute_force.training_rows(odd_dir)
    samples = [(features(row), row["label_name"] == "DDoS") for row in rows]

    def accuracy(dataset):
        return statistics.fmean(
            (model.label(x) == "DDoS") == is_attack for x, is_attack in dataset
        )

    actual = group_by(run("permutation_importance", odd_dir), "feature")
    assert actual.keys() == set(FEATURES)
    for i, name in enumerate(FEATURES):
        expected = sum(
            n
            / len(samples)
            * accuracy(((*x[:i], value, *x[i + 1 :]), y) for x, y in samples)
            for value, n in Counter(x[i] for x, _ in samples).items()
        )
        _, baseline, permuted, importance = actual[name][0].values()
        assert (baseline, importance) == pytest.approx(
            (accuracy(samples), baseline - permuted)
        )
        assert permuted == pytest.approx(expected, abs=1.5 / math.sqrt(len(samples)))


def test_stratified_sample_has_exact_size_and_is_representative(run, data_dir):
    model = brute_force.saved_models(data_dir)[-1]
    scorable = filter(features, read_table_rows(data_dir, "flow_captures"))
    points = [
        (row["flow_id"], model.flags(row), *features(row)[:2]) for row in scorable
    ]
    actual = group_by(run("sample_packet_profile", data_dir), "is_flagged")
    for is_flagged in (True, False):
        stratum = [point for point in points if point[1] == is_flagged]
        sample = {tuple(row.values())[:4] for row in actual[is_flagged]}
        assert sample <= set(stratum) and len(sample) == len(actual[is_flagged]) == min(
            1000, len(stratum)
        )
        assert {row["sample_weight"] for row in actual[is_flagged]} == {
            len(stratum) / len(sample)
        }
        for i in (0, 2, 3):
            median = statistics.median_low(point[i] for point in stratum)
            fractions = [
                statistics.fmean(p[i] <= median for p in rows)
                for rows in (stratum, sample)
            ]
            assert fractions[0] == pytest.approx(fractions[1], abs=0.06)


def test_approx_quantiles_are_within_rank_tolerance(run, data_dir):
    quantiles = group_by(
        run("approx_feature_quantiles", data_dir), "label_name", "feature"
    )
    for label, rows in group_by(
        brute_force.training_rows(data_dir), "label_name"
    ).items():
        for name, column in zip(FEATURES, zip(*map(features, rows))):
            values = sorted(filter(math.isfinite, column))
            actual = quantiles.pop((label, name), [])
            assert sorted(row["cut_no"] for row in actual) == (
                list(range(1, 32)) if values else []
            )
            for *_, cut_no, n_values, value in map(dict.values, actual):
                min_rank = bisect.bisect_left(values, value) + 1
                max_rank = bisect.bisect(values, value)
                tolerance = 0.001 * len(values) + 1
                assert n_values == len(values) and min_rank <= max_rank
                assert (
                    min_rank - tolerance
                    <= cut_no * n_values / 32
                    <= max_rank + tolerance
                )
    assert not quantiles


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    days = [made_up.START + timedelta(days=offset) for offset in (2, 3, 4)]
    history_dir = str(tmp_path / "history")

    def run_backfill(name, day_by_flow_id, dates=None):
        feed = [
            made_up.flow(i, True, written_at=days[day])
            for i, day in day_by_flow_id.items()
        ]
        input_dir = made_up.write_tables(tmp_path / name, flow_feed=feed)
        alerts_df = backfill_alerts(spark, input_dir, history_dir, dates)
        return sorted(row["record_id"] for row in collect_rows(alerts_df))

    assert run_backfill("all", {1: 0, 2: 1, 3: 2}) == [1, 2, 3]
    assert run_backfill("changed", {4: 1, 5: 2}, [days[1].date()]) == [1, 3, 4]
    assert run_backfill("emptied", {}, [days[0].date()]) == [3, 4]
