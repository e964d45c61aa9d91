"""Boundary tests for time windows, thresholds and tie-breaking, with hand-computed results.

All requests and flows here are synthetic.
"""

from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pytest

from flowsieve.plans.attacks import export_ddos_evidence
from flowsieve.sources.filesystem import current_version
from flowsieve.sources.model_store import load_classifier_groups
from tests import made_up
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import START, flow, log_line

MICROSECOND = 1e-6


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def make_denied_log_lines(ip, *offsets, status=401):
    return [log_line(ip, timestamp_at(offset), status) for offset in offsets]


@pytest.fixture
def result_of(run, tmp_path):
    def run_and_select(job, columns, **tables):
        rows = run(job, made_up.write_tables(tmp_path / job, 1, **tables))
        return list(map(itemgetter(*columns.split()), rows))

    return run_and_select


def test_burst_window_excludes_requests_exactly_one_minute_old(result_of):
    lines = make_denied_log_lines("inside", 0, *[59] * 9) + make_denied_log_lines(
        "outside", 0, *[60] * 9
    )
    lines += make_denied_log_lines("twice", *[200] * 10, *[100] * 10)
    log = made_up.log_rows(lines)
    actual = result_of("brute_force_bursts", "ip peak_load peak_at", access_log=log)
    assert_same_rows(
        actual, [("inside", 10, timestamp_at(59)), ("twice", 10, timestamp_at(100))]
    )


def test_gap_of_exactly_five_minutes_does_not_split_episode(result_of):
    starts = [(0, "10.0.0.9"), (300, "10.0.0.10"), (600 + MICROSECOND, None)]
    flows = [
        flow(i, True, started_at=timestamp_at(s), source_ip=ip)
        for i, (s, ip) in enumerate(starts)
    ]
    actual = result_of(
        "ddos_episodes", "episode_end n_flagged primary_suspect", flow_captures=flows
    )
    assert_same_rows(
        actual,
        [
            (timestamp_at(300), 2, "10.0.0.10"),
            (timestamp_at(600 + MICROSECOND), 1, None),
        ],
    )


def test_correlation_window_includes_flows_exactly_one_minute_from_error(result_of):
    starts = -60 - MICROSECOND, -60, 60, 60 + MICROSECOND
    flows = [
        flow(i, True, started_at=timestamp_at(start)) for i, start in enumerate(starts)
    ]
    tables = dict(
        flow_captures=flows,
        access_log=made_up.log_rows(make_denied_log_lines("10.0.0.9", 0, 0)),
    )
    actual = result_of(
        "cross_source_suspects", "n_errors n_flagged n_coinciding", **tables
    )
    assert actual == [(2, 4, 2)]


def test_ties_are_broken_by_smallest_ip_and_status(result_of):
    log = made_up.log_rows(
        make_denied_log_lines("10.0.0.9", 0, status=403)
        + make_denied_log_lines("10.0.0.10", 0, status=500)
    )
    actual = result_of(
        "daily_primary_suspects", "primary_suspect top_error_status", access_log=log
    )
    assert actual == [("10.0.0.10", 403)]


def test_probability_equal_to_threshold_does_not_alert(result_of):
    neutral_tree = dict(tree_id=1, model_id=5, tree_no=0, tree_weight=1.0)
    tables = {
        "model_trees": [dict(neutral_tree, nodes=[dict(node_no=1, node_value=0.0)])],
        "labelled_flows": [flow(0, True), flow(1), flow(2)],
    }
    columns = "threshold_percent true_alerts false_alerts"
    actual = result_of("alert_threshold_sweep", columns, **tables)
    assert_same_rows(
        actual, [(n, 1, 2) if n < 50 else (n, 0, 0) for n in range(1, 100)]
    )


def test_export_overwrites_previous_export(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for attack_ids in ([1, 2, 3], [4], []):
        captures = [flow(0), *(flow(flow_id, True) for flow_id in attack_ids)]
        input_dir = made_up.write_tables(
            tmp_path / str(len(attack_ids)), 1, flow_captures=captures
        )
        exported_df = export_ddos_evidence(spark, input_dir, output_dir)
        assert_same_rows(
            collect_rows(exported_df.select("flow_id")), list(zip(attack_ids))
        )
        report = Path(
            current_version(spark, output_dir), "security_report.txt"
        ).read_text()
        assert (
            report
            == f"AI Analysis Report\nTarget: flow_captures\nThreats: {len(attack_ids)}"
        )


@pytest.mark.parametrize(("days", "model_ids"), [(-1, []), (0, [9]), (2, [5])])
def test_loads_only_models_effective_on_date(spark, odd_dir, days, model_ids):
    groups = load_classifier_groups(spark, odd_dir, [START.date() + timedelta(days)])
    assert [model.model_id for group in groups for model in group] == model_ids
