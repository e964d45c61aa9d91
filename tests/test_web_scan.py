"""Tests for the web log scan, its reports, and sketch-based access log aggregations."""

import csv
import random
from collections import Counter
from pathlib import Path

import pytest

from flowsieve.plans.web_scan import scan_web_log
from flowsieve.sources.filesystem import current_version
from tests import brute_force, made_up
from tests.brute_force import group_by
from tests.comparing import assert_same_rows, collect_rows, run_job_sql, read_table_rows


def _filter_anomalies(rows):
    return [row for row in rows if row["anomaly_score"] == -1]


def _read_export(spark, output_dir, source_name):
    export_dir = Path(current_version(spark, str(output_dir)))
    records = []
    for part_file in (export_dir / f"anomalies_{source_name}.csv").glob("part-*.csv"):
        with part_file.open(newline="") as file:
            records += csv.DictReader(file)
    return records, (export_dir / "security_report.txt").read_text()


def test_scores_approximate_reference_isolation_forest(run, data_dir):
    scored = run("scan_web_log", data_dir)
    parsed = run_job_sql("parse_access_log", data_dir)
    assert_same_rows(
        [{name: row[name] for name in parsed[0]} for row in scored], parsed
    )
    vectors = brute_force.web_feature_vectors(scored)
    ref_scores = brute_force.reference_isolation_scores(vectors)
    for row, vector in zip(scored, vectors):
        assert (row["ip_count"], row["error_flag"]) == vector
        assert row["isolation_score"] == pytest.approx(ref_scores[vector], abs=0.04)
        assert row["anomaly_score"] == (
            -1 if round(row["isolation_score"], 9) > 0.5 else 1
        )
    assert len(set(zip(vectors, (row["isolation_score"] for row in scored)))) == len(
        ref_scores
    )


def test_scores_are_independent_of_row_order_and_file_layout(run, odd_dir, tmp_path):
    lines = read_table_rows(odd_dir, "access_log")
    random.Random(2).shuffle(lines)
    shuffled_dir = made_up.write_tables(tmp_path, n_parts=7, access_log=lines)
    for job in ("scan_web_log", "scan_web_log_by_site"):
        assert sorted(map(repr, run(job, shuffled_dir))) == sorted(
            map(repr, run(job, odd_dir))
        )


def test_reports_match_scan_results(run, data_dir):
    scored = run("scan_web_log", data_dir)
    anomalies = _filter_anomalies(scored)
    top_ip = brute_force.most_common(row["ip"] for row in anomalies)
    summary = (
        len(scored),
        len(anomalies),
        "critical",
        "Brute Force or Scanning",
        top_ip,
    )
    assert_same_rows(run("web_threat_report", data_dir), [("access_log", *summary)])

    ip_stats = [
        (
            ip,
            len(_filter_anomalies(rows)),
            len(rows),
            sum(row["error_flag"] for row in rows),
        )
        for ip, rows in group_by(scored, "ip").items()
        if _filter_anomalies(rows)
    ]
    ranked = enumerate(sorted(ip_stats, key=lambda row: (-row[1], row[0])), start=1)
    assert_same_rows(
        run("rank_attacking_ips", data_dir), [(*row, rank) for rank, row in ranked]
    )

    status_stats = [
        (
            status,
            len(_filter_anomalies(rows)),
            len(rows),
            len(_filter_anomalies(rows)) / len(anomalies),
        )
        for status, rows in group_by(scored, "status").items()
        if _filter_anomalies(rows)
    ]
    assert_same_rows(run("anomaly_status_breakdown", data_dir), status_stats)


@pytest.fixture(scope="module")
def odd_year_dir(odd_dir, tmp_path_factory):
    """Write the edge-case log without timestamps outside 2024, to bound the per-minute timeline."""
    parsed = (
        (r, brute_force.request(r["line_text"]))
        for r in read_table_rows(odd_dir, "access_log")
    )
    lines = [
        row for row, fields in parsed if not fields or fields["timestamp"].year == 2024
    ]
    return made_up.write_tables(tmp_path_factory.mktemp("year"), access_log=lines)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_year_dir"])
def test_timeline_covers_every_minute_between_anomalies(run, request, tables):
    input_dir = request.getfixturevalue(tables)
    scored = run("scan_web_log", input_dir)
    requests = Counter(row["timestamp"].replace(second=0) for row in scored)
    anomalies = Counter(
        row["timestamp"].replace(second=0) for row in _filter_anomalies(scored)
    )
    expected = [
        (ts, anomalies[ts], requests[ts]) for ts in brute_force.minute_range(anomalies)
    ]
    assert expected
    assert_same_rows(run("attack_timeline", input_dir), expected)


def test_sites_are_scanned_separately(run, odd_dir, tmp_path):
    scored = group_by(run("scan_web_log_by_site", odd_dir), "site")
    requests_by_site = group_by(brute_force.logged_requests(odd_dir), "site")
    assert scored.keys() == requests_by_site.keys() and None in requests_by_site
    for site, requests in requests_by_site.items():
        vectors = brute_force.web_feature_vectors(requests)
        ref_scores = brute_force.reference_isolation_scores(vectors)
        actual = {
            (r["ip"], r["ip_count"], r["error_flag"]): r["n_requests"]
            for r in scored[site]
        }
        assert actual == Counter(
            (row["ip"], *vector) for row, vector in zip(requests, vectors)
        )
        for row in scored[site]:
            expected = ref_scores[row["ip_count"], row["error_flag"]]
            assert row["isolation_score"] == pytest.approx(expected, abs=0.05)
    null_site_rows = group_by(read_table_rows(odd_dir, "access_log"), "site")[None]
    null_site_dir = made_up.write_tables(tmp_path, access_log=null_site_rows)
    assert_same_rows(run("scan_web_log_by_site", null_site_dir), scored[None])


def test_evidence_is_written_only_for_threats_and_cleared_by_clean_scan(
    spark, run, odd_dir, tmp_path
):
    output_dir = tmp_path / "out"
    benign_dir = made_up.write_tables(
        tmp_path, access_log=made_up.log_rows([made_up.log_line()] * 300)
    )
    scored = collect_rows(scan_web_log(spark, benign_dir, str(output_dir)))
    assert {(row["isolation_score"], row["anomaly_score"]) for row in scored} == {
        (0.5, 1)
    }
    assert not output_dir.exists()
    healthy_summary = ("access_log", 300, 0, "healthy", None, None)
    assert_same_rows(run("web_threat_report", benign_dir), [healthy_summary])

    anomalies = _filter_anomalies(
        collect_rows(scan_web_log(spark, odd_dir, str(output_dir)))
    )
    records, report = _read_export(spark, output_dir, "access_log")
    assert (
        report == f"AI Analysis Report\nTarget: access_log\nThreats: {len(anomalies)}"
    )
    assert list(records[0]) == list(anomalies[0])
    assert_same_rows(
        [(int(row["line_id"]), row["url"], row["user_agent"]) for row in records],
        [(row["line_id"], row["url"], row["user_agent"]) for row in anomalies],
    )

    scan_web_log(spark, benign_dir, str(output_dir))
    records, report = _read_export(spark, output_dir, "access_log")
    assert records == [] and report.endswith("Threats: 0")


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write an access log with more distinct IPs and paths than the sketches can count exactly."""
    lines = [made_up.log_line(f"client-{i}") for i in range(40_000)]
    lines += [
        made_up.log_line("scanner", status=404, url=f"/{i}?x") for i in range(20_000)
    ]
    lines += [made_up.log_line("just-above")] * 305 + [
        made_up.log_line("just-below")
    ] * 240
    random.Random(3).shuffle(lines)
    input_dir = tmp_path_factory.mktemp("crowded")
    return made_up.write_tables(input_dir, access_log=made_up.log_rows(lines))


@pytest.mark.parametrize("tables", ["odd_dir", "crowded_dir"])
def test_sketch_estimates_are_within_error_bounds(run, request, tables):
    input_dir = request.getfixturevalue(tables)
    requests = brute_force.logged_requests(input_dir)

    counts = Counter(row["ip"] for row in requests)
    heavy_hitters = {row["ip"]: row for row in run("heavy_hitter_addresses", input_dir)}
    assert {
        ip for ip, n in counts.items() if n > 0.005 * len(requests)
    } <= heavy_hitters.keys()
    for ip, row in heavy_hitters.items():
        assert counts[ip] >= 0.004 * len(requests) and row["total_requests"] == len(
            requests
        )
        assert abs(row["estimated_requests"] - counts[ip]) <= 0.001 * len(requests)

    errors_by_ip = group_by([row for row in requests if row["status"] >= 400], "ip")
    assert len(run("approx_scan_breadth", input_dir)) == len(errors_by_ip)
    for row in run("approx_scan_breadth", input_dir):
        paths = {
            error_row["url"].split("?")[0] for error_row in errors_by_ip[row["ip"]]
        }
        assert (
            row["n_errors"] == len(errors_by_ip[row["ip"]]) and row["failed_paths"] >= 1
        )
        assert row["failed_paths"] == pytest.approx(len(paths), rel=0.04)

    by_site_day = group_by(
        [row | {"day": row["timestamp"].date()} for row in requests], "site", "day"
    )
    assert len(run("approx_distinct_addresses", input_dir)) == len(by_site_day)
    for row in run("approx_distinct_addresses", input_dir):
        site, day, n_requests, daily_ips, cumulative_ips = row.values()
        history = [
            rows
            for key, rows in by_site_day.items()
            if key[0] == site and key[1] <= day
        ]
        assert n_requests == len(by_site_day[site, day])
        assert daily_ips == pytest.approx(
            len(group_by(by_site_day[site, day], "ip")), rel=0.04
        )
        assert cumulative_ips == pytest.approx(
            len(group_by(sum(history, []), "ip")), rel=0.04
        )


def test_duplicate_lines_do_not_affect_distinct_estimates(run, crowded_dir, tmp_path):
    lines = [row["line_text"] for row in read_table_rows(crowded_dir, "access_log")]
    duplicated_dir = made_up.write_tables(
        tmp_path, 1, access_log=made_up.log_rows(lines[::-1] + lines)
    )
    for job, column in (
        ("approx_distinct_addresses", "addresses"),
        ("approx_distinct_addresses", "addresses_to_date"),
        ("approx_scan_breadth", "failed_paths"),
    ):
        assert run(job, duplicated_dir)[0][column] == run(job, crowded_dir)[0][column]
