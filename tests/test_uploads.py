"""Tests for upload parsing and scanning, using Python's text and CSV handling as a reference."""

import csv
import re
import statistics
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from flowsieve.errors import InputError
from flowsieve.operators.flows import HEADERS, SCAN_FEATURES, TRAINING_COLUMNS
from flowsieve.plans.upload_intake import read_training_uploads
from flowsieve.plans.upload_scan import export_forensics_packages
from flowsieve.sources import filesystem
from flowsieve.sources.filesystem import current_version
from tests import brute_force, made_up
from tests.brute_force import group_by, uploads
from tests.comparing import assert_same_rows, collect_rows


def test_routing(run, data_dir):
    def get_expected_route(upload):
        if not upload.readable:
            return upload.id, upload.mode, None, 0, "unreadable"
        outcome = (
            "ok"
            if not upload.refused
            else "infinite_feature" if upload.points else "no_rows"
        )
        n_read = len(upload.records or upload.lines)
        return upload.id, upload.mode, n_read, len(upload.points), outcome

    assert_same_rows(
        run("route_uploads", data_dir), list(map(get_expected_route, uploads(data_dir)))
    )


def test_decodes_log_lines(run, data_dir):
    expected = [
        (upload.id, line_no, upload.encoding, line)
        for upload in uploads(data_dir)
        for line_no, line in enumerate(upload.lines, start=1)
    ]
    assert_same_rows(run("decode_log_uploads", data_dir), expected)


def test_infers_column_types(run, data_dir):
    def infer_column_type(values):
        if not values or any(
            brute_force.parse_number(value) is None for value in values
        ):
            return "string"
        is_bigint = all(
            re.fullmatch(r"[+-]?\d+", v) and -(2**63) <= int(v) < 2**63 for v in values
        )
        return "bigint" if is_bigint else "double"

    expected = []
    for upload in uploads(data_dir):
        for col_index, name in enumerate(upload.header):
            fields = [brute_force.strip(record[col_index]) for record in upload.records]
            values = [field for field in fields if field.lower() not in ("", "nan")]
            counts = len(values), len(fields) - len(values)
            expected.append(
                (upload.id, col_index + 1, name, infer_column_type(values), *counts)
            )
    assert_same_rows(run("infer_upload_schemas", data_dir), expected)


def test_reads_training_columns_by_name_and_reports_invalid_files(
    spark, data_dir, tmp_path
):
    expected = [
        (upload.id, row_no, *brute_force.features(row), row["label_name"])
        for upload in uploads(data_dir)
        for row_no, row in enumerate(upload.flows)
        if row.get("label_name") and brute_force.features(row)
    ]
    assert_same_rows(
        collect_rows(read_training_uploads(spark, data_dir, str(tmp_path))), expected
    )
    required = {HEADERS[name] for name in TRAINING_COLUMNS}
    reported = spark.read.parquet(current_version(spark, str(tmp_path))).collect()
    assert {row.upload_id for row in reported} == {
        upload.id
        for upload in uploads(data_dir)
        if upload.is_csv and required - set(upload.header)
    }


def test_flow_features_and_ips(run, data_dir):
    expected = []
    for upload in uploads(data_dir):
        ip_columns = [
            upload.column(name) for name in ("Source IP", "ip") if name in upload.header
        ]
        for row_no, vector in enumerate(upload.points if upload.is_csv else []):
            ip = (
                (ip_columns[0][row_no] or None)
                if ip_columns
                else f"192.168.1.{row_no % 255}"
            )
            expected.append((upload.id, row_no, ip, not ip_columns, *vector))
    assert_same_rows(run("upload_flow_features", data_dir), expected)


def test_web_features_are_standardized_per_file(run, data_dir):
    expected = []
    for upload in uploads(data_dir):
        columns = zip(*upload.points) if upload.requests else []
        column_stats = [
            (statistics.fmean(c), statistics.pstdev(c) or 1) for c in columns
        ]
        for row_no, (row, vector) in enumerate(zip(upload.requests, upload.points)):
            z_scores = (
                (value - mean) / std for value, (mean, std) in zip(vector, column_stats)
            )
            expected.append((upload.id, row_no, row["ip"], *vector, *z_scores))
    assert_same_rows(run("upload_web_features", data_dir), expected)


def test_error_timelines_have_no_gaps(run, data_dir):
    expected = []
    for upload in uploads(data_dir):
        error_times = [
            row["timestamp"] for row in upload.requests if row["status"] >= 400
        ]
        counts = Counter(time.replace(second=0) for time in error_times)
        expected += [
            (upload.id, ts, counts[ts]) for ts in brute_force.minute_range(error_times)
        ]
    assert_same_rows(run("upload_error_timelines", data_dir), expected)


def test_each_file_is_scored_by_separate_isolation_forest(run, data_dir):
    rows_by_upload = group_by(run("score_upload_rows", data_dir), "upload_id")
    valid_uploads = [upload for upload in uploads(data_dir) if not upload.refused]
    assert set(rows_by_upload) == {upload.id for upload in valid_uploads}
    all_errors, scores_by_content = [], {}
    for upload in valid_uploads:
        rows = sorted(rows_by_upload[upload.id], key=lambda row: row["row_no"])
        scores = [row["isolation_score"] for row in rows]
        assert [row["row_no"] for row in rows] == list(range(len(upload.points)))
        assert len(set(zip(upload.points, scores))) == len(set(upload.points))
        assert scores_by_content.setdefault(tuple(upload.points), scores) == scores
        assert len(set(upload.points)) > 1 or set(scores) == {0.5}
        ref_scores = brute_force.reference_isolation_scores(upload.points)
        errors = [
            abs(score - ref_scores[vector])
            for vector, score in zip(upload.points, scores)
        ]
        assert max(errors) < 0.08
        all_errors += errors
    assert statistics.fmean(all_errors) < 0.02


def _get_anomalous_row_numbers(run, input_dir):
    anomalies = [
        row for row in run("score_upload_rows", input_dir) if row["anomaly_score"] == -1
    ]
    by_upload = group_by(anomalies, "upload_id")
    return {
        key: sorted(row["row_no"] for row in rows) for key, rows in by_upload.items()
    }


def test_scan_summaries_match_scored_rows(run, data_dir):
    anomalies = _get_anomalous_row_numbers(run, data_dir)
    expected = []
    for upload in uploads(data_dir):
        row_nos = anomalies.get(upload.id, [])
        scan_result = (len(row_nos), "critical" if row_nos else "healthy")
        top_ip = brute_force.most_common(
            upload.requests[i]["ip"] for i in row_nos if upload.lines
        )
        outcome = (None, "error") if upload.refused else scan_result
        n_rows = len(upload.points)
        expected.append(
            (upload.id, upload.mode, n_rows, upload.refused, *outcome, top_ip)
        )
    assert_same_rows(run("scan_uploads", data_dir), expected)


def test_attacking_ips_are_ranked_per_log(run, data_dir):
    anomalies = _get_anomalous_row_numbers(run, data_dir)
    expected = []
    for upload in filter(lambda upload: upload.requests, uploads(data_dir)):
        counts = Counter(upload.requests[i]["ip"] for i in anomalies.get(upload.id, []))
        requests_by_ip = group_by(upload.requests, "ip")
        for rank, ip in enumerate(
            sorted(counts, key=lambda ip: (-counts[ip], ip)), start=1
        ):
            n_errors = sum(row["status"] >= 400 for row in requests_by_ip[ip])
            expected.append(
                (upload.id, ip, counts[ip], len(requests_by_ip[ip]), n_errors, rank)
            )
    assert_same_rows(run("upload_attacking_ips", data_dir), expected)


def test_builds_anomaly_timeline_per_log(run, tmp_path):
    def make_log_line(minute, ip="10.0.0.9", status=200):
        return made_up.log_line(
            ip, made_up.START + timedelta(minutes=minute, seconds=59), status
        )

    normal = [make_log_line(minute) for minute in (-5, 0, 2, 9)] * 20
    failed_logins = [make_log_line(minute, "10.6.6.6", 401) for minute in (3, 0, 0)]
    logs = [[*normal, "junk", *failed_logins], normal, [], [*normal, failed_logins[0]]]
    files = made_up.make_upload_rows(
        ("a.log", "\n".join(lines).encode()) for lines in logs
    )
    counts = [(0, 0, 2, 22), (0, 1, 0, 0), (0, 2, 0, 20), (0, 3, 1, 1), (3, 3, 1, 1)]
    assert_same_rows(
        run("upload_attack_timelines", made_up.write_tables(tmp_path, uploads=files)),
        [
            (upload_id, made_up.START + timedelta(minutes=minute), *n)
            for upload_id, minute, *n in counts
        ],
    )


def test_builds_anomaly_iat_histogram_per_flow_file(run, data_dir):
    anomalies = _get_anomalous_row_numbers(run, data_dir)
    histograms = group_by(run("upload_iat_histograms", data_dir), "upload_id")
    for upload in filter(lambda upload: upload.is_csv, uploads(data_dir)):
        iats = [upload.points[i][2] for i in anomalies.get(upload.id, [])]
        bins = histograms.pop(upload.id, [])
        last_edge = max((row["bin_end"] for row in bins), default=None)
        assert sum(row["count"] for row in bins) == len(iats)
        for *_, low, high, count in map(dict.values, bins):
            assert count == sum(
                low <= iat < high or iat == high == last_edge for iat in iats
            )
    assert not histograms


def test_forensics_packages_contain_anomalous_rows(spark, run, data_dir, tmp_path):
    packages = collect_rows(
        export_forensics_packages(spark, data_dir, str(tmp_path / "out é"))
    )
    export_dir = Path(current_version(spark, str(tmp_path / "out é")))
    uploads_by_id = {upload.id: upload for upload in uploads(data_dir)}
    assert {
        p["upload_id"]: p["row_nos"] for p in packages
    } == _get_anomalous_row_numbers(run, data_dir)
    assert (
        len(list(tmp_path.rglob("*.csv")))
        == len(list(export_dir.glob("*/")))
        == len(packages)
    )
    for package in packages:
        upload, row_nos = uploads_by_id[package["upload_id"]], package["row_nos"]
        report = f"AI Analysis Report\nTarget: {upload.name}\nThreats: {len(row_nos)}"
        assert package["evidence_name"] == f"anomalies_{upload.name}.csv"
        assert package["report"] == report
        assert (export_dir / f"{upload.id}/security_report.txt").read_text() == report
        with next(export_dir.glob(f"{upload.id}/anomalies_*.csv")).open(
            newline=""
        ) as file:
            header, *records = csv.reader(file)
        assert header == package["header"] and header[-1] == "anomaly_score"
        assert {record[-1] for record in records} == {"-1"}
        check_evidence = _check_flow_evidence if upload.is_csv else _check_log_evidence
        for row_no, record in zip(row_nos, records, strict=True):
            check_evidence(upload, row_no, header[:-1], record[:-1])


def test_evidence_filenames_are_shortened_only_above_length_limit(spark, tmp_path):
    log = "\n".join(
        [made_up.log_line()] * 60 + [made_up.log_line("10.6.6.6", status=401)]
    ).encode()
    files = made_up.make_upload_rows(("n" * length, log) for length in (241, 242))
    export_forensics_packages(
        spark, made_up.write_tables(tmp_path, uploads=files), f"{tmp_path}/o"
    )
    export_dir = Path(current_version(spark, f"{tmp_path}/o"))
    index_df = spark.read.parquet(f"{tmp_path}/o/_{export_dir.name}/index")
    at_limit, over_limit = index_df.orderBy("upload_id").collect()
    assert (
        at_limit.stored_name == at_limit.evidence_name
        and len(at_limit.stored_name) == 255
    )
    assert (export_dir / "0" / at_limit.stored_name).is_file()
    assert (export_dir / "1" / over_limit.stored_name).is_file()


@pytest.mark.parametrize(
    "seen_by_arrow", ["viewfs://cluster/out", "file:///made-up/other/disk"]
)
def test_export_rejects_path_inaccessible_to_executors(
    spark, odd_dir, tmp_path, monkeypatch, seen_by_arrow
):
    monkeypatch.setattr(filesystem, "to_uri", lambda *_: seen_by_arrow)
    with pytest.raises(InputError, match="Packages cannot be written"):
        export_forensics_packages(spark, odd_dir, str(tmp_path))
    assert current_version(spark, str(tmp_path)) is None


def _check_log_evidence(upload, row_no, header, record):
    assert (
        header
        == "ip timestamp method url status size user_agent ip_count error_flag".split()
    )
    exported = dict(zip(header, record))
    assert all(
        exported[name] == str(value) for name, value in upload.requests[row_no].items()
    )
    assert tuple(map(int, record[-2:])) == upload.points[row_no]


def _check_flow_evidence(upload, row_no, header, record):
    expected_header = list(upload.header)
    expected_record = list(upload.records[row_no])
    if not {"Source IP", "ip"} & set(expected_header):
        expected_header.append("ip")
        expected_record.append(f"192.168.1.{row_no % 255}")
    for feature, value in zip(SCAN_FEATURES, upload.points[row_no]):
        if HEADERS[feature] not in expected_header:
            expected_header.append(HEADERS[feature])
            expected_record.append(None)
        col_index = expected_header.index(HEADERS[feature])
        expected_record[col_index], record[col_index] = value, float(record[col_index])
    assert (header, record) == (expected_header, expected_record)


def test_monitor_rejects_mismatched_headers(run, data_dir):
    model = brute_force.saved_models(data_dir)[-1]
    expected = []
    for upload in filter(lambda upload: upload.is_csv, uploads(data_dir)):
        if upload.header == list(HEADERS.values()):
            scored = list(filter(brute_force.is_complete, upload.flows))
            counts = len(upload.flows), len(scored), sum(map(model.flags, scored))
            expected.append((upload.id, "scored", *counts))
        else:
            outcome = "wrong_header" if upload.readable else "unreadable"
            expected.append((upload.id, outcome, None, None, None))
    assert_same_rows(run("monitor_dropped_files", data_dir), expected)
