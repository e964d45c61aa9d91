"""Tests for processing raw files through the library API and the CLI."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flowsieve import cli
from flowsieve.errors import EmptyInputError, InputError, MissingColumnError
from flowsieve.operators.flows import HEADERS
from flowsieve.plans import file_jobs
from flowsieve.sources import files
from flowsieve.sources.csv_files import (
    LINE_FEED,
    CsvFiles,
    with_line_locations,
    record_fields,
)
from flowsieve.sources.filesystem import current_version
from flowsieve.streaming.runner import UNTIL_CAUGHT_UP
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.made_up import EDGE_CASE_NOTES, csv_bytes, flow, log_line

# All log lines, flows and malformed files in these tests are synthetic.
BRUTE_FORCE_LOG = "\n".join(
    [log_line()] * 60 + [log_line("10.6.6.6", status=401, url="/caf\xe9")]
)
FLOWS = [flow(i, attack=i % 4 == 0) for i in range(40)]


def _write_files(directory, contents):
    directory.mkdir(exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_bytes(content)
    return str(directory)


def _read_csv_rows(directory):
    part_files = Path(directory).rglob("part-*.csv")
    return [
        row
        for part in part_files
        for row in csv.DictReader(part.read_text().splitlines(True))
    ]


def test_columns_are_matched_by_name_across_files(spark, tmp_path):
    contents = {
        "a [1].csv": b'\xef\xbb\xbf a , b.c,a\r\n1,"two\nlines",3\r\n',
        "b%20.csv": b'\nb.c,a,d\n"say ""hi""", 4.5 ,7\nx,NaN\n',
    }
    input_dir = _write_files(tmp_path, contents)
    columns = ["a", "`b.c`", "a_2", "d"]
    assert_same_rows(
        collect_rows(files.read_flows_raw(spark, input_dir).select(columns)),
        [
            ("1", "two\nlines", "3", None),
            (" 4.5 ", 'say "hi"', None, "7"),
            ("NaN", "x", None, None),
        ],
    )
    inferred_df = files.read_flows_inferred(spark, input_dir).select(columns)
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "double",
        "string",
        "bigint",
        "bigint",
    ]
    assert_same_rows(
        collect_rows(inferred_df.select("a", "d")),
        [(1.0, None), (4.5, 7), (None, None)],
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, -1])
def test_quoted_line_breaks_are_read_across_splits(
    spark, tmp_path, configure, broadcast_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "150",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    rng = random.Random(4)
    notes = [*EDGE_CASE_NOTES[2:-1], "many\n\n" * 90]
    rows = [(*rng.choices(notes, k=2), i) for i in range(300)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("a", "b"), *(row[:2] for row in rows)])
    contents = {"a.csv": buffer.getvalue().encode(), "b.csv": b'a,b\r5",x\r'}
    numbered_df = files.read_flows_numbered(spark, _write_files(tmp_path, contents))
    assert_same_rows(collect_rows(numbered_df), [*rows, ('5"', "x", 300)])


def test_edge_case_files_match_reference_csv_parser(
    spark, odd_dir, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "9",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    contents = {
        row["upload_id"]: row["file_bytes"]
        for row in read_table_rows(odd_dir, "uploads")
    }
    uploads = [
        upload for upload in brute_force.uploads(odd_dir) if upload.name == "soup.csv"
    ]
    input_dir = _write_files(
        tmp_path, {str(upload.id): contents[upload.id] for upload in uploads}
    )
    parsed = CsvFiles.parse(
        with_line_locations(spark.read.text(input_dir, lineSep=LINE_FEED))
    )
    upload_id = F.substring_index("file", "/", -1).cast("int")
    valid_df = parsed.files.table.filter("fault IS NULL").select(upload_id)
    assert_same_rows(
        collect_rows(valid_df), [(upload.id,) for upload in uploads if upload.readable]
    )
    records = (
        parsed.records()
        .filter("fault IS NULL")
        .select(upload_id, record_fields())
        .collect()
    )
    assert_same_rows(
        [(file_id, [*fields, "", ""][:3]) for file_id, fields in records],
        [(upload.id, record) for upload in uploads for record in upload.records],
    )


@pytest.mark.parametrize(
    ("damage", "fault"),
    [
        (b'1,12,5,3,3,10,"BENIGN\n', "leaves a quoted field open"),
        (b"1,12,5,3,3,10,10,DDoS\n", "has a record with more fields"),
        (b"1,12,5,3,3,10,caf\xe9\n", "is not UTF-8"),
    ],
)
def test_malformed_file_raises_error_with_file_name(spark, tmp_path, damage, fault):
    csv_body = csv_bytes(FLOWS).partition(b"\n")[2]
    contents = {
        "a.csv": csv_bytes(FLOWS),
        "b 2.csv": csv_bytes(FLOWS[:10]) + damage + csv_body,
    }
    input_dir = _write_files(tmp_path / "in.csv", contents)
    for job in (file_jobs.scan_path, file_jobs.train_from_csv):
        with pytest.raises(InputError, match=f"b 2.csv {fault}"):
            job(spark, input_dir, str(tmp_path / "out"))


@pytest.mark.parametrize(
    ("header", "names"),
    [
        ([" label"], ["label"]),
        (["label", " Label", "Label"], ["label_0", "Label", "Label_2"]),
        (["a", "A", ""], ["a", "A_1", "_2"]),
    ],
)
def test_only_colliding_headers_are_renamed(header, names):
    assert files.strip_headers(header) == names


def test_scan_preserves_input_columns(spark, tmp_path):
    content = b"IP,label,total fwd packets,anomaly_score\n8.8.8.8,mine,7,old\n"
    path = _write_files(tmp_path / "in", {"a.csv": content}) + "/a.csv"
    (row,) = collect_rows(
        file_jobs.scan_path(spark, path, str(tmp_path / "out"), fill_ip=True)[1]
    )
    expected = {
        "IP": "8.8.8.8",
        "label": "mine",
        "total fwd packets_2": "7",
        "anomaly_score_3": "old",
    }
    assert expected.items() <= row.items()


def test_records_are_numbered_across_splits_and_files(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    contents = {
        "a.csv": csv_bytes(map(flow, range(700)), ("flow_id", "label_name")),
        "b.csv": csv_bytes(
            [flow(700, sensor_note="two\nlines")], ("sensor_note", "flow_id")
        ),
        "c.csv": csv_bytes([], ("flow_id",)),
        "d.csv": csv_bytes(map(flow, range(701, 900)), ("flow_id", "label_name")),
    }
    numbered_df = files.read_flows_numbered(spark, _write_files(tmp_path, contents))
    expected = [(str(i), i) for i in range(900)]
    assert_same_rows(collect_rows(numbered_df.select("flow_id", "row_no")), expected)


def test_log_scan_handles_utf8_and_latin1(spark, tmp_path):
    content = (
        BRUTE_FORCE_LOG.encode() + b"\r\njunk\n" + BRUTE_FORCE_LOG.encode("latin-1")
    )
    path = _write_files(tmp_path / "in", {"site.log": content}) + "/site.log"
    mode, scored_df = file_jobs.scan_path(spark, path, str(tmp_path / "out"))
    assert (mode, scored_df.count()) == ("web", 122)
    export_dir = current_version(spark, str(tmp_path / "out"))
    assert [
        row["url"] for row in _read_csv_rows(f"{export_dir}/anomalies_site.log.csv")
    ] == ["/café"] * 2


def test_flow_scan_exports_all_columns(spark, tmp_path):
    flows = [flow(i) for i in range(50)] + [
        flow(50, fwd_packets="9e5", sensor_note="a,\nb")
    ]
    content = csv_bytes(flows, ("sensor_note", "fwd_packets", "flow_iat_mean"), pad=" ")
    path = _write_files(tmp_path / "in", {"tap.CSV": content}) + "/tap.CSV"
    mode, scored_df = file_jobs.scan_path(spark, path, str(tmp_path / "out"))
    assert (mode, scored_df.count()) == ("network", 51)
    (anomaly,) = _read_csv_rows(tmp_path / "out")
    assert (anomaly["sensor_note"], anomaly["Total Backward Packets"]) == (
        "a,\nb",
        "0.0",
    )


@pytest.mark.parametrize(
    ("name", "content"),
    [("a.log", b"junk\n"), ("a.csv", b""), ("a.csv", csv_bytes([]))],
)
def test_scan_raises_on_file_without_valid_rows(spark, tmp_path, name, content):
    path = f"{_write_files(tmp_path, {name: content})}/{name}"
    with pytest.raises(EmptyInputError):
        file_jobs.scan_path(spark, path, str(tmp_path / "out"))


def test_training_raises_on_missing_column(spark, tmp_path):
    contents = {
        "a.csv": csv_bytes(FLOWS),
        "b.csv": csv_bytes(FLOWS, tuple(HEADERS)[:-1]),
    }
    with pytest.raises(MissingColumnError, match="b.csv has no column Label"):
        file_jobs.train_from_csv(
            spark, _write_files(tmp_path, contents), str(tmp_path / "model")
        )


def test_monitor_quarantines_invalid_files_without_losing_alerts(
    spark, odd_dir, tmp_path
):
    contents = {
        "good.csv": csv_bytes(FLOWS, pad=" "),
        "unpadded.csv": csv_bytes([flow(0, True), flow(1, True, fwd_packets="40\n")]),
        "reordered.csv": csv_bytes(FLOWS, tuple(HEADERS)[::-1], pad=" "),
        "open.csv": csv_bytes(FLOWS) + b'"',
    }
    for new_files, n_alerts in (
        (contents, 12),
        ({"later.csv": contents["good.csv"]}, 22),
    ):
        args = (
            spark,
            _write_files(tmp_path / "in", new_files),
            odd_dir,
            str(tmp_path / "out"),
        )
        file_jobs.monitor_directory(*args, UNTIL_CAUGHT_UP).awaitTermination()
        assert len(_read_csv_rows(tmp_path / "out/alerts")) == n_alerts
    quarantined = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert {Path(row.path).name: row.reason for row in quarantined} == {
        "reordered.csv": "has another header",
        "open.csv": "leaves a quoted field open",
    }


def test_monitor_accepts_custom_header(spark, odd_dir, tmp_path):
    columns = ("sensor_note", *reversed(HEADERS))
    input_dir = _write_files(tmp_path / "in", {"wide.csv": csv_bytes(FLOWS, columns)})
    args = spark, input_dir, odd_dir, str(tmp_path / "out"), UNTIL_CAUGHT_UP
    header = [HEADERS.get(name, name) for name in columns]
    file_jobs.monitor_directory(*args, header=header).awaitTermination()
    assert len(_read_csv_rows(tmp_path / "out/alerts")) == 10
    with pytest.raises(MissingColumnError):
        file_jobs.monitor_directory(*args, header=header[:3])


def test_folder_scan_results_match_for_whole_and_split_files(
    spark, tmp_path, configure
):
    flows_with_outlier = [*FLOWS, flow(40, fwd_packets="9e5", label_name="two\nlines")]
    contents = {
        "a+b %.log": BRUTE_FORCE_LOG.encode("latin-1").replace(b"\n", b"\x85", 5),
        "b.csv": csv_bytes(flows_with_outlier),
        "damaged.csv": csv_bytes(FLOWS) + b'"',
        "one.log": log_line().encode(),
        **dict.fromkeys(["empty.log", "empty.csv"], b""),
        **dict.fromkeys(["_b.log", ".c.log"], BRUTE_FORCE_LOG.encode()),
    }
    input_dir = _write_files(tmp_path / "in", contents)

    def scan(output):
        verdicts = collect_rows(
            file_jobs.scan_folder(spark, input_dir, str(tmp_path / output))
        )
        evidence_paths = (tmp_path / output).rglob("anomalies_*")
        return verdicts, {path.name: path.read_bytes() for path in evidence_paths}

    verdicts, evidence = scan("whole")
    expected = ["critical", "critical", "error", "healthy", *["error"] * 4]
    assert {row["file_name"]: row["verdict"] for row in verdicts} == dict(
        zip(contents, expected)
    )
    configure({"spark.sql.sources.binaryFile.maxLength": 200})
    configure({"spark.sql.files.maxPartitionBytes": 700})
    split_verdicts, split_evidence = scan("split")
    assert_same_rows(split_verdicts, verdicts)
    assert split_evidence == evidence and len(evidence) == 2


@pytest.mark.usefixtures("spark")
def test_cli_trains_and_monitors(tmp_path):
    training_files = {
        "a.csv": csv_bytes(FLOWS),
        "b.csv": csv_bytes(FLOWS, tuple(HEADERS)[::-1], " "),
    }
    model_dir = str(tmp_path / "model")
    assert (
        cli.main(
            [
                "train",
                _write_files(tmp_path / "labelled", training_files),
                "--model",
                model_dir,
            ]
        )
        == 0
    )
    live_flows = [
        flow(0),
        flow(1, True),
        flow(2, True, label_name=None, fwd_packets="inf"),
    ]
    input_dir = _write_files(
        tmp_path / "in", {"live.csv": csv_bytes(live_flows, pad=" ", line_end="\r\n")}
    )
    for flags, expected in (
        ([], ["40.0"]),
        (["--score-unlabelled"], ["40.0", "Infinity"]),
    ):
        output_dir = str(tmp_path / f"out{len(flags)}")
        command = [
            "monitor",
            input_dir,
            "--model",
            model_dir,
            "--output",
            output_dir,
            "--once",
            *flags,
        ]
        assert cli.main(command) == 0
        assert [row["fwd_packets"] for row in _read_csv_rows(output_dir)] == expected
    command = [
        "monitor",
        input_dir,
        "--model",
        model_dir,
        "--output",
        str(tmp_path / "other"),
        "--once",
    ]
    assert cli.main([*command, "--attack-label", "PortScan"]) == 1
    assert cli.main([*command, "--attack-label", "BENIGN"]) == 0
    assert [row["fwd_packets"] for row in _read_csv_rows(tmp_path / "other")] == ["3.0"]


def test_cli_scans_each_file_in_folder(spark, tmp_path, capsys):
    contents = {
        "a.log": BRUTE_FORCE_LOG.encode(),
        "b.csv": csv_bytes([flow(0)]),
        "c.csv": b'"open',
    }
    input_dir = _write_files(tmp_path / "in", contents)
    output_dir = str(tmp_path / "out")
    verdicts_dir = str(tmp_path / "verdicts")
    charts_dir = str(tmp_path / "charts")
    options = [
        "--each-file",
        "--output",
        output_dir,
        "--save",
        verdicts_dir,
        "--charts",
        charts_dir,
    ]
    assert cli.main(["scan", input_dir, *options]) == 0
    (status_row,) = _read_csv_rows(f"{current_version(spark, charts_dir)}/status_codes")
    assert (status_row["status"], status_row["share"]) == ("401", "1.0")
    assert_same_rows(
        collect_rows(
            spark.read.parquet(verdicts_dir).select(
                "file_name", "verdict", "primary_suspect"
            )
        ),
        [
            ("a.log", "critical", "10.6.6.6"),
            ("b.csv", "healthy", None),
            ("c.csv", "error", None),
        ],
    )
    assert [path.name for path in Path(output_dir).rglob("anomalies_*")] == [
        "anomalies_a.log.csv"
    ]
    assert cli.main(["scan", f"{input_dir}/a.log", "--output", output_dir]) == 0
    assert "Brute Force or Scanning" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_cli_writes_charts_for_web_and_network_scans(tmp_path):
    flows = [flow(i) for i in range(300)] + [
        flow(300, fwd_packets="9e5", flow_iat_mean="37")
    ]
    input_dir = _write_files(
        tmp_path / "in", {"a.log": BRUTE_FORCE_LOG.encode(), "b.csv": csv_bytes(flows)}
    )
    charts_dir = tmp_path / "charts"
    output_dir = tmp_path / "out"
    options = ["--output", str(output_dir), "--charts", str(charts_dir), "--fill-ip"]
    for name in ("a.log", "b.csv"):
        assert cli.main(["scan", f"{input_dir}/{name}", *options]) == 0
    expected = {
        "attacking_ips": [("10.6.6.6", "1", "1", "1", "1")],
        "status_codes": [("401", "1", "1", "1.0")],
        "timeline": [("2024-03-10T01:55:00.000", "1", "61")],
        "packet_profile": [("3.0", "9.0", "300", "0"), ("900000.0", "9.0", "1", "1")],
        "iat_histogram": [("0", "35.0", "40.0", "1")],
    }
    for name, rows in expected.items():
        assert_same_rows(_read_csv_rows(next(charts_dir.glob(f"*/{name}"))), rows)
    (anomaly,) = _read_csv_rows(next(output_dir.glob("*/anomalies_b.csv.csv")))
    assert anomaly["ip"] == "192.168.1.45"


@pytest.mark.usefixtures("spark")
def test_cli_lists_and_runs_jobs(odd_dir, capsys):
    assert cli.main(["jobs"]) == cli.main(["run", "index_labels", odd_dir]) == 0
    stdout = capsys.readouterr().out
    assert "scan_web_log" in stdout and "PortScan" in stdout
    assert cli.main(["run", "index_labels", odd_dir, "--output", "unused"]) == 1
