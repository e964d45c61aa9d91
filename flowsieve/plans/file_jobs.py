"""Scanning, training and monitoring jobs that read raw files without loading them into tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsieve.analysis import reports, scans
from flowsieve.analysis.upload_scan import UploadScan
from flowsieve.models.mllib_models import import_pipeline
from flowsieve.operators import flows
from flowsieve.operators.flows import ATTACK_LABEL, HEADERS, SCAN_FEATURES
from flowsieve.operators.requests import parse_requests
from flowsieve.operators.uploads import NETWORK, WEB
from flowsieve.plans.model_training import train_and_save
from flowsieve.sources import files, filesystem
from flowsieve.sources.model_store import load_classifier, save_classifier
from flowsieve.sources.packages import PackageWriter
from flowsieve.sources.upload_folder import UploadFolder
from flowsieve.streaming.monitor import CsvMonitor
from flowsieve.streaming.runner import DEFAULT_INTERVAL


def scan_log_files(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Scan a file, directory or glob of access logs as one dataset and export the evidence."""
    requests = parse_requests(files.read_log_lines(spark, path))
    return scans.scan_requests(requests, output_dir, _input_name(path))


def scan_flow_files(
    spark: SparkSession, path: str, output_dir: str, fill_ip: bool = False
) -> DataFrame:
    """Scan a file, directory or glob of flow CSVs as one capture and export the evidence.

    With `fill_ip`, flows without an IP column get a placeholder `ip` based on their row number.
    A corrupt file raises `InputError`. Input columns whose names collide with columns added by
    the scan are suffixed with their position so they are not overwritten.
    """
    features = [HEADERS[name] for name in SCAN_FEATURES]
    reserved_cols = [*features, "isolation_score", "anomaly_score", "infinite_columns"]
    if fill_ip:
        numbered = files.read_flows_numbered(
            spark, path, "_row_no", reserved=reserved_cols
        )
        records = flows.fill_missing_ip(numbered, F.col("_row_no")).drop("_row_no")
    else:
        records = files.read_flows_raw(spark, path, reserved=reserved_cols)
    zero_filled = flows.zero_fill_features(records, features)
    return scans.scan_flows(zero_filled, output_dir, _input_name(path), features)


def scan_path(
    spark: SparkSession, path: str, output_dir: str, fill_ip: bool = False
) -> tuple[str, DataFrame]:
    """Scan a `.csv` path as flows and any other as a log. Return the mode and scored rows."""
    if _input_name(path).lower().endswith(".csv"):
        return NETWORK, scan_flow_files(spark, path, output_dir, fill_ip)
    return WEB, scan_log_files(spark, path, output_dir)


def summarize_scan(mode: str, scored: DataFrame, path: str) -> DataFrame:
    """Summarize the result of `scan_path` in one row: threats, verdict and threat type."""
    if mode == WEB:
        return reports.web_threat_summary(scored, _input_name(path))
    return reports.network_threat_summary(scored)


def write_scan_charts(mode: str, scored: DataFrame, charts_dir: str) -> None:
    """Write the chart tables for a `scan_path` result, each as CSV with a header."""
    if mode == WEB:
        charts = reports.web_charts(scored)
    else:
        features = (F.col(HEADERS[name]).alias(name) for name in SCAN_FEATURES)
        points = scored.select(*features, "isolation_score", "anomaly_score")
        charts = reports.network_charts(points)
    _write_tables(scored.sparkSession, charts, charts_dir)


def scan_folder(
    spark: SparkSession, input_dir: str, output_dir: str, charts_dir: str | None = None
) -> DataFrame:
    """Scan each file under a directory separately and export a package for each with anomalies.

    Returns a verdict for every file, regardless of size. The verdict is 'error' for empty files,
    unreadable files, and files Spark skips because their name or subdirectory name starts with
    `_` or `.`.
    """
    upload_folder = UploadFolder.open(spark, input_dir)
    with filesystem.new_version(spark, output_dir) as version_dir:
        writer = PackageWriter(spark, f"{version_dir}/packages")
        scan = UploadScan.run(upload_folder.uploads, f"{version_dir}/scored_rows")
        scan.export(writer)
    if charts_dir:
        _write_tables(spark, scan.charts(), charts_dir)
    return scan.including(upload_folder.listing).verdicts()


def train_from_csv(spark: SparkSession, path: str, model_dir: str) -> DataFrame:
    """Train the classifier on labelled CSV files, save it, and return its confusion matrix."""
    return train_and_save(
        flows.filter_training_flows(files.read_labelled_flows(spark, path)), model_dir
    )


def import_model(spark: SparkSession, pipeline_path: str, model_dir: str) -> None:
    """Import a saved MLlib gradient-boosted tree pipeline as the current model in `model_dir`."""
    save_classifier(spark, import_pipeline(spark, pipeline_path), model_dir)


def monitor_directory(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
    score_unlabelled: bool = False,
    header: Sequence[str] = files.FEED_HEADER,
    attack_label: str = ATTACK_LABEL,
) -> StreamingQuery:
    """Watch a directory for flow files and write alerts until the query is stopped.

    `header` lists the expected CSV columns; flow columns are resolved from it by name. Corrupt
    files and files with a different header are quarantined. Files starting with `_` or `.` are
    treated as still being written. A model that can never predict `attack_label` is rejected.
    """
    model = load_classifier(spark, model_dir).alerting_on(attack_label)
    monitor = CsvMonitor(
        spark, model, output_dir, score_unlabelled=score_unlabelled, header=header
    )
    return monitor.start(files.read_flow_stream(spark, input_dir), interval)


def _write_tables(
    spark: SparkSession, tables: dict[str, DataFrame], output_dir: str
) -> None:
    with filesystem.new_version(spark, output_dir) as version_dir:
        for name, table in tables.items():
            table.write.options(**files.CSV_DIALECT).csv(f"{version_dir}/{name}")


def _input_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]
