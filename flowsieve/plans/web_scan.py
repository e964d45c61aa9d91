"""Anomaly detection on the access log and the reports derived from it.

Each request is scored on two features: the request count of its IP address and its error flag.
Rare combinations score as outliers, so both low-volume and high-volume IPs can be flagged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.analysis import reports, scans
from flowsieve.analysis.scans import WebModel
from flowsieve.functions.times import MINUTE, period_index, period_start
from flowsieve.operators.requests import WEB_FEATURES, parse_requests, with_ip_count
from flowsieve.plans.inputs import read_requests
from flowsieve.sources.storage import new_output_path, materialize
from flowsieve.sources.tables import read_table

TARGET = "access_log"


def scan_web_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every access log request with its verdict, and write evidence to `output_dir`.

    See `file_jobs.scan_log_files` for the equivalent on raw log files.
    """
    requests = parse_requests(
        read_table(spark, data_dir, TARGET).select("line_id", "line_text")
    )
    return scans.scan_requests(
        requests, output_dir or new_output_path(spark, "evidence"), TARGET
    )


def web_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with the two features used for anomaly detection."""
    requests = materialize(
        read_requests(spark, data_dir).select("line_id", "ip", "error_flag")
    )
    return with_ip_count(requests, ["line_id"]).select("line_id", "ip", *WEB_FEATURES)


def web_threat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of threat count, verdict and primary suspect. Raise if no requests exist."""
    model = WebModel.fit(read_requests(spark, data_dir))
    model.require_requests(TARGET)
    return reports.web_threat_summary(model.scored_tally(), TARGET)


def rank_attacking_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank IP addresses by anomalous request count, in descending order."""
    return reports.rank_addresses(
        WebModel.fit(read_requests(spark, data_dir)).scored_tally()
    )


def anomaly_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous requests by HTTP status code.

    Many 401s suggest a brute-force attack, many 404s scanning, and many 200s an HTTP flood.
    """
    return reports.status_breakdown(
        _score_request_counts(read_requests(spark, data_dir), "status")
    )


def attack_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous requests per minute, including minutes with none."""
    minute = period_start(period_index(F.col("timestamp"), MINUTE), MINUTE)
    requests = read_requests(spark, data_dir).withColumn("timestamp", minute)
    return reports.anomaly_timeline(_score_request_counts(requests, "timestamp"))


def scan_web_log_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site with its own isolation forest, so busy sites don't skew others' baselines."""
    return scans.score_addresses_by(read_requests(spark, data_dir), "site").select(
        "site",
        "ip",
        "error_flag",
        "ip_count",
        "n_requests",
        "isolation_score",
        "anomaly_score",
    )


def _score_request_counts(requests: DataFrame, group_col: str) -> DataFrame:
    """Pre-aggregate requests to the report's grain and score them, parsing the log only once."""
    counts = requests.groupBy("ip", "error_flag", group_col).agg(
        F.count("*").alias("n_requests")
    )
    materialized_counts = materialize(counts)
    return WebModel.fit(materialized_counts).score(
        materialized_counts, spread_by=[group_col]
    )
