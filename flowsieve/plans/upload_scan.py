"""Per-file anomaly scans, reports and chart data for uploads."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.analysis import reports
from flowsieve.analysis.upload_scan import UploadScan, score_each_file
from flowsieve.operators.uploads import NETWORK, WEB
from flowsieve.plans.inputs import read_uploads
from flowsieve.sources import filesystem
from flowsieve.sources.packages import PackageWriter
from flowsieve.sources.storage import new_output_path


def score_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of each upload with an isolation forest fitted only on that file."""
    return score_each_file(read_uploads(spark, data_dir).rows(), columns=["mode"])


def scan_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route, parse and scan each upload, save the scored rows, and return a verdict per file.

    Files with no usable rows or with an infinite feature are rejected without affecting the rest.
    """
    with filesystem.new_version(
        spark, output_dir or new_output_path(spark, "scan")
    ) as version_dir:
        scan = UploadScan.run(
            read_uploads(spark, data_dir), f"{version_dir}/scored_rows"
        )
    return scan.verdicts().drop("file_name", "outcome")


def export_forensics_packages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the anomalous rows and a report for every upload that contains anomalies.

    Package directories are named by `upload_id` to guard against duplicate or malicious file
    names. The `_<run>/index` table records each `stored_name`, which differs from the original
    name when that is not a valid file name.
    """
    with filesystem.new_version(
        spark, output_dir or new_output_path(spark, "packages")
    ) as version_dir:
        writer = PackageWriter(spark, version_dir)
        return (
            UploadScan.run(read_uploads(spark, data_dir))
            .export(writer)
            .drop("stored_name")
        )


def upload_attacking_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the source IPs of anomalous requests within each uploaded log."""
    requests = read_uploads(spark, data_dir, WEB).counted_requests()
    return reports.rank_addresses(
        score_each_file(requests, ["ip", "error_flag"]), by=["upload_id"]
    )


def upload_attack_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous requests per uploaded log and minute, including minutes with none."""
    scored = score_each_file(
        read_uploads(spark, data_dir, WEB).counted_requests(), ["timestamp"]
    )
    return reports.anomaly_timeline(scored, by=["upload_id"])


def upload_iat_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each uploaded CSV's anomalous flows by inter-arrival time, using round-number edges."""
    scored = score_each_file(
        read_uploads(spark, data_dir, NETWORK).flows(), ["flow_iat_mean"]
    )
    return reports.iat_histogram(scored, by=["upload_id"])
