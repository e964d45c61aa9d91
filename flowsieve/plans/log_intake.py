"""Access log ingestion: parsing, quarantine, health checks and loading."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.analysis.data_quality import check_log_files
from flowsieve.functions.log_lines import REQUEST_FIELDS
from flowsieve.operators.requests import parse_requests, get_rejected_lines
from flowsieve.plans.inputs import read_requests
from flowsieve.sources import filesystem
from flowsieve.sources.request_table import RequestTable
from flowsieve.sources.storage import new_output_path, materialize, temporary_tables
from flowsieve.sources.tables import read_table


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the access log into typed requests, dropping unparseable lines."""
    return read_requests(spark, data_dir).select("line_id", *REQUEST_FIELDS)


def quarantine_log_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lines a scan would skip to a quarantine directory, with a rejection reason.

    The reason is 'blank', 'bad_format' or 'bad_time'. Attack tools often produce such lines.
    """
    rejected = get_rejected_lines(read_table(spark, data_dir, "access_log"))
    rejected = rejected.select("line_id", "file_name", "line_no", "reason", "line_text")
    with filesystem.new_version(
        spark, output_dir or new_output_path(spark, "quarantine")
    ) as version_dir:
        return materialize(rejected, version_dir)


def log_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed, duplicate, lost and late lines per log file.

    A line is lost if its line number is missing, and late if it took over ten minutes to arrive.
    """
    return check_log_files(read_table(spark, data_dir, "access_log"))


def merge_request_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Upsert the log into the request table in daily batches, ordered by date received.

    A redelivered line replaces the existing row. If `dates` is given, only those dates are
    loaded. Returns the table after the last batch.
    """
    table = RequestTable(spark, output_dir or new_output_path(spark, "requests"))
    lines = read_table(spark, data_dir, "access_log")
    lines = lines.withColumn("received_on", F.col("received_at").cast("date"))
    if dates is not None:
        lines = lines.filter(F.col("received_on").isin(list(dates)))
    with temporary_tables():
        # Partition the log by date in one pass so each batch reads only its own partition.
        partitioned = materialize(
            parse_requests(lines).drop("site", "error_flag"), partition_by="received_on"
        )
        for (day,) in sorted(partitioned.select("received_on").distinct().collect()):
            table.merge(partitioned.filter(F.col("received_on") == day))
    return table.read()
