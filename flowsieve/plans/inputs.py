"""Cleaned views of the input tables shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import flows, requests
from flowsieve.operators.uploads import Uploads, detect_scan_mode
from flowsieve.sources.model_store import load_classifier
from flowsieve.sources.tables import read_table


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid access log lines as requests with typed fields."""
    return requests.parse_requests(read_table(spark, data_dir, "access_log"))


def read_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read requests with an HTTP status of 400 or higher."""
    return requests.parse_failed_requests(read_table(spark, data_dir, "access_log"))


def read_uploads(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> Uploads:
    """Read the uploaded files, optionally filtered by scan mode."""
    table = read_table(spark, data_dir, "uploads")
    return Uploads(
        table.filter(detect_scan_mode(table["file_name"]) == mode) if mode else table
    )


def read_zero_filled_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all captured flows, with the four scan features cast to numbers and zero-filled."""
    return flows.zero_fill_features(read_table(spark, data_dir, "flow_captures"))


def read_training_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled flows that have all five numeric features and a label."""
    return flows.filter_training_flows(read_table(spark, data_dir, "labelled_flows"))


def read_scorable_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed records that have all five numeric features, adding `feed_date`."""
    feed = read_table(spark, data_dir, "flow_feed").withColumn(
        "feed_date", flows.feed_date()
    )
    return flows.filter_scorable_flows(feed)


def read_classified_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all captured flows, including unscorable ones, with the current model's predictions."""
    captures = flows.cast_features(read_table(spark, data_dir, "flow_captures"))
    return load_classifier(spark, data_dir).classify(captures)


def read_attack_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured flows that the current model flags as attacks."""
    return read_classified_captures(spark, data_dir).filter("is_alert")
