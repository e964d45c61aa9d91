"""Ingestion of uploaded logs and flow CSVs, whose encoding and schema vary by file."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.analysis.data_quality import infer_column_types
from flowsieve.functions.numbers import rounded
from flowsieve.functions.times import MINUTE, period_index
from flowsieve.operators import scaling
from flowsieve.operators.flows import (
    HEADERS,
    SCAN_FEATURES,
    TRAINING_COLUMNS,
    filter_training_flows,
)
from flowsieve.operators.requests import WEB_FEATURES, is_failed
from flowsieve.operators.timelines import fill_missing_minutes
from flowsieve.operators.uploads import NETWORK, WEB
from flowsieve.plans.inputs import read_uploads
from flowsieve.sources import filesystem
from flowsieve.sources.storage import new_output_path, materialize_with_metrics

logger = logging.getLogger(__name__)


def route_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each upload as flow data or a web log and check whether it can be scanned.

    The outcome is 'ok', 'unreadable', 'no_rows' or 'infinite_feature'.
    """
    routed = read_uploads(spark, data_dir).routed()
    return routed.select("upload_id", "mode", "n_read", "n_usable", "outcome")


def decode_log_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each uploaded log into numbered lines as UTF-8, falling back to Latin-1."""
    return read_uploads(spark, data_dir).log_lines()


def infer_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, narrowest type and missing value count of each uploaded CSV column."""
    return infer_column_types(read_uploads(spark, data_dir, NETWORK).csv_pieces())


def read_training_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read typed, labelled flows from the uploaded CSVs, resolving columns by header name.

    Files that are unreadable or missing a required column are listed in `output_dir`.
    """
    missing_cols = F.array_except(
        F.lit([HEADERS[name] for name in TRAINING_COLUMNS]), "header"
    )
    uploads = read_uploads(spark, data_dir, NETWORK)
    records = uploads.flow_records(accepted=F.array_size(missing_cols) == 0)
    reason = F.struct("file_name", "readable", missing_cols.alias("missing_columns"))
    rejection = F.when(~F.col("accepted"), reason).alias("refusal")
    records, metrics = materialize_with_metrics(
        records.select("upload_id", "row_no", *TRAINING_COLUMNS, rejection),
        {"n_refused": F.count("refusal")},
    )
    with filesystem.new_version(
        spark, output_dir or new_output_path(spark, "refused")
    ) as version_dir:
        records.dropna(subset="refusal").select("upload_id", "refusal.*").write.parquet(
            version_dir
        )
    if metrics["n_refused"]:
        logger.warning(
            "%d CSV files cannot be trained on; see %s",
            metrics["n_refused"],
            version_dir,
        )
    return filter_training_flows(records.drop("refusal"))


def upload_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every uploaded CSV record with its IP address and zero-filled scan features.

    Files without an IP column get placeholder addresses, flagged by `ip_filled`.
    """
    records = read_uploads(spark, data_dir, NETWORK).flows()
    return records.select("upload_id", "row_no", "ip", "ip_filled", *SCAN_FEATURES)


def upload_web_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request in the uploaded logs with its raw features and their z-scores."""
    uploads = read_uploads(spark, data_dir, WEB)
    moments = scaling.moments(WEB_FEATURES)
    requests = uploads.with_aggregates(
        uploads.counted_requests(), by=[], aggregates=moments
    )
    z_scores = (
        rounded(scaling.z_score(name)).alias(f"{name}_z") for name in WEB_FEATURES
    )
    return requests.select("upload_id", "row_no", "ip", *WEB_FEATURES, *z_scores)


def upload_error_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests per uploaded log and minute, including minutes with no errors."""
    failed = read_uploads(spark, data_dir, WEB).requests().filter(is_failed())
    minute_no = period_index(F.col("timestamp"), MINUTE).alias("minute_no")
    error_counts = failed.groupBy("upload_id", minute_no).agg(
        F.count("*").alias("n_errors")
    )
    return fill_missing_minutes(error_counts, active="n_errors", by=["upload_id"])
