"""Outlier detection and reporting for captured flows.

Flows are scored on forward and backward packet counts, mean inter-arrival time and mean forward
packet length. Non-numeric values are treated as 0; flows with an infinite value are not scored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.analysis import reports, scans
from flowsieve.models.isolation_forest import Forest
from flowsieve.operators.flows import SCAN_FEATURES, all_finite, zero_fill_features
from flowsieve.plans.inputs import read_classified_captures, read_zero_filled_captures
from flowsieve.sources.storage import new_output_path
from flowsieve.sources.tables import read_table

TOP_ANOMALIES_PER_FILE = 20


def scan_network_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan the captured flows, write evidence to `output_dir`, and return each flow's verdict.

    See `file_jobs.scan_flow_files` for the CSV equivalent.
    """
    flows = read_zero_filled_captures(spark, data_dir)
    output_dir = output_dir or new_output_path(spark, "evidence")
    output_cols = ["flow_id", "source_ip", *SCAN_FEATURES]
    return scans.scan_flows(
        flows, output_dir, "flow_captures", row_id="flow_id", returned=output_cols
    )


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the isolation forest used to scan all captured flows and return its tree nodes."""
    return scans.fit_flow_forest(read_zero_filled_captures(spark, data_dir))


def network_threat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each capture file with a separate isolation forest and return a verdict per file."""
    flows = read_zero_filled_captures(spark, data_dir)
    scored = scans.score_flows_by(
        flows.select("flow_id", "file_name", *SCAN_FEATURES), "file_name"
    )
    return reports.network_threat_summary(scored, "file_name")


def packet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for forward vs. backward packets, with anomalies per point."""
    return reports.packet_counts(
        scans.score_flows(read_zero_filled_captures(spark, data_dir))
    )


def anomaly_iat_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin anomalous flows by mean inter-arrival time, using round-number bin edges."""
    return reports.iat_histogram(
        scans.score_flows(read_zero_filled_captures(spark, data_dir))
    )


def explain_flow_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature contributions for each anomalous flow.

    `top_feature` is the largest contributor; `top_direction` says whether it was high or low.
    """
    flows = read_zero_filled_captures(spark, data_dir)
    forest = Forest.from_nodes(scans.fit_flow_forest(flows), SCAN_FEATURES)
    scored = forest.score(flows.select("flow_id", "source_ip", *SCAN_FEATURES))
    return scans.explain_outliers(reports.select_anomalies(scored), forest).drop(
        "anomaly_score"
    )


def forest_vs_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the unsupervised scan's detection rate for each traffic label.

    The scan detects rare flows, so an attack that makes up much of the traffic can appear normal.
    """
    flows = zero_fill_features(read_table(spark, data_dir, "labelled_flows")).filter(
        all_finite()
    )
    return reports.summarize_anomalies_by(scans.score_flows(flows), "label_name")


def outliers_missed_by_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible unknown attacks: each file's top outliers not flagged by the classifier."""
    forest = Forest.from_nodes(fit_isolation_forest(spark, data_dir), SCAN_FEATURES)
    unflagged = read_classified_captures(spark, data_dir).filter(~F.col("is_alert"))
    scored = forest.score(unflagged.fillna(0.0, SCAN_FEATURES))
    top_outliers = reports.top_anomalous_flows(
        scored, "file_name", TOP_ANOMALIES_PER_FILE
    )
    return top_outliers.select(
        "flow_id", "file_name", "rank", "isolation_score", "attack_probability"
    )
