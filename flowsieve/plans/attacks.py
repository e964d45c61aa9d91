"""Jobs that classify captured traffic and analyze attack sources, targets, timing and botnets.

A flow is flagged if its five features are numeric and the current model predicts an attack.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.analysis import attacks
from flowsieve.functions.numbers import is_finite
from flowsieve.operators import flows
from flowsieve.operators.histogram import compute_histogram
from flowsieve.operators.sampling import stratified_sample
from flowsieve.plans.inputs import (
    read_attack_flows,
    read_classified_captures,
    read_failed_requests,
)
from flowsieve.sources.evidence import lossless_csv_reader, write_evidence
from flowsieve.sources.model_store import load_classifier
from flowsieve.sources.storage import new_output_path
from flowsieve.sources.tables import read_table

CHART_POINTS = 1_000


def classify_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's margin, prediction and attack probability per scorable flow."""
    scorable = read_classified_captures(spark, data_dir).filter(flows.is_scorable())
    return scorable.select(
        "flow_id", "margin", "prediction", "predicted_label", "attack_probability"
    )


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the attack prediction for every flagged flow.

    The base value and the five contributions sum to the absolute value of the flow's margin.
    """
    model = load_classifier(spark, data_dir)
    captures = flows.cast_features(read_table(spark, data_dir, "flow_captures"))
    flagged = (
        model.classify(captures).filter("is_alert").select("flow_id", *flows.FEATURES)
    )
    return model.explain(flagged).drop(*flows.FEATURES)


def ddos_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank source IPs by flagged flow count, with their targets and active period."""
    return attacks.rank_sources(read_classified_captures(spark, data_dir))


def ddos_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged flows, their sources and total flows per minute, zero-filling gaps."""
    return attacks.count_per_minute(read_classified_captures(spark, data_dir))


def ddos_iat_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each capture file's flagged flows by mean inter-arrival time, with rounded bin edges."""
    flagged = read_attack_flows(spark, data_dir).filter(
        is_finite(F.col("flow_iat_mean"))
    )
    histogram = compute_histogram(flagged, "flow_iat_mean", by=["file_name"])
    return histogram.withColumnRenamed("count", "n_flagged")


def ddos_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize flagged flows into incidents per server, using a five-minute inactivity gap.

    The most active source in each incident is reported as the primary suspect.
    """
    return attacks.sessionize_attacks(read_attack_flows(spark, data_dir))


def botnet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of sources that attack the same server in the same minute.

    Sources that attack together likely share a controller and can be blocked as a group.
    """
    return attacks.group_botnets(read_attack_flows(spark, data_dir))


def volumetric_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows with a volumetric attack signature: many packets at very short intervals.

    These are in the top 5% by forward packets and the bottom 25% by mean inter-arrival time.
    """
    captures = read_table(spark, data_dir, "flow_captures")
    return attacks.find_volumetric_attacks(
        captures.select("flow_id", "source_ip", "fwd_packets", "flow_iat_mean")
    )


def export_ddos_evidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw flagged flows with a report, then read back and return the exported rows."""
    captures = read_table(spark, data_dir, "flow_captures")
    numeric = flows.cast_features(captures.withColumn("raw", F.struct("*")))
    flagged = (
        load_classifier(spark, data_dir)
        .classify(numeric)
        .filter("is_alert")
        .select("raw.*")
    )
    path = write_evidence(
        flagged, output_dir or new_output_path(spark, "evidence"), "flow_captures"
    )
    return (
        lossless_csv_reader(spark, captures.schema).load(path)
        if path
        else captures.limit(0)
    )


def cross_source_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with both failed requests and flagged flows; count co-occurrences within a minute.

    Evidence is much stronger when two independent data sources implicate an IP at the same time.
    """
    return attacks.correlate_with_errors(
        read_attack_flows(spark, data_dir), read_failed_requests(spark, data_dir)
    )


def sample_packet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of flagged and unflagged flows for plotting packet counts."""
    scorable = read_classified_captures(spark, data_dir).filter(flows.is_scorable())
    points = scorable.select(
        "flow_id", F.col("is_alert").alias("is_flagged"), "fwd_packets", "bwd_packets"
    )
    return stratified_sample(
        points, side="is_flagged", row_id="flow_id", size=CHART_POINTS
    )
