"""Network flow columns and the two strategies for cleaning them.

The outlier scan keeps every flow and replaces invalid values with 0. The classifier keeps only
flows whose five features are all numeric. Batch and streaming jobs share these transformations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.names import column
from flowsieve.functions.numbers import all_of, is_filled, is_finite, to_number
from flowsieve.operators.projection import compute_once

# Column names mapped to their CSV headers, in the order that sensors write them.
HEADERS = {
    "flow_duration": "Flow Duration",
    "flow_iat_mean": "Flow IAT Mean",
    "fwd_packets": "Total Fwd Packets",
    "bwd_packets": "Total Backward Packets",
    "fwd_pkt_len_mean": "Fwd Packet Length Mean",
    "bwd_pkt_len_mean": "Bwd Packet Length Mean",
    "label_name": "Label",
}
MEASURES = tuple(name for name in HEADERS if name != "label_name")

# Classifier features, ordered by their index in the trees. The outlier scan uses the first four.
FEATURES = (
    "fwd_packets",
    "bwd_packets",
    "flow_iat_mean",
    "fwd_pkt_len_mean",
    "bwd_pkt_len_mean",
)
SCAN_FEATURES = FEATURES[:4]
TRAINING_COLUMNS = (*FEATURES, "label_name")
FEATURES_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)

# Headers that may hold the client IP address, in order of precedence.
ADDRESS_HEADERS = ("Source IP", "ip")

ATTACK_LABEL = "DDoS"
BENIGN_LABEL = "BENIGN"


def cast_or_zero(text: Column) -> Column:
    """Parse a string column as a number, defaulting to 0."""
    return F.coalesce(to_number(text), F.lit(0.0))


def zero_fill_features(
    flows: DataFrame, features: Sequence[str] = SCAN_FEATURES
) -> DataFrame:
    """Cast the features to numbers, filling non-numeric values and missing columns with 0."""
    return compute_once(
        flows,
        {
            name: (
                cast_or_zero(column(name).cast("string"))
                if name in flows.columns
                else F.lit(0.0)
            )
            for name in features
        },
    )


def all_finite(features: Sequence[str] = SCAN_FEATURES) -> Column:
    """Check that all of the given numeric features are finite."""
    return all_of(is_finite(column(name)) for name in features)


def cast_features(flows: DataFrame) -> DataFrame:
    """Cast the five features to numbers. Non-numeric values become null."""
    return compute_once(flows, {name: to_number(F.col(name)) for name in FEATURES})


def is_scorable() -> Column:
    """Check that all five features are non-null after casting. Infinite values are allowed."""
    return all_of(F.col(name).isNotNull() for name in FEATURES)


def is_complete_record() -> Column:
    """Check that a feed record has every field the monitor requires, after casting features."""
    return (
        is_scorable()
        & is_filled(F.col("flow_duration"))
        & is_filled(F.col("label_name"))
    )


def is_attack() -> Column:
    """Check whether a flow's label exactly matches the attack label."""
    return F.col("label_name") == ATTACK_LABEL


def feed_date() -> Column:
    """Return the UTC date on which a feed record's file was written."""
    return F.col("written_at").cast("date").alias("feed_date")


def filter_scorable_flows(flows: DataFrame) -> DataFrame:
    """Cast the features and drop flows in which any feature is null."""
    return cast_features(flows).filter(is_scorable())


def filter_training_flows(flows: DataFrame) -> DataFrame:
    """Return the scorable flows that have a label."""
    return filter_scorable_flows(flows.filter(is_filled(F.col("label_name"))))


def placeholder_ip(position: Column) -> Column:
    """Derive a placeholder IP from a record's position, for files without an address column."""
    return F.concat(F.lit("192.168.1."), F.pmod(position, 255).cast("string"))


def fill_missing_ip(flows: DataFrame, position: Column) -> DataFrame:
    """Add a placeholder `ip` if the flows have no address column (matched case-insensitively)."""
    if {name.lower() for name in flows.columns} & {
        name.lower() for name in ADDRESS_HEADERS
    }:
        return flows
    return flows.withColumn("ip", placeholder_ip(position))
