"""Flow preprocessing and data quality checks for model inputs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.analysis import data_quality, distributions
from flowsieve.operators import flows, indexing
from flowsieve.operators.flows import (
    FEATURES,
    MEASURES,
    SCAN_FEATURES,
    TRAINING_COLUMNS,
)
from flowsieve.operators.scaling import standardize
from flowsieve.plans.inputs import (
    read_scorable_feed,
    read_training_flows,
    read_zero_filled_captures,
)
from flowsieve.sources.storage import materialize
from flowsieve.sources.tables import read_table

FLOW_TABLES = ("flow_captures", "labelled_flows", "flow_feed")


def clean_training_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled flows with all five numeric features, dropping incomplete rows."""
    return read_training_flows(spark, data_dir).select("flow_id", *TRAINING_COLUMNS)


def standardize_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled scan features of the captured flows and their z-scores."""
    captures = read_zero_filled_captures(spark, data_dir)
    return standardize(captures.select("flow_id", *SCAN_FEATURES), SCAN_FEATURES)


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the training labels by descending frequency and flag the attack class."""
    labels = indexing.number_labels(read_training_flows(spark, data_dir))
    return labels.withColumn("is_attack", flows.is_attack())


def index_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training feature vectors, indexing low-cardinality features as categorical per file."""
    training_df = materialize(
        read_training_flows(spark, data_dir).select("flow_id", "file_name", *FEATURES)
    )
    indexed = indexing.index_categorical_features(
        training_df, by="file_name", row_id="flow_id"
    )
    return indexing.assemble_features(indexed).select(
        "flow_id", "file_name", "features", "indexed_features", "n_categorical"
    )


def flow_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, NaN, infinite, finite and unparseable values per file and measure.

    This locates the source of values that the scan zero-fills and the classifier drops.
    """
    sources = (
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("source_table"), "file_name", *MEASURES
        )
        for name in FLOW_TABLES
    )
    all_flows = reduce(DataFrame.union, sources)
    return data_quality.check_flow_fields(all_flows, by=["source_table", "file_name"])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feed drift from the training data as a population stability index (PSI).

    A PSI below 0.1 is commonly considered stable; above 0.25 it suggests retraining.
    """
    return distributions.measure_drift(
        read_training_flows(spark, data_dir),
        read_scorable_feed(spark, data_dir),
        by="feed_date",
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 31 quantiles of finite feature values per label (the classifier's resolution)."""
    return distributions.estimate_quantiles(
        read_training_flows(spark, data_dir), by="label_name"
    )
