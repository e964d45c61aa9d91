"""Additional streaming queries on the flow feed, each with a start function and an output accessor.

None uses a watermark, because files can arrive days late and must still be processed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsieve.functions.numbers import is_filled, to_number
from flowsieve.models.classifier import Classifier
from flowsieve.models.isolation_forest import Forest, is_anomaly
from flowsieve.operators import flows
from flowsieve.operators.projection import compute_once
from flowsieve.sources.tables import SCHEMAS
from flowsieve.streaming.runner import DEFAULT_INTERVAL, run_checkpointed
from flowsieve.streaming.sinks import (
    BatchFolder,
    CountTable,
    CsvBatchFolder,
    KeyedTable,
)

_RECORD_SCHEMA = "record_id bigint, file_name string, written_at timestamp_ntz"
_SCORED_RECORD_SCHEMA = ", ".join(
    [
        _RECORD_SCHEMA,
        *(f"{name} double" for name in (*flows.SCAN_FEATURES, "isolation_score")),
    ]
)


def run_deduplicated(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Deduplicate by `record_id`, passing each record to `sink` in the batch it first arrives in.

    The state store holds no record data other than `record_id`. `dropDuplicates` would shuffle
    every duplicate of a record to one task, whereas an aggregation combines them before the
    shuffle. A record is new if and only if all its occurrences are in the same batch.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    ids_df = (
        df.withColumn("batch_time", F.current_timestamp())
        .groupBy("record_id")
        .agg(is_new)
    )
    union_df = df.unionByName(ids_df, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggs = (
            F.any_value(name, True).alias(name)
            for name in union_df.drop("record_id").columns
        )
        sink(
            batch_df.groupBy("record_id").agg(*aggs).filter("is_new").drop("is_new"),
            batch_id,
        )

    return run_checkpointed(union_df, process_batch, output_dir, interval, "update")


def flow_scores(spark: SparkSession, output_dir: str) -> BatchFolder:
    """Return the output of `start_scoring`: one prediction per record, including duplicates."""
    schema = "record_id bigint, prediction double, attack_probability double, is_alert boolean"
    return BatchFolder(spark, f"{output_dir}/scores", schema)


def start_scoring(
    feed: DataFrame,
    model: Classifier,
    output_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Score every record that has all five features, labelled or not."""
    scores = flow_scores(feed.sparkSession, output_dir)
    scored_df = model.classify(flows.filter_scorable_flows(feed)).select(
        scores.schema.names
    )
    return run_checkpointed(scored_df, scores.append, output_dir, interval)


def accepted_flows(spark: SparkSession, output_dir: str) -> BatchFolder:
    """Return the unmodified records that passed validation in `start_triage`."""
    return BatchFolder(spark, f"{output_dir}/accepted", SCHEMAS["flow_feed"])


def rejected_flows(spark: SparkSession, output_dir: str) -> BatchFolder:
    """Return the records quarantined by `start_triage`, with the names of their invalid columns."""
    schema = f"{SCHEMAS['flow_feed']}, bad_columns string, scorable boolean"
    return BatchFolder(spark, f"{output_dir}/quarantine", schema)


def start_triage(
    feed: DataFrame, output_dir: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Validate raw records, accepting those the monitor can use and quarantining the rest."""
    accepted = accepted_flows(feed.sparkSession, output_dir)
    rejected = rejected_flows(feed.sparkSession, output_dir)
    checks = (
        F.when(
            (
                to_number(F.col(c)).isNull()
                if c in flows.FEATURES
                else ~is_filled(F.col(c))
            ),
            c,
        )
        for c in flows.HEADERS
    )
    validated_df = compute_once(
        feed, {"faults": F.array_compact(F.array(*checks))}
    ).select(
        *feed.columns,
        F.array_join("faults", ",").alias("bad_columns"),
        (~F.arrays_overlap("faults", F.lit(list(flows.FEATURES)))).alias("scorable"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Validating a batch twice is several times faster than caching it.
        rejected.append(batch_df.filter(F.col("bad_columns") != ""), batch_id)
        accepted.append(batch_df.filter(F.col("bad_columns") == ""), batch_id)

    return run_checkpointed(validated_df, write_batch, output_dir, interval)


def unique_alerts(spark: SparkSession, output_dir: str) -> BatchFolder:
    """Return the output of `start_unique_alerts`: one row per flagged record."""
    return BatchFolder(
        spark, f"{output_dir}/alerts", f"{_RECORD_SCHEMA}, {flows.FEATURES_SCHEMA}"
    )


def start_unique_alerts(
    feed: DataFrame,
    model: Classifier,
    output_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Emit one alert per flagged record, regardless of how often or how late it is redelivered."""
    alerts = unique_alerts(feed.sparkSession, output_dir)
    flagged_df = model.classify(flows.cast_features(feed)).filter("is_alert")
    alerts_df = flagged_df.select(alerts.schema.names)
    return run_deduplicated(alerts_df, alerts.append, output_dir, interval)


def alert_rates(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output of `start_alert_rate`: one row per window."""
    schema = (
        "window_start timestamp_ntz, n_rows bigint, n_scorable bigint, n_flagged bigint, "
        "alert_rate double"
    )
    return KeyedTable(spark, f"{output_dir}/alert_rates", schema, ["window_start"])


def start_alert_rate(
    feed: DataFrame,
    model: Classifier,
    output_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Track the fraction of flagged flows over one-hour windows that slide every 15 minutes."""
    n_scorable = F.count("margin")
    n_flagged = F.count_if("is_alert")
    rates_df = (
        model.classify(flows.cast_features(feed))
        .groupBy(F.window("written_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("n_rows"),
            n_scorable.alias("n_scorable"),
            n_flagged.alias("n_flagged"),
            F.try_divide(n_flagged, n_scorable).alias("alert_rate"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    table = alert_rates(feed.sparkSession, output_dir)
    return run_checkpointed(rates_df, table.update, output_dir, interval, "update")


def live_confusion(spark: SparkSession, output_dir: str) -> CountTable:
    """Return the output of `start_live_confusion`: record counts by date, label and prediction."""
    schema = (
        "feed_date date, label_name string, predicted_label string, n_records bigint"
    )
    keys = ["feed_date", "label_name", "predicted_label"]
    return CountTable(spark, f"{output_dir}/confusion", schema, keys)


def start_live_confusion(
    feed: DataFrame,
    model: Classifier,
    output_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain a daily confusion matrix over deduplicated labelled records."""
    table = live_confusion(feed.sparkSession, output_dir)
    predictions_df = model.classify(flows.filter_training_flows(feed)).select(
        "record_id", flows.feed_date(), "label_name", "predicted_label"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy("feed_date", "label_name", "predicted_label")
        table.update(grouped.agg(F.count("*").alias("n_records")), batch_id)

    return run_deduplicated(predictions_df, write_batch, output_dir, interval)


def outlier_scores(spark: SparkSession, output_dir: str) -> BatchFolder:
    """Return all records scored by `start_outlier_detection`."""
    return BatchFolder(
        spark, f"{output_dir}/scores", f"{_SCORED_RECORD_SCHEMA}, anomaly_score int"
    )


def outlier_alerts(spark: SparkSession, output_dir: str) -> CsvBatchFolder:
    """Return the records flagged as anomalous by `start_outlier_detection`."""
    return CsvBatchFolder(spark, f"{output_dir}/alerts", _SCORED_RECORD_SCHEMA)


def start_outlier_detection(
    feed: DataFrame,
    forest: Forest,
    output_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Score new flows with an isolation forest trained on past traffic and alert on outliers."""
    scores = outlier_scores(feed.sparkSession, output_dir)
    alerts = outlier_alerts(feed.sparkSession, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores.append(batch_df, batch_id)
        alerts.append(
            scores.read_with_batch_id([batch_id]).filter(is_anomaly()), batch_id
        )

    df = forest.score(flows.zero_fill_features(feed).filter(flows.all_finite()))
    return run_checkpointed(
        df.select(scores.schema.names), write_batch, output_dir, interval
    )
