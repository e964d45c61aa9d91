"""Streaming queries over access log lines. Each has a start function and an output accessor.

All state is a mergeable aggregate, so requests from a high-volume IP are partially aggregated
before any shuffle, and counts do not depend on arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsieve.functions.log_lines import NOT_FOUND_STATUS, REQUEST_SCHEMA
from flowsieve.functions.times import MINUTE, epoch_micros, period_index, period_start
from flowsieve.operators import requests
from flowsieve.operators.timelines import with_session_start
from flowsieve.sources.storage import materialize
from flowsieve.streaming.runner import DEFAULT_INTERVAL, run_checkpointed
from flowsieve.streaming.sinks import BatchFolder, CountTable, KeyedTable

ARRIVAL_TOLERANCE = 10 * MINUTE
SESSION_GAP = 5 * MINUTE


def address_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of `start_address_counts`, with one row per IP address."""
    schema = (
        "ip string, ip_count bigint, n_errors bigint, first_seen timestamp_ntz, "
        "last_seen timestamp_ntz, last_status int"
    )
    return KeyedTable(spark, f"{output_dir}/addresses", schema, ["ip"])


def start_address_counts(
    lines: DataFrame, output_dir: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain running totals per IP address and upsert the rows changed by each micro-batch."""
    latest = F.max(F.struct("timestamp", "line_id", "status"))
    address_counts = (
        requests.parse_requests(lines)
        .groupBy("ip")
        .agg(
            F.count("*").alias("ip_count"),
            F.count_if(requests.is_failed()).alias("n_errors"),
            F.min("timestamp").alias("first_seen"),
            latest["timestamp"].alias("last_seen"),
            latest["status"].alias("last_status"),
        )
    )
    table = address_table(lines.sparkSession, output_dir)
    return run_checkpointed(
        address_counts, table.update, output_dir, interval, "update"
    )


def error_timeline(spark: SparkSession, output_dir: str) -> CountTable:
    """Return the per-minute counts of on-time requests written by `start_error_timeline`."""
    schema = "minute_start timestamp_ntz, n_requests bigint, n_errors bigint"
    return CountTable(spark, f"{output_dir}/timeline", schema, ["minute_start"])


def out_of_tolerance_requests(spark: SparkSession, output_dir: str) -> BatchFolder:
    """Return the sink for requests quarantined by `start_error_timeline`."""
    schema = f"line_id bigint, received_at timestamp_ntz, {REQUEST_SCHEMA}"
    return BatchFolder(spark, f"{output_dir}/not_on_time", schema)


def start_error_timeline(
    lines: DataFrame, output_dir: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Count requests and errors per minute, quarantining those outside the arrival tolerance.

    Each request's event time is compared with its own arrival time. A watermark would make
    lateness depend on other records, and would drop late requests silently.
    """
    timeline = error_timeline(lines.sparkSession, output_dir)
    quarantine = out_of_tolerance_requests(lines.sparkSession, output_dir)
    delay = epoch_micros(F.col("received_at")) - epoch_micros(F.col("timestamp"))
    tagged_requests = requests.parse_requests(lines).select(
        period_index(F.col("timestamp"), MINUTE).alias("minute_no"),
        "error_flag",
        F.when(
            F.abs(delay) > ARRIVAL_TOLERANCE, F.struct(*quarantine.schema.names)
        ).alias("untimely"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # One aggregation feeds both sinks: it keeps quarantined requests intact and counts the rest.
        counts = materialize(
            batch_df.groupBy("minute_no", "untimely")
            .agg(
                F.count("*").alias("n_requests"), F.sum("error_flag").alias("n_errors")
            )
            .withColumn("minute_start", period_start(F.col("minute_no"), MINUTE))
        )
        is_on_time = F.col("untimely").isNull()
        quarantine.append(counts.filter(~is_on_time).select("untimely.*"), batch_id)
        timeline.update(counts.filter(is_on_time), batch_id)

    return run_checkpointed(tagged_requests, write_batch, output_dir, interval)


def attack_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the attack sessions as of the latest micro-batch, including open sessions."""
    return (
        with_session_start(_error_spans(spark, output_dir).read(), ["ip"], SESSION_GAP)
        .groupBy("ip", "session_start")
        .agg(
            F.max("last_seen").alias("session_end"),
            *(
                F.sum(name).alias(name)
                for name in ("n_errors", "n_denied", "n_not_found")
            ),
        )
    )


def start_attack_sessions(
    lines: DataFrame, output_dir: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Aggregate failed requests into five-minute spans per IP, which are sessionized on read.

    A late record updates a single span, even when it merges two sessions. `session_window` could
    only support that by rewriting all sessions in every micro-batch.
    """
    spans = (
        requests.parse_failed_requests(lines)
        .groupBy("ip", period_index(F.col("timestamp"), SESSION_GAP).alias("period_no"))
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count("*").alias("n_errors"),
            F.count_if(requests.is_denied()).alias("n_denied"),
            F.count_if(F.col("status") == NOT_FOUND_STATUS).alias("n_not_found"),
        )
    )
    table = _error_spans(lines.sparkSession, output_dir)
    return run_checkpointed(spans, table.update, output_dir, interval, "update")


def _error_spans(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = (
        "ip string, period_no bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, "
        "n_errors bigint, n_denied bigint, n_not_found bigint"
    )
    return KeyedTable(spark, f"{output_dir}/spans", schema, ["ip", "period_no"])
