"""Jobs that run the flow streams over the recorded feed until all available data is processed.

Each job returns the output its stream wrote to `output_dir`. To run a stream continuously on
live input, start it from `flowsieve.streaming` instead.
"""

from collections.abc import Sequence
from datetime import date
from itertools import chain, pairwise, starmap

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.models.classifier import Classifier, classify_as_of
from flowsieve.models.isolation_forest import NODE_SCHEMA, Forest
from flowsieve.models.training import fit_classifier
from flowsieve.operators import flows
from flowsieve.plans.file_jobs import monitor_directory
from flowsieve.plans.inputs import read_training_flows
from flowsieve.plans.network_scan import fit_isolation_forest
from flowsieve.sources import filesystem
from flowsieve.sources.alert_history import HISTORY_SCHEMA, AlertHistory
from flowsieve.sources.model_store import (
    load_classifier,
    load_classifier_groups,
    save_classifier,
)
from flowsieve.sources.storage import (
    new_output_path,
    scratch_path,
    create_small_table,
    union_tables,
    materialize,
)
from flowsieve.sources.tables import read_table, stream_table
from flowsieve.streaming import flow_streams, replay
from flowsieve.streaming.monitor import (
    TRACEABLE_ALERT_SCHEMA,
    FlowMonitor,
    RecordingMonitor,
    UploadMonitor,
    alert_folder,
)
from flowsieve.streaming.runner import UNTIL_CAUGHT_UP


def monitor_flow_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed through `monitor_directory` as CSV files and return the stored alerts.

    This shows which alerts the recorded traffic would have raised. The feed is written only once
    per `output_dir`, so an interrupted run can be resumed.
    """
    input_root = f"{output_dir}/inbox" if output_dir else scratch_path(spark)
    output_dir = output_dir or new_output_path(spark, "monitor")
    if (input_dir := filesystem.current_version(spark, input_root)) is None:
        with filesystem.new_version(spark, input_root) as input_dir:
            replay.deliver_as_csv(read_table(spark, data_dir, "flow_feed"), input_dir)
    monitor_directory(
        spark, input_dir, data_dir, output_dir, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return alert_folder(spark, output_dir).read()


def monitor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test crash recovery: fail the monitor mid-batch, restart it, and count the alerts.

    The first run fails after writing a batch's alerts but before committing the batch, and the
    rest of the feed arrives during the outage. A second run processes the backlog, and a third
    finds no new data. Each flagged record must then have exactly one alert per delivery.
    """
    output_dir = new_output_path(spark, "drill")
    model = load_classifier(spark, data_dir)
    feed = read_table(spark, data_dir, "flow_feed")
    replay_steps = replay.deliver_in_steps(
        feed, "written_at", scratch_path(spark), n_steps=2
    )
    _InterruptedMonitor(spark, model, output_dir, TRACEABLE_ALERT_SCHEMA).run(
        next(replay_steps)
    )
    monitor = FlowMonitor(spark, model, output_dir, TRACEABLE_ALERT_SCHEMA)
    stream_df = next(replay_steps)
    for _ in range(2):
        monitor.start(stream_df, UNTIL_CAUGHT_UP).awaitTermination()
    alerts = monitor.alerts.read()
    return alerts.groupBy("record_id", "file_name").agg(F.count("*").alias("n_alerts"))


def monitor_file_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the feed and report each processed file and whether it contained a threat."""
    output_dir = output_dir or new_output_path(spark, "monitor")
    monitor = FlowMonitor(spark, load_classifier(spark, data_dir), output_dir)
    monitor.start(_feed(spark, data_dir), UNTIL_CAUGHT_UP).awaitTermination()
    return monitor.file_status()


def monitor_batch_status(
    spark: SparkSession, data_dir: str, n_steps: int = 3
) -> DataFrame:
    """Replay the feed through the monitor chronologically and return one status row per batch.

    Batches without alerts also get a row, to distinguish a quiet network from a stalled monitor.
    """
    output_dir = new_output_path(spark, "monitor")
    monitor = FlowMonitor(spark, load_classifier(spark, data_dir), output_dir)
    feed = read_table(spark, data_dir, "flow_feed")
    for stream_df in replay.deliver_in_steps(
        feed, "written_at", scratch_path(spark), n_steps
    ):
        monitor.start(stream_df, UNTIL_CAUGHT_UP).awaitTermination()
    return monitor.batch_status()


def monitor_dropped_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor uploaded CSV files, rejecting those with an incompatible schema."""
    output_dir = output_dir or new_output_path(spark, "monitor")
    monitor = UploadMonitor(spark, load_classifier(spark, data_dir), output_dir)
    monitor.start(
        stream_table(spark, data_dir, "uploads"), UNTIL_CAUGHT_UP
    ).awaitTermination()
    return monitor.files.read().drop("file_name")


def train_then_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier, monitor the feed with it, and return one verdict per record."""
    output_dir = output_dir or new_output_path(spark, "monitor")
    training_df = materialize(
        read_training_flows(spark, data_dir).select(*flows.TRAINING_COLUMNS)
    )
    save_classifier(spark, fit_classifier(training_df), f"{output_dir}/model")
    monitor = RecordingMonitor(
        spark, load_classifier(spark, f"{output_dir}/model"), output_dir
    )
    monitor.start(_feed(spark, data_dir), UNTIL_CAUGHT_UP).awaitTermination()
    return _deduplicate_with_counts(monitor.verdicts.read())


def score_flow_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every incoming flow with the current model, including unlabelled traffic."""
    output_dir = output_dir or new_output_path(spark, "stream")
    feed = _feed(spark, data_dir)
    model = load_classifier(spark, data_dir)
    flow_streams.start_scoring(
        feed, model, output_dir, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return flow_streams.flow_scores(spark, output_dir).read()


def stream_rejected_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the records that the monitor would drop, listing their invalid columns."""
    output_dir = output_dir or new_output_path(spark, "stream")
    feed = _feed(spark, data_dir)
    flow_streams.start_triage(feed, output_dir, UNTIL_CAUGHT_UP).awaitTermination()
    rejected = flow_streams.rejected_flows(spark, output_dir).read()
    return rejected.select("record_id", "file_name", "bad_columns", "scorable")


def stream_unique_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate alerts to one per flagged record, even when files are redelivered."""
    output_dir = output_dir or new_output_path(spark, "stream")
    feed = _feed(spark, data_dir)
    model = load_classifier(spark, data_dir)
    flow_streams.start_unique_alerts(
        feed, model, output_dir, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return flow_streams.unique_alerts(spark, output_dir).read()


def stream_alert_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the fraction of flagged flows in the feed over a one-hour sliding window."""
    output_dir = output_dir or new_output_path(spark, "stream")
    feed = _feed(spark, data_dir)
    model = load_classifier(spark, data_dir)
    flow_streams.start_alert_rate(
        feed, model, output_dir, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return flow_streams.alert_rates(spark, output_dir).read()


def stream_live_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a daily confusion matrix for the current model using the feed's labels."""
    output_dir = output_dir or new_output_path(spark, "stream")
    feed = _feed(spark, data_dir)
    model = load_classifier(spark, data_dir)
    flow_streams.start_live_confusion(
        feed, model, output_dir, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return flow_streams.live_confusion(spark, output_dir).read()


def stream_flow_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the feed with an isolation forest fitted on past captures to detect unknown attacks.

    The first run saves the forest and later runs reuse it, so scores remain comparable.
    """
    output_dir = output_dir or new_output_path(spark, "stream")
    forest_path = filesystem.current_version(spark, f"{output_dir}/forest")
    if forest_path is None:
        with filesystem.new_version(spark, f"{output_dir}/forest") as forest_path:
            fit_isolation_forest(spark, data_dir).write.parquet(forest_path)
    forest = Forest.from_nodes(
        spark.read.schema(NODE_SCHEMA).parquet(forest_path), flows.SCAN_FEATURES
    )
    feed = _feed(spark, data_dir)
    flow_streams.start_outlier_detection(
        feed, forest, output_dir, UNTIL_CAUGHT_UP
    ).awaitTermination()
    scores = flow_streams.outlier_scores(spark, output_dir).read()
    return _deduplicate_with_counts(
        scores.select("record_id", "isolation_score", "anomaly_score")
    )


def backfill_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Rebuild the alert history, scoring each record with the model active when it was written.

    If `dates` is given, only those dates are rebuilt. Returns the full history.
    """
    feed = read_table(spark, data_dir, "flow_feed").withColumn(
        "feed_date", flows.feed_date()
    )
    if dates is not None:
        feed = feed.filter(F.col("feed_date").isin(list(dates)))
    records = flows.cast_features(feed).filter(flows.is_complete_record())
    written_at = F.col("written_at")

    def compute_group_alerts(
        models: list[Classifier], next_models: list[Classifier] | None
    ) -> DataFrame:
        in_active_period = models[0].was_saved_by(written_at)
        if next_models:
            in_active_period &= ~next_models[0].was_saved_by(written_at)
        return (
            classify_as_of(records.filter(in_active_period), models, written_at)
            .filter("is_alert")
            .select(
                "record_id", "feed_date", "model_id", "prediction", "attack_probability"
            )
            .distinct()
        )

    group_pairs = pairwise(
        chain(load_classifier_groups(spark, data_dir, dates), [None])
    )
    alerts = union_tables(starmap(compute_group_alerts, group_pairs))
    history = AlertHistory(spark, output_dir or new_output_path(spark, "history"))
    history.replace(
        create_small_table(spark, [], HISTORY_SCHEMA) if alerts is None else alerts,
        dates,
    )
    return history.read()


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "flow_feed")


def _deduplicate_with_counts(records: DataFrame) -> DataFrame:
    """Deduplicate records and count their copies. Assumes duplicates match in every column."""
    counts = records.groupBy(records.columns).agg(F.count("*").alias("copies"))
    return counts.select("record_id", "copies", *records.drop("record_id").columns)


class _InterruptedMonitor(FlowMonitor):
    """A monitor that fails after writing its first alerts, before recording the batch status."""

    went_down = False

    def record_status(self, batch_id: int, n_alerts: int) -> None:
        self.went_down = True
        raise RuntimeError(f"Recovery drill: stopping on purpose in batch {batch_id}")

    def run(self, feed: DataFrame) -> None:
        try:
            self.start(feed, UNTIL_CAUGHT_UP).awaitTermination()
        except StreamingQueryException:
            if not self.went_down:
                raise
