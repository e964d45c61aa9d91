"""Streaming monitors that score incoming flow files with a saved classifier and write alerts."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsieve.errors import MissingColumnError
from flowsieve.functions.aggregates import total
from flowsieve.functions.numbers import WHITE_SPACE
from flowsieve.models.classifier import Classifier
from flowsieve.operators import flows
from flowsieve.operators.projection import compute_once
from flowsieve.operators.uploads import NETWORK, Uploads, detect_scan_mode
from flowsieve.sources import filesystem
from flowsieve.sources.csv_files import (
    RECORD_COLUMNS,
    CsvFiles,
    decoded_path,
    record_fields,
)
from flowsieve.sources.files import FEED_HEADER, field_at
from flowsieve.sources.storage import create_small_table, materialize
from flowsieve.streaming.runner import DEFAULT_INTERVAL, run_checkpointed
from flowsieve.streaming.sinks import BatchFolder, CsvBatchFolder

ALERT_SCHEMA = f"{flows.FEATURES_SCHEMA}, prediction double"
TRACEABLE_ALERT_SCHEMA = f"record_id bigint, file_name string, {ALERT_SCHEMA}"
STATUS_SCHEMA = "batch_id bigint, n_alerts bigint, threat_detected boolean"

# Marker file in the alert folder that signals batch completion to downstream tools.
DONE_MARKER = "_STATUS_DONE.txt"

_COUNTS_SCHEMA = "n_rows bigint, n_scored bigint, n_alerts bigint"

logger = logging.getLogger(__name__)


def alert_folder(
    spark: SparkSession, output_dir: str, schema: str = ALERT_SCHEMA
) -> BatchFolder:
    """Return a monitor's alert sink under `output_dir`."""
    return CsvBatchFolder(spark, f"{output_dir}/alerts", schema)


class FlowMonitor:
    """Scores a stream of flow records and writes these folders under `output_dir`:

    - `alerts`: flows classified as attacks, as CSV;
    - `files`: counts of rows, scored rows and alerts per file and batch;
    - `status`: one row per completed batch, written last.

    By default, a record needs a duration and a label as well as the five features to be scored.
    With `score_unlabelled`, only the features are required.
    """

    files_schema = f"file_name string, {_COUNTS_SCHEMA}"
    # Scored columns required by the sinks, in addition to the alert columns.
    kept_columns = ("file_name", "is_scored", "is_alert")

    def __init__(
        self,
        spark: SparkSession,
        model: Classifier,
        output_dir: str,
        alert_schema: str = ALERT_SCHEMA,
        score_unlabelled: bool = False,
    ):
        self.spark = spark
        self.model = model
        self.output_dir = output_dir
        self.score_unlabelled = score_unlabelled
        self.alerts = alert_folder(spark, output_dir, alert_schema)
        self.files = BatchFolder(spark, f"{output_dir}/files", self.files_schema)

    def start(
        self, feed: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start monitoring, resuming after the last completed batch if a checkpoint exists."""
        return run_checkpointed(feed, self._process_batch, self.output_dir, interval)

    def batch_status(self) -> DataFrame:
        """Return the alert count and `threat_detected` flag for each completed batch."""
        status_dir = f"{self.output_dir}/status"
        if not filesystem.exists(self.spark, status_dir):
            return create_small_table(self.spark, [], STATUS_SCHEMA)
        return self.spark.read.schema(STATUS_SCHEMA).json(status_dir)

    def file_status(self) -> DataFrame:
        """Return the total counts across batches and the latest batch ID for each file name."""
        counts = (
            F.sum(name).alias(name) for name in ("n_rows", "n_scored", "n_alerts")
        )
        return (
            self.files.read_with_batch_id()
            .groupBy("file_name")
            .agg(
                *counts,
                (F.sum("n_alerts") > 0).alias("threat_detected"),
                F.max("batch_id").alias("last_batch_id"),
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Classify a batch, keeping all rows and adding the `is_scored` and `is_alert` flags."""
        is_scored = (
            flows.is_scorable() if self.score_unlabelled else flows.is_complete_record()
        )
        return self.model.classify(flows.cast_features(df)).withColumns(
            {"is_scored": is_scored, "is_alert": is_scored & F.col("is_alert")}
        )

    def write_rows(self, scored_df: DataFrame, batch_id: int) -> None:
        """Write the record-level outputs for a batch."""
        self.alerts.append(scored_df.filter("is_alert"), batch_id)

    def count_files(self, scored_df: DataFrame) -> DataFrame:
        """Aggregate a scored batch into per-file counts for the `files` sink."""
        return scored_df.groupBy("file_name").agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_scored").alias("n_scored"),
            F.count_if("is_alert").alias("n_alerts"),
        )

    def record_status(self, batch_id: int, n_alerts: int) -> None:
        """Mark a batch as complete. A replayed batch overwrites its previous status."""
        status = {
            "batch_id": batch_id,
            "n_alerts": n_alerts,
            "threat_detected": n_alerts > 0,
        }
        for path in (f"status/batch-{batch_id}.json", f"alerts/{DONE_MARKER}"):
            filesystem.write_text(
                self.spark, f"{self.output_dir}/{path}", json.dumps(status)
            )
        logger.info("Batch %d finished with %d alerts", batch_id, n_alerts)

    def _process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = self._score_and_store(batch_df, batch_id)
        observation = Observation()
        self.write_rows(scored_df, batch_id)
        n_alerts = total(F.col("n_alerts")).alias("n_alerts")
        self.files.append(
            self.count_files(scored_df).observe(observation, n_alerts), batch_id
        )
        self.record_status(batch_id, observation.get["n_alerts"])

    def _score_and_store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return materialize(self._keep(self.score(batch_df)))

    def _keep(self, scored_df: DataFrame) -> DataFrame:
        return scored_df.select(
            *dict.fromkeys([*self.alerts.schema.names, *self.kept_columns])
        )


class CsvMonitor(FlowMonitor):
    """A monitor for raw CSV lines, as returned by `read_flow_stream`.

    A file is scored if it is well-formed and has the expected `header`, ignoring padding. Other
    files are left in place and listed in `quarantine` with the reason, without failing the stream.
    """

    kept_columns = (*RECORD_COLUMNS, "is_scored", "is_alert")

    def __init__(self, *args, header: Sequence[str] = FEED_HEADER, **kwargs):
        super().__init__(*args, **kwargs)
        self.header = [name.strip(WHITE_SPACE) for name in header]
        required = flows.FEATURES if self.score_unlabelled else flows.HEADERS
        if missing := [
            flows.HEADERS[c] for c in required if flows.HEADERS[c] not in self.header
        ]:
            raise MissingColumnError(
                f"The expected header has no column {', '.join(missing)}"
            )
        quarantine_dir = f"{self.output_dir}/quarantine"
        self.quarantine = BatchFolder(
            self.spark, quarantine_dir, "path string, reason string"
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Score records using the expected header's column positions, before file validation."""
        index = {name: self.header.index(name) for name in self.header}
        columns = {
            name: field_at(index.get(header, -1))
            for name, header in flows.HEADERS.items()
        }
        return super().score(
            compute_once(df, {"fields": record_fields()}).withColumns(columns)
        )

    def count_files(self, scored_df: DataFrame) -> DataFrame:
        counts = super().count_files(scored_df.withColumnRenamed("file", "file_name"))
        return counts.withColumn(
            "file_name", decoded_path(F.substring_index("file_name", "/", -1))
        )

    def _score_and_store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        parsed = CsvFiles.parse(
            batch_df, self.header, lambda df: self._keep(self.score(df))
        )
        if parsed.n_faulty:
            logger.warning(
                "%d files are set aside in %s", parsed.n_faulty, self.quarantine.folder
            )
            quarantine_cols = {
                "path": decoded_path(F.col("file")),
                "reason": F.col("fault"),
            }
            invalid_df = parsed.files.table.filter(F.isnotnull("fault")).withColumns(
                quarantine_cols
            )
            self.quarantine.append(invalid_df, batch_id)
        return parsed.records().filter(F.isnull("fault"))


class RecordingMonitor(FlowMonitor):
    """A monitor that also writes the prediction for every scored record to `verdicts`."""

    kept_columns = (
        *FlowMonitor.kept_columns,
        "record_id",
        "label_name",
        "predicted_label",
    )

    @property
    def verdicts(self) -> BatchFolder:
        """The sink holding the actual and predicted label of each scored record."""
        schema = "record_id bigint, label_name string, predicted_label string, is_alert boolean"
        return BatchFolder(self.spark, f"{self.output_dir}/verdicts", schema)

    def write_rows(self, scored_df: DataFrame, batch_id: int) -> None:
        self.verdicts.append(scored_df.filter("is_scored"), batch_id)
        super().write_rows(scored_df, batch_id)


class UploadMonitor(FlowMonitor):
    """A monitor for whole files from mixed sources that validates each header before scoring.

    CSV files that are unreadable or do not match the feed's header are written to `quarantine`
    with their content and the reason, without failing the stream. Other file types are ignored.
    """

    files_schema = (
        f"upload_id bigint, file_name string, outcome string, {_COUNTS_SCHEMA}"
    )
    kept_columns = (
        *FlowMonitor.kept_columns,
        "upload_id",
        "outcome",
        "row_no",
        "file_bytes",
    )

    @property
    def quarantine(self) -> BatchFolder:
        """The sink for rejected files, with their content and the rejection reason in `outcome`."""
        schema = "upload_id bigint, file_name string, outcome string, file_bytes binary"
        return BatchFolder(self.spark, f"{self.output_dir}/quarantine", schema)

    def score(self, df: DataFrame) -> DataFrame:
        """Score uploads, returning one row per accepted record and one per file that has none."""
        has_feed_header = F.col("header") == F.lit(list(flows.HEADERS.values()))
        rejection_reason = F.when(F.col("readable"), "wrong_header").otherwise(
            "unreadable"
        )
        files = Uploads(
            df.filter(detect_scan_mode(F.col("file_name")) == NETWORK), keep_bytes=True
        )
        records_df = files.flow_records(accepted=has_feed_header)
        outcome = F.when(F.col("accepted"), "scored").otherwise(rejection_reason)
        return super().score(records_df.withColumn("outcome", outcome))

    def write_rows(self, scored_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(scored_df.filter(F.col("outcome") != "scored"), batch_id)
        super().write_rows(scored_df, batch_id)

    def count_files(self, scored_df: DataFrame) -> DataFrame:
        is_accepted = F.col("outcome") == "scored"
        return scored_df.groupBy("upload_id", "file_name", "outcome").agg(
            F.when(is_accepted, F.count("row_no")).alias("n_rows"),
            F.when(is_accepted, F.count_if("is_scored")).alias("n_scored"),
            F.when(is_accepted, F.count_if("is_alert")).alias("n_alerts"),
        )
