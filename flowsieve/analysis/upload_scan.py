"""Batch scanning of uploaded files, with a separate outlier model per file."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.analysis import reports
from flowsieve.functions.aggregates import most_frequent
from flowsieve.functions.csv_text import join_fields
from flowsieve.models.isolation_forest import (
    DEFAULT_FOREST,
    ForestSettings,
    score_groups,
    slice_count,
)
from flowsieve.operators import uploads
from flowsieve.operators.flows import SCAN_FEATURES
from flowsieve.operators.requests import WEB_FEATURES
from flowsieve.operators.uploads import Uploads
from flowsieve.sources.evidence_names import (
    EVIDENCE_NAME,
    REPORT_NAME,
    REPORT_TEXT,
    safe_file_name_column,
)
from flowsieve.sources.packages import PackageWriter
from flowsieve.sources.storage import materialize


def score_each_file(
    df: DataFrame, columns: Sequence[str], settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Score uploaded requests, records or both, with a separate forest per file.

    The output keeps `upload_id`, `row_no` and `columns`. Rows from rejected files are dropped.
    Sampling depends only on row position, so identical files get identical scores.
    """
    return _score(df.filter(uploads.is_scannable()), columns, settings)


@dataclass(frozen=True)
class UploadScan:
    """Scan result holding per-file routing metadata and the materialized, scored rows."""

    files: DataFrame
    rows: DataFrame

    @classmethod
    def run(
        cls,
        files: Uploads,
        output_dir: str | None = None,
        settings: ForestSettings = DEFAULT_FOREST,
    ) -> "UploadScan":
        """Scan the files and materialize the result in a new directory."""
        # Attach each file's metadata to its first row so that the file is opened only once.
        # For a rejected file, only that row is kept, and it is not scored.
        is_first_row = F.coalesce("row_no", F.lit(0)) == 0
        file_metadata = F.struct("file_name", "n_usable", "outcome", "evidence_header")
        df = files.rows().filter(uploads.is_scannable() | is_first_row)
        df = df.withColumn("file", F.when(is_first_row, file_metadata))
        columns = df.drop("row_no", *uploads.FILE_COLUMNS).columns
        return cls.of_stored(
            materialize(_score(df, ["mode", *columns], settings), output_dir)
        )

    @classmethod
    def of_stored(cls, scan_df: DataFrame) -> "UploadScan":
        """Restore a scan from the table written by `run`."""
        files = scan_df.filter(F.col("file").isNotNull()).select(
            "upload_id", "mode", "file.*"
        )
        return cls(
            files, scan_df.filter(F.col("isolation_score").isNotNull()).drop("file")
        )

    def verdicts(self) -> DataFrame:
        """Return one verdict row per file. Unscannable files get 'error', never 'healthy'."""
        suspect_ip = F.when(F.col("mode") == uploads.WEB, F.col("ip")).alias("suspect")
        anomaly_stats = (
            reports.select_anomalies(self.rows)
            .groupBy("upload_id", suspect_ip)
            .count()
            .groupBy("upload_id")
            .agg(
                F.sum("count").alias("n_found"),
                most_frequent(F.col("suspect"), F.col("count")).alias(
                    "primary_suspect"
                ),
            )
        )
        was_scanned = uploads.is_scannable()
        n_anomalies = F.when(was_scanned, F.coalesce("n_found", F.lit(0)))
        return self.files.join(anomaly_stats, "upload_id", "left").select(
            "upload_id",
            "file_name",
            "mode",
            F.col("n_usable").alias("n_rows"),
            (~was_scanned).alias("refused"),
            n_anomalies.alias("n_anomalies"),
            reports.scan_verdict(was_scanned, n_anomalies).alias("verdict"),
            "primary_suspect",
            "outcome",
        )

    def including(self, file_listing: DataFrame) -> "UploadScan":
        """Add listed files that were never opened (empty, hidden or corrupt) as rejected."""
        unopened = file_listing.join(self.files, "upload_id", "anti").withColumns(
            {
                "n_usable": F.lit(0),
                "outcome": F.when(F.col("length") == 0, "no_rows").otherwise(
                    "not_opened"
                ),
            }
        )
        files = self.files.unionByName(
            unopened.drop("length"), allowMissingColumns=True
        )
        return UploadScan(files, self.rows)

    def charts(self) -> dict[str, DataFrame]:
        """Return web and network chart data by name. Each table covers all files of its type."""
        is_web = F.col("mode") == uploads.WEB
        group_cols = ["upload_id"]
        return {
            **reports.web_charts(self.rows.filter(is_web), group_cols),
            **reports.network_charts(self.rows.filter(~is_web), group_cols),
        }

    def export(self, writer: PackageWriter) -> DataFrame:
        """Write an evidence package per file with anomalies, and return the materialized index."""
        anomalies = reports.select_anomalies(self.rows)
        row_numbers = F.sort_array(F.collect_list("row_no")).alias("row_nos")
        evidence_name = F.format_string(EVIDENCE_NAME, "file_name")
        packages = self.files.join(
            anomalies.groupBy("upload_id").agg(row_numbers), "upload_id"
        ).select(
            "upload_id",
            evidence_name.alias("evidence_name"),
            safe_file_name_column(evidence_name).alias("stored_name"),
            F.array_append("evidence_header", "anomaly_score").alias("header"),
            "row_nos",
            F.format_string(REPORT_TEXT, "file_name", F.size("row_nos")).alias(
                "report"
            ),
        )
        packages = materialize(packages, f"{writer.records}/index")

        def to_csv_lines(df: DataFrame, part_no: Column, values: Column) -> DataFrame:
            text = F.concat(join_fields(values), F.lit("\n"))
            return df.select("upload_id", "stored_name", part_no, text)

        evidence_header = F.slice("header", 1, F.size("header") - 1).alias(
            "evidence_header"
        )
        records = anomalies.join(
            packages.select("upload_id", "stored_name", evidence_header), "upload_id"
        )
        values = F.array_append(
            uploads.evidence_values(), F.col("anomaly_score").cast("string")
        )
        parts = (
            packages.select("upload_id", F.lit(REPORT_NAME), F.lit(0), "report")
            .union(to_csv_lines(packages, F.lit(-1), F.col("header")))
            .union(to_csv_lines(records, F.col("row_no"), values))
        )
        writer.write(parts.toDF("upload_id", "name", "part_no", "text"))
        return packages


def _score(
    df: DataFrame, columns: Sequence[str], settings: ForestSettings
) -> DataFrame:
    # Score logs and flows in one pass. Trees never split on the zero padding in request features.
    input_cols, features = df.columns, {}
    for i, flow_feature in enumerate(SCAN_FEATURES):
        source_cols = (
            name
            for name in (flow_feature, *WEB_FEATURES[i : i + 1])
            if name in input_cols
        )
        features[f"_feature_{i}"] = F.coalesce(*source_cols, F.lit(0.0))
    temp_cols = {
        **features,
        "_weight": uploads.is_scannable().cast("int"),
        "group_slices": slice_count(F.col("n_usable")),
        "group_weight": F.col("n_usable"),
    }
    scoring_input = df.withColumns(temp_cols).select(
        "upload_id", "row_no", *columns, *temp_cols
    )
    weight = F.col("_weight")
    scored = score_groups(
        scoring_input, ["upload_id"], list(features), ["row_no"], weight, settings
    )
    return scored.drop(*temp_cols)
