"""Evidence exports: anomalous rows as CSV, along with a short security report."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.sources import filesystem
from flowsieve.sources.evidence_names import (
    EVIDENCE_NAME,
    REPORT_NAME,
    REPORT_TEXT,
    safe_file_name,
)
from flowsieve.sources.files import CSV_DIALECT

# CSV options for a lossless round trip: keep whitespace and microseconds, and quote empty strings.
LOSSLESS_CSV = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def lossless_csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader that round-trips data written with `LOSSLESS_CSV`."""
    # Use a null sentinel that cannot occur, so only unquoted empty fields are null and "" is kept.
    options = {**LOSSLESS_CSV, "multiLine": True, "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**options).format("csv")


def write_evidence(anomalies: DataFrame, output_dir: str, target: str) -> str | None:
    """Export anomalous rows and their report as a new version in `output_dir`.

    Return the CSV path, or None if there are no anomalies. In that case nothing is written unless
    an earlier export exists, which is superseded by a zero-threat report to avoid stale results.
    """
    spark = anomalies.sparkSession
    if anomalies.isEmpty():
        if filesystem.current_version(spark, output_dir):
            with filesystem.new_version(spark, output_dir) as version_dir:
                write_security_report(spark, 0, version_dir, target)
        return None
    observation = Observation()
    with filesystem.new_version(spark, output_dir) as version_dir:
        path = write_anomalies(
            anomalies.observe(observation, F.count("*").alias("n")), version_dir, target
        )
        write_security_report(spark, observation.get["n"], version_dir, target)
    return path


def write_anomalies(anomalies: DataFrame, output_dir: str, target: str) -> str:
    """Write all columns as CSV with a header, one part file per task, and return the path."""
    path = f"{output_dir}/{safe_file_name(EVIDENCE_NAME % target)}"
    anomalies.write.options(**LOSSLESS_CSV).csv(path)
    return path


def write_security_report(
    spark: SparkSession, n_threats: int, output_dir: str, target: str
) -> None:
    """Write a three-line report with the target name and threat count."""
    filesystem.write_text(
        spark, f"{output_dir}/{REPORT_NAME}", REPORT_TEXT % (target, n_threats)
    )
