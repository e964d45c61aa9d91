"""Data quality checks on raw input. Review these before relying on scan or model results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions import log_lines, numbers
from flowsieve.functions.times import SECOND, epoch_micros
from flowsieve.operators.flows import MEASURES
from flowsieve.operators.projection import compute_once


def check_log_files(lines: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Count lines, requests, duplicate and missing line numbers, and late requests per file."""
    line = F.col("line_text")
    timestamp = F.col("timestamp")
    lines = compute_once(
        lines,
        {"timestamp": F.when(log_lines.is_request(line), log_lines.request_time(line))},
    )
    delay = epoch_micros(F.col("received_at")) - epoch_micros(timestamp)
    # Line numbers are dense, so one bitmask per 64 lines shuffles far less data than a distinct.
    block_stats = lines.groupBy("file_name", F.shiftright("line_no", 6)).agg(
        F.bit_count(F.expr("bit_or(shiftleft(1L, int(line_no & 63)))")).alias(
            "n_distinct"
        ),
        F.count("*").alias("n_lines"),
        F.count(timestamp).alias("n_requests"),
        F.count_if(delay > late_after_seconds * SECOND).alias("n_late"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.min(timestamp).alias("first_request"),
        F.max(timestamp).alias("last_request"),
    )
    n_distinct = F.sum("n_distinct")
    return block_stats.groupBy("file_name").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_requests").alias("n_requests"),
        (F.sum("n_lines") - n_distinct).alias("n_reshipped"),
        (F.max("last_line") - F.min("first_line") - n_distinct + 1).alias("n_missing"),
        F.sum("n_late").alias("n_late"),
        F.min("first_request").alias("first_request"),
        F.max("last_request").alias("last_request"),
    )


def check_flow_fields(flows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count blank, NaN, infinite, finite and unparseable values per group and raw measure."""
    unpivoted = flows.unpivot(list(by), list(MEASURES), "column_name", "text")
    text, number = F.col("text"), F.col("number")
    n_blank = F.count_if(number.isNull() & numbers.is_blank(text))
    n_nan = F.count_if(number.isNull() & text.rlike(numbers.NOT_A_NUMBER))
    finite_value = F.when(numbers.is_finite(number), number)
    return (
        compute_once(unpivoted, {"number": numbers.to_number(text)})
        .groupBy(*by, "column_name")
        .agg(
            n_blank.alias("n_blank"),
            n_nan.alias("n_nan"),
            (F.count(number) - F.count(finite_value)).alias("n_infinite"),
            F.count(finite_value).alias("n_finite"),
            (F.count("*") - F.count(number) - n_blank - n_nan).alias("n_junk"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )


def infer_column_types(csv_chunks: DataFrame) -> DataFrame:
    """Return the name, narrowest type and missing value count per column of parsed CSV uploads."""
    # Append a blank, full-width record so that columns absent from every record still get a row.
    blank_record = F.array_repeat(F.lit(""), F.array_size("header"))
    records = csv_chunks.select(
        "upload_id",
        "header",
        F.col("n_usable").alias("n_records"),
        F.explode(F.array_append("records", blank_record)).alias("fields"),
    )
    cells = records.select(
        "*", F.posexplode("fields").alias("position", "text")
    ).select(
        "upload_id",
        "n_records",
        (F.col("position") + 1).alias("column_no"),
        F.col("header")[F.col("position")].alias("column_name"),
        numbers.value_type_rank(F.col("text")).alias("type_rank"),
    )
    widest_type = F.get(F.lit(list(numbers.VALUE_TYPES)), F.max("type_rank"))
    return (
        cells.groupBy("upload_id", "column_no", "column_name", "n_records")
        .agg(
            F.coalesce(widest_type, F.lit("string")).alias("column_type"),
            F.count("type_rank").alias("n_values"),
        )
        .withColumn("n_missing", F.col("n_records") - F.col("n_values"))
        .drop("n_records")
    )
