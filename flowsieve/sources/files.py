"""Readers for raw access logs and flow CSVs of any size, from a file, directory or glob pattern."""

from collections.abc import Collection, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.errors import EmptyInputError, InputError, MissingColumnError
from flowsieve.functions import log_lines
from flowsieve.functions.names import column
from flowsieve.functions.numbers import (
    VALUE_TYPES,
    WHITE_SPACE,
    to_number,
    value_type_rank,
)
from flowsieve.operators.flows import HEADERS, TRAINING_COLUMNS
from flowsieve.operators.ordering import with_running_total
from flowsieve.operators.projection import compute_once
from flowsieve.sources import csv_files
from flowsieve.sources.csv_files import (
    LINE_FEED,
    CsvFiles,
    decoded_path,
    with_line_locations,
)
from flowsieve.sources.tables import MAX_BATCH_BYTES

# Sensors write a leading space before each column name in the header.
FEED_HEADER = tuple(f" {header}" for header in HEADERS.values())

# Spark escapes quotes with a backslash by default; RFC 4180 doubles them.
CSV_DIALECT = {"header": True, "escape": '"'}

Layout = TypeVar("Layout")


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read log lines into `line_text`, decoding as UTF-8 with a Latin-1 fallback.

    Encoding is detected per line and only CR and LF end a line, so large files are splittable.
    """
    raw_bytes = F.col("value").cast("binary")
    text = log_lines.decode(raw_bytes, log_lines.detect_encoding(raw_bytes))
    return compute_once(spark.read.text(path), {"line_text": text}).drop("value")


def read_flows_raw(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    reserved: Collection[str] = (),
) -> DataFrame:
    """Read CSV columns as strings by trimmed name. Empty fields and missing columns are null.

    Raise an `InputError` naming the file if it is not UTF-8, has an unclosed quote, has a record
    with more fields than its header, or lacks a `required` column. For `reserved`, see
    `name_columns`.
    """
    records, columns = _read_by_name(spark, path, required, reserved)
    return records.select(*columns)


def read_flows_numbered(
    spark: SparkSession,
    path: str,
    index_col: str = "row_no",
    reserved: Collection[str] = (),
) -> DataFrame:
    """Read like `read_flows_raw`, adding a zero-based row index across files ordered by name."""
    records, columns = _read_by_name(spark, path, (), [index_col, *reserved])
    order_cols = ["file", "split", "record_no"]
    packed = records.select(*order_cols, F.struct(*columns).alias("values"))
    numbered = with_running_total(packed, "count", F.lit(1), order_cols)
    return numbered.select("values.*", (F.col("count") - 1).alias(index_col))


def read_flows_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read like `read_flows_raw`, casting each column to the narrowest type fitting all values."""
    flows = read_flows_raw(spark, path)
    type_ranks = flows.agg(
        *(F.max(value_type_rank(column(name))) for name in flows.columns)
    ).first()
    casts = {"bigint": lambda col: col.try_cast("bigint"), "double": to_number}
    inferred_types = {
        name: VALUE_TYPES[-1 if rank is None else rank]
        for name, rank in zip(flows.columns, type_ranks)
    }
    return flows.withColumns(
        {
            name: casts[dtype](column(name))
            for name, dtype in inferred_types.items()
            if dtype in casts
        }
    )


def read_labelled_flows(spark: SparkSession, path: str) -> DataFrame:
    """Read the five features and the label as strings. Every CSV file must have all six columns."""
    headers = {name: HEADERS[name] for name in TRAINING_COLUMNS}
    flows = read_flows_raw(spark, path, required=list(headers.values()))
    return flows.select(
        *(column(header).alias(name) for name, header in headers.items())
    )


def read_flow_stream(
    spark: SparkSession, input_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream lines from CSV files arriving in `input_dir`, for `CsvFiles.parse` per micro-batch."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    return with_line_locations(reader.text(input_dir, lineSep=LINE_FEED))


def strip_headers(names: Sequence[str]) -> list[str]:
    """Trim a header's column names and make them unique with `name_columns`."""
    return list(name_columns({0: [name.strip(WHITE_SPACE) for name in names]}))


def name_columns(
    headers: Mapping[Layout, Sequence[str]], reserved: Collection[str] = ()
) -> dict[str, dict[Layout, int]]:
    """Assign each column a unique name, mapped to its position in each header that contains it.

    The position is appended as a suffix only if the name is empty or collides with an earlier
    column, a column that exactly matches a flow header, or a `reserved` column that the caller
    will add. Collisions are case-insensitive, matching Spark's column resolution.
    """
    positions: dict[tuple[str, int], dict[Layout, int]] = {}
    for layout, names in headers.items():
        for position, name in enumerate(names):
            positions.setdefault((name, names[:position].count(name)), {})[
                layout
            ] = position
    exact_matches = {(header, 0) for header in HEADERS.values()} & positions.keys()
    used_names = {
        "",
        *(name.lower() for name in reserved),
        *(name.lower() for name, _ in exact_matches),
    }
    columns = {}
    for (name, occurrence), layout_positions in positions.items():
        if (name, occurrence) not in exact_matches:
            while name.lower() in used_names:
                name = f"{name}_{min(layout_positions.values())}"
        used_names.add(name.lower())
        columns[name] = layout_positions
    return columns


def field_at(position: Column | int) -> Column:
    """Return the element of `fields` at `position`, or null if it is empty or out of bounds."""
    return F.nullif(F.get("fields", position), F.lit(""))


def _read_by_name(
    spark: SparkSession, path: str, required: Sequence[str], reserved: Collection[str]
) -> tuple[DataFrame, list[Column]]:
    """Parse and validate CSV files, returning the records and their column expressions."""
    parsed = CsvFiles.parse(
        with_line_locations(spark.read.text(path, lineSep=LINE_FEED))
    )
    files = parsed.files.table.withColumn("file", decoded_path(F.col("file"))).orderBy(
        "file"
    )
    if parsed.n_faulty:
        malformed_file = files.filter(F.isnotnull("fault")).first()
        raise InputError(f"{malformed_file.file} {malformed_file.fault}")
    if not parsed.headers:
        raise EmptyInputError(f"{path} holds no CSV file with a header")
    for layout, names in parsed.headers.items():
        if missing_cols := [name for name in required if name not in names]:
            invalid_file = files.filter(F.col("layout") == layout).first()
            raise MissingColumnError(
                f"{invalid_file.file} has no column {', '.join(missing_cols)}"
            )

    layouts = list(parsed.headers)
    records = compute_once(
        parsed.records(), {"fields": csv_files.record_fields()}
    ).withColumn(
        "layout_no", F.array_position(F.lit(layouts), F.col("layout")).cast("int") - 1
    )
    columns = []
    for name, layout_positions in name_columns(parsed.headers, reserved).items():
        position_array = F.lit([layout_positions.get(layout) for layout in layouts])
        columns.append(field_at(position_array[F.col("layout_no")]).alias(name))
    return records, columns
