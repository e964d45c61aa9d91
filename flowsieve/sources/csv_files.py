"""Splittable CSV parsing with per-file headers and detection of malformed files.

Spark's CSV reader applies one header to all files and silently truncates or drops malformed
records. This module reads the files once as text and materializes each record with a few metadata
columns, which are then used to identify headers and validate files. A record with a multiline
quoted field is first stored in parts, and only those parts are merged afterwards.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions import csv_text
from flowsieve.functions.numbers import WHITE_SPACE, strip
from flowsieve.operators.lookup import Lookup
from flowsieve.sources.storage import materialize, materialize_with_metrics

# Use only LF as the line separator, to preserve carriage returns inside quoted fields. As a
# result, a file with no LF is read by a single task.
LINE_FEED = "\n"

# Columns materialized for each record.
RECORD_COLUMNS = (
    *("file", "split", "record_no", "text", "starts_line"),
    *("n_fields", "digest", "is_open", "is_utf8"),
)

_SPLIT_KEY = ["file", "split"]
_QUOTE_STATE_COLUMNS = ("if_outside", "if_inside")


def with_line_locations(text_df: DataFrame) -> DataFrame:
    """Return each text reader row as `line`, with its `file` path and `split` start offset."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def decoded_path(uri: Column) -> Column:
    """URL-decode a file URI, preserving literal plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def record_text() -> Column:
    """Return a record's `text` without leading or trailing line terminators."""
    text = F.col("text")
    # Trimming decodes every character, so skip it when at most one byte needs to be removed.
    n_bytes = F.octet_length(text) - text.endswith("\r").cast("int")
    needs_trim = text.startswith("\r") | text.startswith("\n") | text.endswith("\r\r")
    return F.when(
        needs_trim, F.btrim(F.make_valid_utf8(text), F.lit("\r\n"))
    ).otherwise(F.substring(text.cast("binary"), 1, n_bytes).cast("string"))


def record_fields() -> Column:
    """Split a record's `text` into an array of field values."""
    return csv_text.split_fields(record_text())


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV files. `files` maps each `file` to its `fault` and `layout` (header hash)."""

    files: Lookup
    _parsed: DataFrame

    @classmethod
    def parse(
        cls,
        lines: DataFrame,
        expected_header: list[str] | None = None,
        transform: Callable[[DataFrame], DataFrame] = lambda records: records,
    ) -> "CsvFiles":
        """Parse the output of `with_line_locations`, read with `LINE_FEED` as the separator.

        If `expected_header` is given, any other header is reported as a fault, and `layout` only
        indicates whether the header matches. Field positions are then known, so `transform` can
        process the fields in the same pass. It must preserve all rows and the `RECORD_COLUMNS`.
        """
        parsed = transform(
            _with_record_metadata(_split_on_carriage_returns(lines), expected_header)
        )
        parsed, metrics = materialize_with_metrics(
            parsed, {"n_open": F.count_if("is_open")}
        )
        if metrics["n_open"]:
            parts = _find_multiline_parts(parsed)
            merged_records = materialize(
                transform(
                    _with_record_metadata(
                        _merge_record_parts(parts.attach(parsed, ["file"])),
                        expected_header,
                    )
                )
            )
            single_line_records = parts.attach(parsed, ["file"], how="anti")
            parsed = single_line_records.unionByName(merged_records)
        parsed = parsed.filter(F.col("n_fields") > 0)
        files = _summarize_files(parsed)
        if expected_header:
            header_fault = F.when(F.col("layout") == 0, "has another header")
            files = files.withColumn("fault", F.coalesce("fault", header_fault))
        return cls(
            Lookup.build(files, ["file"], "n_records", n_faulty=F.count("fault")),
            parsed,
        )

    @property
    def n_faulty(self) -> int:
        """The number of files that failed validation."""
        return self.files.measures["n_faulty"]

    @cached_property
    def headers(self) -> dict[int, list[str]]:
        """The trimmed column names of each layout, ordered by the first file that uses it."""
        first_header = F.min(F.struct("file", "header_no")).alias("first")
        first_headers = dict(
            self.files.table.groupBy("layout").agg(first_header).collect()
        )
        is_first_header = F.col("record_no").isin(
            [row.header_no for row in first_headers.values()]
        )
        names_by_layout = dict(
            self._parsed.filter(is_first_header)
            .select("digest", record_fields())
            .collect()
        )
        sorted_layouts = sorted(first_headers, key=first_headers.get)
        return {
            layout: [name.strip(WHITE_SPACE) for name in names_by_layout[layout]]
            for layout in sorted_layouts
        }

    def records(self) -> DataFrame:
        """Return data records with file metadata. `split` and `record_no` define their order."""
        with_file_metadata = self.files.attach(self._parsed, spread_by=["record_no"])
        return with_file_metadata.filter(F.col("record_no") != F.col("header_no"))


def _split_on_carriage_returns(lines: DataFrame) -> DataFrame:
    """Split lines further after carriage returns, preserving every character."""
    line = F.col("line")
    is_single_part = ~line.contains("\r") | ~line.rlike(r"\r[^\r]")
    parts = F.when(is_single_part, F.array(line)).otherwise(
        F.split(line, r"(?<=\r)(?=[^\r])")
    )
    exploded_parts = F.posexplode(parts).alias("at", "text")
    return lines.select(
        *_SPLIT_KEY, F.is_valid_utf8("line").alias("is_utf8"), exploded_parts
    ).select(
        *_SPLIT_KEY,
        F.monotonically_increasing_id().alias("record_no"),
        "text",
        (F.col("at") == 0).alias("starts_line"),
        "is_utf8",
    )


def _with_record_metadata(
    records: DataFrame, expected_header: list[str] | None
) -> DataFrame:
    text = F.col("text")
    digest = F.xxhash64(text)
    if expected_header:
        matches_header = F.transform(record_fields(), strip) == F.lit(expected_header)
        digest = (text.contains(expected_header[0]) & matches_header).cast("bigint")
    n_fields = csv_text.count_fields(record_text())
    has_unclosed_quote = csv_text.has_unclosed_quote(text)
    return records.withColumns(
        {"n_fields": n_fields, "digest": digest, "is_open": has_unclosed_quote}
    )


def _summarize_files(parsed: DataFrame) -> DataFrame:
    def aggregate_metadata(
        df: DataFrame, group_cols: list[str], order_col: str
    ) -> DataFrame:
        header_aggs = (
            F.min_by(name, order_col).alias(name)
            for name in ("header_no", "layout", "width")
        )
        return df.groupBy(group_cols).agg(
            *header_aggs,
            F.sum("n_records").alias("n_records"),
            F.max("n_fields").alias("n_fields"),
            F.bool_or("is_open").alias("is_open"),
            F.bool_and("is_utf8").alias("is_utf8"),
        )

    header_aliases = {"header_no": "record_no", "layout": "digest", "width": "n_fields"}
    records = parsed.withColumns(
        {alias: F.col(source) for alias, source in header_aliases.items()}
    )
    splits = aggregate_metadata(
        records.withColumn("n_records", F.lit(1)), _SPLIT_KEY, "record_no"
    )
    fault = (
        F.when(~F.col("is_utf8"), "is not UTF-8")
        .when(F.col("is_open"), "leaves a quoted field open")
        .when(
            F.col("n_fields") > F.col("width"),
            "has a record with more fields than its header",
        )
    )
    files = aggregate_metadata(splits, ["file"], "split")
    return files.select(
        "file", "header_no", "layout", "n_records", fault.alias("fault")
    )


def _find_multiline_parts(parsed: DataFrame) -> Lookup:
    """Map the `record_no` of each multiline part to `owner`, its record's index within the file.

    A part's ending quote state depends only on whether it starts inside quotes. Each split is
    evaluated for both start states, then a pass over the file's splits resolves the actual one.
    Only parts containing a quote can change the state, so only those and the first and last part
    of each split are evaluated. An unclosed quoted field is not merged and remains a fault.
    """
    text = F.col("text")
    record_no = F.col("record_no")
    split_bounds = parsed.groupBy(_SPLIT_KEY).agg(
        F.min(record_no).alias("first"),
        F.max(record_no).alias("last"),
        F.count("*").alias("n"),
    )
    transitions = (
        Lookup.build(split_bounds, _SPLIT_KEY, "n")
        .attach(parsed, spread_by=["record_no"])
        .filter(text.contains('"') | record_no.isin(F.col("first"), F.col("last")))
        .select(
            *_SPLIT_KEY,
            record_no,
            F.col("is_open").alias("if_outside"),
            csv_text.has_unclosed_quote(F.concat(F.lit('"'), text)).alias("if_inside"),
        )
    )
    transitions = materialize(
        _propagate_quote_state(transitions, _SPLIT_KEY, "record_no")
    )

    split_window = Window.partitionBy(_SPLIT_KEY).orderBy(record_no)
    ends_in_quotes = _select_by_quote_state("")
    is_record_end = (~ends_in_quotes).cast("int")
    transitions = transitions.join(
        _compute_split_start_states(transitions), _SPLIT_KEY
    ).withColumns(
        {
            "owner": F.col("n_earlier")
            + F.sum(is_record_end).over(split_window)
            - is_record_end,
            "goes_on": F.coalesce(
                F.lag(ends_in_quotes).over(split_window), "starts_inside"
            ),
            "since": F.coalesce(F.lag(record_no).over(split_window) + 1, record_no),
        }
    )
    record_range = F.sequence(
        F.when(F.col("goes_on"), F.col("since")).otherwise(record_no), record_no
    )
    parts = transitions.filter(
        (F.col("goes_on") | ends_in_quotes) & (F.col("owner") < F.col("n_closed"))
    )
    parts = parts.select(
        F.explode(record_range).alias("record_no"), "owner", F.lit(1).alias("n")
    )
    return Lookup.build(parts, ["record_no"], "n")


def _compute_split_start_states(transitions: DataFrame) -> DataFrame:
    """Compute each split's starting quote state and count record ends before it and in its file."""
    splits = transitions.groupBy(_SPLIT_KEY).agg(
        *(
            F.max_by(state_col, "record_no").alias(state_col)
            for state_col in _QUOTE_STATE_COLUMNS
        ),
        *(
            F.count_if(~F.col(state_col)).alias(f"n_ends_{state_col}")
            for state_col in _QUOTE_STATE_COLUMNS
        ),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    n_record_ends = _select_by_quote_state("n_ends_")
    return (
        _propagate_quote_state(splits, ["file"], "split")
        .withColumn(
            "starts_inside", F.lag("if_outside", default=False).over(file_window)
        )
        .select(
            *_SPLIT_KEY,
            "starts_inside",
            (F.sum(n_record_ends).over(file_window) - n_record_ends).alias("n_earlier"),
            F.sum(n_record_ends).over(Window.partitionBy("file")).alias("n_closed"),
        )
    )


def _select_by_quote_state(prefix: str) -> Column:
    if_inside = F.col(f"{prefix}if_inside")
    if_outside = F.col(f"{prefix}if_outside")
    return F.when(F.col("starts_inside"), if_inside).otherwise(if_outside)


def _propagate_quote_state(
    transitions: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    """Make `if_outside` and `if_inside` cumulative from the start of the window partition.

    Each transition preserves the quote state, toggles it, or resets it to a fixed value. The
    current state is therefore the last reset value with all subsequent toggles applied.
    """
    if_outside, if_inside, flipped = map(F.col, (*_QUOTE_STATE_COLUMNS, "flipped"))
    running_window = (
        Window.partitionBy(partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    transitions = transitions.withColumn(
        "flipped", F.count_if(if_outside & ~if_inside).over(running_window) % 2 == 1
    )
    last_reset = F.last(
        F.when(if_outside == if_inside, if_outside != flipped), ignorenulls=True
    ).over(running_window)
    return transitions.withColumns(
        {
            "if_outside": F.coalesce(last_reset, F.lit(False)) != flipped,
            "if_inside": F.coalesce(last_reset, F.lit(True)) != flipped,
        }
    ).drop("flipped")


def _merge_record_parts(parts: DataFrame) -> DataFrame:
    """Concatenate the parts of each `owner` into one record, keeping the first part's position."""
    text = F.concat(
        F.when(F.col("starts_line"), LINE_FEED).otherwise(""), "text"
    ).alias("text")
    sorted_parts = F.sort_array(F.collect_list(F.struct("split", "record_no", text)))
    merged_records = parts.groupBy("file", "owner").agg(
        sorted_parts[0]["split"].alias("split"),
        sorted_parts[0]["record_no"].alias("record_no"),
        F.array_join(sorted_parts["text"], "").alias("text"),
        F.lit(True).alias("starts_line"),
        F.bool_and("is_utf8").alias("is_utf8"),
    )
    return merged_records.drop("owner")
