"""Parsing uploaded files, whose full contents are in the `file_bytes` column.

A single pass splits each file into lines or records and materializes them in chunks (`pieces`).
A small file is one chunk, so it can be validated and its rows numbered without a shuffle.
The chunks of a large file are parsed in parallel.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions import csv_text, log_lines
from flowsieve.functions.numbers import is_finite, strip
from flowsieve.operators import flows
from flowsieve.operators.flows import ADDRESS_HEADERS, HEADERS, SCAN_FEATURES
from flowsieve.operators.lookup import Lookup
from flowsieve.operators.pieces import (
    Step,
    split_into_chunks,
    inspect_in_chunks,
    inspect_whole_files,
)
from flowsieve.operators.projection import compute_once
from flowsieve.operators.requests import WEB_FEATURES, with_request_fields
from flowsieve.sources.storage import materialize_with_metrics

WEB = "web"
NETWORK = "network"
WEB_EVIDENCE_COLUMNS = (*log_lines.REQUEST_FIELDS, *WEB_FEATURES)

# A single task can process a file up to this size in about a second.
MAX_SMALL_BYTES = 8 * 1024**2

# File-level metadata available after parsing.
FILE_COLUMNS = (
    "upload_id",
    "file_name",
    "mode",
    "n_read",
    "n_usable",
    "outcome",
    "evidence_header",
)

_SCAN_HEADERS = [HEADERS[name] for name in SCAN_FEATURES]


class Uploads:
    """A table of uploaded files. `*.csv` files are parsed as flow records, all others as logs.

    `large_files` optionally adds files read in splits, as numbered chunks with `header` and
    `items`. With `keep_bytes`, `flow_records` returns the raw contents of rejected files.
    """

    def __init__(
        self,
        table: DataFrame,
        large_files: DataFrame | None = None,
        keep_bytes: bool = False,
    ):
        content = F.coalesce("file_bytes", F.lit(b"")).alias("file_bytes")
        self._table = table.select("upload_id", "file_name", content)
        self._large_files = large_files
        self._keep_bytes = keep_bytes

    def routed(self) -> DataFrame:
        """Return each upload's `mode`, read and usable counts, `outcome` and `evidence_header`."""
        logs, csvs = (
            pieces.filter(F.col("piece_no") == 0).select(*FILE_COLUMNS)
            for pieces in (self._log_pieces(), self._flow_pieces())
        )
        return logs.union(csvs)

    def log_lines(self) -> DataFrame:
        """Return each log line's `line_text`, 1-based `line_no` and file `encoding`."""
        logs = _with_encoding(
            self._table.filter(detect_scan_mode(F.col("file_name")) == WEB)
        )
        lines = logs.select(
            "*", F.posexplode(_decode_log_lines()).alias("at", "line_text")
        )
        line_no = (F.col("at") + 1).cast("bigint").alias("line_no")
        return lines.select("upload_id", line_no, "encoding", "line_text")

    def requests(self, keep_empty: bool = False) -> DataFrame:
        """Return the requests from all logs, each with its `row_no` and `FILE_COLUMNS`."""
        lines = _explode_items(
            self._log_pieces(), F.col("lines"), "line_text", keep_empty
        )
        return with_request_fields(
            lines.select(*FILE_COLUMNS, "is_whole", "row_no", "line_text")
        )

    def counted_requests(self, keep_empty: bool = False) -> DataFrame:
        """Return `requests` with `ip_count`, the request count per IP within each file."""
        aggregates = {"ip_count": F.count("*")}
        return self.with_aggregates(self.requests(keep_empty), ["ip"], aggregates)

    def csv_pieces(self) -> DataFrame:
        """Return one row per CSV chunk, with `readable`, `header` and `records`.

        A file is unreadable if it is not UTF-8, has an unclosed quote, or has a record with more
        fields than its header. In that case `header` and `records` are null.
        """
        return _with_readable_flag(self._open(NETWORK, _parse_records))

    def flow_records(self, accepted: Column) -> DataFrame:
        """Extract the raw flow columns by name from CSV files whose `header` satisfies `accepted`.

        Each rejected CSV file yields one row with `accepted` false, its `header` and `file_bytes`.
        `row_no` is null for that row and for the placeholder row of an accepted but empty file.
        """
        is_accepted = F.col("accepted")
        header = F.col("header")
        pieces = self.csv_pieces().withColumn(
            "accepted", F.coalesce(accepted, F.lit(False))
        )
        pieces = pieces.withColumns(
            {
                **{
                    name: csv_text.header_index(HEADERS[name], header)
                    for name in HEADERS
                },
                **{
                    name: F.when(is_accepted, F.col(name))
                    for name in ("records", "n_usable")
                },
                **{
                    name: F.when(~is_accepted, F.col(name))
                    for name in ("header", "file_bytes")
                },
            }
        )
        records = _explode_items(pieces, F.col("records"), "fields", keep_empty=True)
        values = {name: F.get("fields", F.col(name)) for name in HEADERS}
        return records.withColumns(values).drop("records", "fields")

    def flows(self, keep_empty: bool = False) -> DataFrame:
        """Return records of readable CSV files with raw `fields`, `ip` and zero-filled features."""
        zipped = F.arrays_zip("records", "features")
        records = _explode_items(self._flow_pieces(), zipped, "record", keep_empty)
        fields = F.col("record.records")
        features = F.col("record.features")
        raw_ip = F.nullif(F.get(fields, F.col("address_position")), F.lit(""))
        ip_filled = F.col("address_position").isNull()
        return records.select(
            *FILE_COLUMNS,
            "row_no",
            F.when(ip_filled, flows.placeholder_ip(F.col("row_no")))
            .otherwise(raw_ip)
            .alias("ip"),
            ip_filled.alias("ip_filled"),
            *(features[i].alias(name) for i, name in enumerate(SCAN_FEATURES)),
            fields.alias("fields"),
        )

    def rows(self) -> DataFrame:
        """Union `counted_requests` and `flows`. A file with neither has a null `row_no`."""
        requests = self.counted_requests(keep_empty=True).drop("is_whole")
        return requests.unionByName(
            self.flows(keep_empty=True), allowMissingColumns=True
        )

    def with_aggregates(
        self, df: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add aggregates to `requests` rows, grouped by file and the `by` columns.

        Small files use a window. Large files use a lookup join to keep their rows distributed.
        """
        keys = ["upload_id", *by]
        is_whole = F.col("is_whole")
        window = Window.partitionBy(keys)
        window_exprs = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        small = df.filter(is_whole).withColumns(window_exprs)
        large = df.filter(~is_whole)
        if WEB not in self._pieces[1]:
            return small
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        groups = large.groupBy(keys).agg(F.count("*").alias("_n_rows"), *agg_exprs)
        large = Lookup.build(groups, keys, "_n_rows").attach(large, ["row_no"])
        return small.unionByName(large.drop("_n_rows"))

    @cached_property
    def _pieces(self) -> tuple[DataFrame, list[str]]:
        """The materialized chunks and the modes that contain large files."""
        pieces = split_into_chunks(_split_into_items(self._table))
        if not self._keep_bytes:
            pieces = pieces.withColumn("file_bytes", F.lit(None).cast("binary"))
        if self._large_files is not None:
            large = self._large_files.withColumn("is_whole", F.lit(False))
            pieces = pieces.unionByName(large, allowMissingColumns=True)
        # Partition by mode and size so each downstream branch reads only its own partition.
        materialized, metrics = materialize_with_metrics(
            pieces.withColumn("mode", detect_scan_mode(F.col("file_name"))),
            {"with_large": F.collect_set(F.when(~F.col("is_whole"), F.col("mode")))},
            partition_by=["mode", "is_whole"],
        )
        return materialized, metrics["with_large"]

    def _open(self, mode: str, step: Step) -> DataFrame:
        pieces, large_file_modes = self._pieces
        pieces = pieces.filter(F.col("mode") == mode)
        small = inspect_whole_files(pieces.filter("is_whole"), step)
        if mode not in large_file_modes:
            return small
        return small.unionByName(
            inspect_in_chunks(pieces.filter(~F.col("is_whole")), step)
        )

    def _log_pieces(self) -> DataFrame:
        return self._open(WEB, _filter_requests).withColumns(
            {
                "outcome": F.when(F.col("n_usable") == 0, "no_rows").otherwise("ok"),
                "evidence_header": F.lit(list(WEB_EVIDENCE_COLUMNS)),
            }
        )

    def _flow_pieces(self) -> DataFrame:
        pieces = _with_readable_flag(self._open(NETWORK, _parse_features))
        outcome = (
            F.when(~F.col("readable"), "unreadable")
            .when(F.col("n_usable") == 0, "no_rows")
            .when(F.col("n_infinite") > 0, "infinite_feature")
            .otherwise("ok")
        )
        n_read = F.when(F.col("readable"), F.col("n_usable"))
        return pieces.withColumns({"n_read": n_read, "outcome": outcome})


def detect_scan_mode(file_name: Column) -> Column:
    """Return `NETWORK` (flow records) for `.csv` file names, otherwise `WEB` (access logs)."""
    return F.when(file_name.rlike(r"(?i)\.csv\z"), NETWORK).otherwise(WEB)


def is_scannable() -> Column:
    """Return whether a routed file, or a row's source file, can be scanned."""
    return F.col("outcome") == "ok"


def evidence_values() -> Column:
    """Return the export values for a row of `Uploads.rows`, in `evidence_header` order."""

    def get_value(name: Column, position: Column) -> Column:
        is_first = F.array_position("evidence_header", name) == position + 1
        value = F.when(F.col("ip_filled") & (name == "ip"), F.col("ip"))
        for feature, header in zip(SCAN_FEATURES, _SCAN_HEADERS):
            value = value.when(
                (name == header) & is_first, F.col(feature).cast("string")
            )
        return value.otherwise(F.get("fields", position))

    request = F.array(*(F.col(name).cast("string") for name in WEB_EVIDENCE_COLUMNS))
    return F.when(F.col("mode") == WEB, request).otherwise(
        F.transform("evidence_header", get_value)
    )


def _size(items: Column | str) -> Column:
    return F.array_size(items).cast("bigint")


def _explode_items(
    pieces: DataFrame, items: Column, name: str, keep_empty: bool
) -> DataFrame:
    """Explode `items` into rows with `row_no`; `keep_empty` adds a placeholder per empty file."""
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = pieces.select("*", explode(items).alias("row_no", name))
    if keep_empty:
        is_placeholder = (F.col("piece_no") == 0) & (
            F.coalesce("n_usable", F.lit(0)) == 0
        )
        exploded = exploded.filter(F.col("row_no").isNotNull() | is_placeholder)
    return exploded.withColumn("row_no", F.col("first_row") + F.col("row_no"))


def _with_encoding(files: DataFrame) -> DataFrame:
    return compute_once(
        files, {"encoding": log_lines.detect_encoding(F.col("file_bytes"))}
    )


def _decode_log_lines() -> Column:
    return log_lines.split_lines(
        log_lines.decode(F.col("file_bytes"), F.col("encoding"))
    )


def _split_into_items(files: DataFrame) -> DataFrame:
    """Add `items`: log lines, or the unparsed CSV records that follow the trimmed `header`.

    `header` is null if the header or the records cannot be parsed.
    """
    is_log = detect_scan_mode(F.col("file_name")) == WEB
    items = F.col("items")
    text = csv_text.drop_byte_order_mark(F.col("file_bytes").cast("string"))
    records = F.when(F.col("encoding") == "utf-8", csv_text.split_records(text))
    files = _with_encoding(files)
    files = compute_once(
        files, {"items": F.when(is_log, _decode_log_lines()).otherwise(records)}
    )
    is_truncated = csv_text.has_unclosed_quote(F.try_element_at(items, F.lit(-1)))
    names = F.flatten(F.transform(F.slice(items, 1, 1), csv_text.split_fields))
    return compute_once(
        files,
        {
            "header": F.when(is_log | is_truncated, None).otherwise(
                F.transform(names, strip)
            ),
            "items": F.when(is_log, items).otherwise(
                F.slice(items, 2, F.array_size(items))
            ),
            "is_whole": F.length("file_bytes") <= MAX_SMALL_BYTES,
        },
    )


def _filter_requests(pieces: DataFrame) -> DataFrame:
    requests = compute_once(pieces, {"lines": F.filter("items", log_lines.is_request)})
    counts = {"n_read": _size("items"), "n_usable": _size("lines")}
    return requests.withColumns(counts).drop("items")


def _parse_records(pieces: DataFrame) -> DataFrame:
    """Parse `items` into `records` and count the records with more fields than the header."""
    records = F.transform("items", csv_text.split_fields)
    pieces = compute_once(pieces, {"records": records}).drop("items")
    overlong = F.filter(
        "records", lambda fields: F.array_size(fields) > F.array_size("header")
    )
    return compute_once(
        pieces, {"n_usable": _size("records"), "n_overlong": _size(overlong)}
    )


def _parse_features(pieces: DataFrame) -> DataFrame:
    """Apply `_parse_records`, then add zero-filled `features` and the file's column layout."""
    header = F.col("header")
    address_position = F.coalesce(
        *(csv_text.header_index(name, header) for name in ADDRESS_HEADERS)
    )
    layout = {
        "address_position": address_position,
        "feature_positions": F.array(
            *(csv_text.header_index(h, header) for h in _SCAN_HEADERS)
        ),
        "evidence_header": F.concat(
            header,
            F.array_repeat(F.lit("ip"), address_position.isNull().cast("int")),
            F.array_except(F.lit(_SCAN_HEADERS), header),
        ),
    }

    def extract_features(fields: Column) -> Column:
        return F.transform(
            "feature_positions", lambda pos: flows.cast_or_zero(F.get(fields, pos))
        )

    pieces = compute_once(_parse_records(pieces), layout)
    pieces = compute_once(
        pieces, {"features": F.transform("records", extract_features)}
    )
    infinite = F.filter(F.flatten("features"), lambda value: ~is_finite(value))
    return pieces.withColumn("n_infinite", _size(infinite))


def _with_readable_flag(pieces: DataFrame) -> DataFrame:
    readable = F.col("header").isNotNull() & (F.col("n_overlong") == 0)
    return pieces.withColumns(
        {
            "readable": readable,
            "header": F.when(readable, F.col("header")),
            "records": F.when(readable, F.col("records")),
            "n_usable": F.when(readable, F.col("n_usable")).otherwise(0),
        }
    )
