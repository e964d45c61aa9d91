"""A splittable reader for WARC 1.0 and 1.1 archives that verifies record boundaries.

Spark's text reader splits files into pieces at each line starting with the magic string "WARC/1.".
Payloads can also contain that string, or even entire records, so a piece with a plausible header is
only a candidate record. Its Content-Length gives the offset of its successor, and `record_chains`
keeps the candidates reachable from the start of the file. That pass stores and shuffles only
offsets and digests. A second pass reads the records and shuffles only the few that were fragmented
by an embedded magic string.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.errors import InputError
from flowsieve.llm.record_chains import NO_POSITION, assign_pieces
from flowsieve.llm.warc_writer import BLANK_LINE, PAGE_ID_FIELD
from flowsieve.operators.lookup import Lookup
from flowsieve.sources.storage import materialize

MAGIC = "WARC/1."
# This delimiter cannot occur inside a header because field names cannot contain a slash.
_RECORD_DELIMITER = "\n" + MAGIC


def read_warc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the uncompressed or gzipped (.gz) WARC archives at `path`, one row per record.

    The columns are `file`, the raw `header`, `record_type`, `record_id`, `refers_to`, `url`,
    `page_id` (as a string) and `payload` (the content block without any HTTP header).

    Raises an `InputError` naming the file if its record chain does not end exactly at EOF. With
    `strict=False`, the records before the corruption are returned instead. Empty files yield no
    records. Missing fields are null, and empty payloads stay empty. Each record must fit in a
    single column value.
    """
    pieces = _read_pieces(spark, path)
    offsets = materialize(_with_positions(materialize(pieces.drop("content"))))
    chained = assign_pieces(offsets).join(
        offsets["piece_no", "next_position", "digest"], "piece_no"
    )
    chained = materialize(
        chained.withColumn("is_end", F.col("next_position") == F.col("record_end"))
    )
    if strict:
        _validate_record_chains(offsets, chained)

    # Input splits may differ on the second pass, so it identifies pieces by digest only. Any piece
    # that shares a digest with a fragment (not a complete record) is positioned using the chain.
    fragments = offsets.join(
        chained.filter(F.col("is_start") & F.col("is_end")), "piece_no", "anti"
    )
    fragments = Lookup.build(fragments.groupBy("digest").count(), ["digest"], "count")
    if fragments.n_rows == 0:
        return _parse(pieces)
    pieces = fragments.attach(
        pieces["file", "digest", "content"], spread_by=["file"], how="left"
    )
    fragment_contents = pieces.filter(F.isnotnull("count"))[
        "digest", "content"
    ].distinct()
    complete_records = pieces.filter(F.isnull("count"))["file", "content"]
    return _parse(
        complete_records.union(_reassemble(chained.join(fragment_contents, "digest")))
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill `columns` of each revisit from the referenced record, or with nulls if it is missing."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop(*columns)
    revisit_counts = revisits.groupBy("refers_to").agg(F.count("*").alias("n_revisits"))
    originals = records.filter(~is_revisit).select(
        F.col("record_id").alias("refers_to"), *columns
    )
    originals = originals.dropDuplicates(["refers_to"]).join(
        revisit_counts, "refers_to"
    )
    lookup = Lookup.build(originals, ["refers_to"], "n_revisits")
    resolved = lookup.attach(revisits, spread_by=["record_id"], how="left").drop(
        "n_revisits"
    )
    return records.filter(~is_revisit).unionByName(resolved)


def header_field(header: Column, name: str) -> Column:
    """Extract a header field by case-insensitive name, returning null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def _read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Read pieces in file order, with the declared record length for each candidate record start."""
    raw_df = spark.read.text(path, lineSep=_RECORD_DELIMITER).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("piece_no"),
        "value",
        _first_header(F.col("value")).alias("header"),
    )
    header = F.col("header")
    declared_length = (
        F.octet_length(header) + _content_length(header) + 2 * len(BLANK_LINE)
    )
    # Only the first piece of a file retains the magic string.
    has_version = header.rlike(rf"^(?:\Q{MAGIC}\E)?[01]\r\n")
    return raw_df.select(
        "file",
        "split",
        "piece_no",
        (F.octet_length("value") + len(_RECORD_DELIMITER)).alias("n_bytes"),
        F.when(has_version, declared_length + len(MAGIC)).alias("claimed_bytes"),
        F.unhex(F.sha2("value", 256)).alias("digest"),
        F.col("value").cast("binary").alias("content"),
    )


def _content_length(header: Column) -> Column:
    digits = F.regexp_extract(
        header_field(header, "Content-Length"), r"^(\d{1,15})\s*$", 1
    )
    return digits.try_cast("bigint")


def _first_header(data: Column) -> Column:
    # If the block starts with the magic string, the delimiter has consumed the preceding line feed.
    return F.substring_index(data.cast("string"), BLANK_LINE.removesuffix("\n"), 1)


def _with_positions(pieces: DataFrame) -> DataFrame:
    """Add the file offsets of each piece, the next piece and its declared `successor`."""

    def sum_preceding_bytes(order_by: str, *partition_by: str) -> Column:
        return F.sum("n_bytes").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - F.col("n_bytes")

    splits = pieces.groupBy("file", "split").agg(F.sum("n_bytes").alias("n_bytes"))
    # The last piece retains its trailing line feed; for all others it is part of the delimiter.
    file_end = F.sum("n_bytes").over(Window.partitionBy("file")) - 1
    splits = splits.withColumns(
        {"base": sum_preceding_bytes("split", "file"), "end": file_end}
    ).drop("n_bytes")
    position = F.col("base") + sum_preceding_bytes("piece_no", "file", "split")
    return pieces.join(splits, ["file", "split"]).select(
        "file",
        "split",
        "piece_no",
        "digest",
        position.alias("position"),
        F.least(position + F.col("n_bytes"), "end").alias("next_position"),
        F.coalesce(position + F.col("claimed_bytes"), F.lit(NO_POSITION)).alias(
            "successor"
        ),
    )


def _validate_record_chains(offsets: DataFrame, chained: DataFrame) -> None:
    file_ends = offsets.groupBy("file").agg(F.max("next_position").alias("record_end"))
    corrupt_files = file_ends.join(
        chained.filter("is_end"), ["file", "record_end"], "anti"
    )
    if (file := corrupt_files.select(F.min("file")).first()[0]) is not None:
        raise InputError(
            f"{file} is cut short or damaged: its records do not chain up to its end"
        )


def _reassemble(pieces: DataFrame) -> DataFrame:
    """Concatenate each record's pieces in order, dropping incomplete records."""
    sorted_contents = F.sort_array(F.collect_list(F.struct("position", "content")))[
        "content"
    ]
    return (
        pieces.groupBy("file", "record_end")
        .agg(
            F.bool_or("is_end").alias("is_whole"),
            sorted_contents.cast("array<string>").alias("parts"),
        )
        .filter("is_whole")
        .select(
            "file",
            F.array_join("parts", _RECORD_DELIMITER).cast("binary").alias("content"),
        )
    )


def _parse(records: DataFrame) -> DataFrame:
    content = F.col("content")
    header = F.col("header")
    block = F.col("block")

    def extract_body(data: Column, header_text: Column, n_bytes: Column) -> Column:
        start = F.octet_length(header_text) + len(BLANK_LINE) + 1
        return F.substring(data, start, n_bytes.try_cast("int"))

    records = records.withColumn("header", _first_header(content))
    records = records.withColumn(
        "block", extract_body(content, header, _content_length(header))
    )
    http_body = extract_body(block, _first_header(block), F.length(block))
    is_http = header_field(header, "Content-Type").ilike("application/http%")
    full_header = F.when(header.startswith(MAGIC), header).otherwise(
        F.concat(F.lit(MAGIC), header)
    )
    return records.select(
        "file",
        full_header.alias("header"),
        header_field(header, "WARC-Type").alias("record_type"),
        header_field(header, "WARC-Record-ID").alias("record_id"),
        header_field(header, "WARC-Refers-To").alias("refers_to"),
        header_field(header, "WARC-Target-URI").alias("url"),
        header_field(header, PAGE_ID_FIELD).alias("page_id"),
        F.when(is_http, http_body).otherwise(block).alias("payload"),
    )
