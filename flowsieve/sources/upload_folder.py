"""Read a folder of files as uploads, along with a complete file listing.

Spark's readers skip empty and hidden files, so the listing comes from the filesystem. Each small
file is read as a single value. Large files are read in splits and produce the same chunks.
"""

from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions import log_lines
from flowsieve.operators import pieces, uploads
from flowsieve.operators.lookup import Lookup
from flowsieve.operators.uploads import NETWORK, WEB, Uploads
from flowsieve.sources import filesystem
from flowsieve.sources.csv_files import (
    LINE_FEED,
    CsvFiles,
    decoded_path,
    with_line_locations,
    record_text,
)
from flowsieve.sources.storage import scratch_path, create_small_table

MAX_WHOLE_FILE_BYTES = 64 * 1024**2
FILES_PER_PAGE = 100_000

_LISTING_SCHEMA = "path string, length bigint"
# The text reader would decompress these files, and one corrupt file would fail the entire read.
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(?:gz|gzip|bz2|deflate|lz4|snappy|zstd?)\z"


@dataclass(frozen=True)
class UploadFolder:
    """Uploads plus a `listing` of every file's `upload_id`, `file_name`, `mode` and `length`."""

    listing: DataFrame
    uploads: Uploads

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "UploadFolder":
        """Read all files under a folder. Unreadable files appear only in the listing."""
        listing_df = _list_files(spark, folder)
        max_binary_bytes = int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
        limit = min(MAX_WHOLE_FILE_BYTES, max_binary_bytes)
        reader = spark.read.options(recursiveFileLookup=True, ignoreCorruptFiles=True)
        small_files_df = (
            reader.format("binaryFile").load(folder).filter(F.col("length") <= limit)
        )
        uploads_df = small_files_df.select(
            *_upload_id_columns(F.col("path")), F.col("content").alias("file_bytes")
        )
        if listing_df.filter(F.col("length") > limit).isEmpty():
            return cls(listing_df, Uploads(uploads_df))

        text_df = spark.read.text(folder, lineSep=LINE_FEED, recursiveFileLookup=True)
        is_compressed = F.col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)
        lines = with_line_locations(
            text_df.filter((F.col("_metadata.file_size") > limit) & ~is_compressed)
        )
        mode = uploads.detect_scan_mode(F.col("file"))
        log_df = lines.filter(mode == WEB)
        csv_df = lines.filter(mode == NETWORK)
        return cls(
            listing_df,
            Uploads(
                uploads_df,
                large_files=_log_pieces(log_df).union(_build_csv_chunks(csv_df)),
            ),
        )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, writing one page at a time to bound driver memory."""
    file_iter = filesystem.list_files_recursive(spark, folder)
    path = scratch_path(spark)
    while True:
        page = list(islice(file_iter, FILES_PER_PAGE))
        create_small_table(spark, page, _LISTING_SCHEMA).write.mode("append").parquet(
            path
        )
        if len(page) < FILES_PER_PAGE:
            listing_df = spark.read.schema(_LISTING_SCHEMA).parquet(path)
            mode = uploads.detect_scan_mode(F.col("path")).alias("mode")
            return listing_df.select(*_upload_id_columns(F.col("path")), mode, "length")


def _upload_id_columns(path: Column) -> tuple[Column, Column]:
    upload_id = F.shiftrightunsigned(F.xxhash64(path), 1)
    return upload_id.alias("upload_id"), F.substring_index(path, "/", -1).alias(
        "file_name"
    )


def _log_pieces(lines: DataFrame) -> DataFrame:
    """Decode and chunk logs. Detecting UTF-8 takes an extra pass, as every line must be valid."""
    files = lines.groupBy("file").agg(
        F.bool_and(F.is_valid_utf8("line")).alias("is_utf8"),
        F.count("*").alias("n_lines"),
    )
    files = Lookup.build(files, ["file"], "n_lines")
    encoding = F.when(F.col("is_utf8"), "utf-8").otherwise("latin-1")
    text = F.concat(
        log_lines.decode(F.col("line").cast("binary"), encoding), F.lit(LINE_FEED)
    )
    numbered_df = lines.withColumn("item_no", F.monotonically_increasing_id())
    items_df = files.attach(numbered_df, spread_by=["item_no"]).withColumn("item", text)
    chunks_df = _build_chunks(items_df, files.table.withColumn("header", F.lit(None)))
    return chunks_df.withColumn(
        "items", log_lines.split_lines(F.array_join("items", ""))
    )


def _build_csv_chunks(lines: DataFrame) -> DataFrame:
    parsed = CsvFiles.parse(lines)
    schema = "layout bigint, names array<string>"
    headers_df = create_small_table(lines.sparkSession, parsed.headers.items(), schema)
    is_valid = F.isnull("fault")
    files_df = parsed.files.table.join(headers_df, "layout")
    items_df = (
        parsed.records().filter(is_valid).withColumnRenamed("record_no", "item_no")
    )
    return _build_chunks(
        items_df.withColumn("item", record_text()),
        files_df.withColumn("header", F.when(is_valid, F.col("names"))),
    )


def _build_chunks(items_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Build an empty first chunk for each file, followed by the chunks containing its items."""
    upload_id, file_name = _upload_id_columns(decoded_path(F.col("file")))
    first_chunks_df = files_df.select(
        "file", F.lit(0).alias("piece_no"), F.array().alias("items")
    )
    return (
        first_chunks_df.unionByName(pieces.group_into_chunks(items_df))
        .join(files_df, "file")
        .select(upload_id, file_name, "header", "items", "piece_no")
    )
