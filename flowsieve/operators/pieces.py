"""Chunking uploaded files for parallel processing. Lines or records are held in `items` arrays.

A small file is a single chunk with `is_whole` set. A large file has multiple chunks, ordered by
`piece_no`, which starts at 0.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.operators.partitioning import repartition_by_keys
from flowsieve.sources.storage import materialize

ITEMS_PER_PIECE = 10_000

# A step adds count columns prefixed with `n_`, including `n_usable`, the chunk's usable rows.
Step = Callable[[DataFrame], DataFrame]

_CHUNK_KEY = ["upload_id", "piece_no"]


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file into one row per chunk. Only the first chunk retains `file_bytes`."""
    n_items = F.greatest(F.array_size("items"), F.lit(1))
    chunk_size = F.when(F.col("is_whole"), n_items).otherwise(ITEMS_PER_PIECE)
    starts = F.posexplode(F.sequence(F.lit(1), n_items, chunk_size)).alias(
        "piece_no", "_start"
    )
    chunk_columns = {
        "items": F.slice("items", F.col("_start"), chunk_size),
        "file_bytes": F.when(F.col("piece_no") == 0, F.col("file_bytes")),
    }
    return files.select("*", starts).withColumns(chunk_columns).drop("_start")


def group_into_chunks(df: DataFrame) -> DataFrame:
    """Group each `file` into chunks numbered from 1. `item_no` must increase within each `split`.

    A split is identified by its starting byte offset and has no more items than bytes.
    """
    window = Window.partitionBy("file", "split")
    chunk_index = F.floor(
        (F.col("item_no") - F.min("item_no").over(window)) / ITEMS_PER_PIECE
    )
    return (
        df.withColumn("piece_no", 1 + F.col("split") + chunk_index)
        .groupBy("file", "split", "piece_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("item_no", "item")))["item"].alias(
                "items"
            )
        )
        .drop("split")
    )


def inspect_whole_files(files: DataFrame, step: Step) -> DataFrame:
    """Apply `step` to single-chunk files without a shuffle."""
    return step(files).withColumn("first_row", F.lit(0).cast("bigint"))


def inspect_in_chunks(chunks: DataFrame, step: Step) -> DataFrame:
    """Apply `step` in parallel, adding file-level counts and a `first_row` offset to each chunk."""
    chunks = materialize(step(repartition_by_keys(chunks, *_CHUNK_KEY)))
    count_columns = [name for name in chunks.columns if name.startswith("n_")]
    # Only a file's chunk counts are shuffled to a single task, never the chunk contents.
    file_window = Window.partitionBy("upload_id")
    first_row = F.sum("n_usable").over(file_window.orderBy("piece_no")) - F.col(
        "n_usable"
    )
    totals = chunks.select(
        *_CHUNK_KEY,
        first_row.alias("first_row"),
        *(F.sum(name).over(file_window).alias(name) for name in count_columns),
    )
    return chunks.drop(*count_columns).join(materialize(totals), _CHUNK_KEY, "left")
