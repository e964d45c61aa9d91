"""A merge-on-read request table with one row per log line, updated by incremental upserts.

Each load appends a folder containing requests with new keys and newer versions of existing ones.
Each update references the row it replaces. Only the keys of existing rows are read and no data is
rewritten, so a duplicate, late or interrupted load can safely be rerun.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.log_lines import REQUEST_FIELDS, REQUEST_SCHEMA
from flowsieve.functions.numbers import floor_div
from flowsieve.sources import filesystem
from flowsieve.sources.storage import create_small_table, materialize

KEY = ["file_name", "line_no"]

# Up to this table size, a load is compared against all existing keys. Above it, each load writes an
# index of its line blocks and is only scanned again by loads with an overlapping block.
COMPARED_WHOLE_BYTES = 256 * 1024**2
LINES_PER_BLOCK = 1_024

_ARRIVAL_COLUMNS = ["received_at", "line_id"]
_SCHEMA = (
    "file_name string, line_no bigint, received_at timestamp_ntz, line_id bigint, "
    f"{REQUEST_SCHEMA}, replaces bigint"
)


@dataclass(frozen=True)
class RequestTable:
    """A request table stored in a folder. Concurrent loads are not supported."""

    spark: SparkSession
    folder: str

    def merge(self, requests: DataFrame) -> None:
        """Upsert requests, keeping the latest per key by `received_at`, then by `line_id`.

        Incoming and existing rows go through a single aggregation, so partial aggregation reduces
        heavily duplicated lines before the shuffle.
        """
        new_df = requests.select(
            *KEY, F.struct(*_ARRIVAL_COLUMNS, *REQUEST_FIELDS).alias("new")
        )
        candidates_df = self._rows_of(self.loads_touched_by(requests))
        existing_df = candidates_df.select(
            *KEY, F.struct(*_ARRIVAL_COLUMNS).alias("stored")
        )
        changes_df = (
            new_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(KEY)
            .agg(F.max("new").alias("new"), F.max("stored").alias("stored"))
            .filter(F.col("new").isNotNull())
            .select(*KEY, "new.*", "stored")
            .filter(
                F.col("stored").isNull()
                | (F.struct(*_ARRIVAL_COLUMNS) > F.col("stored"))
            )
            .withColumn("replaces", F.col("stored.line_id"))
            .drop("stored")
        )
        with filesystem.new_version(self.spark, self.folder) as path:
            written_df = materialize(changes_df, f"{path}/requests")
            if (
                filesystem.get_folder_size(self.spark, self.folder)
                > COMPARED_WHOLE_BYTES
            ):
                index_df = _distinct_blocks(written_df).withColumn(
                    "load", F.lit(basename(path))
                )
                index_df.write.parquet(f"{path}/blocks")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self._rows_of(
            list(filesystem.list_committed_versions(self.spark, self.folder))
        )
        # Materialize the IDs so Spark knows their size and can use a broadcast join if it is small.
        replaced_df = materialize(
            df.select(F.col("replaces").alias("line_id")).dropna()
        )
        return df.join(replaced_df, "line_id", "left_anti").select(
            *KEY, "line_id", *REQUEST_FIELDS
        )

    def loads_touched_by(self, requests: DataFrame) -> list[str]:
        """Return the paths of previous loads that may contain any of the requests' keys."""
        paths = list(filesystem.list_committed_versions(self.spark, self.folder))
        indexed_paths = [
            path for path in paths if filesystem.exists(self.spark, f"{path}/blocks")
        ]
        if not indexed_paths:
            return paths
        reader = self.spark.read.schema("block bigint, load string")
        index_df = reader.parquet(*(f"{path}/blocks" for path in indexed_paths))
        overlap_df = index_df.join(_distinct_blocks(requests), "block", "left_semi")
        matched = {row.load for row in overlap_df.select("load").distinct().collect()}
        return [
            path
            for path in paths
            if path not in indexed_paths or basename(path) in matched
        ]

    def _rows_of(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_small_table(self.spark, [], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(
            *(f"{path}/requests" for path in paths)
        )


def _distinct_blocks(requests: DataFrame) -> DataFrame:
    block_id = F.xxhash64("file_name", floor_div(F.col("line_no"), LINES_PER_BLOCK))
    return requests.select(block_id.alias("block")).distinct()
