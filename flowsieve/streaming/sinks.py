"""Idempotent folder and table sinks for streaming micro-batches."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.sources import filesystem
from flowsieve.sources.evidence import LOSSLESS_CSV, lossless_csv_reader
from flowsieve.sources.storage import create_small_table

# Interval, in batches, at which a keyed table checks whether to write a full snapshot.
SNAPSHOT_EVERY = 32
# Above this many batches, read the parent folder instead of passing one path per batch.
MAX_BATCH_PATHS = 64

_BATCH_PREFIX = "batch_id="


class BatchFolder:
    """A Parquet sink partitioned by batch ID that publishes each batch atomically, exactly once.

    The commit protocol does not rely on atomic renames. A batch is written to a hidden staging
    folder, a marker records that attempt as complete, its files are moved into place, and a second
    marker publishes them. After a failure, the next run finishes the commit with the same files.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Publish a batch idempotently, reusing the files of a previously completed write."""
        spark, target = self.spark, self.path_of(batch_id)
        marker = self._marker(batch_id, "written")
        if attempt := filesystem.exists(spark, marker) and filesystem.read_text(
            spark, marker
        ):
            # A replayed batch adds no rows, but must be evaluated for Spark to commit its state.
            df.write.format("noop").mode("append").save()
        else:
            attempt = f"_attempt-{uuid.uuid4().hex}"
            self._write(df.select(self.schema.names), f"{self.folder}/{attempt}")
            if filesystem.exists(spark, target):
                # The existing files have no commit marker, so move them to a backup folder.
                filesystem.rename(spark, target, f"{self.folder}/_before{attempt}")
            filesystem.write_text(spark, marker, attempt)
        filesystem.move_files(spark, f"{self.folder}/{attempt}", target)
        filesystem.write_text(spark, self._marker(batch_id, "published"), attempt)

    def batch_ids(self) -> list[int]:
        """Return the sorted IDs of published batches. Only the latest batch can be uncommitted."""
        names = filesystem.list_names(self.spark, self.folder, _BATCH_PREFIX)
        ids = sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in names)
        if ids and not filesystem.exists(
            self.spark, self._marker(ids[-1], "published")
        ):
            ids.pop()
        return ids

    def path_of(self, batch_id: int) -> str:
        """Return the partition path of a batch."""
        return f"{self.folder}/{_BATCH_PREFIX}{batch_id}"

    def read(self) -> DataFrame:
        """Read all published batches."""
        return self.read_with_batch_id().drop("batch_id")

    def read_with_batch_id(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all published batches, including the `batch_id` column."""
        schema = StructType(list(self.schema)).add("batch_id", "long")
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not batch_ids:
            return create_small_table(self.spark, [], schema)
        if len(batch_ids) > MAX_BATCH_PATHS:
            partition_filter = F.expr(f"batch_id IN ({', '.join(map(str, batch_ids))})")
            return self._reader(schema).load(self.folder).filter(partition_filter)
        paths = list(map(self.path_of, batch_ids))
        return self._reader(schema).option("basePath", self.folder).load(paths)

    def _marker(self, batch_id: int, state: str) -> str:
        return f"{self.folder}/_markers/{batch_id}.{state}"

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _reader(self, schema: StructType) -> DataFrameReader:
        return self.spark.read.schema(schema).format("parquet")


class CsvBatchFolder(BatchFolder):
    """A `BatchFolder` that writes CSV with a header for users and tools. Skips empty batches."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        if not df.isEmpty():
            super().append(df, batch_id)

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.options(**LOSSLESS_CSV).csv(path)

    def _reader(self, schema: StructType) -> DataFrameReader:
        return lossless_csv_reader(self.spark, schema)


class KeyedTable:
    """A merge-on-read table with one row per key, into which each batch upserts its changes.

    Each batch writes only a delta. Once the deltas are as large as the last snapshot, a batch
    compacts the table into a new snapshot, and readers skip everything before it. This keeps
    write amplification bounded regardless of table size.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self._batches = BatchFolder(spark, folder, schema)
        self._snapshots = f"{folder}/_snapshots"
        self._keys = list(keys)

    def update(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes, which must have one row per changed key."""
        if self._is_due_for_snapshot(batch_id):
            latest_df = changes_df.withColumn("batch_id", F.lit(batch_id))
            changes_df = self._merge(latest_df.unionByName(self.versions(batch_id - 1)))
            filesystem.write_text(
                self._batches.spark, f"{self._snapshots}/{batch_id}", ""
            )
        self._batches.append(changes_df, batch_id)

    def read(self, up_to_batch: int | None = None) -> DataFrame:
        """Read the table as of the given batch, defaulting to the latest."""
        return self._merge(self.versions(up_to_batch))

    def versions(self, up_to_batch: int | None = None) -> DataFrame:
        """Read the latest snapshot and subsequent deltas without merging them."""
        return self._batches.read_with_batch_id(self._since_snapshot(up_to_batch))

    def _since_snapshot(self, up_to_batch: int | None) -> list[int]:
        batch_ids = self._batches.batch_ids()
        if up_to_batch is not None:
            batch_ids = [batch_id for batch_id in batch_ids if batch_id <= up_to_batch]
        snapshot_ids = map(
            int, filesystem.list_names(self._batches.spark, self._snapshots)
        )
        last_snapshot_id = max(set(batch_ids).intersection(snapshot_ids), default=0)
        return [batch_id for batch_id in batch_ids if batch_id >= last_snapshot_id]

    def _is_due_for_snapshot(self, batch_id: int) -> bool:
        """Check if a snapshot is due, using only earlier batches so replays are deterministic."""
        if batch_id == 0 or batch_id % SNAPSHOT_EVERY:
            return False
        paths = map(self._batches.path_of, self._since_snapshot(batch_id - 1))
        sizes = [
            filesystem.get_folder_size(self._batches.spark, path) for path in paths
        ]
        return sum(sizes[1:]) >= sum(sizes[:1])

    def _merge(self, versions_df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in self._batches.schema.names if name not in self._keys
        ]
        return versions_df.groupBy(self._keys).agg(
            *(self._combine(c).alias(c) for c in value_cols)
        )

    def _combine(self, col_name: str) -> Column:
        return F.max_by(col_name, "batch_id")


class CountTable(KeyedTable):
    """A keyed table that sums the counts for each key across batches."""

    def _combine(self, col_name: str) -> Column:
        return F.sum(col_name)
