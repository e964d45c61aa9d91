"""Partitioning for stages that are compute-heavy relative to their input size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition by `keys` into the session's full number of shuffle partitions.

    Adaptive query execution coalesces partitions by size, which reduces parallelism for
    compute-heavy stages with small inputs. An explicit partition count prevents this.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def map_groups_in_batches(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, list[slice]], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply `func` to Arrow tables of complete groups, passing one row slice per group.

    `applyInArrow` sends each group separately, adding several milliseconds of overhead that
    dominates for small groups. As with `applyInArrow`, the caller must bound the group size.
    """

    def get_group_slices(table: pa.Table) -> list[slice]:
        codes = [
            table[key].combine_chunks().dictionary_encode("encode").indices
            for key in keys
        ]
        starts = np.flatnonzero(np.diff(np.stack(codes)).any(axis=0)) + 1
        return list(starmap(slice, pairwise([0, *starts.tolist(), len(table)])))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            *complete_groups, last_group = get_group_slices(table)
            pending_batches = table[last_group].to_batches()
            if complete_groups:
                yield from func(table[: last_group.start], complete_groups).to_batches()
        if pending_batches:
            table = pa.Table.from_batches(pending_batches)
            yield from func(table, [slice(0, len(table))]).to_batches()

    return (
        repartition_by_keys(df, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
