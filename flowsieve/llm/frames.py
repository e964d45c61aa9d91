"""Helpers for running vectorized code on a DataFrame's text column in size-bounded chunks.

Text is passed to Python as bytes so that invalid UTF-8 cannot fail a job.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise, starmap
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve.functions.names import column

# A chunk's intermediate arrays take tens of times as much memory as its text.
CHUNK_BYTES = 2 * 1024**2

Columns = dict[str, pa.Array | np.ndarray]
T = TypeVar("T")


class PortableBroadcast(Generic[T]):
    """A broadcast variable that uses cloudpickle, so executors need not have the value's class."""

    def __init__(self, spark: SparkSession, value: T):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    @property
    def value(self) -> T:
        """The broadcast value, deserialized once per task."""
        if self._value is None:
            self._value = cloudpickle.loads(self._pickled.value)
        return self._value


def text_bytes(text: Column | str) -> Column:
    """Cast a column to UTF-8 bytes and alias it as `text`."""
    text = column(text) if isinstance(text, str) else text
    return text.cast("string").cast("binary").alias("text")


def make_text_udf(func: Callable[..., Columns], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF that returns one struct of type `schema` per row.

    `func` receives a chunk of each argument. The first argument must be the text column.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)
    chunk_bytes = CHUNK_BYTES

    def apply(*arrays: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(func(*(array[row_slice] for array in arrays)), arrow_schema)
            for row_slice in iter_chunk_slices(arrays[0], chunk_bytes)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return F.arrow_udf(apply, return_type)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Like `mapInArrow`, but pass each partition to `func` in chunks bounded by `text` size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    chunk_bytes = CHUNK_BYTES

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"], chunk_bytes)
        )
        for columns in func(chunks):
            yield pa.record_batch(columns, arrow_schema)

    return df.mapInArrow(apply, schema)


def with_struct_fields(
    df: DataFrame, struct: Column, keep: str | None = None
) -> DataFrame:
    """Append a struct's fields as columns, dropping existing columns with the same names.

    An operator that needs temporary columns packs its input into one struct column to avoid name
    collisions. If `keep` names that column, its fields are retained instead of the columns of `df`.
    """
    # A generator ensures the struct is evaluated once, even if a downstream filter uses a field.
    fields = F.inline(F.array(struct))
    new_names = {name.lower() for name in df.select(fields).columns}
    if keep is None:
        columns = {name: column(name) for name in df.columns}
    else:
        columns = {
            name: F.col(keep)[name].alias(name)
            for name in df.schema[keep].dataType.names
        }
    return df.select(
        *(columns[name] for name in columns if name.lower() not in new_names), fields
    )


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Split rows into contiguous slices that each fit in `chunk_bytes`, excluding the last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return starmap(slice, pairwise([0, *boundaries.tolist(), len(texts)]))
