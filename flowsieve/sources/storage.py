"""Materialization of intermediate tables on the cluster's shared storage.

Results that are reused, or whose lineage must be truncated, are written as Parquet under
`spark.checkpoint.dir`. They then survive executor loss, support column pruning, and give Spark
accurate size statistics for join planning. These tables are deleted when the application exits,
or earlier if they were created inside `temporary_tables`.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)

_temp_table_scope: ContextVar[ExitStack | None] = ContextVar(
    "temporary_tables", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. It may only be unset in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowsieve-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique default output path in the shared folder. It is not cleaned up on exit."""
    path = f"{shared_folder(spark)}/flowsieve/{prefix}-{uuid.uuid4().hex}"
    logger.info("Output goes to %s", path)
    return path


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for this application's temporary data."""
    scratch = filesystem.ScratchFolder(spark, f"{shared_folder(spark)}/flowsieve")
    if (scope := _temp_table_scope.get()) is not None:
        scope.callback(scratch.remove)
    return f"{scratch.path}/content"


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete this context's intermediate tables on exit. Streams must do this for each batch."""
    with ExitStack() as scope:
        scope.callback(_temp_table_scope.reset, _temp_table_scope.set(scope))
        yield


def materialize(
    df: DataFrame, path: str | None = None, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Write `df` to a new Parquet folder and return a DataFrame that reads from it."""
    spark = df.sparkSession
    path = path or scratch_path(spark)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, metrics: dict[str, Column], path: str | None = None, **options
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return aggregate metrics collected in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df, path, **options), observation.get


def union_tables(tables: Iterator[DataFrame]) -> DataFrame | None:
    """Union DataFrames that share a schema, or return None if there are none.

    Multiple inputs are written one at a time, so no single plan or job has to include them all.
    """
    head = list(islice(tables, 2))
    if len(head) < 2:
        return head[0] if head else None
    spark = head[0].sparkSession
    path = scratch_path(spark)
    for df in chain(head, tables):
        df.write.mode("append").parquet(path)
    return spark.read.schema(head[0].schema).parquet(path)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
