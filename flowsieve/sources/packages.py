"""Distributed writer that produces one small evidence package per upload.

Spark's writers generate their own file names and rename every directory on commit, which does not
scale to millions of two-file packages. Instead, tasks write directly through PyArrow file systems.
Each task attempt writes to a unique temporary path and moves only complete files into place, so
writes are idempotent under task retries and speculative execution.
"""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from flowsieve.errors import InputError
from flowsieve.operators.partitioning import repartition_by_keys
from flowsieve.sources import filesystem


class PackageWriter:
    """Evidence package writer that fails fast unless Arrow and Spark reach the same directory.

    Arrow does not use the session's Hadoop file systems or credentials. The session therefore
    writes a marker file, which must be visible through Arrow on the driver and in every task. The
    output directory contains only packages. Everything else goes to `records`, a sibling directory
    with the same name prefixed by an underscore.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        parent, _, name = output_dir.rstrip("/").rpartition("/")
        self._name = name
        self.records = f"{parent}/_{name}"
        uri = filesystem.to_uri(spark, parent).replace("s3a://", "s3://", 1)
        marker_path = f"_{name}/token-{uuid.uuid4().hex}"
        filesystem.write_text(spark, f"{parent}/{marker_path}", "")

        def connect() -> tuple[pyarrow.fs.FileSystem, str]:
            fs, root = pyarrow.fs.FileSystem.from_uri(uri)
            if not fs.get_file_info(f"{root}/{marker_path}").is_file:
                raise OSError(
                    f"{uri} is not the same folder here as for the Spark session"
                )
            return fs, root

        try:
            connect()
        except (OSError, pa.ArrowException) as error:
            raise InputError(
                f"Packages cannot be written to {output_dir}: {error}"
            ) from error
        self._connect = connect

    def write(self, parts: DataFrame) -> None:
        """Write each `<upload_id>/<name>` file by concatenating its `text` in `part_no` order."""
        connect, dir_name = self._connect, self._name

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = connect()
            temp_path = f"{root}/_{dir_name}/attempt-{uuid.uuid4().hex}"
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for (upload_id, file_name), file_rows in groupby(rows, itemgetter(0, 1)):
                with fs.open_output_stream(temp_path, buffer_size=1024**2) as stream:
                    for *_, text in file_rows:
                        stream.write(text.encode())
                fs.create_dir(f"{root}/{dir_name}/{upload_id}")
                fs.move(temp_path, f"{root}/{dir_name}/{upload_id}/{file_name}")
            yield from ()

        sorted_parts = repartition_by_keys(parts, "upload_id").sortWithinPartitions(
            "upload_id", "name", "part_no"
        )
        write_plan = sorted_parts.select("upload_id", "name", "text").mapInArrow(
            write_partition, "nothing int"
        )
        write_plan.write.format("noop").mode("append").save()
