"""Marker files, listings, renames and versioned output on any Hadoop-compatible file system.

Output is never overwritten or deleted. Only `ScratchFolder` directories are ever removed.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_FINISHED = "_FINISHED"


class ScratchFolder:
    """A uniquely named temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return sorted entry names starting with `prefix`, or an empty list if `folder` is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def list_files_recursive(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Yield the path and size of every file under a directory or glob, even if empty or hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    pending = [fs.globStatus(hadoop_path) or []]
    while pending:
        for status in pending.pop():
            if status.isDirectory():
                pending.append(fs.listStatus(status.getPath()))
            else:
                yield status.getPath().toString(), status.getLen()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a single small UTF-8 file at exactly `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise `OSError` if `target` exists or the rename fails."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not rename {source} to {target}")


def move_files(spark: SparkSession, source: str, target: str) -> bool:
    """Move the remaining files from `source` to `target` and return whether any were moved.

    On object stores a move is a non-atomic copy. If it is interrupted, call again to complete it.
    """
    names = list_names(spark, source)
    if names and not exists(spark, target):
        fs, target_path = _resolve_hadoop_path(spark, target)
        fs.mkdirs(target_path.getParent())
        rename(spark, source, target)
        return True
    remaining = sorted(set(names) - set(list_names(spark, target))) if names else []
    for name in remaining:
        rename(spark, f"{source}/{name}", f"{target}/{name}")
    return bool(remaining)


@contextmanager
def new_version(spark: SparkSession, folder: str, **notes) -> Iterator[str]:
    """Yield the next version directory and commit it as current when the block succeeds.

    Readers only see committed versions. Unlike with an in-place overwrite, a run that fails
    partway leaves the previous version intact and current.
    """
    version_numbers = [
        int(name.removeprefix("run-")) for name in list_names(spark, folder, "run-")
    ]
    version = f"{folder}/run-{max(version_numbers, default=0) + 1:06d}"
    yield version
    write_text(spark, f"{version}/{_FINISHED}", json.dumps(notes))


def list_committed_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the committed version directories in `folder`, newest first."""
    for name in reversed(list_names(spark, folder, "run-")):
        if exists(spark, f"{folder}/{name}/{_FINISHED}"):
            yield f"{folder}/{name}"


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the latest committed version directory, or None if there is none."""
    return next(list_committed_versions(spark, folder), None)


def read_version_metadata(spark: SparkSession, version: str) -> dict:
    """Read the metadata that was passed to `new_version` as `notes`."""
    return json.loads(read_text(spark, f"{version}/{_FINISHED}"))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
