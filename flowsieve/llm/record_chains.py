"""Resolve record boundaries: a candidate is valid if successor links reach it from the file start.

Chains are traversed by pointer jumping, which doubles the distance covered in each round. This runs
at two levels so that no task holds more than one split's candidates, regardless of file size:

1. Per split, compute each candidate's exit: the first position on its chain beyond the split.
2. Per file, traverse the candidates that are exit targets, starting at position 0. This gives
   each split its entry position.
3. Per split, the candidates reachable from that entry are the valid records.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.sources.storage import materialize

_SPLIT = ["file", "split"]
# Sentinel successor for a piece that is not a candidate record start.
NO_POSITION = -1


def assign_pieces(pieces: DataFrame) -> DataFrame:
    """Return the pieces that belong to reachable records, annotated with record boundaries.

    `pieces` has `file`, `split`, a unique `piece_no`, the piece's `position` in its file, and the
    position of its `successor` if it is a candidate record start. The result has `file`,
    `piece_no`, `position`, `is_start` and `record_end` (the position of the record's successor).
    """
    pieces = materialize(
        pieces.select(*_SPLIT, "piece_no", "position", "successor")
        .groupBy(*_SPLIT)
        .applyInArrow(
            _with_split_exits,
            "file string, split bigint, piece_no bigint, position bigint, successor bigint, "
            "exit bigint, opens_split boolean",
        )
    )
    # Include each split's first piece so that a split entirely inside a record still gets an entry.
    targets = pieces.select("file", F.col("exit").alias("position")).union(
        pieces.filter("opens_split").select("file", "position")
    )
    entries = (
        pieces.join(targets.distinct(), ["file", "position"], "semi")
        .groupBy("file")
        .applyInArrow(_resolve_split_entries, "file string, split bigint, entry bigint")
    )
    return (
        pieces.groupBy(*_SPLIT)
        .cogroup(entries.groupBy(*_SPLIT))
        .applyInArrow(
            _assign_split_records,
            "file string, piece_no bigint, position bigint, is_start boolean, record_end bigint",
        )
    )


def reachable(positions: np.ndarray, targets: np.ndarray, start: int) -> np.ndarray:
    """Return a mask of the sorted `positions` reachable from `start` by following `targets`."""
    next_idx = _successor_indices(positions, targets)
    visited = positions == start
    for _ in range(len(positions).bit_length()):
        visited[next_idx[visited]] = True
        next_idx = next_idx[next_idx]
    return visited


def _successor_indices(positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each target's index in `positions`. The last element of a chain points to itself."""
    indices = np.minimum(np.searchsorted(positions, targets), len(positions) - 1)
    return np.where(positions[indices] == targets, indices, np.arange(len(positions)))


def _with_split_exits(pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by("position")
    positions = pieces["position"].to_numpy()
    successors = pieces["successor"].to_numpy()
    next_idx = _successor_indices(positions, successors)
    for _ in range(len(pieces).bit_length()):
        next_idx = next_idx[next_idx]
    exits = np.where(
        successors[next_idx] > positions[-1], successors[next_idx], NO_POSITION
    )
    pieces = pieces.append_column("exit", [exits])
    return pieces.append_column("opens_split", [positions == positions[0]])


def _resolve_split_entries(candidates: pa.Table) -> pa.Table:
    """For each split the chain reaches, return the first chain position at or after its start."""
    candidates = candidates.sort_by("position")
    positions = candidates["position"].to_numpy()
    exits = candidates["exit"].to_numpy()
    chain = np.append(0, exits[reachable(positions, exits, 0) & (exits != NO_POSITION)])
    splits = candidates.filter(
        candidates["opens_split"].to_numpy() & (positions <= chain[-1])
    )
    entries = chain[np.searchsorted(chain, splits["position"].to_numpy())]
    return splits.select(_SPLIT).append_column("entry", [entries])


def _assign_split_records(pieces: pa.Table, entries: pa.Table) -> pa.Table:
    entry = entries["entry"][0].as_py() if len(entries) else NO_POSITION
    pieces = pieces.sort_by("position")
    positions = pieces["position"].to_numpy()
    successors = pieces["successor"].to_numpy()
    is_start = reachable(positions, successors, entry)
    # Pieces before the entry belong to a record from an earlier split, which ends at the entry.
    record_end = np.append(entry, successors[is_start])[np.cumsum(is_start)]
    return (
        pieces.select(["file", "piece_no", "position"])
        .append_column("is_start", [is_start])
        .append_column("record_end", [record_end])
        .filter(positions < record_end)
    )
