"""Recompression (Jez, 2016) of a word sequence, used to select an anchor for each sliding window.

Each round replaces every run of a repeated symbol, then every pair of a "left" and a "right"
symbol, with a new symbol. Symbol names and left/right assignments are derived from content hashes,
so they are consistent across tasks without a shared dictionary.

Each symbol tracks its context: the span of words that determines it. Wherever those words recur,
so does the symbol. The symbols whose context fits in a window therefore depend only on that
window's words, as does the top-scoring one, the anchor. Equal windows always have equal anchors.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from flowsieve.llm.ragged import hash_pairs

# Process windows in blocks of this size to bound memory use regardless of text length.
WINDOWS_PER_BLOCK = 65_536


class Symbols(NamedTuple):
    """Symbols as parallel arrays. Each spans words [start, stop) and has context [low, high)."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field[indices] for field in self))


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's hash and start index for each sliding window over the word hashes."""
    n_windows = max(len(words) - window + 1, 0)
    hashes = np.empty(n_windows, np.uint64)
    starts = np.empty(n_windows, np.int64)
    for i in range(0, n_windows, WINDOWS_PER_BLOCK):
        block = slice(i, i + WINDOWS_PER_BLOCK)
        hashes[block], starts[block] = _block_anchors(
            words[i : block.stop + window - 1], window
        )
        starts[block] += i
    return hashes, starts


def recompress(words: np.ndarray, n_rounds: int) -> Iterator[Symbols]:
    """Yield the input words as symbols, then the new symbols from each step of each round."""
    positions = np.arange(len(words), dtype=np.int32)
    level = Symbols(words, positions, positions + 1, positions, positions + 1)
    yield level
    for round_idx in range(n_rounds):
        level, new_idx = _compress_runs(level, words)
        yield level.take(new_idx)
        level, new_idx = _compress_pairs(level, round_idx)
        yield level.take(new_idx)


def _compress_runs(level: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    runs, first, last = _merge_adjacent(level, level.name[1:] == level.name[:-1])
    new_idx = np.flatnonzero(last > first)
    runs.name[new_idx] = hash_pairs(runs.name[new_idx], last[new_idx] - first[new_idx])
    # A run ends where the adjacent symbol differs. One extra word of context usually proves that.
    differs_before = words[runs.start - 1] != words[runs.stop - 1]
    differs_after = words.take(runs.stop, mode="clip") != words[runs.start]
    extended_low, extended_high = _context_bounds(level, first, last)
    low = np.where(differs_before, np.minimum(runs.low, runs.start - 1), extended_low)
    high = np.where(differs_after, np.maximum(runs.high, runs.stop + 1), extended_high)
    return runs._replace(low=low, high=high), new_idx


def _compress_pairs(level: Symbols, round_idx: int) -> tuple[Symbols, np.ndarray]:
    is_left = level.name & np.uint64(1 << round_idx) > 0
    pairs, first, last = _merge_adjacent(level, is_left[:-1] & ~is_left[1:])
    new_idx = np.flatnonzero(last > first)
    pairs.name[new_idx] = hash_pairs(pairs.name[new_idx], level.name[last[new_idx]])
    # An unpaired symbol depends on the neighbour it could have paired with, so extend its context.
    extended_low, extended_high = _context_bounds(level, first, last)
    low = np.where(is_left[first], pairs.low, extended_low)
    high = np.where(is_left[last], extended_high, pairs.high)
    return pairs._replace(low=low, high=high), new_idx


def _merge_adjacent(
    level: Symbols, merge_next: np.ndarray
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """Return merged groups, named after their first symbol, with their first and last indices."""
    boundaries = np.flatnonzero(~np.pad(merge_next, 1))
    first, last = boundaries[:-1], boundaries[1:] - 1
    name, start, stop, low, high = level
    return (
        Symbols(name[first], start[first], stop[last], low[first], high[last]),
        first,
        last,
    )


def _context_bounds(level: Symbols, first: np.ndarray, last: np.ndarray):
    """Return each group's context bounds, extended to include both neighbours.

    A missing neighbour gives an out-of-range bound, so the context fits in no window.
    """
    prev_low = np.pad(level.low, (1, 0), constant_values=-1)
    next_high = np.pad(level.high[1:], (0, 1), constant_values=level.stop[-1] + 1)
    return prev_low[first], next_high[last]


def _block_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    # Each round keeps about 3/4 of the symbols; more rounds would yield symbols too long to fit.
    levels = recompress(words, math.ceil(math.log(window, 4 / 3)))
    symbols = Symbols(*map(np.concatenate, zip(*levels)))
    n_windows = len(words) - window + 1
    first = np.maximum(symbols.high - window, 0)
    last = np.minimum(symbols.low, n_windows - 1)
    valid = np.flatnonzero(first <= last)
    candidates = symbols.take(valid)

    # Prefer anchors long enough to be rare, then shorter contexts, which fit in more windows.
    length_score = np.minimum(
        candidates.stop - candidates.start, min(max(window // 4, 1), 255)
    )
    context_score = 255 - np.minimum(candidates.high - candidates.low, 255)
    score = length_score.astype(np.uint64) << 56 | context_score.astype(np.uint64) << 48
    score |= candidates.name >> 48 << 32 | np.arange(len(valid), dtype=np.uint64)
    best = _max_over_covering_ranges(
        score, first[valid], last[valid], n_windows
    ).astype(np.uint32)
    return candidates.name[best], candidates.start[best]


def _max_over_covering_ranges(
    values: np.ndarray, first: np.ndarray, last: np.ndarray, size: int
):
    """Return, for each position, the maximum value among the inclusive ranges that cover it.

    Uses a reverse sparse table: each range is split into two overlapping power-of-two blocks, and
    each block's maximum is propagated down to its halves.
    """
    exponent = np.frexp(last - first + 1)[1] - 1
    table = np.zeros((exponent.max() + 1, size), values.dtype)
    for start in (first, last + 1 - (1 << exponent)):
        np.maximum.at(table.ravel(), exponent * size + start, values)
    for level in reversed(range(len(table) - 1)):
        parents = table[level + 1]
        children = table[level]
        child_size = 1 << level
        np.maximum(children, parents, out=children)
        np.maximum(
            children[child_size:], parents[:-child_size], out=children[child_size:]
        )
    return table[0]
