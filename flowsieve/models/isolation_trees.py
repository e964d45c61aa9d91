"""The array arithmetic of an isolation forest (Liu, Ting and Zhou, 2008), as run inside tasks."""

import math
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

EULER_GAMMA = 0.5772156649
ROWS_PER_BLOCK = 128

# Executors get this module with each task, and need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Nodes(NamedTuple):
    """The nodes of all trees, ordered by depth, then by tree, then by node number.

    The roots thus come first, and after them the pairs of children in the order of their parents.
    A leaf has an infinite threshold.
    """

    tree_no: np.ndarray
    node_no: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    n_rows: np.ndarray

    @property
    def depth(self) -> np.ndarray:
        return np.log2(self.node_no).astype(int)

    @property
    def is_split(self) -> np.ndarray:
        return np.isfinite(self.threshold)

    @property
    def n_trees(self) -> int:
        return np.count_nonzero(self.node_no == 1)

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """The positions of all nodes below the roots, and of their parents."""
        return np.arange(self.n_trees, len(self.node_no)), np.flatnonzero(
            self.is_split
        ).repeat(2)

    def in_order(self) -> "Nodes":
        """The nodes sorted as described above, after they were read in any order."""
        order = np.lexsort((self.node_no, self.tree_no, self.depth))
        return Nodes(*(values[order] for values in self))


def build_trees(
    pool: np.ndarray, n_trees: int, sample_size: int, seed: Sequence[int]
) -> Nodes:
    """Grow all trees together, level by level, each on its own sample of the pool's rows."""
    random = np.random.default_rng(seed)
    points, drawn = _unique_rows_with_inverse(pool)
    size = min(sample_size, len(pool))
    if size < len(pool):
        drawn.sort()
        drawn = np.stack(
            [random.choice(drawn, size, replace=False) for _ in range(n_trees)]
        )
    tree_no = np.arange(n_trees)
    node_no = np.ones(n_trees, int)
    # The equal rows of a sample move down their tree as one point with a number of copies.
    entries, copies = np.unique(
        tree_no[:, None] * len(points) + drawn, return_counts=True
    )
    node, point = np.divmod(entries, len(points))
    levels = []
    for _ in range(math.ceil(math.log2(max(size, 2)))):
        feature, threshold = _choose_splits(
            points.T[:, point], node, len(node_no), random
        )
        is_split = np.isfinite(threshold)
        if not is_split.any():
            break
        levels.append((tree_no, node_no, feature, threshold, np.bincount(node, copies)))
        moving = is_split[node]
        node = node[moving]
        point = point[moving]
        copies = copies[moving]
        goes_right = points[point, feature[node]] > threshold[node]
        node = 2 * (np.cumsum(is_split) - 1)[node] + goes_right
        tree_no = tree_no[is_split].repeat(2)
        node_no = (2 * node_no[is_split, None] + [0, 1]).ravel()
    no_split = np.zeros(len(node_no), int), np.full(len(node_no), np.inf)
    levels.append((tree_no, node_no, *no_split, np.bincount(node, copies)))
    nodes = Nodes(*map(np.concatenate, zip(*levels)))
    return nodes._replace(n_rows=nodes.n_rows.astype(int))


def score(nodes: Nodes, points: np.ndarray) -> np.ndarray:
    """The isolation score of each row; NaN for a row with a value that is not finite."""
    remaining = _average_path_length(nodes.n_rows)
    saved = remaining[0] - nodes.depth - remaining
    scores = np.exp2(_mean_over_trees(nodes, saved, points) / (remaining[0] or 1.0) - 1)
    return np.where(np.isfinite(points).all(axis=1), scores, np.nan)


def attribute(nodes: Nodes, points: np.ndarray) -> np.ndarray:
    """Split log2(2 * score) over the features, and over being low or high in each.

    Each move down a tree credits the tested feature with the steps by which it shortens the
    expected path. The result is indexed by row, feature and side (0 low, 1 high).
    """
    remaining = _average_path_length(nodes.n_rows)
    child, parent = nodes.edges()
    credited = child, nodes.feature[parent], nodes.node_no[child] % 2
    saved = np.zeros((len(remaining), points.shape[1], 2))
    for _ in range(nodes.depth[-1]):
        saved[child] = saved[parent]
        saved[credited] += remaining[parent] - 1 - remaining[child]
    return _mean_over_trees(nodes, saved, points) / (remaining[0] or 1.0)


def _choose_splits(
    values: np.ndarray, node: np.ndarray, n_nodes: int, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """For every node whose rows differ, a random varying feature and a uniform threshold."""
    low = np.full((len(values), n_nodes), np.inf)
    high = -low
    for column, lowest, highest in zip(values, low, high):
        np.minimum.at(lowest, node, column)
        np.maximum.at(highest, node, column)
    varies = low < high
    split = np.flatnonzero(varies.any(axis=0))
    chosen = np.where(
        varies[:, split], random.random((len(values), len(split))), -1
    ).argmax(axis=0)
    low = low[chosen, split]
    high = high[chosen, split]
    share = random.random(len(split))
    feature = np.zeros(n_nodes, int)
    threshold = np.full(n_nodes, np.inf)
    feature[split] = chosen
    # Rounding must not put the threshold on the maximum, or the right child would be empty.
    threshold[split] = np.clip(
        low * (1 - share) + high * share, low, np.nextafter(high, low)
    )
    return feature, threshold


def _average_path_length(n_rows: np.ndarray) -> np.ndarray:
    """Splits needed on average to isolate one of n rows.

    It is rounded to a multiple of 2**-40, which makes sums over trees exact in any order.
    """
    n = np.arange(3, n_rows.max() + 1)
    depths = np.concatenate(
        [[0, 0, 1], 2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n]
    )
    return np.ldexp(np.rint(np.ldexp(depths, 40)), -40)[n_rows]


def _mean_over_trees(
    nodes: Nodes, outcome: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Average the outcomes of the leaves that each row reaches. Equal rows are handled once."""
    distinct, point_no = _unique_rows_with_inverse(points)
    # Tables take time to build for each node, and then find leaves three times as fast.
    pays_off = 4 * len(distinct) >= len(outcome)
    find_leaves = (
        _make_bitmask_leaf_finder(nodes, points.shape[1])
        if pays_off
        else _make_traversal_leaf_finder(nodes)
    )
    or_nothing = np.concatenate([outcome, np.zeros_like(outcome[:1])])
    sums = np.empty((len(distinct), *outcome.shape[1:]))
    for start in range(0, len(distinct), ROWS_PER_BLOCK):
        block = slice(start, start + ROWS_PER_BLOCK)
        sums[block] = or_nothing.take(find_leaves(distinct[block]), axis=0).sum(axis=0)
    return sums[point_no] / nodes.n_trees


def _make_traversal_leaf_finder(nodes: Nodes) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives each row's leaves, by moving down all trees a level at a time."""
    roots = np.arange(nodes.n_trees)[:, None]
    max_depth = nodes.depth[-1]
    # A leaf is its own left child, so a row that has reached one stays there.
    left = np.arange(len(nodes.node_no))
    left[nodes.is_split] = np.arange(len(roots), len(left), 2)

    def find_leaves(rows: np.ndarray) -> np.ndarray:
        row_starts = np.arange(0, rows.size, rows.shape[1])
        at = roots
        for _ in range(max_depth):
            tested = rows.take(row_starts + nodes.feature.take(at))
            at = left.take(at) + (tested > nodes.threshold.take(at))
        return at

    return find_leaves


def _make_bitmask_leaf_finder(
    nodes: Nodes, n_features: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Like `_by_walking`, with a look-up per feature (after Lucchese et al., "QuickScorer", 2015).

    Every leaf is one bit in a 64-bit word of its tree. A feature's table tells, for each stretch
    between its thresholds, which leaves admit such a value. Only a row's own leaves admit all its
    values. A word in which no bit is left gives -1.
    """
    child, parent = nodes.edges()
    narrowed = child, nodes.feature[parent], 1 - nodes.node_no[child] % 2
    ranges = np.tile([-np.inf, np.inf], (len(nodes.node_no), n_features, 1))
    for _ in range(nodes.depth[-1]):
        ranges[child] = ranges[parent]
        ranges[narrowed] = nodes.threshold[parent]
    leaves = np.flatnonzero(~nodes.is_split)
    leaves = leaves[np.argsort(nodes.tree_no[leaves])]
    tree_no = nodes.tree_no[leaves]
    bit = (np.arange(len(leaves)) - np.searchsorted(tree_no, tree_no)) % 64
    word = np.cumsum(bit == 0) - 1
    mask = np.uint64(1) << bit.astype(np.uint64)
    leaf_at = np.full((word[-1] + 1, 65), -1)
    leaf_at[word, bit] = leaves
    tables = []
    for feature in range(n_features):
        ends, stretch = np.unique(ranges[leaves, feature].ravel(), return_inverse=True)
        changes = np.zeros((len(ends), len(leaf_at)), np.uint64)
        np.bitwise_xor.at(changes, (stretch, word.repeat(2)), mask.repeat(2))
        tables.append((ends[1:], np.bitwise_xor.accumulate(changes)))

    def find_leaves(rows: np.ndarray) -> np.ndarray:
        admitted = ~np.uint64(0)
        for values, (ends, table) in zip(rows.T, tables):
            admitted &= table.take(np.searchsorted(ends, values), axis=0)
        return leaf_at.take(
            65 * np.arange(len(leaf_at)) + np.bitwise_count(admitted - 1)
        ).T

    return find_leaves


def _unique_rows_with_inverse(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in sorted order, and the position of each given row among them."""
    order = np.lexsort(rows.T)
    ordered = rows[order]
    is_new = np.ones(len(rows), bool)
    is_new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    positions = np.empty(len(rows), int)
    positions[order] = np.cumsum(is_new) - 1
    return ordered[is_new], positions
