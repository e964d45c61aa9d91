"""Train the attack classifier with MLlib's gradient-boosted trees.

Trees can only separate flows that fall into different bins of some feature. Flows are therefore
binned and pre-aggregated once into cells, one row per combination of bins and label, and MLlib
trains on the cells weighted by their counts. The bins bound the number of cells, and so the cost
of the fifty or more boosting passes, regardless of traffic volume.
"""

import math
import sys
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowsieve.errors import EmptyInputError
from flowsieve.models.classifier import Classifier, Node, Tree
from flowsieve.models.mllib_models import read_trees
from flowsieve.operators.flows import FEATURES
from flowsieve.operators.indexing import (
    MAX_CATEGORIES,
    category_order,
    count_labels,
    label_order,
)
from flowsieve.operators.quantiles import SKETCH_ACCURACY, for_sketching
from flowsieve.sources.storage import materialize_with_metrics

# Default boosting hyperparameters.
ROUNDS = 10
STEP_SIZE = 0.1
MAX_DEPTH = 5
MAX_BINS = 32
SEED = 42

CELLS_PER_TASK = 10_000
MAX_SMALL_TASKS = 32
MAX_CELLS_PER_TASK = 500_000
MAX_PARALLEL_FITS = 8

# Compute more quantiles than there are bins so that ties do not waste bins.
_QUANTILES = [k / (8 * MAX_BINS) for k in range(1, 8 * MAX_BINS)]
_BIN_COLUMNS = [f"{name}_bin" for name in FEATURES]


@dataclass(frozen=True)
class FeatureBins:
    """Inclusive upper edges of a feature's bins. Categorical features have one bin per value."""

    edges: tuple[float, ...]
    categories: tuple[float, ...] | None = None

    @classmethod
    def of_values(cls, values: Iterable[float]) -> "FeatureBins":
        """Create one bin per value of a low-cardinality feature, with edges at the midpoints."""
        values = sorted(values)
        edges = []
        for low, high in zip(values, values[1:]):
            midpoint = low / 2 + high / 2
            edges.append(midpoint if low <= midpoint < high else low)
        return cls(
            _to_finite_edges(edges),
            tuple(values) if len(values) <= MAX_CATEGORIES else None,
        )

    @classmethod
    def of_quantiles(cls, quantiles: Sequence[float]) -> "FeatureBins":
        """Create bins from the quantiles, using the smallest stride that fits in `MAX_BINS`."""
        stride = 1
        while len(edges := set(quantiles[stride - 1 :: stride])) >= MAX_BINS:
            stride += 1
        return cls(_to_finite_edges(edges))

    def splits(self) -> list[float]:
        """Return the edges as `Bucketizer` splits: inclusive lower bounds, at least two bins."""
        lower_bounds = [math.nextafter(edge, math.inf) for edge in self.edges]
        return [-math.inf, *(lower_bounds or [0.0]), math.inf]

    def attribute(self) -> dict:
        """Return the MLlib column metadata that marks the feature as nominal or numeric."""
        if self.categories and self.edges:
            return {"ml_attr": {"type": "nominal", "num_vals": len(self.categories)}}
        return {"ml_attr": {"type": "numeric"}}


@dataclass(frozen=True)
class TrainingSet:
    """Binned, pre-aggregated flows that can be reused to fit multiple models."""

    labels: tuple[str, ...]
    bins: tuple[FeatureBins, ...]
    cells: DataFrame

    @classmethod
    def build(
        cls,
        flows: DataFrame,
        labels: Sequence[str],
        sketches: Sequence[Row] | None = None,
    ) -> "TrainingSet":
        """Build a training set from flows with the given labels, which become classes 0 and 1.

        To save a pass, supply `sketches` from `sketch_features`. They may use any grouping, but
        must cover exactly these flows.
        """
        flows = flows.filter(F.col("label_name").isin(*labels))
        bins = _find_bins(flows, sketches or sketch_features(flows))
        bucketizer = Bucketizer(
            splitsArray=[feature_bins.splits() for feature_bins in bins],
            inputCols=list(FEATURES),
            outputCols=_BIN_COLUMNS,
        )
        label = (F.col("label_name") != labels[0]).cast("double").alias("label")
        cell_counts = bucketizer.transform(flows).groupBy(*_BIN_COLUMNS, label).count()
        cells, metrics = materialize_with_metrics(
            cell_counts, {"n_cells": F.count("*")}
        )
        # Deterministic partitioning and row order make the fit reproducible.
        cells = cells.repartition(_choose_task_count(metrics["n_cells"]), *_BIN_COLUMNS)
        cells = cells.sortWithinPartitions(*_BIN_COLUMNS, "label")
        for name, feature_bins in zip(_BIN_COLUMNS, bins):
            cells = cells.withMetadata(name, feature_bins.attribute())
        assembler = VectorAssembler(inputCols=_BIN_COLUMNS, outputCol="features")
        return cls(tuple(labels), bins, assembler.transform(cells))

    def fit(
        self,
        rounds: int = ROUNDS,
        max_depth: int = MAX_DEPTH,
        step_size: float = STEP_SIZE,
    ) -> Classifier:
        """Fit boosted trees with logistic loss and return a model that scores unbinned features."""
        trees = self._grow(
            GBTClassifier(maxIter=rounds, stepSize=step_size), self.cells, max_depth
        )
        category_maps = {
            name: category_order(feature_bins.categories)
            for name, feature_bins in zip(FEATURES, self.bins)
            if feature_bins.categories
        }
        return Classifier(self.labels, trees, category_maps)

    def resume(
        self,
        model: Classifier,
        rounds: int,
        max_depth: int = MAX_DEPTH,
        step_size: float = STEP_SIZE,
    ) -> Classifier:
        """Continue boosting a model fitted on this training set until it has `rounds` trees.

        MLlib has no warm start, so each additional tree is fitted separately to the target that a
        longer run would use: the negative gradient of the current loss.
        """
        sign = 2 * F.col("label") - 1
        binned = self.cells.withColumnsRenamed(dict(zip(_BIN_COLUMNS, FEATURES)))
        for tree_no in range(len(model.trees), rounds):
            binned_trees = tuple(
                tree.with_splits(self._on_bins) for tree in model.trees
            )
            margin = replace(model, trees=binned_trees).margin()
            residuals = binned.withColumn(
                "label", 4 * sign / (1 + F.exp(2 * sign * margin))
            )
            (new_tree,) = self._grow(GBTRegressor(maxIter=1), residuals, max_depth)
            model = replace(
                model, trees=(*model.trees, Tree(tree_no, step_size, new_tree.nodes))
            )
        return model

    def _grow(
        self, estimator: GBTClassifier | GBTRegressor, cells: DataFrame, max_depth: int
    ) -> tuple[Tree, ...]:
        """Fit trees on the weighted cells and convert their splits to unbinned feature values."""
        estimator.setParams(
            weightCol="count", maxDepth=max_depth, maxBins=MAX_BINS, seed=SEED
        )
        binned_trees = read_trees(cells.sparkSession, estimator.fit(cells))
        return tuple(tree.with_splits(self._on_values) for tree in binned_trees)

    def _on_bins(self, split: Node) -> Node:
        """Convert a split on feature values to the equivalent split on bin indices."""
        bins = self.bins[split.feature_no]
        if split.left_categories is None:
            return replace(split, threshold=float(bins.edges.index(split.threshold)))
        left = tuple(
            float(bins.categories.index(value)) for value in split.left_categories
        )
        return replace(split, left_categories=left)

    def _on_values(self, split: Node) -> Node:
        """Convert a split on bin indices to the equivalent split on feature values."""
        bins = self.bins[split.feature_no]
        if split.left_categories is None:
            return replace(split, threshold=bins.edges[int(split.threshold)])
        left = tuple(bins.categories[int(bin_no)] for bin_no in split.left_categories)
        return replace(split, left_categories=left)


def fit_classifier(
    flows: DataFrame,
    rounds: int = ROUNDS,
    max_depth: int = MAX_DEPTH,
    step_size: float = STEP_SIZE,
) -> Classifier:
    """Fit a classifier on training flows. Classes 0 and 1 are the top two labels by frequency."""
    labels = [
        row.label_name for row in count_labels(flows).orderBy(*label_order()).take(2)
    ]
    if not labels:
        raise EmptyInputError("There is no labelled flow with five numeric features")
    return TrainingSet.build(flows, labels).fit(rounds, max_depth, step_size)


def fit_in_parallel(spark: SparkSession, fit: Callable, cases: Iterable) -> list:
    """Run `fit` for each case concurrently, since a single boosting run leaves most cores idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), case) for case in cases
        ]
        return [future.result() for future in futures]


def sketch_features(flows: DataFrame, *by: str) -> list[Row]:
    """Return `n_rows` and each feature's approximate quantiles and distinct count per group.

    Results are collected to the driver, so the number of groups should be small.
    """
    sketches = (
        F.struct(
            F.percentile_approx(name, _QUANTILES, SKETCH_ACCURACY).alias("quantiles"),
            F.approx_count_distinct(name, 0.1).alias("n_values"),
        ).alias(name)
        for name in FEATURES
    )
    groups = (
        for_sketching(flows).groupBy(*by).agg(F.count("*").alias("n_rows"), *sketches)
    )
    return groups.filter(F.col("n_rows") > 0).collect()


def _choose_task_count(n_cells: int) -> int:
    """Choose the number of tasks for one pass over the cells.

    A fit runs hundreds of stages, and every task sends a few kilobytes to the driver regardless of
    its input size. Beyond a few dozen tasks, partitions therefore grow before more are added.
    """
    n_small_tasks = min(math.ceil(n_cells / CELLS_PER_TASK), MAX_SMALL_TASKS)
    return max(n_small_tasks, math.ceil(n_cells / MAX_CELLS_PER_TASK))


def _find_bins(flows: DataFrame, sketches: Sequence[Row]) -> tuple[FeatureBins, ...]:
    if not sketches:
        raise EmptyInputError("There is no flow to train on")
    # Collect distinct values only for features that have low cardinality in every sketch.
    agg_exprs = [
        F.collect_set(name).alias(name)
        for name in FEATURES
        if all(sketch[name].n_values <= 2 * MAX_BINS for sketch in sketches)
    ]
    collected = flows.agg(*agg_exprs).first().asDict() if agg_exprs else {}
    low_cardinality = {
        name: set(values)
        for name, values in collected.items()
        if len(set(values)) <= MAX_BINS
    }
    return tuple(
        (
            FeatureBins.of_values(low_cardinality[name])
            if name in low_cardinality
            else FeatureBins.of_quantiles(_merge_quantiles(sketches, name))
        )
        for name in FEATURES
    )


def _merge_quantiles(sketches: Sequence[Row], feature: str) -> list[float]:
    """Merge a feature's per-group quantiles, weighting each group by its row count."""
    values = np.concatenate([sketch[feature].quantiles for sketch in sketches])
    weights = np.repeat([sketch.n_rows for sketch in sketches], len(_QUANTILES))
    return np.quantile(
        values, _QUANTILES, weights=weights, method="inverted_cdf"
    ).tolist()


def _to_finite_edges(edges: Iterable[float]) -> tuple[float, ...]:
    """Return equivalent finite bin edges, so that saved thresholds are also finite."""
    max_float = sys.float_info.max
    return tuple(sorted({max(edge, -max_float) for edge in edges if edge < max_float}))
