"""Isolation forests on Spark, fitted on a whole table or per group.

Training uses at most n_trees x sample_size rows, regardless of input size. The input is therefore
downsampled by hash to a training pool of about that size, from which tasks fit the trees. Every
row is then scored. All randomness derives from hashes and a seed, so scores are deterministic
regardless of row order, partitioning or task retries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from flowsieve.functions.names import column
from flowsieve.functions.numbers import rounded, uniform_hash
from flowsieve.models import isolation_trees
from flowsieve.models.isolation_trees import Nodes
from flowsieve.operators.lookup import Lookup
from flowsieve.operators.partitioning import (
    map_groups_in_batches,
    get_shuffle_partitions,
)
from flowsieve.sources.storage import materialize_with_metrics

OUTLIER = -1
NODE_SCHEMA = (
    "tree_no int, node_no int, feature string, threshold double, n_rows bigint"
)

TREES_PER_TASK = 25
# Maximum number of tasks that contribute candidate rows to the training pool.
MAX_POOL_TASKS = 4096

# Upper and lower bounds on the target slice size for per-group scoring.
ROWS_PER_SLICE = 100_000
MIN_ROWS_PER_SLICE = 10_000


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters: number of trees, sample size per tree and random seed."""

    n_trees: int = 100
    sample_size: int = 256
    seed: int = 42

    @property
    def pool_size(self) -> int:
        """The expected size of the training pool, with headroom for sampling variance."""
        return max(self.n_trees * self.sample_size, 4 * self.sample_size, 1024)


DEFAULT_FOREST = ForestSettings()


def with_anomaly_score(scored: DataFrame) -> DataFrame:
    """Add `anomaly_score`: -1 if `isolation_score` exceeds 0.5, else 1. Nulls propagate."""
    score = rounded(F.col("isolation_score"))
    return scored.withColumn("anomaly_score", 1 - 2 * (score > 0.5).cast("int"))


def is_anomaly() -> Column:
    """Return whether a scored row is an outlier."""
    return F.col("anomaly_score") == OUTLIER


@dataclass(frozen=True)
class Forest:
    """A fitted forest that can be sent to executors. Its size is bounded by the settings alone."""

    features: tuple[str, ...]
    nodes: Nodes | None

    @classmethod
    def from_nodes(cls, nodes: DataFrame, features: Sequence[str]) -> "Forest":
        """Load a forest from a node table. If the table is empty, all scores are null."""
        feature_no = F.array_position(F.lit(list(features)), F.col("feature")) - 1
        table = nodes.select(
            "tree_no",
            "node_no",
            F.coalesce(feature_no, F.lit(0)),
            F.coalesce("threshold", F.lit(np.inf)),
            "n_rows",
        ).toArrow()
        node_arrays = Nodes(*(values.to_numpy() for values in table.columns))
        return cls(tuple(features), node_arrays.in_order() if len(table) else None)

    def score_of(self, *feature_cols: Column) -> Column:
        """Return the isolation score for the feature columns, or null if any is not finite."""
        if self.nodes is None:
            return F.lit(None).cast("double")
        nodes = self.nodes

        @F.arrow_udf("double")
        def isolation_score(*columns: pa.Array) -> pa.Array:
            scores = isolation_trees.score(nodes, np.column_stack(columns))
            return pa.array(scores, from_pandas=True)

        return _call_udf_once(isolation_score, feature_cols)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `isolation_score` and `anomaly_score` without a shuffle. Supports streaming input."""
        score = self.score_of(*map(column, self.features))
        return with_anomaly_score(df.withColumn("isolation_score", score))

    def effects(self) -> Column:
        """Return each feature's low- and high-value contributions to log2(2 * score), in pairs."""
        if self.nodes is None:
            return F.lit(None).cast("array<double>")
        nodes = self.nodes

        @F.arrow_udf("array<double>")
        def isolation_effects(*columns: pa.Array) -> pa.Array:
            effects = isolation_trees.attribute(nodes, np.column_stack(columns))
            offsets = np.arange(0, effects.size + 1, 2 * len(columns), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, effects.ravel())

        return _call_udf_once(isolation_effects, list(map(column, self.features)))


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    row_id: str | None,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Fit one forest on rows with finite features and return its node table.

    Each tree's root is node 1. Node k routes values up to its threshold to 2k and all others to
    2k + 1. Without a unique `row_id` as the sampling key, duplicate rows are first aggregated
    into counts, which requires a shuffle.
    """
    if row_id is None:
        return fit_weighted_forest(df, features, F.lit(1), settings=settings)
    # Bottom-k sampling by hash gives a uniform sample in one pass, without counting the rows.
    sort_cols = [
        uniform_hash(settings.seed, row_id).alias("_draw"),
        *map(column, features),
    ]
    candidates = df.select(*sort_cols).coalesce(MAX_POOL_TASKS)
    pool = candidates.orderBy(*map(column, candidates.columns)).limit(
        settings.pool_size
    )
    return _fit_trees(pool, features, F.lit(1), settings)


def fit_weighted_forest(
    df: DataFrame,
    features: Sequence[str],
    weight: Column,
    total_weight: int | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Like `fit_forest`, but each row represents `weight` identical rows.

    The forest depends only on the total weight of each point, not on how it is split over rows.
    """
    feature_cols = list(map(column, features))
    points = df.groupBy(*feature_cols).agg(F.sum(weight).alias("_weight"))
    if total_weight is None:
        points, metrics = materialize_with_metrics(points, {"weight": F.sum("_weight")})
        total_weight = metrics["weight"] or 0
    sample_count = _pool_sample_count(
        feature_cols, F.col("_weight"), F.lit(total_weight), settings
    )
    return _fit_trees(points, features, sample_count, settings)


def with_group_size(
    df: DataFrame,
    by: Sequence[str],
    row_id: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Add the `group_slices` and `group_weight` columns required by `score_groups`."""
    group_sizes = df.groupBy(*by).agg(
        F.count("*").alias("_n_rows"),
        (F.count("*") if weight is None else F.sum(weight)).alias("group_weight"),
    )
    size_lookup = Lookup.build(group_sizes, by, "_n_rows")
    # Slices of half the average partition size keep skewed groups from causing straggler tasks.
    rows_per_partition = size_lookup.n_rows // get_shuffle_partitions(df.sparkSession)
    n_slices = slice_count(
        F.col("_n_rows"), max(rows_per_partition // 2, MIN_ROWS_PER_SLICE)
    )
    return (
        size_lookup.attach(df, row_id)
        .withColumn("group_slices", n_slices)
        .drop("_n_rows")
    )


def slice_count(n_rows: Column, target_rows: float = math.inf) -> Column:
    """Return the number of slices to split a group into, which is always at least one."""
    return F.greatest(F.ceil(n_rows / min(target_rows, ROWS_PER_SLICE)), F.lit(1))


def score_groups(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    row_id: Sequence[str],
    weight: Column | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Score every row with a forest fitted on its group, using a single shuffle.

    `df` must contain `group_slices` and `group_weight`, and `row_id` must be unique within a
    group. Rows with a non-finite feature must have weight 0 and get a null score.

    Large groups are salted into slices across tasks. The group's training pool is replicated to
    each slice, which fits an identical forest. This is faster than joining forests to rows.
    """
    weight = F.lit(1) if weight is None else weight
    n_slices = F.col("group_slices")
    salt = F.pmod(F.xxhash64(*row_id), n_slices)
    target_slices = F.when(
        F.col("_copies") > 0, F.sequence(F.lit(0), n_slices - 1)
    ).otherwise(F.array(salt))
    base_schema = df.drop("group_slices", "group_weight").schema
    base_cols = base_schema.names
    salted = (
        df.withColumn(
            "_copies",
            _pool_sample_count(row_id, weight, F.col("group_weight"), settings),
        )
        .withColumn("_slice", F.explode(target_slices))
        .select(
            *base_cols, "_copies", "_slice", (F.col("_slice") == salt).alias("_is_own")
        )
    )
    n_trees = settings.n_trees
    sample_size = settings.sample_size
    seed = settings.seed

    def score_slices(table: pa.Table, spans: list[slice]) -> pa.Table:
        points = np.column_stack([table[name].to_numpy() for name in features]).astype(
            float
        )
        sample_counts = table["_copies"].to_numpy()
        is_primary = table["_is_own"].to_numpy()
        scores = np.full(len(table), np.nan)
        for span in spans:
            pool = np.repeat(points[span], sample_counts[span], axis=0)
            mask = is_primary[span]
            if len(pool):
                nodes = isolation_trees.build_trees(pool, n_trees, sample_size, [seed])
                scores[span][mask] = isolation_trees.score(nodes, points[span][mask])
        scores = pa.array(scores[is_primary], from_pandas=True)
        return (
            table.select(base_cols)
            .filter(is_primary)
            .append_column("isolation_score", scores)
        )

    schema = StructType([*base_schema, StructField("isolation_score", DoubleType())])
    return with_anomaly_score(
        map_groups_in_batches(salted, [*by, "_slice"], score_slices, schema)
    )


def _pool_sample_count(
    key_cols: Sequence[Column | str],
    weight: Column,
    total_weight: Column,
    settings: ForestSettings,
) -> Column:
    """Return a row's sample count in the pool, proportional to weight with stochastic rounding."""
    rate = settings.pool_size / F.greatest(total_weight, F.lit(settings.pool_size))
    return F.least(
        F.floor(weight * rate + uniform_hash(settings.seed, *key_cols)), weight
    )


def _fit_trees(
    df: DataFrame,
    features: Sequence[str],
    sample_count: Column,
    settings: ForestSettings,
) -> DataFrame:
    n_trees = settings.n_trees
    sample_size = settings.sample_size
    seed = settings.seed
    feature_names = np.array(features, dtype=object)

    def fit_tree_batch(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        first_tree = key[0].as_py()
        points = np.column_stack(
            [pool[name].to_numpy() for name in feature_names]
        ).astype(float)
        nodes = isolation_trees.build_trees(
            np.repeat(points, pool["_copies"].to_numpy(), axis=0),
            min(TREES_PER_TASK, n_trees - first_tree),
            sample_size,
            [seed, first_tree],
        )
        return pa.table(
            {
                "tree_no": pa.array(first_tree + nodes.tree_no, pa.int32()),
                "node_no": pa.array(nodes.node_no, pa.int32()),
                "feature": pa.array(
                    feature_names[nodes.feature], pa.string(), mask=~nodes.is_split
                ),
                "threshold": pa.array(
                    nodes.threshold, pa.float64(), mask=~nodes.is_split
                ),
                "n_rows": pa.array(nodes.n_rows, pa.int64()),
            }
        )

    batch_starts = F.sequence(F.lit(0), F.lit(n_trees - 1), F.lit(TREES_PER_TASK))
    return (
        df.select(*map(column, features), sample_count.alias("_copies"))
        .where(F.col("_copies") > 0)
        .withColumn("_first_tree", F.explode(batch_starts))
        .groupBy("_first_tree")
        .applyInArrow(fit_tree_batch, NODE_SCHEMA)
    )


def _call_udf_once(udf, columns: Sequence[Column]) -> Column:
    """Call a UDF as nondeterministic so Spark does not re-evaluate it in downstream filters."""
    return udf.asNondeterministic()(*(col.cast("double") for col in columns))
