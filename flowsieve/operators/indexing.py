"""Label indexing, categorical feature indexing and fold assignment for training."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.operators.flows import FEATURES
from flowsieve.operators.lookup import Lookup
from flowsieve.operators.ordering import with_rank

MAX_CATEGORIES = 4


def count_labels(flows: DataFrame) -> DataFrame:
    """Return the row count of each label as `n_rows`."""
    return flows.groupBy("label_name").agg(F.count("*").alias("n_rows"))


def label_order() -> list[Column]:
    """Return the sort order for label indexing: descending frequency, then label name."""
    return [F.desc("n_rows"), F.asc("label_name")]


def number_labels(flows: DataFrame) -> DataFrame:
    """Return each label with its row count and `label_index`, starting at 0.0."""
    ranked = with_rank(count_labels(flows), label_order())
    return ranked.withColumn("label_index", (F.col("rank") - 1).cast("double")).drop(
        "rank"
    )


def category_order(values: Iterable[float]) -> tuple[float, ...]:
    """Sort categories into index order, with 0 first to preserve vector sparsity."""
    return tuple(sorted(values, key=lambda value: (value != 0, value)))


def assemble_features(flows: DataFrame) -> DataFrame:
    """Add `features`, an array of the five features in the order the classifier expects."""
    return flows.withColumn("features", F.array(*FEATURES))


def index_categorical_features(
    flows: DataFrame, by: str, row_id: str, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Add `indexed_features` and `n_categorical`, indexing each `by` group independently.

    Values of low-cardinality features are replaced by their index in `category_order`. The flows
    are scanned three times, but never shuffled as long as the group lookups can be broadcast.
    """
    # Equal values hash to the same bit, so the bit count is a lower bound on cardinality.
    bits = {
        name: F.expr(f"shiftleft(1L, int(pmod(xxhash64({name}), 64)))")
        for name in FEATURES
    }
    candidate_flags = [
        F.bit_count(F.bit_or(bits[name])) <= max_categories for name in FEATURES
    ]
    candidate_lookup = Lookup.build(
        flows.groupBy(by).agg(
            F.count("*").alias("n_rows"), F.array(*candidate_flags).alias("open")
        ),
        [by],
        "n_rows",
    )
    value_sets = (
        F.collect_set(F.when(F.col("open")[i], F.col(name) + 0.0))
        for i, name in enumerate(FEATURES)
    )
    categories = (
        candidate_lookup.attach(flows, [row_id])
        .filter(F.array_contains("open", True))
        .groupBy(by, "n_rows")
        .agg(F.array(*value_sets).alias("categories"))
    )

    def sort_values(values: Column) -> Column:
        zero = F.array_intersect(values, F.array(F.lit(0.0)))
        is_categorical = F.size(values).between(1, max_categories)
        return F.when(is_categorical, F.array_union(zero, F.sort_array(values)))

    def encode_value(value: Column, feature_index: Column) -> Column:
        category_index = F.array_position(F.col("categories")[feature_index], value) - 1
        return F.coalesce(category_index.cast("double"), value)

    category_lookup = Lookup.build(
        categories.withColumn("categories", F.transform("categories", sort_values)),
        [by],
        "n_rows",
    )
    return category_lookup.attach(flows, [row_id], "left").select(
        *flows.columns,
        F.transform(F.array(*FEATURES), encode_value).alias("indexed_features"),
        F.coalesce(F.array_size(F.array_compact("categories")), F.lit(0)).alias(
            "n_categorical"
        ),
    )


def with_file_folds(flows: DataFrame, n_folds: int) -> DataFrame:
    """Add `fold`, assigning files round-robin in name order so no capture spans two folds."""
    files = with_rank(flows.groupBy("file_name").count(), ["file_name"])
    folds = files.select(
        "file_name", "count", ((F.col("rank") - 1) % n_folds).alias("fold")
    )
    lookup = Lookup.build(folds, ["file_name"], "count")
    return lookup.attach(flows, ["flow_id"]).select(
        *flows.columns, F.col("fold").cast("int")
    )
