"""Classifier persistence, backed by the `saved_models` and `model_trees` tables in one directory.

The most recently saved model is the active one. Earlier models are retained for model comparison
and alert history backfills.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, date, datetime, time
from itertools import chain, pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowsieve.errors import EmptyInputError
from flowsieve.models.classifier import Classifier, Node, Tree
from flowsieve.sources import filesystem
from flowsieve.sources.storage import create_small_table, union_tables
from flowsieve.sources.tables import SCHEMAS, read_table, table_path

# Trees are compiled into a job's code, so models are scored in groups of at most this many trees.
MAX_TREES = 200


def load_classifier(spark: SparkSession, folder: str) -> Classifier:
    """Load the most recently saved model, breaking ties by highest `model_id`."""
    models = read_table(spark, folder, "saved_models")
    latest = models.orderBy(F.desc("saved_at"), F.desc("model_id")).take(1)
    if not latest:
        raise EmptyInputError(f"No classifier has been saved in {folder}")
    return _load_classifiers(spark, folder, latest)[0]


def load_classifier_groups(
    spark: SparkSession, folder: str, dates: Sequence[date] | None = None
) -> Iterator[list[Classifier]]:
    """Yield saved models in groups, oldest first. A model exceeding `MAX_TREES` gets its own group.

    If `dates` is given, load only the models that were active at some point on those dates.
    """
    tree_counts = read_table(spark, folder, "model_trees").groupBy("model_id").count()
    saved_models = read_table(spark, folder, "saved_models").join(
        tree_counts, "model_id"
    )
    sorted_models = saved_models.orderBy("saved_at", "model_id").toLocalIterator()
    group = []
    for model, next_model in pairwise(chain(sorted_models, [None])):
        if dates is None or any(_is_active_on(model, next_model, day) for day in dates):
            if group and sum(row["count"] for row in (*group, model)) > MAX_TREES:
                yield _load_classifiers(spark, folder, group)
                group = []
            group.append(model)
    if group:
        yield _load_classifiers(spark, folder, group)


def map_saved_models(
    spark: SparkSession, folder: str, compute: Callable[[list[Classifier]], DataFrame]
) -> DataFrame:
    """Apply `compute` to all saved models, one group at a time, and union the results."""
    results = union_tables(map(compute, load_classifier_groups(spark, folder)))
    if results is None:
        raise EmptyInputError(f"No classifier has been saved in {folder}")
    return results


def save_classifier(spark: SparkSession, model: Classifier, folder: str) -> None:
    """Save a model with its label order and category maps, making it the active model.

    The trees are written first and the `saved_models` row that commits them last, so a monitor
    starting concurrently loads either the previous model or the complete new one.
    """
    max_tree_id, max_model_id = _read_column_maxima(
        spark, folder, "model_trees", "tree_id", "model_id"
    )
    (max_saved_at,) = _read_column_maxima(spark, folder, "saved_models", "saved_at")
    model_id = (max_model_id or 0) + 1
    saved_at = max(datetime.now(UTC).replace(tzinfo=None), max_saved_at or datetime.min)
    tree_rows = [
        (tree_id, model_id, tree.tree_no, tree.weight, _tree_to_rows(tree))
        for tree_id, tree in enumerate(model.trees, start=(max_tree_id or 0) + 1)
    ]
    model_rows = [(model_id, saved_at, model.labels, list(model.category_maps.items()))]
    for table_name, rows in (("model_trees", tree_rows), ("saved_models", model_rows)):
        table = create_small_table(spark, rows, SCHEMAS[table_name])
        table.coalesce(1).write.mode("append").parquet(table_path(folder, table_name))


def _is_active_on(model: Row, next_model: Row | None, day: date) -> bool:
    replaced_at = next_model.saved_at if next_model else datetime.max
    return (
        model.saved_at.date() <= day and datetime.combine(day, time.min) < replaced_at
    )


def _load_classifiers(
    spark: SparkSession, folder: str, models: list[Row]
) -> list[Classifier]:
    model_filter = F.col("model_id").isin([model.model_id for model in models])
    tree_rows = read_table(spark, folder, "model_trees").filter(model_filter).collect()
    trees_by_model = defaultdict(list)
    for row in sorted(tree_rows, key=lambda row: (row.tree_no, row.tree_id)):
        nodes = {node.node_no: _row_to_node(node) for node in row.nodes}
        trees_by_model[row.model_id].append(Tree(row.tree_no, row.tree_weight, nodes))
    return [
        Classifier(
            labels=tuple(model.label_names),
            trees=tuple(trees_by_model[model.model_id]),
            category_maps={
                name: tuple(v) for name, v in (model.category_maps or {}).items()
            },
            model_id=model.model_id,
            saved_at=model.saved_at,
        )
        for model in models
    ]


def _row_to_node(row: Row) -> Node:
    categories = None if row.left_categories is None else tuple(row.left_categories)
    return Node(row.node_value, row.feature_no, row.threshold, categories)


def _tree_to_rows(tree: Tree) -> list[tuple]:
    return [
        (node_no, node.feature_no, node.threshold, node.value, node.left_categories)
        for node_no, node in sorted(tree.nodes.items())
    ]


def _read_column_maxima(
    spark: SparkSession, folder: str, table: str, *columns: str
) -> tuple:
    if not filesystem.exists(spark, table_path(folder, table)):
        return (None,) * len(columns)
    return tuple(read_table(spark, folder, table).agg(*map(F.max, columns)).first())
