"""Convert fitted MLlib gradient-boosted trees into classifiers that score with SQL expressions."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler, VectorIndexerModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from flowsieve.errors import InputError
from flowsieve.models.classifier import Classifier, Node, Tree
from flowsieve.operators.flows import FEATURES
from flowsieve.sources.storage import scratch_path, temporary_tables

_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)
_REQUIRED_STAGES = {StringIndexerModel, VectorAssembler, GBTClassificationModel}


def read_trees(
    spark: SparkSession, fitted: GBTClassificationModel | GBTRegressionModel
) -> list[Tree]:
    """Extract the trees of a fitted model, keeping MLlib's feature and category indices.

    The Python API does not expose tree nodes, so they are read from a saved copy of the model.
    """
    with temporary_tables():
        model_path = scratch_path(spark)
        fitted.save(model_path)
        rows = (
            spark.read.schema(_SAVED_NODES_SCHEMA)
            .parquet(f"{model_path}/data")
            .collect()
        )
    nodes_by_id = {(tree_no, node.id): node for tree_no, node in rows}

    def traverse(
        tree_no: int, node_id: int, node_no: int
    ) -> Iterator[tuple[int, Node]]:
        _, value, left, right, (feature_no, split_values, n_categories) = nodes_by_id[
            tree_no, node_id
        ]
        if left < 0:
            yield node_no, Node(value)
            return
        if n_categories < 0:
            yield node_no, Node(value, feature_no, threshold=split_values[0])
        else:
            yield node_no, Node(value, feature_no, left_categories=tuple(split_values))
        yield from traverse(tree_no, left, 2 * node_no)
        yield from traverse(tree_no, right, 2 * node_no + 1)

    return [
        Tree(i, weight, dict(traverse(i, 0, 1)))
        for i, weight in enumerate(fitted.treeWeights)
    ]


def import_pipeline(spark: SparkSession, path: str) -> Classifier:
    """Convert a saved MLlib pipeline so that an externally trained model needs no retraining.

    The pipeline must index the label, assemble a subset of the five features, optionally index
    categorical features, and end in a GBT classifier. Unseen categories go right at every split.
    """
    loaded_stages = PipelineModel.load(path).stages
    stages = {type(stage): stage for stage in loaded_stages}
    if (
        len(stages) < len(loaded_stages)
        or stages.keys() - {VectorIndexerModel} != _REQUIRED_STAGES
    ):
        raise InputError(
            f"{path} is no pipeline of label indexer, assembler and boosted trees"
        )
    input_cols = stages[VectorAssembler].getInputCols()
    if unknown := [name for name in input_cols if name not in FEATURES]:
        raise InputError(
            f"{path} uses columns that are no flow features: {', '.join(unknown)}"
        )
    indexer_maps = (
        stages[VectorIndexerModel].categoryMaps if VectorIndexerModel in stages else {}
    )
    category_maps = {
        input_cols[feature_idx]: tuple(sorted(index_by_value, key=index_by_value.get))
        for feature_idx, index_by_value in indexer_maps.items()
    }

    def remap_split(node: Node) -> Node:
        name = input_cols[node.feature_no]
        node = replace(node, feature_no=FEATURES.index(name))
        if node.left_categories is None:
            return node
        indexed_categories = enumerate(category_maps[name])
        left = tuple(
            value
            for index, value in indexed_categories
            if index in node.left_categories
        )
        return replace(node, left_categories=left)

    trees = read_trees(spark, stages[GBTClassificationModel])
    labels = tuple(stages[StringIndexerModel].labels)
    return Classifier(
        labels, tuple(tree.with_splits(remap_split) for tree in trees), category_maps
    )
