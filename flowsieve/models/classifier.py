"""The attack classifier: boosted trees over the five flow features, scored as SQL expressions.

Each tree compiles to a nested `if`, so scoring requires no Python UDFs, joins or shuffles.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.errors import InputError
from flowsieve.functions.numbers import rounded, sql_double
from flowsieve.operators.flows import ATTACK_LABEL, FEATURES
from flowsieve.operators.projection import compute_once


@dataclass(frozen=True)
class Node:
    """A leaf or split node. Values up to `threshold` or in `left_categories` go left."""

    value: float
    feature_no: int | None = None
    threshold: float | None = None
    left_categories: tuple[float, ...] | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature_no is None

    def goes_left_sql(self) -> str:
        """Return the SQL predicate that routes a flow to the left child."""
        feature = FEATURES[self.feature_no]
        if self.left_categories is None:
            return f"{feature} <= {sql_double(self.threshold)}"
        return f"{feature} IN ({', '.join(map(sql_double, self.left_categories))})"


@dataclass(frozen=True)
class Tree:
    """The tree for one boosting round. The root is node 1; node k has children 2k and 2k + 1."""

    tree_no: int
    weight: float
    nodes: Mapping[int, Node]

    def leaf_nos(self) -> list[int]:
        return sorted(node_no for node_no, node in self.nodes.items() if node.is_leaf)

    def with_splits(self, transform: Callable[[Node], Node]) -> "Tree":
        """Return a copy of the tree with `transform` applied to each split node."""
        nodes = {
            i: node if node.is_leaf else transform(node)
            for i, node in self.nodes.items()
        }
        return replace(self, nodes=nodes)

    def to_sql(self, leaf_sql: Callable[["Tree", int], str], node_no: int = 1) -> str:
        """Compile the tree to a SQL expression, rendering each leaf with `leaf_sql`."""
        node = self.nodes[node_no]
        if node.is_leaf:
            return leaf_sql(self, node_no)
        left, right = (
            self.to_sql(leaf_sql, child) for child in (2 * node_no, 2 * node_no + 1)
        )
        return f"if({node.goes_left_sql()}, {left}, {right})"

    def output_sql(self, node_no: int) -> str:
        """Return a leaf's weighted contribution to the margin as a SQL literal."""
        return sql_double(self.weight * self.nodes[node_no].value)

    def credits(self, node_no: int) -> Iterator[tuple[int, float]]:
        """Yield the feature index and change in output for each split on the path to a node."""
        while node_no > 1:
            parent = self.nodes[node_no // 2]
            yield parent.feature_no, self.weight * (
                self.nodes[node_no].value - parent.value
            )
            node_no //= 2


@dataclass(frozen=True)
class Classifier:
    """A binary classifier that predicts its second label for a positive margin, else its first.

    Its expressions read the five feature columns, which must already be numeric.
    """

    labels: tuple[str, ...]
    trees: tuple[Tree, ...]
    category_maps: Mapping[str, tuple[float, ...]] = field(default_factory=dict)
    attack_label: str = ATTACK_LABEL
    model_id: int | None = field(default=None, compare=False)
    saved_at: datetime | None = field(default=None, compare=False)

    @property
    def attack_class(self) -> int | None:
        """The class index of the attack label, which depends on label frequency in training."""
        return (
            self.labels.index(self.attack_label)
            if self.attack_label in self.labels
            else None
        )

    @property
    def attack_sign(self) -> int:
        """The sign that orients a margin so that positive values indicate an attack."""
        return -1 if self.attack_class == 0 else 1

    def alerting_on(self, label: str) -> "Classifier":
        """Return a copy of the model that treats `label` as the attack label."""
        if label not in self.labels:
            raise InputError(
                f"The model knows {' and '.join(self.labels)}, but not {label}"
            )
        return replace(self, attack_label=label)

    def was_saved_by(self, timestamp: Column) -> Column:
        """Return whether the model was saved at or before `timestamp`."""
        return timestamp >= F.lit(self.saved_at.isoformat()).cast("timestamp_ntz")

    def first_rounds(self, n_rounds: int) -> "Classifier":
        """Return the model truncated to its first `n_rounds` boosting rounds."""
        return replace(self, trees=self.trees[:n_rounds])

    def classify(self, flows: DataFrame) -> DataFrame:
        """Add `margin`, `prediction`, `predicted_label`, `attack_probability` and `is_alert`.

        Flows with a missing feature get nulls and never alert. Supports batch and streaming input.
        """
        scored = compute_once(flows, {"margin": self.margin()})
        return scored.withColumns(self.verdict_at(F.col("margin")))

    def explain(self, flows: DataFrame) -> DataFrame:
        """Add `base_value` and a `<feature>_effect` for each feature to scorable flows.

        Each split on the decision path attributes the change in tree output to its feature.
        Positive values indicate an attack, and the six columns sum to the attack-oriented margin.
        """
        terms = {
            "base_value": F.lit(
                sum(tree.weight * tree.nodes[1].value for tree in self.trees)
            )
        }
        terms |= {
            f"{name}_effect": F.col("_effects")[i] for i, name in enumerate(FEATURES)
        }
        return (
            compute_once(flows, {"_effects": self._effects()})
            .withColumns(
                {name: rounded(term * self.attack_sign) for name, term in terms.items()}
            )
            .drop("_effects")
        )

    def verdict_at(self, margin: Column) -> dict[str, Column]:
        """Return the prediction columns derived from a margin."""
        return {
            "prediction": predicted_class(margin).cast("double"),
            "predicted_label": F.get(F.lit(list(self.labels)), predicted_class(margin)),
            "attack_probability": self.attack_probability(margin),
            "is_alert": self.alerts_at(margin),
        }

    def margin(self) -> Column:
        """Return the sum of the trees' weighted leaf values, or null if a feature is missing."""
        return rounded(_if_scorable(_sum_sql(self._each_tree(Tree.output_sql))))

    def leaves(self) -> Column:
        """Return the node number of the leaf reached in each tree."""
        return _if_scorable(
            _array_sql(self._each_tree(lambda _, node_no: str(node_no)))
        )

    def outputs_at(self, leaves: Column) -> Column:
        """Return each tree's margin contribution. `leaves` may include later boosting rounds."""
        leaf_maps = (
            f"map({', '.join(f'{leaf}, {tree.output_sql(leaf)}' for leaf in tree.leaf_nos())})"
            for tree in self.trees
        )
        outputs = F.expr(_array_sql(leaf_maps)).cast("array<map<int, double>>")
        return F.transform(
            outputs, lambda leaf_map, tree_idx: leaf_map[leaves[tree_idx]]
        )

    def sign_of(self, label: Column) -> Column:
        """Encode the model's first label as -1, its second as 1, and any other as null."""
        return F.when(label == self.labels[0], -1).when(label == self.labels[-1], 1)

    def alerts_at(self, margin: Column) -> Column:
        """Return whether the margin predicts an attack; false for a null margin."""
        if self.attack_class is None:
            return F.lit(False)
        return predicted_class(margin).eqNullSafe(self.attack_class)

    def attack_probability(self, margin: Column) -> Column:
        """Convert a margin to an attack probability; 0 if the model has no attack class."""
        if self.attack_class is None:
            return F.when(margin.isNotNull(), 0.0)
        positive_prob = 1 / (1 + F.exp(-2 * margin))
        return positive_prob if self.attack_class == 1 else 1 - positive_prob

    def _effects(self) -> Column:
        def contributions_sql(tree: Tree, node_no: int) -> str:
            totals = [0.0] * len(FEATURES)
            for feature_no, delta in tree.credits(node_no):
                totals[feature_no] += delta
            return _array_sql(map(sql_double, totals))

        return F.aggregate(
            F.expr(_array_sql(self._each_tree(contributions_sql))),
            F.array_repeat(F.lit(0.0), len(FEATURES)),
            lambda acc, contributions: F.zip_with(
                acc, contributions, lambda a, b: a + b
            ),
        )

    def _each_tree(self, leaf_sql: Callable[[Tree, int], str]) -> list[str]:
        return [tree.to_sql(leaf_sql) for tree in self.trees]


def predicted_class(margin: Column) -> Column:
    """Return 1 for a positive margin, else 0."""
    return (margin > 0).cast("int")


def classify_with_each(flows: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    """Score flows with all models in a single pass, returning one row per scorable flow and model.

    Adds the prediction columns, `model_id` and `attack_margin`, which is the margin oriented so
    that positive values indicate an attack.
    """
    scored = compute_once(
        flows, {f"_margin_{i}": m.margin() for i, m in enumerate(models)}
    )
    predictions = (
        _prediction_struct(model, F.col(f"_margin_{i}"))
        for i, model in enumerate(models)
    )
    return scored.select(*flows.columns, F.inline(F.array(*predictions)))


def classify_as_of(
    flows: DataFrame, models: Sequence[Classifier], timestamp: Column
) -> DataFrame:
    """Like `classify_with_each`, but use only the latest model as of each flow's timestamp.

    `models` must be sorted oldest first. Flows that predate every model get nulls.
    """

    def active_model_expr(build_expr: Callable[[Classifier], Column]) -> Column:
        expr = F.lit(None)
        for model in models:
            expr = F.when(model.was_saved_by(timestamp), build_expr(model)).otherwise(
                expr
            )
        return expr

    scored = compute_once(flows, {"margin": active_model_expr(Classifier.margin)})
    prediction = active_model_expr(
        lambda model: _prediction_struct(model, F.col("margin"))
    )
    return scored.select(*flows.columns, F.inline(F.array(prediction)))


def _if_scorable(trees_sql: str) -> Column:
    """Evaluate `trees_sql` if all five features are non-null, otherwise return null.

    Whole-stage code generation would put hundreds of branches into one method, which is too
    large for the JVM to optimise. `forall` disables it for the enclosing operator, so Spark
    compiles the trees into many small methods, which run several times faster.
    """
    return F.expr(
        f"if(forall({_array_sql(FEATURES)}, x -> x IS NOT NULL), {trees_sql}, NULL)"
    )


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def _sum_sql(terms: Sequence[str]) -> str:
    """Build a balanced sum to keep the expression tree shallow even for large ensembles."""
    mid = len(terms) // 2
    return f"({_sum_sql(terms[:mid])} + {_sum_sql(terms[mid:])})" if mid else terms[0]


def _prediction_struct(model: Classifier, margin: Column) -> Column:
    return F.struct(
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        (margin * model.attack_sign).alias("attack_margin"),
        *(value.alias(name) for name, value in model.verdict_at(margin).items()),
    )
