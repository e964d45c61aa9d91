"""Evaluate and refit classifiers on labelled flows.

A model cannot distinguish flows that reach the same leaves. Flows are therefore pre-aggregated
by margin or leaf combination, and any sorting or iteration runs on those counts.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.aggregates import total
from flowsieve.functions.numbers import DECIMALS, rounded, softplus
from flowsieve.models.classifier import Classifier, classify_with_each
from flowsieve.operators.flows import is_attack
from flowsieve.operators.ordering import with_running_total
from flowsieve.operators.projection import compute_once
from flowsieve.sources.storage import create_small_table, materialize


def compute_confusion_matrix(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count flows by true label and predicted class."""
    return predictions.groupBy(
        *by, "label_name", "prediction", "predicted_label"
    ).count()


def count_margins(flows: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    """Count attack and non-attack flows by model and margin."""
    return (
        classify_with_each(flows, models)
        .groupBy("model_id", "attack_margin", "is_alert")
        .agg(
            F.count_if(is_attack()).alias("n_attacks"),
            F.count_if(~is_attack()).alias("n_others"),
        )
    )


def compute_model_metrics(margins: DataFrame) -> DataFrame:
    """Compute accuracy, precision, recall and exact ROC AUC from margin counts."""
    attacks = F.col("n_attacks")
    others = F.col("n_others")
    alert = F.col("is_alert")
    ranked = with_running_total(
        margins, "others_so_far", others, ["model_id", "attack_margin"]
    )
    # Pair counts can overflow bigint. They are doubled so that ties contribute an integer.
    n_below = (F.col("others_so_far") - others).cast("decimal(19,0)")
    model_offset = F.min(n_below)
    concordant = F.sum(attacks * (2 * n_below + others)) - 2 * model_offset * total(
        attacks
    )
    true_positives = total(attacks, alert)
    n_rows = total(attacks + others)
    return ranked.groupBy("model_id").agg(
        n_rows.alias("n_rows"),
        ((true_positives + total(others, ~alert)) / n_rows).alias("accuracy"),
        F.try_divide(true_positives, total(attacks + others, alert)).alias(
            "attack_precision"
        ),
        F.try_divide(true_positives, total(attacks)).alias("attack_recall"),
        F.try_divide(
            concordant.cast("double"), 2.0 * total(attacks) * total(others)
        ).alias("roc_auc"),
    )


def sweep_thresholds(predictions: DataFrame) -> DataFrame:
    """Compute confusion matrix counts at each attack probability threshold from 1% to 99%."""
    probability = F.col("attack_probability")
    nearest_percent = F.rint(probability * 100)
    max_exceeded = nearest_percent - (probability <= nearest_percent / 100).cast("int")
    bins = predictions.groupBy(
        max_exceeded.alias("level"), is_attack().alias("attack")
    ).count()
    # Add a zero-count bin so that every threshold appears even when the input is empty.
    bins = bins.union(
        create_small_table(bins.sparkSession, [(0.0, False, 0)], bins.schema)
    )
    count, attack = F.col("count"), F.col("attack")
    is_alert = F.col("level") >= F.col("threshold_percent")
    return (
        bins.withColumn("threshold_percent", F.explode(F.sequence(F.lit(1), F.lit(99))))
        .groupBy("threshold_percent")
        .agg(
            total(count, is_alert & attack).alias("true_alerts"),
            total(count, is_alert & ~attack).alias("false_alerts"),
            total(count, ~is_alert & attack).alias("missed_attacks"),
            total(count, ~is_alert & ~attack).alias("true_quiet"),
        )
    )


def compare_alerts(
    feed: DataFrame, current: Classifier, others: Sequence[Classifier]
) -> DataFrame:
    """Count records flagged by both, one or neither model, per other model and `feed_date`."""
    alert_flags = F.array(
        *(model.alerts_at(model.margin()) for model in (*others, current))
    )
    # Deduplicate after scoring so that only keys and alert flags are shuffled.
    records = compute_once(feed, {"alerts": alert_flags}).select(
        "record_id", "feed_date", "alerts"
    )
    other_ids = F.lit([model.model_id for model in others]).cast("array<bigint>")
    count, alerts = F.col("count"), F.col("alerts")
    current_alert = alerts[len(others)]
    other_alert = alerts[F.col("model_no")]
    return (
        records.distinct()
        .groupBy("feed_date", "alerts")
        .count()
        .select("*", F.posexplode(other_ids).alias("model_no", "model_id"))
        .groupBy("model_id", "feed_date")
        .agg(
            total(count, current_alert & other_alert).alias("n_both"),
            total(count, current_alert & ~other_alert).alias("n_gained"),
            total(count, ~current_alert & other_alert).alias("n_lost"),
            total(count, ~current_alert & ~other_alert).alias("n_neither"),
        )
    )


def loss_by_round(
    flows: DataFrame, models: Sequence[Classifier], by: Sequence[str] = ()
) -> DataFrame:
    """Compute row count, mean logistic loss and errors per round, skipping unseen labels."""
    leaf_structs = (
        F.struct(
            F.lit(model_no).alias("model_no"),
            model.sign_of(F.col("label_name")).alias("sign"),
            F.col(f"_leaves_{model_no}").alias("leaves"),
        )
        for model_no, model in enumerate(models)
    )
    leaf_counts = (
        compute_once(
            flows, {f"_leaves_{i}": model.leaves() for i, model in enumerate(models)}
        )
        .select(*by, F.inline(F.array(*leaf_structs)))
        .filter(F.col("sign").isNotNull())
        .groupBy(*by, "model_no", "sign", "leaves")
        .count()
    )
    staged_margins = F.coalesce(
        *(
            F.when(F.col("model_no") == i, _staged_margins(model))
            for i, model in enumerate(models)
        )
    )
    count = F.col("count")
    sign = F.col("sign")
    margin = F.col("margin")
    return (
        leaf_counts.select(*by, "sign", "count", F.inline(staged_margins))
        .groupBy(*by, "model_id", "tree_no")
        .agg(
            total(count).alias("n_rows"),
            (F.sum(count * 2 * softplus(-2 * sign * margin)) / total(count)).alias(
                "mean_loss"
            ),
            total(count, (margin > 0) != (sign > 0)).alias("n_wrong"),
        )
    )


def refit_leaves(
    flows: DataFrame, model: Classifier
) -> tuple[Classifier, list[dict[int, int]]]:
    """Refit leaf values one boosting round at a time, keeping splits and tree weights fixed.

    Returns the refitted model and, for each tree, the flow count per leaf. Leaves that receive
    no flows keep their original values.
    """
    sign = F.col("sign")
    count = F.col("count")
    leaves = F.col("leaves")
    leaf_counts = materialize(
        flows.filter(F.col("label_name").isin(*model.labels))
        .groupBy(
            model.sign_of(F.col("label_name")).alias("sign"),
            model.leaves().alias("leaves"),
        )
        .count()
    )
    refitted = replace(model, trees=(), model_id=None, saved_at=None)
    leaf_sizes = []
    for tree_idx, tree in enumerate(model.trees):
        # The first tree fits the labels; later trees fit the negative gradient of the current loss.
        margin = F.aggregate(
            refitted.outputs_at(leaves), F.lit(0.0), lambda a, b: a + b
        )
        target = 4 * sign / (1 + F.exp(2 * sign * margin)) if tree_idx else sign
        leaf_stats = (
            leaf_counts.select(
                leaves[tree_idx].alias("node_no"), count, target.alias("target")
            )
            .groupBy("node_no")
            .agg(
                F.sum(count),
                F.round(F.sum(count * F.col("target")) / F.sum(count), DECIMALS),
            )
            .collect()
        )
        new_leaves = {
            leaf: replace(tree.nodes[leaf], value=value)
            for leaf, _, value in leaf_stats
        }
        new_tree = replace(tree, nodes={**tree.nodes, **new_leaves})
        refitted = replace(refitted, trees=(*refitted.trees, new_tree))
        leaf_sizes.append({leaf: n_rows for leaf, n_rows, _ in leaf_stats})
    return refitted, leaf_sizes


def _staged_margins(model: Classifier) -> Column:
    """Compute the cumulative margin after each boosting round from the `leaves` column."""
    running_totals = F.aggregate(
        model.outputs_at(F.col("leaves")),
        F.array(F.lit(0.0)),
        lambda acc, output: F.array_append(acc, F.element_at(acc, -1) + output),
    )
    return F.zip_with(
        F.lit([tree.tree_no for tree in model.trees]),
        F.slice(running_totals, 2, len(model.trees)),
        lambda tree_no, margin: F.struct(
            F.lit(model.model_id).cast("bigint").alias("model_id"),
            tree_no.alias("tree_no"),
            rounded(margin).alias("margin"),
        ),
    )
