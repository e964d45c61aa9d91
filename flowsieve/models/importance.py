"""Permutation feature importance for classifiers (Breiman, "Random Forests", 2001)."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.models.classifier import Classifier
from flowsieve.operators.flows import FEATURES, is_attack
from flowsieve.operators.partitioning import repartition_by_keys

ROWS_PER_RING = 2_000


def shuffle_importance(flows: DataFrame, model: Classifier, max_rows: int) -> DataFrame:
    """Compute the drop in accuracy when each feature's values are permuted across flows.

    Flows are hashed into small buckets, and the feature is cyclically shifted by one row within
    each bucket. This randomly permutes all rows at the cost of one evenly distributed shuffle.
    `max_rows` is any upper bound on the row count and only determines the number of buckets.
    """
    row_hash = F.xxhash64("flow_id")
    bucketed = flows.select(
        F.pmod(row_hash, max(1, math.ceil(max_rows / ROWS_PER_RING))).alias("ring"),
        row_hash.alias("draw"),
        is_attack().alias("attack"),
        F.struct(*FEATURES).alias("own"),
    )
    window = Window.partitionBy("ring").orderBy("draw")
    next_features = F.coalesce(F.lead("own").over(window), F.first("own").over(window))
    variants = {"base_accuracy": F.col("own")}
    variants |= {
        name: F.col("own").withField(name, F.col("donor")[name]) for name in FEATURES
    }
    tagged_variants = (
        values.withField("variant", F.lit(name)) for name, values in variants.items()
    )
    shuffled = repartition_by_keys(bucketed, "ring").withColumn("donor", next_features)
    is_correct = (F.col("is_alert") == F.col("attack")).cast("int")
    return (
        model.classify(shuffled.select("attack", F.inline(F.array(*tagged_variants))))
        .agg(
            *(
                F.avg(F.when(F.col("variant") == name, is_correct)).alias(name)
                for name in variants
            )
        )
        .dropna()
        .unpivot("base_accuracy", list(FEATURES), "feature", "shuffled_accuracy")
        .select("feature", "base_accuracy", "shuffled_accuracy")
        .withColumn("importance", F.col("base_accuracy") - F.col("shuffled_accuracy"))
    )
