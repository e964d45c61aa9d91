"""Scaling features to mean 0 and population standard deviation 1."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flowsieve.functions.names import column
from flowsieve.operators.flows import all_finite


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a `<feature>_z` z-score column for each feature; constant features get 0.

    Rows with an infinite feature are excluded from all statistics and get nulls. MLlib's scaler
    is not used because it divides by the sample standard deviation.
    """
    is_finite = all_finite(features)
    values = {name: column(name) for name in features}
    stats = _compute_feature_stats(df.filter(is_finite), values)
    if any(
        stat.deviation is not None and not math.isfinite(stat.deviation)
        for stat in stats
    ):
        # The variance overflowed. Z-scores are scale-invariant, so apply max-abs scaling and retry.
        values = {
            name: value / (stats[name].largest or 1.0) for name, value in values.items()
        }
        stats = _compute_feature_stats(df.filter(is_finite), values)
    z_scores = {}
    for name, value in values.items():
        mean, stddev, _ = stats[name]
        z_scores[f"{name}_z"] = F.when(
            is_finite, (value - mean) / stddev if stddev else 0.0
        )
    return df.withColumns(z_scores)


def moments(features: Sequence[str]) -> dict[str, Column]:
    """Return the mean and stddev aggregates that `z_score` needs on each row to scale by group."""
    means = {f"{name}_mean": F.avg(name) for name in features}
    return means | {f"{name}_deviation": F.stddev_pop(name) for name in features}


def z_score(feature: str) -> Column:
    """Compute a feature's z-score from its group's `moments`, or 0 if the feature is constant."""
    centered = F.col(feature) - F.col(f"{feature}_mean")
    return F.coalesce(F.try_divide(centered, F.col(f"{feature}_deviation")), F.lit(0.0))


def _compute_feature_stats(df: DataFrame, values: dict[str, Column]) -> Row:
    return df.agg(
        *(
            F.struct(
                F.avg(value).alias("mean"),
                F.when(F.min(value) < F.max(value), F.stddev_pop(value)).alias(
                    "deviation"
                ),
                F.max(F.abs(value)).alias("largest"),
            ).alias(name)
            for name, value in values.items()
        )
    ).first()
