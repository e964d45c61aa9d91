"""Distributions and drift metrics for the five features of scorable flows."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.numbers import is_finite, sql_double
from flowsieve.operators.flows import FEATURES
from flowsieve.operators.quantiles import (
    SKETCH_ACCURACY,
    exact_quantiles,
    for_sketching,
)
from flowsieve.sources.storage import materialize


def measure_drift(
    baseline: DataFrame, observed: DataFrame, by: str, n_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and group of observed flows.

    Features are binned at exact quantiles of the baseline. A PSI below 0.1 is commonly considered
    stable, and one above 0.25 suggests retraining. An empty baseline returns no rows.
    """
    baseline = materialize(baseline.select(*FEATURES))
    probabilities = [Fraction(k, n_bins) for k in range(1, n_bins)]
    bin_edges = exact_quantiles(
        baseline, dict.fromkeys(FEATURES, probabilities)
    ) or dict.fromkeys(FEATURES, [])
    expected = _bin_shares(baseline, bin_edges).select(
        "feature", F.col("shares").alias("expected")
    )
    psi_terms = F.zip_with("shares", "expected", lambda p, q: (p - q) * F.ln(p / q))
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x)
    # The expected distribution has one row per feature, so it is safe to broadcast.
    joined = _bin_shares(observed, bin_edges, by).join(F.broadcast(expected), "feature")
    return joined.select(by, "feature", "n_rows", psi.alias("stability_index"))


def estimate_quantiles(flows: DataFrame, by: str, n_bins: int = 32) -> DataFrame:
    """Estimate equal-frequency bin edges from the finite values of each group and feature."""
    unpivoted = flows.unpivot(by, list(FEATURES), "feature", "value")
    probabilities = [k / n_bins for k in range(1, n_bins)]
    bin_edges = F.percentile_approx("value", probabilities, SKETCH_ACCURACY)
    return (
        for_sketching(unpivoted.filter(is_finite(F.col("value"))))
        .groupBy(by, "feature")
        .agg(F.count("*").alias("n_values"), bin_edges.alias("cuts"))
        .select("*", F.posexplode("cuts").alias("position", "cut_value"))
        .select(
            by,
            "feature",
            (F.col("position") + 1).alias("cut_no"),
            "n_values",
            "cut_value",
        )
    )


def _bin_shares(
    df: DataFrame, bin_edges: dict[str, list[float]], *by: str
) -> DataFrame:
    """Compute the smoothed proportion of rows in each bin, per group and feature."""

    def bin_index(name: str) -> Column:
        return F.expr(
            " + ".join(
                [
                    "0",
                    *(f"int({name} > {sql_double(edge)})" for edge in bin_edges[name]),
                ]
            )
        )

    n_bins = len(bin_edges[FEATURES[0]]) + 1
    binned = df.select(*by, *(bin_index(name).alias(name) for name in FEATURES))
    counts = F.array(*(F.count_if(F.col("bin_no") == i) for i in range(n_bins)))
    # Additive smoothing: add 0.5 to every bin count to avoid log(0) for empty bins.
    proportions = F.transform(
        "counts", lambda n: (n + 0.5) / (F.col("n_rows") + n_bins / 2)
    )
    return (
        binned.unpivot(list(by), list(FEATURES), "feature", "bin_no")
        .groupBy(*by, "feature")
        .agg(F.count("*").alias("n_rows"), counts.alias("counts"))
        .withColumn("shares", proportions)
    )
