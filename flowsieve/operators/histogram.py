"""Histograms with round-number bin edges, suitable for charts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.operators.lookup import Lookup
from flowsieve.operators.projection import compute_once
from flowsieve.sources.storage import materialize


def compute_histogram(
    df: DataFrame, value_col: str, by: Sequence[str] = (), max_bins: int = 10
) -> DataFrame:
    """Compute a histogram with about `max_bins` bins for a column of finite values.

    Bin widths are 1, 2 or 5 times a power of ten, chosen separately for the range of each `by`
    group. Bins include their start and exclude their end, except the last, which includes both.
    Returns `bin_no`, `bin_start`, `bin_end` and `count` for each non-empty bin.
    """
    values = materialize(df.select(*by, F.col(value_col).alias("value")))
    min_max_exprs = [F.min("value").alias("low"), F.max("value").alias("high")]
    if by:
        ranges = values.groupBy(*by).agg(*min_max_exprs, F.count("*").alias("n_values"))
        bin_lookup = Lookup.build(_choose_bins(ranges, max_bins), by, "n_values")
        binned = bin_lookup.attach(values, spread_by=["value"])
    else:
        edges = _choose_bins(values.agg(*min_max_exprs), max_bins).first().edges or []
        binned = values.withColumn("edges", F.lit(edges).cast("array<double>"))
    # Compare values against the reported edges so that bin assignments always match them.
    edges, bin_no = F.col("edges"), F.col("bin_no")
    n_lower_edges = F.size(F.filter(edges, lambda edge: edge <= F.col("value")))
    return (
        binned.withColumn(
            "bin_no",
            F.greatest(F.least(n_lower_edges, F.size(edges) - 1) - 1, F.lit(0)),
        )
        .groupBy(
            *by,
            bin_no,
            edges[bin_no].alias("bin_start"),
            edges[bin_no + 1].alias("bin_end")
        )
        .count()
    )


def _choose_bins(ranges: DataFrame, max_bins: int) -> DataFrame:
    """Replace the `low` and `high` columns with an array of bin `edges`.

    The step is stored as a digit (1, 2 or 5) and a power of ten, so each edge is the double nearest
    to its decimal value. Multiplying by 0.1 would give 0.30000000000000004 instead of 0.3.
    """
    low, high, span, step = map(F.col, ("low", "high", "span", "step"))
    passthrough_cols = ranges.drop("low", "high").columns
    ranges = ranges.withColumn(
        "span", F.when(high > low, high - low).when(low != 0, F.abs(low)).otherwise(1.0)
    )
    # The initial step yields fewer than 32 * max_bins bins, so it is scaled up at most twice.
    step_exprs = [
        F.pow(10.0, F.round(F.log10(span)) - math.ceil(math.log10(max_bins))),
        *[F.when(span / step > max_bins, step * 10).otherwise(step)] * 2,
        *(
            F.when(span / (step / d) <= max_bins, step / d).otherwise(step)
            for d in (5, 2)
        ),
    ]
    for step_expr in step_exprs:
        ranges = ranges.withColumn("step", step_expr)
    power = F.floor(F.log10(step * 1.5))
    ranges = compute_once(
        ranges, {"power": power, "digit": F.round(step / F.pow(10.0, power))}
    )

    def to_edge(index: Column) -> Column:
        significand = index * F.col("digit").cast("bigint")
        return F.concat(significand.cast("string"), F.lit("E"), "power").cast("double")

    first, last = (F.round(bound / step).cast("bigint") for bound in (low, high))
    first = first - (to_edge(first) > low).cast("int")
    last = last + (to_edge(last) < high).cast("int")
    edges = F.transform(F.sequence(first, F.greatest(last, first + 1)), to_edge)
    return ranges.select(*passthrough_cols, edges.alias("edges"))
