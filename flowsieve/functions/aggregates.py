"""Aggregates that are deterministic for ties, empty input and any row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column, where: Column | None = None) -> Column:
    """Sum `value`, optionally filtered by `where`. Return 0 instead of null for empty input."""
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def most_frequent(value: Column, count: Column) -> Column:
    """Return the non-null value with the highest positive count, breaking ties by smallest value.

    Expects counts that are pre-aggregated by value. Unlike `mode`, it therefore buffers only one
    candidate per group rather than every value.
    """
    candidate = F.struct((-count).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull() & (count > 0), candidate))["value"]


def estimate_distinct(sketch: Column) -> Column:
    """Estimate the distinct count of a HyperLogLog sketch, independent of insertion order.

    An unmerged sketch uses a history-dependent estimator. A union with itself forces the
    estimate to use only its registers.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
