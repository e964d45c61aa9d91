"""Global ranks and running totals without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.operators.lookup import Lookup
from flowsieve.sources.storage import materialize_with_metrics


def with_running_total(
    df: DataFrame, name: str, amount: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Add the cumulative sum of the integer `amount`, including the current row.

    Rows are range-partitioned by `order`, which should be unique. Each partition is summed
    independently and offset by the preceding totals. One total per partition is collected.
    """
    # Range boundaries are sampled, so materialize the partition IDs before using them.
    partitioned, metrics = materialize_with_metrics(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
        {"last_range": F.max("_range")},
    )
    prior_ids = range(metrics["last_range"] or 0)
    totals = (
        dict(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
        if prior_ids
        else {}
    )
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in prior_ids), initial=0
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(name, offset + F.sum(amount).over(window)).drop(
        "_range"
    )


def with_rank(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `rank`, a 1-based row number, either globally or within each `by` group."""
    ranked = with_running_total(df, "rank", F.lit(1), [*by, *order])
    if not by:
        return ranked
    offsets = ranked.groupBy(*by).agg(
        F.count("*").alias("_n_rows"), F.min("rank").alias("_start")
    )
    joined = Lookup.build(offsets, by, "_n_rows").attach(ranked, spread_by=["rank"])
    return joined.select(
        *df.columns, (F.col("rank") - F.col("_start") + 1).alias("rank")
    )
