"""Time series operators: gap filling, trailing sums and sessionization.

Each operator takes rows that are already aggregated per period, so the cost per key depends on
the length of the time range rather than on traffic volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.numbers import floor_div
from flowsieve.functions.times import MINUTE, epoch_micros, period_start
from flowsieve.operators.partitioning import repartition_by_keys
from flowsieve.sources.storage import materialize

PERIODS_PER_BLOCK = 4_096


def fill_missing_minutes(
    counts: DataFrame, active: str, by: Sequence[str] = (), step_minutes: int = 1
) -> DataFrame:
    """Return one row per minute, from the first to the last with a positive `active` count.

    `counts` has the non-null keys `by`, a `minute_no` and any count columns. The result replaces
    `minute_no` with `minute_start` and zero-fills missing minutes. `step_minutes` sets the number
    of minutes that each `minute_no` and output row represents.
    """
    counts = materialize(counts)
    minute_no = F.col("minute_no")
    block = F.col("_block")
    bounds = (
        counts.filter(F.col(active) > 0)
        .groupBy(*by)
        .agg(F.min(minute_no).alias("first"), F.max(minute_no).alias("last"))
    )
    # One bad timestamp can stretch a range over centuries, so partition the range into blocks.
    # A sentinel row marks the start of each block's fill range and stores its end in `_end`.
    blocks = F.sequence(
        *(floor_div(F.col(end), PERIODS_PER_BLOCK) for end in ("first", "last"))
    )
    sentinels = bounds.withColumn("_block", F.explode(blocks)).select(
        *by,
        block,
        F.greatest("first", block * PERIODS_PER_BLOCK).alias("minute_no"),
        F.least("last", (block + 1) * PERIODS_PER_BLOCK - 1).alias("_end"),
    )
    df = counts.withColumn("_block", floor_div(minute_no, PERIODS_PER_BLOCK))
    df = repartition_by_keys(
        df.unionByName(sentinels, allowMissingColumns=True), *by, "_block"
    )
    # Each row then generates the missing minutes that follow it, so filled rows are never shuffled.
    window = Window.partitionBy(*by, block).orderBy(minute_no, F.asc_nulls_last("_end"))
    end = F.max("_end").over(window)
    fill_until = F.when(
        end.isNotNull(), F.least(end, F.lead(minute_no).over(window) - 1)
    )
    count_columns = counts.drop(*by, "minute_no").columns
    return (
        df.withColumn("_until", fill_until)
        .filter(minute_no <= F.col("_until"))
        .withColumn("_filled", F.explode(F.sequence(minute_no, "_until")))
        .select(
            *by,
            period_start(F.col("_filled"), step_minutes * MINUTE).alias("minute_start"),
            *(
                F.coalesce(
                    F.when(F.col("_filled") == minute_no, F.col(name)), F.lit(0)
                ).alias(name)
                for name in count_columns
            ),
        )
    )


def with_trailing_sums(
    counts: DataFrame,
    sums: Mapping[str, Column],
    by: Sequence[str],
    period: str,
    oldest: int,
    newest: int = 0,
) -> DataFrame:
    """Add per-key rolling sums from `oldest` to `newest` periods back, inclusive.

    The time range is partitioned into blocks, and rows near the end of a block are replicated
    into the next, so a hot key's full history is never sorted in a single task.
    """
    block_length = max(PERIODS_PER_BLOCK, oldest)
    source_block = floor_div(F.col(period), block_length)
    last_block = floor_div(F.col(period) + oldest, block_length)
    window = (
        Window.partitionBy(*by, "_block").orderBy(period).rangeBetween(-oldest, -newest)
    )
    return (
        counts.withColumn("_block", F.explode(F.sequence(source_block, last_block)))
        .withColumns(
            {name: F.sum(amount).over(window) for name, amount in sums.items()}
        )
        .filter(F.col("_block") == source_block)
        .drop("_block")
    )


def with_session_start(spans: DataFrame, by: Sequence[str], gap: int) -> DataFrame:
    """Add `session_start`, ending a session after more than `gap` microseconds of inactivity.

    `spans` has `first_seen` and `last_seen` for each key and period of length `gap`. Events in
    the same period always share a session, so only the gaps between spans need checking. With a
    five-minute gap, a key has at most 288 spans per day.
    """
    window = Window.partitionBy(*by).orderBy("first_seen")
    idle_time = epoch_micros(F.col("first_seen")) - epoch_micros(
        F.lag("last_seen").over(window)
    )
    new_session_start = F.when(
        F.coalesce(idle_time > gap, F.lit(True)), F.col("first_seen")
    )
    return spans.withColumn("session_start", new_session_start).withColumn(
        "session_start", F.max("session_start").over(window)
    )
