"""Deterministic, fixed-size sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.numbers import uniform_hash


def stratified_sample(
    df: DataFrame, side: str, row_id: str, size: int, seed: int = 7
) -> DataFrame:
    """Sample up to `size` rows from each stratum of the boolean column `side`.

    Rows with the smallest `row_id` hashes are selected. `sample_weight` is the number of input
    rows that each sampled row represents.
    """
    counts = dict(df.groupBy(side).count().collect())
    n_rows = F.when(F.col(side), counts.get(True, 1)).otherwise(counts.get(False, 1))
    # Sort only about this many rows per stratum. The probability of too few is below exp(-50).
    n_candidates = 2 * size + 100
    row_hash = uniform_hash(seed, row_id)
    # The first filter depends only on the row ID, so it runs before `side` is computed.
    candidates = df.filter(
        row_hash < n_candidates / min(counts.values(), default=1)
    ).filter(row_hash < n_candidates / n_rows)
    row_number = F.row_number().over(Window.partitionBy(side).orderBy(row_hash, row_id))
    return (
        candidates.withColumn("_place", row_number)
        .filter(F.col("_place") <= size)
        .select(
            *df.columns, (n_rows / F.least(n_rows, F.lit(size))).alias("sample_weight")
        )
    )
