"""Resample a corpus to target source weights using Pareto order sampling (Rosén, 1997).

A source sampled for 1.4 epochs contributes one guaranteed copy of every document. The remaining 0.4
is sampled without replacement: each document gets an inclusion probability and a uniform random
draw, and is ranked by the odds ratio of the draw to that probability. The sample size is fixed in
advance, in the same unit as the targets, and the prefix of the ranking closest to it is selected.

Only a narrow table of ranks is sorted, using range partitioning that can split a single source.
This yields one cutoff rank per source, which is applied to the documents without sorting them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.aggregates import total
from flowsieve.functions.names import column
from flowsieve.llm.frames import with_struct_fields
from flowsieve.operators.lookup import Lookup
from flowsieve.operators.ordering import with_running_total
from flowsieve.sources.storage import materialize


class Mixer:
    """Compute per-source statistics for a corpus and build sampling plans from them.

    `size` is a document's size in any integer unit. `preference` is its sampling weight within its
    source: inclusion probabilities are proportional to it as long as none would exceed 1. Null and
    negative values of either are treated as 0. Documents of size 0 are excluded from the
    fractional sample and only get whole copies.

    Null sources and ids are treated as ordinary values. Random draws are hashes of the seed, id and
    size, so results are deterministic under any partitioning. When rows tie in rank, as duplicates
    do, as many are selected as fit. Documents are never split, regardless of size. An empty corpus
    produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        size: Column,
        preference: Column | float = 1.0,
        source_column: str = "source",
        id_column: str = "doc_id",
    ):
        self._docs = docs.select(
            F.struct("*").alias("row"),
            column(id_column).alias("id"),
            column(source_column).alias("source"),
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
            _clamp_non_negative(F.lit(preference)).alias("preference"),
        )
        self._measured = materialize(self._docs.drop("row"))
        # Sum as decimals so the result does not depend on row order.
        weighted_size = (F.col("preference") * F.col("size")).cast("decimal(38, 9)")
        self._sources = materialize(
            self._measured.groupBy("source").agg(
                F.count("*").alias("n_docs"),
                F.sum("size").alias("source_size"),
                F.sum(weighted_size).cast("double").alias("preferred_size"),
                F.max("preference").alias("top_preference"),
            )
        )

    @property
    def sources(self) -> DataFrame:
        """One row per `source`, with its `n_docs` and `source_size`."""
        return self._sources.select("source", "n_docs", "source_size")

    def plan(
        self,
        weights: DataFrame,
        total_share: float = 1.0,
        max_epochs: float = 2,
        seed: int = 0,
    ) -> DataFrame:
        """Return all documents with `size`, `source_size`, `target`, `inclusion` and `n_copies`.

        A budget of `total_share` times the corpus size is allocated in proportion to the `weight`
        of each `source` in `weights` (0 if missing). Each target is capped at `max_epochs` times
        the source size, and the excess is redistributed by weight. A source misses its target by
        at most half the size of one document. Existing columns with the same names are overwritten.
        """
        targets = _with_targets(self._sources, weights, total_share, max_epochs)
        quotas = Lookup.build(targets, ["source"], "n_docs")
        ranked = _with_rank(quotas.attach(self._measured, spread_by=["id"]), seed)
        cutoffs = _cutoffs(ranked).withColumnRenamed("source", "sampled")
        plans = quotas.table.join(
            cutoffs, F.col("source").eqNullSafe(F.col("sampled")), "left"
        )
        n_ties = F.count_if("is_tied")
        plans = Lookup.build(plans.drop("sampled"), ["source"], "n_docs", n_ties=n_ties)

        docs = _with_rank(plans.attach(self._docs, spread_by=["id"]), seed)
        docs = _with_cumulative_size_at_cutoff(
            docs, any_ties=plans.measures["n_ties"] > 0
        )
        # Including a row brings the sample closer to its target size if at least half the row fits.
        fits = F.col("before") + F.col("size") / 2 <= F.col("room")
        rank, cutoff = F.col("rank"), F.col("cutoff")
        is_sampled = F.coalesce((rank < cutoff) | (rank == cutoff) & fits, F.lit(False))
        n_copies = (F.col("whole_copies") + is_sampled.cast("bigint")).alias("n_copies")
        plan_fields = F.struct("size", "source_size", "target", "inclusion", n_copies)
        return with_struct_fields(docs, plan_fields, keep="row")


def repeat_copies(plan: DataFrame) -> DataFrame:
    """Explode each row of a plan into `n_copies` rows, numbered by a 1-based `copy_no`."""
    selected = plan.filter(F.col("n_copies") > 0)
    return selected.withColumn("copy_no", F.explode(F.sequence(F.lit(1), "n_copies")))


def _with_targets(
    sources: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target`, split into `whole_copies` and a remaining `sample_size`."""
    summed = weights.groupBy(F.col("source").alias("weighed")).agg(
        F.sum("weight").alias("weight")
    )
    sources = sources.join(summed, F.col("source").eqNullSafe(F.col("weighed")), "left")
    sources = materialize(
        sources.withColumn("weight", _clamp_non_negative(F.col("weight"))).drop(
            "weighed"
        )
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_epochs)

    # Water-filling: raise the size per unit of weight until no more sources reach their cap.
    scale, n_capped = 0.0, -1
    while True:
        is_capped = (weight * scale >= cap) & (weight > 0)
        stats = sources.select(
            (total(size) * total_share - total(cap, is_capped)).alias("open_size"),
            total(weight, ~is_capped).alias("open_weight"),
            F.count_if(is_capped).alias("n_full"),
        ).first()
        if stats.n_full == n_capped or stats.open_weight == 0:
            break
        scale = max(scale, stats.open_size / stats.open_weight)
        n_capped = stats.n_full

    target = F.least(weight * scale, cap)
    whole_copies = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    sample_size = target - whole_copies * size
    return sources.withColumns(
        {"target": target, "whole_copies": whole_copies, "sample_size": sample_size}
    )


def _with_rank(docs: DataFrame, seed: int) -> DataFrame:
    """Add the `inclusion` probability and the Pareto `rank` (null if the row cannot be sampled).

    The size-weighted probabilities sum to the sample size. If proportional scaling would push a
    probability above 1, the exclusion probabilities are scaled instead.
    """
    fraction = F.try_divide("sample_size", "source_size")
    relative_pref = F.try_divide("preference", "top_preference")
    mean_pref = F.try_divide(
        "preferred_size", F.col("top_preference") * F.col("source_size")
    )
    proportional = relative_pref * F.try_divide(fraction, mean_pref)
    by_exclusion = 1 - (1 - relative_pref) * F.try_divide(1 - fraction, 1 - mean_pref)
    inclusion = F.when(fraction <= mean_pref, proportional).otherwise(by_exclusion)
    inclusion = F.when(F.col("size") > 0, F.coalesce(inclusion, fraction)).otherwise(
        0.0
    )

    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "size"), 12)
    uniform = (hash_bits + 0.5) / 2.0**52
    rank = F.try_divide(
        uniform * (1 - F.col("inclusion")), (1 - uniform) * F.col("inclusion")
    )
    return docs.withColumn("inclusion", inclusion).withColumn("rank", rank)


def _cutoffs(ranked: DataFrame) -> DataFrame:
    """Return each sampled source's cutoff rank and the size budget (`room`) left at that rank."""
    ranks = ranked.filter(F.isnotnull("rank")).groupBy("source", "rank", "sample_size")
    ranks = materialize(
        ranks.agg(F.sum("size").alias("size"), (F.count("*") > 1).alias("is_tied"))
    )
    return (
        _with_cumulative_size(ranks, ["rank"])
        .withColumn("room", F.col("sample_size") - F.col("before"))
        .filter(F.col("room") > 0)
        .groupBy("source")
        .agg(
            F.max("rank").alias("cutoff"),
            F.min("room").alias("room"),
            F.max_by("is_tied", "rank").alias("is_tied"),
        )
    )


def _with_cumulative_size_at_cutoff(docs: DataFrame, any_ties: bool) -> DataFrame:
    """Add `before`: the preceding size among rows tied at their source's cutoff, otherwise 0."""
    if not any_ties:
        return docs.withColumn("before", F.lit(0))
    is_tied = F.coalesce(
        F.col("is_tied") & (F.col("rank") == F.col("cutoff")), F.lit(False)
    )
    content_hash = F.xxhash64(F.col("row").cast("string"))
    order = {"content": content_hash, "row_no": F.monotonically_increasing_id()}
    tied = _with_cumulative_size(
        materialize(docs.filter(is_tied).withColumns(order)), list(order)
    )
    return (
        docs.filter(~is_tied)
        .withColumn("before", F.lit(0))
        .unionByName(tied.drop(*order))
    )


def _with_cumulative_size(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Add `before`: the total size of preceding rows in the source. The ordering must be unique."""
    running = materialize(
        with_running_total(df, "through", F.col("size"), ["source", *order_by])
    )
    offset = F.col("through") - F.col("size")
    starts = running.groupBy("source").agg(
        F.min(offset).alias("start"), F.count("*").alias("n")
    )
    joined = Lookup.build(starts, ["source"], "n").attach(
        running, spread_by=["through"]
    )
    return joined.select(*df.columns, (offset - F.col("start")).alias("before"))


def _clamp_non_negative(value: Column) -> Column:
    return F.greatest(F.nanvl(value.cast("double"), F.lit(0.0)), F.lit(0.0))
