"""Attack analysis on network flows: sources, targets, timelines, botnets and volume."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.aggregates import most_frequent, total
from flowsieve.functions.numbers import floor_div, to_number
from flowsieve.functions.times import MINUTE, SECOND, epoch_micros, period_index
from flowsieve.operators.components import connected_components
from flowsieve.operators.flows import all_finite
from flowsieve.operators.lookup import Lookup
from flowsieve.operators.ordering import with_rank
from flowsieve.operators.projection import compute_once
from flowsieve.operators.quantiles import exact_quantiles
from flowsieve.operators.timelines import fill_missing_minutes, with_session_start
from flowsieve.sources.storage import materialize


def rank_sources(classified_flows: DataFrame) -> DataFrame:
    """Rank each `source_ip` that has a flagged flow, with its target count and active period."""
    flagged_at = F.when(F.col("is_alert"), F.col("started_at"))
    source_stats = (
        classified_flows.filter(F.col("source_ip").isNotNull())
        .groupBy("source_ip")
        .agg(
            F.count_if("is_alert").alias("n_flagged"),
            F.count("*").alias("n_flows"),
            F.count_distinct(F.when(F.col("is_alert"), F.col("destination_ip"))).alias(
                "n_targets"
            ),
            F.min(flagged_at).alias("first_flagged"),
            F.max(flagged_at).alias("last_flagged"),
        )
        .filter(F.col("n_flagged") > 0)
    )
    return with_rank(source_stats, [F.desc("n_flagged"), F.asc("source_ip")])


def count_per_minute(classified_flows: DataFrame) -> DataFrame:
    """Count flagged flows, their sources and total flows per minute, from first to last attack."""
    minute_counts = (
        classified_flows.filter(F.col("started_at").isNotNull())
        .groupBy(period_index(F.col("started_at"), MINUTE).alias("minute_no"))
        .agg(
            F.count_if("is_alert").alias("n_flagged"),
            F.count_distinct(F.when(F.col("is_alert"), F.col("source_ip"))).alias(
                "n_sources"
            ),
            F.count("*").alias("n_flows"),
        )
    )
    return fill_missing_minutes(minute_counts, active="n_flagged")


def sessionize_attacks(attack_flows: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Sessionize flows per `destination_ip` into episodes, split at gaps over `gap_seconds`.

    Gaps are detected between time buckets of `gap_seconds` rather than between individual flows,
    so a flooded server does not skew the sort. Flows with no destination or start time are dropped.
    """
    gap = gap_seconds * SECOND
    bucket_keys = ["destination_ip", "period_no"]
    source_buckets = materialize(
        attack_flows.dropna(subset=["destination_ip", "started_at"])
        .withColumn("period_no", period_index(F.col("started_at"), gap))
        .groupBy(*bucket_keys, "source_ip")
        .agg(
            F.count("*").alias("n_flows"),
            F.min("started_at").alias("first"),
            F.max("started_at").alias("last"),
        )
    )
    buckets = source_buckets.groupBy(bucket_keys).agg(
        F.count("*").alias("n_strikes"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    episodes = with_session_start(buckets, ["destination_ip"], gap).select(
        *bucket_keys, "n_strikes", F.col("session_start").alias("episode_start")
    )
    return (
        Lookup.build(episodes, bucket_keys, "n_strikes")
        .attach(source_buckets, spread_by=["source_ip"])
        .groupBy("destination_ip", "episode_start", "source_ip")
        .agg(F.sum("n_flows").alias("n_flows"), F.max("last").alias("last"))
        .groupBy("destination_ip", "episode_start")
        .agg(
            F.max("last").alias("episode_end"),
            F.sum("n_flows").alias("n_flagged"),
            F.count("source_ip").alias("n_sources"),
            most_frequent(F.col("source_ip"), F.col("n_flows")).alias(
                "primary_suspect"
            ),
        )
    )


def group_botnets(attack_flows: DataFrame, period_seconds: int = 60) -> DataFrame:
    """Find connected components of sources that attack the same server in the same period.

    Each `source_ip` gets the smallest IP in its component as `group_ip`, and the component size.
    """
    bucket_keys = ["destination_ip", "period_no"]
    source_buckets = materialize(
        attack_flows.dropna(subset=["source_ip", "destination_ip", "started_at"])
        .withColumn(
            "period_no", period_index(F.col("started_at"), period_seconds * SECOND)
        )
        .select(*bucket_keys, "source_ip")
        .distinct()
    )
    # An edge from each source to its bucket's smallest IP connects them without building all pairs.
    buckets = source_buckets.groupBy(bucket_keys).agg(
        F.min("source_ip").alias("leader"), F.count("*").alias("n")
    )
    edges = Lookup.build(buckets, bucket_keys, "n").attach(
        source_buckets, spread_by=["source_ip"]
    )
    components = connected_components(edges.select("source_ip", "leader"))
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    members = Lookup.build(sizes, ["component"], "size").attach(
        components, spread_by=["node"]
    )
    sources = source_buckets.select("source_ip").distinct()
    return sources.join(members, F.col("source_ip") == F.col("node"), "left").select(
        "source_ip",
        F.coalesce("component", "source_ip").alias("group_ip"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def find_volumetric_attacks(
    flows: DataFrame,
    packet_quantile: Fraction = Fraction(95, 100),
    iat_quantile: Fraction = Fraction(1, 4),
) -> DataFrame:
    """Return raw flows with a high forward packet count and a low mean inter-arrival time.

    Both thresholds are exact quantiles and are inclusive.
    """
    probabilities = {"fwd_packets": [packet_quantile], "flow_iat_mean": [iat_quantile]}
    numeric_flows = compute_once(
        flows, {name: to_number(F.col(name)) for name in probabilities}
    )
    finite_flows = numeric_flows.filter(all_finite(list(probabilities)))
    limits = exact_quantiles(finite_flows, probabilities) or dict.fromkeys(
        probabilities, [None]
    )
    packet_limit, gap_limit = (
        F.lit(limits[name][0]).cast("double") for name in probabilities
    )
    return finite_flows.filter(
        (F.col("fwd_packets") >= packet_limit) & (F.col("flow_iat_mean") <= gap_limit)
    ).withColumns({"packet_limit": packet_limit, "gap_limit": gap_limit})


def correlate_with_errors(
    attack_flows: DataFrame, failed_requests: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """For each IP in both inputs, count its flows within `tolerance_seconds` of one of its errors.

    A range join would pair every flow of a high-volume IP with every one of its errors. Instead,
    both sides are pre-aggregated to a few rows per time bucket of `tolerance_seconds`.
    """
    error_buckets = _bucket_errors(failed_requests, tolerance_seconds)
    flow_buckets = _bucket_attack_flows(attack_flows, tolerance_seconds)
    bucket_window = Window.partitionBy("ip", "slot_no")
    has_nearby_error = (
        (F.max("n_errors").over(bucket_window) > 0)
        | (
            F.col("second_up") - F.max("error_before").over(bucket_window)
            <= tolerance_seconds
        )
        | (
            F.min("error_after").over(bucket_window) - F.col("second_down")
            <= tolerance_seconds
        )
    )
    return (
        error_buckets.unionByName(flow_buckets, allowMissingColumns=True)
        .withColumn("coincides", has_nearby_error)
        .groupBy("ip")
        .agg(
            total(F.col("n_errors")).alias("n_errors"),
            total(F.col("n_flows")).alias("n_flagged"),
            total(F.col("n_flows"), F.col("coincides")).alias("n_coinciding"),
        )
        .filter((F.col("n_errors") > 0) & (F.col("n_flagged") > 0))
    )


def _bucket_errors(failed_requests: DataFrame, bucket_seconds: int) -> DataFrame:
    """Aggregate errors by IP and time bucket, emitting three rows per non-empty bucket.

    The bucket itself gets the error count, and each adjacent bucket gets the nearest error time.
    """
    second, shift = F.col("second_no"), F.col("shift")
    return (
        failed_requests.select(
            "ip", period_index(F.col("timestamp"), SECOND).alias("second_no")
        )
        .groupBy("ip", floor_div(second, bucket_seconds).alias("own_slot"))
        .agg(
            F.count("*").alias("n"),
            F.min(second).alias("first"),
            F.max(second).alias("last"),
        )
        .withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .select(
            "ip",
            (F.col("own_slot") + shift).alias("slot_no"),
            F.when(shift == 0, F.col("n")).alias("n_errors"),
            F.when(shift == 1, F.col("last")).alias("error_before"),
            F.when(shift == -1, F.col("first")).alias("error_after"),
        )
    )


def _bucket_attack_flows(attack_flows: DataFrame, bucket_seconds: int) -> DataFrame:
    """Count flows by IP and start second, and assign each count to a time bucket.

    Start times are rounded both down and up because request timestamps have second precision.
    """
    micros = epoch_micros(F.col("started_at"))
    return (
        attack_flows.filter(F.col("source_ip").isNotNull())
        .groupBy(
            F.col("source_ip").alias("ip"),
            floor_div(micros, SECOND).alias("second_down"),
            (-floor_div(-micros, SECOND)).alias("second_up"),
        )
        .agg(F.count("*").alias("n_flows"))
        .withColumn("slot_no", floor_div(F.col("second_down"), bucket_seconds))
    )
