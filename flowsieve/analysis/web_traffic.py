"""Heuristics for detecting brute-force attempts, scanning and floods in parsed requests."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.aggregates import most_frequent, estimate_distinct, total
from flowsieve.functions.numbers import rounded
from flowsieve.functions.times import MINUTE, SECOND, period_index, period_start
from flowsieve.operators.requests import is_denied, is_failed
from flowsieve.operators.timelines import with_trailing_sums

# Number of IPs tracked by the top-k sketch. Keeps the count error under 0.025% of all requests.
HEAVY_HITTER_CAPACITY = 10_000
SKETCH_BRANCHES = 512

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def profile_addresses(requests: DataFrame) -> DataFrame:
    """Aggregate requests, errors, distinct URLs and agents, top URL, bytes and time range by IP."""
    # Count by URL and by user agent in a single pass. Totals use only the URL grouping set.
    counts = requests.groupingSets(
        [["ip", "url"], ["ip", "user_agent"]], "ip", "url", "user_agent"
    )
    counts = counts.agg(
        F.count("*").alias("n"),
        F.sum("error_flag").alias("n_failed"),
        F.sum(F.col("size").cast("decimal(28,0)")).alias("size"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
    )
    n, is_url = F.col("n"), F.col("url").isNotNull()
    n_requests = total(n, is_url)
    n_errors = total(F.col("n_failed"), is_url)
    return counts.groupBy("ip").agg(
        n_requests.alias("n_requests"),
        n_errors.alias("n_errors"),
        (n_errors / n_requests).alias("error_rate"),
        F.count("url").alias("n_urls"),
        F.count("user_agent").alias("n_agents"),
        most_frequent(F.col("url"), n).alias("top_url"),
        F.max(F.when(is_url, n)).alias("top_url_requests"),
        F.sum(F.when(is_url, F.col("size"))).alias("total_size"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def find_daily_suspects(requests: DataFrame) -> DataFrame:
    """Find the IP with the most errors and the most common error status per `site` and UTC day."""
    group_keys = ["site", "request_date"]
    requests = requests.select(
        "site",
        F.col("timestamp").cast("date").alias("request_date"),
        F.when(is_failed(), F.col("ip")).alias("failed_ip"),
        "status",
        "error_flag",
    )
    counts = requests.groupingSets(
        [[*group_keys, "failed_ip"], [*group_keys, "status"]],
        *group_keys,
        "failed_ip",
        "status",
    ).agg(F.count("*").alias("n"), F.sum("error_flag").alias("n_failed"))
    n_failed = F.col("n_failed")
    is_status = F.col("status").isNotNull()
    return counts.groupBy(group_keys).agg(
        total(F.col("n"), is_status).alias("n_requests"),
        total(n_failed, is_status).alias("n_errors"),
        most_frequent(F.col("failed_ip"), n_failed).alias("primary_suspect"),
        F.max(F.when(~is_status, n_failed)).alias("suspect_errors"),
        most_frequent(F.col("status"), n_failed).alias("top_error_status"),
    )


def find_bursts(
    requests: DataFrame, seconds: int = 60, min_denials: int = 10
) -> DataFrame:
    """Return the peak of each IP with at least `min_denials` in a sliding window of `seconds`."""
    denials = (
        requests.filter(is_denied())
        .groupBy("ip", period_index(F.col("timestamp"), SECOND).alias("second_no"))
        .count()
    )
    loads = with_trailing_sums(
        denials, {"load": F.col("count")}, ["ip"], "second_no", seconds - 1
    )
    return (
        loads.groupBy("ip")
        .agg(
            F.max("load").alias("peak_load"),
            period_start(
                most_frequent(F.col("second_no"), F.col("load")), SECOND
            ).alias("peak_at"),
            F.sum("count").alias("n_denied"),
        )
        .filter(F.col("peak_load") >= min_denials)
    )


def score_spikes(requests: DataFrame, baseline_minutes: int = 60) -> DataFrame:
    """Compute the z-score of each `site`'s requests per minute against a trailing baseline.

    Minutes without requests count as 0 in the baseline. A zero-variance baseline scores null.
    """
    minute_no = period_index(F.col("timestamp"), MINUTE).alias("minute_no")
    counts = requests.groupBy("site", minute_no).agg(F.count("*").alias("n_requests"))
    # Empty minutes do not affect the sums, so no gap filling is needed. Exact integer arithmetic
    # keeps a zero variance free of floating-point error.
    count = F.col("n_requests").cast("decimal(15,0)")
    sums = {"before": count, "squares": count * count}
    history = with_trailing_sums(
        counts, sums, ["site"], "minute_no", baseline_minutes, newest=1
    )
    baseline_sum, sum_of_squares = (F.coalesce(name, F.lit(0)) for name in sums)
    scaled_deviation = (baseline_minutes * count - baseline_sum).cast("double")
    scaled_stddev = F.sqrt(
        baseline_minutes * sum_of_squares - baseline_sum * baseline_sum
    )
    return history.select(
        "site",
        period_start(F.col("minute_no"), MINUTE).alias("minute_start"),
        "n_requests",
        (baseline_sum.cast("double") / baseline_minutes).alias("baseline_mean"),
        rounded(F.try_divide(scaled_deviation, scaled_stddev)).alias("spike_score"),
    )


def estimate_daily_addresses(requests: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct IPs per `site` from daily HyperLogLog sketches."""
    daily = requests.groupBy(
        "site", F.col("timestamp").cast("date").alias("request_date")
    ).agg(
        F.count("*").alias("n_requests"),
        F.hll_sketch_agg("ip", SKETCH_BITS).alias("sketch"),
    )
    running_window = Window.partitionBy("site").orderBy("request_date")
    return daily.select(
        "site",
        "request_date",
        "n_requests",
        estimate_distinct(F.col("sketch")).alias("addresses"),
        estimate_distinct(F.hll_union_agg("sketch").over(running_window)).alias(
            "addresses_to_date"
        ),
    )


def find_heavy_hitters(requests: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the IPs whose estimated share of all requests is at least `min_share`.

    The default allows for sketch error in both directions, including every IP above 0.5% and
    none below 0.4%. Only the sketches are shuffled, and they are merged in two stages.
    """
    k = math.ceil(2 / min_share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("ip"), F.lit(HEAVY_HITTER_CAPACITY)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(HEAVY_HITTER_CAPACITY)
    )
    top_k = F.call_function("approx_top_k_estimate", merged, F.lit(k))
    return (
        requests.withColumn("branch", F.spark_partition_id() % SKETCH_BRANCHES)
        .groupBy("branch")
        .agg(sketch.alias("sketch"), F.count("*").alias("n_requests"))
        # Spark cannot combine zero sketches. With a dummy key, empty partitions emit no group.
        .groupBy(F.col("branch") >= 0)
        .agg(top_k.alias("top"), F.sum("n_requests").alias("total_requests"))
        .select(F.inline("top").alias("ip", "estimated_requests"), "total_requests")
        .filter(F.col("estimated_requests") >= min_share * F.col("total_requests"))
    )


def estimate_scan_breadth(failed_requests: DataFrame) -> DataFrame:
    """Estimate the number of distinct failed paths per IP, ignoring query strings."""
    # Hash the path because the sketch ignores empty strings.
    path_hash = F.xxhash64(F.substring_index("url", "?", 1))
    return failed_requests.groupBy("ip").agg(
        F.count("*").alias("n_errors"),
        estimate_distinct(F.hll_sketch_agg(path_hash, SKETCH_BITS)).alias(
            "failed_paths"
        ),
    )
