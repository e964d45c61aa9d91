"""Reports on scan results. Web reports accept scored requests or scored request counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.aggregates import most_frequent, total
from flowsieve.functions.times import MINUTE, period_index
from flowsieve.models.isolation_forest import is_anomaly
from flowsieve.operators.histogram import compute_histogram
from flowsieve.operators.ordering import with_rank
from flowsieve.operators.requests import is_failed, request_weight
from flowsieve.operators.timelines import fill_missing_minutes

# Threat type reported for anomalies in each kind of input.
WEB_THREAT = "Brute Force or Scanning"
NETWORK_THREAT = "Network Anomaly (DDoS / Exfiltration)"


def select_anomalies(scored: DataFrame) -> DataFrame:
    """Return the rows flagged as anomalies, with all their columns."""
    return scored.filter(is_anomaly())


def scan_verdict(was_scanned: Column, n_anomalies: Column) -> Column:
    """Return 'error' if no scan ran, 'critical' if it found anomalies, and 'healthy' otherwise."""
    return (
        F.when(~was_scanned, "error")
        .when(n_anomalies > 0, "critical")
        .otherwise("healthy")
    )


def web_threat_summary(scored: DataFrame, target: str) -> DataFrame:
    """Return one row with request and anomaly counts, verdict, threat type and top anomalous IP."""
    n_requests = total(F.col("n_requests"))
    n_anomalies = total(F.col("n_anomalies"))
    return _count_by(scored, ["ip"]).agg(
        F.lit(target).alias("target"),
        n_requests.alias("n_requests"),
        n_anomalies.alias("n_anomalies"),
        scan_verdict(n_requests > 0, n_anomalies).alias("verdict"),
        F.when(n_anomalies > 0, WEB_THREAT).alias("threat_type"),
        most_frequent(F.col("ip"), F.col("n_anomalies")).alias("primary_suspect"),
    )


def network_threat_summary(scored: DataFrame, *by: str) -> DataFrame:
    """Count total, unscored (infinite) and anomalous flows per group, with verdict and threat type."""
    n_scored = F.count("anomaly_score")
    n_anomalies = F.count_if(is_anomaly())
    return scored.groupBy(*by).agg(
        F.count("*").alias("n_flows"),
        (F.count("*") - n_scored).alias("n_infinite"),
        n_anomalies.alias("n_anomalies"),
        scan_verdict(n_scored > 0, n_anomalies).alias("verdict"),
        F.when(n_anomalies > 0, NETWORK_THREAT).alias("threat_type"),
    )


def web_charts(scored: DataFrame, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Return the chart data for a web scan, keyed by chart name."""
    return {
        "attacking_ips": rank_addresses(scored, by),
        "status_codes": status_breakdown(scored, by),
        "timeline": anomaly_timeline(scored, by),
    }


def network_charts(scored: DataFrame, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Return the chart data for a network scan, keyed by chart name."""
    return {
        "packet_profile": packet_counts(scored, by),
        "iat_histogram": iat_histogram(scored, by),
    }


def rank_addresses(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank IPs with at least one anomalous request by their anomaly count."""
    n_errors = total(request_weight(scored), is_failed()).alias("n_errors")
    suspect_ips = _count_by(scored, [*by, "ip"], n_errors).filter(
        F.col("n_anomalies") > 0
    )
    return with_rank(suspect_ips, [F.desc("n_anomalies"), F.asc("ip")], by)


def status_breakdown(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count anomalous requests per status code, with each code's share of all anomalies."""
    status_counts = _count_by(scored, [*by, "status"]).filter(F.col("n_anomalies") > 0)
    # Status codes have three digits, so each collected list has at most 1,000 entries.
    collected = status_counts.groupBy(*by).agg(
        F.collect_list(F.struct("*")).alias("statuses"),
        F.sum("n_anomalies").alias("overall"),
    )
    return collected.select(F.inline("statuses"), "overall").select(
        *status_counts.columns, (F.col("n_anomalies") / F.col("overall")).alias("share")
    )


def anomaly_timeline(
    scored: DataFrame, by: Sequence[str] = (), step_minutes: int = 1
) -> DataFrame:
    """Count anomalous and total requests per time bucket, from the first anomaly to the last."""
    time_bucket = period_index(F.col("timestamp"), step_minutes * MINUTE).alias(
        "minute_no"
    )
    counts = _count_by(scored, [*by, time_bucket])
    return fill_missing_minutes(
        counts, "n_anomalies", by, step_minutes
    ).withColumnsRenamed({"minute_start": "timestamp", "n_anomalies": "count"})


def packet_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count scored and anomalous flows for each pair of forward and backward packet counts."""
    return (
        scored.filter(F.col("isolation_score").isNotNull())
        .groupBy(*by, "fwd_packets", "bwd_packets")
        .agg(
            F.count("*").alias("n_flows"), F.count_if(is_anomaly()).alias("n_anomalies")
        )
    )


def iat_histogram(
    scored: DataFrame, by: Sequence[str] = (), max_bins: int = 10
) -> DataFrame:
    """Build a histogram of mean inter-arrival time for anomalous flows, with round bin edges."""
    return compute_histogram(select_anomalies(scored), "flow_iat_mean", by, max_bins)


def summarize_anomalies_by(scored: DataFrame, group_col: str) -> DataFrame:
    """Return the flow count, anomaly count and mean score for each value of `group_col`."""
    # Decimal sums are exact, so the mean does not depend on row order.
    score_sum = F.sum(F.col("isolation_score").cast("decimal(25,15)")).cast("double")
    return scored.groupBy(group_col).agg(
        F.count("*").alias("n_flows"),
        F.count_if(is_anomaly()).alias("n_anomalies"),
        (score_sum / F.count("*")).alias("mean_score"),
    )


def top_anomalous_flows(scored: DataFrame, by: str, limit: int) -> DataFrame:
    """Return the highest-scoring anomalous flows per group, with their `rank` in the group."""
    rank_window = Window.partitionBy(by).orderBy(F.desc("isolation_score"), "flow_id")
    # Spark also pushes a small rank limit down to each task before the shuffle.
    ranked = select_anomalies(scored).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("rank") <= limit)


def _count_by(
    scored: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    weight = request_weight(scored)
    return scored.groupBy(*keys).agg(
        total(weight, is_anomaly()).alias("n_anomalies"),
        total(weight).alias("n_requests"),
        *extra_aggs,
    )
