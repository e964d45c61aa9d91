"""Heuristics for detecting brute-force attacks, scanning and HTTP floods in the access log."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.analysis import web_traffic
from flowsieve.plans.inputs import read_failed_requests, read_requests


def address_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each IP address by error rate, request repetition and URL diversity.

    A brute-force attacker fails repeatedly on one URL. A scanner fails on many distinct URLs.
    """
    return web_traffic.profile_addresses(read_requests(spark, data_dir))


def daily_primary_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP with the most failed requests and the most common error, per site and day.

    Days without failures are kept with no suspect. Untagged lines are grouped as a separate site.
    """
    return web_traffic.find_daily_suspects(read_requests(spark, data_dir))


def brute_force_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs denied at least ten times within one minute, each with its peak window.

    Denied means status 401 or 403 on any site. Uses a sliding window, not aligned to clock minutes.
    """
    return web_traffic.find_bursts(read_failed_requests(spark, data_dir))


def site_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each site's requests per minute against the preceding hour.

    A high `spike_score` marks the first minute of an HTTP flood.
    """
    return web_traffic.score_spikes(read_requests(spark, data_dir))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct IP counts for each site.

    A spike in both distinguishes a distributed attack from a flood by a few IPs.
    """
    return web_traffic.estimate_daily_addresses(read_requests(spark, data_dir))


def heavy_hitter_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IPs with roughly 0.5% or more of all requests, using a fixed-size sketch."""
    return web_traffic.find_heavy_hitters(read_requests(spark, data_dir))


def approx_scan_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct paths in each IP's failed requests. High counts indicate a scanner."""
    return web_traffic.estimate_scan_breadth(read_failed_requests(spark, data_dir))
