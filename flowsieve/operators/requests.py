"""Parsing access logs into requests and deriving features for outlier detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions import log_lines
from flowsieve.functions.aggregates import total
from flowsieve.operators.lookup import Lookup

WEB_FEATURES = ("ip_count", "error_flag")


def with_request_fields(lines: DataFrame) -> DataFrame:
    """Replace `line_text`, which must be a valid request, with its seven fields and `error_flag`."""
    fields = log_lines.request_fields(F.col("line_text"))
    fields["error_flag"] = log_lines.error_flag(fields["status"])
    return lines.withColumns(fields).drop("line_text")


def parse_requests(lines: DataFrame) -> DataFrame:
    """Filter to rows whose `line_text` is a valid request and parse it into typed fields."""
    return with_request_fields(lines.filter(log_lines.is_request(F.col("line_text"))))


def parse_failed_requests(lines: DataFrame) -> DataFrame:
    """Parse only failed requests, filtering on status before the expensive regex runs."""
    status = log_lines.status_text(F.col("line_text"))
    return parse_requests(lines.filter(status >= str(log_lines.FIRST_ERROR_STATUS)))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rows that `parse_requests` drops, each with a rejection `reason`."""
    line = F.col("line_text")
    rejected = lines.filter(~log_lines.is_request(line))
    return rejected.withColumn("reason", log_lines.rejection_reason(line))


def is_failed() -> Column:
    """Return whether a request has an HTTP status of 400 or higher."""
    return F.col("error_flag") == 1


def is_denied() -> Column:
    """Return whether a request was denied due to missing or invalid credentials."""
    return F.col("status").isin(*log_lines.DENIED_STATUSES)


def request_weight(requests: DataFrame) -> Column:
    """Return each row's request count: `n_requests` if pre-aggregated, otherwise 1."""
    return (
        F.col("n_requests")
        if "n_requests" in requests.columns
        else F.lit(1).cast("bigint")
    )


def count_requests_by_ip(requests: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count total requests (`ip_count`) and failed requests (`n_errors`) per `ip`."""
    weight = request_weight(requests)
    return requests.groupBy(*by, "ip").agg(
        total(weight).alias("ip_count"), total(weight, is_failed()).alias("n_errors")
    )


def split_by_outcome(ip_counts: DataFrame) -> DataFrame:
    """Unpivot per-IP counts into one row with `n_requests` for each observed `error_flag`."""
    outcome_counts = F.array(F.col("ip_count") - F.col("n_errors"), F.col("n_errors"))
    return (
        ip_counts.select(
            "*", F.posexplode(outcome_counts).alias("error_flag", "n_requests")
        )
        .filter(F.col("n_requests") > 0)
        .drop("n_errors")
    )


def with_ip_count(requests: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add `ip_count` with a join, since a window would send all rows of a hot IP to one task."""
    counts = requests.groupBy("ip").agg(F.count("*").alias("ip_count"))
    return Lookup.build(counts, ["ip"], "ip_count").attach(requests, spread_by)
