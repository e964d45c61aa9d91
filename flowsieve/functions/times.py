"""Arithmetic on UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.functions.numbers import floor_div

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.call_function("div", timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND))


def period_index(timestamp: Column, period_micros: int) -> Column:
    """Return the index of the period containing the timestamp, counted from the Unix epoch."""
    return floor_div(epoch_micros(timestamp), period_micros)


def period_start(index: Column, period_micros: int) -> Column:
    """Convert an index from `period_index` to the start timestamp of that period."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * (index * period_micros)
