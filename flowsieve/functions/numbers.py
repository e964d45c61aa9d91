"""Numeric parsing for dirty string data, and arithmetic helpers."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"

# Match a decimal or infinity. Spark's cast alone would also accept "1d", "0x1p3" and "NaN".
_ANY_NUMBER = (
    r"\s*[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf(?:inity)?))\s*"
)
# Fast path: nearly all fields use this simple format, which is much cheaper to match.
_PLAIN_NUMBER = r"\d++\.?+\d*+"
NUMBER = rf"\A(?:{_PLAIN_NUMBER}|{_ANY_NUMBER})\z"
INTEGER = r"\A\s*[+-]?\d+\s*\z"
BLANK = r"\A\s*\z"
NOT_A_NUMBER = r"\A\s*(?i:nan)\s*\z"

# Types that can be inferred for a string column, from narrowest to widest.
VALUE_TYPES = ("bigint", "double", "string")

# Scores and margins are compared at this precision so summation order does not affect results.
DECIMALS = 9


def strip(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_filled(text: Column) -> Column:
    """Check whether the text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | text.rlike(BLANK)


def to_number(text: Column) -> Column:
    """Parse text as a double, or return null if it is invalid. Never returns NaN or raises."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Check whether a double is neither infinite nor NaN."""
    return F.abs(number) < math.inf


def value_type_rank(text: Column) -> Column:
    """Return the `VALUE_TYPES` index of the narrowest matching type; null for missing values."""
    return (
        F.when(text.rlike(INTEGER) & text.try_cast("bigint").isNotNull(), 0)
        .when(text.rlike(NUMBER), 1)
        .when(~is_blank(text) & ~text.rlike(NOT_A_NUMBER), 2)
    )


def rounded(number: Column) -> Column:
    """Round to `DECIMALS` places, avoiding the decimal string conversion in Spark's `round`."""
    scale = float(10**DECIMALS)
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(number * scale) / scale + 0.0


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions)


def floor_div(number: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the full bigint range."""
    return F.call_function("div", number - F.pmod(number, divisor), F.lit(divisor))


def softplus(x: Column) -> Column:
    """Compute ln(1 + exp(x)) without overflow for large x."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1), deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def sql_double(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
