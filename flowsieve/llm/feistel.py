"""A keyed permutation of mixed-radix digit strings, implemented with Spark SQL functions.

This is a Feistel network with digit-wise addition, based on FFX (Bellare, Rogaway and Spies, 2010).
The two halves are the digits at even and odd indices. Each round adds offsets to one half, derived
with SHA-256 from the key and the other half, so the mapping is invertible and collision-free.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def permute(
    digits: Column, radices: Column, tweak: Column, key: str, inverse: bool = False
) -> Column:
    """Encrypt or decrypt an array of digits, each below its radix, with one mapping per tweak."""
    rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))

    def apply_round(state: Column, round_idx: Column) -> Column:
        def is_in_active_half(index: Column) -> Column:
            return index % 2 == round_idx % 2

        def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
            shift = F.pmod(F.xxhash64(seed, index), radices[index])
            result = F.pmod(
                digit - shift if inverse else digit + shift, radices[index]
            ).cast("int")
            return F.when(is_in_active_half(index), result).otherwise(digit)

        other_half = F.filter(state, lambda _, index: ~is_in_active_half(index))
        parts = (F.lit(key), tweak, radices, round_idx, other_half)
        digest = F.sha2(F.concat_ws("|", *(part.cast("string") for part in parts)), 256)
        return let(
            digest,
            lambda seed: F.transform(state, lambda d, i: shift_digit(seed, d, i)),
        )

    return F.aggregate(F.reverse(rounds) if inverse else rounds, digits, apply_round)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and bind it for use in `body`.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
