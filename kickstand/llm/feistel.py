"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda computed: body(computed))[0]


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Map an array of digits bijectively to another array with the same radices.

    The digits at even and odd indices form the two halves of a Feistel network. Each round adds a
    keyed SHA-256 of one half to the other, digit by digit. Every digit stays below its radix, so
    no cycle walking is needed. Set `inverse` to apply the inverse permutation.
    """
    rounds = F.sequence(F.lit(0), F.lit(_NUM_ROUNDS - 1))
    sign = -1 if inverse else 1

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_active(index: Column) -> Column:
            return (index + round_number) % 2 == 0

        def shift_digit(round_hash: Column, digit: Column, index: Column) -> Column:
            offset = F.pmod(F.xxhash64(round_hash, index), radices[index])
            shifted = F.pmod(digit + sign * offset, radices[index])
            return F.when(is_active(index), shifted).otherwise(digit)

        fixed_half = F.filter(state, lambda _, index: ~is_active(index))
        message = F.concat_ws(
            "|", key, round_number, radices.cast("string"), fixed_half.cast("string")
        )
        return let(
            F.sha2(message, 256),
            lambda round_hash: F.transform(
                state, lambda digit, index: shift_digit(round_hash, digit, index)
            ),
        )

    initial_state = digits.cast("array<bigint>")
    return F.aggregate(
        F.reverse(rounds) if inverse else rounds, initial_state, apply_round
    )
