"""A keyed permutation of mixed-radix numbers, implemented as an alternating Feistel network in a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    conv,
    get,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    when,
)

_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return get(transform(array(value), lambda bound_value: body(bound_value)), 0)


def digit(value: Column, radix: Column | int) -> Column:
    """Build a struct for one digit of a mixed-radix number, where ``0 <= value < radix``."""
    return struct(
        value.cast("int").alias("value"), lit(radix).cast("int").alias("radix")
    )


def permute(
    digits: Column, key: Column, tweak: Column, inverse: bool = False
) -> Column:
    """Map a digit array to another with the same radices, using a bijection determined by ``key`` and ``tweak``.

    Rounds alternate between the digits at even and odd indices. Each round shifts one half, digit by digit, by a
    keyed SHA-256 of the other half, so the round can be inverted given that other half.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        def is_active(index: Column) -> Column:
            return index % 2 == round_index % 2

        def shift_digit(seed: Column, current: Column, index: Column) -> Column:
            shift = conv(
                substring(sha2(concat_ws(":", seed, index), 256), 1, 12), 16, 10
            ).cast("long")
            shifted = pmod(
                current["value"] + (-shift if inverse else shift), current["radix"]
            )
            return when(is_active(index), digit(shifted, current["radix"])).otherwise(
                current
            )

        inactive_half = F.filter(state["value"], lambda _, index: ~is_active(index))
        seed = sha2(
            concat_ws(
                ":",
                key,
                tweak,
                round_index,
                state["radix"].cast("string"),
                inactive_half.cast("string"),
            ),
            256,
        )
        return let(
            seed,
            lambda round_seed: transform(
                state, lambda current, index: shift_digit(round_seed, current, index)
            ),
        )

    rounds = sequence(lit(0), lit(_ROUNDS - 1))
    return aggregate(reverse(rounds) if inverse else rounds, digits, apply_round)
