"""A keyed permutation of tuples of bounded integers, as a column expression.

Implements an alternating mixed-radix Feistel network, as in FFX (Bellare, Rogaway and Spies, 2010). Each round shifts
every other value, modulo its range, by a keyed SHA-256 hash of the remaining values. Rounds are invertible, so
distinct tuples never collide. This is not a certified implementation of FF1.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from rxsieve.llm.expressions import let

NUM_ROUNDS = 10


def between(lower: Column | int, upper: Column | int) -> Column:
    """Build the inclusive range of a single value, for use with ``permute``."""
    return struct(lit(lower).alias("lowest"), (lit(upper) - lower + 1).alias("size"))


def _run_rounds(symbols: Column, ranges: Column, key: Column) -> Column:
    def apply_round(state: Column, round_number: Column) -> Column:
        def is_shifted(index: Column) -> Column:
            return (index + round_number) % 2 == 0

        def shift_half(digest: Column) -> Column:
            def shift(symbol: Column, index: Column) -> Column:
                offset = conv(
                    substring(sha2(concat_ws("|", digest, index), 256), 1, 15), 16, 10
                ).cast("long")
                return when(
                    is_shifted(index), (symbol + offset) % ranges[index]["size"]
                ).otherwise(symbol)

            return transform(state, shift)

        other_half = F.filter(state, lambda _, index: ~is_shifted(index)).cast(
            "array<string>"
        )
        return let(
            sha2(concat_ws("|", key, round_number, size(state), other_half), 256),
            shift_half,
        )

    return aggregate(
        sequence(lit(1), lit(NUM_ROUNDS)), symbols.cast("array<long>"), apply_round
    )


def permute(
    values: Column, get_range: Callable[[Column, Column], Column], key: Column
) -> Column:
    """Apply the permutation for ``key`` to an integer array, keeping each value within its original range.

    ``get_range(value, index)`` returns that range, built with ``between``. It must return the same range for every
    value in it.
    """

    def permute_in_ranges(ranges: Column) -> Column:
        symbols = zip_with(
            values, ranges, lambda value, bounds: value - bounds["lowest"]
        )
        permuted = _run_rounds(symbols, ranges, key)
        return zip_with(
            permuted,
            ranges,
            lambda symbol, bounds: (symbol + bounds["lowest"]).cast("int"),
        )

    return let(transform(values, get_range), permute_in_ranges)
