"""Deterministic pseudo-random values derived from a seed and a row's key.

Unlike ``rand``, they are stable across row order, partitioning and task retries.
``purpose`` acts as a salt, keeping different uses of the same seed independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_key(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    """Return a pseudo-random long for sorting rows into a random order."""
    return xxhash64(lit(seed), lit(purpose), *key_cols)


def uniform(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    """Return a pseudo-random double, uniformly distributed in [0, 1)."""
    return shiftrightunsigned(random_key(seed, purpose, *key_cols), 11) / float(2**53)
