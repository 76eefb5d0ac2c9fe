"""Join, key lookup and union helpers."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from rxsieve.functions.numeric import any_of
from rxsieve.session import get_shuffle_partitions

# Shuffle hash join limits. A table below the minimum is likely to be broadcast; the maximum bounds a task's hash table.
MIN_HASHED_ROWS = 100_000
MAX_HASHED_ROWS_PER_TASK = 250_000

# Maximum number of keys pushed down as a scan filter. With more keys, few pages could be skipped anyway.
MAX_NAMED_KEYS = 500

# Parquet checks a page against each value of an IN list up to this size, but only against the range of a longer one.
KEYS_PER_IN_FILTER = 10

# The Bloom filter has a false positive rate of about 1% until it reaches its maximum size.
KEYS_PER_BLOOM_WORD = 4
BLOOM_BITS_PER_KEY = 4
MAX_FILTER_WORDS = 2_000_000


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    at_most: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using null-safe equality.

    There is no broadcast hint, because most lookup tables grow with the claims data. Spark broadcasts those it
    measures as small; otherwise adaptive query execution splits skewed partitions across tasks. Skew handling
    requires each side to have its own shuffle, which a table just grouped by the same keys would lack under
    plain equality. Null-safe equality hashes differently, so skew handling always applies.

    ``at_most`` is a known upper bound on the table's row count. If it guarantees that each partition fits in memory,
    a shuffle hash join is used to avoid sorting ``rows``.
    """
    if (
        at_most
        and MIN_HASHED_ROWS
        <= at_most
        <= MAX_HASHED_ROWS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    ):
        table = table.hint("shuffle_hash")
    key_cols = [keys] if isinstance(keys, str) else keys
    key_aliases = {name: f"_key_{name}" for name in key_cols}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def isin_null_safe(key: str, values: Collection) -> Column:
    """Build a null-safe IN predicate on ``key`` that lets a scan skip the pages between ``values``."""
    non_null = sorted(set(values) - {None})
    filters = [
        col(key).isin(non_null[start : start + KEYS_PER_IN_FILTER])
        for start in range(0, len(non_null), KEYS_PER_IN_FILTER)
    ]
    return any_of([*filters, isnull(key)] if None in values else filters)


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Keep the rows whose ``key`` is in the materialized ``keys_df``, plus false positives. Use before a wide join.

    ``rows`` is not shuffled: it is tested against a Bloom filter, broadcast as at most ``MAX_FILTER_WORDS`` longs.
    With ``how="anti"``, return the remaining rows, whose keys are definitely not in ``keys_df``.
    """
    word_count = min(keys_df.count() // KEYS_PER_BLOOM_WORD + 1, MAX_FILTER_WORDS)
    word_index = pmod(xxhash64(key), lit(word_count))
    bitmask = lit(0)
    for bit_index in (
        shiftright(F.hash(key), 6 * i).bitwiseAND(63) for i in range(BLOOM_BITS_PER_KEY)
    ):
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


class KeyedTable:
    """A materialized table, clustered by ``keys``, for repeated batch lookups.

    Small lookups read only the matching pages. The first large lookup caches the table on the executors, partitioned
    by key, so later ones neither read nor shuffle it again. Partitions lost with an executor are reread from storage.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self._table, self._keys = table, list(keys)
        self._resident: DataFrame | None = None

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys are in ``keys_df``, using null-safe equality."""
        distinct_keys = keys_df.select(self._keys).distinct()
        filter_values = [
            value
            for (value,) in keys_df.select(self._keys[0])
            .distinct()
            .limit(MAX_NAMED_KEYS + 1)
            .collect()
        ]
        if len(filter_values) <= MAX_NAMED_KEYS:
            return join_lookup(
                self._table.filter(isin_null_safe(self._keys[0], filter_values)),
                distinct_keys,
                self._keys,
                "semi",
            )
        key = (
            struct(*self._keys)
            .cast(self._table.select(self._keys).schema.toNullable())
            .alias("_key")
        )
        if self._resident is None:
            num_partitions = get_shuffle_partitions(keys_df.sparkSession)
            self._resident = (
                self._table.select("*", key)
                .repartition(num_partitions, "_key")
                .persist()
            )
            # Populate the cache first; only then does the planner use its partitioning.
            self._resident.count()
        return self._resident.join(
            distinct_keys.select(key).hint("shuffle_hash"), "_key", "semi"
        ).drop("_key")

    def close(self) -> None:
        """Release the cache."""
        if self._resident is not None:
            self._resident.unpersist()


def union_all(*tables: DataFrame) -> DataFrame:
    """Union tables with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)
