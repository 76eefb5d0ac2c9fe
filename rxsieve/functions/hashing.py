"""Row hashing, for comparing rows without shuffling their contents."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, xxhash64


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. ``xxhash64`` skips nulls, so each column's null flag is hashed too."""
    return xxhash64(*(expr for name in columns for expr in (isnull(name), col(name))))
