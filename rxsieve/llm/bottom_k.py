"""Document fingerprints as bottom-k sketches (Broder, 1997; Beyer et al., 2007), using only built-in functions.

A sketch is the sorted array of the ``k`` smallest distinct shingle hashes. It contains every shingle hash up to its
maximum, so two sketches give a uniform sample of both texts. Estimates have a relative error of about 1 / sqrt(k),
and are exact for texts with fewer than ``k`` distinct shingles.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rxsieve.llm.corpus import WORD_PATTERN, unique_column_name
from rxsieve.llm.expressions import let, find_matches
from rxsieve.operators.common.ranks import top_per_group

MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds, merges and compares sketches. Only sketches built with the same settings can be combined."""

    k: int = 128
    shingle_words: int = 5

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of the full text, lowercased and split on ASCII whitespace.

        Null, empty or blank text produces an empty sketch. Text shorter than ``shingle_words`` forms one shingle.
        """

        def hash_shingles(words: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                shingle = (
                    get(words, start + offset) for offset in range(self.shingle_words)
                )
                return shiftrightunsigned(xxhash64(*shingle), 1)

            starts = sequence(
                lit(0), greatest(size(words) - self.shingle_words, lit(0))
            )
            return when(size(words) > 0, transform(starts, hash_shingle_at)).otherwise(
                array()
            )

        return self._smallest(
            let(find_matches(lower(text), WORD_PATTERN), hash_shingles)
        )

    def with_sketch(self, documents: DataFrame) -> DataFrame:
        """Add a ``sketch`` column computed from ``text``, replacing any existing column of that name.

        Rows are processed independently of their id, so duplicates are preserved. Empty input produces empty output.
        """
        return documents.withColumn("sketch", self.sketch(col("text")))

    def compare_texts(self, df: DataFrame, other_cols: Sequence[str]) -> DataFrame:
        """Add the ``fingerprint`` and ``distinct_shingles`` of ``text``, and compare it with ``other_cols``.

        Each entry names another text column, such as a different revision, and adds ``<name>_fingerprint``,
        ``near_<name>`` and ``contained_in_<name>``. Existing columns with these names are replaced. Edge cases are
        handled as in ``sketch`` and ``with_sketch``.
        """
        sketch_cols = {
            name: unique_column_name(df, f"sketch_{i}")
            for i, name in enumerate(["text", *other_cols])
        }
        text_sketch = col(sketch_cols["text"])
        metrics = {
            "fingerprint": sketch_to_hex(text_sketch),
            "distinct_shingles": self.distinct_shingles(text_sketch),
        }
        for name in other_cols:
            metrics[f"{name}_fingerprint"] = sketch_to_hex(col(sketch_cols[name]))
            metrics[f"near_{name}"] = self.resemblance(
                text_sketch, col(sketch_cols[name])
            )
            metrics[f"contained_in_{name}"] = self.containment(
                text_sketch, col(sketch_cols[name])
            )
        sketched_df = df.withColumns(
            {
                sketch_col: self.sketch(col(name))
                for name, sketch_col in sketch_cols.items()
            }
        )
        return sketched_df.withColumns(metrics).drop(*sketch_cols.values())

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingles."""
        return self._smallest(concat(left, right))

    def merge_groups(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge into one ``sketch`` per group of ``keys``, such as the parts of a book or the documents of a source.

        Each task sends at most ``k`` hashes per group to the final merge, so groups can be arbitrarily large.
        """
        hash_col = unique_column_name(df, "hash")
        rank_col = unique_column_name(df, "rank")
        hashes_df = df.select(*keys, explode_outer("sketch").alias(hash_col)).distinct()
        bottom_k_df = top_per_group(
            hashes_df, keys, [asc_nulls_last(hash_col)], self.k, rank_col
        )
        return bottom_k_df.groupBy(*keys).agg(
            sort_array(collect_list(hash_col)).alias("sketch")
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
        return coalesce(
            self._shared_part(array_union(left, right), left, right), lit(1.0)
        )

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of the shingles of ``part`` that also occur in ``whole``; 1 if ``part`` is empty.

        Returns null if ``part`` is so much smaller than ``whole`` that none of its shingles are sampled.
        """
        return when(size(part) == 0, 1.0).otherwise(
            self._shared_part(part, part, whole)
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles in the text."""
        estimate = try_divide(
            lit((self.k - 1) * float(MAX_HASH)), get(sketch, self.k - 1)
        )
        return coalesce(estimate, size(sketch).cast("double"))

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.k)

    def _shared_part(self, hashes: Column, left: Column, right: Column) -> Column:
        """Return the fraction of ``hashes`` found in both sketches, within the range where both are complete."""
        threshold = least(get(left, self.k - 1), get(right, self.k - 1), lit(MAX_HASH))
        sample = F.filter(hashes, lambda value: value <= threshold)
        return try_divide(size(array_intersect(left, right)), size(sample))


def sketch_to_hex(sketch: Column) -> Column:
    """Serialize a sketch as a string of 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def sketch_from_hex(hex_string: Column) -> Column:
    """Parse a sketch serialized by ``sketch_to_hex``."""
    return transform(
        find_matches(hex_string, ".{16}"),
        lambda digits: conv(digits, 16, 10).cast("long"),
    )
