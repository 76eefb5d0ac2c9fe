"""Array literals and generator expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, inline, lit, struct


def double_array(values: Sequence[float]) -> Column:
    """Build an array literal, sent to the JVM as a single JSON string rather than one call per element."""
    return from_json(lit(json.dumps(list(values))), "array<double>")


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown, which would evaluate the expression again."""
    return explode(array(value))


def explode_variants(
    label_col: str, variants: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Generate one row per variant, with its name in ``label_col`` and its expressions as columns."""
    return inline(
        array(
            *(
                struct(
                    lit(name).alias(label_col),
                    *(value.alias(column) for column, value in columns.items())
                )
                for name, columns in variants.items()
            )
        )
    )
