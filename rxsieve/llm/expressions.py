"""Column expressions that operate within a document: spans, run-length encoded bitmaps and regex matches."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

# Appending copies the array, so long arrays are built in blocks of this many elements.
STATES_PER_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def scan_array(
    values: Column, start: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return a prefix scan: ``start``, followed by ``step(previous_state, value)`` for each of ``values``."""

    def append_state(states: Column, value: Column) -> Column:
        return concat(
            states, array(let(element_at(states, -1), lambda state: step(state, value)))
        )

    def append_block(blocks: Column, block_start: Column) -> Column:
        last_state = F.slice(element_at(blocks, -1), -1, 1)
        states = aggregate(
            F.slice(values, block_start, STATES_PER_BLOCK), last_state, append_state
        )
        return concat(blocks, array(F.slice(states, 2, STATES_PER_BLOCK)))

    block_starts = sequence(lit(1), size(values) + 1, lit(STATES_PER_BLOCK))
    return flatten(aggregate(block_starts, array(array(start)), append_block))


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval [``start``, ``end``)."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return the result in ascending order."""

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, index: (index == 0) | (start > get(ends, index - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, index: coalesce(get(starts, index + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    boundaries = array(sort_array(spans["start"]), sort_array(spans["end"]))
    return let(boundaries, lambda pair: merge(pair[0], pair[1]))


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans produced by ``merge_spans``."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def keep_runs(dropped_spans: Column, num_parts: Column) -> Column:
    """Run-length encode a keep bitmap over ``num_parts`` parts, given ``dropped_spans`` from ``merge_spans``.

    Kept and dropped runs alternate. The first and last runs are kept runs and may be empty.
    """
    boundaries = flatten(
        transform(dropped_spans, lambda x: array(x["start"], x["end"]))
    )
    return let(
        concat(boundaries, array(num_parts)),
        lambda ends: transform(
            ends, lambda end, index: end - coalesce(get(ends, index - 1), lit(0))
        ),
    )


def join_kept_parts(parts: Column, run_lengths: Column, separator: str) -> Column:
    """Join the ``parts`` selected by an ``keep_runs`` bitmap into one string."""
    keep_mask = flatten(
        transform(
            run_lengths, lambda length, index: array_repeat(index % 2 == 0, length)
        )
    )
    return array_join(
        zip_with(keep_mask, parts, lambda is_kept, part: when(is_kept, part)), separator
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th element of ``replacements``."""
    segments = zip_with(
        split(text, pattern),
        replacements,
        lambda prefix, value: concat_ws("", prefix, value),
    )
    return array_join(segments, "")
