"""Fill history per member and drug in keyed state, used to find the fills adjacent to a new one without a scan.

Fills can arrive arbitrarily late, so history never expires. State per member-drug key is still bounded: a key with too
many fills is marked as hot, and its fills are offloaded to a table, where they can be processed in parallel.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rxsieve.functions.claims import day_number_to_date, service_day_number
from rxsieve.operators.signals.refills import MEMBER_DRUG_KEYS
from rxsieve.streaming.shards import (
    FILL_ARROW_SCHEMA,
    to_arrow_table,
    sort_fills,
    serialize_table,
    equals_next_row,
    shard_id_expr,
    deserialize_table,
)

MAX_FILLS_IN_STATE = 256

# Above this many buffered rows, a shard's hot keys are collapsed while its input is still being read.
MIN_ROWS_TO_COLLAPSE = 100_000

# Output row roles: a fill from this batch, a previously seen fill adjacent to it, a previously seen fill evicted from
# state, and a marker that flags the member-drug key as hot.
NEW = "new"
NEIGHBOUR = "neighbour"
HANDED_OVER = "handed_over"
CROWDED = "crowded"

_FILL_COLUMNS = ["day", "claim_id", "days_supply"]
_INPUT_SCHEMA = "member_id string, ndc string, day long, claim_id string, days_supply int, fills long"
_OUTPUT_SCHEMA = "member_id string, ndc string, day long, claim_id string, days_supply int, role string"
_STATE_SCHEMA = "fills binary"

# Each row is either a single fill or a hot key's summary row, with the fill count in ``fills``.
_COUNTED_FILL_SCHEMA = FILL_ARROW_SCHEMA.append(pa.field("fills", pa.int64()))


def _collapse_hot_keys(table: pa.Table) -> pa.Table:
    """Aggregate each member-drug key that exceeds ``MAX_FILLS_IN_STATE`` in this table alone into one summary row."""
    totals = table.group_by(MEMBER_DRUG_KEYS).aggregate(
        [*((name, "max") for name in _FILL_COLUMNS), ("fills", "sum")]
    )
    hot_keys = totals.rename_columns(table.column_names).filter(
        pc.field("fills") > MAX_FILLS_IN_STATE
    )
    other_fills = table.join(
        hot_keys.select(MEMBER_DRUG_KEYS), MEMBER_DRUG_KEYS, join_type="left anti"
    )
    return pa.concat_tables([other_fills.cast(hot_keys.schema), hot_keys])


def _collapse_hot_keys_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate hot keys before the shuffle so that they do not overload a single task."""
    for batch in batches:
        yield from _collapse_hot_keys(pa.Table.from_batches([batch])).to_batches()


def _collect_new_fills(arrivals: Iterable[pd.DataFrame]) -> pa.Table:
    new_fills = _COUNTED_FILL_SCHEMA.empty_table()
    collapse_threshold = MIN_ROWS_TO_COLLAPSE
    for pdf in arrivals:
        new_fills = pa.concat_tables(
            [new_fills, to_arrow_table(pdf, _COUNTED_FILL_SCHEMA)]
        )
        if new_fills.num_rows > collapse_threshold:
            new_fills = _collapse_hot_keys(new_fills)
            collapse_threshold = max(collapse_threshold, 2 * new_fills.num_rows)
    return new_fills


def recall_fills(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Add new fills to a shard's state and emit the existing fills immediately before or after them.

    For hot keys, emit a marker row and any fills evicted from state instead.
    """
    state_fills = (
        deserialize_table(*state.get)
        if state.exists
        else _COUNTED_FILL_SCHEMA.empty_table()
    )
    new_fills = _collect_new_fills(arrivals)
    fills = pa.concat_tables([state_fills, new_fills])
    fills = sort_fills(
        fills.append_column(
            "is_new", pa.array(np.arange(fills.num_rows) >= state_fills.num_rows)
        )
    )
    # Deduplicate resent fills, keeping the latest copy.
    fills = fills.filter(~equals_next_row(fills, _COUNTED_FILL_SCHEMA.names))

    is_new = fills["is_new"].to_numpy()
    fill_counts = fills["fills"].to_numpy()
    has_next_in_group = equals_next_row(fills, MEMBER_DRUG_KEYS)
    is_group_start = ~np.roll(has_next_in_group, 1)
    group_ids = np.cumsum(is_group_start) - 1
    group_totals = np.bincount(group_ids, fill_counts).astype(np.int64)[group_ids]
    is_hot_key = group_totals > MAX_FILLS_IN_STATE
    counted_fills = fills.select(FILL_ARROW_SCHEMA.names).append_column(
        "fills", pa.array(np.where(is_hot_key, group_totals, fill_counts))
    )
    state.update((serialize_table(counted_fills.filter(is_group_start | ~is_hot_key)),))

    is_adjacent_to_new = (has_next_in_group & np.roll(is_new, -1)) | (
        ~is_group_start & np.roll(is_new, 1)
    )
    role_masks = {
        NEIGHBOUR: ~is_hot_key & ~is_new & is_adjacent_to_new,
        HANDED_OVER: is_hot_key & ~is_new & (fill_counts == 1),
        CROWDED: is_hot_key
        & is_group_start
        & (np.bincount(group_ids, is_new)[group_ids] > 0),
    }
    for role, mask in role_masks.items():
        if mask.any():
            yield fills.select(FILL_ARROW_SCHEMA.names).filter(mask).to_pandas(
                use_threads=False
            ).assign(role=role)


def with_fill_history(claims: DataFrame, shards: int) -> DataFrame:
    """Union a stream's fills with their ``recall_fills`` output in the same micro-batch, tagged by ``role``."""
    fills = claims.select(
        *MEMBER_DRUG_KEYS, service_day_number().alias("day"), "claim_id", "days_supply"
    )
    history = (
        fills.withColumn("fills", lit(1).cast("long"))
        .mapInArrow(_collapse_hot_keys_in_batches, _INPUT_SCHEMA)
        .withColumn("shard", shard_id_expr(shards))
        .groupBy("shard")
        .applyInPandasWithState(
            recall_fills,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    combined = fills.withColumn("role", lit(NEW)).unionByName(history)
    return combined.withColumn("service_date", day_number_to_date(col("day"))).drop(
        "day"
    )
