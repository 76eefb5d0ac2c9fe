"""One final refill-too-soon verdict per claim, emitted when the watermark closes its day, using bounded state.

Two stateful operators share the watermark. The first buffers each claim as its own state row until its day closes.
The second keeps, per member-drug key, the last fill across all closed days and the last fill of each open day; an
event-time timeout emits the former when more days close. This bounds a key's state to one fill per day, and even a
member with a third of all claims is distributed across all tasks, including when the emitted claims are sorted.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rxsieve.functions.claims import day_number_to_date, service_day_number
from rxsieve.operators.signals.refills import (
    MEMBER_DRUG_KEYS,
    MIN_USED_FRACTION,
    is_early_refill,
    with_previous_fill,
)
from rxsieve.sources.folders import unique_folder_path
from rxsieve.sources.merged_table import MergedTable
from rxsieve.streaming.batches import add_once
from rxsieve.streaming.intake import Arrival, Intake, day_window, late_table, noon_of
from rxsieve.streaming.shards import (
    FILL_ARROW_SCHEMA,
    to_arrow_table,
    sort_fills,
    serialize_table,
    equals_next_row,
    resolve_shard_count,
    shard_id_expr,
    deserialize_table,
)

VERDICTS_SCHEMA = """
    claim_id string, member_id string, ndc string, delivery_no int,
    verdict string, previous_claim_id string, gap_days int, days_early int
"""

_CLAIM_COLUMNS = ["claim_id", *MEMBER_DRUG_KEYS, "delivery_no"]
_FILL_SCHEMA = (
    "member_id string, ndc string, day long, claim_id string, days_supply int"
)
_STATE_SCHEMA = "fills binary, claim_ids array<string>"
_STATE_ARROW_SCHEMA = FILL_ARROW_SCHEMA.append(pa.field("is_closed", pa.bool_()))


def verdict_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the table of verdicts for on-time claims whose day has closed."""
    return MergedTable(spark, f"{output_dir}/verdicts", VERDICTS_SCHEMA)


def _with_end_of_day_markers(claims: DataFrame) -> DataFrame:
    """Return a delivery's fills plus a copy of the last fill per member, drug and day, flagged with ``ends_day``."""
    last_fills = claims.groupBy(*MEMBER_DRUG_KEYS, "service_date").agg(
        F.max(struct("claim_id", "days_supply")).alias("fill")
    )
    markers = last_fills.select(
        *MEMBER_DRUG_KEYS, "service_date", "fill.*", lit(True).alias("ends_day")
    )
    fills = claims.select(
        *_CLAIM_COLUMNS, "service_date", "days_supply", lit(False).alias("ends_day")
    )
    return fills.unionByName(markers, allowMissingColumns=True)


def _load_fills_from_state(state: GroupState) -> pa.Table:
    if not state.exists:
        return _STATE_ARROW_SCHEMA.empty_table()
    payload, claim_ids = state.get
    return (
        deserialize_table(payload)
        .append_column("claim_id", pa.array(claim_ids, pa.string()))
        .select(_STATE_ARROW_SCHEMA.names)
    )


def remember_last_fills(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a shard's state. For each member-drug key with newly closed days, emit the last fill before those days.

    State holds each key's fills in day order, and only the first can belong to a closed day. Claim ids are stored
    outside the serialized table so that Spark's state reader shows which claims are in state.
    """
    new_fills = (
        to_arrow_table(pdf.assign(is_closed=False), _STATE_ARROW_SCHEMA)
        for pdf in arrivals
    )
    fills = pa.concat_tables([_load_fills_from_state(state), *new_fills])
    fills = sort_fills(fills.filter(fills["day"].is_valid()))
    if not fills.num_rows:
        return
    last_daily_fills = fills.filter(~equals_next_row(fills, [*MEMBER_DRUG_KEYS, "day"]))

    event_times_ms = noon_of(last_daily_fills["day"].to_numpy())
    is_closed = event_times_ms < state.getCurrentWatermarkMs()
    is_superseded = equals_next_row(last_daily_fills, MEMBER_DRUG_KEYS) & np.roll(
        is_closed, -1
    )
    state_fills = (
        last_daily_fills.select(FILL_ARROW_SCHEMA.names)
        .append_column("is_closed", pa.array(is_closed))
        .filter(~is_superseded)
    )
    state.update(
        (
            serialize_table(state_fills.drop_columns("claim_id")),
            state_fills["claim_id"].to_numpy().tolist(),
        )
    )
    if not is_closed.all():
        state.setTimeoutTimestamp(int(event_times_ms[~is_closed].min()))
    if (should_emit := is_superseded & last_daily_fills["is_closed"].to_numpy()).any():
        yield last_daily_fills.select(FILL_ARROW_SCHEMA.names).filter(
            should_emit
        ).to_pandas(use_threads=False)


def emit_closed_fills(input_stream: DataFrame, shards: int) -> DataFrame:
    """Emit the claims of newly closed days, plus each key's preceding fill with a null ``delivery_no``."""
    # Spark applies these filters before the watermark, so both must keep the rows that only serve to advance it.
    fills, markers = (
        input_stream.where(~col("ends_day").eqNullSafe(excluded))
        for excluded in (True, False)
    )
    buffered_fills = fills.groupBy(
        day_window(), *_CLAIM_COLUMNS, "service_date", "days_supply"
    ).agg(count("claim_id").alias("copies"))
    previous_fills = (
        markers.select(
            *MEMBER_DRUG_KEYS,
            service_day_number().alias("day"),
            "claim_id",
            "days_supply",
            "event_time",
        )
        .withColumn("shard", shard_id_expr(shards))
        .groupBy("shard")
        .applyInPandasWithState(
            remember_last_fills,
            _FILL_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn("service_date", day_number_to_date(col("day")))
    )
    return (
        buffered_fills.where("copies > 0")
        .unionByName(previous_fills, allowMissingColumns=True)
        .drop("window", "copies", "day")
    )


def classify_fills(
    fills: DataFrame, min_used_share: float = MIN_USED_FRACTION
) -> DataFrame:
    """Classify each claim from ``emit_closed_fills`` as 'first', 'early' or 'ok'."""
    is_early = is_early_refill(min_used_share)
    verdict = (
        when(col("previous_claim_id").isNull(), "first")
        .when(is_early, "early")
        .otherwise("ok")
    )
    days_early = when(is_early, col("days_early")).alias("days_early")
    claims = with_previous_fill(fills).where(col("delivery_no").isNotNull())
    return claims.select(
        *_CLAIM_COLUMNS,
        verdict.alias("verdict"),
        "previous_claim_id",
        "gap_days",
        days_early,
    )


def read_all_verdicts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the stored verdicts plus the late claims, which get the verdict 'late'."""
    late_claims = (
        late_table(spark, output_dir)
        .read()
        .select(*_CLAIM_COLUMNS, lit("late").alias("verdict"))
    )
    return (
        verdict_table(spark, output_dir)
        .read()
        .unionByName(late_claims, allowMissingColumns=True)
    )


def stream_refill_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrival: Arrival = Arrival(),
    min_used_share: float = MIN_USED_FRACTION,
    shards: int | None = None,
) -> DataFrame:
    """Assign each incoming claim a final refill verdict when its day closes, and store late claims separately.

    If the stream will grow far beyond its first run, set ``shards`` to one per 40,000 expected claims.
    """
    folder = output_dir or unique_folder_path(spark, "refill-verdicts")
    verdicts = verdict_table(spark, folder)

    def write_verdicts(fills: DataFrame, batch_id: int) -> None:
        add_once(verdicts, batch_id, classify_fills(fills, min_used_share))

    intake = Intake(spark, folder, arrival, _with_end_of_day_markers)
    closed_fills = emit_closed_fills(
        intake.stream(), resolve_shard_count(spark, data_dir, folder, shards)
    )
    intake.run(data_dir, closed_fills, write_verdicts)
    return read_all_verdicts(spark, folder)
