"""Detect uploads with no arrival event within the deadline. Either stream may be arbitrarily late.

A stream-stream anti join would need a watermark and would pair every upload of an object with
every event. Instead, time is divided into slots the length of the deadline. An upload is notified
if and only if its slot's last event is at or after the upload, or the next slot's first event is
within the deadline, so two timestamps per object and slot summarize all events. Both tables are
partitioned by week, and a batch reads and rewrites only the weeks it affects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import MINUTE, WEEK, plus_seconds, time_slot
from tillhouse.operators.keyed import skew_join, prefilter_history
from tillhouse.operators.notifications import explode_events
from tillhouse.schemas import OBJECT_ADDRESS, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.store import BUCKET_COLUMN, TableStore
from tillhouse.streaming.sink import (
    CONTINUOUS_MICROBATCH_TRIGGER,
    Batch,
    Trigger,
    compact_log,
    start_stream,
)

NOTIFICATION_DEADLINE_SECONDS = 5 * MINUTE

_ADDRESS_SCHEMA = dict.fromkeys(OBJECT_ADDRESS, "string")
_SLOT_KEY = [*OBJECT_ADDRESS, "slot"]
UNNOTIFIED_UPLOADS = Table(
    "unnotified_uploads",
    {"delivery_id": "bigint", **_ADDRESS_SCHEMA, "put_at": "timestamp"},
)
EVENT_SLOTS = Table(
    "event_slots",
    {
        **_ADDRESS_SCHEMA,
        "slot": "bigint",
        "last_event": "timestamp",
        "next_slots_first": "timestamp",
    },
)


def start_unnotified_uploads(
    store: TableStore,
    uploads: DataFrame,
    notifications: DataFrame,
    trigger: Trigger = CONTINUOUS_MICROBATCH_TRIGGER,
) -> StreamingQuery:
    """Track unmatched uploads in `UNNOTIFIED_UPLOADS`, removing them if a match arrives later."""
    events_df = explode_events(notifications).select(*OBJECT_ADDRESS, "received_at")
    combined_df = uploads.select(*UNNOTIFIED_UPLOADS.columns).unionByName(
        events_df, allowMissingColumns=True
    )

    def write_batch(batch: Batch) -> None:
        new_uploads_df = batch.rows.where(F.isnotnull("put_at")).drop("received_at")
        new_events_df = batch.rows.where(F.isnull("put_at"))
        with Scratch(store.spark) as scratch:
            slots_part, new_uploads_df = run_concurrently(
                store.spark,
                lambda: store.write(
                    EVENT_SLOTS,
                    _bucket_by_week(_assign_events_to_slots(new_events_df)),
                    bucketed=True,
                ),
                lambda: scratch.stage(_with_slot(new_uploads_df)),
            )
            new_slots_df = store.read(EVENT_SLOTS, [slots_part])
            affected_weeks_df = (
                new_uploads_df.select(_week_from_slot())
                .union(new_slots_df.select(_week_from_slot()))
                .distinct()
            )
            weeks = [week for (week,) in affected_weeks_df.collect()]
            pending_df = _with_slot(
                store.read(UNNOTIFIED_UPLOADS, buckets=weeks)
            ).unionByName(new_uploads_df)
            slots_df = store.read(
                EVENT_SLOTS, [*store.parts(EVENT_SLOTS), slots_part], weeks
            )
            slots_df = prefilter_history(
                slots_df, pending_df, _SLOT_KEY, pending_df.count()
            )
            unnotified_df = _bucket_by_week(
                _find_unnotified_uploads(pending_df, slots_df)
            )
            unnotified_part = store.write(
                UNNOTIFIED_UPLOADS, unnotified_df, bucketed=True
            )
        retired_file_marks = store.retiring(
            UNNOTIFIED_UPLOADS, store.data_files(UNNOTIFIED_UPLOADS, weeks)
        )
        store.commit(
            append=[slots_part, unnotified_part], marks=batch.marks | retired_file_marks
        )
        if batch.merge_is_due:
            compact_log(
                store, EVENT_SLOTS, lambda df: _bucket_by_week(_merge_slots(df))
            )
            compact_log(
                store, UNNOTIFIED_UPLOADS, lambda df: _bucket_by_week(_with_slot(df))
            )

    return start_stream(
        combined_df, store, UNNOTIFIED_UPLOADS.name, write_batch, trigger
    )


def _with_slot(uploads: DataFrame) -> DataFrame:
    return uploads.withColumn(
        "slot", time_slot("put_at", NOTIFICATION_DEADLINE_SECONDS)
    )


def _week_from_slot() -> Column:
    return F.floor(F.col("slot") / (WEEK // NOTIFICATION_DEADLINE_SECONDS))


def _bucket_by_week(df: DataFrame) -> DataFrame:
    return df.withColumn(BUCKET_COLUMN, _week_from_slot()).hint(
        "rebalance", BUCKET_COLUMN
    )


def _assign_events_to_slots(events_df: DataFrame) -> DataFrame:
    """Assign each event to its own slot and the previous one, then aggregate by object and slot."""
    received_at = F.col("received_at")
    is_own_slot = F.col("back") == 0
    exploded_df = events_df.withColumn("back", F.explode(F.lit([0, 1]))).withColumns(
        {
            "slot": time_slot(received_at, NOTIFICATION_DEADLINE_SECONDS)
            - F.col("back"),
            "last_event": F.when(is_own_slot, received_at),
            "next_slots_first": F.when(~is_own_slot, received_at),
        }
    )
    return _merge_slots(exploded_df)


def _merge_slots(slots_df: DataFrame) -> DataFrame:
    return slots_df.groupBy(*_SLOT_KEY).agg(
        F.max("last_event").alias("last_event"),
        F.min("next_slots_first").alias("next_slots_first"),
    )


def _find_unnotified_uploads(uploads: DataFrame, slots_df: DataFrame) -> DataFrame:
    in_own_slot = F.col("last_event") >= F.col("put_at")
    in_next_slot = F.col("next_slots_first") <= plus_seconds(
        "put_at", NOTIFICATION_DEADLINE_SECONDS
    )
    is_notified = F.coalesce(in_own_slot | in_next_slot, F.lit(False))
    return skew_join(uploads, _merge_slots(slots_df), _SLOT_KEY, "left").where(
        ~is_notified
    )
