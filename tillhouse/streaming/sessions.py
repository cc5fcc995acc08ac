"""Incremental sessionization of uploads per origin, with support for arbitrarily late data.

Spark's `session_window` needs a watermark to emit results incrementally, and processes each origin
in a single task. Instead, uploads are pre-aggregated into time slots the length of the session gap.
A slot can't span two sessions, so sessions are built by merging slots, at most 48 per origin per day.

Slots are partitioned by week, and sessions by the week in which they end. A batch reads only the
weeks it can affect, so its cost doesn't grow with the size of the history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import MINUTE, WEEK, plus_seconds, time_slot
from tillhouse.functions.objects import origin
from tillhouse.operators.keyed import prefilter_history
from tillhouse.schemas import Table
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.store import BUCKET_COLUMN, TableStore
from tillhouse.streaming.sink import (
    CONTINUOUS_MICROBATCH_TRIGGER,
    Batch,
    Trigger,
    compact_log,
    start_stream,
)

SESSION_GAP_SECONDS = 30 * MINUTE
_LONGEST_SESSION_KEY = "longest_session_seconds"

_SPAN_SCHEMA = {
    "origem": "string",
    "first_put_at": "timestamp",
    "last_put_at": "timestamp",
}
_METRICS_SCHEMA = {
    "uploads": "bigint",
    "distinct_etags": "bigint",
    "total_bytes": "bigint",
}
SESSIONS = Table("upload_sessions", {**_SPAN_SCHEMA, **_METRICS_SCHEMA})
UPLOAD_SLOTS = Table(
    "upload_slots",
    {
        **_SPAN_SCHEMA,
        "slot": "bigint",
        "etag": "string",
        "uploads": "bigint",
        "total_bytes": "bigint",
    },
)


def start_upload_sessions(
    store: TableStore,
    uploads: DataFrame,
    trigger: Trigger = CONTINUOUS_MICROBATCH_TRIGGER,
) -> StreamingQuery:
    """Maintain `SESSIONS`, recomputing only the sessions a batch creates, extends or merges."""
    upload_metrics_df = uploads.select(
        origin("object_key").alias("origem"),
        time_slot("put_at", SESSION_GAP_SECONDS).alias("slot"),
        "etag",
        F.col("put_at").alias("first_put_at"),
        F.col("put_at").alias("last_put_at"),
        F.lit(1).alias("uploads"),
        F.length("content").alias("total_bytes"),
    )

    def write_batch(batch: Batch) -> None:
        slots_part = store.write(
            UPLOAD_SLOTS, _bucket_by_week(_aggregate_by_slot(batch.rows)), bucketed=True
        )
        new_slots_df = store.read(UPLOAD_SLOTS, [slots_part])
        max_duration = store.marks.get(_LONGEST_SESSION_KEY, 0)
        session_weeks = _collect_overlapping_weeks(
            new_slots_df, SESSION_GAP_SECONDS, SESSION_GAP_SECONDS + max_duration
        )
        with Scratch(store.spark) as scratch:
            merged_df, metrics = scratch.stage_measured(
                _merge_slots_into_sessions(
                    store.read(SESSIONS, buckets=session_weeks), new_slots_df
                ),
                slots=F.sum(
                    F.when(
                        F.col("changed"),
                        F.size(_overlapping_slots(SESSION_GAP_SECONDS)),
                    )
                ),
                longest=F.max(
                    F.unix_seconds("last_put_at") - F.unix_seconds("first_put_at") + 1
                ),
            )
            slot_weeks = _collect_overlapping_weeks(merged_df.where("changed"))
            slots_df = store.read(
                UPLOAD_SLOTS, [*store.parts(UPLOAD_SLOTS), slots_part], slot_weeks
            )
            sessions_df = _recompute_session_metrics(
                merged_df, slots_df, metrics["slots"] or 0
            )
            sessions_part = store.write(
                SESSIONS, _bucket_by_week(sessions_df), bucketed=True
            )
        marks = store.retiring(SESSIONS, store.data_files(SESSIONS, session_weeks))
        marks |= batch.marks | {
            _LONGEST_SESSION_KEY: max(max_duration, metrics["longest"] or 0)
        }
        store.commit(append=[slots_part, sessions_part], marks=marks)
        if batch.merge_is_due:
            compact_log(
                store, UPLOAD_SLOTS, lambda df: _bucket_by_week(_aggregate_by_slot(df))
            )
            compact_log(store, SESSIONS, _bucket_by_week)

    return start_stream(upload_metrics_df, store, SESSIONS.name, write_batch, trigger)


def _bucket_by_week(spans: DataFrame) -> DataFrame:
    return spans.withColumn(BUCKET_COLUMN, time_slot("last_put_at", WEEK)).hint(
        "rebalance", BUCKET_COLUMN
    )


def _overlapping_slots(slot_seconds: int, before: int = 0, after: int = 0) -> Column:
    """Return the time slots overlapping a span padded by `before` and `after` seconds."""
    bounds = plus_seconds("first_put_at", -before), plus_seconds("last_put_at", after)
    return F.sequence(*(time_slot(bound, slot_seconds) for bound in bounds))


def _collect_overlapping_weeks(
    spans: DataFrame, before: int = 0, after: int = 0
) -> list[int]:
    weeks_df = spans.select(
        F.explode(_overlapping_slots(WEEK, before, after))
    ).distinct()
    return [week for (week,) in weeks_df.collect()]


def _aggregate_by_slot(uploads: DataFrame) -> DataFrame:
    return uploads.groupBy("origem", "slot", "etag").agg(
        F.min("first_put_at").alias("first_put_at"),
        F.max("last_put_at").alias("last_put_at"),
        F.sum("uploads").alias("uploads"),
        F.sum("total_bytes").alias("total_bytes"),
    )


def _merge_slots_into_sessions(
    sessions_df: DataFrame, new_slots_df: DataFrame
) -> DataFrame:
    """Merge new slots into the sessions. Sessions flagged as `changed` have stale metrics."""
    first_put_at = F.min("first_put_at").alias("first_put_at")
    last_put_at = F.max("last_put_at").alias("last_put_at")
    slot_spans_df = new_slots_df.groupBy("origem", "slot").agg(
        first_put_at, last_put_at
    )
    window = Window.partitionBy("origem").orderBy("first_put_at")
    prev_max_end = F.max("last_put_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.unionByName(slot_spans_df, allowMissingColumns=True)
        .withColumn(
            "after_gap",
            F.col("first_put_at") > plus_seconds(prev_max_end, SESSION_GAP_SECONDS),
        )
        .withColumn("session", F.count_if("after_gap").over(window))
        .groupBy("origem", "session")
        .agg(
            first_put_at,
            last_put_at,
            (F.count("slot") > 0).alias("changed"),
            *(F.max(name).alias(name) for name in _METRICS_SCHEMA),
        )
    )


def _recompute_session_metrics(
    sessions_df: DataFrame, slots_df: DataFrame, num_stale_slots: int
) -> DataFrame:
    join_keys = ["origem", "slot"]
    stale_df = sessions_df.where("changed").select(
        *_SPAN_SCHEMA, F.explode(_overlapping_slots(SESSION_GAP_SECONDS)).alias("slot")
    )
    recomputed_df = (
        prefilter_history(
            slots_df.drop("first_put_at", "last_put_at"),
            stale_df,
            join_keys,
            num_stale_slots,
        )
        .join(stale_df, join_keys)
        .groupBy(*_SPAN_SCHEMA)
        .agg(
            F.sum("uploads").alias("uploads"),
            F.count_distinct("etag").alias("distinct_etags"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )
    return (
        sessions_df.where("NOT changed")
        .select(*SESSIONS.columns)
        .unionByName(recomputed_df)
    )
