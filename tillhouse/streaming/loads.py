"""Streaming file ingestion. Each micro-batch runs as one load.

Content hashes and sale keys never expire, so they are looked up in the lake rather than held in
watermarked streaming state.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import deliveries
from tillhouse.operators.keyed import anti_join, last_per_key
from tillhouse.operators.notifications import arrival_events
from tillhouse.plans.load import Load
from tillhouse.plans.run import Run
from tillhouse.schemas import EVENTS, LANDED_FILES, OBJECT_ADDRESS
from tillhouse.sources import landing
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.store import Part
from tillhouse.streaming.sink import (
    CONTINUOUS_MICROBATCH_TRIGGER,
    Batch,
    Trigger,
    start_stream,
)

DEFAULT_LOAD_TRIGGER: Trigger = {"processingTime": "5 seconds"}


def start_upload_loads(
    lake: Lake,
    catalog: DataFrame,
    uploads: DataFrame,
    trigger: Trigger = CONTINUOUS_MICROBATCH_TRIGGER,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Load a stream of uploads. `after_batch` is called once a batch is committed."""

    def load_batch(batch: Batch, run: Run, scratch: Scratch) -> None:
        load_input = deliveries.from_uploads(batch.rows, run.started_at, scratch)
        Load(lake, load_input, catalog, run, scratch).execute(marks=batch.marks)

    return _start_load_stream(
        uploads, lake, "uploads", load_batch, trigger, after_batch
    )


def start_folder_loads(
    lake: Lake,
    catalog: DataFrame,
    folder: str,
    trigger: Trigger = DEFAULT_LOAD_TRIGGER,
    after_batch: Callable[[int], None] | None = None,
    skip_suffixes: Sequence[str] = (),
) -> StreamingQuery:
    """Poll a folder and load every new or overwritten file, regardless of name or size.

    The executors list the folder on each trigger. A file counts as a delivery if its modification
    time or size differs from its last delivered version, which the lake records in the same commit
    as the load. Deliveries from one trigger share a received timestamp and are loaded in bucket and
    key order. Source files are never modified. Files whose names end in one of `skip_suffixes`,
    such as an uploader's temporary files, are skipped with the outcome 'ignorado'.
    """

    def load_batch(batch: Batch, run: Run, scratch: Scratch) -> None:
        listing_df = landing.list_files(lake.spark, folder)
        delivered_df = last_per_key(
            lake.read(LANDED_FILES), ["location"], ["lake_version"]
        )
        changed_df = listing_df.join(delivered_df, listing_df.columns, "left_anti")
        changed_df, metrics = scratch.stage_measured(changed_df, files=F.count("*"))
        if metrics["files"] or not lake.version:
            version_col = F.lit(lake.version).alias("lake_version")
            landed_part = lake.write(LANDED_FILES, changed_df.select("*", version_col))
            files_df = landing.read_listed(changed_df, folder, skip_suffixes)
            files_df = files_df.withColumn("put_at", F.lit(run.started_at))
            load_input = deliveries.from_files(
                files_df, OBJECT_ADDRESS, run.started_at, scratch
            )
            Load(lake, load_input, catalog, run, scratch).execute(
                along_with=[landed_part], marks=batch.marks
            )

    # Poll using a rate source: Spark's file source skips overwritten, empty and hidden files.
    rate_df = lake.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return _start_load_stream(
        rate_df, lake, "folder_listings", load_batch, trigger, after_batch
    )


def start_notified_loads(
    lake: Lake,
    catalog: DataFrame,
    read_uploads: Callable[[], DataFrame],
    notifications: DataFrame,
    trigger: Trigger = CONTINUOUS_MICROBATCH_TRIGGER,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Parse a stream of notifications into arrival events and load the referenced objects.

    `read_uploads` is called for every batch to pick up newly landed objects.
    """

    def load_batch(batch: Batch, run: Run, scratch: Scratch) -> None:
        events_part, requests_df = _stage_new_events(batch.rows, lake)
        load_input = deliveries.from_requests(
            requests_df, read_uploads(), run.started_at, scratch
        )
        Load(lake, load_input, catalog, run, scratch).execute(
            along_with=[events_part], marks=batch.marks
        )

    return _start_load_stream(
        notifications, lake, "notifications", load_batch, trigger, after_batch
    )


def start_notified_folder_loads(
    lake: Lake,
    catalog: DataFrame,
    folder: str,
    notifications: DataFrame,
    trigger: Trigger = CONTINUOUS_MICROBATCH_TRIGGER,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Like `start_notified_loads`, but read each object's current content from a bucket or folder.

    The folder is never listed. Every notified write is processed regardless of file name, including
    overwrites and empty files.
    """

    def load_batch(batch: Batch, run: Run, scratch: Scratch) -> None:
        events_part, requests_df = _stage_new_events(batch.rows, lake)
        objects_df = landing.read_objects(requests_df, folder)
        load_input = deliveries.from_objects(
            requests_df, objects_df, run.started_at, scratch
        )
        Load(lake, load_input, catalog, run, scratch).execute(
            along_with=[events_part], marks=batch.marks
        )

    return _start_load_stream(
        notifications, lake, "notifications", load_batch, trigger, after_batch
    )


def _stage_new_events(notifications: DataFrame, lake: Lake) -> tuple[Part, DataFrame]:
    """Write the batch's new events and return the uncommitted part and its load requests."""
    events_part = lake.write(EVENTS, _filter_new_events(notifications, lake))
    return events_part, lake.read(EVENTS, [events_part]).select(
        F.col("received_at").alias("requested_at"),
        F.col("notification_id").alias("request_id"),
        "record_index",
        *OBJECT_ADDRESS,
        "origem",
    )


def _filter_new_events(notifications: DataFrame, lake: Lake) -> DataFrame:
    """Return the arrival events of notifications not yet recorded in the lake.

    A redelivered notification keeps its timestamp, so deduplication can skip older events.
    """
    events_df = arrival_events(notifications)
    if not lake.parts(EVENTS):
        return events_df
    min_micros = notifications.agg(F.unix_micros(F.min("received_at"))).first()[0]
    recent_df = lake.read(EVENTS).where(
        F.col("received_at") >= F.timestamp_micros(F.lit(min_micros))
    )
    return anti_join(events_df, recent_df, ["notification_id"])


def _start_load_stream(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    load_batch: Callable[[Batch, Run, Scratch], None],
    trigger: Trigger,
    after_batch: Callable[[int], None] | None,
) -> StreamingQuery:
    def write_batch(batch: Batch) -> None:
        with Scratch(lake.spark) as scratch:
            load_batch(batch, Run(), scratch)

    return start_stream(stream_df, lake, name, write_batch, trigger, after_batch)
