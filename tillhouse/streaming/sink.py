"""File stream source and an exactly-once sink that commits micro-batches to a table store."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.keyed import last_per_key
from tillhouse.schemas import Table
from tillhouse.session import default_settings
from tillhouse.sources.store import BUCKET_COLUMN, TableStore

# Keyword arguments for `DataStreamWriter.trigger`.
Trigger = Mapping[str, Any]
CONTINUOUS_MICROBATCH_TRIGGER: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

BATCHES_BETWEEN_MERGES = 30
_MIN_STATE_PARTITIONS = 8
# State that grows with the input is kept on disk in RocksDB rather than on the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Writers must commit its `marks` atomically with its rows."""

    rows: DataFrame
    number: int
    marks: dict[str, str]

    @property
    def merge_is_due(self) -> bool:
        """Whether to compact recently appended parts after this batch."""
        return (self.number + 1) % BATCHES_BETWEEN_MERGES == 0


def read_stream(
    spark: SparkSession, folder: str, table: Table, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", "true")
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(folder)


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[Batch], None],
    trigger: Trigger,
    after_batch: Callable[[int], None] | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start an update-mode query that calls `write_batch` per batch and checkpoints in the store.

    If the query stops after committing a batch but before checkpointing it, Spark replays that
    batch. Its mark is already in the store, so the write is skipped. `after_batch` runs either way.
    """
    spark, mark_key = store.spark, f"stream:{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn_id = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
        )
        store.refresh()
        if store.marks.get(mark_key) == txn_id:
            # The replayed batch must still be evaluated for the aggregation state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(Batch(batch_df, batch_id, {mark_key: txn_id}))
        if after_batch:
            after_batch(batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", store.root.child(f"_progress/{name}"))
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    # State partitions are never coalesced, so Spark's default of 200 is rarely a good fit.
    num_partitions = max(spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS)
    settings = {"spark.sql.shuffle.partitions": str(num_partitions)}
    with default_settings(
        spark, settings | _ROCKSDB_STATE_STORE_CONF if large_state else settings
    ):
        return writer.start()


def compact_log(
    store: TableStore, table: Table, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Compact the small parts appended by micro-batches, applying `transform` to their rows.

    The output is partitioned by `BUCKET_COLUMN` if the transformed rows include it.
    """
    if small_parts := store.small_parts(table):
        df = transform(store.read(table, small_parts))
        store.commit(
            append=[store.write(table, df, BUCKET_COLUMN in df.columns)],
            retire=small_parts,
        )


def upsert_rows(stored: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `stored` with `updates` upserted by `key`, scanning `updates` only once."""
    combined_df = stored.withColumn("is_new", F.lit(False)).unionByName(
        updates.withColumn("is_new", F.lit(True))
    )
    return last_per_key(combined_df, key, ["is_new"]).drop("is_new")
