"""Backfill a streaming job from a stored table in a few large batches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schemas import Table
from tillhouse.sources.scratch import Scratch
from tillhouse.streaming.sink import AVAILABLE_NOW_TRIGGER, read_stream

NUM_BATCHES = 3


class Replay:
    """Splits a table into batches and feeds them to a file stream one at a time."""

    def __init__(self, rows: DataFrame, batch_id_col: Column, batches: int):
        self.batches = batches
        self._table = Table.like("replay", rows)
        self._scratch = Scratch(rows.sparkSession)
        self._scratch.create("delivered")
        self.folder = self._scratch.child("delivered")
        batched_df = rows.withColumn("batch", batch_id_col)
        batched_df.write.partitionBy("batch").parquet(self._scratch.child("waiting"))

    @classmethod
    def in_order(
        cls, rows: DataFrame, timestamp_col: str, batches: int = NUM_BATCHES
    ) -> "Replay":
        """Split rows at timestamp quantiles, for jobs that depend on arrival order."""
        epoch_seconds = F.unix_seconds(timestamp_col)
        probabilities = [i / batches for i in range(1, batches + 1)]
        quantiles = (
            rows.agg(F.percentile_approx(epoch_seconds, probabilities, 100)).first()[0]
            or []
        )
        return cls(
            rows,
            sum(((epoch_seconds > q).cast("int") for q in quantiles[:-1]), F.lit(0)),
            batches,
        )

    @classmethod
    def in_any_order(
        cls, rows: DataFrame, key_cols: list[str], batches: int = NUM_BATCHES
    ) -> "Replay":
        """Split rows evenly by key hash, for jobs that tolerate arbitrarily late data."""
        return cls(rows, F.pmod(F.xxhash64(*key_cols), F.lit(batches)), batches)

    def stream(self) -> DataFrame:
        return read_stream(self._scratch.spark, self.folder, self._table)

    def deliver(self, batch_id: int) -> None:
        """Move a batch into the stream's source folder so all its files appear at once."""
        if self._scratch.exists(f"waiting/batch={batch_id}"):
            self._scratch.move(f"waiting/batch={batch_id}", f"delivered/{batch_id}")


def backfill(start_query: Callable[..., StreamingQuery], *replays: Replay) -> None:
    """Run a streaming job over all batches; `start_query` takes the streams and a `trigger`.

    The query is restarted for each batch, as a scheduled job would be, and resumes from its
    checkpoint.
    """
    streams = [replay.stream() for replay in replays]
    for batch_id in range(max(replay.batches for replay in replays)):
        for replay in replays:
            replay.deliver(batch_id)
        start_query(*streams, trigger=AVAILABLE_NOW_TRIGGER).awaitTermination()
