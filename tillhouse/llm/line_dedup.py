"""Incrementally remove lines that already appear in an earlier document.

The hashes of all lines seen so far are stored in levels of sorted runs, as in an LSM tree. Each
batch anti-joins its hashes against every run with a sort-merge join and writes the remainder as a
new run. When a level reaches `fanout` runs, they are compacted into one run at the next level, so a
batch reads a logarithmic number of runs. Runs are bucketed, sorted Parquet tables, so joins stream
through them without shuffling or sorting them.

A line's deduplication key is the line with surrounding whitespace trimmed and A-Z lowercased.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    WHITE_SPACE,
    ascii_lower,
    bind,
    row_key,
    text_or_empty,
)
from tillhouse.session import default_settings
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.scratch import Scratch

MIN_LENGTH = 10
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class SeenLineStore:
    """A store of previously seen line hashes that persists across Spark sessions.

    Batch ids start at 0, as in `foreachBatch`. The runs a batch reads depend only on its id, and a
    run is moved to its final path only once complete. Replaying a batch is therefore idempotent,
    whether after a crash or much later. `buckets` must not change for a given path.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int, fanout: int = 4):
        if fanout < 2:
            raise ValueError("Compaction needs a fanout of at least 2.")
        self.spark = spark
        self.folder = Folder(spark, path)
        self.buckets, self.fanout = buckets, fanout

    def dedup_batch(
        self, docs: DataFrame, batch_id: int, min_length: int = MIN_LENGTH
    ) -> DataFrame:
        """Deduplicate like `dedup_lines`, dropping lines seen in earlier batches regardless of id."""
        lines = Scratch(self.spark).stage(_hash_lines(docs, min_length))
        return _rebuild_documents(docs, lines, self.add(lines, batch_id))

    def add(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Write and return a batch's run: each unseen `line_hash` with its smallest `doc_id`."""
        if not self.folder.exists(self._name(0, batch_id)):
            unseen = lines.groupBy("line_hash").agg(
                F.min("row_key.doc_id").alias("doc_id")
            )
            unseen = unseen.repartition(self.buckets, "line_hash")
            for level, index in self.runs_before(batch_id):
                unseen = unseen.join(
                    self._run(level, index).hint("merge"), "line_hash", "left_anti"
                )
            self._write(unseen, self._name(0, batch_id))
        return self._run(0, batch_id)

    def runs_before(self, batch_id: int) -> Iterator[tuple[int, int]]:
        """Yield `(level, index)` for the runs that cover all earlier batches.

        Each digit of `batch_id` in base `fanout` gives the number of runs at that level.
        """
        level = 0
        while batch_id:
            yield from (
                (level, index)
                for index in range(batch_id - batch_id % self.fanout, batch_id)
            )
            level, batch_id = level + 1, batch_id // self.fanout

    def _name(self, level: int, index: int) -> str:
        span = self.fanout**level
        return f"batches-{index * span}-to-{(index + 1) * span - 1}-in-{self.buckets}-buckets"

    def _run(self, level: int, index: int) -> DataFrame:
        """Read a run, first compacting it from the level below if it does not exist yet."""
        name = self._name(level, index)
        if not self.folder.exists(name):
            if level == 0:
                raise FileNotFoundError(
                    f"Batch {index} is missing: {self.folder.child(name)}"
                )
            child_runs = (
                self._run(level - 1, index * self.fanout + n)
                for n in range(self.fanout)
            )
            self._write(
                reduce(DataFrame.union, child_runs).repartition(
                    self.buckets, "line_hash"
                ),
                name,
            )
        with self._table() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (line_hash BINARY, doc_id BIGINT) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS "
                "LOCATION {path}",
                path=self.folder.child(name),
            )
            return self.spark.table(table)

    def _write(self, run: DataFrame, name: str) -> None:
        staging_dir = f"draft-{uuid4().hex}"
        writer = run.write.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
        with self._table() as table, default_settings(
            self.spark, _SORTED_BUCKET_SCAN_CONF
        ):
            writer.saveAsTable(
                table, format="parquet", path=self.folder.child(staging_dir)
            )
        self.folder.move(staging_dir, name)

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only tracks bucketing in its catalog. Dropping the entry leaves the files in place.
        """
        table = f"line_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def dedup_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, batches: int = 5, fanout: int = 3
) -> DataFrame:
    """Deduplicate lines across documents, returning one row per input row.

    The output columns are `doc_id`, the remaining `text`, the original `n_lines`, and `n_dropped`.

    A line whose key has at least `min_length` code points is kept only in the smallest `doc_id`
    containing that key, including any repeats within that document. The corpus is processed in
    `batches` id ranges; the number of batches does not affect the result.

    A null or empty text counts as one empty line. Rows with the same id are treated as one
    document, but each is returned. A row with a null id keeps all its lines and does not affect
    other rows. Empty input gives an empty result. Texts are never truncated, and other columns are
    ignored regardless of name.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    hashed = _hash_lines(docs, min_length).withColumn(
        "batch", _doc_id_range_index(docs, batches)
    )
    hashed.write.partitionBy("batch").parquet(scratch.child("lines"))
    lines = spark.read.schema(hashed.schema).parquet(scratch.child("lines"))

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = SeenLineStore(spark, scratch.child("runs"), buckets, fanout)
    runs = [
        store.add(lines.where(F.col("batch") == batch_id), batch_id)
        for batch_id in range(batches)
    ]
    return _rebuild_documents(docs, lines, reduce(DataFrame.union, runs))


def _doc_id_range_index(docs: DataFrame, num_ranges: int) -> Column:
    """Return the index of the approximate quantile range that contains a line's `doc_id`."""
    quantiles = [(i + 1) / num_ranges for i in range(num_ranges)]
    bounds = (
        docs.agg(F.percentile_approx(F.col("doc_id").cast("long"), quantiles)).first()[
            0
        ]
        or []
    )
    return sum(
        ((F.col("row_key.doc_id") > bound).cast("int") for bound in bounds[:-1]),
        F.lit(0),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the lines long enough to deduplicate, each with a 128-bit hash of its key."""
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    line_hash = F.unhex(F.substring(F.sha2(ascii_lower(stripped), 256), 1, 32))
    return (
        _select_keyed_text(docs.where(F.isnotnull("doc_id")))
        .select(
            "row_key", F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .where(F.length(stripped) >= min_length)
        .select("row_key", "position", line_hash.alias("line_hash"))
    )


def _select_keyed_text(docs: DataFrame) -> DataFrame:
    normalized = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return normalized.select(row_key(), "text")


def _rebuild_documents(
    docs: DataFrame, lines: DataFrame, first_seen: DataFrame
) -> DataFrame:
    """Rebuild each document without the `lines` that first appeared in another document."""
    # Including `doc_id` in the join key avoids skew from lines shared by many documents.
    dropped = (
        lines.withColumn("doc_id", F.col("row_key.doc_id"))
        .join(first_seen, ["line_hash", "doc_id"], "left_anti")
        .groupBy("row_key")
        .agg(F.collect_set("position").alias("dropped"))
    )

    def remove_dropped_lines(doc_lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), "dropped"
        )
        text = F.concat_ws(
            "\n", F.transform(kept_positions, lambda position: doc_lines[position])
        )
        return F.struct(
            F.when(F.isnull("dropped"), F.col("text")).otherwise(text).alias("text"),
            F.size(doc_lines).cast("long").alias("n_lines"),
            F.coalesce(F.array_size("dropped"), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
        )

    return (
        _select_keyed_text(docs)
        .join(dropped.hint("shuffle_hash"), "row_key", "left")
        .select(
            "row_key.doc_id",
            F.inline(F.array(bind(F.split("text", "\n"), remove_dropped_lines))),
        )
    )
