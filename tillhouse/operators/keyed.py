"""Skew-tolerant helpers for deduplicating, joining and aggregating by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit key hashes to broadcast (40 MB of data).
MAX_BROADCAST_KEYS = 5_000_000
# Tables known to have at most this many rows are processed in a single task.
MAX_SINGLE_TASK_ROWS = 100_000


def coalesce_if_small(table: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a materialized table to one partition if it is small, to avoid later shuffles."""
    return table.coalesce(1) if max_rows <= MAX_SINGLE_TASK_ROWS else table


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order`, plus any `aggregates` over all of the key's rows.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    return _pick_per_key(F.min, rows, key, order, aggregates)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order`. See `first_per_key`."""
    return _pick_per_key(F.max, rows, key, order, aggregates)


def _pick_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (*key, *order)]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    deduplicated = rows.groupBy(*key).agg(
        agg_func(F.struct(*order, *value_cols)).alias("picked"), *agg_exprs
    )
    return deduplicated.select(*key, "picked.*", *aggregates)


def most_frequent(value: str, count_col: str) -> Column:
    """Return an aggregate for the non-null mode of pre-counted values. Ties go to the lowest."""
    sort_key = F.struct(
        F.negative(count_col).alias("rank"), F.col(value).alias("value")
    )
    return F.min(F.when(F.isnotnull(value), sort_key))["value"]


def skew_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one or a few rows per key.

    Adaptive query execution splits a hot key across tasks, but only if both sides come straight
    from a shuffle and no later step relies on the join's partitioning. A join to an aggregate on
    the same key meets neither condition, so the output partitioning of the lookup and the result
    is cleared. This also lets Spark see the aggregate's actual size and broadcast it if small.
    """
    return _clear_partitioning(rows.join(_clear_partitioning(lookup), list(key), how))


def _clear_partitioning(rows: DataFrame) -> DataFrame:
    """Hide output partitioning from the planner. Coalescing to more partitions moves no data."""
    return rows.coalesce(2**31 - 1)


def prefilter_history(
    history: DataFrame, batch: DataFrame, key: Sequence[str], max_batch_rows: int
) -> DataFrame:
    """Prefilter a large table to the rows that may match a batch of at most `max_batch_rows` rows.

    A small batch's key hashes are broadcast, so the history is scanned but not shuffled. Otherwise
    the history is returned unfiltered. Either way, the caller must still join on the actual key.
    """
    if max_batch_rows > MAX_BROADCAST_KEYS:
        return history
    return filter_by_hashes(history, _key_hashes(batch, key), key, "left_semi")


def duplicate_key_hashes(
    history: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each `key_hash` in the batch that occurs more than once across batch and history.

    Only hashes are shuffled, and a hot key's hash only once per task.
    """
    history_hashes = _key_hashes(history, key).withColumn("in_batch", F.lit(False))
    batch_hashes = _key_hashes(batch, key).withColumn("in_batch", F.lit(True))
    is_duplicate = (F.max("in_batch") & (F.count("*") > 1)).alias("shared")
    return (
        history_hashes.union(batch_hashes)
        .groupBy("key_hash")
        .agg(is_duplicate)
        .where("shared")
        .drop("shared")
    )


def filter_by_hashes(
    rows: DataFrame, hashes: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Semi or anti join to a set of key hashes, which must be small enough to broadcast."""
    return rows.join(F.broadcast(hashes), F.xxhash64(*key) == F.col("key_hash"), how)


def _key_hashes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.select(F.xxhash64(*key).alias("key_hash"))


def anti_join(rows: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `lookup`. Assumes `rows` has few rows per key.

    Spark can't split a hot key on the right of an anti join, so that side is deduplicated first.
    """
    return rows.join(lookup.select(*key).distinct(), list(key), "left_anti")


def flag_present(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether each row's key exists in `lookup`."""
    keys = lookup.select(*key).distinct().withColumn(flag_col, F.lit(True))
    return skew_join(rows, keys, key, "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def count_by(rows: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    return rows.groupBy(*key).agg(F.count("*").alias(name))
