"""Count keys across a corpus and sum per-key values for each text.

Count-based models use both steps: keys are words or byte sequences, values are log probabilities.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.blocks import (
    KeyIndex,
    Ragged,
    split_into_blocks,
    map_blocks,
    text_bytes,
)
from tillhouse.llm.documents import row_key
from tillhouse.operators.keyed import skew_join
from tillhouse.sources.scratch import Scratch

KeyExtractor = Callable[[Ragged], Ragged]

# Maximum number of keys to broadcast, at 8 bytes per key and 8 per value.
MAX_COMMON_KEYS = 1 << 20
# A task flushes its partial counts once it has buffered more than this many keys.
_MAX_PENDING_KEYS = 1 << 21


def count_keys(
    docs: DataFrame, extract_keys: KeyExtractor, is_training: Column
) -> DataFrame:
    """Count occurrences of each `key` in all documents (`seen`) and training ones (`count`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            train_mask = batch["training"].to_numpy(zero_copy_only=False)
            for block_rows, block in split_into_blocks(batch["text_bytes"]):
                keys = extract_keys(block)
                key_mask = np.repeat(train_mask[block_rows], keys.sizes)
                for flag in (True, False):
                    distinct, counts = np.unique(
                        keys.values[key_mask == flag], return_counts=True
                    )
                    pending.append((distinct.view(np.int64), counts, counts * flag))
                if sum(len(part[0]) for part in pending) > _MAX_PENDING_KEYS:
                    yield _merge_counts(pending)
                    pending = []
        if pending:
            yield _merge_counts(pending)

    return (
        docs.select(
            F.coalesce(is_training, F.lit(False)).alias("training"), text_bytes()
        )
        .mapInArrow(count_partition, "key long, seen long, count long")
        .groupBy("key")
        .agg(F.sum("seen").alias("seen"), F.sum("count").alias("count"))
    )


def _merge_counts(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    keys = np.concatenate([part[0] for part in parts])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    totals = (
        np.add.reduceat(np.concatenate([part[column] for part in parts])[order], starts)
        for column in (1, 2)
    )
    return pa.record_batch([keys[starts], *totals], ["key", "seen", "count"])


def sum_values(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    lookup: DataFrame,
    value_cols: Sequence[str],
    max_common: int = MAX_COMMON_KEYS,
) -> DataFrame:
    """Return each row's `row_key`, `n_keys` and the sum of each of `value_cols` over its keys.

    `lookup` is a materialized table of every `key` in the documents and its `seen` count. Up to
    `max_common` of the most frequent keys are broadcast and summed map-side. The rest are looked up
    with a join, which therefore shuffles few rows and no hot keys.
    """
    is_common = F.col("seen") >= _common_key_threshold(lookup, max_common)
    common = lookup.where(is_common).select("key", *value_cols).toArrow()
    common_keys = common["key"].to_numpy().view(np.uint64)
    order = np.argsort(common_keys)
    # Append a zero as the default value for keys that aren't found.
    columns = [np.append(common[name].to_numpy()[order], 0.0) for name in value_cols]
    lookup_broadcast = docs.sparkSession.sparkContext.broadcast(
        (common_keys[order], columns)
    )
    index = None

    def sum_common_values(block: Ragged) -> list:
        nonlocal index
        lookup_keys, lookup_values = lookup_broadcast.value
        index = index or KeyIndex(lookup_keys)
        keys = extract_keys(block)
        positions = index.find(keys.values)
        sums = (keys.sums(column.take(positions)) for column in lookup_values)
        return [keys.sizes, keys.where(positions < 0).to_arrow(), *sums]

    schema = ", ".join(
        ["n_keys long, rare array<long>", *(f"{name} double" for name in value_cols)]
    )
    # Generated row ids are nondeterministic, so materialize them to keep the join key stable.
    common_sums = Scratch(docs.sparkSession).stage(
        map_blocks(docs, sum_common_values, schema, row_key()).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_keys = common_sums.select("row", F.explode("rare").alias("key"))
    rare_sums = (
        skew_join(
            rare_keys, lookup.where(~is_common).select("key", *value_cols), ["key"]
        )
        .groupBy("row")
        .agg(F.struct(*(F.sum(name).alias(name) for name in value_cols)).alias("rest"))
    )
    totals = (
        (F.col(n) + F.coalesce(f"rest.{n}", F.lit(0))).alias(n) for n in value_cols
    )
    return common_sums.join(rare_sums, "row", "left").select(
        "row_key", "n_keys", *totals
    )


def _common_key_threshold(key_counts: DataFrame, max_keys: int) -> int:
    """Return the smallest power-of-two `seen` threshold that at most `max_keys` keys reach."""
    histogram = key_counts.groupBy(F.length(F.bin("seen"))).count().collect()
    remaining = max_keys
    for bit_length, num_keys in sorted(histogram, reverse=True):
        remaining -= num_keys
        if remaining < 0:
            return 1 << bit_length
    return 1
