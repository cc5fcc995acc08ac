"""Compute cumulative offsets within large groups, ordered by a seeded hash."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ROWS_PER_CELL = 100_000
_MIN_BITS = 8


def with_offsets(
    df: DataFrame, group_col: str, amount: Column, n_rows: int
) -> DataFrame:
    """Add `offset`, the exclusive cumulative sum of `amount` per group, by `draw` then `doc_id`.

    `draw` is a 64-bit hash, so its leading bits split each group into evenly sized buckets, even
    if one group holds most of the `n_rows`. Each bucket is sorted independently and offset by the
    total of the preceding buckets. The result doesn't depend on the number of buckets.
    """
    bucket_bits = max(_MIN_BITS, (n_rows // ROWS_PER_CELL).bit_length())
    bucketed_df = df.withColumn("cell", F.shiftright("draw", 64 - bucket_bits))
    totals_df = bucketed_df.groupBy(group_col, "cell").agg(F.sum(amount).alias("total"))
    bucket_offset = exclusive_cumsum(
        F.col("total"), Window.partitionBy(group_col).orderBy("cell")
    )
    bucket_offsets_df = totals_df.select(
        group_col, "cell", bucket_offset.alias("carried")
    )
    local_offset = exclusive_cumsum(
        amount, Window.partitionBy(group_col, "cell").orderBy("draw", "doc_id")
    )
    return (
        bucketed_df.join(bucket_offsets_df, [group_col, "cell"])
        .withColumn("offset", F.col("carried") + local_offset)
        .drop("cell", "carried")
    )


def exclusive_cumsum(amount: Column, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(preceding_window), F.lit(0))
