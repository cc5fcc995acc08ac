"""Compact, mergeable sketches for approximate queries that would otherwise shuffle every key."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import from_cents, null_to_zero, to_cents
from tillhouse.schemas import AMOUNT, SALE_KEY

# 2^14 registers give a standard error of 0.8% in 16 KB.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Keeps the error of top-k counts below 0.1% of the row count.
_TRACKED_VALUES = 4096
# Each key sets one bit per word of its block. 32 keys per block give a 0.1% false positive rate.
_FILTER_WORDS = 8
_KEYS_PER_BLOCK = 32


def sale_id_sketches(sales: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count the `rows` with a sale id and build a HyperLogLog `sketch` of the ids, per group."""
    sale_id = F.col("venda_id_origem")
    # Hash the ids first, because HLL sketches ignore empty strings.
    sketch = F.hll_sketch_agg(
        F.when(sale_id.isNotNull(), F.xxhash64(sale_id)), _HLL_PRECISION
    )
    return sales.groupBy(*group_by).agg(
        F.count(sale_id).alias("rows"), sketch.alias("sketch")
    )


def distinct_sale_estimates(sketches: DataFrame) -> DataFrame:
    """Merge each origin's sketches to estimate its stored, incoming and combined distinct ids."""
    is_stored = F.col("stored")

    def count_rows(condition: Column) -> Column:
        return null_to_zero(F.sum(F.when(condition, F.col("rows"))))

    def estimate_distinct(condition: Column) -> Column:
        return null_to_zero(
            F.hll_sketch_estimate(F.hll_union_agg(F.when(condition, F.col("sketch"))))
        )

    return sketches.groupBy("origem").agg(
        count_rows(is_stored).alias("stored_rows"),
        count_rows(~is_stored).alias("incoming_rows"),
        estimate_distinct(is_stored).alias("stored_ids"),
        estimate_distinct(~is_stored).alias("incoming_ids"),
        estimate_distinct(F.lit(True)).alias("combined_ids"),
    )


def ticket_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate sale value quantiles per branch and overall (null branch), without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("cents", fractions, _QUANTILE_ACCURACY)
    quantile_columns = (
        from_cents(F.get("cents", i), AMOUNT).alias(f"p{p}")
        for i, p in enumerate(percentiles)
    )
    return (
        sales.select("filial", to_cents(F.col("valor_total")).alias("cents"))
        .rollup("filial")
        .agg(F.count("*").alias("quantidade_vendas"), quantiles.alias("cents"))
        .select("filial", "quantidade_vendas", *quantile_columns)
    )


def frequent_details(rejects: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the invalid values that account for at least `min_share` of each reason's rejects.

    The threshold is 75% of `min_share`, so that estimation error neither drops a qualifying value
    nor includes one below half of `min_share`.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    max_tracked = max(_TRACKED_VALUES, 20 * top_k)
    return (
        rejects.where(F.isnotnull("detalhe"))
        .groupBy("motivo")
        .agg(
            F.count("*").alias("reason_rows"),
            F.expr(f"approx_top_k(detalhe, {top_k}, {max_tracked})").alias("values"),
        )
        .select(
            "motivo",
            F.inline("values").alias("detalhe", "estimated_rows"),
            "reason_rows",
        )
        .where(F.col("estimated_rows") >= F.col("reason_rows") * threshold)
    )


def bloom_block_count(num_keys: int) -> int:
    """Return the number of Bloom filter blocks needed for `num_keys` keys."""
    return max(1, math.ceil(num_keys / _KEYS_PER_BLOCK))


def build_bloom_filter(sales: DataFrame, num_blocks: int) -> DataFrame:
    """Build a split-block Bloom filter of the sale keys, using two bytes per key.

    The filter is a DataFrame with one row per block, so it doesn't have to fit on one machine.
    """
    words = (F.bit_or(mask).alias(word) for word, mask in _key_bits().items())
    return _with_hash_and_block(sales, num_blocks).groupBy("block").agg(*words)


def probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Add `maybe_stored`, true for every key in the Bloom filter and for rare false positives."""
    bit_matches = (
        F.col(word).bitwiseAND(mask) != 0 for word, mask in _key_bits().items()
    )
    maybe_stored = F.coalesce(reduce(and_, bit_matches), F.lit(False)).alias(
        "maybe_stored"
    )
    return (
        _with_hash_and_block(df, num_blocks)
        .join(bloom_filter, "block", "left")
        .select(*df.columns, maybe_stored)
    )


def _with_hash_and_block(df: DataFrame, num_blocks: int) -> DataFrame:
    hashed = df.withColumn("key_hash", F.xxhash64(*SALE_KEY))
    return hashed.withColumn("block", F.pmod(F.xxhash64("key_hash"), F.lit(num_blocks)))


def _key_bits() -> dict[str, Column]:
    """Map each word of a block to a single-bit mask, chosen by the next six bits of the key hash."""
    return {
        f"word_{index}": F.expr(
            f"shiftleft(1L, int(shiftright(key_hash, {6 * index}) & 63))"
        )
        for index in range(_FILTER_WORDS)
    }
