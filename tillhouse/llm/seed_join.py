"""Join documents to the items of a benchmark that is too large to broadcast.

Only seeds are shuffled. Two filters keep the join small without missing any leaks:

- Seeds that an item shares with many others, such as template boilerplate, are not used as probes,
  as long as they alone cover too little of the item to count as a leak.
- Document seeds are prefiltered with a bitmap of the probe seeds before the shuffle.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.blocks import Ragged, map_blocks
from tillhouse.llm.documents import row_key
from tillhouse.operators.keyed import skew_join, count_by
from tillhouse.sources.scratch import Scratch

# Broadcast bitmap size limit in 64-bit words (32 MB). A saturated bitmap is only less selective.
MAX_BITMAP_WORDS = 1 << 22
_RARE_SEED_THRESHOLD = 8


def find_candidate_pairs(
    docs: DataFrame,
    items: DataFrame,
    extract_seeds: Callable[[Ragged], Ragged],
    seed_width: int,
    scratch: Scratch,
) -> DataFrame:
    """Return `row_key`, `item` and `size` where shared seeds may reach the required item coverage.

    `items` has a unique `item`, its `size` in tokens, the number of tokens `needed` for a leak, and
    its ordered `seeds` of `seed_width` tokens each.
    """
    probes, metrics = scratch.stage_measured(
        _select_probe_seeds(items, seed_width), rows=F.count("*")
    )
    bitmap_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_seed_bitmap(probes, metrics["rows"])
    )

    def filter_seeds(block: Ragged) -> list:
        seeds = extract_seeds(block)
        bitmap = bitmap_broadcast.value
        words = bitmap.take((seeds.values.view(np.int64) >> 6) & (len(bitmap) - 1))
        return [
            seeds.where((words >> (seeds.values & 63)) & 1).distinct()[0].to_arrow()
        ]

    doc_seeds = map_blocks(docs, filter_seeds, "seeds array<long>", row_key())
    matches = skew_join(
        doc_seeds.select("row_key", F.explode("seeds").alias("seed")), probes, ["seed"]
    )
    return (
        count_by(matches, ["row_key", "item", "size", "missing"], "matches")
        .where(F.col("matches") * seed_width >= F.col("missing"))
        .select("row_key", "item", "size")
    )


def _select_probe_seeds(items: DataFrame, seed_width: int) -> DataFrame:
    """Return each item's probe seeds and the tokens still `missing` if all skipped seeds match."""
    position = F.col("position")
    item_seeds = items.select(
        "item", "size", "needed", F.posexplode("seeds").alias("position", "seed")
    )
    item_window = Window.partitionBy("item")
    frequency_window = item_window.orderBy(F.desc("holders"), position)
    step = position - F.lag(position).over(frequency_window)
    max_new_tokens = F.when(step.between(1, seed_width), step).otherwise(seed_width)
    is_skipped = (F.col("holders") > _RARE_SEED_THRESHOLD) & (
        F.col("covered") < F.col("needed")
    )
    skipped_coverage = F.max(F.when(is_skipped, F.col("covered")).otherwise(0)).over(
        item_window
    )
    return (
        skew_join(item_seeds, count_by(item_seeds, ["seed"], "holders"), ["seed"])
        .withColumn("new_tokens", max_new_tokens)
        .withColumn("covered", F.sum("new_tokens").over(frequency_window))
        .withColumn("missing", F.col("needed") - skipped_coverage)
        .where(~is_skipped)
        .select("seed", "item", "size", "missing")
    )


def _build_seed_bitmap(probes: DataFrame, num_probes: int) -> np.ndarray:
    """Set one bit per seed in a bitmap with at least 32 bits per seed, up to the size limit."""
    bitmap = np.zeros(
        min(1 << (num_probes // 2).bit_length(), MAX_BITMAP_WORDS), np.int64
    )
    word_index = F.shiftright("seed", 6).bitwiseAND(len(bitmap) - 1).alias("word")
    bits = F.expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("bits")
    nonzero_words = probes.groupBy(word_index).agg(bits).toArrow()
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap.view(np.uint64)
