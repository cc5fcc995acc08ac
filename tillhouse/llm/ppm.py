"""Score texts by their code length under prediction by partial matching (PPM).

The model is Moffat's PPMC (1990), pretrained on a corpus. A trie stores next-byte counts for every
context of up to `order` bytes. A byte is predicted by the longest context it was observed in. Each
longer context emits an escape, weighted by its number of distinct bytes, and those bytes are
excluded from shorter contexts. A shorter context counts a byte only when it was new to the longer
one (update exclusion), so the trie doesn't depend on the order of the texts.

An n-gram is a context and its next byte packed into an integer, with the next byte least
significant. N-grams are grouped by the last two bytes of their context, and each resulting subtree
is scored in one task. A subtree has at most 256 ** (order - 1) n-grams, regardless of corpus size.
The two trie levels above the subtrees are stored as a 256 by 256 table.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.blocks import (
    FOLD_CASE,
    SPACE,
    Ragged,
    uint64_windows,
    translate_bytes,
)
from tillhouse.llm.tallies import MAX_COMMON_KEYS, KeyExtractor, count_keys, sum_values
from tillhouse.sources.scratch import Scratch

ORDERS = range(2, 5)
ALPHABET_SIZE = 256
# Whitespace is normalized to single spaces, so these two bytes are safe to use as sentinels.
START, END = ord("\t"), ord("\n")


def train_ppm(docs: DataFrame, order: int = 4) -> DataFrame:
    """Train a PPM model as a table of n-gram counts that can be saved for `score_with_ppm`.

    The union of two such tables is the model of the combined corpora. Texts are normalized as in
    `score_with_ppm`.
    """
    counts_df = count_keys(docs, _gram_extractor(order), F.lit(True))
    return counts_df.select(F.col("key").alias(_gram_column(order)), "count")


def score_with_ppm(
    docs: DataFrame,
    training_filter: Column | None = None,
    order: int = 4,
    max_common: int = MAX_COMMON_KEYS,
    model: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id`, `row_key`, `n_bytes`, log10 probability `score` and `bits_per_byte` per row.

    Counts come from rows matching `training_filter`, a `model` built by `train_ppm`, or both. Each
    text is encoded as its words joined by single spaces, with ASCII letters lowercased, followed by
    an end marker. Null and empty texts encode as the end marker alone. Each row is counted and
    scored independently regardless of id. With no training data each byte costs 8 bits, and empty
    input returns an empty result. `max_common` affects only the query plan; see `sum_values`. Texts
    are read in full, and other columns are ignored regardless of name.
    """
    extractor = _gram_extractor(order)
    counts_df = count_keys(
        docs, extractor, F.lit(False) if training_filter is None else training_filter
    )
    if model is not None:
        counts_df = _merge_model_counts(counts_df, model, order)
    with Scratch(docs.sparkSession) as scratch:
        scores_df = score_grams(scratch.stage(counts_df), order).where("seen > 0")
        scores_df = Scratch(docs.sparkSession).stage(scores_df)
    return sum_values(docs, extractor, scores_df, ["score"], max_common).select(
        "row_key.doc_id",
        "row_key",
        F.col("n_keys").alias("n_bytes"),
        "score",
        (F.col("score") * -math.log2(10) / F.col("n_keys")).alias("bits_per_byte"),
    )


def _gram_column(order: int) -> str:
    return f"gram_of_order_{order}"


def _merge_model_counts(
    counts_df: DataFrame, model: DataFrame, order: int
) -> DataFrame:
    if _gram_column(order) not in model.columns:
        raise ValueError(f"The model wasn't trained with order {order}.")
    return (
        counts_df.union(model.select(_gram_column(order), F.lit(0), "count"))
        .groupBy("key")
        .agg(F.sum("seen").alias("seen"), F.sum("count").alias("count"))
    )


def _gram_extractor(order: int) -> KeyExtractor:
    if order not in ORDERS:
        raise ValueError(f"The order must be one of {list(ORDERS)}.")
    return partial(_extract_grams, order=order)


def _extract_grams(block: Ragged, order: int) -> Ragged:
    """Return one packed n-gram per byte of each normalized text, including the end marker."""
    lowercased = translate_bytes(block.values, FOLD_CASE).copy()
    is_space = lowercased == SPACE
    # Keep only the first byte of each whitespace run, and only if it follows a word.
    is_extra_space = is_space & np.roll(is_space, 1)
    is_blank_text = block.sums(is_extra_space) == block.sizes
    is_extra_space[block.bounds[:-1][is_blank_text]] = False
    text = block.holding(lowercased).where(~is_extra_space)
    text.values[text.bounds[1:] - 1] = END

    padded = np.concatenate([np.zeros(7, np.uint8), text.values])
    grams = uint64_windows(padded, ">")[:-7] & np.uint64(_low_byte_mask(order + 1))
    start_padding = int.from_bytes(bytes([START] * (order + 1)))
    for position in range(order):
        indices = text.bounds[:-1][text.sizes > position] + position
        mask = _low_byte_mask(position + 1)
        grams[indices] = grams[indices] & mask | start_padding & ~mask
    return text.holding(grams)


def _low_byte_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def score_grams(counts_df: DataFrame, order: int) -> DataFrame:
    """Compute `score`, the next-byte log10 probability of each n-gram `key`, from training counts."""
    key = F.col("key")
    bigrams = (
        counts_df.where("count > 0")
        .select(key.bitwiseAND(_low_byte_mask(3)).alias("key"))
        .distinct()
        .groupBy(key.bitwiseAND(_low_byte_mask(2)).alias("key"))
        .count()
        .toArrow()
    )
    bigram_counts = np.zeros((ALPHABET_SIZE, ALPHABET_SIZE))
    bigram_counts.flat[bigrams["key"].to_numpy()] = bigrams["count"].to_numpy()
    broadcast_counts = counts_df.sparkSession.sparkContext.broadcast(
        (bigram_counts, (bigram_counts > 0).sum(axis=0))
    )

    def score_group(subtree: pa.Table) -> pa.Table:
        grams = subtree["key"].to_numpy()
        counts = subtree["count"].to_numpy()
        order1_counts, root_counts = broadcast_counts.value
        scores = _score_subtree(
            grams, counts, order, order1_counts[grams[0] >> 8 & 0xFF], root_counts
        )
        return pa.table({"key": grams, "seen": subtree["seen"], "score": scores})

    subtrees_df = counts_df.withColumn(
        "subtree", F.shiftright(key, 8).bitwiseAND(_low_byte_mask(2))
    )
    return subtrees_df.groupBy("subtree").applyInArrow(
        score_group, "key long, seen long, score double"
    )


def _score_subtree(
    grams: np.ndarray,
    counts: np.ndarray,
    order: int,
    parent_counts: np.ndarray,
    root_counts: np.ndarray,
) -> np.ndarray:
    """Score a subtree's n-grams, backing off from the longest context to a uniform distribution.

    The bytes observed in a context are always a subset of those in the next shorter context, so the
    exclusion set at each level is just the bytes observed at the previous level.
    """
    backoff = _BackoffState(len(grams))
    edges, gram_to_edge = np.unique(grams, return_inverse=True)
    counts = np.bincount(gram_to_edge, counts)
    excluded_total = excluded_distinct = 0
    for length in range(order, 1, -1):
        is_observed = counts > 0
        edge_to_node = np.unique(edges >> 8, return_inverse=True)[1]
        gram_to_node = edge_to_node[gram_to_edge]
        total = np.bincount(edge_to_node, counts)[gram_to_node]
        n_distinct = np.bincount(edge_to_node, is_observed)[gram_to_node]
        backoff.visit(
            counts[gram_to_edge], total - excluded_total, n_distinct - excluded_distinct
        )

        edges, edge_to_suffix = np.unique(
            edges & _low_byte_mask(length), return_inverse=True
        )
        counts = (
            np.bincount(edge_to_suffix, is_observed)
            if length > 2
            else parent_counts[edges & 0xFF]
        )
        excluded_total = np.bincount(
            edge_to_node, counts[edge_to_suffix] * is_observed
        )[gram_to_node]
        excluded_distinct = n_distinct
        gram_to_edge = edge_to_suffix[gram_to_edge]

    next_byte = grams & 0xFF
    backoff.visit(
        parent_counts[next_byte],
        parent_counts.sum() - excluded_total,
        (parent_counts > 0).sum() - excluded_distinct,
    )
    remaining_counts = root_counts[parent_counts == 0]
    backoff.visit(
        root_counts[next_byte], remaining_counts.sum(), (remaining_counts > 0).sum()
    )
    backoff.visit(np.ones(len(grams)), (root_counts == 0).sum(), 0)
    return np.log10(backoff.probability)


class _BackoffState:
    """Per-n-gram probabilities accumulated while backing off to shorter contexts."""

    def __init__(self, gram_count: int):
        self.probability = np.ones(gram_count)
        self._unpredicted = np.ones(gram_count, bool)

    def visit(
        self, count: np.ndarray, total: np.ndarray, n_distinct: np.ndarray
    ) -> None:
        """Apply one context's prediction or escape probability.

        After exclusions, the context has `n_distinct` bytes whose counts sum to `total`.
        """
        is_active = self._unpredicted & (total > 0)
        step_probability = np.where(count > 0, count, n_distinct) / np.maximum(
            total + n_distinct, 1
        )
        self.probability[is_active] *= step_probability[is_active]
        self._unpredicted &= count == 0
