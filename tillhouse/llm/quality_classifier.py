"""Weakly supervised quality classifier that needs no labelled documents.

Heuristic labellers vote on every document. Expectation-maximisation over all votes estimates each
labeller's accuracy and converts the votes into soft labels. These train a linear model on hashed
features, which can also score texts where the heuristics abstain or disagree.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.blocks import (
    HASH_BASE,
    Ragged,
    split_into_blocks,
    map_blocks,
    ranges,
    shingles,
    text_bytes,
)
from tillhouse.llm.labellers import (
    BLANK,
    LABELLERS,
    Labeller,
    LabelModel,
    TextBlock,
    fit_label_model,
    sigmoid,
)
from tillhouse.sources.scratch import Scratch

FEATURE_BITS = 18
FEATURES_PER_WORD = 4
THRESHOLD = 0.5
# Added to the word count when normalizing feature counts, so very short texts stay near the prior.
_DAMPING_WORDS = 5
_STEPS, _BATCH, _LEARNING_RATE = 2000, 32, 8.0


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the weights of the linear scorer trained on its soft labels.

    The scorer's bias is the label model's prior, so the weights capture only evidence in the text.
    """

    labels: LabelModel
    weights: np.ndarray

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that `text` is high quality, or 0 if it is null or has no words."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        bias = self.labels.prior_log_odds

        def score_block(block: Ragged) -> np.ndarray:
            features = _extract_features(block)
            logits = (
                features.sums(broadcast_weights.value.take(features.values))
                * _length_normalizer(features)
                + bias
            )
            return np.where(features.sizes > 0, sigmoid(logits), 0)

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            scores = (score_block(block) for _, block in split_into_blocks(texts))
            return pa.array(np.concatenate([[], *scores]))

        return quality(text_bytes())


def classify_quality(docs: DataFrame, model: QualityModel | None = None) -> DataFrame:
    """Return `doc_id`, `score` and `kept` per row, training a model on `docs` if none is given.

    Texts that are null, empty or have no words score 0. Rows are scored independently regardless of
    id, and empty input returns an empty result. Texts are read in full, and other columns are
    ignored regardless of name. `THRESHOLD` is inclusive.
    """
    score = (model or train_quality_model(docs)).score(docs.sparkSession)
    scored_df = docs.select("doc_id", score.alias("score"))
    return scored_df.withColumn("kept", F.col("score") >= THRESHOLD)


def drop_low_quality(docs: DataFrame, model: QualityModel | None = None) -> DataFrame:
    """Filter to the rows that `classify_quality` keeps, with all columns and without a shuffle."""
    return docs.where(
        (model or train_quality_model(docs)).score(docs.sparkSession) >= THRESHOLD
    )


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_texts: int = 20_000,
    sample_features: int = 10_000_000,
) -> QualityModel:
    """Fit the label model on all distinct texts and the linear scorer on a sample.

    The sample takes the texts with the lowest hashes, up to `sample_texts` texts and
    `sample_features` total features, which bounds training memory. Texts are deduplicated so that
    heavily repeated ones don't bias either step.
    """

    def apply_labellers(block: Ragged) -> list:
        texts = TextBlock(block)
        votes = np.column_stack([labeller.votes(texts) for labeller in labellers])
        sizes = np.full(len(block), len(labellers))
        return [texts.words.sizes, Ragged.of_sizes(votes.ravel(), sizes).to_arrow()]

    text_hash = F.xxhash64("text").alias("draw")
    with Scratch(docs.sparkSession) as scratch:
        votes_df = map_blocks(
            docs, apply_labellers, "n_words long, votes array<long>", text_hash
        )
        votes_df = scratch.stage(votes_df.where("n_words > 0").distinct())
        vote_patterns = votes_df.groupBy("votes").count().toArrow()
        candidates = votes_df.orderBy("draw").limit(sample_texts).toArrow()

    def to_vote_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(labellers))
        )

    label_model = fit_label_model(
        to_vote_matrix(vote_patterns), vote_patterns["count"].to_numpy()
    )
    max_features = np.minimum(
        candidates["n_words"].to_numpy() * FEATURES_PER_WORD, 1 << FEATURE_BITS
    )
    sample = candidates[
        : np.searchsorted(np.cumsum(max_features), sample_features, "right")
    ]
    if not len(sample):
        return QualityModel(label_model, np.zeros(1 << FEATURE_BITS))
    sampled_df = docs.select(text_hash, "text").where(
        F.col("draw") <= sample["draw"][-1].as_py()
    )
    vectors = (
        map_blocks(
            sampled_df, _vectorize, "slots array<int>, values array<float>", "draw"
        )
        .where(F.size("slots") > 0)
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )
    targets = label_model.posterior(to_vote_matrix(sample))
    return QualityModel(
        label_model, _fit_scorer(vectors, targets, label_model.prior_log_odds)
    )


def _extract_features(block: Ragged) -> Ragged:
    """Return hashed feature indices per word: its identity, its shape and two repetition flags."""
    texts = TextBlock(block)
    word_shape = np.minimum(texts.lengths // 4, 3)
    for char_class in (texts.first, texts.last_but_one, texts.last):
        word_shape = word_shape * (BLANK + 1) + char_class
    repetition = -1 - texts.echoes(), -3 - _starts_repeated_phrase(texts.words)
    raw_features = np.column_stack(
        [texts.words.values.view(np.int64), word_shape, *repetition]
    )
    indices = (
        raw_features.ravel().view(np.uint64) * HASH_BASE >> 64 - FEATURE_BITS
    ).view(np.int64)
    return Ragged(indices, texts.words.bounds * FEATURES_PER_WORD)


def _starts_repeated_phrase(words: Ragged) -> np.ndarray:
    """Marks the words that begin three words which their text holds more than once."""
    trigrams = shingles(words, 3)
    keys = trigrams.values + trigrams.owners.view(np.uint64)
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    flags = np.zeros(len(words.values), np.int64)
    flags[
        ranges(words.bounds[:-1], trigrams.sizes)[order[[duplicates, duplicates + 1]]]
    ] = 1
    return flags


def _length_normalizer(features: Ragged) -> np.ndarray:
    return 1 / (features.sizes / FEATURES_PER_WORD + _DAMPING_WORDS)


def _vectorize(block: Ragged) -> list[pa.ListArray]:
    features = _extract_features(block)
    indices, counts = features.distinct()
    columns = indices.values.astype(np.int32), np.float32(
        counts * _length_normalizer(features)[indices.owners]
    )
    return [
        pa.ListArray.from_arrays(indices.bounds.astype(np.int32), column)
        for column in columns
    ]


def _fit_scorer(vectors: pa.Table, targets: np.ndarray, bias: float) -> np.ndarray:
    """Fit logistic regression to soft labels by mini-batch gradient descent with a decaying rate."""
    index_lists = vectors["slots"].combine_chunks()
    indices = Ragged.of_sizes(
        index_lists.flatten().to_numpy(), index_lists.value_lengths().to_numpy()
    )
    values = vectors["values"].combine_chunks().flatten().to_numpy()
    weights = np.zeros(1 << FEATURE_BITS)
    batches = np.array_split(np.arange(len(indices)), max(len(indices) // _BATCH, 1))
    for step in range(_STEPS):
        rows = batches[step % len(batches)]
        bounds = indices.bounds[rows[0] : rows[-1] + 2]
        batch_slice = slice(bounds[0], bounds[-1])
        batch = Ragged(indices.values[batch_slice], bounds - bounds[0])
        predictions = sigmoid(
            batch.sums(weights.take(batch.values) * values[batch_slice]) + bias
        )
        scaled_residuals = (
            (targets[rows] - predictions)
            * _LEARNING_RATE
            * (1 - step / _STEPS)
            / len(rows)
        )
        np.add.at(
            weights,
            batch.values,
            np.repeat(scaled_residuals, batch.sizes) * values[batch_slice],
        )
    return weights
