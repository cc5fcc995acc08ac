"""A unigram language model with add-one smoothing, used as a baseline for other models."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.blocks import Ragged, split_words
from tillhouse.llm.tallies import MAX_COMMON_KEYS, count_keys, sum_values
from tillhouse.sources.scratch import Scratch

_END_TOKEN = 0


def score_with_unigrams(
    docs: DataFrame, is_training: Column, max_common: int = MAX_COMMON_KEYS
) -> DataFrame:
    """Return each row's `row_key`, `n_tokens`, `n_known`, `train_tokens` and log10 `base_score`.

    Tokens are ASCII-lowercased words followed by an end token. Given N training tokens and
    vocabulary size V, a token with training count c has probability (c + 1) / (N + V + 1). Null and
    empty texts have only the end token. Rows are counted and scored individually, regardless of id.
    """
    counts, train_stats = Scratch(docs.sparkSession).stage_measured(
        count_keys(docs, _tokenize, is_training),
        tokens=F.coalesce(F.sum("count"), F.lit(0)),
        kinds=F.count_if(F.col("count") > 0),
    )
    count = F.col("count")
    total = train_stats["tokens"] + train_stats["kinds"] + 1
    lookup = counts.withColumns(
        {
            "n_known": (count > 0).cast("double"),
            "base_score": F.log10((count + 1) / total),
        }
    )
    return sum_values(
        docs, _tokenize, lookup, ["n_known", "base_score"], max_common
    ).select(
        "row_key",
        F.col("n_keys").alias("n_tokens"),
        F.col("n_known").cast("long"),
        F.lit(train_stats["tokens"]).cast("long").alias("train_tokens"),
        "base_score",
    )


def _tokenize(block: Ragged) -> Ragged:
    words = split_words(block).hashes
    return Ragged.of_sizes(
        np.insert(words.values, words.bounds[1:], _END_TOKEN), words.sizes + 1
    )
