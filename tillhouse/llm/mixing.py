"""Mix data sources to target weights using hierarchical token budget allocation.

The token budget is allocated top-down over a tree of domains, languages and sources. Each node
splits its quota among its children by weight and redistributes any child's shortfall to its
siblings. A node falls short only when its whole subtree is exhausted, so a shortfall moves to other
languages, and then other domains, only when no closer source can cover it. A leaf fills its quota
with full epochs of its documents plus a prefix of the next epoch, in a seeded per-epoch order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import WORD, text_or_empty, extract_words
from tillhouse.llm.offsets import exclusive_cumsum, with_offsets
from tillhouse.operators.keyed import skew_join
from tillhouse.sources.scratch import Scratch

LEVELS = ("domain", "lang", "source")
OTHER_DOMAIN = "other"
MAX_BROADCAST_CUTOFF_BYTES = 64 * 1024 * 1024
_DOCUMENT_KEY_COLUMNS = ("doc_id", "lang", "source")


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mixture.

    `domains` maps sources to domains; unmapped sources go to `OTHER_DOMAIN`. `weights` maps each of
    `LEVELS` to the weights of its values relative to their siblings. Unlisted and null values have
    weight 1, and weight 0 excludes a subtree. `budget` is a multiple of the corpus token count.
    Each leaf is capped at `max_epochs`, even if that leaves the budget unmet.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if min(self.budget, self.max_epochs, *weights) < 0 or not set(
            self.weights
        ) <= set(LEVELS):
            raise ValueError(
                f"A recipe weighs only {LEVELS} and holds no negative number."
            )

    def weight(self, level: str) -> Column:
        level_weights = {
            name: float(weight) for name, weight in self.weights.get(level, {}).items()
        }
        return _lookup_or_default(level, level_weights, 1.0)


def _lookup_or_default(
    column: str, mapping: Mapping[str, object], default: object
) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(
        F.try_element_at(map_col, F.col(column).cast("string")), F.lit(default)
    )


def select_mixture(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch.

    The output has `doc_id`, the `LEVELS` columns, `n_tokens`, `epoch` and `leaf_quota`.

    `tokens` defaults to the word count. Documents are never truncated, so a leaf may exceed its
    quota by less than one document. Rows with the same `doc_id`, `lang` and `source` (null-safe)
    are treated as one document and their tokens are summed. Documents with no tokens, such as null
    or empty texts, are never sampled. Empty input returns an empty result. Texts are read in full,
    and other columns are ignored regardless of name. Sampling hash ties are broken by `doc_id`.
    """
    sampled_df, _ = _sample_documents(docs, recipe, tokens, Scratch(docs.sparkSession))
    n_copies = F.col("whole_epochs") + F.col("in_prefix").cast("long")
    return (
        sampled_df.where(n_copies > 0)
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), (n_copies - 1).cast("int")))
        )
        .select("doc_id", "leaf.*", "n_tokens", "epoch", "leaf_quota")
    )


def mix_documents(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Return each input row, with all columns, once per time `select_mixture` samples its document.

    A leaf's partial epoch is defined by a cutoff on the sampling order, so rows can be selected
    map-side. Texts are shuffled only if the cutoff table exceeds `MAX_BROADCAST_CUTOFF_BYTES`.
    """
    scratch = Scratch(docs.sparkSession)
    sampled_df, partly_empty = _sample_documents(docs, recipe, tokens, scratch)
    sort_key = F.struct(_sampling_hash(recipe), "doc_id")
    cutoffs_df, metrics = scratch.stage_measured(
        sampled_df.groupBy("leaf", "whole_epochs").agg(
            F.max(F.when(F.col("in_prefix"), sort_key)).alias("last_turn")
        ),
        size=F.sum(F.octet_length(F.to_json(F.struct("*")))),
    )
    if (metrics["size"] or 0) <= MAX_BROADCAST_CUTOFF_BYTES:
        cutoffs_df = F.broadcast(cutoffs_df)
    keyed_df = _filter_nonempty_documents(docs, tokens, partly_empty).select(
        "doc_id", _leaf_key(recipe), F.struct("*").alias("row")
    )
    n_copies = F.col("whole_epochs") + F.when(
        sort_key <= F.col("last_turn"), 1
    ).otherwise(0)
    return (
        skew_join(keyed_df, cutoffs_df, ["leaf"])
        .withColumn("use", F.explode(F.array_repeat(F.lit(0), n_copies.cast("int"))))
        .select("row.*")
    )


def _leaf_key(recipe: Recipe) -> Column:
    domain = _lookup_or_default("source", recipe.domains, OTHER_DOMAIN).alias("domain")
    return F.struct(domain, "lang", "source").alias("leaf")


def _sampling_hash(recipe: Recipe) -> Column:
    """Return the seeded hash that orders documents within a leaf's final, partial epoch."""
    return F.xxhash64(F.lit(recipe.seed), "whole_epochs", "doc_id").alias("draw")


def _sample_documents(
    docs: DataFrame, recipe: Recipe, tokens: Column | None, scratch: Scratch
) -> tuple[DataFrame, DataFrame | None]:
    """Return the documents in leaves with a positive quota, with `whole_epochs` and `in_prefix`.

    Also return the `document` keys that have rows both with and without tokens, or None if there
    are none.
    """
    tokens = F.size(extract_words(text_or_empty())) if tokens is None else tokens
    token_counts_df, metrics = scratch.stage_measured(
        docs.select(*_DOCUMENT_KEY_COLUMNS, F.greatest(tokens, F.lit(0)).alias("own"))
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(F.sum("own").alias("n_tokens"), (F.min("own") == 0).alias("partly_empty"))
        .where("n_tokens > 0")
        .withColumn("leaf", _leaf_key(recipe)),
        rows=F.count("*"),
        tokens=F.sum("n_tokens"),
        partly_empty=F.count_if("partly_empty"),
    )
    leaf_tokens_df = token_counts_df.select("leaf.*", "n_tokens").groupBy(*LEVELS)
    leaf_tokens_df = scratch.stage(
        leaf_tokens_df.agg(F.sum("n_tokens").alias("tokens"))
    )
    quotas_df = leaf_quotas(
        leaf_tokens_df, recipe, round(recipe.budget * (metrics["tokens"] or 0))
    )
    plan_df = quotas_df.where("quota > 0").select(
        F.struct(*LEVELS).alias("leaf"),
        F.col("quota").alias("leaf_quota"),
        F.expr("quota DIV tokens").alias("whole_epochs"),
        F.expr("quota % tokens").alias("prefix"),
    )
    joined_df = skew_join(
        token_counts_df.select("doc_id", "n_tokens", "leaf"),
        scratch.stage(plan_df),
        ["leaf"],
    )
    sampled_df = joined_df.select("*", _sampling_hash(recipe))
    sampled_df = with_offsets(sampled_df, "leaf", F.col("n_tokens"), metrics["rows"])
    partly_empty = token_counts_df.where("partly_empty").select(
        F.struct(*_DOCUMENT_KEY_COLUMNS).alias("document")
    )
    return (
        sampled_df.withColumn("in_prefix", F.col("offset") < F.col("prefix")),
        partly_empty if metrics["partly_empty"] else None,
    )


def _filter_nonempty_documents(
    docs: DataFrame, tokens: Column | None, partly_empty: DataFrame | None
) -> DataFrame:
    """Keep rows whose document has tokens. Only zero-token rows go through the semi join."""
    has_tokens = (
        text_or_empty().rlike(WORD)
        if tokens is None
        else F.greatest(tokens, F.lit(0)) > 0
    )
    if partly_empty is None:
        return docs.where(has_tokens)
    join_condition = F.struct(*_DOCUMENT_KEY_COLUMNS) == partly_empty["document"]
    return docs.where(has_tokens).union(
        docs.where(~has_tokens).join(partly_empty, join_condition, "left_semi")
    )


def leaf_quotas(leaf_tokens_df: DataFrame, recipe: Recipe, budget: int) -> DataFrame:
    """Add each leaf's `quota` to a table of `LEVELS` and `tokens`, dropping excluded leaves.

    The quotas sum to the budget or to the total capacity of the leaves, whichever is smaller.
    """
    leaves_df = leaf_tokens_df.where(F.least(*map(recipe.weight, LEVELS)) > 0)
    quotas_df = None
    for depth, level in enumerate(LEVELS):
        ancestors = LEVELS[:depth]
        nodes_df = leaves_df.groupBy(*ancestors, level).agg(
            F.sum("tokens").alias("tokens")
        )
        if quotas_df is None:
            nodes_df = nodes_df.withColumn("budget", F.lit(budget))
        else:
            parent_key = F.struct(*ancestors).alias("parent")
            budgets_df = quotas_df.select(parent_key, F.col("quota").alias("budget"))
            nodes_df = nodes_df.select("*", parent_key).join(budgets_df, "parent")
        quotas_df = _allocate_sibling_quotas(nodes_df, ancestors, level, recipe)
    return quotas_df


def _allocate_sibling_quotas(
    nodes_df: DataFrame, ancestors: Sequence[str], level: str, recipe: Recipe
) -> DataFrame:
    """Split a budget among siblings by weighted water-filling, capping each at its capacity.

    Siblings are sorted by capacity / weight. Each row's rate is the tokens per unit of weight that
    the remaining siblings must supply if all earlier ones are exhausted. The rate increases in this
    order until it can be met, so its maximum is the common rate for all uncapped siblings.
    """
    weight = recipe.weight(level)
    capacity = F.col("tokens") * recipe.max_epochs
    sibling_window = Window.partitionBy(*ancestors, "budget")
    asc_window = sibling_window.orderBy(capacity / weight, level)
    remaining_budget = F.col("budget") - exclusive_cumsum(capacity, asc_window)
    # Reverse the sort order, because Spark recomputes an unbounded-following frame for every row.
    desc_window = sibling_window.orderBy((capacity / weight).desc(), F.desc(level))
    remaining_weight = weight + exclusive_cumsum(weight, desc_window)
    share = F.least(capacity, F.max("rate").over(sibling_window) * weight)
    # Round the running total rather than each share so that no tokens are lost to rounding.
    running_total = F.round(F.sum("share").over(asc_window)).cast("long")
    quota = F.col("running") - F.lag("running", 1, 0).over(asc_window)
    return (
        nodes_df.withColumn("rate", remaining_budget / remaining_weight)
        .withColumn("share", share)
        .withColumn("running", running_total)
        .select(*ancestors, level, "tokens", quota.alias("quota"))
    )
