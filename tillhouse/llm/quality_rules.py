"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule has a grid of cutoffs from lenient to strict, fixed before any data is seen. One level
sets the cutoffs of all rules, so the risk is tested for the filter as a whole. Levels are certified
per stratum on a labelled holdout set, following Angelopoulos et al., "Learn then Test" (2021): an
exact binomial test per level, fixed-sequence testing across levels, and a Bonferroni correction
across strata.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import WORD, bind, text_or_empty, extract_words
from tillhouse.operators.keyed import skew_join
from tillhouse.sources.scratch import Scratch

LEVELS = 100
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


@dataclass(frozen=True)
class Rule:
    """A threshold rule on `measure`, a SQL expression over the `text_statistics` columns.

    High values are rejected if `strict` is below `lenient`, and low values otherwise.
    """

    name: str
    measure: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff at `level`, or null at level 0, which rejects nothing."""
        return F.when(
            level > 0, self.lenient + (self.strict - self.lenient) * level / LEVELS
        )

    def breaking_level(self) -> Column:
        """Return the lowest level at which a document fails, or `LEVELS` + 1 if it never does."""
        position = (F.expr(self.measure) - self.lenient) / (self.strict - self.lenient)
        return (
            F.greatest(F.least(F.floor(position * LEVELS), F.lit(LEVELS)), F.lit(0)) + 1
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.5, 0.02),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.7, 0.1),
    Rule("punctuation", "try_divide(n_punctuation, word_chars)", 0.5, 0.1),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.9, 0.2),
    Rule("long_words", "try_divide(word_chars, n_words)", 30, 10),
    Rule("short_words", "try_divide(word_chars, n_words)", 1, 3),
    Rule("poor_vocabulary", "try_divide(n_distinct_words, sqrt(n_words))", 1, 3),
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each row's `text_statistics`, its stratum's `level`, `broken_rules` and `kept`.

    A document is kept if it passes the base rules and every rule at the level that `calibrate`
    selects for its stratum. Null is a separate stratum. Rows with a null id are evaluated but can't
    be labelled. Duplicate rows are each evaluated but count once in the holdout set. Empty input
    returns an empty result. Texts are read in full, and other columns are ignored regardless of
    name. A measure equal to its cutoff passes.
    """
    scratch = Scratch(docs.sparkSession)
    stats_df = scratch.stage(text_statistics(docs, strata))
    levels_df = calibrate(stats_df, labels, risk, confidence, rules).select(
        "stratum", "level"
    )
    failed_rules = (
        F.when(rule.breaking_level() <= F.col("level"), rule.name) for rule in rules
    )
    return (
        skew_join(stats_df, scratch.stage(levels_df), ["stratum"], "left")
        .fillna({"level": 0})
        .withColumn("broken_rules", F.array_compact(F.array(*failed_rules)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )


def text_statistics(docs: DataFrame, strata: Sequence[str] = ("lang",)) -> DataFrame:
    """Compute counts over each row's full text and flag texts that are too short or repetitive."""
    text = text_or_empty()
    tokenized_df = docs.select(
        "doc_id",
        F.struct(*strata).alias("stratum"),
        text.alias("text"),
        extract_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_punctuation": F.regexp_count("text", F.lit(r"\p{Punct}")),
    }
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    return tokenized_df.select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items())
    ).withColumn("base_failed", base_failed)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by 8-grams that repeat within the text, in O(n log n) worst case."""

    def count_covered(ngram_hashes: Column) -> Column:
        indexed = F.transform(
            ngram_hashes,
            lambda key, index: F.struct(key.alias("key"), index.alias("at")),
        )
        starts = F.sort_array(
            bind(F.sort_array(indexed), _filter_adjacent_duplicates)["at"]
        )
        has_repeats = F.size(F.array_distinct(ngram_hashes)) < F.size(ngram_hashes)
        return F.when(has_repeats, bind(starts, _count_covered_words)).otherwise(0)

    ngram_hashes = reduce(
        _double_window_hashes,
        (1, 2, 4),
        F.transform(words, lambda word: F.xxhash64(word)),
    )
    return F.when(F.size(words) > 8, bind(ngram_hashes, count_covered)).otherwise(0)


def _double_window_hashes(hashes: Column, width: int) -> Column:
    """Combine hashes of sliding windows of size `width` into hashes of windows twice as wide."""

    def hash_pairs(window_hashes: Column) -> Column:
        first, second = (
            F.slice(window_hashes, start, F.size(window_hashes) - width)
            for start in (1, width + 1)
        )
        return F.zip_with(first, second, lambda left, right: F.xxhash64(left, right))

    return bind(hashes, hash_pairs)


def _filter_adjacent_duplicates(sorted_ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_key, next_key = (
            F.get(sorted_ngrams, index + step)["key"] for step in (-1, 1)
        )
        return (ngram["key"] == prev_key) | (ngram["key"] == next_key)

    return F.filter(sorted_ngrams, is_duplicate)


def _count_covered_words(starts: Column) -> Column:
    span_lengths = F.transform(
        starts, lambda start, index: F.least(F.get(starts, index + 1) - start, F.lit(8))
    )
    return F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x)


def calibrate(
    stats_df: DataFrame,
    labels: DataFrame,
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return the selected `level`, its `cutoffs` and the holdout counts for each labelled stratum.

    With probability `confidence`, across all strata simultaneously, the selected level rejects at
    most a fraction `risk` of the good documents that pass the base rules, provided the labelled
    ones are a random sample of them. The guarantee holds for every certified level, so the one with
    the fewest holdout errors is selected, with ties broken by the median level. A stratum with too
    few good labels to certify any level stays at level 0.

    `labels` has `doc_id` and `quality` (1 for good). Null and conflicting labels are ignored.
    """
    valid_labels_df = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("least"), F.max("quality").alias("most"))
        .where("least = most")
        .select("doc_id", (F.col("least").cast("int") == 1).alias("good"))
    )
    min_failing_level = F.array_min(F.array(*(rule.breaking_level() for rule in rules)))
    holdout_df = (
        stats_df.where(~F.col("base_failed"))
        .select("doc_id", "stratum", min_failing_level.alias("breaks_at"))
        .join(valid_labels_df, "doc_id")
        .distinct()
    )
    histograms_df, metrics = Scratch(stats_df.sparkSession).stage_measured(
        holdout_df.groupBy("stratum", "breaks_at")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("junk"))
        .groupBy("stratum")
        .agg(
            F.sum("good").alias("n_good"),
            F.collect_list(F.struct("breaks_at", "good", "junk")).alias("bins"),
        ),
        strata=F.count("*"),
    )
    significance = (1 - confidence) / max(metrics["strata"], 1)
    level = F.col("level")

    def count_rejected(label: str) -> Column:
        rejected_bins = F.filter("bins", lambda entry: entry["breaks_at"] <= level)
        return F.aggregate(
            rejected_bins[label], F.lit(0).cast("long"), lambda acc, x: acc + x
        )

    # Rejection counts never decrease with the level, so the passing levels form a contiguous range.
    certified_df = (
        histograms_df.withColumn(
            "tolerated", tolerated_errors(F.col("n_good"), risk, significance)
        )
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
        .withColumns(
            {
                "good_rejected": count_rejected("good"),
                "junk_rejected": count_rejected("junk"),
            }
        )
        .where("level = 0 OR good_rejected <= tolerated")
    )
    stratum_window = Window.partitionBy("stratum")
    error_rank_window = stratum_window.orderBy(
        F.col("good_rejected") - F.col("junk_rejected")
    )
    return (
        certified_df.withColumn("rank", F.rank().over(error_rank_window))
        .where("rank = 1")
        .withColumn("middle", F.percentile_approx(level, 0.5).over(stratum_window))
        .where("level = middle")
        .withColumn(
            "cutoffs",
            F.struct(*(rule.cutoff(level).alias(rule.name) for rule in rules)),
        )
        .drop("bins", "rank", "middle")
    )


def tolerated_errors(trials: Column, risk: float, significance: float) -> Column:
    """Return the maximum error count whose Clopper-Pearson upper bound is at most `risk`.

    This is the largest k with P(Binomial(trials, risk) <= k) <= significance, or -1 if none exists.
    The sum is computed in log space because its first terms underflow with thousands of trials.
    """

    def make_state(log_pmf: Column, log_cdf: Column, errors: Column) -> Column:
        return F.struct(
            log_pmf.alias("term"), log_cdf.alias("total"), errors.alias("errors")
        )

    def update_state(acc: Column, errors: Column) -> Column:
        log_pmf, log_cdf = acc["term"], acc["total"]
        log_cdf = F.greatest(log_pmf, log_cdf) + F.log1p(
            F.exp(-F.abs(log_pmf - log_cdf))
        )
        return make_state(
            log_pmf + F.log((trials - errors) / (errors + 1) * (risk / (1 - risk))),
            log_cdf,
            F.when(log_cdf <= math.log(significance), errors).otherwise(acc["errors"]),
        )

    initial_state = make_state(
        trials * math.log1p(-risk), F.lit(-math.inf), F.lit(-1).cast("long")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(trials * risk)), initial_state, update_state
    )["errors"]
