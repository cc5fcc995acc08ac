"""Queries that run each corpus operator on a data directory, given `(spark, data_dir)`."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.documents import row_key, text_or_empty
from tillhouse.llm.jaccard_join import near_duplicate_groups
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.mixing import select_mixture
from tillhouse.llm.personal_data import find_personal_data
from tillhouse.llm.ppm import score_with_ppm
from tillhouse.llm.quality_classifier import classify_quality
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.recipes import SHARDS, TRAINING_MIX
from tillhouse.llm.sharding import assign_shards, build_balanced_tree, compute_placement
from tillhouse.llm.unigram import score_with_unigrams
from tillhouse.operators.keyed import skew_join

SQL_FOLDER = Path(__file__).with_name("sql")
BASE_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and filter result under certified per-language thresholds."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    results = apply_quality_rules(docs, labels)
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "level", broken_rules
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts of the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.array_max("spans.score").alias("top_score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the PPM and unigram models.

    Both models are trained on six sevenths of the documents; the rest are held out.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    baseline = score_with_unigrams(docs, ~held_out).dropDuplicates(["row_key"])
    baseline_cols = ("n_tokens", "n_known", "train_tokens", "base_score")
    return (
        score_with_ppm(docs, ~held_out)
        .join(baseline, "row_key")
        .select(
            "doc_id",
            held_out.alias("held_out"),
            *baseline_cols,
            "score",
            "bits_per_byte",
        )
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of the remaining text.

    A line is dropped if it appears in an earlier document.
    """
    deduplicated = dedup_lines(read_corpus_table(spark, data_dir))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, identified by its smallest id."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir)).drop(
        "row_key", "leads"
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    content = text_or_empty().cast("binary")
    digests = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = compute_placement(
        F.col("doc_id").cast("long"), build_balanced_tree(SHARDS + 1)
    )["shard"]
    return assign_shards(digests, build_balanced_tree(SHARDS)).select(
        *digests.columns,
        "shard",
        "slot",
        new_shard.alias("grown_shard"),
        "region",
        "rack",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document occurrence in the training mixture, with its epoch and leaf quota."""
    return select_mixture(read_corpus_table(spark, data_dir), TRAINING_MIX)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document with a model trained on the unlabelled corpus."""
    return classify_quality(read_corpus_table(spark, data_dir))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's contamination flag, leaked benchmark item count and maximum item coverage.

    Each row is checked on its own text, even with null or duplicate ids. Items count once per id.
    """
    docs = read_corpus_table(spark, data_dir)
    leaks = (
        find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
        .groupBy("row_key", "item_id")
        .agg(F.max("coverage").alias("coverage"))
        .groupBy("row_key")
        .agg(F.count("*").alias("n_items"), F.max("coverage").alias("coverage"))
    )
    contaminated = F.isnotnull("n_items").alias("contaminated")
    return (
        skew_join(docs.select(row_key()), leaks, ["row_key"], "left")
        .select("row_key.doc_id", contaminated, "n_items", "coverage")
        .fillna(0, ["n_items", "coverage"])
    )
