"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes `(spark, docs, sf_dir)`, processes texts without truncation, preserves all input
columns regardless of name, and returns an empty result for empty input. Only the last stage adds
columns, overwriting any of the same name. Each stage's docstring names the underlying operator,
which also defines how ties are broken.
"""

import argparse
from dataclasses import replace
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.mixing import mix_documents
from tillhouse.llm.quality_classifier import drop_low_quality
from tillhouse.llm.queries import read_corpus_table
from tillhouse.llm.recipes import SHARDS, TRAINING_MIX
from tillhouse.llm.sharding import assign_shards, build_balanced_tree, write_shards
from tillhouse.session import build_session
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.scratch import Scratch

# Meet the weights by downsampling only, since upsampling would reintroduce duplicates.
SINGLE_EPOCH_MIX = replace(TRAINING_MIX, budget=0.8, max_epochs=1)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and empty texts with `drop_low_quality`.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates with `drop_near_duplicates`.

    Each group keeps a single row, the one with the smallest id.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts containing at least half of a benchmark item with `drop_contaminated`.

    Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources with `mix_documents`.

    A null language or source is treated as its own group.
    """
    return mix_documents(docs, SINGLE_EPOCH_MIX)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `region`, `rack`, `shard` and `slot` columns with `assign_shards`, keeping every row."""
    return assign_shards(docs, build_balanced_tree(SHARDS))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table in `sf_dir`, materializing each output."""
    scratch = Scratch(spark)
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch.stage(stage(spark, docs, sf_dir))
    return docs


def run_resumably(
    spark: SparkSession, data_dir: str, work_dir: str
) -> dict[str, DataFrame]:
    """Like `run`, but checkpoint each stage in `work_dir` and return the outputs by stage name.

    A checkpoint is renamed to its final path only once fully written. A later call with the same
    `data_dir` resumes after the last completed stage. Use a new `work_dir` if the data or settings
    have changed.
    """
    work_folder = Folder(spark, work_dir)
    lineage_hash = sha256(Folder(spark, data_dir).uri.encode())
    docs = read_corpus_table(spark, data_dir)
    results = {}
    for name, stage in STAGES:
        lineage_hash.update(f"/{name}".encode())
        checkpoint_name = f"{name}-{lineage_hash.hexdigest()[:12]}"
        if not work_folder.exists(checkpoint_name):
            staging_name = f"draft-{uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(work_folder.child(staging_name))
            work_folder.move(staging_name, checkpoint_name)
        docs = results[name] = spark.read.parquet(work_folder.child(checkpoint_name))
    return results


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="the new folder to write the shards to")
    parser.add_argument(
        "--work", help="a folder that keeps each stage's result, to resume from"
    )
    args = parser.parse_args()
    spark = build_session()
    results = run_resumably(spark, args.data, args.work or Scratch(spark).uri)
    for name, docs in results.items():
        print(f"{name}: {docs.count():,} documents")
    write_shards(results["sharding"], args.shards)


if __name__ == "__main__":
    main()
