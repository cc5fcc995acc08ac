"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Similar pairs (edges) are found with signature trees. A single tree over the whole corpus would have
all bits set, so Spark first splits the corpus into buckets without losing any edge:

1. Deduplicate identical shingle sets.
2. Prune sets with too many unique shingles, since those cannot be part of any overlap. Counting
   them in one slice of the hash space is enough to rule out most sets.
3. Apply prefix filtering: with shingles ordered from rare to common, two similar sets share one of
   their first few (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). A shingle's
   bucket (the `home` column) is the smallest id of any set containing it, and each set is assigned
   to the buckets of its prefix shingles.
4. Shuffle only each set's hashed bitmap to its buckets, and drop the set from those whose tree
   shows no candidate match.
5. Split each bucket into partitions of bounded size. A task traverses the exact trees of one tile,
   which is a single partition or a pair of partitions.

Document pairs are only shuffled when the caller requests the pairs themselves.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import signature_tree
from tillhouse.llm.blocks import Ragged, map_blocks, shingles, split_words
from tillhouse.llm.documents import semi_join_docs, row_key, anti_join_docs
from tillhouse.operators.families import connected_components
from tillhouse.operators.keyed import skew_join, count_by, prefilter_history
from tillhouse.session import default_settings
from tillhouse.sources.scratch import Scratch

# Every step materializes its output, after which its shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their `width`-word shingles reaches `percent`.

    Only A-Z are lowercased. A text with fewer than `width` words is a single shingle, and one with
    no words never matches. A partition holds at most about `part_sets` sets or `part_shingles`
    shingles; these two limits bound task memory and do not affect results.
    """

    width: int = 5
    percent: int = 75
    part_sets: int = 512
    part_shingles: int = 250_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must be from 1 to 100."
            )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a connected component of the similarity graph.

    The output columns are `doc_id`, `row_key`, `n_shingles`, `component_id`, `component_size` and
    `leads`. A component takes the id of its representative, flagged by `leads`: the row with the
    smallest id (nulls last), with ties broken by text hash.

    A null, empty or wordless text forms its own component. Every row is returned and counted,
    including duplicates. Empty input gives an empty result. Texts are never truncated, and other
    columns are ignored regardless of name.
    """
    spark = docs.sparkSession
    result_scratch = Scratch(spark)
    with Scratch(spark) as scratch, default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        members, sets = _group_identical_sets(docs, config, result_scratch)
        candidates = _get_candidate_shingles(docs, sets, config, scratch)
        roots = connected_components(
            _find_spanning_edges(candidates, config, scratch), result_scratch
        )
    root = F.coalesce("low", "set_id").alias("root")
    sets_with_root = sets.join(roots, F.col("set_id") == F.col("high"), "left").select(
        "*", root
    )
    components = sets_with_root.groupBy("root").agg(
        F.min("first")["row_key"].alias("leader"),
        F.sum("copies").alias("component_size"),
    )
    set_components = skew_join(
        sets_with_root.select("set_id", "root"), components, ["root"]
    )
    representative = F.coalesce("leader", "row_key")
    return skew_join(members, set_components, ["set_id"], "left").select(
        "row_key.doc_id",
        "row_key",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
        (representative == F.col("row_key")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the representative row of each group in `near_duplicate_groups`, with all columns.

    If several rows share the representative's id and text, only one is kept.
    """
    scratch = Scratch(docs.sparkSession)
    groups = near_duplicate_groups(docs, config)
    duplicate_keys = scratch.stage(
        count_by(groups, ["row_key", "leads"], "copies").where(
            "NOT leads OR copies > 1"
        )
    )
    exact_duplicates = semi_join_docs(docs, duplicate_keys.where("leads"), scratch)
    deduped = (
        exact_duplicates.groupBy(row_key())
        .agg(F.first(F.struct("*")).alias("row"))
        .select("row.*")
    )
    return anti_join_docs(docs, duplicate_keys, scratch).union(deduped)


def similar_documents(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between distinct shingle sets, and the mapping of documents to sets.

    Edges are `(left_id, right_id, jaccard)`, with each set identified by its smallest document id.
    Membership is `(doc_id, representative_id)` for every row that contains words.
    """
    spark = docs.sparkSession
    result_scratch = Scratch(spark)
    with Scratch(spark) as scratch, default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        members, sets = _group_identical_sets(docs, config, result_scratch)
        candidates = _get_candidate_shingles(docs, sets, config, scratch)
        assignments = _get_candidate_buckets(candidates, config, scratch).withColumn(
            "settled", F.lit(False)
        )
        tiles = _expand_partition_pairs(assignments, config)
        schema = "high long, low long, jaccard double"
        edges = result_scratch.stage(
            _apply_per_tile(
                tiles, candidates, _find_all_edges, config, schema
            ).distinct()
        )
    ids = sets.select(
        "set_id", F.col("first.row_key.doc_id").alias("representative_id")
    )
    for endpoint in ("high", "low"):
        edges = skew_join(edges, ids.toDF(endpoint, f"{endpoint}_id"), [endpoint])
    endpoints = F.array_sort(F.array("high_id", "low_id"))
    membership = skew_join(members, ids, ["set_id"])
    return (
        edges.select(
            endpoints[0].alias("left_id"), endpoints[1].alias("right_id"), "jaccard"
        ),
        membership.select("row_key.doc_id", "representative_id"),
    )


def _compute_shingles(
    docs: DataFrame, width: int, fraction: float, *extra_cols: Column
) -> DataFrame:
    """Compute each row's set id, set size, and shingles within a `fraction` of the hash space.

    The hashed `bitmap` is only populated when `fraction` is 1.
    """

    def shingle_block(block: Ragged) -> list:
        sets, _ = shingles(split_words(block).hashes, width).distinct()
        sampled = sets.where(sets.values >> 32 < int(fraction * 2**32))
        bitmaps = (
            signature_tree.build_hashed_bitmaps(sets)
            if fraction == 1
            else [b""] * len(sets)
        )
        return [
            sets.sums(sets.values).view(np.int64),
            sets.sizes,
            sampled.to_arrow(),
            bitmaps,
        ]

    schema = "set_id long, n_shingles long, shingles array<long>, bitmap binary"
    return map_blocks(docs, shingle_block, schema, *extra_cols)


def _group_identical_sets(
    docs: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the row-to-set mapping, and each non-empty set's size, `first` row and row count."""
    shingled = _compute_shingles(docs, config.width, 0, row_key())
    members = scratch.stage(shingled.drop("shingles", "bitmap"))
    sets = members.where("n_shingles > 0").groupBy("set_id")
    return members, sets.agg(
        F.min("n_shingles").alias("n_shingles"),
        F.min(F.struct(F.isnull("row_key.doc_id"), "row_key")).alias("first"),
        F.count("*").alias("copies"),
    )


def _filter_candidate_sets(
    docs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop sets that provably have too many unique shingles to match any other set.

    The sampled fraction of the hash space is 1.5 times the largest fraction of unique shingles that
    a matching set can have.
    """
    fraction = min(1.5 * (100 - config.percent) / 100, 1)
    set_id_ranges = (
        _compute_shingles(docs, config.width, fraction)
        .select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
    )
    unique_counts = count_by(
        set_id_ranges.where("set_id = last"), ["set_id"], "private"
    )
    max_overlap = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    return sets.join(unique_counts, "set_id", "left").where(
        100 * max_overlap >= config.percent * F.col("n_shingles")
    )


def _get_candidate_shingles(
    docs: DataFrame, sets: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return every candidate set with all of its `shingles`."""
    first_rows = _filter_candidate_sets(docs, sets, config).select("first.row_key")
    candidate_docs = semi_join_docs(docs, first_rows, scratch)
    return scratch.stage(
        _compute_shingles(candidate_docs, config.width, 1).dropDuplicates(["set_id"])
    )


def _assign_buckets(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per set and bucket (`home`), with the set's `n_shingles` and `shared` counts.

    The overlap of two sets is limited to their rarest shared shingle and the more common ones. A
    set is therefore only assigned to a shingle's bucket if those are enough to meet the threshold.
    """
    postings = candidates.select("set_id", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("home"))
        .where("holders > 1")
    )
    set_window = Window.partitionBy("set_id")
    max_overlap = F.sum("alike").over(
        set_window.orderBy(F.desc("holders"), F.desc("home"))
    )
    return (
        count_by(
            skew_join(postings, shared_shingles, ["shingle"]),
            ["set_id", "holders", "home"],
            "alike",
        )
        .join(candidates.select("set_id", "n_shingles"), "set_id")
        .withColumns(
            {"most_overlap": max_overlap, "shared": F.sum("alike").over(set_window)}
        )
        .where(100 * F.col("most_overlap") >= config.percent * F.col("n_shingles"))
        .select("set_id", "home", "n_shingles", "shared")
        .distinct()
    )


def _get_candidate_buckets(
    candidates: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Prune `_assign_buckets` to buckets where a set may match, before shuffling its shingles.

    A text assembled from many others lands in many buckets but rarely has a match in any. Buckets
    too large for one task skip the bitmap filter.
    """
    assignments = scratch.stage(_assign_buckets(candidates, config))
    columns = assignments.columns

    def filter_by_bitmap(bucket: pa.Table) -> pa.Table:
        bitmaps = bucket["bitmap"].to_pylist()
        sizes = bucket["n_shingles"].to_numpy()
        has_candidate = signature_tree.has_candidate_match(
            bitmaps, sizes, config.percent
        )
        return bucket.select(columns).filter(has_candidate)

    bucket_stats = assignments.groupBy("home").agg(
        F.count("*").alias("sets"),
        F.min("n_shingles").alias("smallest"),
        _required_partitions(config, F.lit(True)).alias("parts"),
    )
    # Drop sets that cannot meet the threshold even against the smallest set in their bucket.
    min_union = F.col("n_shingles") + F.col("smallest") - F.col("shared")
    size_filtered = skew_join(
        assignments, bucket_stats.where("sets > 1"), ["home"]
    ).where(100 * F.col("shared") >= config.percent * min_union)
    fits_in_task = F.col("parts") == 1
    with_bitmaps = skew_join(
        size_filtered.where(fits_in_task),
        candidates.select("set_id", "bitmap"),
        ["set_id"],
    )
    bitmap_filtered = with_bitmaps.groupBy("home").applyInArrow(
        filter_by_bitmap, assignments.schema
    )
    return scratch.stage(
        bitmap_filtered.union(size_filtered.where(~fits_in_task).select(*columns))
    )


def _required_partitions(config: SimilarityConfig, condition: Column) -> Column:
    """Return an aggregate counting the partitions needed for a bucket's sets matching `condition`."""
    shingle_load = F.col("n_shingles") / config.part_shingles
    load = F.greatest(shingle_load, F.lit(1 / config.part_sets))
    # Use integers so that the result does not depend on summation order.
    load_ppm = F.floor(F.least(load, F.lit(1)) * 1e6)
    return F.ceil(F.sum(F.when(condition, load_ppm).otherwise(0)) / 1e6)


def _find_spanning_edges(
    candidates: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return enough `(high, low)` edges to give the same connected components as the full join.

    The first pass compares each partition only with itself and the bucket's anchor, the set with
    the highest fraction of shared shingles. Sets connected to the anchor are marked `settled`, as
    further edges among them are redundant. Only unsettled sets are then compared with the rest of
    their bucket, so the cost of a large near-duplicate group is roughly linear, not quadratic.
    """
    assignments = _get_candidate_buckets(candidates, config, scratch)
    unique_ratio = 1 - F.col("shared") / F.col("n_shingles")
    bucket_stats = (
        assignments.groupBy("home")
        .agg(
            F.count("*").alias("sets"),
            _required_partitions(config, F.lit(True)).alias("parts"),
            F.min(F.struct(unique_ratio, "set_id"))["set_id"].alias("anchor"),
        )
        .where("sets > 1")
    )
    own_partition = F.array(F.pmod("set_id", "parts"))
    all_partitions = F.sequence(F.lit(0), F.col("parts") - 1)
    partition = F.explode(
        F.when(F.col("set_id") == F.col("anchor"), all_partitions).otherwise(
            own_partition
        )
    )
    tiles = skew_join(assignments, bucket_stats, ["home"]).withColumn("part", partition)
    schema = "home long, high long, low long, settled boolean"
    local_edges, edge_metrics = scratch.stage_measured(
        _apply_per_tile(
            tiles.withColumn("other", F.col("part")),
            candidates,
            _spanning_forest,
            config,
            schema,
        ),
        unsettled=F.count_if(~F.col("settled")),
    )
    edges = local_edges
    if edge_metrics["unsettled"]:
        pending_buckets = local_edges.where("NOT settled").select("home").distinct()
        states = (
            skew_join(local_edges, pending_buckets, ["home"])
            .select("home", "high", "settled")
            .distinct()
        )
        pending, pending_metrics = scratch.stage_measured(
            assignments.join(
                states.withColumnRenamed("high", "set_id"), ["home", "set_id"]
            ),
            rows=F.count("*"),
        )
        pending_sets = prefilter_history(
            candidates, pending, ["set_id"], pending_metrics["rows"]
        )
        cross_edges = _apply_per_tile(
            _expand_partition_pairs(pending, config),
            pending_sets,
            _spanning_forest,
            config,
            schema,
        )
        edges = local_edges.union(cross_edges)
    return edges.where("high > low")


def _expand_partition_pairs(
    assignments: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Replicate each set for every partition (`other`) that its own (`part`) is compared with.

    A bucket's unsettled sets fill its first partitions, which are compared with all partitions.
    Settled partitions are never compared with each other.
    """
    settled = F.col("settled")
    bucket_stats = (
        assignments.groupBy("home")
        .agg(
            F.count("*").alias("sets"),
            _required_partitions(config, ~settled).alias("open"),
            _required_partitions(config, settled).alias("closed"),
        )
        .where("sets > 1 AND open > 0")
    )
    settled_offset = F.col("open")
    partition = F.when(settled, settled_offset + F.pmod("set_id", "closed"))
    num_pairs = settled_offset + F.when(settled, 0).otherwise(F.col("closed"))
    return (
        skew_join(assignments, bucket_stats, ["home"])
        .withColumn("part", partition.otherwise(F.pmod("set_id", "open")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_pairs - 1)))
    )


def _apply_per_tile(
    assignments: DataFrame,
    candidates: DataFrame,
    func: Callable[[int, pa.Table], pa.Table],
    config: SimilarityConfig,
    schema: str,
) -> DataFrame:
    """Apply `func` to each tile: the sets in one partition or partition pair of a bucket."""
    tile_keys = {
        "first": F.least("part", "other"),
        "second": F.greatest("part", "other"),
    }
    tiles = skew_join(
        assignments, candidates.select("set_id", "shingles"), ["set_id"]
    ).withColumns(tile_keys)
    return tiles.groupBy("home", *tile_keys).applyInArrow(
        lambda tile: func(config.percent, tile.sort_by("set_id")), schema
    )


def _build_tile_trees(
    tile: pa.Table,
) -> tuple[signature_tree.Node, signature_tree.Node]:
    """Build a signature tree per partition, returning the same tree twice if there is only one."""
    shingle_lists = tile["shingles"].combine_chunks()
    sets = Ragged.of_sizes(
        shingle_lists.flatten().to_numpy(), shingle_lists.value_lengths().to_numpy()
    )
    leaves = signature_tree.build_exact_leaves(sets)
    partitions = tile["part"].to_pylist()
    trees = [
        signature_tree.build_tree(
            [leaf for leaf in leaves if partitions[leaf.member] == partition]
        )
        for partition in set(partitions)
    ]
    return trees[0], trees[-1]


def _spanning_forest(percent: int, tile: pa.Table) -> pa.Table:
    """Link each set to the smallest set id in its connected component within the tile."""
    ids = tile["set_id"].to_numpy()
    roots = ids[
        signature_tree.find_connected_components(
            *_build_tile_trees(tile), percent, len(ids)
        )
    ]
    settled = np.ones(len(ids), bool)
    if "anchor" in tile.column_names and tile["parts"][0].as_py() > 1:
        settled = roots == roots[ids == tile["anchor"][0].as_py()]
    return pa.table(
        {"home": tile["home"], "high": ids, "low": roots, "settled": settled}
    )


def _find_all_edges(percent: int, tile: pa.Table) -> pa.Table:
    ids = tile["set_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    pairs = list(signature_tree.similar_pairs(*_build_tile_trees(tile), percent))
    left, right, overlap = np.array(pairs, np.int64).reshape(-1, 3).T
    jaccard = overlap / (sizes[left] + sizes[right] - overlap)
    high = ids[np.maximum(left, right)]
    low = ids[np.minimum(left, right)]
    return pa.table({"high": high, "low": low, "jaccard": jaccard})
