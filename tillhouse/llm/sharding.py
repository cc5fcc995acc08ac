"""Assign documents to shards by traversing a weighted tree of regions, racks and shards.

Each node selects a child by weighted rendezvous hashing, as in the straw buckets of Weil et al.,
"CRUSH" (2006). A child's score depends only on the document id and the child's own name and weight.
Changing a weight therefore moves documents only into or out of that subtree, and only between it
and its siblings.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import bind
from tillhouse.llm.offsets import with_offsets

_LEVELS = ("region", "rack", "shard")
_SHARDS_SCHEMA = "array<struct<name: string, weight: double>>"
_RACKS_SCHEMA = (
    f"array<struct<name: string, weight: double, children: {_SHARDS_SCHEMA}>>"
)
_REGIONS_SCHEMA = (
    f"array<struct<name: string, weight: double, children: {_RACKS_SCHEMA}>>"
)


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. Siblings receive documents in proportion to their weights."""

    name: str
    weight: float
    children: tuple["Node", ...] = ()


def make_shard(shard_id: int, weight: float = 1.0) -> Node:
    return Node(str(shard_id), weight)


def make_group(
    name: str, children: Sequence[Node], weight: float | None = None
) -> Node:
    """Create a rack of shards or a region of racks.

    The weight defaults to the sum of the child weights, which keeps shards balanced. With a fixed
    `weight`, changes within the group never move documents into or out of it.
    """
    total_weight = sum(child.weight for child in children)
    return Node(name, total_weight if weight is None else weight, tuple(children))


def build_balanced_tree(
    num_shards: int, num_regions: int = 2, racks_per_region: int = 3
) -> list[Node]:
    """Distribute shards round-robin across racks and regions with fixed, equal weights.

    Adding a shard moves documents only into the new shard. Shards are equally likely whenever the
    shard count is a multiple of the rack count.
    """
    num_racks = num_regions * racks_per_region

    def make_rack(rack_id: int) -> Node:
        return make_group(
            f"rack-{rack_id}",
            [make_shard(n) for n in range(rack_id, num_shards, num_racks)],
            1.0,
        )

    def make_region(region_id: int) -> Node:
        rack_ids = range(region_id, min(num_racks, num_shards), num_regions)
        return make_group(f"region-{region_id}", [make_rack(n) for n in rack_ids], 1.0)

    return [make_region(region_id) for region_id in range(min(num_regions, num_shards))]


def compute_placement(key: Column, regions: Sequence[Node]) -> Column:
    """Return the `region`, `rack` and `shard` for a key as a struct."""
    _validate_tree(regions, len(_LEVELS))

    def descend(children: Column, path: list[Column]) -> Column:
        level = _LEVELS[len(path)]
        child = _select_weighted_child(key, level, children)
        if level == "shard":
            return F.struct(*path, child["name"].cast("int").alias(level))
        return bind(
            child,
            lambda node: descend(node["children"], [*path, node["name"].alias(level)]),
        )

    tree_json = json.dumps([asdict(region) for region in regions])
    return descend(F.from_json(F.lit(tree_json), _REGIONS_SCHEMA), [])


def _select_weighted_child(key: Column, level: str, children: Column) -> Column:
    """Select the child with the lowest hash-based exponential score, using weights as rates."""

    def score_child(child: Column, index: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child["name"]), 12)
        score = F.try_divide(-F.log((bits + 0.5) / 2.0**52), child["weight"])
        return F.when(
            child["weight"] > 0, F.struct(score.alias("time"), index.alias("index"))
        )

    return children[F.array_min(F.transform(children, score_child))["index"]]


def _validate_tree(siblings: Sequence[Node], levels: int) -> None:
    weights = [node.weight for node in siblings]
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError(
            "Every level needs a positive weight and allows no negative one."
        )
    if len({node.name for node in siblings}) < len(siblings):
        raise ValueError("Siblings need different names.")
    for node in siblings:
        if levels > 1 and node.weight > 0:
            _validate_tree(node.children, levels - 1)


def assign_shards(docs: DataFrame, regions: Sequence[Node], seed: int = 0) -> DataFrame:
    """Add `region`, `rack`, `shard` and `slot` columns, replacing any with the same names.

    Slots number each shard's rows consecutively from 0, in a pseudorandom order set by `seed`.
    Placement depends only on `doc_id`, not the text, so rows with the same id, or a null id, get
    consecutive slots in one shard. Empty input returns an empty result.
    """
    key = F.col("doc_id").cast("long")
    rows = docs.drop(*_LEVELS, "slot").select(
        F.struct("*").alias("row"),
        "doc_id",
        F.xxhash64(F.lit(seed), key).alias("draw"),
        F.inline(F.array(compute_placement(key, regions))),
    )
    numbered = with_offsets(rows, "shard", F.lit(1), docs.count())
    return numbered.select("row.*", *_LEVELS, F.col("offset").alias("slot"))


def plan_moves(
    docs: DataFrame, before: Sequence[Node], after: Sequence[Node]
) -> DataFrame:
    """Return `doc_id` and the `old` and `new` placement of each row moved by a tree change.

    Reads only ids and needs no shuffle. Rows with the same id, or a null id, move together.
    """
    key = F.col("doc_id").cast("long")
    placements = F.struct(
        compute_placement(key, before).alias("old"),
        compute_placement(key, after).alias("new"),
    )
    return docs.select("doc_id", F.inline(F.array(placements))).where(
        F.col("old") != F.col("new")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output as a new Parquet dataset partitioned by region, rack and shard.

    Each shard has multiple files, written in parallel and each sorted by slot.
    """
    sharded.sortWithinPartitions(*_LEVELS, "slot").write.partitionBy(*_LEVELS).parquet(
        path
    )
