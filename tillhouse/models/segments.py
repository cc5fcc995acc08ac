"""Cluster origins by their sales category mix, running k-means to convergence.

MLlib's k-means can produce empty clusters, and its results depend on partitioning. This
implementation is deterministic and guarantees that no segment is empty.
"""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero
from tillhouse.operators.keyed import count_by, coalesce_if_small
from tillhouse.sources.scratch import Scratch

Mix = dict[str, float]

_CONVERGENCE_TOLERANCE = 1e-12


def category_mixes(sales: DataFrame) -> DataFrame:
    """Return each origin's sale count and a `mix` map from category to share of sales."""
    counts = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("categoria", "sales")))
    )
    shares = F.transform_values(
        "counts", lambda _, count: count / F.col("quantidade_vendas")
    )
    return (
        count_by(sales, ["origem", "categoria"], "sales")
        .groupBy("origem")
        .agg(F.sum("sales").alias("quantidade_vendas"), counts.alias("counts"))
        .select("origem", "quantidade_vendas", shares.alias("mix"))
    )


def segment_origins(sales: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each origin's `segment` and its `distance` from that segment's centroid."""
    mixes, metrics = Scratch(sales.sparkSession).stage_measured(
        category_mixes(sales), origins=F.count("*")
    )
    mixes = coalesce_if_small(mixes, metrics["origins"])
    centroids = _starting_centres(mixes, num_segments)
    while True:
        assigned = _assign_segments(mixes, centroids)
        means = _compute_centroids(assigned)
        new_centroids = [means.get(i, centroid) for i, centroid in enumerate(centroids)]
        if empty_segments := [
            i for i in range(len(centroids)) if means and i not in means
        ]:
            new_centroids[empty_segments[0]] = _find_farthest_origin(assigned).mix
        elif all(
            _centroid_shift(old, new) < _CONVERGENCE_TOLERANCE
            for old, new in zip(centroids, new_centroids)
        ):
            return assigned.drop("mix")
        centroids = new_centroids


def _assign_segments(mixes: DataFrame, centroids: list[Mix]) -> DataFrame:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.map_zip_with(
            "mix", centroid, lambda _, a, b: (null_to_zero(a) - null_to_zero(b)) ** 2
        )
        return F.aggregate(
            F.map_values(squared_diffs), F.lit(0.0), lambda acc, x: acc + x
        )

    centroid_array = F.from_json(
        F.lit(json.dumps(centroids, sort_keys=True)), "array<map<string, double>>"
    )
    min_squared_distance = F.array_min("distances")
    assignment_columns = {
        "segment": (F.array_position("distances", min_squared_distance) - 1).cast(
            "int"
        ),
        "distance": F.sqrt(min_squared_distance),
    }
    with_distances = mixes.withColumn(
        "distances", F.transform(centroid_array, squared_distance)
    )
    return with_distances.withColumns(assignment_columns).drop("distances")


def _compute_centroids(assigned: DataFrame) -> dict[int, Mix]:
    """Compute each non-empty segment's mean mix, using decimals for order-independent sums."""
    shares = assigned.select("segment", F.explode("mix").alias("categoria", "share"))
    share_sums = shares.groupBy("segment", "categoria").agg(
        F.sum(F.col("share").cast("decimal(19,18)"))
    )
    totals = defaultdict(dict)
    for segment, category, total in share_sums.collect():
        totals[segment][category] = total
    # Each origin's shares sum to 1, so a segment's shares sum to its number of origins.
    segment_sizes = {
        segment: round(sum(mix.values())) for segment, mix in totals.items()
    }
    return {
        segment: {
            category: float(total / segment_sizes[segment])
            for category, total in mix.items()
        }
        for segment, mix in totals.items()
    }


def _centroid_shift(old: Mix, new: Mix) -> float:
    return max(
        (abs(old.get(category, 0) - new.get(category, 0)) for category in old | new),
        default=0,
    )


def _starting_centres(mixes: DataFrame, num_segments: int) -> list[Mix]:
    """Select distinct initial centroids by farthest-first traversal."""
    centroids = []
    while len(centroids) < num_segments and (
        farthest := _find_farthest_origin(_assign_segments(mixes, centroids or [{}]))
    ):
        centroids.append(farthest.mix)
    return centroids or [{}]


def _find_farthest_origin(assigned: DataFrame) -> Row | None:
    return assigned.where("distance > 0").orderBy(F.desc("distance"), "origem").first()
