"""Group files that share sales into families (connected components) to be reviewed together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keyed import skew_join, count_by
from tillhouse.operators.validation import records_with_sale_id
from tillhouse.schemas import SALE_KEY
from tillhouse.sources.scratch import Scratch


def group_overlapping_files(records: DataFrame) -> DataFrame:
    """Return each file with its family's id (the minimum file id), file count and record count.

    Each file is linked only to the minimum file id of each of its sales, so a sale shared by n
    files produces O(n) edges rather than O(n^2).
    """
    sale_files = records_with_sale_id(records).select(*SALE_KEY, "file_id")
    shared_sales = (
        sale_files.groupBy(*SALE_KEY)
        .agg(F.min("file_id").alias("low"), F.max("file_id").alias("last"))
        .where("low < last")
    )
    edges = skew_join(sale_files, shared_sales, SALE_KEY).select(
        F.col("file_id").alias("high"), "low"
    )
    roots = connected_components(
        edges.where("low < high"), Scratch(records.sparkSession)
    )

    files = (
        count_by(records, ["file_id"], "records")
        .join(roots.toDF("file_id", "root"), "file_id", "left")
        .withColumn("family_id", F.coalesce("root", "file_id"))
    )
    families = files.groupBy("family_id").agg(
        F.count("*").alias("family_files"), F.sum("records").alias("family_records")
    )
    return skew_join(files, families, ["family_id"]).select(
        "file_id", *families.columns
    )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Reduce `(high, low)` edges to one edge from each non-root node to its component's minimum.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014): paths shorten geometrically, the edge count never grows, and no
    node's adjacency list is collected in one place.
    """
    edges = scratch.stage(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = scratch.stage(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = skew_join(
        edges, min_neighbours.withColumnRenamed("high", "low"), ["low"], "left"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_join(edges, min_neighbours, ["high"])
        .select(source_node, "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    by_node = edges.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    is_unconverged = F.max(F.col("end") == "high") & (F.count("*") > 1)
    return by_node.agg(is_unconverged.alias("unsettled")).where("unsettled").isEmpty()
