"""Compare the product catalog with actual branch sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero, safe_divide, revenue
from tillhouse.functions.text import strip
from tillhouse.operators.keyed import count_by, first_per_key
from tillhouse.schemas import AMOUNT
from tillhouse.sources.scratch import Scratch

MAX_BROADCAST_BYTES = 256 * 1024 * 1024
_BYTES_PER_ROW = 64


def prepare_catalog(catalog: DataFrame) -> DataFrame:
    """Validate that products are unique and add a broadcast hint if the catalog is small enough.

    Without the hint, Spark only broadcasts tables estimated at up to 10 MB, and would otherwise
    shuffle every record by product.
    """
    row_bytes = F.octet_length(F.concat_ws("", "produto", "categoria")) + _BYTES_PER_ROW
    product_stats = catalog.groupBy("produto").agg(
        F.count("*").alias("listings"), F.sum(row_bytes).alias("bytes")
    )
    duplicate_product, size_bytes = product_stats.agg(
        F.min(F.when(F.col("listings") > 1, F.col("produto"))),
        null_to_zero(F.sum("bytes")),
    ).first()
    if duplicate_product is not None:
        raise ValueError(f"The catalog lists {duplicate_product!r} more than once")
    return F.broadcast(catalog) if size_bytes <= MAX_BROADCAST_BYTES else catalog


def join_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the `listed_categoria` and `valor_base` of each row's product; null if it is unlisted."""
    product_lookup = catalog.select(
        "produto", F.col("categoria").alias("listed_categoria"), "valor_base"
    )
    return df.join(product_lookup, "produto", "left")


def coverage(catalog: DataFrame, sales: DataFrame) -> DataFrame:
    """Classify each listed or sold product as 'unsold', 'unlisted', 'recategorized' or 'ok'."""
    product_sales = sales.groupBy("produto", F.col("categoria").alias("sold_as")).agg(
        F.count("*").alias("sales"),
        F.sum("valor_total").alias("amount"),
        F.max("data_venda").alias("last_sale"),
    )
    other_category_sales = F.when(
        F.col("sold_as") != F.col("categoria"), F.col("sales")
    )
    finding = (
        F.when(F.isnull("categoria"), "unlisted")
        .when(F.col("quantidade_vendas") == 0, "unsold")
        .when(F.col("other_category_sales") > 0, "recategorized")
        .otherwise("ok")
    )
    return (
        catalog.join(product_sales, "produto", "full")
        .groupBy("produto", "categoria")
        .agg(
            null_to_zero(F.sum("sales")).alias("quantidade_vendas"),
            revenue("amount").alias("faturamento"),
            F.max("last_sale").alias("last_sale"),
            null_to_zero(F.sum(other_category_sales)).alias("other_category_sales"),
        )
        .withColumn("finding", finding)
    )


def price_deviations(
    sales: DataFrame, catalog: DataFrame, tolerance_pct: int = 10
) -> DataFrame:
    """Find sales whose price deviates from the base price by more than `tolerance_pct` percent.

    Record validation doesn't check this.
    """
    price = F.col("valor_unitario")
    base_price = F.col("valor_base")
    return (
        join_catalog(sales, catalog)
        .where(F.abs(price - base_price) * 100 > base_price * tolerance_pct)
        .select(
            "venda_sk",
            "origem",
            "produto",
            price,
            base_price,
            (price - base_price).cast(AMOUNT).alias("difference"),
            safe_divide(price, base_price).alias("price_ratio"),
        )
    )


def unlisted_products(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count records for products not in the catalog, by trimmed name and reported category."""
    raw_counts = count_by(records, ["produto", "categoria"], "records")
    return (
        raw_counts.withColumns({name: strip(name) for name in ("produto", "categoria")})
        .join(catalog, "produto", "left_anti")
        .where(F.col("produto") != "")
        .groupBy("produto", "categoria")
        .agg(F.sum("records").alias("records"))
    )


def suggest_matches(
    records: DataFrame, catalog: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Match each unlisted product to the closest catalog name within `max_edits`, ignoring case.

    Catalog names are split into `max_edits + 1` segments. Within that edit distance, at least one
    segment is unchanged and near its original position, so an equi-join on segments finds every
    match without a cross join (Li et al., "Pass-Join", VLDB 2011).
    """
    unlisted = unlisted_products(records, catalog).groupBy("produto")
    unlisted = Scratch(records.sparkSession).stage(
        unlisted.agg(F.sum("records").alias("records"))
    )
    text = F.col("text")
    segment_indices = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    offsets = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))

    catalog_segments = (
        catalog.select(F.col("produto").alias("suggestion"), "categoria")
        .withColumns({"text": F.lower("suggestion"), "piece_number": segment_indices})
        .withColumn(
            "piece", _segment_join_key(text, F.length(text), F.lit(0), max_edits)
        )
        .select("piece", "suggestion", "categoria", text.alias("listed_text"))
    )
    # Some unchanged segment i has at most i edits before it and max_edits - i edits after it.
    length_diff = F.col("growth")
    shift = F.col("shift")
    segment_index = F.col("piece_number")
    probes = (
        unlisted.select(
            "produto", F.lower("produto").alias("text"), offsets.alias("growth")
        )
        .withColumn("piece_number", segment_indices)
        .withColumn("shift", offsets)
        .where(
            (F.abs(shift) <= segment_index)
            & (F.abs(length_diff - shift) <= max_edits - segment_index)
        )
        .withColumn(
            "piece",
            _segment_join_key(text, F.length(text) - length_diff, shift, max_edits),
        )
    )
    distance = F.levenshtein(text, "listed_text", max_edits).alias("distance")
    candidates = probes.join(catalog_segments, "piece").select(
        "produto", "suggestion", "categoria", distance
    )
    best_matches = first_per_key(
        candidates.where("distance >= 0"), ["produto"], ["distance", "suggestion"]
    )
    suggestions = unlisted.join(best_matches, "produto", "left")
    return suggestions.select(
        "produto", "records", "suggestion", "categoria", "distance"
    )


def _segment_join_key(
    text: Column, catalog_name_length: Column, shift: Column, max_edits: int
) -> Column:
    """Build the join key for catalog name segment `piece_number` from `text`, offset by `shift`."""
    segment_index = F.col("piece_number")
    start, end = (
        F.floor(catalog_name_length * n / (max_edits + 1))
        for n in (segment_index, segment_index + 1)
    )
    segment = F.substr(text, start + shift + 1, end - start)
    return F.xxhash64(catalog_name_length, segment_index, segment)
