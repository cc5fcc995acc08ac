"""Sales KPIs (revenue, sale count and average ticket) computed from the stored sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import gold, sketches, trends
from tillhouse.plans import gold as publishing
from tillhouse.queries.workspace import empty_store, seeded_lake
from tillhouse.schemas import (
    GOLD_BRANCHES,
    GOLD_CATEGORIES,
    GOLD_OVERALL,
    GOLD_PRODUCTS,
    SALES,
    Table,
)
from tillhouse.sources.dataset import read_table
from tillhouse.sources.lake import Lake


def kpis_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall revenue, sale count and average ticket."""
    return gold.overall(read_table(spark, data_dir, SALES))


def sales_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales KPIs per branch, ranked by revenue."""
    return gold.ranked_in_bands(
        gold.aggregate_sales(read_table(spark, data_dir, SALES), gold.BRANCH_KEY)
    )


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales KPIs per category, ranked by revenue."""
    return gold.ranked(
        gold.aggregate_sales(read_table(spark, data_dir, SALES), gold.CATEGORY_KEY)
    )


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales KPIs per product and category, ranked by revenue."""
    return gold.ranked(
        gold.aggregate_sales(read_table(spark, data_dir, SALES), gold.PRODUCT)
    )


def refresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the four Gold tables from Silver and return them as one DataFrame."""
    return publishing.read_gold(_build_gold_lake(spark, data_dir))


def publish_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold and return its single row of overall KPIs."""
    return _build_gold_lake(spark, data_dir).read(GOLD_OVERALL).drop("atualizado_em")


def branches_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold and return its branch table sorted by descending revenue, then name."""
    return _read_sorted_by_revenue(
        _build_gold_lake(spark, data_dir), GOLD_BRANCHES, gold.BRANCH_KEY
    )


def categories_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold and return its category table sorted by descending revenue, then name."""
    return _read_sorted_by_revenue(
        _build_gold_lake(spark, data_dir), GOLD_CATEGORIES, gold.CATEGORY_KEY
    )


def products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold and return its product table sorted by descending revenue, then name."""
    return _read_sorted_by_revenue(
        _build_gold_lake(spark, data_dir), GOLD_PRODUCTS, gold.PRODUCT
    )


def _build_gold_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = seeded_lake(spark, data_dir, SALES)
    publishing.refresh_gold(lake)
    return lake


def _read_sorted_by_revenue(
    lake: Lake, table: Table, key_columns: Sequence[str]
) -> DataFrame:
    return (
        lake.read(table)
        .drop("atualizado_em")
        .orderBy(F.desc("faturamento"), *key_columns)
    )


def daily_branch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily revenue per branch, with trailing-week and month-to-date totals."""
    daily_revenue = trends.daily_revenue(read_table(spark, data_dir, SALES))
    return empty_store(spark).publish("daily_branch_revenue", daily_revenue)


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report restatements of monthly branch revenue caused by sales loaded after month close."""
    return trends.restatements(read_table(spark, data_dir, SALES))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales KPIs by branch, category and month, with all subtotals."""
    return trends.sales_cube(read_table(spark, data_dir, SALES))


def top_products_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's ten best-selling products, with their share of its revenue."""
    return trends.top_products(read_table(spark, data_dir, SALES))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each branch's products as A, B or C by cumulative share of branch revenue."""
    return trends.abc_classes(read_table(spark, data_dir, SALES))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of sale value to complement the average ticket."""
    return sketches.ticket_quantiles(read_table(spark, data_dir, SALES))
