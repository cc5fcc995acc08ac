"""Compute the three Gold measures: revenue, sales count and average ticket."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import average_ticket, null_to_zero, revenue, signed_log
from tillhouse.operators import keyed
from tillhouse.schemas import (
    EXACT_SUM,
    GOLD_BRANCHES,
    GOLD_CATEGORIES,
    GOLD_OVERALL,
    GOLD_PRODUCTS,
    REVENUE,
    Table,
)
from tillhouse.sources.scratch import Scratch

BRANCH_KEY = ["filial"]
CATEGORY_KEY = ["categoria"]
PRODUCT = ["produto", "categoria"]
ADDITIVE_MEASURES = ["faturamento", "quantidade_vendas"]


def with_average_ticket(totals: DataFrame) -> DataFrame:
    return totals.withColumn("ticket_medio", _average_ticket_column())


# Cached because every load reuses these expressions for four tables.
@cache
def _average_ticket_column() -> Column:
    return average_ticket(F.col("faturamento"), F.col("quantidade_vendas"))


@cache
def _rollup_aggregates(kind: str) -> tuple[Column, Column]:
    sales_count = null_to_zero(F.sum("quantidade_vendas")).alias("quantidade_vendas")
    return revenue("faturamento", kind).alias("faturamento"), sales_count


def aggregate_sales(sales: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the Gold measures per group. With no grouping columns, return exactly one row."""
    aggregates = revenue("valor_total").alias("faturamento"), F.count("*").alias(
        "quantidade_vendas"
    )
    return with_average_ticket(sales.groupBy(*group_cols).agg(*aggregates))


def roll_up(
    totals: DataFrame, group_cols: Sequence[str], kind: str = REVENUE
) -> DataFrame:
    """Compute the Gold measures per group from pre-aggregated totals."""
    return with_average_ticket(
        totals.groupBy(*group_cols).agg(*_rollup_aggregates(kind))
    )


def overall(sales: DataFrame) -> DataFrame:
    return aggregate_sales(sales, []).withColumnRenamed(
        "faturamento", "faturamento_total"
    )


def ranked(
    mart: DataFrame, order_col: str = "faturamento", name: str = "revenue_rank"
) -> DataFrame:
    """Rank and sort a small mart by `order_col` descending. Ties share a rank.

    The window runs in a single task, so cardinality must be bounded, e.g. by the product catalog.
    """
    rank = F.rank().over(Window.orderBy(F.desc(order_col))).cast("bigint")
    return mart.withColumn(name, rank).orderBy(F.desc(order_col))


def ranked_in_bands(mart: DataFrame) -> DataFrame:
    """Rank a mart of any size by revenue. Needed for branches, whose names are not validated.

    The mart is materialized once and counted. A large mart is ranked within narrow revenue bands,
    then each rank is offset by the row count of the higher bands. There are fewer than 70,000
    possible bands, so the offsets can be broadcast.
    """
    mart, metrics = Scratch(mart.sparkSession).stage_measured(mart, rows=F.count("*"))
    if metrics["rows"] <= keyed.MAX_SINGLE_TASK_ROWS:
        return ranked(mart.coalesce(1))
    banded = mart.withColumn("band", F.floor(signed_log(F.col("faturamento")) * 1000))
    rank_offset = F.sum("size").over(Window.orderBy(F.desc("band"))) - F.col("size")
    offsets = keyed.count_by(banded, ["band"], "size").select(
        "band", rank_offset.alias("higher")
    )
    rank_in_band = F.rank().over(
        Window.partitionBy("band").orderBy(F.desc("faturamento"))
    )
    return (
        banded.join(F.broadcast(offsets), "band")
        .select(*mart.columns, (F.col("higher") + rank_in_band).alias("revenue_rank"))
        .orderBy(F.desc("faturamento"))
    )


def base_totals(sales: DataFrame) -> DataFrame:
    """Compute branch and product totals in one pass. Every Gold table rolls up these rows."""
    return sales.groupingSets([BRANCH_KEY, PRODUCT], *BRANCH_KEY, *PRODUCT).agg(
        (F.grouping("filial") == 0).alias("per_branch"),
        revenue("valor_total", EXACT_SUM).alias("faturamento"),
        F.count("*").alias("quantidade_vendas"),
    )


def published_totals(branches: DataFrame, products: DataFrame) -> DataFrame:
    """Reconstruct `base_totals` from the published branch and product tables."""
    per_branch = branches.select(
        *BRANCH_KEY, *ADDITIVE_MEASURES, F.lit(True).alias("per_branch")
    )
    per_product = products.select(
        *PRODUCT, *ADDITIVE_MEASURES, F.lit(False).alias("per_branch")
    )
    return per_branch.unionByName(per_product, allowMissingColumns=True)


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate the additive measures of `base_totals` rows so that they cancel the originals."""
    return totals.withColumns({name: F.negative(name) for name in ADDITIVE_MEASURES})


def build_marts(totals: DataFrame, kind: str = REVENUE) -> dict[Table, DataFrame]:
    """Build the four Gold tables from any union of `base_totals`."""
    per_branch = totals.where("per_branch")
    per_product = totals.where("NOT per_branch")
    grand_total = roll_up(per_branch, [], kind)
    return {
        GOLD_OVERALL: grand_total.withColumnRenamed("faturamento", "faturamento_total"),
        GOLD_BRANCHES: roll_up(per_branch, BRANCH_KEY, kind).where(
            "quantidade_vendas > 0"
        ),
        GOLD_CATEGORIES: roll_up(per_product, CATEGORY_KEY, kind).where(
            "quantidade_vendas > 0"
        ),
        GOLD_PRODUCTS: roll_up(per_product, PRODUCT, kind).where(
            "quantidade_vendas > 0"
        ),
    }
