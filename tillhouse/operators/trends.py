"""Revenue over time and by product. Window functions run on aggregates, not individual sales."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, utc_date
from tillhouse.functions.money import safe_divide, revenue
from tillhouse.operators.gold import (
    ADDITIVE_MEASURES,
    aggregate_sales,
    roll_up,
    with_average_ticket,
)
from tillhouse.schemas import REVENUE

# A product gets the first class whose limit exceeds the revenue % of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate sales per branch and day, adding rolling 7-day and month-to-date revenue."""
    epoch_day = F.unix_date("data_venda")
    rolling_window = Window.partitionBy("filial").orderBy(epoch_day).rangeBetween(-6, 0)
    mtd_window = Window.partitionBy("filial", month_start("data_venda")).orderBy(
        epoch_day
    )
    return (
        aggregate_sales(sales, ["filial", "data_venda"])
        .withColumn(
            "revenue_7d", F.sum("faturamento").over(rolling_window).cast(REVENUE)
        )
        .withColumn("revenue_mtd", F.sum("faturamento").over(mtd_window).cast(REVENUE))
    )


def restatements(sales: DataFrame) -> DataFrame:
    """Return revenue at month-end close and late-arriving revenue, per branch and month of sale."""
    ingestion_date = utc_date("ingested_at")
    amount = F.col("valor_total")
    is_late = ingestion_date > F.last_day("data_venda")
    return sales.groupBy("filial", month_start("data_venda").alias("month_start")).agg(
        revenue(F.when(~is_late, amount)).alias("revenue_at_close"),
        revenue(F.when(is_late, amount)).alias("late_revenue"),
        F.count_if(is_late).alias("late_sales"),
        revenue(amount).alias("faturamento"),
        F.max(F.datediff(ingestion_date, "data_venda")).alias("max_lag_days"),
    )


def sales_cube(sales: DataFrame) -> DataFrame:
    """Aggregate sales by every combination of the branch, category and month dimensions.

    Subtotals are computed from the finest-grain aggregates to avoid expanding every sale. The
    grand total is computed separately, because grouping sets return no rows for an empty table.
    """
    dimensions = ["filial", "categoria", "month_start"]
    base_aggregates = aggregate_sales(
        sales.withColumn("month_start", month_start("data_venda")), dimensions
    )
    grouping_sets = [
        list(subset) for size in (3, 2, 1) for subset in combinations(dimensions, size)
    ]
    subtotals = base_aggregates.groupingSets(grouping_sets, *dimensions).agg(
        revenue("faturamento").alias("faturamento"),
        F.sum("quantidade_vendas").alias("quantidade_vendas"),
    )
    return with_average_ticket(subtotals).unionByName(
        roll_up(base_aggregates, []), allowMissingColumns=True
    )


def top_products(sales: DataFrame, places: int = 10) -> DataFrame:
    """Return each branch's top products by revenue, with their share of the branch total."""
    branch_window = Window.partitionBy("filial")
    ranking_columns = {
        "place": F.row_number().over(
            branch_window.orderBy(F.desc("faturamento"), "produto")
        ),
        "revenue_share": safe_divide(
            F.col("faturamento"), F.sum("faturamento").over(branch_window)
        ),
    }
    return (
        aggregate_sales(sales, ["filial", "produto"])
        .withColumns(ranking_columns)
        .where(F.col("place") <= places)
        .select("filial", "place", "produto", *ADDITIVE_MEASURES, "revenue_share")
    )


def abc_classes(sales: DataFrame) -> DataFrame:
    """Assign ABC classes to products with positive revenue, by cumulative share per branch."""
    branch_window = Window.partitionBy("filial")
    branch_total = F.sum("faturamento").over(branch_window)
    running_total = F.sum("faturamento").over(
        branch_window.orderBy(F.desc("faturamento"), "produto")
    )
    preceding_total = F.col("through") - F.col("faturamento")
    classes = (
        F.when(preceding_total * 100 < F.col("total") * limit, name)
        for name, limit in ABC_LIMITS.items()
    )
    return (
        aggregate_sales(sales, ["filial", "produto"])
        .where("faturamento > 0")
        .withColumns({"through": running_total, "total": branch_total})
        .select(
            "filial",
            "produto",
            "faturamento",
            safe_divide(F.col("through"), F.col("total")).alias("cumulative_share"),
            F.coalesce(*classes, F.lit("C")).alias("abc_class"),
        )
    )
