"""Daily revenue forecasts per branch, using a linear trend with day-of-week seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero


def forecast_revenue(
    sales: DataFrame, train_start: date, train_end: date, horizon: int = 14
) -> DataFrame:
    """Forecast `horizon` days past `train_end` for each branch with sales in the training period.

    Days without sales count as 0. The least-squares fit has a closed form: centre day and revenue
    within each weekday, then compute the slope of the centred values. The fit uses only daily
    totals, so its cost per branch is independent of sales volume.
    """
    if train_end < train_start:
        raise ValueError("The training period ends before it starts.")
    daily_revenue = (
        sales.where(F.col("data_venda").between(train_start, train_end))
        .groupBy("filial", "data_venda")
        .agg(F.sum("valor_total").cast("double").alias("revenue"))
        .groupBy("filial")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("data_venda", "revenue"))).alias(
                "by_day"
            )
        )
    )
    date_spine = F.explode(
        F.sequence(F.lit(train_start), F.lit(train_end + timedelta(horizon)))
    )
    is_training = F.col("day") <= train_end
    branch_days = daily_revenue.withColumn("day", date_spine).select(
        "filial",
        "day",
        F.when(is_training, null_to_zero(F.try_element_at("by_day", "day"))).alias(
            "revenue"
        ),
    )

    branch_window = Window.partitionBy("filial")
    weekday_window = Window.partitionBy("filial", F.weekday("day"))
    elapsed_days = F.datediff("day", F.lit(train_start))
    regression_columns = {
        "time": elapsed_days
        - F.avg(F.when(is_training, elapsed_days)).over(weekday_window),
        "level": F.avg("revenue").over(weekday_window),
    }
    time = F.col("time")
    level = F.col("level")
    revenue = F.col("revenue")
    sum_xy = F.sum(time * (revenue - level)).over(branch_window)
    slope = null_to_zero(
        F.try_divide(
            sum_xy, F.sum(F.when(is_training, time * time)).over(branch_window)
        )
    )
    rmse = F.sqrt(F.avg((revenue - F.col("forecast")) ** 2).over(branch_window))
    return (
        branch_days.withColumns(regression_columns)
        .withColumn("forecast", level + slope * time)
        .withColumn("training_rmse", rmse)
        .where(~is_training)
        .select(
            "filial", F.col("day").alias("forecast_date"), "forecast", "training_rmse"
        )
    )
