"""Estimate each product's typical selling price using iterative sigma clipping."""

from collections.abc import Callable
from functools import reduce
from itertools import count
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import from_cents, to_cents
from tillhouse.operators.keyed import skew_join, count_by
from tillhouse.schemas import PRICE
from tillhouse.sources.scratch import Scratch


def typical_prices(sales: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Summarize each product's prices after iterative clipping at `num_stddevs` from the mean.

    Each iteration filters and aggregates the price counts of products that haven't converged.
    Arithmetic uses integer cents, so a price exactly on a bound is retained.
    """
    scratch = Scratch(sales.sparkSession)
    sales_with_cents = sales.withColumn("cents", to_cents(F.col("valor_unitario")))
    price_counts = scratch.stage(
        count_by(sales_with_cents, ["produto", "cents"], "sales")
    )

    converged = []
    remaining = price_counts.withColumn("sold", F.lit(None).cast("bigint"))
    for iteration in count():
        bounds, metrics = scratch.stage_measured(
            _compute_clipping_bounds(remaining, num_stddevs),
            open=F.count_if(~F.col("settled")),
        )
        converged.append(bounds.where("settled").withColumn("rounds", F.lit(iteration)))
        if not metrics["open"]:
            break
        unconverged = bounds.where("NOT settled").select(
            "produto", "sold", "low", "high"
        )
        remaining = skew_join(price_counts, unconverged, ["produto"]).where(
            "cents BETWEEN low AND high"
        )

    total, n = F.col("total"), F.col("kept")
    mean_cents = F.signum(total).cast("int") * F.call_function(
        "div", 2 * F.abs(total) + n, 2 * n
    )
    return reduce(DataFrame.union, converged).select(
        "produto",
        "kept",
        (F.col("sold") - n).alias("removed"),
        "rounds",
        from_cents(F.col("low"), PRICE).alias("lowest_price"),
        from_cents(F.col("high"), PRICE).alias("highest_price"),
        from_cents(mean_cents, PRICE).alias("reference_price"),
    )


def _compute_clipping_bounds(price_counts: DataFrame, num_stddevs: int) -> DataFrame:
    """Compute each product's sums, `low` and `high` bounds, and whether all prices are in range."""
    cents = F.col("cents").cast("decimal(12,0)")
    sale_count = F.col("sales")
    stats = price_counts.groupBy("produto").agg(
        F.coalesce(F.max("sold"), F.sum(sale_count)).alias("sold"),
        F.sum(sale_count).alias("kept"),
        F.sum(cents * sale_count).alias("total"),
        F.sum(cents * cents * sale_count).alias("squares"),
        F.min("cents").alias("lowest"),
        F.max("cents").alias("highest"),
    )
    low = F.greatest("lowest", "reach.low")
    high = F.least("highest", "reach.high")
    return stats.withColumn(
        "reach", _make_bounds_udf(num_stddevs)("kept", "total", "squares")
    ).withColumns(
        {
            "low": low,
            "high": high,
            "settled": (low == F.col("lowest")) & (high == F.col("highest")),
        }
    )


def _make_bounds_udf(num_stddevs: int) -> Callable[..., Column]:
    """Build a UDF for clipping bounds in integer cents, exact beyond Spark's 38-digit precision."""

    @F.pandas_udf("low bigint, high bigint")
    def compute_bounds(
        n: pd.Series, total: pd.Series, sum_squares: pd.Series
    ) -> pd.DataFrame:
        to_python_int, integer_sqrt = (
            np.frompyfunc(func, 1, 1) for func in (int, isqrt)
        )
        n, total, sum_squares = (
            to_python_int(s.to_numpy(object)) for s in (n, total, sum_squares)
        )
        scaled_margin = integer_sqrt(num_stddevs**2 * (n * sum_squares - total**2))
        bounds = {
            "low": -((scaled_margin - total) // n),
            "high": (total + scaled_margin) // n,
        }
        return pd.DataFrame(bounds).astype("int64")

    return compute_bounds
