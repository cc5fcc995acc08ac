"""Running aggregates over the preceding rows of a group, for groups of any size.

A plain window sends each group to a single task. To avoid that skew, rows are range-partitioned
instead: each partition runs its own window and combines it with the aggregate of earlier partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero
from tillhouse.operators.keyed import count_by
from tillhouse.sources.scratch import Scratch

# A plain window is used when every group is known to have at most this many rows.
MAX_WINDOW_ROWS = 100_000


def sum_preceding(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, str],
    scratch: Scratch,
    max_rows: int | None = None,
) -> DataFrame:
    """For each `output: input` in `columns`, add the sum over the group's preceding rows, or 0.

    Pass `max_rows`, an upper bound on the row count, to skip the group size check for small inputs.
    """
    summed = _aggregate_preceding(
        rows,
        group_cols,
        order,
        columns,
        scratch,
        F.sum,
        lambda a, b: null_to_zero(a) + null_to_zero(b),
        max_rows,
    )
    return summed.withColumns({name: null_to_zero(name) for name in columns})


def max_preceding(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, str],
    scratch: Scratch,
) -> DataFrame:
    """For each `output: input` in `columns`, add the max over the group's preceding rows, or null."""
    return _aggregate_preceding(
        rows, group_cols, order, columns, scratch, F.max, F.greatest
    )


def _aggregate_preceding(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, str],
    scratch: Scratch,
    agg_func: Callable[[str], Column],
    combine: Callable[[Column | str, Column], Column],
    max_rows: int | None = None,
) -> DataFrame:
    def agg_over_window(
        column: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return agg_func(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def all_groups_are_small() -> bool:
        return (
            count_by(rows, group_cols, "size")
            .where(F.col("size") > MAX_WINDOW_ROWS)
            .isEmpty()
        )

    if (max_rows is not None and max_rows <= MAX_WINDOW_ROWS) or (
        group_cols and all_groups_are_small()
    ):
        return rows.withColumns(
            {
                name: agg_over_window(col, group_cols, order)
                for name, col in columns.items()
            }
        )

    # Range boundaries come from sampling, so materialize the rows to keep partition ids stable.
    partitioned = rows.repartitionByRange(*group_cols, *order).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = scratch.stage(partitioned)
    range_key = [*group_cols, "range"]
    totals = partitioned.groupBy(*range_key).agg(
        *(agg_func(col).alias(name) for name, col in columns.items())
    )
    prefix_totals = totals.withColumns(
        {name: agg_over_window(name, group_cols, ["range"]) for name in columns}
    )
    result_cols = {
        name: combine(name, agg_over_window(col, range_key, order))
        for name, col in columns.items()
    }
    return (
        partitioned.join(prefix_totals, range_key)
        .withColumns(result_cols)
        .drop("range")
    )
