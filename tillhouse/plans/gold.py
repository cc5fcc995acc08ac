"""Full and incremental refreshes of the Gold tables."""

import warnings
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero, revenue
from tillhouse.operators import gold
from tillhouse.operators.keyed import coalesce_if_small
from tillhouse.plans.run import Run
from tillhouse.schemas import (
    EXACT_SUM,
    GOLD_BRANCHES,
    GOLD_CATEGORIES,
    GOLD_OVERALL,
    GOLD_PRODUCTS,
    SALES,
    Table,
)
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.store import Part, TableStore

MERGED_PRODUCTS = Table(
    GOLD_PRODUCTS.name, {**GOLD_PRODUCTS.columns, "merge_action": "string"}
)
_COVERED_PARTS = "silver_parts_in_gold"
# Exclusive upper bound for Gold's revenue columns.
_REVENUE_LIMIT = 10**14


class StaleGoldWarning(UserWarning):
    """Gold was not refreshed because a revenue value would overflow. Silver is up to date."""


def refresh_gold(lake: Lake, run: Run | None = None) -> None:
    """Recompute the four Gold tables from all of Silver and publish them atomically."""
    with Scratch(lake.spark) as scratch:
        update = GoldUpdate(lake, [], scratch, from_scratch=True)
        lake.commit(replace=update.write(run or Run()), marks=update.marks)


def refresh_gold_incrementally(lake: Lake, run: Run | None = None) -> None:
    """Refresh Gold, reading as little of Silver as possible. Results match `refresh_gold`."""
    if gold_is_stale(lake):
        commit_with_gold(lake, [], run or Run())


def gold_is_stale(lake: Lake) -> bool:
    """Return whether Gold lags behind Silver, after an interrupted load or a `StaleGoldWarning`."""
    covered_folders = lake.marks.get(_COVERED_PARTS)
    return covered_folders is None or set(covered_folders) != {
        part.folder for part in lake.parts(SALES)
    }


def commit_with_gold(
    lake: Lake,
    parts: Sequence[Part],
    run: Run,
    removed: DataFrame | None = None,
    marks: Mapping[str, Any] | None = None,
) -> None:
    """Append parts and publish Gold in one commit. `removed` holds the sales deleted by `marks`."""
    with Scratch(lake.spark) as scratch:
        update = GoldUpdate(lake, parts, scratch, removed)
        lake.commit(
            parts, replace=update.write(run), marks={**(marks or {}), **update.marks}
        )


class GoldUpdate:
    """An incremental Gold update that accounts for appended parts and `removed` sales.

    Gold tracks which Silver parts it covers. Only new parts are read and added to the published
    totals, so the cost doesn't grow with the lake's history. `revenue` and `sales` are the grand
    totals, and are exact even if they would overflow Gold's columns.
    """

    def __init__(
        self,
        lake: Lake,
        appended_parts: Sequence[Part],
        scratch: Scratch,
        removed: DataFrame | None = None,
        from_scratch: bool = False,
    ):
        silver_parts = [
            *lake.parts(SALES),
            *(part for part in appended_parts if part.table is SALES),
        ]
        covered_folders = None if from_scratch else lake.marks.get(_COVERED_PARTS)
        if covered_folders is not None and not {
            part.folder for part in silver_parts
        }.issuperset(covered_folders):
            covered_folders = None
        new_parts = [
            part for part in silver_parts if part.folder not in (covered_folders or ())
        ]
        totals = gold.base_totals(lake.read(SALES, new_parts))
        if covered_folders is not None:
            published = gold.published_totals(
                lake.read(GOLD_BRANCHES), lake.read(GOLD_PRODUCTS)
            )
            totals = totals.unionByName(published)
        if removed is not None:
            totals = totals.unionByName(gold.negate_totals(gold.base_totals(removed)))

        def sum_over_branches(measure: str) -> Column:
            return null_to_zero(F.sum(F.when(F.col("per_branch"), F.col(measure))))

        totals, metrics = scratch.stage_measured(
            totals,
            rows=F.count("*"),
            revenue=sum_over_branches("faturamento"),
            sales=sum_over_branches("quantidade_vendas"),
            magnitude=null_to_zero(F.sum(F.abs("faturamento"))),
        )
        self.revenue = metrics["revenue"]
        self.sales = metrics["sales"]
        self._lake = lake
        self._totals = coalesce_if_small(totals, metrics["rows"])
        self._changed = (
            covered_folders is None or bool(new_parts) or removed is not None
        )
        self._fits = metrics["magnitude"] < _REVENUE_LIMIT or self._every_revenue_fits()
        fallback_coverage = covered_folders if removed is None else None
        self.marks = (
            coverage_marks(silver_parts)
            if self._fits
            else {_COVERED_PARTS: fallback_coverage}
        )

    def _every_revenue_fits(self) -> bool:
        overflows = F.abs("faturamento") >= _REVENUE_LIMIT
        return all(
            mart.withColumnRenamed("faturamento_total", "faturamento")
            .where(overflows)
            .isEmpty()
            for mart in gold.build_marts(self._totals, EXACT_SUM).values()
        )

    def write(self, run: Run) -> list[Part]:
        """Write Gold and return the parts to commit with `marks`; none if current or on overflow."""
        if not self._fits:
            warnings.warn(
                f"Gold of {self._lake.root.uri} is stale",
                StaleGoldWarning,
                stacklevel=2,
            )
        if not (self._fits and self._changed):
            return []
        metadata_columns = {"id": F.lit(1), "atualizado_em": F.lit(run.started_at)}
        marts = {
            table: df.withColumns(metadata_columns)
            for table, df in gold.build_marts(self._totals).items()
        }
        return self._lake.write_all(marts)


def coverage_marks(silver_parts: Sequence[Part]) -> dict[str, list[str]]:
    """Return the commit marks recording exactly which Silver parts are aggregated in Gold."""
    return {_COVERED_PARTS: [part.folder for part in silver_parts]}


def read_gold(lake: Lake) -> DataFrame:
    """Union the four Gold tables, with a `mart` column identifying each row's source table."""
    tables = {
        "geral": lake.read(GOLD_OVERALL).withColumnRenamed(
            "faturamento_total", "faturamento"
        ),
        "filial": lake.read(GOLD_BRANCHES),
        "categoria": lake.read(GOLD_CATEGORIES),
        "produto": lake.read(GOLD_PRODUCTS),
    }
    combined, *other_marts = (
        df.withColumn("mart", F.lit(mart)) for mart, df in tables.items()
    )
    for df in other_marts:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.select(
        "mart",
        "filial",
        "categoria",
        "produto",
        *gold.ADDITIVE_MEASURES,
        "ticket_medio",
    )


def init_product_table(
    store: TableStore, sales: DataFrame, run: Run | None = None
) -> None:
    """Create the initial product table, to be maintained by `merge_product_increment`.

    Use this for sales that are delivered in increments rather than loaded into a lake.
    """
    if store.parts(MERGED_PRODUCTS):
        raise ValueError(f"{store.root.uri} already has a product table")
    products = gold.aggregate_sales(sales, gold.PRODUCT).withColumn(
        "merge_action", F.lit("unchanged")
    )
    _replace_products(store, products, run or Run(), {})


def merge_product_increment(
    store: TableStore, increment_id: str, sales: DataFrame, run: Run | None = None
) -> bool:
    """Merge new sales into the product table, unless the increment has already been applied.

    `merge_action` describes each row's change relative to the initial table. The increment id is
    committed with the rows, so replays are idempotent. Returns whether the increment was merged.
    """
    idempotency_key = f"increment:{increment_id}"
    if idempotency_key in store.marks:
        return False
    increment_totals = gold.aggregate_sales(sales, gold.PRODUCT)
    previous_action = F.max("merge_action")
    action = (
        F.when(previous_action.isNull() | (previous_action == "inserted"), "inserted")
        .when(F.count("*") > 1, "updated")
        .otherwise(previous_action)
    )
    merged = (
        store.read(MERGED_PRODUCTS)
        .unionByName(increment_totals, allowMissingColumns=True)
        .groupBy(*gold.PRODUCT)
        .agg(
            revenue("faturamento").alias("faturamento"),
            F.sum("quantidade_vendas").alias("quantidade_vendas"),
            action.alias("merge_action"),
        )
    )
    _replace_products(
        store, gold.with_average_ticket(merged), run or Run(), {idempotency_key: True}
    )
    return True


def _replace_products(
    store: TableStore, products: DataFrame, run: Run, marks: dict[str, bool]
) -> None:
    timestamped = products.withColumn("atualizado_em", F.lit(run.started_at))
    store.commit(replace=[store.write(MERGED_PRODUCTS, timestamped)], marks=marks)
