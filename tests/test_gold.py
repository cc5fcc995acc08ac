"""Tests for computing and publishing gold-layer metrics."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, make_sale
from tests.comparing import rows
from tillhouse.operators import gold, reports, trends
from tillhouse.plans import gold as publishing
from tillhouse.plans.inspection import inspect_lake
from tillhouse.schemas import GOLD_TABLES, SALES


def test_average_ticket_is_rounded_once_half_away_from_zero(spark):
    amount_col = F.when(F.col("id") < 10_000, Decimal("1.01")).otherwise(
        Decimal("1.00")
    )
    just_below_half = spark.range(20_001).select(amount_col.alias("valor_total"))
    assert rows(gold.overall(just_below_half), "ticket_medio") == [(Decimal("1.00"),)]

    sales = [
        make_sale("a", f"{sign}{amount}", filial=sign)
        for sign in "+-"
        for amount in ("0.02", "0.03")
    ]
    branch_metrics = gold.aggregate_sales(
        create_df(spark, SALES, sales), gold.BRANCH_KEY
    )
    assert rows(branch_metrics, "ticket_medio") == [
        (Decimal("-0.03"),),
        (Decimal("0.03"),),
    ]


def test_empty_sales_produce_zero_metrics(spark, lake, store):
    empty_sales = create_df(spark, SALES, [])
    assert rows(gold.overall(empty_sales)) == [(0, 0, 0)]
    assert rows(reports.silver_counts(empty_sales)) == [(None, 0)]
    assert rows(trends.sales_cube(empty_sales)) == [(None, None, None, 0, 0, 0)]
    assert rows(inspect_lake(lake, store)) == [(0,) * 9]
    assert lake.version == 0 and len(store.tables()) == 9


@pytest.mark.parametrize("rank", [gold.ranked, gold.ranked_in_bands])
def test_ranks_by_descending_revenue_with_equal_rank_for_ties(spark, rank, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.keyed.MAX_SINGLE_TASK_ROWS", 0)
    amounts = "9999999999.99 500.01 500 500 499.99 2 0 -0.01 -9999999999.98 -9999999999.99".split()
    sales = [
        make_sale("a", amount, filial=str(i)) for i, amount in enumerate(amounts[::-1])
    ]
    ranking = rank(
        gold.aggregate_sales(create_df(spark, SALES, sales), gold.BRANCH_KEY)
    ).collect()
    assert [row.faturamento for row in ranking] == list(map(Decimal, amounts))
    assert [row.revenue_rank for row in ranking] == [1, 2, 3, 3, 5, 6, 7, 8, 9, 10]


def test_incremental_refresh_reads_only_new_sales_and_matches_full_refresh(
    spark, lake, monkeypatch
):
    lake.commit(
        append=[
            lake.write(
                SALES,
                create_df(spark, SALES, [make_sale("a"), make_sale("b", filial="")]),
            )
        ]
    )
    publishing.refresh_gold_incrementally(lake)
    new_part = lake.write(
        SALES, create_df(spark, SALES, [make_sale("c", "-3.33", categoria="Jardim")])
    )
    lake.commit(append=[new_part])

    captured_inputs = []
    original_base_totals = gold.base_totals
    monkeypatch.setattr(
        gold,
        "base_totals",
        lambda sales: captured_inputs.append(sales) or original_base_totals(sales),
    )
    publishing.refresh_gold_incrementally(lake)
    publishing.refresh_gold_incrementally(lake)
    assert [sales.count() for sales in captured_inputs] == [1]

    incremental_rows = rows(publishing.read_gold(lake))
    publishing.refresh_gold(lake)
    assert incremental_rows == rows(publishing.read_gold(lake))
    assert (
        len(
            {
                updated_at
                for table in GOLD_TABLES
                for updated_at in rows(lake.read(table), "atualizado_em")
            }
        )
        == 1
    )


def test_merge_product_increment_is_idempotent(spark, store):
    def create_sales_df(*products):
        return create_df(
            spark, SALES, [make_sale("a", produto=product) for product in products]
        )

    publishing.init_product_table(store, create_sales_df("old", "both"))
    assert publishing.merge_product_increment(
        store, "1", create_sales_df("both", "new")
    )
    assert publishing.merge_product_increment(store, "2", create_sales_df("new"))
    assert not publishing.merge_product_increment(
        store, "1", create_sales_df("both", "new")
    )
    assert rows(
        store.read(publishing.MERGED_PRODUCTS), "produto", "faturamento", "merge_action"
    ) == [
        ("both", 20, "updated"),
        ("new", 20, "inserted"),
        ("old", 10, "unchanged"),
    ]


def test_rolling_sums_use_calendar_day_windows(spark):
    days = [date(2025, 1, 25), date(2025, 1, 26), date(2025, 2, 1), date(2026, 2, 2)]
    sales = [
        make_sale("a", str(10**power), data_venda=day) for power, day in enumerate(days)
    ]
    daily_revenue = trends.daily_revenue(create_df(spark, SALES, sales))
    assert rows(daily_revenue, "revenue_7d", "revenue_mtd") == [
        (1, 1),
        (11, 11),
        (110, 100),
        (1000, 1000),
    ]


def test_month_end_cutoff_is_midnight_utc(spark):
    ingest_times = {
        "1": datetime(2025, 8, 31, 23, 59, 59, 999_999),
        "2": datetime(2025, 9, 1),
    }
    sales = [
        make_sale("a", amount, ingested_at=timestamp)
        for amount, timestamp in ingest_times.items()
    ]
    assert rows(trends.restatements(create_df(spark, SALES, sales))) == [
        ("N1", date(2025, 8, 1), 1, 2, 1, 3, 31)
    ]


def test_abc_classes_and_top_products_break_ties_by_name(spark):
    amounts = {"p": "80", "q": "15", "s": "2.5", "r": "2.5", "loss": "-100"}
    sales = create_df(
        spark,
        SALES,
        [make_sale("a", amount, produto=name) for name, amount in amounts.items()],
    )
    assert rows(
        trends.abc_classes(sales), "produto", "cumulative_share", "abc_class"
    ) == [
        ("p", 0.8, "A"),
        ("q", 0.95, "B"),
        ("r", 0.975, "C"),
        ("s", 1.0, "C"),
    ]
    top_products = trends.top_products(sales, places=3)
    assert rows(top_products, "place", "produto", "revenue_share") == [
        (1, "p", None),
        (2, "q", None),
        (3, "r", None),
    ]
