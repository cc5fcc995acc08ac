"""Check approximate query results against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.builders import create_df, make_record, make_reject, make_sale
from tests.comparing import rows
from tillhouse.operators import sketches
from tillhouse.plans import summaries
from tillhouse.queries import inspection, revenue
from tillhouse.schemas import RAW_RECORDS, REJECTS, SALES


def sale_keys(duck) -> tuple[list, dict]:
    stored = duck.sql("SELECT origem, venda_id_origem FROM silver_vendas").fetchall()
    records = duck.sql(
        "SELECT file_id, linha_origem, origem, venda_id_origem FROM raw_records"
    )
    incoming = {row[:2]: (row[2], (row[3] or "").strip()) for row in records.fetchall()}
    return stored, {record_id: key for record_id, key in incoming.items() if key[1]}


def test_distinct_sales_estimates_are_within_three_percent(spark, data_dir, duck):
    stored, incoming = sale_keys(duck)
    estimates = rows(inspection.approx_distinct_sales(spark, data_dir))
    assert {row[0] for row in estimates} == {
        key[0] for key in [*stored, *incoming.values()]
    }
    for origin, *counts in estimates:
        stored_keys, incoming_keys = (
            [key for key in all_keys if key[0] == origin]
            for all_keys in (stored, incoming.values())
        )
        assert counts[:2] == [len(stored_keys), len(incoming_keys)]
        for estimate, keys in zip(
            counts[2:], (stored_keys, incoming_keys, stored_keys + incoming_keys)
        ):
            assert abs(estimate - len(set(keys))) <= 0.03 * len(set(keys)) + 1


def test_sketches_merge_across_incremental_loads(spark, store):
    def create_sales_df(start, end):
        return spark.range(start, end).selectExpr(
            "'N1' AS origem", "string(id) AS venda_id_origem"
        )

    records_without_ids = [
        make_record("f", 2, None, origem="S2"),
        make_record("f", 3, " ", origem="S2"),
    ]
    summaries.add_sale_id_sketches(
        store,
        create_sales_df(0, 300_000),
        create_df(spark, RAW_RECORDS, records_without_ids),
    )
    summaries.add_sale_id_sketches(
        store, create_sales_df(200_000, 500_000), create_df(spark, RAW_RECORDS, [])
    )
    n1_row, s2_row = rows(summaries.estimate_distinct_sales(store))
    assert (
        n1_row[:3] == ("N1", 600_000, 0)
        and abs(n1_row[3] - 500_000) < 15_000
        and n1_row[4] == 0
    )
    assert s2_row == ("S2", 0, 0, 0, 0, 0)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, duck
):
    stored, incoming = sale_keys(duck)
    maybe_stored = {
        row[:2]: row[2] for row in rows(inspection.approx_known_keys(spark, data_dir))
    }
    assert maybe_stored.keys() == incoming.keys()
    positives, negatives = (
        {
            incoming[record_id]
            for record_id in maybe_stored
            if maybe_stored[record_id] is flag
        }
        for flag in (True, False)
    )
    assert not negatives & (set(stored) | positives)
    assert len(positives - set(stored)) <= 0.005 * len(negatives)


def test_empty_bloom_filter_matches_nothing(spark, store):
    summaries.publish_bloom_filter(store, create_df(spark, SALES, []))
    screened_df = summaries.screen_records(
        store, create_df(spark, RAW_RECORDS, [make_record("f", 2, "a")])
    )
    assert rows(screened_df, "maybe_stored") == [(False,)]


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir, duck):
    amounts_by_branch = defaultdict(list)
    for branch, amount in duck.sql(
        "SELECT filial, valor_total FROM silver_vendas ORDER BY 2"
    ).fetchall():
        amounts_by_branch[branch].append(amount)
        amounts_by_branch[None].append(amount)
    estimates = rows(revenue.approx_ticket_quantiles(spark, data_dir))
    assert {row[:2] for row in estimates} == {
        (branch, len(amounts)) for branch, amounts in amounts_by_branch.items()
    }
    for branch, size, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(amounts_by_branch[branch], value)
            upper_rank = bisect_right(amounts_by_branch[branch], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.002) * size
                and upper_rank >= (probability - 0.002) * size
            )


def test_quantiles_preserve_precision_of_extreme_amounts(spark):
    sales_df = create_df(spark, SALES, [make_sale("a")]).withColumn(
        "valor_total", F.expr("-999999999999.99")
    )
    assert {str(row.p99) for row in sketches.ticket_quantiles(sales_df).collect()} == {
        "-999999999999.99"
    }
    assert sketches.ticket_quantiles(create_df(spark, SALES, [])).isEmpty()


def test_finds_frequent_values_in_high_cardinality_data(spark):
    true_counts = {"": 1000, "é😀" * 200: 1001, " x ": 30_000, "rare": 499}
    values = [*Counter(true_counts).elements()]
    values += [f"once {i}" for i in range(100_000 - len(values))] + [None] * 5000
    rejects_df = create_df(
        spark, REJECTS, [make_reject("", "why", detalhe=value) for value in values]
    )
    estimates = {
        row.detalhe: row
        for row in sketches.frequent_details(rejects_df.repartition(4)).collect()
    }
    assert estimates.keys() == true_counts.keys() - {"rare"}
    for value, row in estimates.items():
        assert (
            row.reason_rows == 100_000
            and abs(row.estimated_rows - true_counts[value]) <= 100
        )


def test_frequent_values_match_exact_counts_on_shared_tables(spark, data_dir, duck):
    details_sql = (
        "SELECT motivo, detalhe FROM silver_vendas_rejeitadas WHERE detalhe IS NOT NULL"
    )
    counts = Counter(duck.sql(details_sql).fetchall())
    reason_totals = Counter(reason for reason, _ in counts.elements())
    expected = [
        (*key, n, reason_totals[key[0]])
        for key, n in counts.items()
        if n >= 0.0075 * reason_totals[key[0]]
    ]
    assert rows(inspection.approx_frequent_reject_values(spark, data_dir)) == sorted(
        expected
    )
