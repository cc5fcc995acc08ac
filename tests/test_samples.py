"""Tests for synthetic sales data generation."""

from collections import Counter
from datetime import date
from decimal import Decimal

from tests import by_hand
from tests.builders import PRODUCTS, create_df
from tests.comparing import sort_rows, rows
from tillhouse.operators import samples, validation
from tillhouse.plans.rehearsal import generate_files
from tillhouse.queries import samples as sample_queries
from tillhouse.schemas import CATALOG, SALE_FIELDS, Reason
from tillhouse.sources.branch_files import write_sample_files
from tillhouse.sources.dataset import read_table


def generate_sample_sales(spark, catalog, record_counts: list[int], seed: int = 0):
    file_specs = [
        {
            "origem": f"N{count}",
            "batch_date": date(2025, 8, 1),
            "sequence": 7,
            "records": count,
        }
        for count in record_counts
    ]
    file_specs = create_df(
        spark, "origem string, batch_date date, sequence int, records int", file_specs
    )
    return samples.generate_sales(file_specs, catalog, seed)


def test_generated_sales_are_plausible_and_deterministic_per_seed(spark, catalog):
    sales_df = generate_sample_sales(spark, catalog, [0, 1200])
    assert rows(sales_df) == rows(
        generate_sample_sales(spark, catalog.repartition(3), [1200])
    )
    assert rows(sales_df) != rows(generate_sample_sales(spark, catalog, [1200], seed=1))

    base_prices = {p["produto"]: p["valor_base"] for p in PRODUCTS}
    sales = sales_df.collect()
    assert {row.venda_id_origem for row in sales} == {
        f"N1200-20250801-007-{n:03d}" for n in range(1, 1201)
    }
    assert {row.quantidade for row in sales} == set("12345")
    assert all(
        350 < count < 450 for count in Counter(row.produto for row in sales).values()
    )
    assert all(
        abs(Decimal(row.valor_unitario) / base_prices[row.produto] - 1)
        <= Decimal("0.1")
        for row in sales
    )


def test_sample_files_round_trip(spark, catalog, tmp_path):
    sales_df = samples.with_repeated_records(
        generate_sample_sales(spark, catalog, [1, 3, 25])
    )
    assert rows(write_sample_files(sales_df, str(tmp_path)), "records") == [
        (1,),
        (3,),
        (25,),
    ]
    contents = [path.read_bytes() for path in tmp_path.iterdir()]
    parsed = [
        record[1:]
        for content in contents
        for record in by_hand.reference_records(content)
    ]
    assert sort_rows(parsed) == rows(sales_df, *SALE_FIELDS)


def test_regenerating_large_sample_leaves_single_csv_file(spark, catalog, tmp_path):
    origins_df = create_df(spark, "origem string", [{"origem": "N1"}])
    batch_date = date(2025, 8, 1)
    for _ in range(2):
        generate_files(
            origins_df, catalog, str(tmp_path), batch_date, {"7": "repeated"}, 100_010
        )
    (path,) = tmp_path.iterdir()
    lines = path.read_text().splitlines()[1:]
    assert path.name == "VENDAS_N1_20250801_007.csv"
    assert (len(lines), len(set(lines)), lines[-2:]) == (100_010, 100_008, lines[:2])


def test_generated_record_counts_match_ledger(spark, data_dir, duck):
    daily_counts_sql = """
        SELECT sum(linhas_total) FROM bronze_arquivos
        WHERE status = 'concluido' AND linhas_total > 0
        GROUP BY origem, timezone('UTC', received_at)::DATE
    """
    record_counts = sorted(count for (count,) in duck.sql(daily_counts_sql).fetchall())
    assert [
        n
        for (n,) in rows(sample_queries.render_branch_files(spark, data_dir), "records")
    ] == record_counts

    def count_reject_reasons(query) -> Counter:
        records_df = query(spark, data_dir).withColumnRenamed("file_name", "file_id")
        classified_df = validation.classify(
            records_df, read_table(spark, data_dir, CATALOG)
        )
        reason_counts = Counter(reason for (reason,) in rows(classified_df, "motivo"))
        assert reason_counts.total() == sum(record_counts)
        del reason_counts[None]
        return reason_counts

    assert not count_reject_reasons(sample_queries.generate_sales)
    duplicate_count = sum(min(2, count // 2) for count in record_counts)
    assert count_reject_reasons(sample_queries.inject_duplicate_rows) == {
        Reason.REPEATED: duplicate_count
    }
    assert count_reject_reasons(sample_queries.inject_invalid_rows) == {
        rule: sum(count >= 5 - index for count in record_counts)
        for index, rule in enumerate(validation.RULES)
    }
