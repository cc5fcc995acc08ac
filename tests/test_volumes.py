"""Data volume tests for large jobs: broadcast and partition sizes. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    timestamp_at,
    create_df,
    ledger_row,
    line,
    make_record,
    make_sale,
    make_sales_file,
    make_upload,
)
from tests.comparing import rows
from tests.test_plans import get_physical_plan
from tillhouse.operators import keyed, ledger, silver
from tillhouse.plans import ingest, maintenance
from tillhouse.schemas import (
    GOLD_OVERALL,
    LEDGER,
    LOAD_REQUESTS,
    RAW_RECORDS,
    SALES,
    UPLOADS,
)
from tillhouse.sources import landing


@pytest.fixture
def broadcasts(monkeypatch) -> list[tuple[list[str], int]]:
    """Record the columns and row count of every DataFrame given a broadcast hint."""

    def broadcast_spy(df, broadcast=F.broadcast):
        calls.append((df.columns, df.count()))
        return broadcast(df)

    calls = []
    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    return calls


@pytest.mark.parametrize(("room", "compared_rows"), [(10, (4, 3)), (0, (104, 103))])
def test_large_correction_compares_only_sales_with_matching_keys(
    spark, lake, catalog, monkeypatch, room, compared_rows
):
    def corrections_spy(candidates, stored, original=silver.corrections):
        row_counts.append((candidates.count(), stored.count()))
        return original(candidates, stored)

    row_counts = []
    monkeypatch.setattr(silver, "corrections", corrections_spy)
    monkeypatch.setattr(keyed, "MAX_SINGLE_TASK_ROWS", 10)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", room)
    stored = [
        *(make_sale(f"old{n}") for n in range(100)),
        make_sale("same"),
        make_sale("two"),
        make_sale("two", "7"),
    ]
    lake.commit(append=[lake.write(SALES, create_df(spark, SALES, stored))])
    sale_ids = [*(f"new{n}" for n in range(100)), "same", "two", "resent"]
    records = [make_record("f", n, sale_id) for n, sale_id in enumerate(sale_ids)]
    records.append(
        make_record("g", 2, "resent", quantidade="3", received_at=timestamp_at(1))
    )

    changes = maintenance.apply_corrections(
        lake, create_df(spark, RAW_RECORDS, records), catalog
    )
    assert rows(changes, "venda_id_origem", "action", "revenue_change") == [
        *sorted((f"new{n}", "inserted", 10) for n in range(100)),
        ("resent", "inserted", 30),
        ("two", "updated", -7),
    ]
    assert rows(lake.read(GOLD_OVERALL), "faturamento_total", "quantidade_vendas") == [
        (2050, 203)
    ]
    assert (lake.read(SALES).count(), row_counts) == (203, [compared_rows])


def test_lane_assignment_does_not_broadcast_file_metadata(
    spark, lake, catalog, broadcasts, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.records._MAX_TASK_BYTES", 200)
    uploads = [make_upload(n, f"V_N1_{n}", make_sales_file(line(n))) for n in range(6)]
    requests = [
        dict(zip(LOAD_REQUESTS.columns, (n, timestamp_at(9), "landing", f"V_N1_{n}")))
        for n in range(1, 7)
    ]
    outcomes = ingest.load_requests(
        lake,
        create_df(spark, LOAD_REQUESTS, requests),
        create_df(spark, UPLOADS, uploads),
        catalog,
    )
    assert rows(outcomes, "status", "gravadas") == [("ausente", 0)] + [("ok", 1)] * 5
    assert {name for columns, _ in broadcasts for name in columns} == {
        "key_hash",
        "lane",
    }


def test_large_batch_broadcasts_only_duplicate_sale_keys(
    spark, lake, catalog, broadcasts, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_SINGLE_TASK_ROWS", 10)
    lake.commit(
        append=[
            lake.write(
                SALES, create_df(spark, SALES, [make_sale("5"), make_sale("5x")])
            )
        ]
    )
    uploads = [
        make_upload(1, "V_N1_1", make_sales_file(line(7, "2"))),
        make_upload(2, "V_N1_2", make_sales_file(*map(line, range(100)))),
    ]
    outcomes = ingest.load_uploads(lake, create_df(spark, UPLOADS, uploads), catalog)
    assert rows(outcomes, "delivery_id", "gravadas") == [(1, 1), (2, 98)]
    assert rows(lake.read(GOLD_OVERALL), "faturamento_total", "quantidade_vendas") == [
        (1020, 101)
    ]
    assert max(row_count for _, row_count in broadcasts) == 2


def test_ledger_joins_do_not_broadcast_resent_files_or_results(spark, lake):
    lake.commit(
        append=[lake.write(LEDGER, create_df(spark, LEDGER, [ledger_row("f1")]))]
    )
    ledger_df = lake.read(LEDGER)
    planned = ledger.plan_files(
        lake.read(LEDGER).select("sha256", "bronze_uri"), ledger_df
    )
    updated = ledger.apply_results(
        ledger_df, lake.read(LEDGER).withColumn("blocked", F.lit(False))
    )
    assert rows(planned, "file_id", "action") == [("f1", "skip")]
    assert "Broadcast" not in get_physical_plan(planned) + get_physical_plan(updated)


def test_list_files_skips_broken_and_circular_symlinks(spark, tmp_path):
    (tmp_path / "file").write_bytes(b"x")
    for name, target in {"link": "file", "broken": "gone", "loop": "loop"}.items():
        (tmp_path / name).symlink_to(target)
    listed = rows(landing.list_files(spark, str(tmp_path)), "location", "size")
    assert listed == [(str(tmp_path / name), 1) for name in ("file", "link")]


def test_flat_folder_listing_reads_file_metadata_after_repartitioning(spark, tmp_path):
    for size in range(40):
        (tmp_path / f"_{size}").write_bytes(b"x" * size)
    # Accessing .rdd runs every stage except the last, the first to split the files across tasks.
    files_rdd = landing.list_files(spark, str(tmp_path)).rdd
    (tmp_path / "_0").write_bytes(b"x" * 40)
    partitions = files_rdd.glom().collect()
    assert sorted(tuple(file) for files in partitions for file in files) == sorted(
        (str(file), file.stat().st_mtime_ns, file.stat().st_size)
        for file in tmp_path.iterdir()
    )
    assert len(partitions) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("origins", [1, 50])
def test_compaction_limits_sorted_rows_per_task_and_file_count(
    spark, lake, monkeypatch, origins
):
    monkeypatch.setattr("tillhouse.sources.lake.MAX_PLAIN_ROWS", 100)
    monkeypatch.setattr("tillhouse.sources.lake.MAX_SORTED_ROWS", 100)
    for part in "ab":
        sales = [make_sale(f"{part}{n}", origem=f"N{n % origins}") for n in range(200)]
        lake.commit(
            append=[lake.write(SALES, create_df(spark, SALES, sales).repartition(4))]
        )
    rows_before = rows(lake.read(SALES))
    maintenance.compact(lake)
    row_counts = rows(
        keyed.count_by(lake.read_with_files(SALES), ["data_file"], "size"), "size"
    )
    assert len(row_counts) == 4 and max(row_counts) <= (120,)
    assert [part.bucketed for part in lake.parts(SALES)] == [origins == 1]
    assert rows(lake.read(SALES)) == rows_before
