"""Tests for maintenance jobs that append to or correct tables. Each job must be idempotent."""

from decimal import Decimal
from pathlib import Path

import pytest

from tests.builders import (
    timestamp_at,
    create_df,
    ledger_row,
    line,
    make_record,
    make_reject,
    make_sale,
    make_sales_file,
    make_upload,
)
from tests.comparing import rows
from tests.scenario import SCENARIO_UPLOADS, assert_scenario_loaded
from tillhouse.operators import audits, silver, validation
from tillhouse.plans import backlog, gold, ingest, inspection, maintenance
from tillhouse.schemas import (
    COUNTERS,
    GOLD_OVERALL,
    LEDGER,
    RAW_RECORDS,
    REJECTS,
    REMOVED_SALES,
    SALES,
    UPLOADS,
    Reason,
)


def populate_table(lake, table, table_rows):
    part = lake.write(table, create_df(lake.spark, table, table_rows))
    lake.commit(append=[part])
    return part


def gold_revenue(lake):
    return lake.read(GOLD_OVERALL).first().faturamento_total


def test_backlog_load_is_idempotent(spark, lake, catalog):
    populate_table(
        lake,
        LEDGER,
        [ledger_row(file_id, status="processando") for file_id in ("f1", "f2", "f3")],
    )
    populate_table(lake, SALES, [make_sale("stored")])
    records = [
        make_record("f1", 2, "stored", quantidade="2"),
        make_record("f1", 3, "new", received_at=timestamp_at(5)),
        make_record("f1", 4, "new", received_at=timestamp_at(5)),
        make_record("f2", 2, "new", valor_unitario="0.001"),
    ]
    for _ in range(2):
        backlog.load_records(lake, create_df(spark, RAW_RECORDS, records), catalog)
        assert rows(lake.read(SALES), "venda_id_origem", "quantidade") == [
            ("new", 1),
            ("stored", 1),
        ]
        assert rows(lake.read(REJECTS), "linha_origem", "motivo") == [
            (4, Reason.REPEATED)
        ]
        assert rows(lake.read(LEDGER), "file_id", "status", *COUNTERS) == [
            ("f1", "concluido", 3, 2, 1),
            ("f2", "processando", None, None, None),
            ("f3", "processando", None, None, None),
        ]
        assert gold_revenue(lake) == 20


def test_backlog_defers_unregistered_files_and_reconciles_record_counts(
    spark, lake, catalog
):
    populate_table(
        lake,
        LEDGER,
        [ledger_row(file_id, status="processando") for file_id in ("f1", "f2")],
    )
    populate_table(lake, SALES, [make_sale("stored")])
    records = [
        *(
            make_record("f1", n, sale_id)
            for n, sale_id in enumerate(["stored", "new", "new", ""])
        ),
        make_record("f2", 2, "blocked", valor_unitario="0.001"),
        make_record("unknown", 2, "new", received_at=timestamp_at(-1)),
        *(
            make_record("unknown", 3 + n, sale_id, origem="S2")
            for n, sale_id in enumerate(["x", ""])
        ),
    ]
    records = create_df(spark, RAW_RECORDS, records)
    version = lake.version
    summary = backlog.load_records(lake, records, catalog)
    assert rows(summary) == [("N1", 6, 1, 1, 2, 1, 1), ("S2", 2, 0, 0, 0, 0, 2)]
    assert audits.orphan_rows(*map(lake.read, (SALES, REJECTS, LEDGER))).isEmpty()
    assert (lake.version, gold_revenue(lake)) == (version + 1, 20)

    populate_table(lake, LEDGER, [ledger_row("unknown", status="recebido")])
    assert rows(backlog.load_records(lake, records, catalog))[1] == (
        "S2",
        2,
        1,
        0,
        1,
        0,
        0,
    )


def test_dropped_duplicates_reference_retained_record(spark, catalog):
    existing_sales = [
        make_sale("s", file_id="later", ingested_at=timestamp_at(1)),
        make_sale("s", file_id="sooner"),
    ]
    records = [
        make_record("sooner", 2, "s", valor_unitario="1e1"),
        make_record("f1", 2, "n", received_at=timestamp_at(1), filial="S2"),
        make_record("f2", 2, "n"),
    ]
    candidates = validation.accepted_sales(
        validation.classify(create_df(spark, RAW_RECORDS, records), catalog)
    )
    duplicates = silver.dropped_duplicates(
        candidates, create_df(spark, SALES, existing_sales)
    )
    assert rows(
        duplicates, "file_id", "winner_file_id", "winner_stored", "conflicting"
    ) == [
        ("f1", "f2", False, True),
        ("sooner", "sooner", True, False),
    ]


def test_corrections_rewrite_only_affected_parts(spark, lake, catalog):
    unaffected_part = populate_table(
        lake, SALES, [make_sale("same"), make_sale("same"), make_sale("other")]
    )
    populate_table(lake, SALES, [make_sale("twice"), make_sale("twice", "7.00")])
    records = [
        make_record("f2", 2, "same"),
        make_record("f2", 3, "twice"),
        make_record("f2", 4, "new", quantidade="2", received_at=timestamp_at(1)),
        make_record("f3", 2, "new", quantidade="3"),
    ]
    records = create_df(spark, RAW_RECORDS, records)
    changes = maintenance.apply_corrections(lake, records, catalog)
    assert rows(changes, "venda_id_origem", "action", "revenue_change") == [
        ("new", "inserted", 20),
        ("twice", "updated", -7),
    ]
    assert unaffected_part in lake.parts(SALES)
    assert maintenance.apply_corrections(lake, records, catalog).isEmpty()
    assert len(set(rows(lake.read(SALES), "venda_sk"))) == lake.read(SALES).count() == 5
    assert gold_revenue(lake) == 60


def test_load_and_correction_skip_data_files_of_other_origins(
    spark, lake, catalog, monkeypatch
):
    def run_load(*uploads: dict) -> list[tuple]:
        return rows(
            ingest.load_uploads(lake, create_df(spark, UPLOADS, uploads), catalog),
            "gravadas",
        )

    monkeypatch.setattr("tillhouse.sources.lake.MAX_PLAIN_ROWS", 1)
    first_upload = make_upload(
        1, "V_N1_1", make_sales_file(line("a"), line("b", product="Regador,Jardim"))
    )
    run_load(first_upload, make_upload(2, "V_S2_1", make_sales_file(line("a", "5"))))
    (file_name,) = rows(
        lake.read_with_files(SALES).where("origem = 'S2'"), "data_file"
    )[0]
    unrelated_file = Path(
        lake.root.child(f"{SALES.name}/{file_name}").removeprefix("file:")
    )
    original_bytes = unrelated_file.read_bytes()
    # Corrupt the file on purpose so that any job that opens it fails.
    unrelated_file.write_bytes(b"not Parquet")

    assert run_load(
        first_upload, make_upload(3, "V_N1_2", make_sales_file(line("a"), line("c")))
    ) == [(0,), (1,)]
    maintenance.apply_corrections(
        lake, create_df(spark, RAW_RECORDS, [make_record("f", 2, "b")]), catalog
    )
    unrelated_file.write_bytes(original_bytes)
    assert file_name in lake.data_files(SALES) and lake.read(SALES).count() == 4
    incremental_rows = rows(gold.read_gold(lake))
    gold.refresh_gold(lake)
    assert incremental_rows == rows(gold.read_gold(lake)) and gold_revenue(lake) == 80


def test_repair_keeps_earliest_valid_row(spark, lake, tmp_path):
    sales = [
        make_sale("a", venda_sk=1, file_id="gone", quantidade=0),
        make_sale("a", venda_sk=2, valor_total=Decimal("9.99")),
        make_sale("a", venda_sk=3, ingested_at=timestamp_at(2)),
        make_sale("a", venda_sk=4, ingested_at=timestamp_at(1)),
        make_sale("a", venda_sk=5, origem="S2"),
    ]
    create_df(spark, SALES, sales[:2]).write.parquet(str(tmp_path / "old"))
    lake.adopt({SALES: str(tmp_path / "old")})
    populate_table(lake, SALES, sales[2:])
    populate_table(lake, LEDGER, [ledger_row("f1")])
    assert rows(
        maintenance.repair_silver(lake), "venda_sk", "reason", "kept_venda_sk"
    ) == [
        (1, "orphan", None),
        (2, "constraint", None),
        (3, "duplicate", 4),
    ]
    assert maintenance.repair_silver(lake).isEmpty()
    all_sales = lake.read(SALES).union(lake.read(REMOVED_SALES).select(*SALES.columns))
    assert rows(all_sales) == rows(create_df(spark, SALES, sales))
    assert gold_revenue(lake) == 20


def test_reprocess_quarantine_recovers_rejects_once(lake, catalog):
    populate_table(lake, LEDGER, [ledger_row("f1", **dict(zip(COUNTERS, (9, 1, 8))))])
    populate_table(lake, SALES, [make_sale("stored")])
    cases = [
        ("no_file", line("a"), {"file_id": "gone"}),
        ("ambiguous", line("a", branch="N,1"), {}),
        ("ambiguous", "short", {}),
        ("still_invalid", line("a", product="Fogão,Cozinha"), {}),
        ("still_invalid", line("a", "3", "1.004"), {}),
        ("already_stored", line(" stored "), {}),
        ("repeated", line("a", "5"), {"rejected_at": timestamp_at(1)}),
        ("recovered", line("a", "2"), {"linha_origem": 9}),
    ]
    rejects = [
        make_reject(payload, Reason.PRODUCT, id=n, **overrides)
        for n, (_, payload, overrides) in enumerate(cases)
    ]
    populate_table(
        lake, REJECTS, [*rejects, make_reject(line("b"), Reason.REPEATED, id=99)]
    )

    outcomes = maintenance.reprocess_quarantine(lake, catalog)
    assert rows(outcomes, "id", "outcome") == [
        (n, case[0]) for n, case in enumerate(cases)
    ]
    assert (
        maintenance.reprocess_quarantine(lake, catalog)
        .where("outcome = 'recovered'")
        .isEmpty()
    )
    assert rows(lake.read(SALES), "venda_id_origem", "linha_origem") == [
        ("a", 9),
        ("stored", 2),
    ]
    assert gold_revenue(lake) == 30
    assert rows(inspection.reconcile_counters(lake), "finding") == [("ok",)]


def test_compaction_preserves_rows_and_allows_subsequent_loads(spark, lake, catalog):
    ingest.load_uploads(lake, create_df(spark, UPLOADS, SCENARIO_UPLOADS[:3]), catalog)
    ingest.load_uploads(lake, create_df(spark, UPLOADS, SCENARIO_UPLOADS[3:4]), catalog)
    rows_before = [rows(lake.read(table)) for table in (LEDGER, SALES, REJECTS)]
    maintenance.compact(lake)
    assert [len(lake.parts(table)) for table in (LEDGER, SALES, REJECTS)] == [1, 1, 1]
    assert rows_before == [rows(lake.read(table)) for table in (LEDGER, SALES, REJECTS)]
    ingest.load_uploads(lake, create_df(spark, UPLOADS, SCENARIO_UPLOADS[4:]), catalog)
    assert_scenario_loaded(lake)


def test_compaction_skips_large_parts(lake, monkeypatch):
    monkeypatch.setattr("tillhouse.sources.store.SMALL_PART_BYTES", 50_000)
    ids = [str(i**9) for i in range(3000)]
    large_sales_part = populate_table(
        lake, SALES, [make_sale(sale_id) for sale_id in ids]
    )
    large_ledger_part = populate_table(
        lake, LEDGER, [*map(ledger_row, ids), ledger_row("open", status="falha")]
    )
    for old_status, new_status in [("falha", "recebido"), ("recebido", "processando")]:
        populate_table(lake, SALES, [make_sale(new_status)])
        lake.commit(
            append=[
                lake.write_ledger_update(
                    lake.unfinished_ledger().replace(old_status, new_status)
                )
            ]
        )

    rows_before = [rows(lake.read(table)) for table in (LEDGER, SALES)]
    maintenance.compact(lake)
    assert (lake.parts(LEDGER)[:-1], lake.parts(SALES)[:-1]) == (
        [large_ledger_part],
        [large_sales_part],
    )
    assert rows_before == [rows(lake.read(table)) for table in (LEDGER, SALES)]
    assert gold_revenue(lake) == 30_020


def test_compaction_is_atomic_and_idempotent(lake, monkeypatch):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError("planned stop")

    for i in range(3):
        populate_table(
            lake, SALES, [make_sale(str(i)), make_sale("repeated", file_id="gone")]
        )
    gold.refresh_gold(lake)
    rows_before = rows(lake.read(SALES))
    files_before = lake.data_files(SALES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(type(lake), "commit", raise_interrupted)
        maintenance.compact(lake)
    assert lake.data_files(SALES) == files_before

    maintenance.compact(lake)
    version = lake.version
    maintenance.compact(lake)
    assert (lake.version, len(lake.data_files(SALES))) == (version, 1)
    assert rows(lake.read(SALES)) == rows_before


def test_compaction_buckets_adopted_tables_when_requested(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.lake.MAX_PLAIN_ROWS", 1)
    tables = {
        SALES: create_df(spark, SALES, [make_sale("a"), make_sale("a", origem="S2")]),
        LEDGER: create_df(
            spark, LEDGER, [ledger_row("done"), ledger_row("open", status="falha")]
        ),
    }
    for table, df in tables.items():
        df.write.parquet(str(tmp_path / table.name))
    lake.adopt({table: str(tmp_path / table.name) for table in tables})
    maintenance.compact(lake, adopted=True)
    for table, df in tables.items():
        assert rows(lake.read(table)) == rows(df)
        assert rows(lake.read_near(table, df.limit(1))) == rows(df.limit(1))
    assert not gold.gold_is_stale(lake)
