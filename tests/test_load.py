"""End-to-end tests for batch loads."""

from datetime import date
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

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
from tests.scenario import (
    HUGE_SALES,
    OUTCOME_COLUMNS,
    EXPECTED_OUTCOMES,
    SCENARIO_UPLOADS,
    assert_scenario_loaded,
)
from tillhouse.operators import keyed, records, reports
from tillhouse.operators.deliveries import DamagedArchiveError
from tillhouse.plans import ingest, maintenance
from tillhouse.plans.gold import StaleGoldWarning, gold_is_stale
from tillhouse.plans.load import Step
from tillhouse.schemas import (
    GOLD_OVERALL,
    LEDGER,
    LOAD_REQUESTS,
    RAW_RECORDS,
    REJECTS,
    SALES,
    UPLOADS,
)
from tillhouse.session import default_settings
from tillhouse.sources.archive import Archive
from tillhouse.sources.lake import Lake


@pytest.fixture
def day(spark):
    return create_df(spark, UPLOADS, SCENARIO_UPLOADS)


def test_load_is_idempotent(lake, catalog, day):
    assert (
        rows(ingest.load_uploads(lake, day, catalog), *OUTCOME_COLUMNS)
        == EXPECTED_OUTCOMES
    )
    assert_scenario_loaded(lake)

    sales_before = rows(lake.read(SALES))
    rerun_outcomes = ingest.load_uploads(lake, day, catalog)
    assert (
        rows(rerun_outcomes, "status", "gravadas")
        == [("duplicado", 0)] * 6 + [("falha", 0)] * 3
    )
    assert rows(lake.read(SALES)) == sales_before
    assert_scenario_loaded(lake)


def test_large_file_and_batch_plans_produce_same_tables(
    spark, lake, catalog, day, monkeypatch
):
    monkeypatch.setattr(records, "MAX_WHOLE_FILE_BYTES", 150)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(keyed, "MAX_SINGLE_TASK_ROWS", 0)
    monkeypatch.setattr(records, "_MAX_TASK_BYTES", 200)
    monkeypatch.setattr("tillhouse.operators.running.MAX_WINDOW_ROWS", 0)
    monkeypatch.setattr("tillhouse.plans.load.MAX_BROADCAST_PLAN_BYTES", 0)
    monkeypatch.setattr("tillhouse.sources.lake.MAX_PLAIN_ROWS", 0)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ingest.load_uploads(
            lake, create_df(spark, UPLOADS, SCENARIO_UPLOADS[:3]), catalog
        )
        ingest.load_uploads(lake, day.union(day), catalog)
    assert_scenario_loaded(lake)


def test_empty_load_publishes_zero_metrics(spark, lake, catalog):
    assert ingest.load_uploads(lake, create_df(spark, UPLOADS, []), catalog).isEmpty()
    assert rows(lake.read(GOLD_OVERALL).drop("atualizado_em")) == [(1, 0, 0, 0)]


def test_failed_files_are_archived_but_write_no_sales(spark, lake, catalog):
    outcomes = ingest.load_uploads(
        lake, create_df(spark, UPLOADS, [make_upload(1, "x", b"\xff")]), catalog
    )
    assert rows(outcomes, "status") == [("falha",)]
    assert lake.read(SALES).isEmpty() and lake.archive.read().count() == 1


def test_interrupted_load_hides_uncommitted_rows_until_resumed(
    spark, lake, catalog, day
):
    for step, visible_sales in [
        (Step.REGISTERED, 0),
        (Step.ROWS_WRITTEN, 0),
        (Step.COMPLETED, 5),
    ]:
        ingest.load_uploads(Lake(spark, lake.root.uri), day, catalog, until=step)
        lake.refresh()
        assert (lake.read(LEDGER).count(), lake.read(SALES).count()) == (
            7,
            visible_sales,
        )
        assert lake.read(GOLD_OVERALL).isEmpty()
    ingest.load_uploads(lake, create_df(spark, UPLOADS, []), catalog)
    assert_scenario_loaded(lake)


def test_resumed_large_load_reuses_staged_rows(
    spark, lake, catalog, day, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.plans.load.MIN_RESUMABLE_BYTES", 0)
    ingest.load_uploads(
        Lake(spark, lake.root.uri), day, catalog, until=Step.ROWS_WRITTEN
    )
    lake.refresh()
    assert lake.read(SALES).isEmpty() and lake.read(REJECTS).isEmpty()
    assert (
        rows(ingest.load_uploads(lake, day, catalog), *OUTCOME_COLUMNS)
        == EXPECTED_OUTCOMES
    )
    assert_scenario_loaded(lake)
    assert len(list(tmp_path.glob(f"lake/{SALES.name}/*"))) == 1


@pytest.mark.parametrize(
    ("change", "quantities"), [("catalog", []), ("order", [(2,)]), ("lake", [(9,)])]
)
def test_staged_rows_are_not_reused_after_inputs_change(
    spark, lake, catalog, monkeypatch, change, quantities
):
    def create_uploads_df(direction: int):
        files = [
            make_upload(n, f"V_N1_{n}", make_sales_file(line("a", n)), n * direction)
            for n in (1, 2)
        ]
        return create_df(spark, UPLOADS, files)

    monkeypatch.setattr("tillhouse.plans.load.MIN_RESUMABLE_BYTES", 0)
    ingest.load_uploads(lake, create_uploads_df(1), catalog, until=Step.ROWS_WRITTEN)
    if change == "catalog":
        catalog = catalog.where("produto != 'Panela'")
    if change == "lake":
        lake.commit(
            append=[
                lake.write(
                    SALES, create_df(spark, SALES, [make_sale("a", quantidade=9)])
                )
            ]
        )
    ingest.load_uploads(
        lake, create_uploads_df(-1 if change == "order" else 1), catalog
    )
    assert rows(lake.read(SALES), "quantidade") == quantities


def test_load_is_atomic_when_a_write_fails(lake, catalog, day, monkeypatch):
    def raise_disk_full(*args):
        raise OSError("no space left")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Lake, "write_ledger_update", raise_disk_full)
        ingest.load_uploads(lake, day, catalog)
    assert lake.read(SALES).isEmpty() and lake.read(REJECTS).isEmpty()
    assert (
        rows(ingest.load_uploads(lake, day, catalog), *OUTCOME_COLUMNS)
        == EXPECTED_OUTCOMES
    )
    assert_scenario_loaded(lake)


def test_task_retries_do_not_change_results(lake, catalog, day):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("planned loss of a task")

    outcomes = ingest.load_uploads(
        lake, day.coalesce(2).mapInArrow(fail_first_attempt, day.schema), catalog
    )
    assert rows(outcomes, *OUTCOME_COLUMNS) == EXPECTED_OUTCOMES
    assert_scenario_loaded(lake)


def test_incremental_load_into_existing_tables(spark, lake, catalog):
    completed = make_sales_file(line("x"))
    unfinished = make_sales_file(line("stored", "9"), line("new"), "y", "z")
    ledger_rows = [
        ledger_row("done-1", sha256=sha256(completed).hexdigest(), status="falha"),
        ledger_row(
            "done-2", sha256=sha256(completed).hexdigest(), received_at=timestamp_at(1)
        ),
        ledger_row(
            "later",
            sha256=sha256(unfinished).hexdigest(),
            status="falha",
            received_at=timestamp_at(1),
        ),
        ledger_row("sooner", sha256=sha256(unfinished).hexdigest(), status="recebido"),
    ]
    existing_sales = [
        make_sale("stored", venda_sk=7_000),
        make_sale("stored", venda_sk=5),
    ]
    tables = {
        LEDGER: create_df(spark, LEDGER, ledger_rows),
        SALES: create_df(spark, SALES, existing_sales),
    }
    tables[REJECTS] = create_df(
        spark, REJECTS, [make_reject("y", "old", file_id="sooner", linha_origem=4)]
    )
    lake.commit(append=lake.write_all(tables))

    uploads = [
        make_upload(1, "V_N1_1.csv", completed),
        make_upload(2, "V_N1_2.csv", unfinished),
    ]
    outcomes = ingest.load_uploads(lake, create_df(spark, UPLOADS, uploads), catalog)
    summary = reports.delivery_summaries(outcomes)
    assert rows(
        summary, "delivery_id", "duplicado", "faturamento_total", "quantidade_vendas"
    ) == [
        (1, True, 20, 2),
        (2, False, 30, 3),
    ]
    assert rows(lake.read(LEDGER), "file_id", "status") == [
        ("done-1", "falha"),
        ("done-2", "concluido"),
        ("later", "falha"),
        ("sooner", "concluido"),
    ]
    inserted_sales = lake.read(SALES).where("venda_sk > 7000")
    assert rows(inserted_sales, "venda_id_origem", "file_id") == [("new", "sooner")]
    assert rows(lake.read(REJECTS), "linha_origem", "payload_raw") == [
        (4, "y"),
        (5, "z,,,,,,"),
    ]


def test_summary_reports_running_totals_after_each_upload(lake, catalog, day):
    summary = reports.delivery_summaries(ingest.load_uploads(lake, day, catalog))
    assert rows(
        summary, "delivery_id", "faturamento_total", "quantidade_vendas", "ticket_medio"
    ) == [
        (1, 30, 2, 15),
        (3, 50, 4, Decimal("12.50")),
        (4, 50, 4, Decimal("12.50")),
        (5, Decimal("50.05"), 5, Decimal("10.01")),
        (6, Decimal("50.05"), 5, Decimal("10.01")),
        (9, 30, 2, 15),
    ]


def test_requests_read_object_as_of_request_time_and_can_override_origin(
    spark, lake, catalog
):
    key = "V_N1_1.csv"
    uploads = [
        make_upload(n, key, make_sales_file(line("a", str(n))), s)
        for n, s in [(1, 10), (2, 20), (3, 20)]
    ]
    request_specs = [(1, 9, None), (2, 10, " S2"), (3, 15, "X"), (4, 20, "")]
    requests = [
        dict(
            zip(
                LOAD_REQUESTS.columns,
                (request_id, timestamp_at(second), "landing", key, origin),
            )
        )
        for request_id, second, origin in request_specs
    ]
    outcomes = ingest.load_requests(
        lake,
        create_df(spark, LOAD_REQUESTS, requests),
        create_df(spark, UPLOADS, uploads),
        catalog,
    )
    assert rows(
        outcomes, "request_id", "origem", "delivery_id", "status", "gravadas"
    ) == [
        (1, "N1", None, "ausente", 0),
        (2, " S2", 1, "ok", 1),
        (3, "X", 1, "duplicado", 0),
        (4, "N1", 3, "ok", 1),
    ]
    assert rows(lake.read(LEDGER), "origem") == [("N1",), ("N1",)]
    assert rows(lake.read(SALES), "origem", "quantidade") == [(" S2", 1), ("N1", 3)]
    assert rows(lake.archive.read(), "origem") == [(" S2",), ("N1",)]


def test_rebuild_preserves_load_order(spark, lake, catalog, tmp_path):
    late_arrival = make_upload(
        1, "V_N1_1.csv", make_sales_file(line("a", "1")), second=0
    )
    for upload in (
        make_upload(2, "V_N1_2.csv", make_sales_file(line("a", "2")), second=9),
        late_arrival,
    ):
        ingest.load_uploads(lake, create_df(spark, UPLOADS, [upload]), catalog)
    rebuilt = Lake(spark, str(tmp_path / "rebuilt"))
    ingest.rebuild(rebuilt, lake.archive, catalog)
    assert (
        rows(rebuilt.read(SALES), "quantidade")
        == rows(lake.read(SALES), "quantidade")
        == [(2,)]
    )


def test_rebuilds_lake_from_archive_only(spark, lake, catalog, day, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    ingest.archive_uploads(archive, day, date(2025, 10, 1))
    files = sorted(tmp_path.glob("archive/ingest_date=*/origin=*/*.parquet"))
    ingest.archive_uploads(archive, day, date(2025, 10, 2))
    ingest.rebuild(lake, archive, catalog)
    assert_scenario_loaded(lake)
    assert files and files == sorted(
        tmp_path.glob("archive/ingest_date=*/origin=*/*.parquet")
    )


def test_archive_ignores_temporary_files_from_killed_job(spark, day, tmp_path):
    uncommitted_output = Archive(
        spark, str(tmp_path / "archive/_temporary/0/task_1_0001_m_000099")
    )
    archive = Archive(spark, str(tmp_path / "archive"))
    for target in (uncommitted_output, archive):
        ingest.archive_uploads(target, day, date(2025, 10, 1))
    assert archive.read().count() == 7


def test_rebuild_rejects_corrupt_archive(spark, lake, catalog, day, tmp_path):
    valid_archive, corrupt_archive = (
        Archive(spark, str(tmp_path / name)) for name in ("sound", "damaged")
    )
    ingest.archive_uploads(valid_archive, day, date(2025, 10, 1))
    corrupt_archive.append(
        valid_archive.read().withColumn("content", F.lit(b"")), date(2025, 10, 1)
    )
    with pytest.raises(DamagedArchiveError):
        ingest.rebuild(lake, corrupt_archive, catalog)
    assert lake.version == 0


def test_archive_is_partitioned_by_origin(spark, tmp_path):
    origins = ["N1", "", "São Paulo", "a=b%", "..", "é" * 60, "x" * 300, "x" * 301]
    uploads = [
        make_upload(n, f"V_{origin}_1", bytes([n])) for n, origin in enumerate(origins)
    ]
    archive = Archive(spark, str(tmp_path / "archive"))
    ingest.archive_uploads(
        archive, create_df(spark, UPLOADS, uploads), date(2025, 10, 1)
    )
    assert len(list(tmp_path.glob("archive/*/origin=*"))) == len(origins)
    for origin in origins:
        assert rows(archive.read_origin(origin), "origem") == [(origin,)]


def test_gold_revenue_overflow_warns_without_failing_load(spark, lake, catalog):
    with pytest.warns(StaleGoldWarning):
        outcomes = ingest.load_uploads(
            lake, create_df(spark, UPLOADS, HUGE_SALES), catalog
        )
    assert rows(
        outcomes, "status", "gravadas", "faturamento_total", "ticket_medio"
    ) == [
        ("ok", 1, 10, 10),
        ("ok", 101, Decimal("100999999999909.00"), Decimal("990196078430.48")),
    ]
    assert lake.read(SALES).count() == 102 and gold_is_stale(lake)

    corrections = [make_record("f", i, str(i)) for i in range(101)]
    maintenance.apply_corrections(
        lake, create_df(spark, RAW_RECORDS, corrections), catalog
    )
    assert rows(lake.read(GOLD_OVERALL), "faturamento_total") == [(1020,)]
    assert not gold_is_stale(lake)
