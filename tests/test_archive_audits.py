"""Tests for archive audits, using synthetic, deliberately corrupted files and rows."""

from datetime import date
from hashlib import sha256

from tests.builders import (
    create_df,
    ledger_row,
    line,
    make_reject,
    make_sale,
    make_sales_file,
)
from tests.comparing import rows
from tillhouse.operators.archive_audits import archive_findings
from tillhouse.plans import inspection
from tillhouse.schemas import ARCHIVED_COPIES, LEDGER, REJECTS, SALES


def make_archive_row(original_content: bytes, **overrides) -> dict:
    metadata = {"original_name": "a b", "origem": "N1", "ingest_date": date(2025, 1, 2)}
    return {
        "sha256": sha256(original_content).hexdigest(),
        "content": original_content,
        **metadata,
        **overrides,
    }


def make_ledger_entry(content: bytes, file_id: str = "f", **overrides) -> dict:
    digest = sha256(content).hexdigest()
    bronze_uri = f"s3://bronze/ingest_date=2025-01-02/origem=N1/{digest}__a b"
    metadata = {"sha256": digest, "size_bytes": len(content), "bronze_uri": bronze_uri}
    return ledger_row(file_id, **metadata | overrides)


def test_reports_first_matching_finding_per_content_hash(spark):
    moved = {"origem": "S2"}
    unreadable = {"content": None}
    missing_uri = {"bronze_uri": None}
    # finding -> (ledger row overrides, archived copy overrides, valid copy count, broken link count)
    cases = {
        "not_archived": ([missing_uri | {"status": "falha"}], [], 0, 0),
        "missing": ([{"status": "falha"}], [], 0, 1),
        "damaged": ([], [unreadable, {"content": b""}], 0, 0),
        "unregistered": ([], [{}, unreadable], 1, 0),
        "wrong_size": ([{}, {"size_bytes": 0}], [{}, unreadable], 1, 0),
        "damaged_copy": ([{}], [unreadable, moved], 1, 1),
        "wrong_address": ([{}, {}, missing_uri], [moved], 1, 2),
        "no_address": ([missing_uri], [{}, {}], 2, 0),
        "stored_twice": ([{}], [{}, {}], 2, 0),
        "ok": ([{}, missing_uri], [{}], 1, 0),
    }
    ledger_rows, archive_rows, expected = [], [], []
    for finding, (ledger_overrides, archive_overrides, *counts) in cases.items():
        content = finding.encode()
        ledger_rows += [
            make_ledger_entry(content, **overrides) for overrides in ledger_overrides
        ]
        archive_rows += [
            make_archive_row(content, **overrides) for overrides in archive_overrides
        ]
        digest = sha256(content).hexdigest()
        expected.append(
            (digest, len(ledger_overrides), len(archive_overrides), *counts, finding)
        )
    findings_df = archive_findings(
        create_df(spark, LEDGER, ledger_rows),
        create_df(spark, ARCHIVED_COPIES, archive_rows),
    )
    assert rows(findings_df) == sorted(expected)


def test_reconciles_archived_records_with_stored_rows(spark, lake, store):
    sale_ids = [" kept ", "changed", "both", "elsewhere", "lost"]
    content = make_sales_file(
        *map(line, sale_ids), line("bad", "0"), line("old", product="Gone,Cozinha")
    )
    ledger_rows = [
        make_ledger_entry(content, "f1"),
        make_ledger_entry(b"", "empty"),
        make_ledger_entry(b"x", "no copy"),
    ]
    sales = [
        make_sale("kept"),
        make_sale("changed", "10.01", linha_origem=3),
        make_sale("both", linha_origem=4),
        make_sale("elsewhere", file_id="no copy"),
        make_sale("lost", file_id="no copy", origem="S2"),
        make_sale("old", linha_origem=8, produto="Gone"),
        *(make_sale("extra", linha_origem=99) for _ in range(2)),
    ]
    rejects = [make_reject(line("both"), "why", linha_origem=4)]
    rejects += [make_reject(line("bad", "0"), "why", linha_origem=7)]
    tables = {
        LEDGER: [*ledger_rows, make_ledger_entry(content, status="falha")],
        SALES: sales,
        REJECTS: rejects,
    }
    lake.commit(
        lake.write_all(
            {
                table: create_df(spark, table, table_rows)
                for table, table_rows in tables.items()
            }
        )
    )
    archive_rows = [
        make_archive_row(content),
        make_archive_row(content),
        make_archive_row(b""),
        make_archive_row(b"x", content=b"y"),
    ]

    counts_df = inspection.reconcile_records(
        lake, create_df(spark, ARCHIVED_COPIES, archive_rows), store
    )
    assert rows(counts_df) == [
        ("empty", *[0] * 7),
        ("f1", 7, 3, 1, 1, 1, 1, 2),
        ("no copy", *[None] * 7),
    ]
    assert rows(store.read(inspection.DISCREPANCIES)) == [
        ("f1", 3, "altered", 1),
        ("f1", 4, "repeated", 2),
        ("f1", 6, "lost", 0),
        ("f1", 99, "unsourced", 2),
    ]
