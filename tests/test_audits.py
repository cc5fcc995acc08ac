"""Tests for reports and audits, using synthetic, deliberately corrupted tables."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256

import pytest

from tests.builders import (
    create_df,
    ledger_row,
    make_notification,
    make_record,
    make_reject,
    make_sale,
    make_upload,
)
from tests.comparing import rows
from tillhouse.operators import arrivals, audits, quality, reports
from tillhouse.operators.catalog import coverage, price_deviations
from tillhouse.operators.notifications import arrival_events
from tillhouse.queries.index import all_queries
from tillhouse.schemas import (
    LEDGER,
    NOTIFICATIONS,
    RAW_RECORDS,
    REJECTS,
    SALES,
    UPLOADS,
    Reason,
)


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("ledger_report", "received_at", True),
        ("rejects_by_reason", "total", True),
        ("sales_by_branch", "faturamento", True),
        ("sales_by_category", "faturamento", True),
        ("sales_by_product", "faturamento", True),
        ("products_by_revenue", "faturamento", True),
        ("file_lineage", "origem", False),
        ("silver_counts", "filial", False),
    ],
)
def test_reports_are_sorted(spark, data_dir, name, column, descending):
    report_rows = all_queries()[name](spark, data_dir).collect()
    values = [row[column] for row in report_rows if row[column] is not None]
    assert values == sorted(values, reverse=descending)


def test_counter_reconciliation_distinguishes_deduplication_from_corruption(spark):
    counters = {
        "no_counters": (2, None, 1),
        "bad_sum": (2, 2**31 - 1, 2**31 - 1),
        "excess_sales": (5, 0, 5),
        "reject_mismatch": (3, 3, 0),
        "deduplicated": (4, 3, 1),
        "ok": (2, 1, 1),
    }
    ledger_rows = [
        ledger_row(
            name, linhas_total=total, linhas_validas=valid, linhas_rejeitadas=rejected
        )
        for name, (total, valid, rejected) in counters.items()
    ]
    findings_df = audits.reconcile_counters(
        create_df(
            spark, LEDGER, [*ledger_rows, ledger_row("unfinished", status="falha")]
        ),
        create_df(spark, SALES, [make_sale("a", file_id=name) for name in counters]),
        create_df(
            spark, REJECTS, [make_reject("", "why", file_id=name) for name in counters]
        ),
    )
    assert rows(findings_df, "file_id", "finding") == sorted(
        (name, name) for name in counters
    )


def test_lineage_counts_duplicates_and_audit_reports_orphans(spark):
    ledger_df = create_df(spark, LEDGER, [ledger_row("f1"), ledger_row("bare")])
    sales_df = create_df(
        spark,
        SALES,
        [make_sale("a"), make_sale("a"), make_sale("a", file_id="F1", venda_sk=-1)],
    )
    rejects_df = create_df(spark, REJECTS, [make_reject("", "why") for _ in range(3)])
    lineage_df = reports.file_lineage(ledger_df, sales_df, rejects_df)
    assert rows(lineage_df, "file_id", "validas", "rejeitadas") == [
        ("bare", 0, 0),
        ("f1", 2, 3),
    ]
    assert rows(audits.orphan_rows(sales_df, rejects_df, ledger_df)) == [
        ("silver_vendas", -1, "F1", 2)
    ]


def test_unfinished_files_report_cheapest_rerun_source(spark):
    upload_digest = sha256(b"bytes").hexdigest()
    ledger_rows = [
        ledger_row("raw_records", status="processando", sha256=upload_digest),
        ledger_row("landing", status="falha", sha256=upload_digest, bronze_uri="kept"),
        ledger_row("archive", status="recebido", bronze_uri=""),
        ledger_row("resend", status="falha"),
        ledger_row("a duplicate", status="duplicado"),
        ledger_row("first try", status="falha", sha256="completed later"),
        ledger_row("second try", sha256="completed later"),
    ]
    unfinished_df = audits.unfinished_files(
        create_df(spark, LEDGER, ledger_rows),
        create_df(
            spark,
            RAW_RECORDS,
            [make_record("raw_records", line_number, "a") for line_number in (2, 3)],
        ),
        create_df(
            spark,
            UPLOADS,
            [make_upload(delivery_id, "any", b"bytes") for delivery_id in (1, 2)],
        ),
    )
    assert rows(unfinished_df, "file_id", "rerun_from") == sorted(
        (row["file_id"],) * 2 for row in ledger_rows[:4]
    )


def test_uploads_and_events_are_reconciled_per_object(spark):
    uploads = [
        make_upload(n, key, b"")
        for n, key in enumerate(["even", "lost", "lost", "again"])
    ]
    notifications = [make_notification(1, 0, "even", "lost", "again")] * 2 + [
        make_notification(2, 0, "again", "ghost")
    ]
    events_df = arrival_events(create_df(spark, NOTIFICATIONS, notifications))
    assert rows(
        audits.reconcile_events(create_df(spark, UPLOADS, uploads), events_df)
    ) == [
        ("landing", "again", 1, 2, "redelivered"),
        ("landing", "ghost", 0, 1, "no_upload"),
        ("landing", "lost", 2, 1, "unnotified"),
    ]


def test_scorecard_handles_ties_and_month_boundaries(spark):
    month_end = datetime(2025, 8, 31, 23, 59, 59, 999_999)
    ledger_rows = [
        ledger_row("f1", linhas_total=8, linhas_rejeitadas=2),
        ledger_row("f2", status="falha", linhas_total=99, received_at=month_end),
        ledger_row("f3", received_at=datetime(2025, 9, 1)),
    ]
    rejects = [
        make_reject("", "a"),
        make_reject("", "B", file_id="f2"),
        make_reject("", "a", file_id="gone"),
    ]
    scorecard_df = quality.origin_scorecard(
        create_df(spark, LEDGER, ledger_rows), create_df(spark, REJECTS, rejects)
    )
    assert rows(scorecard_df) == [
        ("N1", date(2025, 8, 1), 2, 1, 8, 2, 0.25, "B"),
        ("N1", date(2025, 9, 1), 1, 1, 0, 0, None, None),
    ]


def test_reject_recovery_requires_matching_origin(spark):
    payloads = ["back,1", "\xa0back ,2", "elsewhere", " ,3"]
    rejects = [
        *(make_reject(text, Reason.DATE) for text in payloads),
        make_reject("back", Reason.REPEATED),
    ]
    recovery_df = quality.reject_recovery(
        create_df(spark, REJECTS, rejects),
        create_df(spark, LEDGER, [ledger_row("f1")]),
        create_df(
            spark,
            SALES,
            [make_sale("back"), make_sale("back"), make_sale("elsewhere", origem="S2")],
        ),
    )
    assert rows(recovery_df) == [("N1", Reason.DATE, 2, 1, 1)]


def test_file_is_late_when_delayed_at_least_two_days(spark):
    file_dates = [
        "20250802",
        "20250801",
        "20250731",
        "20250730",
        "20250722",
        "20250230",
    ]
    ledger_rows = [
        ledger_row(day, original_name=f"VENDAS_N1_{day}_001.csv") for day in file_dates
    ]
    ledger_rows.append(ledger_row("other", original_name="notes.txt"))
    assert rows(arrivals.delivery_delays(create_df(spark, LEDGER, ledger_rows))) == [
        ("N1", 7, 2, 1, 2, 6, 10)
    ]


def test_reports_price_deviations_and_catalog_coverage(spark, catalog):
    sales = [make_sale("a", price) for price in ("8.99", "9.00", "11.00", "11.01")]
    sales += [
        make_sale("a", "25.50", produto="Regador"),
        make_sale("a", "99.00", produto="Fogão"),
    ]
    sales = create_df(spark, SALES, sales)
    differences = rows(price_deviations(sales, catalog), "difference")
    assert differences == [(Decimal("-1.01"),), (Decimal("1.01"),)]
    assert rows(coverage(catalog, sales), "finding", "quantidade_vendas") == [
        ("ok", 4),
        ("recategorized", 1),
        ("unlisted", 1),
        ("unsold", 0),
    ]
