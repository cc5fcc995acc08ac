"""Test queries on a small, deliberately dirty dataset against hand-computed results."""

from datetime import date
from decimal import Decimal
from hashlib import sha256

import pytest

from tests.builders import (
    PRODUCTS,
    START,
    create_df,
    ledger_row,
    make_record,
    make_sale,
    make_upload,
)
from tests.comparing import sort_rows, rows
from tillhouse import schemas
from tillhouse.plans import backlog, ingest
from tillhouse.queries.index import all_queries
from tillhouse.queries.workspace import seeded_lake
from tillhouse.schemas import COUNTERS, LEDGER
from tillhouse.sources.dataset import read_table, table_path

DONE, OPEN, NEW, EMPTY = (
    sha256(text).hexdigest() for text in (b"done", b"open", b"new", b"")
)
AUGUST, JULY = date(2025, 8, 1), date(2025, 7, 1)
TABLES = {
    schemas.CATALOG: PRODUCTS,
    schemas.BRANCHES: [{"filial": "N1"}, {"filial": "S2"}],
    LEDGER: [
        ledger_row(
            "f1", sha256=DONE, original_name="a.csv", status="falha", bronze_uri="there"
        ),
        ledger_row(
            "f2", sha256=DONE, original_name="a.csv", **dict(zip(COUNTERS, (3, 2, 1)))
        ),
        ledger_row(
            "f3",
            sha256=OPEN,
            original_name="A.csv",
            status="recebido",
            flow_run_id="run",
        ),
    ],
    schemas.UPLOADS: [
        make_upload(1, "V_X_1", b"done"),
        make_upload(2, "V_X_2", b"open"),
        make_upload(3, "V_late_1", b"new", second=9),
        make_upload(4, "in/a.csv", b"new"),
        make_upload(5, "V__1", b""),
    ],
    schemas.LOAD_REQUESTS: [
        {"request_id": n, "requested_at": START, "bucket_name": "b", "object_key": key}
        for n, key in enumerate(["a.csv", "x/y/a.csv", "A.csv ", "unknown"])
    ],
    schemas.RAW_RECORDS: [
        make_record("f1", 2, "a", valor_unitario="1.005"),
        make_record("f2", 2, "a"),
        *(
            make_record("f3", 2 + n, sale_id)
            for n, sale_id in enumerate(["a", "a", "", "z"])
        ),
        make_record("gone", 2, "a"),
    ],
    schemas.SALES: [
        make_sale("a", "10.00", venda_sk=1),
        make_sale("a", "0.01", venda_sk=2, file_id="f3", filial=""),
        make_sale(
            "A",
            "-4.00",
            venda_sk=3,
            file_id="gone",
            filial="",
            data_venda=date(2025, 7, 31),
        ),
        make_sale("a", "2.00", venda_sk=4, file_id="f3", origem="n1", linha_origem=7),
    ],
}
EXPECTED_RESULTS = {
    "register_files": [
        (DONE, 1, "skip", "f1", "a.csv", "N1", 100, "falha"),
        (OPEN, 1, "resume", "f3", "A.csv", "N1", 100, "recebido"),
        (NEW, 2, "new", None, "a.csv", "DESCONHECIDA", 3, "processando"),
        (EMPTY, 1, "new", None, "V__1", "", 0, "processando"),
    ],
    "lookup_file": [("f1", "a.csv", None, None, None), ("f2", "a.csv", 3, 2, 1)],
    "audit_duplicate_files": [(DONE, 2)],
    "audit_duplicate_sales": [("N1", "a", 2)],
    "branch_origin_mismatch": [
        ("N1", "", "empty", 2, Decimal("-3.99"), 2),
        ("n1", "N1", "other_branch", 1, 2, 1),
    ],
    "trace_sale_lineage": [
        (1, "N1", "a", "f1", 2, "a.csv", DONE, "there", None),
        (2, "N1", "a", "f3", 2, "A.csv", OPEN, None, "run"),
        (3, "N1", "A", "gone", 2, None, None, None, None),
        (4, "n1", "a", "f3", 7, "A.csv", OPEN, None, "run"),
    ],
    "finalize_ledger": [
        ("f1", "falha", None, None, None, False),
        ("f2", "concluido", 3, 2, 1, False),
        ("f3", "concluido", 4, 2, 2, True),
    ],
    "audit_silver_constraints": [("gone", 1, 1, 0, 1, 1, 0)],
    "sales_cube": [
        (branch, category, month, Decimal(revenue), sales, Decimal(ticket))
        for category in (None, "Cozinha")
        for branch, month, revenue, sales, ticket in [
            (None, None, "8.01", 4, "2.00"),
            (None, JULY, "-4", 1, "-4"),
            (None, AUGUST, "12.01", 3, "4.00"),
            ("", None, "-3.99", 2, "-2.00"),
            ("", JULY, "-4", 1, "-4"),
            ("", AUGUST, "0.01", 1, "0.01"),
            ("N1", None, "12", 2, "6"),
            ("N1", AUGUST, "12", 2, "6"),
        ]
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("worked"))
    for table, table_rows in TABLES.items():
        create_df(spark, table, table_rows).coalesce(1).write.parquet(
            table_path(folder, table)
        )
    return folder


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_result(spark, folder, name):
    assert rows(all_queries()[name](spark, folder)) == sort_rows(EXPECTED_RESULTS[name])


def test_register_uploads_is_idempotent(spark, folder):
    lake = seeded_lake(spark, folder, LEDGER)
    uploads = read_table(spark, folder, schemas.UPLOADS)
    ingest.register_uploads(lake, uploads)
    merged = rows(lake.read(LEDGER))
    assert (
        set(rows(create_df(spark, LEDGER, TABLES[LEDGER]))) < set(merged)
        and len(merged) == 5
    )
    assert rows(ingest.register_uploads(lake, uploads), "action") == [
        ("resume",)
    ] * 3 + [("skip",)]
    assert rows(lake.read(LEDGER)) == merged


def test_complete_files_is_idempotent(spark, folder, catalog):
    lake = seeded_lake(spark, folder, LEDGER)
    records = read_table(spark, folder, schemas.RAW_RECORDS)
    backlog.complete_files(lake, records, catalog)
    completed = rows(lake.read(LEDGER))
    assert backlog.complete_files(lake, records, catalog).where("updated").isEmpty()
    assert rows(lake.read(LEDGER)) == completed
