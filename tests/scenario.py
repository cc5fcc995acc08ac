"""A synthetic day of uploads covering each failure mode, and the expected lake state."""

from decimal import Decimal

from tests.builders import line, make_sales_file, make_upload
from tests.comparing import rows
from tillhouse.plans.gold import read_gold
from tillhouse.schemas import COUNTERS, LEDGER, REJECTS, SALES, Reason
from tillhouse.sources.lake import Lake

FIRST_FILE = make_sales_file(line("a"), line("b", "2"), line("b", "3"), line("c", "0"))
BLOCKED_FILE = make_sales_file(line("d", "9"), line("", "1"), line("e", "1", "1.005"))
SCENARIO_UPLOADS = [
    make_upload(9, "V_N1_first.csv", FIRST_FILE, second=0),
    make_upload(1, "again/V_S2_copy.csv", FIRST_FILE, bucket="other"),
    make_upload(2, "V_N1_blocked.csv", BLOCKED_FILE),
    make_upload(
        3,
        "V_N1_first.csv",
        make_sales_file(line("a", "7"), line("c"), line("d", branch="")),
        second=4,
    ),
    make_upload(4, "V_N1_tie.csv", make_sales_file(line("d", "5")), second=4),
    make_upload(
        5,
        "V__nameless.csv",
        make_sales_file(line("a", "1", "0.05", product="Regador,Jardim")),
    ),
    make_upload(6, "empty", b""),
    make_upload(7, "V_N1_latin.csv", make_sales_file(line("f")) + b"\xe7"),
    make_upload(8, "V_N1_blocked.csv", BLOCKED_FILE),
]
EXPECTED_OUTCOMES = [
    (1, "S2", "duplicado", 0, 0, 0),
    (2, "N1", "falha", 0, 0, 0),
    (3, "N1", "ok", 3, 0, 2),
    (4, "N1", "ok", 1, 0, 0),
    (5, "", "ok", 1, 0, 1),
    (6, "DESCONHECIDA", "ok", 0, 0, 0),
    (7, "N1", "falha", 0, 0, 0),
    (8, "N1", "falha", 0, 0, 0),
    (9, "N1", "ok", 2, 2, 2),
]
# The second file is valid, but its revenue overflows the Gold schema.
HUGE_SALES = [
    make_upload(1, "V_N1_1.csv", make_sales_file(line("a"))),
    make_upload(
        2,
        "V_N1_2.csv",
        make_sales_file(*(line(n, "100", "9999999999.99") for n in range(101))),
    ),
]
OUTCOME_COLUMNS = "delivery_id", "origem", "status", "validas", "rejeitadas", "gravadas"


def assert_scenario_loaded(lake: Lake) -> None:
    lake = Lake(lake.spark, lake.root.uri)
    ledger_df = lake.read(LEDGER)
    sales_df = lake.read(SALES)
    assert rows(ledger_df, "original_name", "origem", "status", *COUNTERS) == [
        ("V_N1_blocked.csv", "N1", "processando", None, None, None),
        ("V_N1_first.csv", "N1", "concluido", 3, 3, 0),
        ("V_N1_first.csv", "N1", "concluido", 4, 2, 2),
        ("V_N1_latin.csv", "N1", "processando", None, None, None),
        ("V_N1_tie.csv", "N1", "concluido", 1, 1, 0),
        ("V__nameless.csv", "", "concluido", 1, 1, 0),
        ("empty", "DESCONHECIDA", "concluido", 0, 0, 0),
    ]
    assert rows(
        sales_df, "origem", "venda_id_origem", "linha_origem", "valor_total"
    ) == [
        ("", "a", 2, Decimal("0.05")),
        ("N1", "a", 2, 10),
        ("N1", "b", 3, 20),
        ("N1", "c", 3, 10),
        ("N1", "d", 4, 10),
    ]
    assert len(set(rows(sales_df, "venda_sk"))) == 5
    assert set(rows(sales_df, "file_id")) <= set(rows(ledger_df, "file_id"))
    assert rows(
        lake.read(REJECTS), "linha_origem", "motivo", "detalhe", "payload_raw"
    ) == [
        (4, Reason.REPEATED, "b", line("b", "3")),
        (5, Reason.QUANTITY, "0", line("c", "0")),
    ]
    archived = rows(lake.archive.read(), "sha256", "bronze_uri", "content")
    assert [file[:2] for file in archived] == rows(ledger_df, "sha256", "bronze_uri")
    assert {bytes(file[2]) for file in archived} == {
        row["content"] for row in SCENARIO_UPLOADS
    }
    assert rows(read_gold(lake)) == [
        ("categoria", None, "Cozinha", None, 50, 4, Decimal("12.50")),
        ("categoria", None, "Jardim", None, Decimal("0.05"), 1, Decimal("0.05")),
        ("filial", "", None, None, 10, 1, 10),
        ("filial", "N1", None, None, Decimal("40.05"), 4, Decimal("10.01")),
        ("geral", None, None, None, Decimal("50.05"), 5, Decimal("10.01")),
        ("produto", None, "Cozinha", "Panela", 50, 4, Decimal("12.50")),
        ("produto", None, "Jardim", "Regador", Decimal("0.05"), 1, Decimal("0.05")),
    ]
