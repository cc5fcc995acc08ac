"""Tests for parsing CSV files into records. Files are synthetic; many are malformed on purpose."""

import random

from tests import by_hand
from tests.builders import create_df, line, make_sales_file, make_upload
from tests.comparing import sort_rows, rows
from tillhouse.operators.arrivals import header_layouts
from tillhouse.operators.records import parse_records, raw_payload
from tillhouse.schemas import CSV_HEADER, SALE_FIELDS, UPLOADS

EDGE_CASE_FILES = [
    b"",
    b"\n",
    b"\r\n\r\n",
    CSV_HEADER.encode(),
    CSV_HEADER.strip().encode(),
    b"\n" + make_sales_file(line("a")),
    b"\xef\xbb\xbf" + make_sales_file(line("a")),
    make_sales_file(line("a"), line("b")).replace(b"\n", b"\r\n"),
    make_sales_file(line("a"), "", "   ", "", line("b")),
    make_sales_file("only-id", "id,", ",,,,,,,,,,", '""'),
    make_sales_file(
        line('"two\nlines"'), line('"say ""hi"", twice"'), line('"cr\r\nlf"')
    ),
    make_sales_file(line("back\\"), line('"back\\"'), line('5" nail'), line("after")),
    make_sales_file(line("a")) + b'cut,2025-08-01,N1,"Pane',
    make_sales_file(line("\x00nul"), line(" \x85\x0c"), line("\U0001f600")),
    make_sales_file(line("ação")).decode().encode("latin-1"),
    b"\xed\xa0\x80,\n1,2\n",
    b"filial,venda_id_origem,extra,filial\nfirst,a,x,last\nfirst,b,x\n",
    b'"venda_id_origem", filial,PRODUTO\na,b,c\n',
    make_sales_file(line("a")).replace(b",", b";"),
    make_sales_file(line('"' + 'long "" ' * 12_000 + '"')),
]


def assert_matches_python_parser(spark, contents):
    uploads_df = create_df(
        spark,
        UPLOADS,
        [make_upload(n, "x.csv", data) for n, data in enumerate(contents)],
    )
    expected = [
        (n, *record)
        for n, data in enumerate(contents)
        for record in by_hand.reference_records(data)
    ]
    assert rows(parse_records(uploads_df, ["delivery_id"])) == sort_rows(expected)


def test_parser_matches_python_csv_module_on_edge_cases(spark):
    assert_matches_python_parser(spark, EDGE_CASE_FILES)


def test_parser_matches_python_csv_module_on_random_input(spark):
    rng = random.Random(7)
    tokens = ['"', '"', ",", ",", "\n", "\r\n", "a", "é", " ", "\\", '""']

    def generate_csv() -> bytes:
        header = ",".join(
            rng.choices([*SALE_FIELDS, "x", '"filial"'], k=rng.randint(0, 9))
        )
        return (
            f"{header}\n{''.join(rng.choices(tokens, k=rng.randint(0, 60)))}".encode()
        )

    assert_matches_python_parser(spark, [generate_csv() for _ in range(3000)])


def test_raw_payload_always_has_seven_fields(spark):
    uploads_df = create_df(
        spark, UPLOADS, [make_upload(1, "x.csv", make_sales_file("x", '"a,b", c '))]
    )
    payloads_df = parse_records(uploads_df, []).select(raw_payload())
    assert rows(payloads_df) == [("a,b, c ,,,,,",), ("x,,,,,,",)]


def test_header_layouts_report_missing_and_duplicate_fields(spark):
    contents = [
        b"",
        b"\xff",
        b"\nx",
        b'"filial",filial\r\nx',
        b"filial,filial",
        make_sales_file(),
    ]
    uploads_df = create_df(
        spark,
        UPLOADS,
        [make_upload(n, "x.csv", data) for n, data in enumerate(contents)],
    )
    missing_fields = ",".join(field for field in SALE_FIELDS if field != "filial")
    assert rows(
        header_layouts(uploads_df), "header", "missing", "repeats_field", "uploads"
    ) == [
        ("", CSV_HEADER.strip(), False, 1),
        ("filial,filial", missing_fields, True, 2),
        (CSV_HEADER.strip(), "", False, 1),
    ]
