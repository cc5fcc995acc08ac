"""Tests for record validation rules. Records are synthetic; most are invalid on purpose."""

import random
import sys
from decimal import Decimal

import pytest

from tests import by_hand
from tests.builders import create_df, make_record
from tests.comparing import rows
from tillhouse.functions.text import WHITESPACE
from tillhouse.operators import validation
from tillhouse.operators.quality import rule_failure_profile
from tillhouse.schemas import RAW_RECORDS, Reason


def validate_variations(
    spark, catalog, variations: list[dict], *columns: str
) -> list[tuple]:
    records = [
        {**make_record("f", n, "id"), **overrides}
        for n, overrides in enumerate(variations)
    ]
    result_df = validation.check_records(
        create_df(spark, RAW_RECORDS, records), catalog
    )
    return [row[1:] for row in rows(result_df, "linha_origem", *columns)]


def get_valid_values(spark, catalog, field: str, values: list[str]) -> list[str]:
    reasons = validate_variations(
        spark, catalog, [{field: value} for value in values], "motivo"
    )
    return [value for value, (reason,) in zip(values, reasons) if reason is None]


def random_strings(tokens: list[str], max_tokens: int) -> list[str]:
    rng = random.Random(3)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(6000)
    ]


def test_whitespace_matches_python_isspace():
    assert WHITESPACE == "".join(filter(str.isspace, map(chr, range(sys.maxunicode))))


def test_reports_first_failed_rule_with_raw_value(spark, catalog):
    cases = [
        ({"venda_id_origem": "　\t", "data_venda": "x"}, Reason.SALE_ID, None),
        ({"venda_id_origem": None}, Reason.SALE_ID, None),
        ({"data_venda": " 1/8/25 ", "quantidade": "0"}, Reason.DATE, " 1/8/25 "),
        ({"data_venda": None}, Reason.DATE, None),
        ({"data_venda": ""}, Reason.DATE, ""),
        ({"quantidade": " 0 ", "valor_unitario": "x"}, Reason.QUANTITY, " 0 "),
        ({"valor_unitario": "1,5", "produto": "x"}, Reason.PRICE, "1,5"),
        ({"produto": " panela "}, Reason.PRODUCT, "panela/Cozinha"),
        ({"categoria": "Jardim"}, Reason.PRODUCT, "Panela/Jardim"),
        ({"produto": None, "categoria": None}, Reason.PRODUCT, "/"),
        ({"produto": "\xa0Panela\x1f", "filial": None}, None, None),
    ]
    actual = validate_variations(
        spark, catalog, [case[0] for case in cases], "motivo", "detalhe"
    )
    assert actual == [case[1:] for case in cases]


def test_date_validation_matches_reference(spark, catalog):
    years = [
        "0000",
        "0001",
        "1582",
        "1900",
        "2000",
        "2024",
        "9999",
        "25",
        "12025",
        "+2025",
        "２０２５",
    ]
    date_parts = [
        "",
        "0",
        "00",
        "1",
        "02",
        "002",
        "10",
        "13",
        "29",
        "31",
        "32",
        " 3",
        "3T",
        "3 x",
    ]
    values = [f"{y}-{m}-{d}" for y in years for m in date_parts for d in date_parts] + [
        "2025-06",
        "today",
    ]
    assert get_valid_values(spark, catalog, "data_venda", values) == list(
        filter(by_hand.is_date, values)
    )


def test_quantity_validation_matches_reference(spark, catalog):
    values = random_strings([*"00179__+-. e", "٣", "\n"], 5) + [
        "1_" * 2000 + "1",
        "0" * 900 + "2",
    ]
    expected = [value for value in values if by_hand.parse_positive(int, value)]
    assert get_valid_values(spark, catalog, "quantidade", values) == expected


def test_price_validation_matches_reference(spark, catalog):
    values = random_strings(
        [*"00159..__+-eE ,d", "inf", "INFinity", "nan", "٣", "ı"], 6
    )
    expected = [value for value in values if by_hand.parse_positive(Decimal, value)]
    assert get_valid_values(spark, catalog, "valor_unitario", values) == expected


def test_amounts_are_exact_at_arbitrary_precision(spark, catalog):
    rng = random.Random(5)
    prices = [
        *("1.004 1.005 1.015 1.025 0.004 0.005 0.0051".split()),
        *(".5 5. +5 1e2 1250e-2 1_0.5 00000000007.50".split()),
        *(
            "9999999999.99 9999999999.994 9999999999.995 1e10 1e400 1e-400 inf 465.67".split()
        ),
        *("0." + "0" * 50 + "1e51", "1" + "0" * 60 + "e-60", "0" * 70 + "3.10"),
        *(
            "1.005" + "0" * 60 + "1",
            "1.014" + "9" * 60,
            "1.001" + "6" * 60,
            "1.001" + "6" * 60 + "7",
        ),
    ]
    prices += [
        f"{rng.randint(0, 3)}.{''.join(rng.choices('00059', k=rng.randint(1, 45)))}5"
        for _ in range(300)
    ]
    quantities = [1, 2, 3, 10, 100, 101, 125_000, 2**31 - 1, 2**31, 10**30]
    pairs = [(quantity, price) for quantity in quantities for price in prices]
    variations = [{"quantidade": str(q), "valor_unitario": price} for q, price in pairs]
    actual = validate_variations(
        spark, catalog, variations, "violation", "valor_unitario", "valor_total"
    )
    actual = [(row[0], None, None) if row[0] else row for row in actual]
    assert dict(zip(pairs, actual)) == {
        (q, p): by_hand.reference_amounts(q, Decimal(p)) for q, p in pairs
    }


def test_extreme_exponents_are_validated_without_expansion(spark, catalog):
    prices = [f"1e{sign}{'9' * digits}" for sign in "+-" for digits in (9, 400)]
    actual = validate_variations(
        spark, catalog, [{"valor_unitario": price} for price in prices], "violation"
    )
    assert actual == [("price_overflow",)] * 2 + [("price_zero",)] * 2


@pytest.mark.parametrize(
    "whole_file_limit", [100, 3, 0], ids=["whole", "mixed", "spread"]
)
def test_classify_flags_duplicates_and_blocked_files(
    spark, catalog, monkeypatch, whole_file_limit
):
    monkeypatch.setattr(validation, "MAX_WHOLE_FILE_RECORDS", whole_file_limit)
    records = [
        make_record("f1", 2, "a", quantidade="0"),
        make_record("f1", 3, "a"),
        make_record("f1", 4, " a\t", valor_unitario="1.005"),
        make_record("f1", 5, "A"),
        make_record("f1", 6, "a", origem="S2"),
        make_record("f1", 7, "a", quantidade="x"),
        make_record("f2", 2, "a", valor_unitario="1.005"),
        make_record("f2", 3, "a"),
    ]
    classified_df = validation.classify(create_df(spark, RAW_RECORDS, records), catalog)
    columns = (
        "file_id",
        "linha_origem",
        "motivo",
        "detalhe",
        "violation",
        "blocked",
        "file_records",
    )
    assert rows(classified_df, *columns) == [
        ("f1", 2, Reason.QUANTITY, "0", None, False, 6),
        ("f1", 3, None, None, None, False, 6),
        ("f1", 4, Reason.REPEATED, "a", None, False, 6),
        ("f1", 5, None, None, None, False, 6),
        ("f1", 6, None, None, None, False, 6),
        ("f1", 7, Reason.QUANTITY, "x", None, False, 6),
        ("f2", 2, None, None, "total_mismatch", True, 2),
        ("f2", 3, Reason.REPEATED, "a", None, True, 2),
    ]


def test_profile_counts_failures_masked_by_earlier_rules(spark, catalog):
    records = [
        make_record("f", 2, "", quantidade="0"),
        make_record("f", 3, "a", quantidade="0"),
        make_record("f", 4, "a"),
    ]
    profile_df = rule_failure_profile(create_df(spark, RAW_RECORDS, records), catalog)
    assert {row[1]: row[2:] for row in rows(profile_df)} == {
        Reason.SALE_ID: (3, 1, 0, 0),
        Reason.DATE: (3, 0, 0, 0),
        Reason.QUANTITY: (3, 2, 1, 1),
        Reason.PRICE: (3, 0, 0, 0),
        Reason.PRODUCT: (3, 0, 0, 0),
    }
