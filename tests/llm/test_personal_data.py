"""PII detection and masking tests. All addresses and numbers are fake or published examples."""

import hashlib
import random
import re

import pytest

from tests.comparing import sort_rows, rows
from tests.llm.corpus import create_docs_df, edge_case_rows
from tillhouse.llm import personal_data, queries


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(number[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def test_base_pii_types_match_leftmost_regex_reference(spark, tmp_path):
    fragments = [
        *"@.- +(_1é\U0001f600",
        "a",
        "b.c",
        "a@b.c",
        "10.0.0.",
        "256",
        "0007",
        "test ",
    ]
    fragments += ["4111 1111 1111 1111", "+44 20 7946 0000"]
    rng = random.Random(3)
    corpus = [(n, "".join(rng.choices(fragments, k=25))) for n in range(1500)] + [
        (-1, None)
    ]
    create_docs_df(spark, corpus).write.parquet(str(tmp_path / "documents.parquet"))

    def reference_summary(text: str) -> tuple:
        spans = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text)
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        return (
            *map(len, spans),
            hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
        )

    expected = sort_rows(
        (doc_id, *reference_summary(text or "")) for doc_id, text in corpus
    )
    assert all(sum(row[column] for row in expected) > 100 for column in (1, 2, 3, 4))
    assert (
        rows(queries.personal_data(spark, tmp_path).drop("spans", "top_score"))
        == expected
    )


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("to GB82 WEST 1234 5698 7654 32 NOW", [("iban", 0.85)]),
        ("IBAN DE89370400440532013000.", [("iban", 1.0)]),
        ("DE89370400440532013001", []),
        ("529.982.247-25 but not 529.982.247-26 or 111.111.111-11", [("cpf", 0.65)]),
        ("078-05-1120", [("ssn", 0.35)]),
        ("my SSN is 078-05-1120, not 000-05-1120", [("ssn", 0.7)]),
        ("call (202) 555-0143", [("local_phone", 0.65)]),
        ("2001:db8::1 at 1200:30:15", [("ipv6", 0.6)]),
        ("Visa 4111-1111-1111-1111", [("card", 1.0)]),
        ("order 4111-1111-1111-1111", [("card", 0.55)]),
        ("version 1.2.3.4", [("ip", 0.5)]),
    ],
)
def test_recognizers_validate_matches_and_adjust_scores_by_context(text, found):
    spans = [
        span
        for recognizer in personal_data.RECOGNIZERS
        for span in recognizer.spans(text)
    ]
    assert [(span.kind, span.score) for span in spans] == found


def test_edge_case_rows_are_fully_scanned_and_masking_preserves_other_content(spark):
    adversarial = "a" * 300_000 + " " + "1" * 300_000 + " @ +1" + " " * 300_000
    corpus = [
        *edge_case_rows(),
        (1, adversarial + "x@example.com"),
        (2, "at me@10.0.0.1, 078-05-1120"),
    ]
    docs = create_docs_df(spark, corpus)
    actual = rows(personal_data.find_personal_data(docs), "doc_id", "spans.kind")
    assert len(actual) == len(corpus)
    assert [row for row in actual if row[1]] == [(1, ["email"]), (2, ["email", "ip"])]

    masked = personal_data.mask_personal_data(docs)
    expected = [row[:2] for row in edge_case_rows()]
    expected += [(1, adversarial + "<EMAIL>"), (2, "at <EMAIL>, 078-05-1120")]
    assert masked.columns == docs.columns
    assert rows(masked, "doc_id", "text") == sort_rows(expected)


def test_empty_input_returns_empty_result(spark):
    assert personal_data.find_personal_data(create_docs_df(spark, [])).collect() == []
