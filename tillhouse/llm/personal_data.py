"""Detect and mask personally identifiable information (PII).

Regexes find candidate spans, checks such as the Luhn and mod-97 checksums validate them, and nearby
context words raise or lower their scores. Every pattern runs in time linear in the text length.
"""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.35, 0.2
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy invoice isbn order sample serial sku test version".split()
)
_LETTERS = regex.compile(r"\p{L}+")


class Span(NamedTuple):
    """A detected PII span. Offsets are zero-based code point indices, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detector for one kind of PII.

    Every match of `pattern` must contain a match of `hint`, a cheap Java regex prefilter that
    avoids sending most texts to Python. Matches that fail `confirm` are dropped without retrying
    their substrings. `score` is a valid match's base score; `context` lists words that boost it.
    """

    kind: str
    hint: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context: str

    def spans(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                yield Span(self.kind, *match.span(), self._scored(text, *match.span()))

    def _scored(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(start - CONTEXT_BEFORE, 0) : start]} {text[end : end + CONTEXT_AFTER]}"
        words = set(_LETTERS.findall(context_text.lower()))
        has_positive = bool(words & set(self.context.split()))
        has_negative = bool(words & NEGATIVE_CONTEXT_WORDS)
        return round(
            min(self.score + SUPPORT * has_positive - DOUBT * has_negative, 1.0), 2
        )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    """Check that the text has 13 to 19 digits and passes the Luhn checksum."""
    digits = _extract_digits(text)[::-1]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and total % 10 == 0


def is_iban(text: str) -> bool:
    """Validate an IBAN's length and mod-97 checksum."""
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_cpf(text: str) -> bool:
    """Validate a Brazilian taxpayer number (CPF) using its two mod-11 check digits."""
    digits = _extract_digits(text)

    def compute_check_digit(length: int) -> int:
        return (
            sum(d * (length + 1 - i) for i, d in enumerate(digits[:length]))
            * 10
            % 11
            % 10
        )

    return len(set(digits)) > 1 and digits[9:] == [
        compute_check_digit(9),
        compute_check_digit(10),
    ]


def is_ssn(text: str) -> bool:
    """Check that a US Social Security number is outside the ranges that are never issued."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


_PHONE_WORDS = (
    "call cell fax mobile phone tel telefon telefone teléfono telephone téléphone"
)
_HOST_WORDS = "address client host ip login server"
RECOGNIZERS = (
    Recognizer(
        kind="email",
        hint="@",
        # Anchor at the start of a character run or of the search to avoid rescanning long runs.
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=bool,
        score=0.85,
        context="contact correo courriel email mail write",
    ),
    Recognizer(
        kind="ip",
        hint="[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirm=is_ipv4,
        score=0.7,
        context=_HOST_WORDS,
    ),
    Recognizer(
        kind="card",
        hint="[0-9]",
        pattern=r"[0-9]++(?:[ -][0-9]++)*+",
        confirm=is_card,
        score=0.75,
        context="amex card cartão carte credit debit karte mastercard tarjeta visa",
    ),
    Recognizer(
        kind="phone",
        hint="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=is_phone,
        score=0.7,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        kind="iban",
        hint="[0-9]",
        pattern=r"\b[A-Z]{2}[0-9]{2}"
        r"(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){2,7})\b",
        confirm=is_iban,
        score=0.85,
        context="account bank compte conta cuenta iban konto transfer",
    ),
    Recognizer(
        kind="cpf",
        hint="[0-9]",
        pattern=r"\b[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\b",
        confirm=is_cpf,
        score=0.65,
        context="contribuinte cpf documento taxpayer",
    ),
    Recognizer(
        kind="ssn",
        hint="[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=is_ssn,
        score=0.35,
        context="security social ssn taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        hint="[0-9]",
        pattern=r"(?<![\w+.-]|[0-9] )(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])"
        r"[0-9]{3,5}[ .-][0-9]{4}(?!\w|[ .-][0-9])",
        confirm=is_phone,
        score=0.3,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        kind="ipv6",
        hint=":[0-9A-Fa-f:]",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
        confirm=is_ipv6,
        score=0.6,
        context=_HOST_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` that score at least `min_score`.

    At the default threshold, negative context can't suppress an email, IPv4 address, card,
    international phone number or IBAN, while kinds without a checksum or distinctive format need a
    positive context word. Spans are ordered by recognizer, then by start offset. Spans of the same
    kind never overlap; spans of different kinds may.

    Null and empty texts have no spans. Rows are scanned independently regardless of id, and empty
    input returns an empty result. Texts are read in full, and other columns are ignored regardless
    of name.
    """

    @F.pandas_udf(SPANS_SCHEMA)
    def find_spans_udf(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: [
                s._asdict() for s in _find_spans(text, min_score, recognizers)
            ]
        )

    return docs.select(
        "doc_id", find_spans_udf(_prefilter_text(recognizers)).alias("spans")
    )


def mask_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder such as `<EMAIL>`.

    Overlapping spans are merged and use the first span's placeholder. Null texts and all other
    columns are unchanged.
    """

    @F.pandas_udf("string")
    def mask_udf(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: _mask_spans(text, _find_spans(text, min_score, recognizers))
            or None
        )

    return docs.withColumn(
        "text", F.coalesce(mask_udf(_prefilter_text(recognizers)), "text")
    )


def _prefilter_text(recognizers: Sequence[Recognizer]) -> Column:
    text = F.col("text").cast("string")
    hint_pattern = "|".join(sorted({recognizer.hint for recognizer in recognizers}))
    return F.when(text.rlike(hint_pattern), F.make_valid_utf8(text)).otherwise("")


def _find_spans(
    text: str, min_score: float, recognizers: Sequence[Recognizer]
) -> list[Span]:
    if not text:
        return []
    candidates = (span for recognizer in recognizers for span in recognizer.spans(text))
    return [span for span in candidates if span.score >= min_score]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
