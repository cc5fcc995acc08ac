"""Row-by-row reference implementations of the rules, using Python's parsers and exact fractions."""

import csv
import io
import json
import math
from calendar import monthrange
from decimal import Decimal
from fractions import Fraction
from urllib.parse import unquote_plus

from tillhouse.schemas import SALE_FIELDS


def reference_records(content: bytes) -> list[tuple]:
    """Parse CSV content into `(linha_origem, *fields)` rows."""
    if content.decode(errors="ignore").encode() != content:
        return []
    header, *body = list(csv.reader(io.StringIO(content.decode(), newline=""))) or [[]]
    positions = {name: index for index, name in enumerate(header)}
    return [
        (
            line_number,
            *(
                dict(enumerate(cells)).get(positions.get(field))
                for field in SALE_FIELDS
            ),
        )
        for line_number, cells in enumerate(filter(None, body), 2)
    ]


def is_date(text: str) -> bool:
    parts = text.split("-")
    if len(parts) != 3 or not all(part.isascii() and part.isdigit() for part in parts):
        return False
    year, month, day = map(int, parts)
    well_formed = len(parts[0]) == 4 and max(map(len, parts[1:])) <= 2
    return (
        well_formed
        and year > 0
        and 1 <= month <= 12
        and 1 <= day <= monthrange(year, month)[1]
    )


def parse_positive(numeric_type: type, text: str):
    """Parse `text` as `numeric_type`, returning None if it is invalid or not positive."""
    try:
        return numeric_type(text) if text.isascii() and numeric_type(text) > 0 else None
    except (ValueError, ArithmeticError):
        return None


def reference_amounts(quantity: int, price: Decimal) -> tuple:
    """Return `(violation, price, total)`. The amounts are None if the sale cannot be stored."""
    if quantity >= 2**31:
        return "quantity_overflow", None, None
    if price >= 10**10:
        return "price_overflow", None, None
    price_cents = math.floor(Fraction(price) * 100 + Fraction(1, 2))
    total_cents = round(Fraction(price) * 100 * quantity)
    checks = {
        "price_overflow": price_cents >= 10**12,
        "total_overflow": total_cents >= 10**14,
        "price_zero": price_cents == 0,
        "total_mismatch": total_cents != price_cents * quantity,
    }
    violation = next((name for name, failed in checks.items() if failed), None)
    if violation:
        return violation, None, None
    return None, Decimal(price_cents) / 100, Decimal(total_cents) / 100


def reference_events(body: str | None) -> list[tuple]:
    """A body's `(record_index, bucket_name, object_key, object_id)` rows."""

    def get_nested(value, *path):
        for name in path:
            value = value.get(name) if isinstance(value, dict) else None
        return value

    try:
        records = get_nested(json.loads(body or ""), "Records")
    except ValueError:
        return []
    paths = [("bucket", "name"), ("object", "key"), ("object", "eTag")]
    events = [
        (index, *(get_nested(record, "s3", *path) for path in paths))
        for index, record in enumerate(records if isinstance(records, list) else [])
    ]
    return [
        (i, bucket, unquote_plus(key), tag)
        for i, bucket, key, tag in events
        if bucket and key
    ]


def edit_distance(first: str, second: str) -> int:
    previous = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        current = [i]
        for j, b in enumerate(second, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (a != b))
            )
        previous = current
    return previous[-1]
