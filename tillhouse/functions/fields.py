"""Validate and parse a sale's date, quantity and price. All functions expect trimmed text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import remove_substring

_DATE = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_POSITIVE_INTEGER = r"^\+?(?=[0_]*+[1-9])[0-9]++(?:_[0-9]++)*+\z"
_POSITIVE_FINITE = r"(?=[0.]*+[1-9])[0-9]*+\.?+[0-9]*+(?:[eE][+-]?[0-9]++)?"
_POSITIVE_DECIMAL = rf"^\+?(?:{_POSITIVE_FINITE}|(?i:inf|infinity))\z"


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date such as `2025-06-03` or `2025-6-3`; null if invalid."""
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def is_quantity(text: Column) -> Column:
    """Check for a positive integer of any size, such as `3`, `+3`, `007` or `1_000`."""
    return text.rlike(_POSITIVE_INTEGER)


def parse_quantity(text: Column) -> Column:
    """Parse text that passes `is_quantity` as an integer; null on overflow."""
    return remove_substring(text, "_").try_cast("int")


def is_price(text: Column) -> Column:
    """Check for a positive decimal of any size, such as `9.90`, `.5`, `1e2` or `inf`."""
    return remove_substring(text, "_").rlike(_POSITIVE_DECIMAL)
