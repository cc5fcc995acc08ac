"""Exact money arithmetic.

Input prices have arbitrary precision, and their sub-cent digits affect how the line total rounds.
No decimal type can hold every digit, so a price is kept as a digit string (see `price_digits`)
until both the unit price and the line total have been rounded.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import remove_substring
from tillhouse.schemas import AMOUNT, PRICE, REVENUE

_WHOLE_DIGITS = 10
_CENT_DIGITS = _WHOLE_DIGITS + 2
# With this many leading zeros, a price times any quantity still rounds to zero.
_MAX_LEADING_ZEROS = 30
# A nine-digit limb times twice the maximum quantity still fits in a 64-bit integer.
_LIMB_DIGITS = 9


def price_digits(text: Column) -> Column:
    """Normalize a valid price to ten integer digits plus all its decimals; null if >= 10^10."""
    number = F.lower(remove_substring(text, "_"))
    mantissa = F.substring_index(number, "e", 1)
    exponent = F.coalesce(F.get(F.split(number, "e"), 1).cast("double"), F.lit(0.0))
    significant = F.regexp_replace(mantissa, r"^[+0.]+|\.", "")
    scale = F.length(F.regexp_extract(mantissa, r"\.(.*)", 1))
    leading_zeros = _WHOLE_DIGITS - (F.length(significant) - scale + exponent)
    padding = F.repeat(
        F.lit("0"), F.least(leading_zeros, F.lit(_MAX_LEADING_ZEROS)).cast("int")
    )
    is_standard_format = text.rlike(r"^[0-9]{1,10}\.[0-9]{2}\z")
    return F.when(
        is_standard_format, F.lpad(remove_substring(text, "."), _CENT_DIGITS, "0")
    ).when(
        ~number.contains("inf") & (leading_zeros >= 0), F.concat(padding, significant)
    )


def unit_price(digits: Column) -> Column:
    """Round the price to cents, half away from zero; null on overflow."""
    rounds_up = _sub_cent_digits(digits) >= "5"
    return from_cents(_whole_cents(digits) + rounds_up.cast("int"), PRICE)


def line_total(quantity: Column, digits: Column) -> Column:
    """Multiply quantity by the unrounded price and round half-even to cents; null on overflow."""
    cents = F.try_multiply(_whole_cents(digits), quantity)
    fraction = _sub_cent_digits(digits)
    rounded = F.bround(cents + _multiply_fraction(fraction, quantity)).try_cast(
        "bigint"
    )
    return from_cents(F.when(fraction == "", cents).otherwise(rounded), AMOUNT)


def _whole_cents(digits: Column) -> Column:
    return F.rpad(digits, _CENT_DIGITS, "0").cast("bigint")


def _sub_cent_digits(digits: Column) -> Column:
    return F.substr(digits, F.lit(_CENT_DIGITS + 1))


def _multiply_fraction(fraction: Column, factor: Column) -> Column:
    """Compute `0.<fraction> * factor` with just enough precision to round correctly.

    Multiples of 0.5 are exact; any other product becomes the midpoint of the two nearest multiples.
    Uses long multiplication to support fractions of any length.
    """
    base = 10**_LIMB_DIGITS
    limbs = F.regexp_extract_all(fraction, F.lit(f".{{1,{_LIMB_DIGITS}}}"), 0)

    def multiply_limb(acc: Column, limb: Column) -> Column:
        product = (
            F.rpad(limb, _LIMB_DIGITS, "0").cast("bigint") * factor * 2 + acc["halves"]
        )
        return F.struct(
            F.call_function("div", product, F.lit(base)).alias("halves"),
            (acc["inexact"] | (product % base != 0)).alias("inexact"),
        )

    def to_decimal(acc: Column) -> Column:
        return (acc["halves"] * 2 + acc["inexact"].cast("int")) * F.lit(Decimal("0.25"))

    initial = F.struct(
        F.lit(0).cast("bigint").alias("halves"), F.lit(False).alias("inexact")
    )
    return F.aggregate(F.reverse(limbs), initial, multiply_limb, to_decimal)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column, decimal_type: str) -> Column:
    """Convert integer cents to an amount of the given decimal type; null on overflow."""
    return (cents * F.lit(Decimal("0.01"))).try_cast(decimal_type)


def revenue(amount: Column | str, decimal_type: str = REVENUE) -> Column:
    """Aggregate amounts into an exact sum of the given decimal type; 0 if there are none."""
    return null_to_zero(F.sum(amount)).cast(decimal_type)


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def average_ticket(total: Column, sale_count: Column) -> Column:
    """Compute revenue per sale, rounded once to cents, half away from zero; 0 if no sales.

    Uses integer division on cents because `avg` and decimal division would round twice.
    """
    doubled_cents = F.abs(total.cast("decimal(32,2)")) * 200
    cents = F.call_function(
        "div", doubled_cents + sale_count, F.nullif(sale_count * 2, F.lit(0))
    )
    return null_to_zero(from_cents(F.signum(total).cast("int") * cents, AMOUNT)).cast(
        AMOUNT
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles; null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def signed_log(amount: Column) -> Column:
    """Apply an order-preserving log transform that also handles zero and negative amounts."""
    return F.signum(amount) * F.log1p(F.abs(amount))
