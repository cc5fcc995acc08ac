"""Helpers for cleaning text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separator controls U+001C to U+001F, in code point order.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace; null becomes an empty string.

    Trimming a set of characters is slow, so text with printable ASCII at both ends skips it.
    """
    text = null_to_empty(text)
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def remove_substring(text: Column | str, substring: str) -> Column:
    """Remove every occurrence of `substring` from the text."""
    return F.replace(text, F.lit(substring), F.lit(""))
