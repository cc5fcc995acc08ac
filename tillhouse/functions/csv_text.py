"""Parse and serialize CSV text stored in a column.

Spark's CSV reader is unsuitable here: it binds columns by position rather than by each file's own
header, doesn't number records, and doesn't distinguish a missing field from an empty one.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import null_to_empty

# Repeated groups are possessive, so matching takes linear time and constant stack on any input.
_INSIDE_QUOTES = '(?:[^"]+|"")*+'
_QUOTED = f'"{_INSIDE_QUOTES}"?'
_RECORD = rf'(?:[^"\r\n]+|(?<![^,\r\n]){_QUOTED}|")++|\A'
_FIELD_AFTER_COMMA = f",((?:{_QUOTED})?[^,]*)"


def split_records(text: Column) -> Column:
    """Split CSV text into records. An empty first line is kept; later empty lines are skipped.

    A quote opens a quoted section only at the start of a field. Quoted line breaks are preserved.
    """
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record of `split_records` without parsing the rest of the text."""
    return F.regexp_extract(text, _RECORD, 0)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, using a plain split in the common quote-free case."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    quoted_content = F.regexp_extract(field, f'^"({_INSIDE_QUOTES})', 1)
    suffix = F.regexp_replace(field, f"^{_QUOTED}", "")
    unquoted = F.concat(F.replace(quoted_content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def csv_line(fields: Iterable[Column]) -> Column:
    """Build an LF-terminated record, quoting only fields with a comma, quote or line break."""
    cells = [_quote(null_to_empty(field.cast("string"))) for field in fields]
    return F.concat(F.concat_ws(",", *cells), F.lit("\n"))


def _quote(text: Column) -> Column:
    needs_quotes = (
        text.contains(",")
        | text.contains('"')
        | text.contains("\n")
        | text.contains("\r")
    )
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)
