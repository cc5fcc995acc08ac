"""Derive metadata from an uploaded object's key and content."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_compact_date

UNKNOWN_ORIGIN = "DESCONHECIDA"
ARCHIVE_URI = "s3://bronze"


def file_name(object_key: Column | str) -> Column:
    """Return the base name of an object key."""
    return F.substring_index(object_key, "/", -1)


def origin(object_key: Column | str) -> Column:
    """Extract the origin: the file name's second underscore-separated token, possibly empty."""
    token = F.get(F.split(file_name(object_key), "_", 3), 1)
    return F.coalesce(token, F.lit(UNKNOWN_ORIGIN))


def sales_file_name(origin_code: Column | str, day: Column, sequence: Column) -> Column:
    """Build the file name of a branch upload: `VENDAS_<origin>_<YYYYMMDD>_<sequence>.csv`."""
    stem = F.concat_ws(
        "_", F.lit("VENDAS"), origin_code, format_compact_date(day), sequence
    )
    return F.concat(stem, F.lit(".csv"))


def form_decode(encoded: Column | str) -> Column:
    """URL-decode once, keeping unescaped percent signs and replacing invalid UTF-8 with U+FFFD."""
    escaped = F.regexp_replace(encoded, "%(?![0-9A-Fa-f]{2})", "%25")
    # Unicode recommends one U+FFFD per byte of an encoded surrogate; the JVM emits one in total.
    no_surrogates = F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF")
    return F.url_decode(no_surrogates)


def content_hash(content: Column | str) -> Column:
    """Compute the lowercase hex SHA-256 that identifies a file regardless of its name."""
    return F.sha2(content, 256)


def is_utf8(content: Column) -> Column:
    """Check whether the bytes are valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def file_id(sha256: Column | str) -> Column:
    """Derive a UUID-formatted file ID from the content hash, so it is stable across retries."""
    return F.regexp_replace(
        sha256, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )


def bronze_uri(
    processing_date: date | Column,
    origin_code: Column | str,
    sha256: Column | str,
    name: Column | str,
) -> Column:
    """Build the logical URI of a file in the Bronze archive."""
    day = F.lit(processing_date).cast("string")
    folder = F.concat(
        F.lit(f"{ARCHIVE_URI}/ingest_date="), day, F.lit("/origem="), origin_code
    )
    return F.concat(folder, F.lit("/"), sha256, F.lit("__"), name)


def to_safe_filename(text: Column | str) -> Column:
    """Percent-encode text as a filesystem-safe name. Distinct inputs get distinct names.

    Falls back to a tilde followed by the text's hash if the name would be empty or too long.
    """
    encoded = F.url_encode(text)
    hashed = F.concat(F.lit("~"), F.sha2(text, 256))
    # Check the double-encoded length: Spark escapes percent signs in partition values again.
    return F.when(F.length(F.url_encode(encoded)).between(1, 200), encoded).otherwise(
        hashed
    )
