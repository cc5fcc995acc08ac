"""Column expressions for documents, and joins that filter a corpus without shuffling its text."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import Scratch

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
# Broadcast threshold for row keys, equivalent to 16 MB of data.
MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if a lambda in `func` uses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def row_key() -> Column:
    """Build a join key that distinguishes rows with null or duplicate ids by their text hash.

    The key is a struct because structs match in joins even when their fields are null.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def semi_join_docs(docs: DataFrame, keys_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the documents whose `row_key` is in `keys_df`."""
    return _join_on_row_key(docs, keys_df, scratch, "left_semi")


def anti_join_docs(docs: DataFrame, keys_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the documents whose `row_key` is not in `keys_df`."""
    return _join_on_row_key(docs, keys_df, scratch, "left_anti")


def _join_on_row_key(
    docs: DataFrame, keys_df: DataFrame, scratch: Scratch, how: str
) -> DataFrame:
    """Join on `row_key`, broadcasting up to `MAX_BROADCAST_ROWS` keys to avoid shuffling text."""
    keys, metrics = scratch.stage_measured(keys_df.select("row_key"), rows=F.count("*"))
    if metrics["rows"] == 0:
        return docs.where(F.lit(how == "left_anti"))
    if metrics["rows"] <= MAX_BROADCAST_ROWS:
        keys = F.broadcast(keys)
    return docs.join(keys, row_key() == keys["row_key"], how)
