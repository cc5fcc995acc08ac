"""Parse sales files from a binary `content` column into numbered raw records."""

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import split_fields, split_records
from tillhouse.functions.objects import is_utf8
from tillhouse.functions.text import null_to_empty
from tillhouse.schemas import SALE_FIELDS
from tillhouse.session import task_count

FIRST_RECORD_NUMBER = 2
# Above this file size, it is worth repartitioning the records across the cluster.
MAX_WHOLE_FILE_BYTES = 8 * 1024 * 1024
_MIN_TASK_BYTES = 512 * 1024
_MAX_TASK_BYTES = 128 * 1024 * 1024


def parse_records(files: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per data record with `keep_cols`, `linha_origem` and the seven raw fields.

    Fields are located using each file's header; for duplicate column names, the last is used. A
    field is null if it is missing from the header or the record is too short. Files with invalid
    UTF-8 yield no records. There is no shuffle: each file is parsed in the task that read it.
    """
    return _pick_fields(number_lines(files, keep_cols))


def parse_large_files(
    files: DataFrame, keep_cols: Sequence[str], total_bytes: int
) -> DataFrame:
    """Like `parse_records`, but split large files into lines and repartition before parsing."""
    num_partitions = parsing_tasks(files.sparkSession, total_bytes)
    return _pick_fields(
        number_lines(files, keep_cols).repartition(
            num_partitions, *keep_cols, "linha_origem"
        )
    )


def parse_any_files(
    files: DataFrame, keep_cols: Sequence[str], large_bytes: int
) -> DataFrame:
    """Parse files, repartitioning only oversized ones. `large_bytes` is their `oversized_bytes`."""
    if not large_bytes:
        return parse_records(files, keep_cols)
    is_large = F.length("content") > MAX_WHOLE_FILE_BYTES
    large_file_records = parse_large_files(
        files.where(is_large), keep_cols, large_bytes
    )
    return parse_records(files.where(~is_large), keep_cols).unionByName(
        large_file_records
    )


def oversized_bytes() -> Column:
    """Return an aggregate for the total size of the files that are too large for one task."""
    size = F.length("content")
    return F.coalesce(F.sum(F.when(size > MAX_WHOLE_FILE_BYTES, size)), F.lit(0))


def parsing_tasks(spark: SparkSession, total_bytes: int) -> int:
    """Return the number of tasks to use for parsing `total_bytes` of CSV text."""
    return task_count(spark, total_bytes, _MIN_TASK_BYTES, _MAX_TASK_BYTES)


def number_lines(files: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode files into numbered, unparsed data records with their header's field `positions`."""
    utf8_files = files.where(is_utf8(F.col("content")))
    data_lines = F.posexplode(F.slice("lines", 2, F.size("lines")))
    return (
        reduce(DataFrame.withColumns, _header_steps(), utf8_files)
        .select(*keep_cols, "positions", data_lines.alias("linha_origem", "line"))
        .withColumn("linha_origem", F.col("linha_origem") + FIRST_RECORD_NUMBER)
    )


def _pick_fields(lines: DataFrame) -> DataFrame:
    return reduce(DataFrame.withColumns, _field_steps(), lines).drop(
        "line", "cells", "positions"
    )


@cache
def _header_steps() -> list[dict[str, Column]]:
    # A column missing from the header gets position -1, so its value is always null.
    reverse_positions = [
        F.array_position("reversed_header", field) for field in SALE_FIELDS
    ]
    positions = [
        F.when(pos > 0, F.size("reversed_header") - pos).otherwise(-1)
        for pos in reverse_positions
    ]
    return [
        {"lines": split_records(F.col("content").cast("string"))},
        {"reversed_header": F.reverse(split_fields(F.get("lines", 0)))},
        {"positions": F.array(*positions).cast("array<int>")},
    ]


@cache
def _field_steps() -> list[dict[str, Column]]:
    return [
        {"cells": split_fields(F.col("line"))},
        {
            name: F.get("cells", F.get("positions", index))
            for index, name in enumerate(SALE_FIELDS)
        },
    ]


def raw_payload() -> Column:
    """Format a raw record for quarantine as its seven fields, comma-separated and unquoted."""
    return F.concat_ws(",", *(null_to_empty(field) for field in SALE_FIELDS))
