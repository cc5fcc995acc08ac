"""Audit integrity constraints that Parquet doesn't enforce, and issues unresolved after a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import revenue
from tillhouse.functions.objects import content_hash
from tillhouse.operators.keyed import count_by, flag_present
from tillhouse.operators.ledger import is_completed
from tillhouse.operators.reports import wide_counters, with_stored_rows
from tillhouse.operators.silver import violates_any_check, check_violations
from tillhouse.schemas import (
    OBJECT_ADDRESS,
    RECORD_KEY,
    REJECTS,
    SALE_KEY,
    SALES,
    FileStatus,
)


def duplicate_files(ledger: DataFrame) -> DataFrame:
    """Contents that are registered more than once."""
    return _find_duplicate_keys(ledger, ["sha256"])


def duplicate_sales(sales: DataFrame) -> DataFrame:
    """Business keys that are stored more than once."""
    return _find_duplicate_keys(sales, SALE_KEY)


def _find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return count_by(df, key_columns, "total").where("total > 1")


def orphan_rows(sales: DataFrame, rejects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find stored sales and rejects whose file is missing from the ledger."""

    def select_row_keys(df: DataFrame, table_name: str, id_column: str) -> DataFrame:
        return df.select(
            F.lit(table_name).alias("source_table"),
            F.col(id_column).alias("row_id"),
            *RECORD_KEY
        )

    row_keys = select_row_keys(sales, SALES.name, "venda_sk").union(
        select_row_keys(rejects, REJECTS.name, "id")
    )
    return row_keys.join(ledger, "file_id", "left_anti").select(*row_keys.columns)


def files_failing_checks(sales: DataFrame) -> DataFrame:
    """Find files whose stored sales violate a check constraint, with violation counts per check."""
    checks = {"bad_rows": violates_any_check(), **check_violations()}
    violation_counts = (
        F.count_if(is_violated).alias(name) for name, is_violated in checks.items()
    )
    return (
        sales.groupBy("file_id")
        .agg(F.count("*").alias("stored_rows"), *violation_counts)
        .where("bad_rows > 0")
    )


def reconcile_counters(
    ledger: DataFrame, sales: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Reconcile each completed file's ledger counters with its stored row counts.

    Fewer stored sales than valid records is expected, as sales may be deduplicated against earlier
    files. Any other mismatch indicates data corruption.
    """
    total, valid, rejected = wide_counters()
    unstored_count = valid - F.col("silver_rows")
    finding = (
        F.when(total.isNull() | valid.isNull() | rejected.isNull(), "no_counters")
        .when(total != valid + rejected, "bad_sum")
        .when(unstored_count < 0, "excess_sales")
        .when(rejected != F.col("reject_rows"), "reject_mismatch")
        .when(unstored_count > 0, "deduplicated")
        .otherwise("ok")
    )
    return with_stored_rows(ledger.where(is_completed()), sales, rejects).select(
        "file_id",
        "silver_rows",
        "reject_rows",
        unstored_count.alias("unstored"),
        finding.alias("finding"),
    )


def reconcile_events(uploads: DataFrame, events: DataFrame) -> DataFrame:
    """Find objects whose arrival event count differs from their upload count."""
    uploads_and_events = uploads.select(
        *OBJECT_ADDRESS, F.lit(True).alias("is_upload")
    ).union(events.select(*OBJECT_ADDRESS, F.lit(False)))
    is_upload = F.col("is_upload")
    upload_count = F.col("uploads")
    event_count = F.col("events")
    finding = (
        F.when(upload_count == 0, "no_upload")
        .when(event_count > upload_count, "redelivered")
        .otherwise("unnotified")
    )
    return (
        uploads_and_events.groupBy(*OBJECT_ADDRESS)
        .agg(
            F.count_if(is_upload).alias("uploads"),
            F.count_if(~is_upload).alias("events"),
        )
        .where(upload_count != event_count)
        .withColumn("finding", finding)
    )


def unfinished_files(
    ledger: DataFrame, records: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Find files whose content never finished loading, and the cheapest rerun source for each."""
    is_unfinished = F.col("status").isin(
        FileStatus.RECEIVED, FileStatus.PROCESSING, FileStatus.FAILED
    )
    files = flag_present(
        ledger.where(is_unfinished), ledger.where(is_completed()), ["sha256"], "done"
    )
    files = flag_present(files.where("NOT done"), records, ["file_id"], "in_records")
    upload_hashes = uploads.select(content_hash("content").alias("sha256"))
    rerun_source = (
        F.when(F.col("in_records"), "raw_records")
        .when(F.col("in_landing"), "landing")
        .when(F.isnotnull("bronze_uri"), "archive")
        .otherwise("resend")
    )
    return flag_present(files, upload_hashes, ["sha256"], "in_landing").select(
        "file_id", "origem", "status", "received_at", rerun_source.alias("rerun_from")
    )


def origin_mismatches(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Summarize revenue that Gold attributes to a branch other than the one that sent the file."""
    mismatches = (
        sales.where(F.col("origem") != F.col("filial"))
        .groupBy("origem", "filial")
        .agg(
            F.count("*").alias("quantidade_vendas"),
            revenue("valor_total").alias("faturamento"),
            F.count_distinct("file_id").alias("files"),
        )
    )
    mismatch_type = (
        F.when(F.col("filial") == "", "empty")
        .when(F.col("listed"), "other_branch")
        .otherwise("unknown")
    )
    return flag_present(mismatches, branches, ["filial"], "listed").select(
        "origem",
        "filial",
        mismatch_type.alias("kind"),
        "quantidade_vendas",
        "faturamento",
        "files",
    )
