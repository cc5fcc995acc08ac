"""Read-only queries that validate the raw record backlog against one rule or all rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import families, quality, records, silver, validation
from tillhouse.queries.loads import SALE_COLUMNS
from tillhouse.schemas import (
    CATALOG,
    RAW_RECORDS,
    RECORD_KEY,
    SALE_FIELDS,
    SALE_KEY,
    SALES,
    Reason,
)
from tillhouse.sources.dataset import read_repartitioned, read_table
from tillhouse.sources.scratch import Scratch


def clean_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from each record's seven fields and replace nulls with empty strings."""
    cleaned = validation.clean_fields(read_table(spark, data_dir, RAW_RECORDS))
    return cleaned.select(*RECORD_KEY, *SALE_FIELDS)


def raw_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each record to the raw payload format used in quarantine."""
    payload = records.raw_payload().alias("payload_raw")
    return read_table(spark, data_dir, RAW_RECORDS).select(*RECORD_KEY, payload)


def check_sale_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a missing sale id."""
    return _records_failing_rule(spark, data_dir, Reason.SALE_ID, "venda_id_origem")


def check_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records without a valid year-month-day date, regardless of other failures."""
    return _records_failing_rule(spark, data_dir, Reason.DATE, "data_venda")


def check_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose quantity isn't a positive integer, regardless of other failures."""
    return _records_failing_rule(spark, data_dir, Reason.QUANTITY, "quantidade")


def check_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose unit price isn't a positive decimal, regardless of other failures."""
    return _records_failing_rule(spark, data_dir, Reason.PRICE, "valor_unitario")


def check_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with no product/category catalog match, regardless of other failures."""
    return _records_failing_rule(
        spark, data_dir, Reason.PRODUCT, "produto", "categoria"
    )


def _records_failing_rule(
    spark: SparkSession, data_dir: str, rule: str, *fields: str
) -> DataFrame:
    raw = read_table(spark, data_dir, RAW_RECORDS).withColumn(
        "written", F.struct(*fields)
    )
    flagged = validation.flag_failed_rules(raw, read_table(spark, data_dir, CATALOG))
    return flagged.where(F.col(rule)).select(*RECORD_KEY, "written.*")


def classify_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's first failed row-level rule or blocking constraint violation."""
    return _read_checked_records(spark, data_dir).select(
        *RECORD_KEY, "motivo", "detalhe", "violation"
    )


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's quantity, rounded price and total; null if invalid or on overflow."""
    amount_columns = ["quantidade", "valor_unitario", "valor_total"]
    return _read_checked_records(spark, data_dir).select(*RECORD_KEY, *amount_columns)


def _read_checked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_repartitioned(spark, data_dir, RAW_RECORDS, RECORD_KEY)
    return validation.check_records(raw, read_table(spark, data_dir, CATALOG))


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's first reject reason, including in-file duplicates; null if valid."""
    return _read_classified_records(spark, data_dir).select(
        *RECORD_KEY, "motivo", "detalhe"
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records that violate Silver constraints and how many records each blocks."""
    violations = _read_classified_records(spark, data_dir).where(
        F.isnotnull("violation")
    )
    return violations.select(
        *RECORD_KEY, "violation", F.col("file_records").alias("blocked_records")
    )


def dedup_within_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that pass validation, flagging those whose sale occurs earlier in the file."""
    passes_rules = F.isnull("motivo") | (F.col("motivo") == Reason.REPEATED)
    is_duplicate = F.isnotnull("motivo").alias("repeated")
    return (
        _read_classified_records(spark, data_dir)
        .where(passes_rules)
        .select(*RECORD_KEY, *SALE_KEY, is_duplicate)
    )


def split_valid_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record as 'valid', 'rejected' (routed to quarantine) or 'blocked'."""
    status = (
        F.when(F.col("blocked"), "blocked")
        .when(F.isnull("motivo"), "valid")
        .otherwise("rejected")
    )
    return _read_classified_records(spark, data_dir).select(
        *RECORD_KEY, status.alias("side")
    )


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and typed valid records from files that aren't blocked."""
    sales = validation.accepted_sales(_read_classified_records(spark, data_dir))
    return sales.select(*SALE_KEY, *RECORD_KEY, *SALE_COLUMNS)


def all_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantine rows for invalid and duplicate records from files that aren't blocked."""
    return validation.rejected(_read_classified_records(spark, data_dir))


def file_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, valid and rejected records per file, and flag blocked files."""
    return validation.file_counters(_read_classified_records(spark, data_dir))


def dedup_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate across files, keeping the first record of each sale not yet in Silver."""
    candidates = validation.accepted_sales(_read_classified_records(spark, data_dir))
    scratch = Scratch(spark)
    candidates, metrics = scratch.stage_measured(
        candidates.select(*SALE_KEY, *silver.BACKLOG_ORDER),
        extent=silver.key_stats(F.lit(True)),
    )
    existing_sales = read_table(spark, data_dir, SALES)
    deduplicator = silver.SaleDeduplicator(
        candidates, existing_sales, metrics["extent"], scratch
    )
    return deduplicator.new_sales().select(*SALE_KEY, *RECORD_KEY)


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales that a load would drop as cross-file duplicates, flagging conflicts."""
    candidates = validation.accepted_sales(_read_classified_records(spark, data_dir))
    return silver.dropped_duplicates(candidates, read_table(spark, data_dir, SALES))


def _read_classified_records(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, RAW_RECORDS)
    return validation.classify(raw, read_table(spark, data_dir, CATALOG))


def rule_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all rule failures per origin to show the impact of fixing each."""
    raw = read_repartitioned(spark, data_dir, RAW_RECORDS, RECORD_KEY)
    return quality.rule_failure_profile(raw, read_table(spark, data_dir, CATALOG))


def resend_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files linked directly or transitively by shared sales (connected components)."""
    return families.group_overlapping_files(read_table(spark, data_dir, RAW_RECORDS))
