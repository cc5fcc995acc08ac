"""Reports and audits on the stored ledger, sales and rejects."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import (
    archive_audits,
    audits,
    notifications,
    quality,
    reports,
    sketches,
)
from tillhouse.plans import inspection, summaries
from tillhouse.queries.workspace import empty_store, seeded_lake
from tillhouse.schemas import (
    ARCHIVED_COPIES,
    BRANCHES,
    LEDGER,
    LOAD_REQUESTS,
    NOTIFICATIONS,
    RAW_RECORDS,
    RECORD_KEY,
    REJECTS,
    SALES,
    UPLOADS,
)
from tillhouse.sources.dataset import read_repartitioned, read_table, read_tables


def inspect_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine standard reports and return a one-row summary of the lake."""
    lake = seeded_lake(spark, data_dir, LEDGER, SALES, REJECTS)
    return inspection.inspect_lake(lake, empty_store(spark))


def ledger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List received files, newest first, with a short hash, status and counters."""
    return reports.ledger_report(read_table(spark, data_dir, LEDGER))


def lookup_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ledger counters for the files named in the load requests."""
    return reports.lookup_files(*read_tables(spark, data_dir, LEDGER, LOAD_REQUESTS))


def silver_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored sales per branch and in total, as a post-load sanity check."""
    return reports.silver_counts(read_table(spark, data_dir, SALES))


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined records per reject reason, most frequent first."""
    return reports.rejects_by_reason(read_table(spark, data_dir, REJECTS))


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each registered file's rows in Silver and in quarantine."""
    return reports.file_lineage(*read_tables(spark, data_dir, LEDGER, SALES, REJECTS))


def trace_sale_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stored sale to its source record, file, archived copy and load run."""
    return reports.sale_lineage(*read_tables(spark, data_dir, SALES, LEDGER))


def audit_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contents that are registered more than once; none in a healthy ledger."""
    return audits.duplicate_files(read_table(spark, data_dir, LEDGER))


def audit_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that are stored more than once; none in a healthy Silver."""
    return audits.duplicate_sales(read_table(spark, data_dir, SALES))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sales and rejects whose file is missing from the ledger."""
    return audits.orphan_rows(*read_tables(spark, data_dir, SALES, REJECTS, LEDGER))


def audit_silver_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose stored sales violate the quantity, price or total constraints."""
    return audits.files_failing_checks(read_table(spark, data_dir, SALES))


def reconcile_ledger_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each completed file's ledger counters with its stored rows.

    Distinguishes differences due to deduplication from data loss or corruption.
    """
    return audits.reconcile_counters(
        *read_tables(spark, data_dir, LEDGER, SALES, REJECTS)
    )


def reconcile_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects with missing or duplicate notifications, and notifications with no upload."""
    events = notifications.arrival_events(
        read_repartitioned(spark, data_dir, NOTIFICATIONS)
    )
    return audits.reconcile_events(read_table(spark, data_dir, UPLOADS), events)


def unfinished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files with incomplete loads and the source each can be reprocessed from."""
    return audits.unfinished_files(
        *read_tables(spark, data_dir, LEDGER, RAW_RECORDS, UPLOADS)
    )


def branch_origin_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue that Gold attributes to a branch other than the one that sent the file."""
    return audits.origin_mismatches(*read_tables(spark, data_dir, SALES, BRANCHES))


def origin_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files, completed loads, reject rate and top reject reason per origin and month."""
    return quality.origin_scorecard(*read_tables(spark, data_dir, LEDGER, REJECTS))


def reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected sales that did and did not reach Silver, per origin and reject reason."""
    return quality.reject_recovery(
        *read_tables(spark, data_dir, REJECTS, LEDGER, SALES)
    )


def approx_frequent_reject_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the invalid values that account for at least 1% of the rejects for their reason."""
    return sketches.frequent_details(read_table(spark, data_dir, REJECTS))


def approx_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sale counts per origin in Silver, in the backlog and overall."""
    store = empty_store(spark)
    summaries.add_sale_id_sketches(
        store, *read_tables(spark, data_dir, SALES, RAW_RECORDS)
    )
    return summaries.estimate_distinct_sales(store)


def approx_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the backlog against a Bloom filter of Silver keys; only hits need an exact lookup."""
    sales, records = read_tables(spark, data_dir, SALES, RAW_RECORDS)
    store = empty_store(spark)
    summaries.publish_bloom_filter(store, sales)
    return summaries.screen_records(store, records).select(*RECORD_KEY, "maybe_stored")


def verify_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, corrupt, misplaced, unregistered or duplicate archived copies per hash."""
    return archive_audits.archive_findings(
        *read_tables(spark, data_dir, LEDGER, ARCHIVED_COPIES)
    )


def reconcile_archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each completed file's archived records with the lake.

    Reports matching, modified, duplicated and missing records.
    """
    lake = seeded_lake(spark, data_dir, LEDGER, SALES, REJECTS)
    archived_copies = read_table(spark, data_dir, ARCHIVED_COPIES)
    return inspection.reconcile_records(lake, archived_copies, empty_store(spark))
