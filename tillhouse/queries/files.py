"""Read-only queries on uploads and their notifications."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import objects
from tillhouse.operators import arrivals, deliveries, ledger, notifications, records
from tillhouse.plans.run import Run
from tillhouse.schemas import BRANCHES, LEDGER, NOTIFICATIONS, OBJECT_ADDRESS, UPLOADS
from tillhouse.sources.dataset import read_repartitioned, read_table


def fingerprint_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's content hash and size, and whether it is valid UTF-8."""
    uploads = read_table(spark, data_dir, UPLOADS)
    fingerprint = deliveries.fingerprint_columns()
    return uploads.withColumns(fingerprint).select("delivery_id", *fingerprint)


def origin_from_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each upload's file name and origin from its object key."""
    return read_table(spark, data_dir, UPLOADS).select(
        "delivery_id",
        objects.file_name("object_key").alias("original_name"),
        objects.origin("object_key").alias("origem"),
    )


def bronze_location(
    spark: SparkSession, data_dir: str, processing_date: date = date(2025, 10, 1)
) -> DataFrame:
    """Build each upload's Bronze archive URI for the given processing date."""
    origin = objects.origin("object_key")
    name = objects.file_name("object_key")
    uri = objects.bronze_uri(
        processing_date, origin, objects.content_hash("content"), name
    )
    return read_table(spark, data_dir, UPLOADS).select(
        "delivery_id", uri.alias("bronze_uri")
    )


def skip_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and return the action for each content hash: load, resume or skip."""
    return _planned_files(spark, data_dir).select(
        "sha256", "delivery_id", "action", "file_id"
    )


def stamp_lineage(
    spark: SparkSession, data_dir: str, run_id: str = "dry-run"
) -> DataFrame:
    """Preview the ledger rows for new content hashes, with file id, run id and received time."""
    rows = ledger.new_ledger_rows(_planned_files(spark, data_dir), run_id)
    return rows.select(
        "file_id", "sha256", "original_name", "flow_run_id", "received_at"
    )


def _planned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    attempts = deliveries.upload_attempts(
        read_table(spark, data_dir, UPLOADS), Run().started_at
    )
    return ledger.plan_files(
        ledger.distinct_files(attempts), read_table(spark, data_dir, LEDGER)
    )


def number_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's unparsed data records, numbered from 2."""
    lines = records.number_lines(read_table(spark, data_dir, UPLOADS), ["delivery_id"])
    return lines.select("delivery_id", "linha_origem", "line")


def parse_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each upload's data records into seven raw fields using the file's own header."""
    (oversized_bytes,) = (
        read_table(spark, data_dir, UPLOADS).agg(records.oversized_bytes()).first()
    )
    uploads = read_repartitioned(spark, data_dir, UPLOADS, ["delivery_id"])
    return records.parse_any_files(uploads, ["delivery_id"], oversized_bytes)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header layouts that branches send and the fields missing from each."""
    return arrivals.header_layouts(read_table(spark, data_dir, UPLOADS))


def overwritten_object_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff successive versions of files that a branch overwrote with different content."""
    return arrivals.diff_overwritten_files(read_table(spark, data_dir, UPLOADS))


def missing_branch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a known branch sent no files."""
    branches = read_table(spark, data_dir, BRANCHES)
    files = read_table(spark, data_dir, LEDGER)
    return arrivals.find_activity_gaps(branches, files)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late files and their delays per origin, relative to the date in the file name."""
    return arrivals.delivery_delays(read_table(spark, data_dir, LEDGER))


def file_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing files from gaps in the sequence numbers of each branch's daily files."""
    return arrivals.sequence_gaps(read_table(spark, data_dir, LEDGER))


def notification_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse notifications into arrival events with bucket, decoded key, origin and object id."""
    log = read_repartitioned(spark, data_dir, NOTIFICATIONS)
    return notifications.arrival_events(log).drop("received_at")


def flatten_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the notification log into valid records and count the copies of each."""
    events = notifications.explode_events(read_table(spark, data_dir, NOTIFICATIONS))
    group_columns = ["notification_id", "record_index", "received_at", *OBJECT_ADDRESS]
    return events.groupBy(*group_columns).agg(F.count("*").alias("copies"))


def decode_object_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct encoded key in the notification log to its decoded object key."""
    log = read_table(spark, data_dir, NOTIFICATIONS)
    events = log.select(F.inline(notifications.parse_notification_body("body")))
    return events.select("encoded_key", "object_key").distinct()
