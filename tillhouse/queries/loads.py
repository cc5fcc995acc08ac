"""End-to-end loads and the individual load stages that write a table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import deliveries, reports
from tillhouse.operators.keyed import skew_join, flag_present
from tillhouse.plans import backlog, ingest
from tillhouse.plans.load import Step
from tillhouse.plans.run import Run
from tillhouse.queries.workspace import empty_lake, seeded_lake
from tillhouse.schemas import (
    CATALOG,
    LEDGER,
    LOAD_REQUESTS,
    RAW_RECORDS,
    RECORD_KEY,
    REJECTS,
    SALE_KEY,
    SALES,
    UPLOADS,
)
from tillhouse.sources.archive import Archive
from tillhouse.sources.dataset import read_table, read_tables
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import new_scratch_path

OUTCOME_COLUMNS = ["status", "validas", "rejeitadas", "gravadas"]
SALE_COLUMNS = [
    "filial",
    "categoria",
    "produto",
    "data_venda",
    "quantidade",
    "valor_unitario",
    "valor_total",
]
REJECT_COLUMNS = ["payload_raw", "motivo", "detalhe"]


def ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads into an empty lake and return the outcome of each."""
    uploads, catalog = read_tables(spark, data_dir, UPLOADS, CATALOG)
    outcomes = ingest.load_uploads(empty_lake(spark), uploads, catalog)
    return outcomes.select("delivery_id", "sha256", "origem", *OUTCOME_COLUMNS)


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the uploads into a seeded lake and return the inserted sales."""
    lake = seeded_lake(spark, data_dir, LEDGER, SALES, REJECTS)
    existing_files = lake.read(LEDGER)
    part_count = len(lake.parts(SALES))
    outcomes = ingest.load_uploads(
        lake, *read_tables(spark, data_dir, UPLOADS, CATALOG)
    )

    files = outcomes.where("gravadas > 0").select("file_id", "sha256")
    files = flag_present(files, existing_files, ["file_id"], "resumed")
    resumed_id = F.when(F.col("resumed"), F.col("file_id")).alias("resumed_file_id")
    new_sales = skew_join(
        lake.read(SALES, lake.parts(SALES)[part_count:]), files, ["file_id"]
    )
    return new_sales.select(
        *SALE_KEY, "sha256", resumed_id, "linha_origem", *SALE_COLUMNS
    )


def ingest_requested_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the manual load requests on an empty lake and return the outcome of each."""
    requests, uploads, catalog = read_tables(
        spark, data_dir, LOAD_REQUESTS, UPLOADS, CATALOG
    )
    outcomes = ingest.load_requests(empty_lake(spark), requests, uploads, catalog)
    return outcomes.select(
        "request_id", "origem", "delivery_id", "sha256", *OUTCOME_COLUMNS
    )


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and resume a load at each step, then summarize the stored rows per file."""
    root = new_scratch_path(spark, "lake")
    uploads, catalog = read_tables(spark, data_dir, UPLOADS, CATALOG)
    for step in Step:
        ingest.load_uploads(Lake(spark, root), uploads, catalog, until=step)

    lake = Lake(spark, root)
    return reports.stored_per_file(
        lake.read(LEDGER), lake.read(SALES), lake.read(REJECTS)
    ).select(
        "sha256",
        "original_name",
        "origem",
        "size_bytes",
        "status",
        *reports.wide_counters(),
        "silver_rows",
        "reject_rows",
        "faturamento",
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads and return the cumulative KPIs after each, excluding failed uploads."""
    uploads, catalog = read_tables(spark, data_dir, UPLOADS, CATALOG)
    return reports.delivery_summaries(
        ingest.load_uploads(empty_lake(spark), uploads, catalog)
    )


def rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the uploads, rebuild a lake from that archive alone, and return its rejects."""
    uploads, catalog = read_tables(spark, data_dir, UPLOADS, CATALOG)
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    lake = empty_lake(spark)
    ingest.archive_uploads(archive, uploads, Run().processing_date)
    ingest.rebuild(lake, archive, catalog)
    rejects = lake.read(REJECTS).join(lake.read(LEDGER), "file_id")
    return rejects.select("sha256", "linha_origem", *REJECT_COLUMNS)


def register_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge uploads into the ledger and return the action per hash: load, resume or skip."""
    lake = seeded_lake(spark, data_dir, LEDGER)
    return ingest.register_uploads(lake, read_table(spark, data_dir, UPLOADS))


def archive_bronze(
    spark: SparkSession, data_dir: str, processing_date: date = date(2025, 10, 1)
) -> DataFrame:
    """Archive each distinct upload and list the archived files with recomputed content hashes."""
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    ingest.archive_uploads(
        archive, read_table(spark, data_dir, UPLOADS), processing_date
    )
    archived_files = archive.read().withColumns(deliveries.fingerprint_columns())
    return archived_files.select(
        "sha256", "origem", "original_name", "size_bytes", "bronze_uri"
    )


def append_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid backlog records into Silver and return the inserted sales."""
    lake = seeded_lake(spark, data_dir, SALES)
    new_sales = backlog.append_sales(
        lake, *read_tables(spark, data_dir, RAW_RECORDS, CATALOG)
    )
    return new_sales.select(*SALE_KEY, *RECORD_KEY, *SALE_COLUMNS)


def append_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid and duplicate backlog records and return the inserted rows."""
    lake = seeded_lake(spark, data_dir, REJECTS)
    new_rejects = backlog.append_rejects(
        lake, *read_tables(spark, data_dir, RAW_RECORDS, CATALOG)
    )
    return new_rejects.select(*RECORD_KEY, *REJECT_COLUMNS)


def finalize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the backlog's files as completed and return all ledger rows with their counters."""
    lake = seeded_lake(spark, data_dir, LEDGER)
    ledger = backlog.complete_files(
        lake, *read_tables(spark, data_dir, RAW_RECORDS, CATALOG)
    )
    return ledger.select("file_id", "status", *reports.wide_counters(), "updated")


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full backlog into a seeded lake and summarize all record outcomes by origin."""
    lake = seeded_lake(spark, data_dir, LEDGER, SALES, REJECTS)
    return backlog.load_records(
        lake, *read_tables(spark, data_dir, RAW_RECORDS, CATALOG)
    )
