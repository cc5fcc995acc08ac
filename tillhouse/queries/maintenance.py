"""Queries that correct and export the stored sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import maintenance
from tillhouse.queries.workspace import seeded_lake
from tillhouse.schemas import (
    CATALOG,
    LEDGER,
    RAW_RECORDS,
    RECORD_KEY,
    REJECTS,
    SALE_KEY,
    SALES,
)
from tillhouse.sources.branch_files import export_sales
from tillhouse.sources.dataset import read_table, read_tables
from tillhouse.sources.scratch import new_scratch_path


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry records that failed the product check and load those matching the current catalog."""
    lake = seeded_lake(spark, data_dir, LEDGER, SALES, REJECTS)
    outcomes = maintenance.reprocess_quarantine(
        lake, read_table(spark, data_dir, CATALOG)
    )
    is_recovered = F.col("outcome") == "recovered"
    sale_columns = (
        F.when(is_recovered, F.col(c)).alias(c) for c in (*SALE_KEY, "valor_total")
    )
    return outcomes.select("id", "outcome", *sale_columns)


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog's latest version of each sale into Silver and return the changes."""
    records, catalog = read_tables(spark, data_dir, RAW_RECORDS, CATALOG)
    changes = maintenance.apply_corrections(
        seeded_lake(spark, data_dir, SALES), records, catalog
    )
    return changes.select(
        *SALE_KEY, "action", *RECORD_KEY, "valor_total", "revenue_change"
    )


def repair_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove orphaned, invalid and duplicate sales from Silver and return each with its reason."""
    removed_sales = maintenance.repair_silver(
        seeded_lake(spark, data_dir, LEDGER, SALES)
    )
    return removed_sales.select("venda_sk", "reason", "kept_venda_sk", "valor_total")


def export_branch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored sales as one CSV file per origin and day, and list the files."""
    sales = read_table(spark, data_dir, SALES)
    return export_sales(sales, new_scratch_path(spark, "export")).drop("path")
