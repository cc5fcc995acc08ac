"""Synthetic sales for testing loads, matching the volume and distribution in the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import samples
from tillhouse.plans.rehearsal import run_smoke_test
from tillhouse.queries.workspace import empty_lake
from tillhouse.schemas import BRANCHES, CATALOG, LEDGER
from tillhouse.sources.branch_files import write_sample_files
from tillhouse.sources.dataset import read_tables
from tillhouse.sources.scratch import new_scratch_path


def generate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate valid records for catalog products, matching ledger counts per origin and day."""
    ledger, catalog = read_tables(spark, data_dir, LEDGER, CATALOG)
    return samples.generate_sales(samples.file_specs_from_ledger(ledger), catalog)


def inject_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate sales where the last five records per file each fail a different rule."""
    return samples.with_invalid_records(generate_sales(spark, data_dir))


def inject_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate sales where the last two records per file duplicate the first two."""
    return samples.with_repeated_records(generate_sales(spark, data_dir))


def render_branch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the generated files to a scratch directory in the upload format, and list them."""
    files = write_sample_files(
        generate_sales(spark, data_dir), new_scratch_path(spark, "samples")
    )
    return files.drop("path")


def run_sample_scenarios(
    spark: SparkSession, data_dir: str, day: date = date(2026, 7, 23), records: int = 20
) -> DataFrame:
    """Load and resend each branch's valid, invalid and duplicate samples.

    Returns a summary of the rows stored for each sample.
    """
    branches, catalog = read_tables(spark, data_dir, BRANCHES, CATALOG)
    origins = branches.where(F.col("filial").rlike(r"^[A-Za-z0-9]+\z")).toDF("origem")
    samples_dir = new_scratch_path(spark, "samples")
    return run_smoke_test(
        empty_lake(spark), origins, catalog, samples_dir, day, records
    )
