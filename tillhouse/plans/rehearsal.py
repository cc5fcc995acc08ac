"""Smoke tests that load synthetic files to verify a new installation or catalog."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import audits, reports, samples
from tillhouse.plans.ingest import load_folder
from tillhouse.schemas import LEDGER, REJECTS, SALES
from tillhouse.sources.branch_files import write_sample_files
from tillhouse.sources.lake import Lake

# Maps file sequence to scenario for every branch. The FALHA marker in a file name has no effect.
SMOKE_TEST_SCENARIOS = {
    "001": "valid",
    "002": "invalid",
    "003": "repeated",
    "FALHA_001": "valid",
}


class SmokeTestError(RuntimeError):
    """Raised when a lake contains a duplicate file or sale after the same files are reloaded."""


def generate_files(
    origins: DataFrame,
    catalog: DataFrame,
    folder: str,
    day: date,
    scenarios: Mapping[str, str],
    num_records: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Write a file for each `origem` and each sequence in `scenarios`, and list the files.

    The output is deterministic, so rerunning with the same arguments adds nothing.
    """

    def generate_records(sequence: str, scenario: str) -> DataFrame:
        file_cols = {
            "batch_date": F.lit(day),
            "sequence": F.lit(sequence),
            "records": F.lit(num_records),
        }
        file_specs = origins.select("origem").distinct().withColumns(file_cols)
        return samples.SCENARIOS[scenario](
            samples.generate_sales(file_specs, catalog, seed)
        )

    all_records = reduce(
        DataFrame.unionByName, (generate_records(*item) for item in scenarios.items())
    )
    return write_sample_files(all_records, folder)


def run_smoke_test(
    lake: Lake,
    origins: DataFrame,
    catalog: DataFrame,
    folder: str,
    day: date,
    num_records: int = 20,
) -> DataFrame:
    """Generate and load each origin's `SMOKE_TEST_SCENARIOS` files twice to check idempotency.

    Returns each file with its status in both loads, its stored row counts, and its number of
    distinct reject `reasons`.
    """
    for _ in range(2):
        generate_files(origins, catalog, folder, day, SMOKE_TEST_SCENARIOS, num_records)
    first_load, second_load = (
        load_folder(lake, folder, catalog).select(
            F.col("object_key").alias("file_name"),
            "file_id",
            F.col("status").alias(status_col),
        )
        for status_col in ("first_status", "second_status")
    )
    sales = lake.read(SALES)
    rejects = lake.read(REJECTS)
    for duplicates in (
        audits.duplicate_files(lake.read(LEDGER)),
        audits.duplicate_sales(sales),
    ):
        if duplicate := duplicates.first():
            raise SmokeTestError(f"Stored more than once: {duplicate.asDict()}")

    files = first_load.join(second_load.drop("file_id"), "file_name")
    reason_counts = rejects.groupBy("file_id").agg(
        F.count_distinct("motivo").alias("reasons")
    )
    report = reports.with_stored_rows(files, sales, rejects).join(
        reason_counts, "file_id", "left"
    )
    return report.fillna(0, ["reasons"]).drop("file_id")
