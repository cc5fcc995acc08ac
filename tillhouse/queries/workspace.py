"""Scratch lakes and table stores for queries that write data."""

from pyspark.sql import SparkSession

from tillhouse.schemas import Table
from tillhouse.sources.dataset import table_path
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.store import TableStore


def empty_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, new_scratch_path(spark, "tables"))


def empty_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_scratch_path(spark, "lake"))


def seeded_lake(spark: SparkSession, data_dir: str, *tables: Table) -> Lake:
    """Create a scratch lake seeded with the given tables from the data directory."""
    return empty_lake(spark).adopt(
        {table: table_path(data_dir, table) for table in tables}
    )
