"""Bronze archive: raw bytes of each distinct file, partitioned by processing date and origin."""

import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.objects import to_safe_filename
from tillhouse.schemas import ARCHIVE
from tillhouse.session import default_settings
from tillhouse.sources.filesystem import Folder

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SMALL_BATCH_BYTES = 64 * 1024 * 1024
_FOLDER_COLUMNS = "ingest_date date, origin string"


class Archive:
    """An append-only Parquet table with one row per file.

    It can be read without a snapshot, so a lake can be rebuilt from this folder alone. Packing
    uploads into Parquet avoids the small files problem of storing billions of separate objects.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def read(self) -> DataFrame:
        """Read the archived files. Filtering on `ingest_date` prunes partitions."""
        schema = f"{ARCHIVE.ddl}, {_FOLDER_COLUMNS}"
        if not self.folder.exists():
            return self.spark.createDataFrame([], schema).limit(0)
        # By default, partition discovery launches one task per folder.
        cores = str(self.spark.sparkContext.defaultParallelism)
        with default_settings(self.spark, {_LISTING_TASKS: cores}):
            return self.spark.read.schema(schema).parquet(self.folder.uri)

    def read_origin(self, origin: str) -> DataFrame:
        """Read only the given origin's partitions, sanitizing its name as on write."""
        return self.read().where(F.col("origin") == to_safe_filename(F.lit(origin)))

    def append(
        self, df: DataFrame, processing_date: date, max_bytes: int | None = None
    ) -> None:
        """Append files not yet archived. `max_bytes` is an optional bound on their total size.

        Rebalancing writes each origin to a few large Parquet files and splits a skewed origin
        across tasks. Small batches are dominated by file open overhead, so they use all cores.
        """
        if max_bytes is not None and max_bytes <= _SMALL_BATCH_BYTES:
            df = df.repartition(self.spark.sparkContext.defaultParallelism, "origem")
        else:
            df = df.hint("rebalance", "origem")
        self.append_gathered(df, processing_date)

    def append_gathered(self, df: DataFrame, processing_date: date) -> None:
        """Append without a shuffle. Each input partition should contain only a few origins."""
        partitions = {
            "ingest_date": F.lit(processing_date),
            "origin": to_safe_filename("origem"),
        }
        out_df = ARCHIVE.conform(df).withColumns(partitions)
        # With the default attempt ID, Hadoop would also commit leftover output from a killed job.
        writer = out_df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").partitionBy(*partitions).parquet(self.folder.uri)
