"""Read input tables stored as `<name>.parquet` in a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.catalog import prepare_catalog
from tillhouse.schemas import CATALOG, Table
from tillhouse.sources.filesystem import Folder

# Below this size, processing a table in one task is faster than repartitioning it.
_MIN_REPARTITION_BYTES = 512 * 1024
# At or above this many bytes per core, the input splits already provide enough parallelism.
_BYTES_PER_CORE = 32 * 1024 * 1024


def table_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from Parquet footers.

    A catalog larger than the auto-broadcast threshold is passed through `prepare_catalog`.
    """
    path = table_path(data_dir, table)
    df = spark.read.schema(table.ddl).parquet(path)
    if table is CATALOG:
        threshold = (
            spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
        )
        return prepare_catalog(df) if Folder(spark, path).size() > threshold else df
    return df


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_repartitioned(
    spark: SparkSession, data_dir: str, table: Table, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Read a table for parsing, repartitioning it if the scan would leave cores idle.

    Text compresses so well that one input split can take minutes to parse. Large tables have enough
    splits and are not shuffled. Passing a unique key as `key_cols` makes the shuffle cheaper.
    """
    df = read_table(spark, data_dir, table)
    cores = spark.sparkContext.defaultParallelism
    size_bytes = Folder(spark, table_path(data_dir, table)).size()
    if _MIN_REPARTITION_BYTES < size_bytes < cores * _BYTES_PER_CORE:
        return df.repartition(cores, *key_cols)
    return df
