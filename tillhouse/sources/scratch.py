"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a DataFrame there truncates its lineage, gives the optimizer accurate size statistics
and lets the result survive executor loss.
"""

import re
import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.sources.filesystem import Folder

# Writer options for outputs that don't need Hadoop's `_SUCCESS` marker to signal completion.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/tillhouse-{label}-{uuid4().hex}"


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an Observation that collects the named aggregates on write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *metric_cols), observation


class Scratch(Folder):
    """A temporary folder for one job's intermediate tables.

    It is deleted when its `with` block exits or, for results that outlive the call that created
    them, at application shutdown.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "scratch"))
        self.spark = spark
        self.create()
        self._fs.deleteOnExit(self._path())

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._path(), True)
        self._fs.cancelDeleteOnExit(self._path())

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as Parquet and read it back."""
        path = self.child(uuid4().hex)
        df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Stage the DataFrame and also return the named aggregates, computed in the same pass."""
        df, observation = observe_metrics(df, **metrics)
        return self.stage(df), observation.get
