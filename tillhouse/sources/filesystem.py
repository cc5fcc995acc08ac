"""Filesystem operations not provided by Spark's readers and writers."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Hadoop's suffix for a file that is still being copied.
IN_PROGRESS_SUFFIX = "._COPYING_"


class Folder:
    """A folder accessed via Hadoop FileSystem, with the same schemes and credentials as Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(location).toString().rstrip("/")

    def child(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def _path(self, name: str = ""):
        return self._hadoop_path(self.child(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._path(name))

    def size(self) -> int:
        return self._fs.getContentSummary(self._path()).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the URIs of entries whose names match a Hadoop glob pattern."""
        statuses = self._fs.listStatus(self._path(), self._hadoop.GlobFilter(pattern))
        return [self.child(status.getPath().getName()) for status in statuses]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(self.child(new_name))


def task_filesystem(spark: SparkSession, path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return a PyArrow filesystem for use in Python tasks, and the folder's path within it."""
    scheme, _, location = Folder(spark, path).uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), location
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{location}"
    )


@contextmanager
def drafting(filesystem: arrow_fs.FileSystem, root: str) -> Iterator[Callable[[], str]]:
    """Yield a factory for temporary paths under `root`, where tasks stage files before commit.

    The staging folder is deleted on exit, along with any files left by failed tasks.
    """
    staging_dir = f"{root}/{uuid4().hex}{IN_PROGRESS_SUFFIX}"
    filesystem.create_dir(staging_dir)
    try:
        yield lambda: f"{staging_dir}/{uuid4().hex}{IN_PROGRESS_SUFFIX}"
    finally:
        filesystem.delete_dir(staging_dir)
