"""Read and write landing folder files on the executors.

Spark's `binaryFile` source skips empty files and names that start with `_` or `.`, and lists the
tree in a single process. Every upload must be recorded in the ledger, so this module lists and
reads files in its own tasks.

Any file in the tree is treated as an upload, with its relative path as the object key and its
modification time as the upload time. Two layouts support arbitrary keys from multiple buckets:

- `write_objects` uses one path per object, `bucket~<bucket>/<percent-encoded key>`;
- `write_uploads` also retains overwritten versions by using one folder per upload,
  `<day>/upload~<put_at in microseconds>~<delivery_id>~<bucket>/<percent-encoded key>`.
"""

import errno
import os
import posixpath
from collections.abc import Iterator, Sequence
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tillhouse.functions.dates import utc_date
from tillhouse.functions.objects import form_decode
from tillhouse.schemas import OBJECT_ADDRESS
from tillhouse.sources.filesystem import drafting, task_filesystem

_ENCODED_PATH_PATTERN = (
    r"(?s)^(?:[^/]+/upload~(-?[0-9]{1,18})~(-?[0-9]{1,19})|bucket)~([^/]*)/(.+)\z"
)
_UNSAFE_KEY_PATTERN = r"(^|/)\.\.(/|\z)|\x00"
# Filesystems limit names to 255 bytes, so long keys are split across nested folders.
_LONG_NAME_PATTERN = "(.{200})(?=.)"
# List the top levels of the tree one at a time to distribute their subfolders across tasks.
_FAN_OUT_LEVELS = 2
_BATCH_BYTES = 32 * 1024 * 1024
_BATCH_NAMES = 10_000
_LISTING_SCHEMA = "location string, is_file boolean, modified bigint, size bigint"


def read_uploads(
    spark: SparkSession, folder: str, skip_suffixes: Sequence[str] = ()
) -> DataFrame:
    """Read all files under `folder` as `path`, `bucket_name`, `object_key`, `put_at` and `content`.

    `upload_id` is the `delivery_id` recorded by `write_uploads`, or null for other files. Files
    whose names end in one of `skip_suffixes` are flagged as `skipped`. Content is null for skipped
    files and for files deleted between listing and reading.
    """
    return read_listed(list_files(spark, folder), folder, skip_suffixes)


def read_listed(
    listing_df: DataFrame, folder: str, skip_suffixes: Sequence[str] = ()
) -> DataFrame:
    """Read a subset of the files returned by `list_files`, in the same way as `read_uploads`."""
    spark = listing_df.sparkSession
    filesystem, root = _require_folder(spark, folder)
    suffixes = F.lit(list(skip_suffixes)).cast("array<string>")
    is_skipped = F.exists(suffixes, lambda suffix: F.endswith("path", suffix))
    shuffled_df = listing_df.repartition(
        spark.sparkContext.defaultParallelism, "location"
    )
    df = shuffled_df.withColumn(
        "path", F.substr("location", F.lit(len(root) + 2))
    ).withColumns(
        {"skipped": is_skipped, "location": F.when(~is_skipped, F.col("location"))}
    )
    return _as_uploads(_with_file_content(df, filesystem), root)


def read_objects(keys_df: DataFrame, folder: str) -> DataFrame:
    """Read the current `content` for each distinct `bucket_name` and `object_key`.

    The folder's name is used as the bucket name, and no listing is performed. Keys are untrusted
    input, so those that could allow path traversal are dropped, as are keys with no matching file.
    """
    spark = keys_df.sparkSession
    filesystem, root = _require_folder(spark, folder)
    key = F.col("object_key")
    is_valid = (F.col("bucket_name") == posixpath.basename(root)) & ~key.rlike(
        _UNSAFE_KEY_PATTERN
    )
    valid_df = keys_df.where(is_valid).select(*OBJECT_ADDRESS).distinct()
    paths_df = valid_df.withColumn("location", F.concat(F.lit(f"{root}/"), key))
    files_df = paths_df.repartition(spark.sparkContext.defaultParallelism, "location")
    return (
        _with_file_content(files_df, filesystem)
        .where(F.isnotnull("content"))
        .drop("location")
    )


def write_uploads(df: DataFrame, folder: str) -> None:
    """Write each upload to a path encoding its key, timestamp and ID, skipping existing files."""
    version = F.concat_ws(
        "~",
        F.lit("upload"),
        F.unix_micros("put_at"),
        "delivery_id",
        F.url_encode("bucket_name"),
    )
    _write_files(
        df, folder, F.concat_ws("/", utc_date("put_at"), version), overwrite=False
    )


def write_objects(df: DataFrame, folder: str) -> None:
    """Write each object's `content` to the path for its bucket and key, overwriting if present."""
    bucket = F.concat(F.lit("bucket~"), F.url_encode("bucket_name"))
    _write_files(df, folder, bucket, overwrite=True)


def _write_files(
    df: DataFrame, folder: str, parent_dir: Column, overwrite: bool
) -> None:
    filesystem, root = task_filesystem(df.sparkSession, folder)
    # Append `~` (never in URL-encoded text) to names that could be empty, `..` or look in-progress.
    name = F.regexp_replace(F.url_encode("object_key"), r"(?<![^._])\z", "~")
    path = F.concat_ws(
        "/", parent_dir, F.regexp_replace(name, _LONG_NAME_PATTERN, "$1~/")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_created_dir = None
        for batch in batches:
            for relative_path, content in zip(batch["path"], batch["content"]):
                target_path = f"{root}/{relative_path}"
                if not overwrite and filesystem.get_file_info(target_path).is_file:
                    continue
                temp_path = new_temp_path()
                with filesystem.open_output_stream(temp_path, compression=None) as out:
                    out.write(content.as_buffer())
                if posixpath.dirname(target_path) != last_created_dir:
                    last_created_dir = posixpath.dirname(target_path)
                    filesystem.create_dir(last_created_dir)
                filesystem.move(temp_path, target_path)
            yield batch.select(["path"])

    files_df = df.select(path.alias("path"), "content").hint("rebalance", "path")
    with drafting(filesystem, root) as new_temp_path:
        files_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
            "append"
        ).save()


def _as_uploads(files_df: DataFrame, root: str) -> DataFrame:
    micros, upload_id, bucket, key = (
        F.when(
            F.rlike("path", F.lit(_ENCODED_PATH_PATTERN)),
            F.regexp_extract("path", _ENCODED_PATH_PATTERN, group),
        )
        for group in (1, 2, 3, 4)
    )
    put_at = F.coalesce(micros.try_cast("bigint"), F.expr("modified DIV 1000"))
    return files_df.select(
        "path",
        upload_id.try_cast("bigint").alias("upload_id"),
        F.coalesce(form_decode(bucket), F.lit(posixpath.basename(root))).alias(
            "bucket_name"
        ),
        F.coalesce(form_decode(F.translate(key, "/~", "")), "path").alias("object_key"),
        F.timestamp_micros(put_at).alias("put_at"),
        "skipped",
        "content",
    )


def _require_folder(
    spark: SparkSession, folder: str
) -> tuple[arrow_fs.FileSystem, str]:
    filesystem, root = task_filesystem(spark, folder)
    if filesystem.get_file_info(root).type != arrow_fs.FileType.Directory:
        raise FileNotFoundError(f"There is no landing folder at {folder}")
    return filesystem, root


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files under `folder` with their `location`, `modified` (nanoseconds) and `size`.

    Object store listings include times and sizes, but a mounted folder needs a stat call per file.
    Its top levels are therefore listed by name only, so the stat calls are distributed across all
    tasks even when the tree is flat.
    """
    filesystem, root = _require_folder(spark, folder)

    def to_record_batch(
        infos: list[arrow_fs.FileInfo], schema: pa.Schema
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [
                [info.path for info in infos],
                [info.is_file for info in infos],
                [info.mtime_ns or 0 for info in infos],
                [info.size or 0 for info in infos],
            ],
            schema=schema,
        )

    def scan_local_dir(location: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        with suppress(FileNotFoundError), os.scandir(location) as listing:
            valid = (
                entry
                for entry in listing
                if not entry.is_symlink() or os.path.exists(entry)
            )
            entries = (entry for entry in valid if entry.is_file() or entry.is_dir())
            while chunk := list(islice(entries, _BATCH_NAMES)):
                paths, is_file = [e.path for e in chunk], [e.is_file() for e in chunk]
                nulls = pa.nulls(len(chunk), pa.int64())
                yield pa.record_batch([paths, is_file, nulls, nulls], schema=schema)

    def make_lister(recursive: bool):
        is_local = isinstance(filesystem, arrow_fs.LocalFileSystem)

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                files = batch.filter(batch["is_file"])
                if is_local and recursive:
                    infos = filesystem.get_file_info(files["location"].to_pylist())
                    files = to_record_batch(
                        [info for info in infos if info.is_file], batch.schema
                    )
                yield files
                for location in (
                    batch["location"].filter(pc.invert(batch["is_file"])).to_pylist()
                ):
                    if is_local and not recursive:
                        yield from scan_local_dir(location, batch.schema)
                        continue
                    selector = arrow_fs.FileSelector(
                        location, allow_not_found=True, recursive=recursive
                    )
                    infos = filesystem.get_file_info(selector)
                    infos = [info for info in infos if info.is_file or not recursive]
                    yield to_record_batch(infos, batch.schema)

        return list_entries

    num_tasks = spark.sparkContext.defaultParallelism
    df = spark.range(0, 1, numPartitions=1).select(
        F.lit(root), F.lit(False), "id", "id"
    )
    df = df.toDF("location", "is_file", "modified", "size")
    for _ in range(_FAN_OUT_LEVELS):
        df = df.mapInArrow(make_lister(False), _LISTING_SCHEMA).repartition(
            num_tasks, "location"
        )
    return df.mapInArrow(make_lister(True), _LISTING_SCHEMA).drop("is_file")


def _with_file_content(
    files_df: DataFrame, filesystem: arrow_fs.FileSystem
) -> DataFrame:
    """Add a `content` column with the bytes of the file at `location`, or null if it is missing."""

    def read_file(path: str | None) -> bytes | None:
        if path is None:
            return None
        try:
            with filesystem.open_input_stream(path, compression=None) as stream:
                return stream.read()
        except OSError as error:
            if (
                error.errno == errno.ENAMETOOLONG
                or not filesystem.get_file_info(path).is_file
            ):
                return None
            raise

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["location"].to_pylist(), start=1):
                contents.append(read_file(path))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or end == batch.num_rows:
                    batch_slice = batch.slice(end - len(contents), len(contents))
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    schema = StructType([*files_df.schema, StructField("content", BinaryType())])
    return files_df.mapInArrow(read_partition, schema)
