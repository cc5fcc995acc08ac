"""Write sales in the branch upload CSV format, with byte-for-byte deterministic output."""

import hashlib
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import csv_line
from tillhouse.functions.objects import sales_file_name, to_safe_filename
from tillhouse.schemas import CSV_HEADER, SALE_FIELDS
from tillhouse.sources.filesystem import drafting, task_filesystem
from tillhouse.sources.scratch import Scratch


def export_sales(sales_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one file per origin and sale date, sorted by `venda_sk`, in a subfolder per date."""
    name = sales_file_name("origem", F.col("data_venda"), F.lit("001"))
    path = F.concat_ws("/", "data_venda", to_safe_filename(name))
    files_df = write_csv_files(
        sales_df, output_dir, ["origem", "data_venda"], "venda_sk", path
    )
    return files_df.select(
        "origem", "data_venda", name.alias("file_name"), *files_df.columns[2:]
    )


def write_sample_files(generated_df: DataFrame, output_dir: str) -> DataFrame:
    """Write generated records as one file per `file_name`, directly under `output_dir`."""
    path = to_safe_filename("file_name")
    return write_csv_files(
        generated_df, output_dir, ["file_name"], "linha_origem", path
    )


def write_csv_files(
    df: DataFrame, output_dir: str, file_key: Sequence[str], order: str, path: Column
) -> DataFrame:
    """Write one file per `file_key` and return its `path`, `records`, `size_bytes` and `sha256`.

    Sorting and formatting are range-partitioned, so even one huge file uses the whole cluster. The
    task that writes a file only streams preformatted chunks, with one batch in memory at a time.
    Each file is written atomically, and existing files are never overwritten with other content.
    """
    required_cols = dict.fromkeys([*file_key, order, *SALE_FIELDS])
    sorted_df = df.select(*required_cols).orderBy(*file_key, order)
    line = csv_line(F.col(field) for field in SALE_FIELDS).cast("binary").alias("line")
    lines_df = sorted_df.select(
        *file_key, F.col(order).cast("bigint").alias("place"), line
    )
    chunks_df = _join_lines(lines_df, list(file_key))
    partitioned_df = chunks_df.repartition(*file_key).sortWithinPartitions(
        *file_key, "place"
    )
    return _write_files(
        partitioned_df.withColumn("path", path), [*file_key, "path"], output_dir
    )


def _join_lines(lines_df: DataFrame, file_key: list[str]) -> DataFrame:
    """Concatenate the sorted lines in each Arrow batch into one chunk per file."""

    def concat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(file_key, use_threads=False)
            aggregated = grouped.aggregate(
                [("place", "min"), ("line", "count"), ("line", "list")]
            )
            chunks = {
                **{name: aggregated[name] for name in file_key},
                "place": aggregated["place_min"],
                "records": aggregated["line_count"],
                "chunk": pc.binary_join(aggregated["line_list"], b""),
            }
            yield from pa.table(chunks).to_batches()

    key_ddl = lines_df.select(*file_key).schema.toDDL()
    return lines_df.mapInArrow(
        concat, f"{key_ddl}, place bigint, records bigint, chunk binary"
    )


def _write_files(
    chunks_df: DataFrame, key_cols: list[str], output_dir: str
) -> DataFrame:
    """Stream consecutive chunks with the same `path` to that file and return per-file metadata."""
    filesystem, root = task_filesystem(chunks_df.sparkSession, output_dir)

    def commit_file(temp_path: str, target_path: str, sha256: str) -> None:
        if not filesystem.get_file_info(target_path).is_file:
            filesystem.move(temp_path, target_path)
            return
        filesystem.delete_file(temp_path)
        with filesystem.open_input_stream(target_path, compression=None) as existing:
            if hashlib.file_digest(existing, "sha256").hexdigest() != sha256:
                raise FileExistsError(f"{target_path} already holds other sales")

    def write_file(target_path: str, rows: Iterable[dict]) -> dict:
        temp_path = new_temp_path()
        header = CSV_HEADER.encode()
        filesystem.create_dir(posixpath.dirname(target_path))
        with filesystem.open_output_stream(temp_path, compression=None) as out:
            record_count, size, digest = 0, out.write(header), hashlib.sha256(header)
            for row in rows:
                record_count += row["records"]
                size += out.write(row["chunk"])
                digest.update(row["chunk"])
        commit_file(temp_path, target_path, digest.hexdigest())
        return {
            "records": record_count,
            "size_bytes": size,
            "sha256": digest.hexdigest(),
        }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def get_file_key(row: dict) -> dict:
            return {name: row[name] for name in key_cols}

        groups = groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches), get_file_key
        )
        if metadata := [
            key | write_file(f"{root}/{key['path']}", rows) for key, rows in groups
        ]:
            yield pa.RecordBatch.from_pylist(metadata)

    key_ddl = chunks_df.select(*key_cols).schema.toDDL()
    schema = f"{key_ddl}, records bigint, size_bytes bigint, sha256 string"
    with drafting(filesystem, root) as new_temp_path:
        return Scratch(chunks_df.sparkSession).stage(
            chunks_df.mapInArrow(write_partition, schema)
        )
