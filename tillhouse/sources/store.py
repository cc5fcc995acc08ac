"""Parquet table store with atomic multi-table commits.

Plain Parquet has no transactions, so every write goes to its own folder and stays invisible until
a versioned snapshot file references it. One snapshot can publish several tables at once, a crash
leaves only unreferenced folders behind, and nothing is ever overwritten or deleted.

A write may be partitioned into numbered buckets, so readers can prune the ones they don't need.
"""

import copy
import json
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import Table
from tillhouse.session import run_concurrently
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.scratch import NO_SUCCESS_MARKER_OPTIONS

SMALL_PART_BYTES = 4 * 1024**3
BUCKET_COLUMN = "bucket"
# Managed file paths are recorded starting at the part folder, so the store can be relocated.
_PART_PATH_PREFIX_PATTERN = r"^.*/(?=[0-9]{10}-[0-9a-f]{12}(-buckets)?/)"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was published, so the job is safe to retry."""


@dataclass(frozen=True)
class Part:
    """One data folder of a table, with the metadata (`marks`) to record when it is committed."""

    table: Table
    folder: str
    marks: Mapping[str, Any] = field(default_factory=dict)

    @property
    def adopted(self) -> bool:
        """Whether the folder is external to the store and referenced by its full URI."""
        return ":" in self.folder

    @property
    def bucketed(self) -> bool:
        return not self.adopted and self.folder.endswith("-buckets")


class TableStore:
    """The tables under one root, as of the snapshot last read or written by this instance.

    A snapshot also holds `marks`: small metadata values, such as a stream's last batch ID, that
    must be committed atomically with the data. A store supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, tables: Iterable[Table] = ()):
        self.spark = spark
        self.root = Folder(spark, root)
        self.version = 0
        self._declared = {
            table.name: {"columns": table.columns, "folders": []} for table in tables
        }
        self._tables: dict[str, dict[str, Any]] = dict(self._declared)
        self.marks: dict[str, Any] = {}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest snapshot."""
        latest, step = self.version, 1
        while step:
            if self.root.exists(_snapshot_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        if latest > self.version:
            snapshot = json.loads(self.root.read_text(_snapshot_path(latest)))
            self._tables = self._declared | snapshot["tables"]
            self.version, self.marks = latest, snapshot["marks"]

    def tables(self) -> list[Table]:
        return [Table(name, entry["columns"]) for name, entry in self._tables.items()]

    def parts(self, table: Table) -> list[Part]:
        """Return the table's committed parts, oldest first."""
        folders = self._tables.get(table.name, {}).get("folders", [])
        return [Part(table, folder) for folder in folders]

    def small_parts(self, table: Table) -> list[Part]:
        """Return the small parts to compact, if there are at least two. Excludes external parts."""
        managed = (part for part in self.parts(table) if not part.adopted)
        small = [
            p
            for p in managed
            if Folder(self.spark, self.path(p)).size() < SMALL_PART_BYTES
        ]
        return small if len(small) > 1 else []

    def read(
        self,
        table: Table | str,
        parts: Sequence[Part] | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table's committed rows, or the given parts, isolated from later commits.

        If `buckets` is given, all other buckets are pruned. Unbucketed parts are read in full.
        """
        if isinstance(table, str):
            table = Table(table, self._tables[table]["columns"])
        return self._scan(table, self.parts(table) if parts is None else parts, buckets)

    def read_with_files(
        self, table: Table, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table with a `data_file` column. Filtering on that column prunes files."""
        return self._scan(
            table, self.parts(table), buckets, data_file=_relative_file_path()
        )

    def _scan(
        self,
        table: Table,
        parts: Sequence[Part],
        buckets: Collection[int] | None,
        **extra_cols: Column,
    ) -> DataFrame:
        retired_files = self.marks.get(_retired_files_key(table))

        def read_paths(paths: list[str], managed: bool) -> DataFrame:
            df = self.spark.read.schema(table.ddl).parquet(
                *paths, recursiveFileLookup=managed
            )
            df = (
                df.where(~_relative_file_path().isin(retired_files))
                if retired_files
                else df
            )
            return df.withColumns(extra_cols) if extra_cols else df

        dfs = [
            read_paths([part.folder], managed=False) for part in parts if part.adopted
        ]
        if paths := [
            path for p in parts if not p.adopted for path in self._paths(p, buckets)
        ]:
            dfs.append(read_paths(paths, managed=True))
        if dfs:
            return reduce(DataFrame.unionByName, dfs)
        # limit(0) lets the optimizer detect an empty relation and eliminate joins with it.
        columns = {**table.columns, **dict.fromkeys(extra_cols, "string")}
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
        )
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def _paths(self, part: Part, buckets: Collection[int] | None) -> list[str]:
        if buckets is None or not part.bucketed:
            return [self.path(part)]
        bucket_ids = ",".join(map(str, buckets))
        return Folder(self.spark, self.path(part)).matching(
            f"{BUCKET_COLUMN}={{{bucket_ids}}}"
        )

    def data_files(
        self, table: Table, buckets: Collection[int] | None = None
    ) -> list[str]:
        """List the active data files in the table's managed parts, optionally by bucket."""
        managed_parts = [part for part in self.parts(table) if not part.adopted]
        return self._files_of(table, managed_parts, buckets)

    def _files_of(
        self,
        table: Table,
        parts: Sequence[Part],
        buckets: Collection[int] | None = None,
    ) -> list[str]:
        uris = self._scan(table, parts, buckets).inputFiles()
        files = {re.sub(_PART_PATH_PREFIX_PATTERN, "", uri) for uri in uris}
        return sorted(files.difference(self.marks.get(_retired_files_key(table), ())))

    def retiring(self, table: Table, files: Iterable[str]) -> dict[str, list[str]]:
        """Return the marks that, once committed, logically delete the given files from a table."""
        return {
            _retired_files_key(table): sorted(
                {*self.marks.get(_retired_files_key(table), ()), *files}
            )
        }

    def path(self, part: Part) -> str:
        return part.folder if part.adopted else self.root.child(part.folder)

    def write(self, table: Table, df: DataFrame, bucketed: bool = False) -> Part:
        """Write an uncommitted part, partitioned by `BUCKET_COLUMN` if `bucketed` is set."""
        name = f"{self.version + 1:010d}-{uuid4().hex[:12]}{'-buckets' * bucketed}"
        part = Part(table, f"{table.name}/{name}")
        partition_cols = {BUCKET_COLUMN: "bigint"} if bucketed else {}
        conformed_df = Table(table.name, table.columns | partition_cols).conform(df)
        conformed_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            list(partition_cols)
        ).parquet(self.path(part))
        return part

    def write_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> list[Part]:
        """Write an uncommitted part for each table concurrently."""
        writes = (partial(self.write, table, df) for table, df in dfs_by_table.items())
        return run_concurrently(self.spark, *writes)

    def commit(
        self,
        append: Sequence[Part] = (),
        replace: Sequence[Part] = (),
        retire: Sequence[Part] = (),
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically append parts, replace table contents, retire parts and update marks."""
        tables = copy.deepcopy(self._tables)
        new_marks = {**self.marks, **(marks or {})}
        for part in retire:
            tables[part.table.name]["folders"].remove(part.folder)
            if retired_files := new_marks.get(
                mark_key := _retired_files_key(part.table)
            ):
                part_name = part.folder.rpartition("/")[2]
                new_marks[mark_key] = [
                    f for f in retired_files if not f.startswith(f"{part_name}/")
                ]
        for part in replace:
            tables.pop(part.table.name, None)
        for part in (*replace, *append):
            folders = [*tables.get(part.table.name, {}).get("folders", []), part.folder]
            tables[part.table.name] = {
                "columns": part.table.columns,
                "folders": folders,
            }
            new_marks.update(part.marks)

        tmp_path = f"_snapshots/draft-{uuid4().hex}"
        self.root.write_text(
            tmp_path, json.dumps({"tables": tables, "marks": new_marks}, indent=1)
        )
        try:
            self.root.move(tmp_path, _snapshot_path(self.version + 1))
        except FileExistsError as error:
            self.refresh()
            raise ConcurrentWriteError(
                f"{self.root.uri} has changed since it was read"
            ) from error
        self.version, self._tables, self.marks = self.version + 1, tables, new_marks

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with `df` and read back the committed result."""
        self.commit(replace=[self.write(Table.like(name, df), df)])
        return self.read(name)

    def register_views(self) -> None:
        """Register every table as a temporary view, all as of the same snapshot."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)


def _snapshot_path(version: int) -> str:
    return f"_snapshots/{version:010d}.json"


def _relative_file_path() -> Column:
    return F.regexp_replace("_metadata.file_path", _PART_PATH_PREFIX_PATTERN, "")


def _retired_files_key(table: Table) -> str:
    return f"retired_files:{table.name}"
