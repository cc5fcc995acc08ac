"""The sales lake: ledger, archive, Silver, quarantine and Gold tables under one root.

Large Silver parts are bucketed by origin and large ledger parts by content hash, with each bucket
split into files covering narrow key ranges. A load reads only the buckets its own rows hash to.
Small parts remain a few unbucketed files until compaction merges them into a large part, because
scanning those files is faster than listing buckets.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import (
    ARCHIVE,
    ARRIVAL,
    EVENTS,
    GOLD_TABLES,
    LANDED_FILES,
    LEDGER,
    OUTCOMES,
    RECORD_KEY,
    REJECTS,
    SALE_KEY,
    SALES,
    FileStatus,
    Table,
)
from tillhouse.session import task_count
from tillhouse.sources.archive import Archive
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.scratch import observe_metrics
from tillhouse.sources.store import BUCKET_COLUMN, Part, TableStore

MAX_PLAIN_ROWS = 1_000_000
TARGET_FILE_BYTES = 256 * 1024 * 1024
# Sorting needs many times the rows' on-disk size, so tasks are also capped by row count.
MAX_SORTED_ROWS = 1_000_000


@dataclass(frozen=True)
class Layout:
    """A table's physical layout for lookups: sort columns and an optional SQL bucket expression."""

    order: Sequence[str]
    bucket: str | None = None


LAYOUTS = {
    LEDGER: Layout(["sha256", "file_id"], "pmod(xxhash64(sha256), 256)"),
    SALES: Layout(SALE_KEY, "pmod(xxhash64(origem), 4096)"),
    REJECTS: Layout(RECORD_KEY),
    OUTCOMES: Layout(ARRIVAL),
    EVENTS: Layout(["received_at", "notification_id"]),
    LANDED_FILES: Layout(["location"]),
}
_ROW_IDS = {SALES.name: "venda_sk", REJECTS.name: "id"}
_COMPLETED_LEDGER_PARTS = "settled_ledger_parts"
_ARCHIVE_LOCATION = "archive"


class Lake(TableStore):
    """The sales lake at `root`. The first commit creates its tables and their schemas.

    Completed ledger rows are immutable, so a ledger update rewrites only the few unfinished rows.
    Parts written before the update become "base" parts, from which only completed rows are read.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, (LEDGER, SALES, REJECTS, OUTCOMES, *GOLD_TABLES))

    @property
    def archive(self) -> Archive:
        return Archive(
            self.spark, self.marks.get(_ARCHIVE_LOCATION, self.root.child(ARCHIVE.name))
        )

    def use_archive(self, archive: Archive) -> None:
        """Configure the lake to store its raw files in an external archive."""
        self.commit(marks={_ARCHIVE_LOCATION: archive.folder.uri})

    def adopt(self, paths: Mapping[Table, str]) -> "Lake":
        """Register existing Parquet data as external parts, without copying or modifying it."""
        parts = [
            Part(table, Folder(self.spark, path).uri) for table, path in paths.items()
        ]
        for part in parts:
            if self.parts(part.table):
                raise ValueError(f"{part.table.name} already has rows")
        self.commit(append=parts)
        return self

    def read(
        self,
        table: Table | str,
        parts: Sequence[Part] | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        name = table if isinstance(table, str) else table.name
        num_base_parts = self.marks.get(_COMPLETED_LEDGER_PARTS, 0)
        if name != LEDGER.name or parts is not None or not num_base_parts:
            return super().read(table, parts, buckets)
        parts = self.parts(LEDGER)
        return self._ledger_rows(
            parts[:num_base_parts], parts[num_base_parts:], buckets
        )

    def read_near(self, table: Table, batch_df: DataFrame) -> DataFrame:
        """Read Silver or the ledger, pruning buckets that no row in the batch hashes to."""
        return self.read(table, buckets=self.buckets_of(table, batch_df))

    def buckets_of(self, table: Table, batch_df: DataFrame) -> list[int] | None:
        """Return the batch's distinct bucket IDs, or None if the table has no bucketed parts."""
        if not any(part.bucketed for part in self.parts(table)):
            return None
        return [bucket for (bucket,) in _distinct_buckets(table, batch_df).collect()]

    def _ledger_rows(
        self,
        base: Sequence[Part],
        current: Sequence[Part],
        buckets: Collection[int] | None,
    ) -> DataFrame:
        is_completed = F.col("status") == FileStatus.COMPLETED
        completed_df = super().read(LEDGER, base, buckets).where(is_completed)
        return completed_df.unionByName(super().read(LEDGER, current, buckets))

    def unfinished_ledger(self) -> DataFrame:
        """Return the ledger rows that are not completed and can still be updated."""
        current = self.parts(LEDGER)[self.marks.get(_COMPLETED_LEDGER_PARTS, 0) :]
        return self.read(LEDGER, current).where(F.col("status") != FileStatus.COMPLETED)

    def write_laid_out(self, table: Table, df: DataFrame, max_rows: int) -> Part:
        """Write an uncommitted part in the table's layout. `df` has at most `max_rows` rows."""
        return self.write(
            table, _apply_layout(table, df, max_rows), _should_bucket(table, max_rows)
        )

    def write_ledger_update(self, df: DataFrame, max_rows: int = 0) -> Part:
        """Write the new state of all `unfinished_ledger` rows and return the part to append."""
        part = self.write_laid_out(LEDGER, df, max_rows)
        return replace(part, marks={_COMPLETED_LEDGER_PARTS: len(self.parts(LEDGER))})

    def write_merged(
        self, table: Table, max_file_bytes: int, include_external: bool
    ) -> tuple[list[Part], list[Part]]:
        """Compact a table's small parts into one, with files of up to roughly `max_file_bytes`.

        Returns the old and new parts. Also merges the ledger's current (non-base) parts and, if
        `include_external` is set, external parts. Unless external data is included, the output is
        bucketed only if that does not increase the file count.
        """
        old_parts, parts, marks = self.small_parts(table), self.parts(table), {}
        old_parts += [part for part in parts if include_external and part.adopted]
        if not old_parts:
            return [], []
        if table is LEDGER:
            current = parts[self.marks.get(_COMPLETED_LEDGER_PARTS, 0) :]
            base = [part for part in old_parts if part not in current]
            df, old_parts = self._ledger_rows(base, current, None), [*base, *current]
            marks = {_COMPLETED_LEDGER_PARTS: len(parts) - len(old_parts)}
        else:
            df = self.read(table, old_parts)
        total_bytes = sum(
            Folder(self.spark, self.path(part)).size() for part in old_parts
        )
        row_count = df.count()
        file_count = len(self._files_of(table, old_parts))
        has_external = any(part.adopted for part in old_parts)
        max_files = math.inf if has_external else file_count
        num_sort_tasks = min(math.ceil(row_count / MAX_SORTED_ROWS), max_files)
        num_ranges = max(math.ceil(total_bytes / max_file_bytes), num_sort_tasks, 1)
        # Each range partition boundary may split a bucket across two files.
        bucketed = _should_bucket(table, row_count) and (
            has_external
            or _distinct_buckets(table, df).count() + num_ranges - 1 <= file_count
        )
        part = self.write(
            table, _partition_and_sort(table, df, bucketed, num_ranges), bucketed
        )
        return old_parts, [replace(part, marks=marks)]

    def write_numbered(self, table: Table, df: DataFrame, max_rows: int = 0) -> Part:
        """Write new sales or rejects, assigning surrogate keys the table has never used.

        Each task assigns IDs in sort key order from its own range, so no coordination is needed
        and a retried task produces the same IDs.
        """
        id_col, (first_id, last_id) = _ROW_IDS[table.name], self._free_ids(table)
        new_id = F.monotonically_increasing_id() + first_id
        keyed_df = _apply_layout(table, df, max_rows).withColumn(id_col, new_id)
        keyed_df, observation = observe_metrics(keyed_df, highest=F.max(id_col))
        part = self.write(table, keyed_df, _should_bucket(table, max_rows))
        max_assigned_id = observation.get["highest"] or first_id - 1
        if max_assigned_id > last_id:
            raise OverflowError(f"{table.name} has no free range of ids left")
        return replace(part, marks={_id_mark(table): [max_assigned_id + 1, last_id]})

    def id_marks(self, table: Table) -> dict[str, list[int]]:
        """Return commit metadata that prevents reusing the IDs of rows about to be deleted."""
        return {_id_mark(table): self._free_ids(table)}

    def _free_ids(self, table: Table) -> list[int]:
        """Return the first and last free ID, computed once as the largest gap in external IDs."""
        if _id_mark(table) in self.marks:
            return self.marks[_id_mark(table)]
        used_ranges = []
        if self.parts(table):
            id_col = F.col(_ROW_IDS[table.name])
            by_top_byte = (
                self.read(table).where(id_col > 0).groupBy(F.shiftright(id_col, 56))
            )
            used_ranges = [
                r[1:] for r in by_top_byte.agg(F.min(id_col), F.max(id_col)).collect()
            ]
        id_ranges = [(0, 0), *sorted(used_ranges), (2**63, 2**63)]
        gaps = [[lower[1] + 1, upper[0] - 1] for lower, upper in pairwise(id_ranges)]
        return max(gaps, key=lambda gap: gap[1] - gap[0])


def _should_bucket(table: Table, row_count: int) -> bool:
    return LAYOUTS[table].bucket is not None and row_count > MAX_PLAIN_ROWS


def _distinct_buckets(table: Table, df: DataFrame) -> DataFrame:
    return df.selectExpr(LAYOUTS[table].bucket).distinct()


def _apply_layout(table: Table, df: DataFrame, row_count: int) -> DataFrame:
    """Sort a new part's rows according to the table's layout. Only large parts are shuffled."""
    if not _should_bucket(table, row_count):
        return _partition_and_sort(table, df, False)
    return _partition_and_sort(
        table, df, True, task_count(df.sparkSession, row_count, 1, MAX_SORTED_ROWS)
    )


def _partition_and_sort(
    table: Table, df: DataFrame, bucketed: bool, num_ranges: int = 0
) -> DataFrame:
    """Sort each partition by the table's layout, range-partitioning first if `num_ranges` > 0."""
    sort_cols = LAYOUTS[table].order
    if bucketed:
        df = df.withColumn(BUCKET_COLUMN, F.expr(LAYOUTS[table].bucket))
        sort_cols = [BUCKET_COLUMN, *sort_cols]
    if num_ranges:
        df = df.repartitionByRange(num_ranges, *sort_cols)
    return df.sortWithinPartitions(*sort_cols)


def _id_mark(table: Table) -> str:
    return f"free_ids:{table.name}"
