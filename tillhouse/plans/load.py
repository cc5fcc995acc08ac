"""Batch file loading: register, archive, validate, store, publish.

The result is equivalent to loading the files one by one in arrival order. A load commits twice,
and can be safely rerun from the start after an interruption at any point:

1. new files are registered in the ledger as 'processando';
2. sales, rejects, counters, outcomes and Gold become visible atomically.

Content hashes determine what to load. The plan also assigns the files, ordered by origin, to
partitions of equal byte size (the `lane` column). A single shuffle moves the file contents to
those partitions, where they are both archived and parsed.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal
from enum import Enum, auto
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.money import average_ticket, null_to_zero, revenue
from tillhouse.functions.objects import bronze_uri
from tillhouse.operators import ledger, records, silver, validation
from tillhouse.operators.deliveries import Deliveries
from tillhouse.operators.keyed import anti_join, coalesce_if_small, prefilter_history
from tillhouse.operators.ledger import Action
from tillhouse.operators.running import sum_preceding
from tillhouse.plans.gold import GoldUpdate
from tillhouse.plans.maintenance import compact
from tillhouse.plans.run import Run
from tillhouse.plans.written_rows import WrittenRows
from tillhouse.schemas import (
    ARCHIVE,
    ARRIVAL,
    COUNTERS,
    EXACT_SUM,
    LEDGER,
    OUTCOMES,
    RECORD_KEY,
    REJECTS,
    SALES,
    Outcome,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import MAX_PLAIN_ROWS, TARGET_FILE_BYTES, Lake
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.store import Part

# Only each file's key hash and partition id are broadcast. Above this size nothing is broadcast,
# and joining the plan to the file contents requires an extra shuffle.
MAX_BROADCAST_PLAN_BYTES = 256 * 1024 * 1024
# Size of one (key hash, partition id) entry in a broadcast table.
_ROUTE_BYTES = 64
# Compacting at this interval limits the number of small parts that every load has to scan.
LOADS_BETWEEN_COMPACTIONS = 30
# Below this size, rerunning an interrupted load is faster than checkpointing it.
MIN_RESUMABLE_BYTES = 64 * 1024 * 1024
_LOADS = "loads"


class Step(Enum):
    """Steps after which a load can be stopped. The next load of the same files resumes it."""

    REGISTERED = auto()
    ROWS_WRITTEN = auto()
    COMPLETED = auto()
    GOLD_REFRESHED = auto()


@dataclass(frozen=True)
class Workload:
    """File and byte counts for a load, used to skip unnecessary steps and size its tasks."""

    new_files: int
    resumed_files: int
    resumed_without_address: int
    pending_without_address: int
    pending_bytes: int
    oversized_bytes: int

    @property
    def pending_files(self) -> int:
        return self.new_files + self.resumed_files

    @staticmethod
    def aggregates() -> dict[str, Column]:
        """Return an aggregate expression for each field, over the output of `plan_files`."""
        new = F.col("action") == Action.NEW
        resumed = F.col("action") == Action.RESUME
        missing_uri = F.isnull("bronze_uri")
        size = F.when(new | resumed, F.col("size_bytes"))
        return {
            "new_files": F.count_if(new),
            "resumed_files": F.count_if(resumed),
            "resumed_without_address": F.count_if(resumed & missing_uri),
            "pending_without_address": F.count_if((new | resumed) & missing_uri),
            "pending_bytes": null_to_zero(F.sum(size)),
            "oversized_bytes": null_to_zero(
                F.sum(F.when(size > records.MAX_WHOLE_FILE_BYTES, size))
            ),
        }


class Load:
    """A load of one batch of deliveries. The constructor plans each distinct file's action."""

    def __init__(
        self,
        lake: Lake,
        deliveries: Deliveries,
        catalog: DataFrame,
        run: Run,
        scratch: Scratch,
    ):
        self._lake = lake
        self._deliveries = deliveries
        self._catalog = catalog
        self._run = run
        self._scratch = scratch
        self._files, self._workload = self._plan()
        self._lanes = records.parsing_tasks(lake.spark, self._workload.pending_bytes)

    def execute(
        self,
        until: Step = Step.GOLD_REFRESHED,
        along_with: Sequence[Part] = (),
        marks: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Run the load and return each attempt's outcome, or no rows if stopped before completion.

        The `along_with` parts and the `marks` are committed atomically with the load's rows.
        """
        lake = self._lake
        if until is Step.REGISTERED:
            self._register()
            return lake.read(OUTCOMES, [])

        with_gold = until is Step.GOLD_REFRESHED
        if self._workload.pending_files:
            with self._files_in_lanes() as files:
                parts, counters = self._rows(files)
                if until is Step.ROWS_WRITTEN:
                    return lake.read(OUTCOMES, [])
                _, (derived, gold, marts) = run_concurrently(
                    lake.spark,
                    lambda: self._archive(files),
                    lambda: self._write_derived(parts, counters, with_gold),
                )
        elif until is Step.ROWS_WRITTEN:
            return lake.read(OUTCOMES, [])
        else:
            parts, (derived, gold, marts) = [], self._write_derived([], None, with_gold)

        load_count = lake.marks.get(_LOADS, 0) + 1
        marks = {
            **(marks or {}),
            **(gold.marks if with_gold else {}),
            _LOADS: load_count,
        }
        lake.commit([*parts, *derived, *along_with], replace=marts, marks=marks)
        if with_gold and load_count % LOADS_BETWEEN_COMPACTIONS == 0:
            compact(lake, self._run)
        return lake.read(OUTCOMES, [part for part in derived if part.table is OUTCOMES])

    def _write_derived(
        self, parts: Sequence[Part], counters: DataFrame | None, with_gold: bool
    ) -> tuple[list[Part], GoldUpdate, list[Part]]:
        """Write the ledger update, outcomes and Gold tables derived from the new rows."""
        lake = self._lake
        gold, (results, added) = run_concurrently(
            lake.spark,
            lambda: GoldUpdate(lake, parts, self._scratch),
            lambda: self._results(parts, counters),
        )
        baseline = gold.revenue - added["revenue"], gold.sales - added["sales"]
        ledger_update, outcomes, marts = run_concurrently(
            lake.spark,
            lambda: self._write_ledger_update(results),
            lambda: lake.write(
                OUTCOMES, self._summarised(self._outcomes(results), *baseline)
            ),
            lambda: gold.write(self._run) if with_gold else [],
        )
        return [*ledger_update, outcomes], gold, marts

    def _per_attempt(self, df: DataFrame) -> DataFrame:
        """Coalesce `df` if the batch is small. Assumes it has no more rows than attempts."""
        return coalesce_if_small(df, self._deliveries.size)

    def _plan(self) -> tuple[DataFrame, Workload]:
        """Plan each distinct file's action, file id, archive URI and partitioning byte offset."""
        attempts = self._per_attempt(self._deliveries.attempts)
        size = self._deliveries.size
        existing = prefilter_history(
            self._lake.read_near(LEDGER, attempts), attempts, ["sha256"], size
        )
        planned = ledger.plan_files(
            ledger.distinct_files(attempts), existing
        ).withColumn(
            "work", F.when(F.col("action") != Action.SKIP, F.col("size_bytes"))
        )
        order_by = ["origem", "sha256"]
        planned = sum_preceding(
            planned, [], order_by, {"work_before": "work"}, self._scratch, size
        )
        files, metrics = self._scratch.stage_measured(planned, **Workload.aggregates())
        workload = Workload(**metrics)
        # Files are archived after registration, so only resumed files can already be archived.
        if workload.resumed_without_address and self._lake.archive.folder.exists():
            files = self._with_archive_addresses(
                files, workload.resumed_without_address
            )
        default_uri = bronze_uri(
            self._run.processing_date, "origem", "sha256", "original_name"
        )
        archive_cols = {
            "archived": F.isnotnull("bronze_uri"),
            "bronze_uri": F.coalesce("bronze_uri", default_uri),
        }
        return self._per_attempt(files).withColumns(archive_cols), workload

    def _with_archive_addresses(
        self, files: DataFrame, resumed_count: int
    ) -> DataFrame:
        resumed = files.where(
            (F.col("action") == Action.RESUME) & F.isnull("bronze_uri")
        )
        archived = prefilter_history(
            self._lake.archive.read(), resumed, ["sha256"], resumed_count
        )
        archive_uris = archived.groupBy("sha256").agg(
            F.min("bronze_uri").alias("address")
        )
        joined = files.join(archive_uris, "sha256", "left")
        joined = joined.withColumn("bronze_uri", F.coalesce("bronze_uri", "address"))
        return self._scratch.stage(joined.drop("address"))

    @contextmanager
    def _files_in_lanes(self) -> Iterator[DataFrame]:
        """Yield pending files with their contents, partitioned by `lane` and cached until exit."""
        contents = self._deliveries.contents
        join_key = self._deliveries.content_key
        workload = self._workload
        num_partitions = self._lanes
        partition_id = F.floor(
            F.col("work_before") / (workload.pending_bytes + 1) * num_partitions
        ).cast("int")
        metadata_cols = {*join_key, *ARCHIVE.columns, "file_id", "archived"} - {
            "content"
        }
        pending = self._files.where(F.col("action") != Action.SKIP)
        pending = pending.select(*sorted(metadata_cols), partition_id.alias("lane"))
        if workload.pending_files * _ROUTE_BYTES <= MAX_BROADCAST_PLAN_BYTES:
            files = _join_in_partitions(contents, pending, join_key, num_partitions)
        else:
            files = prefilter_history(
                contents, pending, join_key, workload.pending_files
            ).join(pending, join_key)
            files = files.repartitionById(num_partitions, "lane")
        files = files.persist()
        try:
            yield files
        finally:
            files.unpersist()

    def _register(self) -> None:
        if self._workload.new_files:
            planned = self._files.withColumn("bronze_uri", F.lit(None))
            ledger_rows = ledger.new_ledger_rows(planned, self._run.id)
            # Look up the available ids of adopted tables here, concurrently with file parsing.
            id_marks = self._lake.id_marks(SALES) | self._lake.id_marks(REJECTS)
            self._lake.commit(
                append=[self._lake.write(LEDGER, ledger_rows)], marks=id_marks
            )

    def _archive(self, files: DataFrame) -> None:
        """Archive missing files, two partitions per task to leave cores for concurrent writes."""
        if self._workload.pending_without_address:
            missing = files.where("NOT archived").coalesce((self._lanes + 1) // 2)
            self._lake.archive.append_gathered(missing, self._run.processing_date)

    def _rows(self, files: DataFrame) -> tuple[list[Part], DataFrame]:
        """Call `_register_and_write_rows`, or reuse an interrupted large load's checkpoint."""
        if self._workload.pending_bytes < MIN_RESUMABLE_BYTES:
            return self._register_and_write_rows(files)
        pending = self._files.where(F.col("action") != Action.SKIP)
        checkpoint = WrittenRows(self._lake, pending, self._catalog, self._run)
        return checkpoint.find() or checkpoint.keep(
            *self._register_and_write_rows(files)
        )

    def _register_and_write_rows(
        self, files: DataFrame
    ) -> tuple[list[Part], DataFrame]:
        """Write the new sales and rejects. Returns the uncommitted parts and per-file counters."""
        aggregates = {
            "extent": silver.key_stats(F.isnull("motivo")),
            "rejects": F.count("motivo"),
        }
        _, (classified, metrics) = run_concurrently(
            self._lake.spark,
            self._register,
            lambda: self._scratch.stage_measured(self._classify(files), **aggregates),
        )
        parts = run_concurrently(
            self._lake.spark,
            lambda: self._write_sales(
                validation.accepted_sales(classified), metrics["extent"]
            ),
            lambda: self._write_rejects(
                validation.rejected(classified), metrics["rejects"]
            ),
        )
        return parts, validation.file_counters(classified)

    def _classify(self, files: DataFrame) -> DataFrame:
        """Parse and validate the files.

        A normal-sized file is parsed, validated and checked for duplicates within its partition.
        """
        keep_cols = ["lane", "file_id", "origem", *ARRIVAL]
        is_oversized = F.col("size_bytes") > records.MAX_WHOLE_FILE_BYTES
        parsed = records.parse_records(files.where(~is_oversized), keep_cols)
        classified = validation.classify_whole_files(
            parsed, self._catalog, ["lane", "file_id"]
        )
        if oversized_bytes := self._workload.oversized_bytes:
            parsed = records.parse_large_files(
                files.where(is_oversized), keep_cols, oversized_bytes
            )
            classified_large = validation.classify_large_files(
                parsed, self._catalog, self._scratch
            )
            classified = classified.unionByName(classified_large)
        return classified.drop("violation", "file_records", "lane")

    def _write_sales(self, candidates: DataFrame, key_stats: Row) -> Part:
        existing = self._lake.read_near(SALES, candidates)
        deduplicator = silver.SaleDeduplicator(
            candidates, existing, key_stats, self._scratch
        )
        sales = deduplicator.new_sales([*ARRIVAL, "linha_origem"])
        timestamped = sales.withColumn("ingested_at", F.lit(self._run.started_at))
        return self._lake.write_numbered(SALES, timestamped, key_stats["rows"])

    def _write_rejects(self, rejects: DataFrame, count: int) -> Part:
        # A load never commits rows for an unfinished file, but adopted tables may contain some.
        if resumed_count := self._workload.resumed_files:
            files = self._files.where(F.col("action") == Action.RESUME)
            stored = prefilter_history(
                self._lake.read(REJECTS), files, ["file_id"], resumed_count
            )
            rejects = anti_join(rejects, stored, RECORD_KEY)
        timestamped = rejects.withColumn("rejected_at", F.lit(self._run.started_at))
        num_tasks = (
            max(
                count // MAX_PLAIN_ROWS,
                self._workload.pending_bytes // TARGET_FILE_BYTES,
            )
            + 1
        )
        return self._lake.write_numbered(REJECTS, timestamped.coalesce(num_tasks))

    def _results(
        self, parts: Sequence[Part], counters: DataFrame | None
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Return the plan with per-file counters and stored sales, plus `revenue`/`sales` totals."""
        metric_cols = [*COUNTERS, "gravadas", "faturamento"]
        if counters is None:
            defaults = {"blocked": F.lit(False), **dict.fromkeys(metric_cols, F.lit(0))}
            return self._files.withColumns(defaults), {"revenue": 0, "sales": 0}
        sales = self._lake.read(SALES, [part for part in parts if part.table is SALES])
        sales_totals = sales.groupBy("file_id").agg(
            F.count("*").alias("gravadas"),
            revenue("valor_total", EXACT_SUM).alias("faturamento"),
        )
        result_cols = {
            "blocked": ~F.col("readable") | F.coalesce("blocked", F.lit(False)),
            **{name: null_to_zero(name) for name in metric_cols},
        }
        per_file = counters.join(sales_totals.hint("merge"), "file_id", "left")
        results, added = self._scratch.stage_measured(
            self._files.join(per_file.hint("merge"), "file_id", "left").withColumns(
                result_cols
            ),
            revenue=F.sum("faturamento"),
            sales=F.sum("gravadas"),
        )
        return self._per_attempt(results), added

    def _write_ledger_update(self, results: DataFrame) -> list[Part]:
        if not self._workload.pending_files:
            return []
        loaded = results.where(F.col("action") != Action.SKIP)
        loaded = loaded.select("file_id", "blocked", "bronze_uri", *COUNTERS)
        ledger_rows = ledger.apply_results(self._lake.unfinished_ledger(), loaded)
        return [
            self._lake.write_ledger_update(ledger_rows, self._workload.pending_files)
        ]

    def _summarised(
        self, outcomes: DataFrame, revenue_before: Decimal, sales_before: int
    ) -> DataFrame:
        """Add lake-wide running totals after each attempt, starting from the pre-load totals."""
        sums = {"earlier_revenue": "faturamento", "earlier_sales": "gravadas"}
        running_revenue = (
            F.col("earlier_revenue") + F.col("faturamento") + revenue_before
        )
        running_sales = F.col("earlier_sales") + F.col("gravadas") + sales_before
        running_totals = {
            "faturamento_total": running_revenue,
            "quantidade_vendas": running_sales,
            "ticket_medio": average_ticket(running_revenue, running_sales),
        }
        summed = sum_preceding(
            outcomes, [], ARRIVAL, sums, self._scratch, self._deliveries.size
        )
        return summed.withColumns(running_totals)

    def _outcomes(self, results: DataFrame) -> DataFrame:
        """Mark each hash's first attempt as loaded and the rest as duplicates, unless all fail."""
        metric_cols = {
            "validas": "linhas_validas",
            "rejeitadas": "linhas_rejeitadas",
            "gravadas": "gravadas",
            "faturamento": "faturamento",
        }
        arrival = F.struct(*ARRIVAL)
        files = results.select(
            "sha256",
            "file_id",
            "action",
            "blocked",
            arrival.alias("first"),
            *metric_cols.values(),
        )
        attempts = self._per_attempt(self._deliveries.attempts)
        is_skipped = F.col("skipped") if "skipped" in attempts.columns else F.lit(False)
        status = (
            F.when(is_skipped, Outcome.SKIPPED)
            .when(F.isnull("sha256"), Outcome.MISSING)
            .when(F.col("action") == Action.SKIP, Outcome.DUPLICATE)
            .when(F.col("blocked"), Outcome.FAILED)
            .when(arrival == F.col("first"), Outcome.LOADED)
            .otherwise(Outcome.DUPLICATE)
        )
        is_loaded = F.col("status") == Outcome.LOADED
        return (
            attempts.join(files.hint("merge"), "sha256", "left")
            .withColumns({"status": status, "flow_run_id": F.lit(self._run.id)})
            .withColumns(
                {
                    name: null_to_zero(F.when(is_loaded, F.col(src)))
                    for name, src in metric_cols.items()
                }
            )
        )


def _join_in_partitions(
    contents: DataFrame,
    pending: DataFrame,
    join_key: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Route contents to their planned partitions by key hash, then join the co-partitioned plan."""
    key_hash = F.xxhash64(*join_key).alias("key_hash")
    partition_lookup = F.broadcast(pending.select(key_hash, "lane").distinct())
    routed = (
        contents.select("*", key_hash)
        .join(partition_lookup, "key_hash")
        .drop("key_hash")
    )
    metadata = pending.repartitionById(num_partitions, "lane").hint("shuffle_hash")
    return routed.repartitionById(num_partitions, "lane").join(
        metadata, ["lane", *join_key]
    )
