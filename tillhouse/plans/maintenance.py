"""On-demand maintenance jobs that correct or compact stored data."""

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import keyed, silver, validation
from tillhouse.plans.gold import (
    refresh_gold_incrementally,
    commit_with_gold,
    coverage_marks,
    gold_is_stale,
)
from tillhouse.plans.run import Run
from tillhouse.schemas import (
    LEDGER,
    RECOVERIES,
    REJECTS,
    REMOVED_SALES,
    SALE_KEY,
    SALES,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import LAYOUTS, TARGET_FILE_BYTES, Lake
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.store import Part


def reprocess_quarantine(
    lake: Lake, catalog: DataFrame, run: Run | None = None
) -> DataFrame:
    """Revalidate records that failed product validation against the current catalog.

    Records that pass are written to Silver with their original file and record number. They also
    stay in quarantine as history, and `RECOVERIES` lets audits account for the overlap. Returns
    every retried reject with its `outcome`.
    """
    run, scratch = run or Run(), Scratch(lake.spark)
    tables = lake.read(REJECTS), lake.read(LEDGER), lake.read(SALES)
    is_recovered = F.col("outcome") == "recovered"
    retried, metrics = scratch.stage_measured(
        silver.retry_rejects(*tables, catalog, scratch),
        recovered=F.count_if(is_recovered),
    )
    recovered = retried.where(is_recovered).withColumn(
        "ingested_at", F.lit(run.started_at)
    )
    parts = run_concurrently(
        lake.spark,
        lambda: lake.write_numbered(SALES, recovered, metrics["recovered"]),
        lambda: lake.write(RECOVERIES, recovered),
    )
    commit_with_gold(lake, parts, run)
    return retried


def apply_corrections(
    lake: Lake, records: DataFrame, catalog: DataFrame, run: Run | None = None
) -> DataFrame:
    """Upsert the latest version of each sale. Regular loads never update a stored sale.

    Returns the inserted and updated sales with their `action` and `revenue_change`.
    """
    run, scratch = run or Run(), Scratch(lake.spark)
    candidates = validation.accepted_sales(validation.classify(records, catalog))
    candidates, metrics = scratch.stage_measured(
        candidates, extent=silver.key_stats(F.lit(True))
    )
    existing = lake.read_with_files(SALES, lake.buckets_of(SALES, candidates))
    deduplicator = silver.SaleDeduplicator(
        candidates, existing, metrics["extent"], scratch
    )
    stored = deduplicator.stored = scratch.stage(deduplicator.stored)
    changes, change_metrics = scratch.stage_measured(
        deduplicator.corrections(), rows=F.count("*")
    )

    timestamped = changes.withColumn("ingested_at", F.lit(run.started_at))
    new_part = lake.write_numbered(SALES, timestamped, change_metrics["rows"])
    replaced = stored.join(
        changes.where(F.col("action") == "updated"), SALE_KEY, "left_semi"
    )
    _commit_with_deletes(lake, replaced, [new_part], run)
    return changes


def repair_silver(lake: Lake, run: Run | None = None) -> DataFrame:
    """Move orphaned, invalid and duplicate sales to `REMOVED_SALES`, and return them."""
    with Scratch(lake.spark) as scratch:
        removals = scratch.stage(
            silver.find_sales_to_remove(lake.read(SALES), lake.read(LEDGER), scratch)
        )
        to_delete = scratch.stage(
            lake.read_with_files(SALES).join(removals, "venda_sk")
        )
        removed_part = lake.write(REMOVED_SALES, to_delete)
        part_with_id_marks = Part(
            removed_part.table, removed_part.folder, lake.id_marks(SALES)
        )
        _commit_with_deletes(lake, to_delete, [part_with_id_marks], run or Run())
    return lake.read(REMOVED_SALES, [removed_part])


def _commit_with_deletes(
    lake: Lake, to_delete: DataFrame, parts: Sequence[Part], run: Run
) -> None:
    """Append parts and delete stored sales, rewriting only the affected data files."""
    deletes_per_file = dict(keyed.count_by(to_delete, ["data_file"], "rows").collect())
    files = list(deletes_per_file)
    row_ids = to_delete.select("venda_sk")
    if not files:
        commit_with_gold(lake, parts, run)
        return
    if sum(deletes_per_file.values()) <= keyed.MAX_BROADCAST_KEYS:
        row_ids = F.broadcast(row_ids)
    affected = lake.read_with_files(SALES).where(F.col("data_file").isin(files))
    remaining = affected.join(row_ids, "venda_sk", "left_anti")
    rewritten = lake.write_laid_out(SALES, remaining, affected.count())
    commit_with_gold(
        lake, [rewritten, *parts], run, affected, lake.retiring(SALES, files)
    )


def compact(
    lake: Lake,
    run: Run | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
    adopted: bool = False,
) -> None:
    """Compact the small files accumulated across loads into files of up to about `file_bytes`.

    Rows are unchanged, large parts aren't rewritten, and the swap is atomic for readers. Each table
    is clustered by its lookup keys, so that a lookup can skip most files. With `adopted`, adopted
    tables are copied into that layout too; their original files are left untouched.
    """
    refresh_gold_incrementally(lake, run)
    merges = (
        partial(lake.write_merged, table, file_bytes, adopted) for table in LAYOUTS
    )
    retired, merged = (
        list(chain(*parts)) for parts in zip(*run_concurrently(lake.spark, *merges))
    )
    sales_parts = [
        p
        for p in [*lake.parts(SALES), *merged]
        if p.table is SALES and p not in retired
    ]
    if merged:
        lake.commit(
            merged,
            retire=retired,
            marks={} if gold_is_stale(lake) else coverage_marks(sales_parts),
        )
