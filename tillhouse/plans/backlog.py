"""Load a backlog of already parsed records, into all tables at once or one table at a time."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero
from tillhouse.operators import ledger, silver, validation
from tillhouse.operators.keyed import anti_join, skew_join, count_by, prefilter_history
from tillhouse.plans.gold import commit_with_gold
from tillhouse.plans.run import Run
from tillhouse.schemas import LEDGER, RECORD_KEY, REJECTS, SALES
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.store import Part


def load_records(
    lake: Lake, records: DataFrame, catalog: DataFrame, run: Run | None = None
) -> DataFrame:
    """Validate the records once and commit sales, rejects, counters and Gold atomically.

    Records whose file isn't in the ledger are held back, as they would have no lineage. Rerun after
    registering the file to load them. Returns each origin's `records` count, broken down by
    outcome: `stored`, `deduplicated`, `rejected`, `blocked` (in a blocked file) or `held_back`.
    """
    run = run or Run()
    with Scratch(lake.spark) as scratch:
        classified, key_stats = _classify_and_materialize(records, catalog, scratch)
        file_ids, metrics = scratch.stage_measured(
            classified.select("file_id").distinct(), rows=F.count("*")
        )
        registered_files = prefilter_history(
            lake.read(LEDGER), file_ids, ["file_id"], metrics["rows"]
        )
        registered_files = scratch.stage(
            registered_files.select(
                "file_id", F.lit(True).alias("registered")
            ).distinct()
        )
        classified = skew_join(classified, registered_files, ["file_id"], "left")
        registered_records = classified.where("registered").drop("registered")
        sales_part, *other_parts = run_concurrently(
            lake.spark,
            lambda: _write_sales(lake, registered_records, key_stats, run),
            lambda: _write_rejects(lake, file_ids, registered_records, run),
            lambda: _write_counters(lake, registered_records),
        )
        summary = Scratch(lake.spark).stage(
            _summarize_by_origin(classified, lake.read(SALES, [sales_part]))
        )
    commit_with_gold(lake, [sales_part, *other_parts], run)
    return summary


def _summarize_by_origin(classified: DataFrame, stored: DataFrame) -> DataFrame:
    is_registered = F.isnotnull("registered")
    is_blocked = F.col("blocked")
    origin_counts = classified.groupBy("origem").agg(
        F.count("*").alias("records"),
        F.count_if(is_registered & ~is_blocked & F.isnull("motivo")).alias("valid"),
        F.count_if(is_registered & ~is_blocked & F.isnotnull("motivo")).alias(
            "rejected"
        ),
        F.count_if(is_registered & is_blocked).alias("blocked"),
        F.count_if(~is_registered).alias("held_back"),
    )
    return origin_counts.join(
        count_by(stored, ["origem"], "stored"), "origem", "left"
    ).select(
        "origem",
        "records",
        null_to_zero("stored").alias("stored"),
        (F.col("valid") - null_to_zero("stored")).alias("deduplicated"),
        "rejected",
        "blocked",
        "held_back",
    )


def append_sales(
    lake: Lake, records: DataFrame, catalog: DataFrame, run: Run | None = None
) -> DataFrame:
    """Append and return the valid sales not yet in Silver. Existing sales are never updated."""
    with Scratch(lake.spark) as scratch:
        part = _write_sales(
            lake, *_classify_and_materialize(records, catalog, scratch), run or Run()
        )
    lake.commit(append=[part])
    return lake.read(SALES, [part])


def append_rejects(
    lake: Lake, records: DataFrame, catalog: DataFrame, run: Run | None = None
) -> DataFrame:
    """Append and return the invalid and duplicate records that aren't already quarantined."""
    file_ids = records.select("file_id").distinct()
    part = _write_rejects(
        lake, file_ids, validation.classify(records, catalog), run or Run()
    )
    lake.commit(append=[part])
    return lake.read(REJECTS, [part])


def complete_files(lake: Lake, records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Write each file's record counts to the ledger and mark it completed, unless it is blocked.

    Returns the full ledger, with an `updated` flag on the rows changed by this call.
    """
    already_completed = lake.read(LEDGER).where(ledger.is_completed())
    part = _write_counters(lake, validation.classify(records, catalog))
    lake.commit(append=[part])
    rewritten = lake.read(LEDGER, [part]).withColumn("updated", ledger.is_completed())
    return already_completed.withColumn("updated", F.lit(False)).unionByName(rewritten)


def _classify_and_materialize(
    records: DataFrame, catalog: DataFrame, scratch: Scratch
) -> tuple[DataFrame, Row]:
    """Materialize the classified records and return them with the `key_stats` of the valid ones."""
    classified, metrics = scratch.stage_measured(
        validation.classify(records, catalog),
        extent=silver.key_stats(F.isnull("motivo")),
    )
    return classified, metrics["extent"]


def _write_sales(lake: Lake, classified: DataFrame, key_stats: Row, run: Run) -> Part:
    candidates = validation.accepted_sales(classified)
    with Scratch(lake.spark) as scratch:
        deduplicator = silver.SaleDeduplicator(
            candidates, lake.read_near(SALES, candidates), key_stats, scratch
        )
        sales = deduplicator.new_sales().withColumn(
            "ingested_at", F.lit(run.started_at)
        )
        return lake.write_numbered(SALES, sales, key_stats["rows"])


def _write_rejects(
    lake: Lake, file_ids: DataFrame, classified: DataFrame, run: Run
) -> Part:
    stored = prefilter_history(
        lake.read(REJECTS), file_ids, ["file_id"], file_ids.count()
    )
    rejects = anti_join(validation.rejected(classified), stored, RECORD_KEY)
    return lake.write_numbered(
        REJECTS, rejects.withColumn("rejected_at", F.lit(run.started_at))
    )


def _write_counters(lake: Lake, classified: DataFrame) -> Part:
    counters = validation.file_counters(classified)
    return lake.write_ledger_update(
        ledger.apply_results(lake.unfinished_ledger(), counters)
    )
