"""Ingestion entry points: load from uploads, a folder, load requests, or the archive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.objects import bronze_uri
from tillhouse.operators import deliveries, ledger
from tillhouse.operators.keyed import (
    anti_join,
    first_per_key,
    coalesce_if_small,
    prefilter_history,
)
from tillhouse.plans.load import Load, Step
from tillhouse.plans.run import Run
from tillhouse.schemas import LEDGER, LOAD_REQUESTS
from tillhouse.sources import landing
from tillhouse.sources.archive import Archive
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import Scratch


def load_uploads(
    lake: Lake,
    uploads: DataFrame,
    catalog: DataFrame,
    run: Run | None = None,
    until: Step = Step.GOLD_REFRESHED,
) -> DataFrame:
    """Load uploads ordered by `put_at`, then `delivery_id`, and return each upload's outcome."""
    run = run or Run()
    with Scratch(lake.spark) as scratch:
        batch = deliveries.from_uploads(uploads, run.started_at, scratch)
        return Load(lake, batch, catalog, run, scratch).execute(until)


def load_requests(
    lake: Lake,
    requests: DataFrame,
    uploads: DataFrame,
    catalog: DataFrame,
    run: Run | None = None,
) -> DataFrame:
    """Load the objects identified by bucket and key, and return each request's outcome.

    Each request reads its object as of `requested_at`. Its optional `origem` overrides the origin
    parsed from the file name in the archive and in Silver; the ledger keeps the parsed origin.
    """
    run = run or Run()
    with Scratch(lake.spark) as scratch:
        batch = deliveries.from_requests(
            _as_requests(requests), uploads, run.started_at, scratch
        )
        return Load(lake, batch, catalog, run, scratch).execute()


def load_objects(
    lake: Lake,
    requests: DataFrame,
    folder: str,
    catalog: DataFrame,
    run: Run | None = None,
) -> DataFrame:
    """Like `load_requests`, but for a real bucket or folder, which only has current versions."""
    run = run or Run()
    requests = _as_requests(requests)
    with Scratch(lake.spark) as scratch:
        objects = landing.read_objects(requests, folder)
        batch = deliveries.from_objects(requests, objects, run.started_at, scratch)
        return Load(lake, batch, catalog, run, scratch).execute()


def _as_requests(requests: DataFrame) -> DataFrame:
    if "origem" not in requests.columns:
        requests = requests.withColumn("origem", F.lit(None))
    return LOAD_REQUESTS.conform(requests).withColumn("record_index", F.lit(0))


def load_folder(
    lake: Lake,
    folder: str,
    catalog: DataFrame,
    run: Run | None = None,
    skip_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Load every file under a folder, oldest first, and return each file's outcome.

    Files whose names end in one of `skip_suffixes` aren't read and get the outcome 'ignorado'.
    """
    run = run or Run()
    order_by = ["put_at", "upload_id"]
    with Scratch(lake.spark) as scratch:
        files = landing.read_uploads(lake.spark, folder, skip_suffixes)
        batch = deliveries.from_files(files, order_by, run.started_at, scratch)
        return Load(lake, batch, catalog, run, scratch).execute()


def rebuild(
    lake: Lake, archive: Archive, catalog: DataFrame, run: Run | None = None
) -> DataFrame:
    """Backfill a new lake from the archive alone, after data loss or a catalog change.

    The archive is not modified, and becomes the new lake's archive for later loads. Adopted rows
    and corrections were never archived, so they aren't restored.
    """
    with Scratch(lake.spark) as scratch:
        batch = deliveries.from_archive(archive.read(), scratch)
        lake.use_archive(archive)
        return Load(lake, batch, catalog, run or Run(), scratch).execute()


def register_uploads(
    lake: Lake, uploads: DataFrame, run: Run | None = None
) -> DataFrame:
    """Register files with new content hashes in the ledger without loading them.

    Returns one row per content hash, with its planned load action and its earliest ledger row.
    """
    run, scratch = run or Run(), Scratch(lake.spark)
    files = ledger.distinct_files(deliveries.upload_attempts(uploads, run.started_at))
    files, metrics = scratch.stage_measured(files, rows=F.count("*"))
    files = coalesce_if_small(files, metrics["rows"])
    existing = prefilter_history(
        lake.read_near(LEDGER, files), files, ["sha256"], metrics["rows"]
    )
    existing, existing_metrics = scratch.stage_measured(existing, rows=F.count("*"))
    existing = coalesce_if_small(existing, existing_metrics["rows"])
    planned = ledger.plan_files(files, existing)
    new_part = lake.write_laid_out(
        LEDGER, ledger.new_ledger_rows(planned, run.id), metrics["rows"]
    )
    lake.commit(append=[new_part])

    ledger_rows = existing.unionByName(lake.read(LEDGER, [new_part]))
    ledger_rows = first_per_key(ledger_rows, ["sha256"], ["received_at", "file_id"])
    known_id = F.when(F.col("action") != ledger.Action.NEW, F.col("file_id"))
    return (
        planned.select("sha256", "uploads", "action")
        .join(ledger_rows, "sha256")
        .select(
            "sha256",
            "uploads",
            "action",
            known_id.alias("known_file_id"),
            "original_name",
            "origem",
            "size_bytes",
            "status",
        )
    )


def archive_uploads(
    archive: Archive, uploads: DataFrame, processing_date: date, run: Run | None = None
) -> None:
    """Append each new distinct file to a standalone archive, named after its first upload."""
    run = run or Run()
    with Scratch(archive.spark) as scratch:
        batch = deliveries.from_uploads(uploads, run.started_at, scratch)
        archived = prefilter_history(
            archive.read(), batch.attempts, ["sha256"], batch.size
        )
        missing = anti_join(ledger.distinct_files(batch.attempts), archived, ["sha256"])
        missing, metrics = scratch.stage_measured(missing, bytes=F.sum("size_bytes"))
        uri = bronze_uri(processing_date, "origem", "sha256", "original_name")
        files = batch.contents.join(
            missing.withColumn("bronze_uri", uri), batch.content_key
        )
        archive.append(files, processing_date, metrics["bytes"])
