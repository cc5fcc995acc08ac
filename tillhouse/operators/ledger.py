"""Maintain the file ledger, which has one row per content hash and makes file loads idempotent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import objects
from tillhouse.operators.keyed import first_per_key
from tillhouse.schemas import ARRIVAL, COUNTERS, LEDGER, FileStatus


class Action:
    """The action a load takes for a distinct file."""

    NEW = "new"
    RESUME = "resume"
    SKIP = "skip"


def is_completed() -> Column:
    return F.col("status") == FileStatus.COMPLETED


def distinct_files(attempts: DataFrame) -> DataFrame:
    """Return the first attempt per content hash, with its `original_name` and `uploads` count."""
    hashed_attempts = attempts.where(F.isnotnull("sha256"))
    files = first_per_key(hashed_attempts, ["sha256"], ARRIVAL, uploads=F.count("*"))
    return files.withColumn("original_name", objects.file_name("object_key"))


def plan_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Assign an `action` and `file_id` to each distinct file.

    A file whose hash has any completed ledger row is skipped; other known files are resumed. Both
    reuse the id of their earliest ledger row. That row's `bronze_uri` is reused only if the row is
    unfinished and was written by a load, since an adopted row's URI points outside the archive.
    """
    written_by_load = F.col("file_id") == objects.file_id("sha256")
    archive_uri = F.when(~is_completed() & written_by_load, F.col("bronze_uri")).alias(
        "address"
    )
    ledger_rows = ledger.select(
        "sha256", "received_at", "file_id", "status", archive_uri
    )
    known_files = first_per_key(
        ledger_rows,
        ["sha256"],
        ["received_at", "file_id"],
        completed=F.max(is_completed()),
    ).select("sha256", "file_id", "address", "completed")
    plan_cols = {
        "action": (
            F.when(F.isnull("file_id"), Action.NEW)
            .when(F.col("completed"), Action.SKIP)
            .otherwise(Action.RESUME)
        ),
        "file_id": F.coalesce("file_id", objects.file_id("sha256")),
        "bronze_uri": F.coalesce("bronze_uri", "address"),
    }
    joined = files.join(known_files.hint("merge"), "sha256", "left")
    return joined.withColumns(plan_cols).drop("completed", "address")


def new_ledger_rows(planned_files: DataFrame, run_id: str) -> DataFrame:
    """Build ledger rows for new files. The ledger's `origem` always comes from the file name."""
    ledger_cols = {
        "origem": objects.origin("original_name"),
        "received_at": F.col("requested_at"),
        "flow_run_id": F.lit(run_id),
        "status": F.lit(FileStatus.PROCESSING),
        **dict.fromkeys(COUNTERS, F.lit(None)),
    }
    return LEDGER.conform(
        planned_files.where(F.col("action") == Action.NEW).withColumns(ledger_cols)
    )


def apply_results(unfinished: DataFrame, results: DataFrame) -> DataFrame:
    """Mark unfinished ledger rows completed if their file has counters and isn't `blocked`.

    If the results include a `bronze_uri`, it is recorded for blocked files as well.
    """
    result = F.col("result")
    can_complete = ~result["blocked"]
    updates = {
        "status": F.when(can_complete, FileStatus.COMPLETED).otherwise(F.col("status")),
        **{
            name: F.when(can_complete, result[name]).otherwise(F.col(name))
            for name in COUNTERS
        },
    }
    if "bronze_uri" in results.columns:
        updates["bronze_uri"] = F.coalesce(result["bronze_uri"], "bronze_uri")
    result_structs = results.select(
        "file_id", F.struct(*results.columns).alias("result")
    )
    joined = unfinished.join(result_structs.hint("merge"), "file_id", "left")
    return joined.withColumns(updates).drop("result")
