"""Normalize uploads, manual requests and archived files into a common load input."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.objects import content_hash, is_utf8, origin
from tillhouse.operators.keyed import skew_join, count_by, coalesce_if_small
from tillhouse.operators.running import max_preceding
from tillhouse.schemas import ARRIVAL, OBJECT_ADDRESS
from tillhouse.sources.scratch import Scratch


class DamagedArchiveError(RuntimeError):
    """Raised when archived content no longer matches its hash."""


@dataclass(frozen=True)
class Deliveries:
    """Input to a load. Content is kept separate from metadata so that planning never shuffles it.

    `attempts` has one row per attempt to load an object: its arrival order, address, `origem` and
    `delivery_id`, the content's `sha256`, `size_bytes` and `readable` (null if the object is
    missing or, in a folder, `skipped`), and a `bronze_uri` if it comes from the archive. `contents`
    has one `content` row per value of `content_key`, the join key it shares with `attempts`. `size`
    is the number of attempts.
    """

    attempts: DataFrame
    contents: DataFrame
    content_key: list[str]
    size: int


def fingerprint_columns() -> dict[str, Column]:
    """Return expressions for the hash, size and UTF-8 validity of `content`."""
    return {
        "sha256": content_hash("content"),
        "size_bytes": F.length("content").cast("bigint"),
        "readable": is_utf8(F.col("content")),
    }


def upload_attempts(uploads: DataFrame, loaded_at: datetime) -> DataFrame:
    """Return one attempt per upload. Arrival order is by `put_at`, then `delivery_id`."""
    attempt_cols = {
        **_upload_attempt_columns(loaded_at),
        "request_id": F.col("delivery_id"),
        **fingerprint_columns(),
    }
    return uploads.withColumns(attempt_cols).select(
        "delivery_id", *OBJECT_ADDRESS, *attempt_cols
    )


def _upload_attempt_columns(loaded_at: datetime) -> dict[str, Column]:
    return {
        "loaded_at": F.lit(loaded_at),
        "requested_at": F.col("put_at"),
        "record_index": F.lit(0),
        "origem": origin("object_key"),
        "bronze_uri": F.lit(None).cast("string"),
    }


def from_uploads(
    uploads: DataFrame, loaded_at: datetime, scratch: Scratch
) -> Deliveries:
    """Load every upload. A row that was delivered more than once counts once."""
    return _deduplicate_deliveries(
        upload_attempts(uploads, loaded_at), uploads, ["delivery_id"], scratch
    )


def from_files(
    files: DataFrame, order: Sequence[str], loaded_at: datetime, scratch: Scratch
) -> Deliveries:
    """Build deliveries from a landing folder's files, sorted by `order`, then path.

    Each file is read once, so the same bytes are hashed, archived and parsed, even if a branch
    overwrites the file during the load.
    """
    files, metrics = scratch.stage_measured(
        files.withColumns(fingerprint_columns()), rows=F.count("*")
    )
    metadata = coalesce_if_small(files.drop("content"), metrics["rows"])
    attempts = metadata.orderBy(*order, "path").withColumns(
        {
            **_upload_attempt_columns(loaded_at),
            "request_id": F.monotonically_increasing_id(),
            "delivery_id": F.col("upload_id"),
        }
    )
    contents = files.select("path", "content")
    return Deliveries(scratch.stage(attempts), contents, ["path"], metrics["rows"])


def from_requests(
    requests: DataFrame, uploads: DataFrame, loaded_at: datetime, scratch: Scratch
) -> Deliveries:
    """Build deliveries from requests, using each object's version as of `requested_at`.

    Versions are resolved from metadata alone. Their upload time and id ranges are then pushed down
    to the content scan, so it skips data files outside those ranges.
    """
    resolved, bounds = scratch.stage_measured(
        resolve_versions(requests, uploads, scratch),
        first_id=F.min("delivery_id"),
        last_id=F.max("delivery_id"),
        earliest=F.unix_micros(F.min("put_at")),
        latest=F.unix_micros(F.max("put_at")),
    )
    time_range = (
        F.timestamp_micros(F.lit(bounds[name]).cast("bigint"))
        for name in ("earliest", "latest")
    )
    contents = (
        uploads.where(F.col("put_at").between(*time_range))
        .where(F.col("delivery_id").between(bounds["first_id"], bounds["last_id"]))
        .select("delivery_id", "content")
        .join(resolved.select("delivery_id").distinct(), "delivery_id", "left_semi")
    )
    return _from_resolved_requests(
        resolved, contents, ["delivery_id"], loaded_at, scratch
    )


def from_objects(
    requests: DataFrame, objects: DataFrame, loaded_at: datetime, scratch: Scratch
) -> Deliveries:
    """Build deliveries by joining requests to `objects`, which has one row per bucket and key."""
    unversioned = requests.withColumn("delivery_id", F.lit(None).cast("bigint"))
    return _from_resolved_requests(
        unversioned, objects, OBJECT_ADDRESS, loaded_at, scratch
    )


def _from_resolved_requests(
    requests: DataFrame,
    contents: DataFrame,
    join_key: list[str],
    loaded_at: datetime,
    scratch: Scratch,
) -> Deliveries:
    """Join requests to contents. A null or empty `origem` falls back to the file name's origin."""
    contents = scratch.stage(contents.withColumns(fingerprint_columns()))
    attempt_cols = {
        "loaded_at": F.lit(loaded_at),
        "origem": F.coalesce(F.nullif("origem", F.lit("")), origin("object_key")),
        "bronze_uri": F.lit(None).cast("string"),
    }
    attempts = requests.withColumns(attempt_cols).join(
        contents.drop("content").hint("merge"), join_key, "left"
    )
    attempts, metrics = scratch.stage_measured(attempts, rows=F.count("*"))
    return Deliveries(
        attempts, contents.select(*join_key, "content"), join_key, metrics["rows"]
    )


def from_archive(archived: DataFrame, scratch: Scratch) -> Deliveries:
    """Build deliveries from archived files, keeping their arrival order and verifying hashes."""
    files = archived.withColumnRenamed("sha256", "archived_sha256")
    attempt_cols = {
        "delivery_id": F.lit(None).cast("bigint"),
        "bucket_name": F.lit(None).cast("string"),
        "object_key": F.col("original_name"),
        **fingerprint_columns(),
    }
    attempts = files.withColumns(attempt_cols).select(
        *ARRIVAL, "archived_sha256", "origem", "bronze_uri", *attempt_cols
    )
    deliveries = _deduplicate_deliveries(
        attempts, files, ["archived_sha256", "loaded_at"], scratch
    )
    hash_matches = F.col("sha256").eqNullSafe(F.col("archived_sha256"))
    corrupt_file = deliveries.attempts.where(~hash_matches).select("bronze_uri").first()
    if corrupt_file:
        raise DamagedArchiveError(
            f"The bytes of {corrupt_file.bronze_uri} don't match their hash."
        )
    return deliveries


def _deduplicate_deliveries(
    attempts: DataFrame, files: DataFrame, content_key: list[str], scratch: Scratch
) -> Deliveries:
    """Deduplicate attempts. The costlier content deduplication runs only if duplicates exist."""
    attempt_counts = count_by(attempts, attempts.columns, "copies")
    attempts, metrics = scratch.stage_measured(
        attempt_counts, rows=F.count("*"), copies=F.max("copies")
    )
    contents = files.select(*content_key, "content")
    if (metrics["copies"] or 0) > 1:
        contents = contents.dropDuplicates(content_key)
    return Deliveries(attempts.drop("copies"), contents, content_key, metrics["rows"])


def resolve_versions(
    requests: DataFrame, uploads: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add the `delivery_id` and `put_at` of each requested object's version as of `requested_at`.

    This as-of join unions requests and uploads into one timeline per object instead of pairing
    them, which avoids a join explosion for frequently overwritten and requested objects.
    """
    requested_objects = requests.select(*OBJECT_ADDRESS).distinct()
    versions = skew_join(
        uploads, requested_objects, OBJECT_ADDRESS, "left_semi"
    ).select(
        *OBJECT_ADDRESS,
        F.col("put_at").alias("requested_at"),
        F.col("delivery_id").alias("request_id"),
        F.struct("put_at", "delivery_id").alias("version"),
    )
    timeline = requests.unionByName(versions, allowMissingColumns=True)
    timeline = timeline.withColumn("is_request", F.isnull("version"))
    order = ["requested_at", "is_request", "request_id"]
    resolved = max_preceding(
        timeline, OBJECT_ADDRESS, order, {"latest": "version"}, scratch
    )
    return resolved.where("is_request").select(*requests.columns, "latest.*")
