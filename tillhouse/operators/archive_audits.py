"""Verify archive checksums and reconcile the archive with the ledger and stored rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero
from tillhouse.functions.objects import bronze_uri, content_hash
from tillhouse.operators.keyed import skew_join, flag_present, prefilter_history
from tillhouse.operators.ledger import is_completed
from tillhouse.operators.silver import VALUE_COLUMNS
from tillhouse.operators.validation import check_records
from tillhouse.schemas import RECORD_KEY, SALE_KEY
from tillhouse.sources.scratch import Scratch

RECORD_FINDINGS = ("confirmed", "altered", "repeated", "deduplicated", "lost")


def _has_valid_checksum() -> Column:
    return content_hash("content").eqNullSafe(F.col("sha256"))


def archive_findings(ledger: DataFrame, archived: DataFrame) -> DataFrame:
    """Report the first failed check, if any, for each content hash in the ledger or archive.

    A copy is valid if its content matches the hash it is stored under. A link is a ledger row's
    `bronze_uri`, and is broken unless it points to a valid copy. Content is hashed before the
    shuffle, and both tables are combined in a single aggregation by hash and URI.
    """
    copies = archived.select(
        "sha256",
        bronze_uri(F.col("ingest_date"), "origem", "sha256", "original_name").alias(
            "bronze_uri"
        ),
        F.when(_has_valid_checksum(), F.length("content")).alias("sound_size"),
    )
    ledger_entries = ledger.select(
        "sha256", "bronze_uri", "size_bytes", is_completed().alias("completed")
    )
    uri_stats = (
        copies.unionByName(ledger_entries, allowMissingColumns=True)
        .groupBy("sha256", "bronze_uri")
        .agg(
            F.count("completed").alias("ledger_rows"),
            F.count_if(F.isnull("completed")).alias("copies"),
            F.count("sound_size").alias("sound_copies"),
            F.max("completed").alias("completed"),
            F.min(F.coalesce("sound_size", "size_bytes")).alias("least_size"),
            F.max(F.coalesce("sound_size", "size_bytes")).alias("greatest_size"),
        )
    )
    link_count = F.when(F.isnotnull("bronze_uri"), F.col("ledger_rows")).otherwise(0)
    ledger_count, copy_count, valid_count = (
        F.sum(name) for name in ("ledger_rows", "copies", "sound_copies")
    )
    broken_link_count = F.sum(
        F.when(F.col("sound_copies") == 0, link_count).otherwise(0)
    )
    should_be_archived = (F.count_if("completed") > 0) | (F.sum(link_count) > 0)
    finding = (
        F.when(
            copy_count == 0,
            F.when(should_be_archived, "missing").otherwise("not_archived"),
        )
        .when(valid_count == 0, "damaged")
        .when(ledger_count == 0, "unregistered")
        .when(F.min("least_size") < F.max("greatest_size"), "wrong_size")
        .when(valid_count < copy_count, "damaged_copy")
        .when(broken_link_count > 0, "wrong_address")
        .when(F.sum(link_count) == 0, "no_address")
        .when(copy_count > 1, "stored_twice")
        .otherwise("ok")
    )
    return uri_stats.groupBy("sha256").agg(
        ledger_count.alias("ledger_rows"),
        copy_count.alias("copies"),
        valid_count.alias("sound_copies"),
        broken_link_count.alias("broken_links"),
        finding.alias("finding"),
    )


def reread_files(ledger: DataFrame, archived: DataFrame) -> DataFrame:
    """Return the archived `content` of each completed file with a checksum-verified copy."""
    valid_copies = (
        archived.where(_has_valid_checksum())
        .select("sha256", "content")
        .dropDuplicates(["sha256"])
    )
    completed_files = ledger.where(is_completed())
    return skew_join(completed_files, valid_copies, ["sha256"]).select(
        "file_id", "origem", "content"
    )


def record_findings(
    parsed: DataFrame,
    files: DataFrame,
    sales: DataFrame,
    rejects: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Return a `finding` and a `stored_rows` count for each raw record in the given files.

    A record with one stored row is 'confirmed' or 'altered'; with several, it is 'repeated'. With
    none, it is 'deduplicated' if its sale key exists in Silver, otherwise 'lost'. Stored rows from
    these files with no matching record are 'unsourced'. Values are compared by 64-bit hash to avoid
    shuffling them. Catalog checks are skipped because the catalog may have changed since the load.
    """
    sale_hash = F.xxhash64("venda_id_origem", *VALUE_COLUMNS, "valor_total")
    reject_hash = F.xxhash64("payload_raw")
    expected = check_records(parsed, None).select(
        *RECORD_KEY,
        *SALE_KEY,
        F.when(F.isnull("motivo"), sale_hash).alias("as_sale"),
        reject_hash.alias("as_reject"),
    )
    stored = (
        sales.select(*RECORD_KEY, sale_hash.alias("digest"))
        .union(rejects.select(*RECORD_KEY, reject_hash))
        .join(files.select("file_id"), "file_id", "left_semi")
        .groupBy(*RECORD_KEY)
        .agg(F.count("*").alias("stored_rows"), F.max("digest").alias("digest"))
    )
    finding = (
        F.when(F.isnull("as_reject"), "unsourced")
        .when(F.col("stored_rows") > 1, "repeated")
        .when(F.col("digest").isin(F.col("as_sale"), F.col("as_reject")), "confirmed")
        .when(F.col("stored_rows") == 1, "altered")
    )
    reconciled, metrics = scratch.stage_measured(
        expected.join(stored, RECORD_KEY, "full").select(
            *RECORD_KEY,
            *(
                F.when(F.isnull("stored_rows"), F.col(name)).alias(name)
                for name in SALE_KEY
            ),
            null_to_zero("stored_rows").alias("stored_rows"),
            finding.alias("finding"),
        ),
        rowless=F.count_if(F.isnull("finding")),
    )
    unmatched = reconciled.where(F.isnull("finding"))
    candidate_sales = prefilter_history(sales, unmatched, SALE_KEY, metrics["rowless"])
    unmatched_findings = flag_present(
        unmatched, candidate_sales, SALE_KEY, "stored"
    ).withColumn("finding", F.when(F.col("stored"), "deduplicated").otherwise("lost"))
    columns = [*RECORD_KEY, "finding", "stored_rows"]
    return (
        reconciled.where(F.isnotnull("finding"))
        .select(*columns)
        .union(unmatched_findings.select(*columns))
    )


def findings_per_file(
    ledger: DataFrame, files: DataFrame, findings: DataFrame
) -> DataFrame:
    """Count each completed file's records by finding. Counts are null for files not in `files`."""
    finding = F.col("finding")
    counts = findings.groupBy("file_id").agg(
        F.count_if(finding != "unsourced").alias("records"),
        *(F.count_if(finding == name).alias(name) for name in RECORD_FINDINGS),
        F.sum(F.when(finding == "unsourced", F.col("stored_rows"))).alias("unsourced"),
    )
    audited_files = files.select("file_id").join(counts, "file_id", "left").fillna(0)
    return (
        ledger.where(is_completed())
        .select("file_id")
        .join(audited_files, "file_id", "left")
    )
