"""Deduplication and change detection: which typed sales to insert, update or delete in Silver."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero
from tillhouse.operators import keyed
from tillhouse.operators.keyed import (
    anti_join,
    skew_join,
    count_by,
    first_per_key,
    last_per_key,
    prefilter_history,
)
from tillhouse.operators.validation import check_records
from tillhouse.schemas import RECORD_KEY, REVENUE, SALE_FIELDS, SALE_KEY, Reason
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import Scratch

# Processing order for records that have already been parsed from their files.
BACKLOG_ORDER = ["received_at", *RECORD_KEY]
STORED_ORDER = ["ingested_at", "venda_sk"]
# Sale attributes reported by the branch; the total is derived from them.
VALUE_COLUMNS = [
    "filial",
    "produto",
    "categoria",
    "data_venda",
    "quantidade",
    "valor_unitario",
]
# Minimum stored sales per batch key for broadcasting a large batch's keys to be worthwhile.
_STORED_PER_BROADCAST_KEY = 20


def key_stats(is_candidate: Column) -> Column:
    """Build an aggregate of the candidate count and the min and max of each key column."""
    values = {name: F.when(is_candidate, F.col(name)) for name in SALE_KEY}
    ranges = (
        F.array(F.min(value), F.max(value)).alias(name)
        for name, value in values.items()
    )
    return F.struct(F.count_if(is_candidate).alias("rows"), *ranges)


def possible_matches(
    stored: DataFrame, candidates: DataFrame, extent: Row
) -> DataFrame:
    """Return stored sales that may match the candidates, whose `key_stats` are given in `extent`.

    Silver's files are sorted by key, so the range filters let Parquet skip nearly all of them for
    a single-origin batch. The remaining rows are only shuffled if the batch is large.
    """
    return prefilter_history(
        _filter_by_key_range(stored, extent), candidates, SALE_KEY, extent["rows"]
    )


def _filter_by_key_range(stored: DataFrame, extent: Row) -> DataFrame:
    for name in SALE_KEY:
        stored = stored.where(F.col(name).between(*extent[name]))
    return stored


class SaleDeduplicator:
    """Deduplicates candidates against `stored` sales, given their `key_stats` in `extent`.

    For large batches, duplicate keys are first identified by hash, so only their rows are shuffled
    and compared. If there are too many duplicate keys to broadcast, all rows are shuffled.
    """

    def __init__(
        self, candidates: DataFrame, stored: DataFrame, extent: Row, scratch: Scratch
    ):
        self._contested, self._alone = candidates, None
        if _is_small_batch(extent["rows"], stored):
            self.stored = possible_matches(stored, candidates, extent)
            return
        self.stored = _filter_by_key_range(stored, extent)
        duplicate_hashes, metrics = scratch.stage_measured(
            keyed.duplicate_key_hashes(self.stored, candidates, SALE_KEY),
            keys=F.count("*"),
        )
        if metrics["keys"] <= keyed.MAX_BROADCAST_KEYS:
            self.stored = keyed.filter_by_hashes(
                self.stored, duplicate_hashes, SALE_KEY, "left_semi"
            )
            self._contested = keyed.filter_by_hashes(
                candidates, duplicate_hashes, SALE_KEY, "left_semi"
            )
            self._alone = keyed.filter_by_hashes(
                candidates, duplicate_hashes, SALE_KEY, "left_anti"
            )

    def new_sales(self, order: Sequence[str] = BACKLOG_ORDER) -> DataFrame:
        """Return the `new_sales` for the whole batch."""
        return self._with_uncontested(
            new_sales(self._contested, self.stored, order), {}
        )

    def corrections(self) -> DataFrame:
        """Return the `corrections` for the whole batch."""
        change_columns = {
            "action": F.lit("inserted"),
            "revenue_change": F.col("valor_total").cast(REVENUE),
        }
        return self._with_uncontested(
            corrections(self._contested, self.stored), change_columns
        )

    def _with_uncontested(
        self, deduplicated: DataFrame, columns: dict[str, Column]
    ) -> DataFrame:
        if self._alone is None:
            return deduplicated
        return deduplicated.unionByName(self._alone.withColumns(columns))


def _is_small_batch(rows: int, stored: DataFrame) -> bool:
    if rows <= keyed.MAX_SINGLE_TASK_ROWS:
        return True
    return (
        rows <= keyed.MAX_BROADCAST_KEYS
        and rows * _STORED_PER_BROADCAST_KEY <= stored.count()
    )


def new_sales(
    candidates: DataFrame, stored: DataFrame, order: Sequence[str] = BACKLOG_ORDER
) -> DataFrame:
    """Return the first candidate for each sale key that isn't already stored."""
    return anti_join(first_per_key(candidates, SALE_KEY, order), stored, SALE_KEY)


def dropped_duplicates(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the duplicates dropped by `new_sales`, each compared with the retained version."""
    scratch = Scratch(candidates.sparkSession)
    candidates, metrics = scratch.stage_measured(
        candidates, extent=key_stats(F.lit(True))
    )
    stored = possible_matches(stored, candidates, metrics["extent"])

    def select_versions(
        sales: DataFrame, is_incoming: bool, *order: Column | str
    ) -> DataFrame:
        sort_key = F.struct(F.lit(is_incoming), *order).cast(
            "struct<incoming: boolean, at: timestamp, file_id: string, position: bigint>"
        )
        return sales.select(
            *SALE_KEY,
            sort_key.alias("rank"),
            F.col("file_id").alias("winner_file_id"),
            F.struct(*VALUE_COLUMNS).alias("winner_values"),
        )

    versions = select_versions(
        stored, False, "ingested_at", F.lit(""), "venda_sk"
    ).unionByName(select_versions(candidates, True, *BACKLOG_ORDER))
    retained = first_per_key(versions, SALE_KEY, ["rank"], copies=F.count("*")).where(
        "copies > 1"
    )
    # A file has at most one candidate per sale, so `file_id` identifies the retained candidate.
    is_dropped = ~F.col("rank.incoming") | (F.col("file_id") != F.col("winner_file_id"))
    return (
        skew_join(candidates, retained, SALE_KEY)
        .where(is_dropped)
        .select(
            *RECORD_KEY,
            *SALE_KEY,
            "valor_total",
            "winner_file_id",
            (~F.col("rank.incoming")).alias("winner_stored"),
            (F.struct(*VALUE_COLUMNS) != F.col("winner_values")).alias("conflicting"),
        )
    )


def corrections(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return upserts: each sale's latest candidate, if new or different from any stored version.

    Adds the `action` and the `revenue_change` that results from replacing the stored rows.
    """
    values = F.struct(*VALUE_COLUMNS, "valor_total")
    # All stored rows equal the candidate if and only if both their min and max do.
    stored_stats = stored.groupBy(*SALE_KEY).agg(
        F.min(values).alias("lowest"),
        F.max(values).alias("highest"),
        F.sum("valor_total").alias("stored_total"),
    )
    is_changed = (F.col("lowest") != values) | (F.col("highest") != values)
    change_columns = {
        "action": F.when(F.isnull("stored_total"), "inserted").when(
            is_changed, "updated"
        ),
        "revenue_change": (F.col("valor_total") - null_to_zero("stored_total")).cast(
            REVENUE
        ),
    }
    return (
        last_per_key(candidates, SALE_KEY, BACKLOG_ORDER)
        .join(stored_stats, SALE_KEY, "left")
        .withColumns(change_columns)
        .where(F.isnotnull("action"))
        .drop("lowest", "highest", "stored_total")
    )


def check_violations() -> dict[str, Column]:
    """Map each Silver check constraint's name to a predicate that is true for violating rows."""
    quantity = F.col("quantidade")
    price = F.col("valor_unitario")
    total = F.col("valor_total")
    return {
        "bad_quantity": quantity <= 0,
        "bad_price": price <= 0,
        "bad_total": total <= 0,
        "total_mismatch": total != quantity * price,
    }


def violates_any_check() -> Column:
    return reduce(or_, check_violations().values())


def find_sales_to_remove(
    sales: DataFrame, ledger: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the `venda_sk` and `reason` of each orphaned, invalid or duplicate stored sale.

    Duplicates also get `kept_venda_sk`, the earliest otherwise valid row with the same sale key.
    Bad rows are rare, so they are first located using only file ids and key hashes. As long as
    those lists are small, Spark broadcasts them and avoids shuffling Silver.
    """
    hashed = sales.withColumn("key_hash", F.xxhash64(*SALE_KEY))
    unregistered_files = (
        sales.select("file_id").distinct().join(ledger, "file_id", "left_anti")
    )
    orphaned_files, duplicate_hashes = run_concurrently(
        sales.sparkSession,
        lambda: scratch.stage(unregistered_files.withColumn("orphaned", F.lit(True))),
        lambda: scratch.stage(
            count_by(hashed, ["key_hash"], "alike").where("alike > 1")
        ),
    )
    reason = F.when(F.col("orphaned"), "orphan").when(
        violates_any_check(), "constraint"
    )
    removal_candidates = scratch.stage(
        hashed.join(orphaned_files, "file_id", "left")
        .join(duplicate_hashes, "key_hash", "left")
        .where(reason.isNotNull() | F.isnotnull("alike"))
        .select(*SALE_KEY, *STORED_ORDER, reason.alias("reason"))
    )
    is_valid = F.isnull("reason")
    retained = (
        first_per_key(
            removal_candidates.where(is_valid),
            SALE_KEY,
            STORED_ORDER,
            copies=F.count("*"),
        )
        .where("copies > 1")
        .select(*SALE_KEY, F.col("venda_sk").alias("kept_venda_sk"))
    )
    is_duplicate = is_valid & (F.col("venda_sk") != F.col("kept_venda_sk"))
    return (
        skew_join(removal_candidates, retained, SALE_KEY, "left")
        .where(~is_valid | is_duplicate)
        .select(
            "venda_sk",
            F.coalesce("reason", F.lit("duplicate")).alias("reason"),
            F.when(is_duplicate, F.col("kept_venda_sk")).alias("kept_venda_sk"),
        )
    )


def retry_rejects(
    rejects: DataFrame,
    ledger: DataFrame,
    stored: DataFrame,
    catalog: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Revalidate records rejected by the product rule and assign each an `outcome`.

    Rows with the outcome 'recovered' are typed sales, ready to store. Payloads are unquoted, so
    those with extra commas can't be parsed safely and are marked 'ambiguous'.
    """
    payload_fields = F.col("cells")
    records = (
        rejects.where(F.col("motivo") == Reason.PRODUCT)
        .select(
            "id", *RECORD_KEY, "rejected_at", F.split("payload_raw", ",").alias("cells")
        )
        .join(ledger.select("file_id", "origem"), "file_id", "left")
        .withColumns(
            {
                field: F.get(payload_fields, index)
                for index, field in enumerate(SALE_FIELDS)
            }
        )
    )
    failure_reason = (
        F.when(F.isnull("origem"), "no_file")
        .when(F.size(payload_fields) != len(SALE_FIELDS), "ambiguous")
        .when(F.isnotnull("motivo") | F.isnotnull("violation"), "still_invalid")
    )
    validated = check_records(records, catalog).withColumn("outcome", failure_reason)
    validated, metrics = scratch.stage_measured(
        validated.drop("cells", "payload_raw", "motivo", "detalhe", "violation"),
        extent=key_stats(F.isnull("outcome")),
    )

    valid_records = validated.where(F.isnull("outcome"))
    order = ["rejected_at", "id"]
    stored = possible_matches(stored, valid_records, metrics["extent"])
    recovered = new_sales(valid_records.select(*SALE_KEY, *order), stored, order)
    recovered = recovered.select(*SALE_KEY, F.col("id").alias("recovered_id"))
    outcome = (
        F.when(F.isnull("recovered_id"), "already_stored")
        .when(F.col("recovered_id") != F.col("id"), "repeated")
        .otherwise("recovered")
    )
    return (
        skew_join(valid_records, recovered, SALE_KEY, "left")
        .withColumn("outcome", outcome)
        .drop("recovered_id")
        .unionByName(validated.where(F.isnotnull("outcome")))
    )
