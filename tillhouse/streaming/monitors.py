"""Stateful streaming aggregations. No watermark is set, so late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import utc_date, utc_hour
from tillhouse.functions.money import safe_divide, revenue
from tillhouse.operators.gold import with_average_ticket
from tillhouse.operators.keyed import first_per_key, last_per_key
from tillhouse.operators.notifications import parse_notification_body
from tillhouse.operators.silver import BACKLOG_ORDER
from tillhouse.operators.validation import first_failed_rule, flag_failed_rules
from tillhouse.schemas import AMOUNT, OBJECT_ADDRESS, REVENUE, SALE_KEY, Table
from tillhouse.sources.store import TableStore
from tillhouse.streaming.sink import (
    CONTINUOUS_MICROBATCH_TRIGGER,
    Batch,
    Trigger,
    compact_log,
    start_stream,
    upsert_rows,
)

LIVE_MART = Table(
    "gold_vendas_por_filial_categoria",
    {
        "filial": "string",
        "categoria": "string",
        "faturamento": REVENUE,
        "quantidade_vendas": "bigint",
        "ticket_medio": AMOUNT,
        "last_ingested_at": "timestamp",
    },
)
SALE_VERSIONS = Table(
    "sale_versions",
    {
        "origem": "string",
        "venda_id_origem": "string",
        "file_id": "string",
        "linha_origem": "int",
        "received_at": "timestamp",
        "copies": "bigint",
        "batch": "bigint",
    },
)
REJECT_ALERTS = Table(
    "reject_alerts",
    {
        "origem": "string",
        "received_day": "date",
        "records": "bigint",
        "invalid": "bigint",
        "invalid_rate": "double",
    },
)
_HOURLY_COUNT_COLUMNS = ["notifications", "without_event", "events", "objects"]
HOURLY_ARRIVALS = Table(
    "hourly_arrivals",
    {"hour_start": "timestamp", **dict.fromkeys(_HOURLY_COUNT_COLUMNS, "bigint")},
)


def start_live_mart(
    store: TableStore,
    sales: DataFrame,
    trigger: Trigger = CONTINUOUS_MICROBATCH_TRIGGER,
) -> StreamingQuery:
    """Maintain sales metrics per branch and category in `LIVE_MART` without rescanning Silver."""
    key_cols = ["filial", "categoria"]
    totals_df = sales.groupBy(*key_cols).agg(
        revenue("valor_total").alias("faturamento"),
        F.count("*").alias("quantidade_vendas"),
        F.max("ingested_at").alias("last_ingested_at"),
    )

    def write_batch(batch: Batch) -> None:
        merged_df = upsert_rows(store.read(LIVE_MART), batch.rows, key_cols)
        store.commit(replace=[store.write(LIVE_MART, merged_df)], marks=batch.marks)

    return start_stream(
        with_average_ticket(totals_df), store, LIVE_MART.name, write_batch, trigger
    )


def start_first_versions(
    store: TableStore,
    catalog: DataFrame,
    records: DataFrame,
    trigger: Trigger = CONTINUOUS_MICROBATCH_TRIGGER,
) -> StreamingQuery:
    """Track each sale's earliest valid record and occurrence count; see `read_first_versions`.

    With one row per sale, the result is too large to rewrite, so each batch appends changed rows.
    """
    valid_df = flag_failed_rules(records, catalog).where(first_failed_rule().isNull())
    earliest_df = first_per_key(
        valid_df.select(*SALE_KEY, *BACKLOG_ORDER),
        SALE_KEY,
        BACKLOG_ORDER,
        copies=F.count("*"),
    )

    def write_batch(batch: Batch) -> None:
        updates_df = batch.rows.withColumn("batch", F.lit(batch.number))
        store.commit(append=[store.write(SALE_VERSIONS, updates_df)], marks=batch.marks)
        if batch.merge_is_due:
            compact_log(store, SALE_VERSIONS, _get_latest_versions)

    return start_stream(
        earliest_df, store, SALE_VERSIONS.name, write_batch, trigger, large_state=True
    )


def read_first_versions(store: TableStore) -> DataFrame:
    """Return each sale's earliest valid record, as of the last committed batch."""
    return _get_latest_versions(store.read(SALE_VERSIONS)).drop("batch")


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    return last_per_key(versions_df, SALE_KEY, ["batch"]).select(*SALE_VERSIONS.columns)


def start_reject_alerts(
    store: TableStore,
    catalog: DataFrame,
    records: DataFrame,
    trigger: Trigger = CONTINUOUS_MICROBATCH_TRIGGER,
    min_records: int = 20,
    max_invalid_percent: int = 10,
) -> StreamingQuery:
    """Maintain `REJECT_ALERTS` for each origin and day whose invalid rate exceeds the threshold.

    An alert is cleared when later records bring that day's rate back within the threshold.
    """
    key_cols = ["origem", "received_day"]
    total = F.col("records")
    invalid = F.col("invalid")
    daily_counts_df = (
        flag_failed_rules(records, catalog)
        .groupBy("origem", utc_date("received_at").alias("received_day"))
        .agg(
            F.count("*").alias("records"), F.count(first_failed_rule()).alias("invalid")
        )
        .withColumn("invalid_rate", safe_divide(invalid, total))
    )

    def write_batch(batch: Batch) -> None:
        merged_df = upsert_rows(store.read(REJECT_ALERTS), batch.rows, key_cols)
        alerts_df = merged_df.where(
            (total >= min_records) & (invalid * 100 > total * max_invalid_percent)
        )
        store.commit(replace=[store.write(REJECT_ALERTS, alerts_df)], marks=batch.marks)

    return start_stream(
        daily_counts_df, store, REJECT_ALERTS.name, write_batch, trigger
    )


def start_hourly_arrivals(
    store: TableStore,
    notifications: DataFrame,
    trigger: Trigger = CONTINUOUS_MICROBATCH_TRIGGER,
) -> StreamingQuery:
    """Maintain hourly counts of distinct notifications, events and objects in `HOURLY_ARRIVALS`.

    State holds one small entry per notification and per object in each hour, rather than one set
    per hour, so a busy hour doesn't cause skew. Only first-seen entries increment the counts.
    """
    exploded_df = (
        notifications.withColumn(
            "objects", parse_notification_body("body")
        ).withColumns(
            {"hour_start": utc_hour("received_at"), "events": F.size("objects")}
        )
        # Append a null sentinel to emit one row for the notification itself.
        .withColumn("object", F.explode(F.array_append("objects", F.lit(None))))
    )
    is_notification = F.isnull("object")
    entries_df = exploded_df.select(
        "hour_start",
        *(
            F.when(is_notification, F.col(name)).alias(name)
            for name in ("notification_id", "events")
        ),
        *(F.col("object")[name].alias(name) for name in OBJECT_ADDRESS),
    )

    def write_batch(batch: Batch) -> None:
        increments_df = batch.rows.select(
            "hour_start",
            F.isnotnull("notification_id").cast("int").alias("notifications"),
            F.col("events").eqNullSafe(0).cast("int").alias("without_event"),
            F.coalesce("events", F.lit(0)).alias("events"),
            F.isnull("notification_id").cast("int").alias("objects"),
        )
        by_hour = increments_df.unionByName(store.read(HOURLY_ARRIVALS)).groupBy(
            "hour_start"
        )
        totals_df = by_hour.agg(
            *(F.sum(name).alias(name) for name in _HOURLY_COUNT_COLUMNS)
        )
        store.commit(
            replace=[store.write(HOURLY_ARRIVALS, totals_df)], marks=batch.marks
        )

    deduped_df = _deduplicate_stream(entries_df)
    return start_stream(
        deduped_df, store, HOURLY_ARRIVALS.name, write_batch, trigger, large_state=True
    )


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it.

    `dropDuplicates` would shuffle all duplicates of a row to one task; an aggregation combines them
    map-side first. A row is new as long as all its occurrences share the same batch timestamp.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    grouped = stream_df.withColumn("batch_time", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return grouped.agg(is_new.alias("is_new")).where("is_new").drop("is_new")
