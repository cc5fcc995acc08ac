"""Streaming jobs backfilled from the stored tables; each returns its final result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.queries.loads import OUTCOME_COLUMNS
from tillhouse.queries.workspace import empty_lake, empty_store
from tillhouse.schemas import (
    CATALOG,
    GOLD_BRANCHES,
    NOTIFICATIONS,
    OUTCOMES,
    RAW_RECORDS,
    RECORD_KEY,
    SALES,
    UPLOADS,
)
from tillhouse.sources.dataset import read_repartitioned, read_table, read_tables
from tillhouse.streaming import loads, monitors, sessions, unnotified
from tillhouse.streaming.replay import Replay, backfill


def stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads as a stream and return the Gold branch table."""
    uploads, catalog = read_tables(spark, data_dir, UPLOADS, CATALOG)
    lake = empty_lake(spark)
    backfill(
        partial(loads.start_upload_loads, lake, catalog),
        Replay.in_order(uploads, "put_at"),
    )
    return lake.read(GOLD_BRANCHES).drop("atualizado_em")


def stream_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger loads from the notification stream and return the outcome of each event."""
    log, catalog = read_tables(spark, data_dir, NOTIFICATIONS, CATALOG)
    lake = empty_lake(spark)
    read_uploads = partial(read_table, spark, data_dir, UPLOADS)
    start_query = partial(loads.start_notified_loads, lake, catalog, read_uploads)
    backfill(start_query, Replay.in_order(log, "received_at"))
    return lake.read(OUTCOMES).select(
        F.col("request_id").alias("notification_id"),
        "record_index",
        "origem",
        "delivery_id",
        "sha256",
        *OUTCOME_COLUMNS,
    )


def stream_gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate sales KPIs per branch and category from a stream of stored sales."""
    store = empty_store(spark)
    sales = read_table(spark, data_dir, SALES)
    projected = sales.select(
        "venda_sk", "filial", "categoria", "valor_total", "ingested_at"
    )
    backfill(
        partial(monitors.start_live_mart, store),
        Replay.in_any_order(projected, ["venda_sk"]),
    )
    return store.read(monitors.LIVE_MART)


def stream_dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an out-of-order record stream, keeping each sale's earliest valid record."""
    store = empty_store(spark)
    catalog = read_table(spark, data_dir, CATALOG)
    backfill(
        partial(monitors.start_first_versions, store, catalog),
        _replay_records(spark, data_dir),
    )
    return monitors.read_first_versions(store)


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each origin and day with at least 20 records and over 10% invalid."""
    store = empty_store(spark)
    catalog = read_table(spark, data_dir, CATALOG)
    backfill(
        partial(monitors.start_reject_alerts, store, catalog),
        _replay_records(spark, data_dir),
    )
    return store.read(monitors.REJECT_ALERTS)


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notification messages, unusable messages, events and distinct objects per hour."""
    store = empty_store(spark)
    backfill(
        partial(monitors.start_hourly_arrivals, store),
        _replay_notifications(spark, data_dir),
    )
    return store.read(monitors.HOURLY_ARRIVALS)


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each origin's uploads with a 30-minute inactivity gap."""
    store = empty_store(spark)
    uploads = read_table(spark, data_dir, UPLOADS)
    replay = Replay.in_any_order(uploads, ["delivery_id"])
    backfill(partial(sessions.start_upload_sessions, store), replay)
    return store.read(sessions.SESSIONS)


def stream_unnotified_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads with no matching arrival event within five minutes."""
    store = empty_store(spark)
    uploads = read_table(spark, data_dir, UPLOADS).drop("content")
    replays = Replay.in_any_order(uploads, ["delivery_id"]), _replay_notifications(
        spark, data_dir
    )
    backfill(partial(unnotified.start_unnotified_uploads, store), *replays)
    return store.read(unnotified.UNNOTIFIED_UPLOADS)


def _replay_records(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.in_any_order(
        read_repartitioned(spark, data_dir, RAW_RECORDS, RECORD_KEY), RECORD_KEY
    )


def _replay_notifications(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.in_any_order(
        read_table(spark, data_dir, NOTIFICATIONS), ["notification_id"]
    )
