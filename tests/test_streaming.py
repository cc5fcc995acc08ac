"""Tests for streaming jobs. Each delivery starts a new query, so it also exercises a restart."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    START,
    timestamp_at,
    create_df,
    line,
    make_notification,
    make_record,
    make_sale,
    make_sales_file,
    make_upload,
)
from tests.comparing import rows
from tests.scenario import (
    HUGE_SALES,
    OUTCOME_COLUMNS,
    EXPECTED_OUTCOMES,
    SCENARIO_UPLOADS,
    assert_scenario_loaded,
)
from tillhouse.functions.dates import WEEK
from tillhouse.plans.gold import gold_is_stale
from tillhouse.schemas import (
    EVENTS,
    NOTIFICATIONS,
    OUTCOMES,
    RAW_RECORDS,
    SALES,
    UPLOADS,
)
from tillhouse.sources.store import TableStore
from tillhouse.streaming import loads, monitors, sessions, sink, unnotified
from tillhouse.streaming.replay import Replay, backfill
from tillhouse.streaming.sink import AVAILABLE_NOW_TRIGGER, read_stream


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that appends rows to source tables and runs a streaming job until idle."""
    monkeypatch.setattr(sink, "BATCHES_BETWEEN_MERGES", 2)
    monkeypatch.setattr("tillhouse.plans.load.LOADS_BETWEEN_COMPACTIONS", 2)

    def append_and_run(start_query, rows_by_table):
        streams = []
        for table, new_rows in rows_by_table.items():
            source_dir = str(tmp_path / table.name)
            create_df(spark, table, new_rows).coalesce(1).write.mode("append").parquet(
                source_dir
            )
            streams.append(read_stream(spark, source_dir, table))
        start_query(*streams, trigger=AVAILABLE_NOW_TRIGGER).awaitTermination()

    return append_and_run


def crash(*args):
    raise InterruptedError("planned stop")


@pytest.mark.parametrize("in_order", [True, False])
def test_replay_delivers_each_row_exactly_once_across_batches(spark, store, in_order):
    notifications_df = create_df(
        spark, NOTIFICATIONS, [make_notification(n, n // 4 / 3) for n in range(90)] * 2
    )
    if in_order:
        replay = Replay.in_order(notifications_df, "received_at")
    else:
        replay = Replay.in_any_order(notifications_df, ["notification_id"])
    batches = []

    def start_query(stream, trigger):
        def collect_batch(batch):
            batches.append(rows(batch.rows, "notification_id"))

        return sink.start_stream(stream, store, "noted", collect_batch, trigger)

    backfill(start_query, replay)
    delivered = [row for batch in batches for row in batch]
    assert len(batches) == 3 and sorted(delivered) == rows(
        notifications_df, "notification_id"
    )
    assert (delivered == sorted(delivered)) is in_order


def test_upload_loads_are_consistent_across_batch_boundaries_and_crash(
    lake, catalog, deliver
):
    start_query = partial(loads.start_upload_loads, lake, catalog)
    with pytest.raises(StreamingQueryException, match="planned stop"):
        deliver(
            partial(start_query, after_batch=crash), {UPLOADS: SCENARIO_UPLOADS[:4]}
        )
    deliver(start_query, {UPLOADS: SCENARIO_UPLOADS[4:]})
    assert rows(lake.read(OUTCOMES), *OUTCOME_COLUMNS) == EXPECTED_OUTCOMES
    revenues = [
        total
        for _, total in rows(lake.read(OUTCOMES), "delivery_id", "faturamento_total")
    ]
    assert revenues == [30, 30, 50, 50, *[Decimal("50.05")] * 4, 30]
    assert len(lake.parts(SALES)) == 1
    deliver(start_query, {UPLOADS: SCENARIO_UPLOADS})
    assert_scenario_loaded(lake)


@pytest.mark.filterwarnings("ignore::tillhouse.plans.gold.StaleGoldWarning")
def test_stream_continues_after_gold_revenue_overflow(lake, catalog, deliver):
    start_query = partial(loads.start_upload_loads, lake, catalog)
    deliver(start_query, {UPLOADS: HUGE_SALES})
    deliver(
        start_query,
        {UPLOADS: [make_upload(3, "V_N1_3.csv", make_sales_file(line("z")))]},
    )
    assert rows(lake.read(OUTCOMES), "quantidade_vendas") == [(1,), (102,), (103,)]
    assert lake.read(SALES).count() == 103 and gold_is_stale(lake)


def test_each_write_to_watched_folder_creates_one_delivery(lake, catalog, tmp_path):
    landing_dir = tmp_path / "in box"
    (landing_dir / "100% ação").mkdir(parents=True)

    def write_and_ingest(files: dict[str, bytes], after_batch=None) -> None:
        for name, content in files.items():
            (landing_dir / name).write_bytes(content)
        query = loads.start_folder_loads(
            lake, catalog, str(landing_dir), AVAILABLE_NOW_TRIGGER, after_batch
        )
        query.awaitTermination()

    hidden_files = {"_N1_x": make_sales_file(line("a", "2")), ".N1_N1_x": b""}
    with pytest.raises(StreamingQueryException, match="planned stop"):
        write_and_ingest(
            {**hidden_files, "100% ação/V_N1_1": make_sales_file(line("a"))}, crash
        )
    write_and_ingest({"100% ação/V_N1_1": make_sales_file(line("b")), ".N1_N1_x": b""})
    version = lake.version
    write_and_ingest({})
    assert lake.version == version
    assert rows(
        lake.read(OUTCOMES), "object_key", "status", "gravadas", "quantidade_vendas"
    ) == [
        (".N1_N1_x", "duplicado", 0, 1),
        (".N1_N1_x", "ok", 0, 0),
        ("100% ação/V_N1_1", "ok", 1, 1),
        ("100% ação/V_N1_1", "ok", 1, 2),
        ("_N1_x", "ok", 0, 1),
    ]


def test_notifications_trigger_loads_once(spark, lake, catalog, deliver):
    uploads = [
        make_upload(1, "in box/V_N1_1.csv", make_sales_file(line("a")), second=5)
    ]
    start_query = partial(
        loads.start_notified_loads,
        lake,
        catalog,
        lambda: create_df(spark, UPLOADS, uploads),
    )
    key = uploads[0]["object_key"]
    notification = make_notification(2, 5, key, "gone", key)
    deliver(start_query, {NOTIFICATIONS: [{**make_notification(0, 0), "body": "{cut"}]})
    deliver(
        start_query,
        {NOTIFICATIONS: [make_notification(1, 4, key), notification, notification]},
    )
    uploads.append(make_upload(2, key, make_sales_file(line("b")), second=6))
    deliver(start_query, {NOTIFICATIONS: [notification, make_notification(3, 7, key)]})
    assert rows(
        lake.read(OUTCOMES), "request_id", "record_index", "delivery_id", "status"
    ) == [
        (1, 0, None, "ausente"),
        (2, 0, 1, "ok"),
        (2, 1, None, "ausente"),
        (2, 2, 1, "duplicado"),
        (3, 0, 2, "ok"),
    ]
    assert lake.read(EVENTS).count() == 5


def test_notification_loads_file_overwritten_on_disk(lake, catalog, deliver, tmp_path):
    (tmp_path / "landing").mkdir()
    start_query = partial(
        loads.start_notified_folder_loads, lake, catalog, str(tmp_path / "landing")
    )
    for n, sales in enumerate([[line("a")], [line("a", "2"), line("b")]]):
        (tmp_path / "landing/V_N1_é +1").write_bytes(make_sales_file(*sales))
        deliver(start_query, {NOTIFICATIONS: [make_notification(n, n, "V_N1_é +1")]})
    assert rows(lake.read(SALES), "venda_id_origem", "quantidade") == [
        ("a", 1),
        ("b", 1),
    ]


def test_state_recovers_from_crash_after_commit(store, deliver, monkeypatch):
    start_query = partial(monitors.start_live_mart, store)
    original_commit = TableStore.commit
    deliver(
        start_query,
        {
            SALES: [
                make_sale("a", ingested_at=timestamp_at(9)),
                make_sale("b", filial=""),
            ]
        },
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            TableStore,
            "commit",
            lambda *args, **kwargs: crash(original_commit(*args, **kwargs)),
        )
        deliver(start_query, {SALES: [make_sale("a", "-4.00")]})
    deliver(start_query, {SALES: [make_sale("c", "3.00")]})
    assert rows(store.read(monitors.LIVE_MART)) == [
        ("", "Cozinha", 10, 1, 10, START),
        ("N1", "Cozinha", 9, 3, 3, timestamp_at(9)),
    ]


def test_keeps_earliest_record_when_it_arrives_late(store, catalog, deliver):
    start_query = partial(monitors.start_first_versions, store, catalog)
    deliver(
        start_query,
        {
            RAW_RECORDS: [
                make_record("f2", 2, "a", received_at=timestamp_at(10**8)),
                make_record("f2", 3, "b"),
            ]
        },
    )
    deliver(
        start_query,
        {
            RAW_RECORDS: [
                make_record("f1", 2, "a", quantidade="0"),
                make_record("f1", 3, " a "),
            ]
        },
    )
    assert rows(monitors.read_first_versions(store)) == [
        ("N1", "a", "f1", 3, START, 2),
        ("N1", "b", "f2", 3, START, 1),
    ]
    assert store.read(monitors.SALE_VERSIONS).count() == 2


def test_reject_alert_is_raised_and_cleared(store, catalog, deliver):
    start_query = partial(monitors.start_reject_alerts, store, catalog)
    records = [make_record("f", n, "" if n < 3 else "a") for n in range(30)]
    expected_alerts = {19: [], 20: [("N1", date(2025, 8, 1), 20, 3, 0.15)], 30: []}
    for begin, end in [(0, 19), (19, 20), (20, 30)]:
        deliver(start_query, {RAW_RECORDS: records[begin:end]})
        assert rows(store.read(monitors.REJECT_ALERTS)) == expected_alerts[end]


def test_hourly_counts_deduplicate_across_batches(store, deliver):
    start_query = partial(monitors.start_hourly_arrivals, store)
    notification = make_notification(1, 0, "a", "a", "b")
    deliver(
        start_query,
        {NOTIFICATIONS: [make_notification(4, 3600, "a"), notification, notification]},
    )
    deliver(
        start_query,
        {
            NOTIFICATIONS: [
                notification,
                make_notification(2, 3599, "b", "c"),
                make_notification(3, 1),
            ]
        },
    )
    assert rows(store.read(monitors.HOURLY_ARRIVALS)) == [
        (START, 3, 1, 5, 3),
        (timestamp_at(3600), 1, 0, 1, 1),
    ]


def test_late_upload_merges_two_sessions(store, deliver):
    start_query = partial(sessions.start_upload_sessions, store)
    offsets = [0, 3600, 5401]
    deliver(
        start_query,
        {UPLOADS: [make_upload(offset, "V_N1_1", b"ab", offset) for offset in offsets]},
    )
    assert store.read(sessions.SESSIONS).count() == 3
    deliver(
        start_query,
        {
            UPLOADS: [
                make_upload(7, "V_N1_2", b"c", 1800),
                make_upload(8, "V_n1_1", b"", 5000),
            ]
        },
    )
    assert rows(store.read(sessions.SESSIONS)) == [
        ("N1", START, timestamp_at(3600), 3, 2, 5),
        ("N1", timestamp_at(5401), timestamp_at(5401), 1, 1, 2),
        ("n1", timestamp_at(5000), timestamp_at(5000), 1, 1, 0),
    ]


def test_session_extends_in_both_directions_across_week_boundary(store, deliver):
    start_query = partial(sessions.start_upload_sessions, store)
    week_boundary = -int(START.timestamp()) % WEEK
    for offsets in ([-3000, -1500, 100], [-4700], [1800]):
        deliver(
            start_query,
            {
                UPLOADS: [
                    make_upload(n, "V_N1_1", b"a", week_boundary + n) for n in offsets
                ]
            },
        )
    assert rows(store.read(sessions.SESSIONS)) == [
        (
            "N1",
            timestamp_at(week_boundary - 4700),
            timestamp_at(week_boundary + 1800),
            5,
            1,
            5,
        )
    ]


@pytest.mark.parametrize(
    ("job", "others"),
    [
        (sessions.start_upload_sessions, {}),
        (unnotified.start_unnotified_uploads, {NOTIFICATIONS: []}),
    ],
)
def test_batch_does_not_scan_earlier_weeks(
    store, deliver, tmp_path, monkeypatch, job, others
):
    monkeypatch.setattr(sink, "BATCHES_BETWEEN_MERGES", 9)
    history = [make_upload(week, "V_N1_1", b"a", -week * WEEK) for week in range(2, 12)]
    deliver(partial(job, store), {UPLOADS: history, **others})
    old_files = list((tmp_path / "store").rglob("*.parquet"))
    for path in old_files:
        # Corrupt the file so that any job that reads it fails.
        path.write_bytes(b"not Parquet")
    deliver(partial(job, store), {UPLOADS: [make_upload(1, "V_N1_1", b"a")], **others})
    assert len(old_files) >= 10 and store.version == 2


def test_events_match_only_within_five_minutes_after_upload(store, deliver):
    start_query = partial(unnotified.start_unnotified_uploads, store)
    delays = {"early": -0.000001, "at once": 0, "just in time": 300, "late": 300.000001}
    uploads = [make_upload(n, key, b"", 100) for n, key in enumerate(delays)]
    events = [
        make_notification(n, 100 + delay, key)
        for n, (key, delay) in enumerate(delays.items())
    ]
    deliver(start_query, {UPLOADS: uploads[:2], NOTIFICATIONS: events[2:]})
    assert rows(store.read(unnotified.UNNOTIFIED_UPLOADS), "object_key") == [
        ("at once",),
        ("early",),
    ]
    deliver(start_query, {UPLOADS: uploads[2:], NOTIFICATIONS: events[:2] * 2})
    assert rows(store.read(unnotified.UNNOTIFIED_UPLOADS), "object_key") == [
        ("early",),
        ("late",),
    ]
