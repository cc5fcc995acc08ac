"""Registry of streaming monitors, keyed by CLI name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schemas import NOTIFICATIONS, RAW_RECORDS, SALES, UPLOADS, Table
from tillhouse.sources.store import TableStore
from tillhouse.streaming import monitors, sessions, unnotified


@dataclass(frozen=True)
class Monitor:
    """Monitor definition. `start` takes a store, the catalog if needed, and a stream per input."""

    start: Callable[..., StreamingQuery]
    inputs: list[Table]
    result: Callable[[TableStore], DataFrame]
    needs_catalog: bool = False


def _table(table: Table) -> Callable[[TableStore], DataFrame]:
    return lambda store: store.read(table)


MONITORS = {
    "live-mart": Monitor(monitors.start_live_mart, [SALES], _table(monitors.LIVE_MART)),
    "first-versions": Monitor(
        monitors.start_first_versions,
        [RAW_RECORDS],
        monitors.read_first_versions,
        needs_catalog=True,
    ),
    "reject-alerts": Monitor(
        monitors.start_reject_alerts,
        [RAW_RECORDS],
        _table(monitors.REJECT_ALERTS),
        needs_catalog=True,
    ),
    "hourly-arrivals": Monitor(
        monitors.start_hourly_arrivals,
        [NOTIFICATIONS],
        _table(monitors.HOURLY_ARRIVALS),
    ),
    "sessions": Monitor(
        sessions.start_upload_sessions, [UPLOADS], _table(sessions.SESSIONS)
    ),
    "unnotified": Monitor(
        unnotified.start_unnotified_uploads,
        [UPLOADS, NOTIFICATIONS],
        _table(unnotified.UNNOTIFIED_UPLOADS),
    ),
}
