"""Checkpoints of a load's written but uncommitted sales and rejects, reused on restart.

The rows are determined by the lake version, the files and their order, the catalog and the library
version. The manifest that lists them is keyed on all of these, so only a load that would write the
same rows finds it. No snapshot references the rows yet, so they are invisible to readers.
"""

import json
from collections.abc import Sequence
from contextlib import suppress
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import tillhouse
from tillhouse.plans.run import Run
from tillhouse.schemas import ARRIVAL, COUNTERS, REJECTS, SALES, Table
from tillhouse.sources.lake import Lake
from tillhouse.sources.store import Part

_FILE_COUNTERS = Table(
    "_written",
    {"file_id": "string", **dict.fromkeys(COUNTERS, "bigint"), "blocked": "boolean"},
)


class WrittenRows:
    """The checkpoint for loading a given set of pending files."""

    def __init__(
        self, lake: Lake, pending: DataFrame, catalog: DataFrame | None, run: Run
    ):
        # Ignore the run's start time: it is the same for all files and doesn't affect their order.
        time_cols = {
            "loaded_at": F.unix_micros(F.nullif("loaded_at", F.lit(run.started_at))),
            "requested_at": F.unix_micros("requested_at"),
        }
        files_digest = _digest(
            pending.select("sha256", "file_id", "origem", *ARRIVAL).withColumns(
                time_cols
            )
        )
        catalog_digest = (
            None if catalog is None else _digest(catalog.select("produto", "categoria"))
        )
        self._inputs = sha256(
            f"{tillhouse.__version__} {files_digest} {catalog_digest}".encode()
        ).hexdigest()
        self._lake = lake

    @property
    def _note(self) -> str:
        return f"{_FILE_COUNTERS.name}/{self._lake.version:010d}-{self._inputs}.json"

    def find(self) -> tuple[list[Part], DataFrame] | None:
        """Return the saved parts and per-file counters, or None if absent for this lake version."""
        if not self._lake.root.exists(self._note):
            return None
        manifest = json.loads(self._lake.root.read_text(self._note))
        *parts, counters_part = (
            Part(t, *manifest[t.name]) for t in (SALES, REJECTS, _FILE_COUNTERS)
        )
        return parts, self._lake.read(_FILE_COUNTERS, [counters_part])

    def keep(
        self, parts: Sequence[Part], counters: DataFrame
    ) -> tuple[list[Part], DataFrame]:
        """Checkpoint fully written parts with their counters, and return them as `find` would."""
        root = self._lake.root
        counters_part = self._lake.write(_FILE_COUNTERS, counters)
        manifest = {
            part.table.name: [part.folder, part.marks]
            for part in (*parts, counters_part)
        }
        temp_path = f"{_FILE_COUNTERS.name}/draft-{uuid4().hex}"
        root.write_text(temp_path, json.dumps(manifest))
        with suppress(FileExistsError):
            root.move(temp_path, self._note)
        return list(parts), self._lake.read(_FILE_COUNTERS, [counters_part])


def _digest(df: DataFrame) -> str:
    """Return an order-independent digest: the row count and the sum of the row hashes."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")
    row_count, hash_sum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{row_count}:{hash_sum}"
