"""Job run metadata, recorded on the rows that the run writes."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from uuid import uuid4


@dataclass(frozen=True)
class Run:
    """A run's id and start time, set before any task starts so retries write the same values."""

    id: str = field(default_factory=lambda: str(uuid4()))
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    @property
    def processing_date(self) -> date:
        return self.started_at.astimezone(UTC).date()
