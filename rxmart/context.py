"""Run parameters shared by the jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class RunContext:
    """Parameters of one batch run.

    report_week: the Saturday that closes the reporting period; rules and
        parameters must be valid on this day.
    cycle_id / data_date: identify the batch cycle being published.
    as_of: load time stamped on dimension versions.
    markets: optional market shard; None runs every market.
    """

    report_week: dt.date = dt.date(2026, 12, 26)
    cycle_id: str = "C2026W52"
    as_of: dt.datetime = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    open_end: dt.datetime = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)
    markets: tuple[str, ...] | None = None
    list_size: int = 10
    deviation_threshold: float = 5.0
    late_after_days: int = 13
    allowed_lateness_days: int = 28
    trend_weeks: int = 13
    extra: dict = field(default_factory=dict, compare=False)


DEFAULT_RUN = RunContext()
