"""UTC timestamp helpers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def resolve_run_time(now: datetime | None) -> datetime:
    """Return the run timestamp for output rows: ``now`` if given, otherwise the current time."""
    return now or datetime.now(timezone.utc)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact, signed number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


# Default run timestamp for jobs that return their tables, so that output is comparable across runs.
FIXED_RUN_TIME = utc("2026-01-01")
