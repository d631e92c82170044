"""Defaults shared by the jobs."""

from __future__ import annotations

import datetime as dt

DEFAULT_YEAR = 2025


def year_window(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def now_utc() -> dt.datetime:
    """Run time of a job, fixed once per call and passed into every operator that stamps rows."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
