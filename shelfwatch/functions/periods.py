"""Time windows relative to a run date ``D``.

Reports define "last week" differently (from ``D-7`` with no upper
bound, the half-open prior week ``[D-14, D-7)``, the closed trailing
month ``[D-30, D-1]``), and a date bound compared with a timestamp means
midnight of that date.  A :class:`Period` states its bounds once and
turns them into a predicate on a date or ``timestamp_ntz`` column.  The
bounds are literals, so Catalyst folds them and pushes them into the
Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def days_before(as_of: dt.date, days: int) -> dt.date:
    return as_of - dt.timedelta(days=days)


def midnight(day: dt.date) -> Column:
    """Midnight of ``day`` as a ``timestamp_ntz`` literal."""
    return F.lit(day).cast(T.TimestampNTZType())


def bound(day: dt.date, kind: str) -> Column:
    return midnight(day) if kind == "timestamp" else F.lit(day)


@dataclass(frozen=True)
class Period:
    """``start <= t`` and ``t < end`` (or ``t <= end`` when ``end_inclusive``).

    Either bound may be open (``None``).  Bounds are dates; on a timestamp
    column they mean midnight.
    """

    start: dt.date | None = None
    end: dt.date | None = None
    end_inclusive: bool = False

    def contains(self, column: "Column | str", kind: str = "timestamp") -> Column:
        c = F.col(column) if isinstance(column, str) else column
        tests = []
        if self.start is not None:
            tests.append(c >= bound(self.start, kind))
        if self.end is not None:
            end = bound(self.end, kind)
            tests.append(c <= end if self.end_inclusive else c < end)
        if not tests:
            return c.isNotNull()
        result = tests[0]
        for test in tests[1:]:
            result = result & test
        return result

    def union(self, other: "Period") -> "Period":
        """Smallest period covering both (used to scan once for two windows)."""
        starts = [p.start for p in (self, other)]
        start = None if None in starts else min(starts)
        if self.end is None or other.end is None:
            return Period(start, None)
        if self.end == other.end:
            return Period(start, self.end, self.end_inclusive or other.end_inclusive)
        later = self if self.end > other.end else other
        return Period(start, later.end, later.end_inclusive)


def since(as_of: dt.date, days: int) -> Period:
    """From midnight of ``D - days`` on, with no upper bound."""
    return Period(days_before(as_of, days))


def current_week(as_of: dt.date) -> Period:
    """``>= D-7``, no upper bound: up to eight calendar dates including ``D``."""
    return since(as_of, 7)


def prior_week(as_of: dt.date) -> Period:
    """``[D-14, D-7)``: exactly seven dates."""
    return Period(days_before(as_of, 14), days_before(as_of, 7))


def trailing_days(as_of: dt.date, days: int = 30) -> Period:
    """``[D-days, D-1]``; on timestamps only midnight of ``D-1`` is inside."""
    return Period(days_before(as_of, days), days_before(as_of, 1), end_inclusive=True)


def created_last_week(as_of: dt.date) -> Period:
    """``[D-7, D-1]``: the new-store window."""
    return trailing_days(as_of, 7)
