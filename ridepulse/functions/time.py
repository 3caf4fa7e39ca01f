"""Instants, whole-day differences and batch windows.

All instants are UTC.  Python ``datetime`` values without a zone are read as
UTC; values with a zone are converted.  Literals become Spark timestamp
literals, so Catalyst folds the bounds and pushes the comparisons into the
Parquet scans.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc(value: datetime | str) -> datetime:
    """Return ``value`` as an aware UTC datetime.

    Strings are ISO-8601; a string or datetime without a zone is taken as UTC.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_lit(value: datetime | str) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    return F.lit(utc(value))


def local_time(column: Column | str, offset_minutes: int) -> Column:
    """The clock time ``offset_minutes`` east of UTC, as a timestamp of the UTC session."""
    column = F.col(column) if isinstance(column, str) else column
    return column + F.expr(f"INTERVAL '{offset_minutes}' MINUTE")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole days from ``start`` to ``end``, rounded down.

    ``-1 hour`` is ``-1`` and ``47 hours`` is ``1``, unlike ``datediff`` (which
    counts midnights) or ``timestampdiff(DAY)`` (which truncates toward zero).
    The quotient is taken in double precision, which is exact for spans of up to
    about 130 years: a remainder of one microsecond still moves the quotient by
    more than half a unit in the last place.  Null when either side is null.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


@dataclass(frozen=True)
class Span:
    """A batch window of UTC instants with explicit bound inclusivity.

    ``start`` or ``end`` may be ``None`` for an open side.  The profile jobs use
    ``(since, until]`` windows for incremental batches and ``[start, end)`` for
    calendar windows such as a local day or hour.
    """

    start: datetime | None
    end: datetime | None
    start_inclusive: bool = False
    end_inclusive: bool = True

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", None if self.start is None else utc(self.start))
        object.__setattr__(self, "end", None if self.end is None else utc(self.end))
        if self.start is not None and self.end is not None and self.end < self.start:
            raise ValueError(f"window ends before it starts: {self.start} .. {self.end}")

    @classmethod
    def after(cls, since: datetime | str | None, until: datetime | str | None = None) -> "Span":
        """The incremental batch ``(since, until]``."""
        return cls(
            None if since is None else utc(since),
            None if until is None else utc(until),
            False,
            True,
        )

    @classmethod
    def half_open(cls, start: datetime | str, end: datetime | str) -> "Span":
        """The calendar window ``[start, end)``."""
        return cls(utc(start), utc(end), True, False)

    def contains(self, column: Column | str) -> Column:
        """Predicate true when ``column`` lies in the window; null times are outside."""
        c = F.col(column) if isinstance(column, str) else column
        cond = c.isNotNull()
        if self.start is not None:
            cond = cond & ((c >= ts_lit(self.start)) if self.start_inclusive else (c > ts_lit(self.start)))
        if self.end is not None:
            cond = cond & ((c <= ts_lit(self.end)) if self.end_inclusive else (c < ts_lit(self.end)))
        return cond

    def shifted(self, delta: timedelta) -> "Span":
        return Span(
            None if self.start is None else self.start + delta,
            None if self.end is None else self.end + delta,
            self.start_inclusive,
            self.end_inclusive,
        )

    def describe(self) -> str:
        lo = "-inf" if self.start is None else self.start.isoformat()
        hi = "+inf" if self.end is None else self.end.isoformat()
        return f"{'[' if self.start_inclusive else '('}{lo}, {hi}{']' if self.end_inclusive else ')'}"
