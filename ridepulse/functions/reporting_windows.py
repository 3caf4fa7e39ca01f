"""Reporting windows: local-time days, hours, weeks and months as UTC spans.

Each function turns a UTC ``as_of`` instant into a half-open
:class:`~ridepulse.functions.time.Span` ``[start, end)``.  A local time zone is
a fixed offset in minutes east of UTC (330 for UTC+05:30, -300 for UTC-05:00),
with no daylight-saving rule.  Local midnight in UTC is ``trunc(as_of + o) - o``.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from ridepulse.functions.time import Span, utc

IST_MINUTES = 330
CDT_MINUTES = -300

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)


def _offset(minutes: int) -> timedelta:
    return timedelta(minutes=minutes)


def _utc_midnight(t: datetime) -> datetime:
    return t.replace(hour=0, minute=0, second=0, microsecond=0)


def local_midnight(as_of: datetime | str, offset_minutes: int = IST_MINUTES) -> datetime:
    """The latest local midnight at or before ``as_of``, as a UTC instant."""
    o = _offset(offset_minutes)
    return _utc_midnight(utc(as_of) + o) - o


def local_hour(as_of: datetime | str, offset_minutes: int = IST_MINUTES) -> datetime:
    """The latest whole local hour at or before ``as_of``, as a UTC instant."""
    o = _offset(offset_minutes)
    return (utc(as_of) + o).replace(minute=0, second=0, microsecond=0) - o


def yesterday(as_of: datetime | str, offset_minutes: int = IST_MINUTES) -> Span:
    """The local day before the current **UTC** date.

    ``u`` is the UTC midnight of ``as_of``'s UTC date shifted back by the
    offset; the window is ``[u - 1 day, u)``.  From local midnight until UTC
    midnight this lags :func:`previous_local_day` by one day, by design of
    this schedule.
    """
    u = _utc_midnight(utc(as_of)) - _offset(offset_minutes)
    return Span.half_open(u - DAY, u)


def date_range(start: date | str, end: date | str, offset_minutes: int = IST_MINUTES) -> Span:
    """Inclusive local calendar dates ``start``..``end`` for a backfill."""
    s = date.fromisoformat(start) if isinstance(start, str) else start
    e = date.fromisoformat(end) if isinstance(end, str) else end
    if e < s:
        raise ValueError(f"end date {e} is before start date {s}")
    o = _offset(offset_minutes)
    lo = utc(datetime(s.year, s.month, s.day)) - o
    hi = utc(datetime(e.year, e.month, e.day)) + DAY - o
    return Span.half_open(lo, hi)


def day_to_date(as_of: datetime | str, offset_minutes: int = IST_MINUTES) -> Span:
    """From the start of the current local day up to ``as_of``."""
    return Span.half_open(local_midnight(as_of, offset_minutes), utc(as_of))


def previous_hour(as_of: datetime | str, offset_minutes: int = IST_MINUTES) -> Span:
    """The last complete local hour before ``as_of``."""
    h = local_hour(as_of, offset_minutes)
    return Span.half_open(h - HOUR, h)


def previous_local_day(as_of: datetime | str, offset_minutes: int = IST_MINUTES) -> Span:
    """The last complete local day before ``as_of``."""
    d = local_midnight(as_of, offset_minutes)
    return Span.half_open(d - DAY, d)


def daily_backfill(
    as_of: datetime | str, offset_minutes: int = IST_MINUTES, grace: timedelta = timedelta(hours=3)
) -> tuple[Span, datetime]:
    """The last complete local day plus a late-data grace, and the day's end.

    Returns ``([d - 1 day, d + grace), d)``; rows at or after ``d`` are in the grace.
    """
    d = local_midnight(as_of, offset_minutes)
    return Span.half_open(d - DAY, d + grace), d


def previous_week(as_of: datetime | str, offset_minutes: int = 0) -> Span:
    """The previous Monday-to-Sunday week.

    With ``offset_minutes=0`` the week is in UTC: ``[w - 7 days, w)`` where ``w``
    is the Monday 00:00 UTC of ``as_of``'s week.  A non-zero offset moves both
    bounds earlier by it, giving the week at that local offset's midnights.
    """
    t = _utc_midnight(utc(as_of))
    w = t - timedelta(days=t.weekday())
    o = _offset(offset_minutes)
    return Span.half_open(w - 7 * DAY - o, w - o)


def month_to_date(as_of: datetime | str, offset_minutes: int = IST_MINUTES) -> Span:
    """From the local start of the current **UTC** month up to ``as_of``.

    The month comes from the UTC date, so late on the last UTC day of a month
    the window still starts at the previous month's local start.
    """
    t = utc(as_of)
    first = t.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    return Span.half_open(first - _offset(offset_minutes), t)
