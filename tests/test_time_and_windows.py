from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ridepulse.functions import reporting_windows as rw
from ridepulse.functions.time import Span, ts_lit, utc, whole_days
from ridepulse.operators.windows import select_window


def t(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def test_whole_days_floor(spark):
    base = t("2025-01-01 00:00:00")
    cases = [(-timedelta(hours=1), -1), (timedelta(hours=47), 1), (timedelta(days=30, hours=23, minutes=59, seconds=59), 30),
             (timedelta(days=31), 31), (timedelta(microseconds=-1), -1), (timedelta(0), 0)]
    row = spark.range(1).select(
        *[whole_days(ts_lit(base), ts_lit(base + d)).alias(f"c{i}") for i, (d, _) in enumerate(cases)],
        whole_days(F.lit(None).cast("timestamp"), ts_lit(base)).alias("nul"),
    ).first()
    assert [row[f"c{i}"] for i in range(len(cases))] == [e for _, e in cases]
    assert row["nul"] is None


WORKED = {
    # as_of 11-20 10:10 and 11-20 18:30 (UTC, 2024), ends exclusive.
    "yesterday": [("2024-11-20 10:10", "2024-11-18 18:30", "2024-11-19 18:30"), ("2024-11-20 18:30", "2024-11-18 18:30", "2024-11-19 18:30")],
    "day_to_date": [("2024-11-20 10:10", "2024-11-19 18:30", "2024-11-20 10:10"), ("2024-11-20 18:30", "2024-11-20 18:30", "2024-11-20 18:30")],
    "previous_hour": [("2024-11-20 10:10", "2024-11-20 08:30", "2024-11-20 09:30"), ("2024-11-20 18:30", "2024-11-20 17:30", "2024-11-20 18:30")],
    "previous_local_day": [("2024-11-20 10:10", "2024-11-18 18:30", "2024-11-19 18:30"), ("2024-11-20 18:30", "2024-11-19 18:30", "2024-11-20 18:30")],
    "previous_hour_cdt": [("2024-11-20 10:10", "2024-11-20 09:00", "2024-11-20 10:00"), ("2024-11-20 18:30", "2024-11-20 17:00", "2024-11-20 18:00")],
    "previous_week": [("2024-11-20 10:10", "2024-11-11 00:00", "2024-11-18 00:00")],
    "previous_week_shifted": [("2024-11-20 10:10", "2024-11-10 18:30", "2024-11-17 18:30")],
    "month_to_date": [("2024-11-20 10:10", "2024-10-31 18:30", "2024-11-20 10:10"), ("2024-11-30 19:00", "2024-10-31 18:30", "2024-11-30 19:00")],
}


def _window(kind, as_of):
    return {
        "yesterday": lambda a: rw.yesterday(a),
        "day_to_date": lambda a: rw.day_to_date(a),
        "previous_hour": lambda a: rw.previous_hour(a),
        "previous_local_day": lambda a: rw.previous_local_day(a),
        "previous_hour_cdt": lambda a: rw.previous_hour(a, rw.CDT_MINUTES),
        "previous_week": lambda a: rw.previous_week(a),
        "previous_week_shifted": lambda a: rw.previous_week(a, rw.IST_MINUTES),
        "month_to_date": lambda a: rw.month_to_date(a),
    }[kind](as_of)


@pytest.mark.parametrize("kind", sorted(WORKED))
def test_worked_windows(kind):
    for as_of, start, end in WORKED[kind]:
        span = _window(kind, utc(as_of))
        assert (span.start, span.end) == (utc(start), utc(end)), (kind, as_of)
        assert span.start_inclusive and not span.end_inclusive


def test_date_range_and_grace():
    span = rw.date_range("2024-11-01", "2024-11-03")
    assert (span.start, span.end) == (utc("2024-10-31 18:30"), utc("2024-11-03 18:30"))
    grace, day_end = rw.daily_backfill(utc("2024-11-20 10:10"))
    assert (grace.start, grace.end, day_end) == (utc("2024-11-18 18:30"), utc("2024-11-19 21:30"), utc("2024-11-19 18:30"))
    with pytest.raises(ValueError):
        rw.date_range("2024-11-03", "2024-11-01")


def test_one_microsecond_past_the_end_is_outside(spark):
    span = rw.previous_hour(utc("2025-03-20 10:10"))
    rows = [(span.start,), (span.end - timedelta(microseconds=1),), (span.end,), (span.start - timedelta(microseconds=1),)]
    df = spark.createDataFrame(rows, "created_at timestamp")
    got = sorted(r.created_at.replace(tzinfo=timezone.utc) if r.created_at.tzinfo is None else r.created_at for r in select_window(df, "created_at", span).collect())
    assert len(got) == 2


def test_batch_window_is_open_below_closed_above(spark):
    span = Span.after(utc("2025-01-31 18:30"), utc("2025-04-01 00:00"))
    df = spark.createDataFrame([(span.start,), (span.end,)], "created_at timestamp")
    assert select_window(df, "created_at", span).count() == 1
