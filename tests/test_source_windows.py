"""A profile whose sources have windows of their own."""

import pytest

from ridepulse.functions.time import Span
from ridepulse.operators import activity
from ridepulse.operators.profile import build_profile
from ridepulse.plans.profile_queries import BATCH, BATCH_END
from ridepulse.sources.tables import Sources

LATER = Span.after("2025-02-20 00:00:00", BATCH_END)


def _by_rider(df, *columns):
    return {row.rider_id: tuple(row[c] for c in columns) for row in df.collect() if any(row[c] for c in columns)}


def test_each_source_keeps_to_its_own_window(spark, sf0001):
    src = Sources(spark, sf0001)
    found = build_profile(src, BATCH, BATCH_END, spans={"searches": LATER, "cancellations": LATER}).cache()
    searches = activity.search_stats(src.searches, LATER)
    cancelled = activity.cancellation_counts(src.bookings, src.cancellations, LATER)
    bookings = activity.booking_stats(src.bookings, BATCH)
    for expected, column in (
        (searches, "total_searches"),
        (cancelled, "cancelled_by_user"),
        (bookings, "total_bookings"),
    ):
        values = _by_rider(expected, column)
        assert values and _by_rider(found, column) == values


def test_an_unknown_source_is_refused(spark, sf0001):
    with pytest.raises(ValueError, match="tries"):
        build_profile(Sources(spark, sf0001), BATCH, BATCH_END, spans={"tries": LATER})
