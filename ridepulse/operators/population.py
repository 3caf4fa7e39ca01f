"""Rider populations of a batch window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.time import Span
from ridepulse.operators.activity import completed_rides, windowed_bookings, windowed_searches


def _ids(*frames: DataFrame) -> DataFrame:
    out = None
    for df in frames:
        ids = df.select("rider_id").where(F.col("rider_id").isNotNull())
        out = ids if out is None else out.unionByName(ids)
    return out.distinct()


def rider_spine(riders: DataFrame, searches: DataFrame, span: Span) -> DataFrame:
    """Riders registered in the window or searching in it, one row each.

    This is the narrow population: riders who only booked or rode in the
    window are not in it (see :func:`refresh_population`).
    """
    registered = riders.where(span.contains("registered_on"))
    return _ids(registered, windowed_searches(searches, span))


def refresh_population(
    riders: DataFrame, searches: DataFrame, bookings: DataFrame, rides: DataFrame, span: Span
) -> DataFrame:
    """Riders a batch must touch: registered, searching, booking or riding in the window."""
    registered = riders.where(span.contains("registered_on"))
    return _ids(
        registered,
        windowed_searches(searches, span),
        windowed_bookings(bookings, span),
        completed_rides(rides, bookings, span),
    )
