"""Activity that was recorded after the daily refresh of its booking had run.

A refresh folds in a local day when it ends, with what is known then.  Of a booking
made on that day it misses a cancellation class, or the completion, whose first
record came only afterwards.  Each thing missed has one such first record, so looking
at records in intervals that follow each other finds it exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.reporting_windows import IST_MINUTES
from ridepulse.functions.time import Span, local_time, whole_days
from ridepulse.operators import activity

#: Cancellation measures of the profile and the sources that count in each.
CLASSES = {
    "cancelled_by_driver": activity.BY_DRIVER,
    "cancelled_by_user": activity.BY_USER,
    "cancelled_by_app_or_merchant": activity.BY_APP_OR_MERCHANT,
}


def local_day_end(column: str, offset_minutes: int = IST_MINUTES) -> Column:
    """The instant at which the local day of a timestamp ends."""
    return F.date_trunc("day", local_time(column, offset_minutes)) + F.expr(f"INTERVAL '{1440 - offset_minutes}' MINUTE")


def late_activity(
    bookings: DataFrame,
    cancellations: DataFrame,
    riders: DataFrame,
    days: Span,
    recorded: Span = Span.after(None),
    offset_minutes: int = IST_MINUTES,
) -> DataFrame:
    """Per rider, what the daily refreshes of ``days`` missed and ``recorded`` has the first record of.

    Counts distinct bookings by cancellation class, missed completions and those of
    them within 30 days of registration, with the first and last time of the
    completed bookings.  Riders of whom nothing was missed have no row.
    """
    made = activity.windowed_bookings(bookings, days)
    done, t = F.col("booking_status") == activity.COMPLETED, F.col("booking_created_at")
    by_booking = made.groupBy("rider_id", "booking_id").agg(
        F.min(t).alias("made_at"),
        F.min(F.when(done, F.col("updated_at"))).alias("completed_bookings"),
        F.min(F.when(done, t)).alias("first_done_t"),
        F.max(F.when(done, t)).alias("last_done_t"),
    )
    reasons = (
        cancellations.join(made.select("booking_id"), "booking_id", "left_semi")
        .groupBy("booking_id")
        .agg(*(F.min(F.when(F.col("source").isin(*kinds), F.col("created_at"))).alias(name) for name, kinds in CLASSES.items()))
    )
    measures = [*CLASSES, "completed_bookings"]
    missed = by_booking.join(reasons, "booking_id", "left").withColumn("day_end", local_day_end("made_at", offset_minutes))
    # Each measure holds the time of its first record up to here, and then whether it was missed.
    missed = missed.select(
        "rider_id",
        "booking_id",
        "first_done_t",
        "last_done_t",
        *(F.coalesce((F.col(name) >= F.col("day_end")) & recorded.contains(name), F.lit(False)).alias(name) for name in measures),
    ).where(" OR ".join(measures))
    missed = activity.with_registration(missed, activity.registrations(riders))
    early = F.coalesce(whole_days("registered_on", "first_done_t"), F.lit(0)) <= 30
    completed = F.col("completed_bookings")
    return missed.groupBy("rider_id").agg(
        *(F.count_if(name).alias(name) for name in measures),
        F.count_if(completed & early).alias("rides_in_first_30_days"),
        F.min(F.when(completed, F.col("first_done_t"))).alias("first_ride_date"),
        F.max(F.when(completed, F.col("last_done_t"))).alias("last_ride_date"),
    )
