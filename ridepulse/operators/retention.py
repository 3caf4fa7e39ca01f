"""How many riders of each registration month still complete bookings, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.reporting_windows import IST_MINUTES
from ridepulse.functions.time import local_time
from ridepulse.operators.activity import COMPLETED, registrations


def cohort_retention(riders: DataFrame, bookings: DataFrame, offset_minutes: int = IST_MINUTES) -> DataFrame:
    """Riders by local month of registration and those active in each month from then on.

    A month is one of activity when anyone completed a booking made in it; every
    cohort has a row for each such month, also where none of its riders was active.
    Bookings are reduced to one row per rider and month before they meet riders.
    """

    def month(column: str):
        return F.trunc(F.to_date(local_time(column, offset_minutes)), "month")

    registered = registrations(riders).where("registered_on IS NOT NULL").select("rider_id", month("registered_on").alias("cohort_month"))
    active = (
        bookings.where(F.col("booking_status") == COMPLETED)
        .select("rider_id", month("booking_created_at").alias("activity_month"))
        .distinct()
    )
    # One value for each month with a booking.
    months = [row.activity_month for row in active.select("activity_month").distinct().collect() if row.activity_month]
    sizes = registered.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("riders"))
    grid = sizes.withColumn("activity_month", F.explode(F.array(*map(F.lit, months)).cast("array<date>")))
    counts = active.join(registered, "rider_id").groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_riders"))
    return (
        grid.where("activity_month >= cohort_month")
        .join(counts, ["cohort_month", "activity_month"], "left")
        .select("cohort_month", "activity_month", "riders", F.coalesce("active_riders", F.lit(0)).cast("long").alias("active_riders"))
        .withColumn("retention", F.col("active_riders") / F.col("riders"))
    )
