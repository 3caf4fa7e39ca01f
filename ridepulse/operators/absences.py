"""How long riders stay away after a completed booking, as a survival curve.

Of a rider's completed bookings on one day all but the last are followed within 24
hours.  So days are counted first, combined map-side, and only one row for each
rider and day is put in order, however many bookings a rider has.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridepulse.functions.time import ts_lit, whole_days
from ridepulse.operators.activity import COMPLETED


def absences(bookings: DataFrame, end: datetime) -> DataFrame:
    """``length, returned, n``: absences by whole days, and whether they ended in a return before ``end``."""
    days = (
        bookings.where((F.col("booking_status") == COMPLETED) & (F.col("booking_created_at") <= ts_lit(end)))
        .where("rider_id IS NOT NULL")
        .select("rider_id", "booking_created_at")
        .distinct()
        .groupBy("rider_id", F.floor(F.unix_micros("booking_created_at") / F.lit(86_400_000_000)).alias("day"))
        .agg(
            F.min("booking_created_at").alias("first"),
            F.max("booking_created_at").alias("last"),
            (F.count(F.lit(1)) - 1).alias("within"),
        )
    )
    following = F.lead("first").over(Window.partitionBy("rider_id").orderBy("day"))
    ends = days.withColumn("next", following)
    last = ends.select(
        whole_days("last", F.coalesce("next", ts_lit(end))).alias("length"), F.col("next").isNotNull().alias("returned"), F.lit(1).alias("n")
    )
    within = days.where("within > 0").select(F.lit(0).cast("long").alias("length"), F.lit(True).alias("returned"), F.col("within").alias("n"))
    return last.unionByName(within).groupBy("length", "returned").agg(F.sum("n").alias("n"))


def return_time_curve(bookings: DataFrame, end: datetime) -> DataFrame:
    """For every day up to the longest absence: ``at_risk``, ``returned`` and ``share_away``.

    Absences that last until ``end`` count as at risk for their length, and not as
    a return.  Without completed bookings there are no rows.
    """
    lengths = (
        absences(bookings, end)
        .groupBy(F.col("length").alias("day"))
        .agg(F.sum("n").alias("ended"), F.sum(F.when(F.col("returned"), F.col("n")).otherwise(0)).alias("returned"))
    )
    grid = lengths.agg(F.max("day").alias("last")).where("last IS NOT NULL").select(F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("day"))
    # One row for each day of the curve, so these windows are small at any number of riders.
    onwards = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = grid.join(lengths, "day", "left").select(
        "day", F.sum(F.coalesce("ended", F.lit(0))).over(onwards).alias("at_risk"), F.coalesce("returned", F.lit(0)).alias("returned")
    )
    return counted.withColumn("share_away", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far))
