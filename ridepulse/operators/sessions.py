"""Attempts to travel: a rider's searches that follow each other closely, and whether they led to a booking.

A rider can have a large share of all searches, so searches are first joined into
runs within short slots of time.  A slot has few runs whatever its number of
searches, and only these runs are put in order for each rider.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PAUSE = timedelta(minutes=30)


def _joined(rows: DataFrame, keys: list[str], pause: timedelta) -> DataFrame:
    """Rows of equal ``keys`` joined into one where at most ``pause`` lies between them."""
    ordered = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    gap = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(ordered))
    starts = F.coalesce(gap > pause // timedelta(microseconds=1), F.lit(True)).cast("long")
    numbered = rows.withColumn("_starts", starts).withColumn(
        "_run", F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.groupBy(*keys, "_run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("searches").alias("searches"),
            F.bool_or("booked").alias("booked"),
        )
        .drop("_run")
    )


def search_sessions(searches: DataFrame, booking_searches: DataFrame, bookings: DataFrame, pause: timedelta = PAUSE) -> DataFrame:
    """One row per session: ``rider_id, started_at, ended_at, searches, booked``.

    A search more than ``pause`` after the rider's last one starts a new session.
    ``booked`` tells whether one of its searches led to a known booking.  Searches
    without a rider are left out; repeats count once.
    """
    made = searches.where("rider_id IS NOT NULL").select("bap_sr_id", "rider_id", "created_at")
    led = booking_searches.join(bookings.select("booking_id"), "booking_id", "left_semi").select(
        "bap_sr_id", F.lit(True).alias("booked")
    )
    single = (
        made.unionByName(led, allowMissingColumns=True)
        .groupBy("bap_sr_id")
        .agg(
            F.max(F.struct("created_at", "rider_id")).alias("_made"),
            F.coalesce(F.bool_or("booked"), F.lit(False)).alias("booked"),
        )
        .where("_made.rider_id IS NOT NULL AND _made.created_at IS NOT NULL")
        .select(
            F.col("_made.rider_id").alias("rider_id"),
            F.col("_made.created_at").alias("started_at"),
            F.col("_made.created_at").alias("ended_at"),
            F.lit(1).cast("long").alias("searches"),
            "booked",
        )
    )
    slot = F.floor(F.unix_micros("started_at") / F.lit(2 * pause // timedelta(microseconds=1)))
    runs = _joined(single.withColumn("_slot", slot), ["rider_id", "_slot"], pause).drop("_slot")
    return _joined(runs, ["rider_id"], pause)
