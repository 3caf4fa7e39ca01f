"""Profile measures rolled up by operating city and merchant.

Each rider's current stored row is given the city (``mocid``) and merchant
(``mid``) of the rider's current record; riders without a record fall in a
null city and merchant.  Both sides hold one row per rider, so the join is a
plain equi-join; the roll-up is one aggregate by ``(mocid, mid)`` that combines
map-side, so a city holding most riders is reduced inside every task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.schemas import FARE


def city_activity(profile_latest: DataFrame, riders_current: DataFrame) -> DataFrame:
    """Per ``(mocid, mid)``: riders, riders with a booking, activity totals and scored churn."""
    places = riders_current.select("rider_id", "mocid", "mid")
    rows = profile_latest.join(places, "rider_id", "left")
    return rows.groupBy("mocid", "mid").agg(
        F.count(F.lit(1)).alias("riders"),
        F.count_if(F.col("total_bookings") > 0).alias("booking_riders"),
        F.sum("total_searches").cast("long").alias("total_searches"),
        F.sum("total_bookings").cast("long").alias("total_bookings"),
        F.sum("total_rides_overall").cast("long").alias("total_rides"),
        F.sum("total_dist_travelled_overall").cast("long").alias("total_distance"),
        F.sum("total_fare_paid").cast(FARE).alias("total_fare"),
        F.count_if(F.col("churn_status").isNotNull()).alias("scored_riders"),
        F.count_if(F.col("churn_status") == 1).alias("churn_flagged"),
    )
