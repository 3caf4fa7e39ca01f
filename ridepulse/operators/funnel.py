"""How far searches get: to a provider, to dispatch, to a booking and to its completion.

What a search reached is told by tables that hang together by other ids, so each
is first reduced to flags of the searches it serves.  The flags, cities and times
are stacked and one aggregate by search brings them together, combined map-side;
repeats and versions add nothing.  The second aggregate counts searches by city and
day, so a city with half of all searches costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.reporting_windows import IST_MINUTES
from ridepulse.functions.time import local_time
from ridepulse.operators.activity import COMPLETED


def provider_flags(provider_searches: DataFrame, search_tries: DataFrame) -> DataFrame:
    """``bap_sr_id, offered, dispatched`` of searches with a provider-side copy, repeats included."""
    tried = search_tries.groupBy("bpp_sr_id").agg(F.lit(True).alias("dispatched"))
    return provider_searches.join(tried, "bpp_sr_id", "left").select("bap_sr_id", F.lit(True).alias("offered"), "dispatched")


def booking_flags(booking_searches: DataFrame, bookings: DataFrame) -> DataFrame:
    """``bap_sr_id, booked, completed`` of searches that led to a known booking, repeats included."""
    known = bookings.groupBy("booking_id").agg(F.bool_or(F.col("booking_status") == COMPLETED).alias("completed"))
    return booking_searches.join(known, "booking_id").select("bap_sr_id", F.lit(True).alias("booked"), "completed")


def search_conversion_funnel(
    searches: DataFrame,
    search_cities: DataFrame,
    provider_searches: DataFrame,
    search_tries: DataFrame,
    booking_searches: DataFrame,
    bookings: DataFrame,
    offset_minutes: int = IST_MINUTES,
) -> DataFrame:
    """Distinct searches by operating city and local day, and how many reached each stage.

    A search counts whoever made it.  Searches without a known city share the null
    one; rows of unknown searches are ignored.
    """
    parts = [
        searches.select("bap_sr_id", "created_at"),
        search_cities.select("bap_sr_id", "mocid"),
        provider_flags(provider_searches, search_tries),
        booking_flags(booking_searches, bookings),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    stages = ("offered", "dispatched", "booked", "completed")
    by_search = (
        stacked.groupBy("bap_sr_id")
        .agg(F.min("created_at").alias("created_at"), F.max("mocid").alias("mocid"), *(F.bool_or(s).alias(s) for s in stages))
        .where("bap_sr_id IS NOT NULL AND created_at IS NOT NULL")
    )
    counted = by_search.groupBy("mocid", F.to_date(local_time("created_at", offset_minutes)).alias("search_date")).agg(
        F.count(F.lit(1)).alias("searches"), *(F.count_if(F.coalesce(s, F.lit(False))).alias(s) for s in stages)
    )
    return counted.withColumn("conversion", F.col("booked") / F.col("searches"))
