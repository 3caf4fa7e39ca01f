"""Declared schemas of the source tables and of the rider profile.

Every source is read under a fixed ``StructType`` and checked against it, so a
renamed or retyped column fails the job at the scan instead of turning into
silent nulls further down.
"""

from __future__ import annotations

from pyspark.sql import types as T

FARE = T.DecimalType(18, 2)

RIDERS = T.StructType(
    [
        T.StructField("rider_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("registered_on", T.TimestampType()),
        T.StructField("mocid", T.StringType()),
        T.StructField("mid", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SEARCHES = T.StructType(
    [
        T.StructField("bap_sr_id", T.StringType()),
        T.StructField("rider_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("estimated_distance", T.LongType()),
    ]
)

PROVIDER_SEARCHES = T.StructType(
    [
        T.StructField("bpp_sr_id", T.StringType()),
        T.StructField("bap_sr_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SEARCH_TRIES = T.StructType(
    [
        T.StructField("bpp_st_id", T.StringType()),
        T.StructField("bpp_sr_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("search_repeat_type", T.StringType()),
    ]
)

BOOKINGS = T.StructType(
    [
        T.StructField("booking_id", T.StringType()),
        T.StructField("rider_id", T.StringType()),
        T.StructField("booking_created_at", T.TimestampType()),
        T.StructField("booking_status", T.StringType()),
        T.StructField("from_location_id", T.StringType()),
        T.StructField("to_location_id", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

CANCELLATIONS = T.StructType(
    [
        T.StructField("cancellation_id", T.StringType()),
        T.StructField("booking_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("reason_code", T.StringType()),
        T.StructField("additional_info", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

RIDES = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("booking_id", T.StringType()),
        T.StructField("vehicle_variant", T.StringType()),
        T.StructField("total_fare", FARE),
        T.StructField("chargeable_distance", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SEARCH_CITIES = T.StructType([T.StructField("bap_sr_id", T.StringType()), T.StructField("mocid", T.StringType())])

BOOKING_SEARCHES = T.StructType([T.StructField("booking_id", T.StringType()), T.StructField("bap_sr_id", T.StringType())])

# Vehicle variants that get their own profile columns: short column name and
# the exact vehicle_variant value it counts.
VARIANTS: tuple[tuple[str, str], ...] = (
    ("auto", "AUTO_RICKSHAW"),
    ("bike", "BIKE"),
    ("delivery_bike", "DELIVERY_BIKE"),
    ("hatchback", "HATCHBACK"),
    ("sedan", "SEDAN"),
    ("suv", "SUV"),
    ("suv_plus", "SUV_PLUS"),
    ("taxi", "TAXI"),
    ("taxi_plus", "TAXI_PLUS"),
)

# Timestamps merged by taking the earlier or the later value.
FIRST_DATES = ("first_search_date", "first_ride_date", "first_booking_date")
LAST_DATES = ("last_search_date", "last_ride_date", "last_booking_date")
DATE_COLUMNS = (
    "first_search_date",
    "last_search_date",
    "first_ride_date",
    "last_ride_date",
    "first_booking_date",
    "last_booking_date",
)

COUNT_COLUMNS = (
    "total_searches",
    "total_bookings",
    "cancelled_by_driver",
    "cancelled_by_user",
    "cancelled_by_app_or_merchant",
    "rides_in_first_30_days",
    "total_rides_overall",
    "total_dist_travelled_overall",
)


def variant_columns(short: str) -> tuple[str, str, str]:
    """Ride count, distance and fare column names of one vehicle variant."""
    return (
        f"total_no_of_{short}_rides",
        f"total_dist_travelled_in_{short}",
        f"total_fare_paid_in_{short}",
    )


def _measure_fields() -> list[T.StructField]:
    fields = [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
    fields.append(T.StructField("total_fare_paid", FARE))
    for short, _ in VARIANTS:
        rides, dist, fare = variant_columns(short)
        fields += [
            T.StructField(rides, T.LongType()),
            T.StructField(dist, T.LongType()),
            T.StructField(fare, FARE),
        ]
    return fields


MEASURE_FIELDS: tuple[T.StructField, ...] = tuple(_measure_fields())
# Measures that a merge adds up (everything but the first-30-days count).
ADDITIVE_MEASURES = tuple(f.name for f in MEASURE_FIELDS if f.name != "rides_in_first_30_days")

_PROFILE_HEAD = [T.StructField("rider_id", T.StringType()), T.StructField("registered_on", T.TimestampType())]
_PROFILE_DATES = [T.StructField(c, T.TimestampType()) for c in DATE_COLUMNS]

# A batch profile: one row per rider active in a batch window.
BATCH_PROFILE = T.StructType(
    _PROFILE_HEAD
    + _PROFILE_DATES
    + list(MEASURE_FIELDS)
    + [
        T.StructField("gap_in_first_n_last_booking", T.LongType()),
        T.StructField("days_since_reg", T.LongType()),
    ]
)

# The merged cumulative profile, without its refresh time.
MERGED_PROFILE = T.StructType(
    _PROFILE_HEAD
    + _PROFILE_DATES
    + list(MEASURE_FIELDS)
    + [
        T.StructField("gap_in_first_n_last_booking", T.LongType()),
        T.StructField("churn_status", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
    ]
)

# The stored cumulative profile, one current row per rider.
STORED_PROFILE = T.StructType(list(MERGED_PROFILE.fields) + [T.StructField("updated_at", T.TimestampType())])

SOURCES: dict[str, T.StructType] = {
    "riders": RIDERS,
    "searches": SEARCHES,
    "provider_searches": PROVIDER_SEARCHES,
    "search_tries": SEARCH_TRIES,
    "bookings": BOOKINGS,
    "cancellations": CANCELLATIONS,
    "rides": RIDES,
    "search_cities": SEARCH_CITIES,
    "booking_searches": BOOKING_SEARCHES,
    "stored_profile": STORED_PROFILE,
}
