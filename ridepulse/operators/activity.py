"""Per-rider activity measures of one batch window.

Every measure is grouped by ``rider_id``.  Distinct counts are exact and are
written as two aggregates: first one row per ``(rider_id, item_id)``, then one
row per rider.  Both steps combine map-side, and the first shuffle is keyed by
the pair, so a rider holding a large share of the rows is spread over many
tasks instead of landing in one.

Facts are windowed by their own time column.  Lookups are not: a ride finds its
rider through bookings of any time, and the first-30-days rule uses the rider's
registration whenever it happened.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.time import Span, ts_lit, whole_days
from ridepulse.schemas import FARE, VARIANTS, variant_columns

COMPLETED = "COMPLETED"
# Cancellation sources counted in each class; other values and null are ignored.
BY_DRIVER = ("ByDriver",)
BY_USER = ("ByUser",)
BY_APP_OR_MERCHANT = ("ByMerchant", "ByApplication")


def _completed(status: str = "booking_status") -> Column:
    # For filters, which drop a null status; a bare comparison reaches the scan.
    return F.col(status) == F.lit(COMPLETED)


def registrations(riders: DataFrame) -> DataFrame:
    """``rider_id, registered_on``: one row per rider, from any of its versions."""
    return (
        riders.where(F.col("rider_id").isNotNull())
        .groupBy("rider_id")
        .agg(F.min("registered_on").alias("registered_on"))
    )


REGISTRATION_SALTS = 16


def with_registration(
    rows: DataFrame, registered: DataFrame, riders: DataFrame | None = None, salts: int = REGISTRATION_SALTS
) -> DataFrame:
    """Attach ``registered_on`` to booking-level rows without gathering a rider in one task.

    The rows are spread over ``(rider_id, salt)`` with the salt taken from the
    booking id, and each rider's registration is repeated once per salt, so a
    rider holding a large share of the rows is split into ``salts`` groups.
    Only the registrations of ``riders`` (by default the riders of ``rows``)
    are repeated; pass a cheaper frame holding the same riders when there is
    one.  The riders are reduced by an aggregate that combines map-side, then
    matched one row per rider.

    The join is a sort-merge join whatever the sizes: Spark estimates the repeated
    registrations at the size they had before, and would broadcast a table many
    times larger than its limit.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(F.col("booking_id")), F.lit(salts)).cast("int"))
    source = rows if riders is None else riders
    present = source.groupBy("rider_id").agg(F.count(F.lit(1)).alias("_n")).select("rider_id")
    regs = registered.join(present, "rider_id", "left_semi")
    spread = regs.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(spread.hint("merge"), ["rider_id", "_salt"], "left").drop("_salt")


def windowed_searches(searches: DataFrame, span: Span) -> DataFrame:
    return searches.where(F.col("rider_id").isNotNull() & F.col("bap_sr_id").isNotNull() & span.contains("created_at"))


def windowed_bookings(bookings: DataFrame, span: Span) -> DataFrame:
    return bookings.where(
        F.col("rider_id").isNotNull() & F.col("booking_id").isNotNull() & span.contains("booking_created_at")
    )


def search_stats(searches: DataFrame, span: Span) -> DataFrame:
    """First and last search time and the number of distinct searches per rider."""
    per_search = (
        windowed_searches(searches, span)
        .groupBy("rider_id", "bap_sr_id")
        .agg(F.min("created_at").alias("first_t"), F.max("created_at").alias("last_t"))
    )
    return per_search.groupBy("rider_id").agg(
        F.min("first_t").alias("first_search_date"),
        F.max("last_t").alias("last_search_date"),
        F.count(F.lit(1)).alias("total_searches"),
    )


def cancellation_flags(cancellations: DataFrame, bookings: DataFrame) -> DataFrame:
    """One row per cancelled booking of ``bookings``: which cancellation classes its reasons fall in.

    A reason's own time plays no part, so reasons recorded late still count.
    Reasons of other bookings are dropped before the grouping, so a short window
    doesn't group those of all time.
    """
    src = F.col("source")
    return (
        cancellations.join(bookings.select("booking_id"), "booking_id", "left_semi")
        .groupBy("booking_id")
        .agg(
            F.bool_or(F.coalesce(src.isin(*BY_DRIVER), F.lit(False))).alias("by_driver"),
            F.bool_or(F.coalesce(src.isin(*BY_USER), F.lit(False))).alias("by_user"),
            F.bool_or(F.coalesce(src.isin(*BY_APP_OR_MERCHANT), F.lit(False))).alias("by_app_or_merchant"),
        )
    )


def ride_rows(as_written: bool = False) -> Column:
    """Booking rows that count as rides: status exactly ``COMPLETED``.

    ``as_written=True`` selects the rows whose status is anything else (null
    included), the inverted test kept to compare with profiles built that way; it changes the ride
    span, the completed-booking count and the first-30-days count.
    """
    return ~F.coalesce(_completed(), F.lit(False)) if as_written else _completed()


def booking_facts(
    bookings: DataFrame,
    cancellations: DataFrame,
    registered: DataFrame,
    span: Span,
    as_written_rides: bool = False,
    cancellation_span: Span | None = None,
) -> DataFrame:
    """One row per ``(rider_id, booking_id)`` with rows in the window.

    Carries the first and last booking time over all its rows, over its ride
    rows (:func:`ride_rows`), its cancellation classes and whether it is a ride
    booking made within 30 whole days of the rider's registration (day 30
    counts, negative gaps count, an unregistered rider counts as day 0).
    ``registered`` is :func:`registrations` of the riders table.  With a
    ``cancellation_span``, only bookings made in it have cancellation classes.
    """
    t = F.col("booking_created_at")
    done = ride_rows(as_written_rides)
    windowed = windowed_bookings(bookings, span)
    # Partitioning by booking first serves both the per-booking reduction and the
    # join with the cancellation classes, which saves one shuffle of the bookings.
    per_booking = (
        windowed
        .repartition("booking_id")
        .groupBy("rider_id", "booking_id")
        .agg(
            F.min(t).alias("first_t"),
            F.max(t).alias("last_t"),
            F.min(F.when(done, t)).alias("first_done_t"),
            F.max(F.when(done, t)).alias("last_done_t"),
        )
    )
    cancellable = windowed.where(cancellation_span.contains("booking_created_at")) if cancellation_span else windowed
    with_flags = per_booking.join(cancellation_flags(cancellations, cancellable), "booking_id", "left")
    with_reg = with_registration(with_flags, registered, windowed.select("rider_id"))
    # The earliest completed row has the smallest gap, so it decides the rule.
    gap = F.coalesce(whole_days("registered_on", "first_done_t"), F.lit(0))
    return with_reg.select(
        "rider_id",
        "booking_id",
        "first_t",
        "last_t",
        "first_done_t",
        "last_done_t",
        F.coalesce("by_driver", F.lit(False)).alias("by_driver"),
        F.coalesce("by_user", F.lit(False)).alias("by_user"),
        F.coalesce("by_app_or_merchant", F.lit(False)).alias("by_app_or_merchant"),
        (F.col("first_done_t").isNotNull() & (gap <= 30)).alias("in_first_30_days"),
    )


def booking_summary(facts: DataFrame) -> DataFrame:
    """Rider-level booking measures from :func:`booking_facts`."""
    return facts.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.min("first_t").alias("first_booking_date"),
        F.max("last_t").alias("last_booking_date"),
        F.count_if("by_driver").alias("cancelled_by_driver"),
        F.count_if("by_user").alias("cancelled_by_user"),
        F.count_if("by_app_or_merchant").alias("cancelled_by_app_or_merchant"),
        F.count_if(F.col("first_done_t").isNotNull()).alias("completed_bookings"),
        F.min("first_done_t").alias("first_ride_date"),
        F.max("last_done_t").alias("last_ride_date"),
        F.count_if("in_first_30_days").alias("rides_in_first_30_days"),
    )


def booking_stats(bookings: DataFrame, span: Span) -> DataFrame:
    """Distinct bookings of any status and first and last booking time per rider."""
    per_booking = (
        windowed_bookings(bookings, span)
        .groupBy("rider_id", "booking_id")
        .agg(F.min("booking_created_at").alias("first_t"), F.max("booking_created_at").alias("last_t"))
    )
    return per_booking.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.min("first_t").alias("first_booking_date"),
        F.max("last_t").alias("last_booking_date"),
    )


def cancellation_counts(bookings: DataFrame, cancellations: DataFrame, span: Span) -> DataFrame:
    """Distinct bookings per cancellation class, per rider with a booking in the window.

    A booking with reasons in two classes counts in both; booking status plays
    no part.  Counts are 0 when nothing matches.
    """
    windowed = windowed_bookings(bookings, span)
    per_booking = windowed.select("rider_id", "booking_id").distinct()
    flagged = per_booking.join(cancellation_flags(cancellations, windowed), "booking_id", "left")
    return flagged.groupBy("rider_id").agg(
        F.count_if(F.coalesce("by_driver", F.lit(False))).alias("cancelled_by_driver"),
        F.count_if(F.coalesce("by_user", F.lit(False))).alias("cancelled_by_user"),
        F.count_if(F.coalesce("by_app_or_merchant", F.lit(False))).alias("cancelled_by_app_or_merchant"),
    )


def ride_span(bookings: DataFrame, span: Span, completed: bool = True) -> DataFrame:
    """Completed bookings and the first and last completed booking time per rider.

    The times are the booking's, not the ride's.  With ``completed=False`` the
    rows used are those whose status is anything but exactly ``COMPLETED``
    (null included), tested row by row: the inverted selection.
    """
    rows = windowed_bookings(bookings, span).where(ride_rows(as_written=not completed))
    per_booking = rows.groupBy("rider_id", "booking_id").agg(
        F.min("booking_created_at").alias("first_t"), F.max("booking_created_at").alias("last_t")
    )
    return per_booking.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("completed_bookings"),
        F.min("first_t").alias("first_ride_date"),
        F.max("last_t").alias("last_ride_date"),
    )


def first_30_day_rides(bookings: DataFrame, riders: DataFrame, span: Span) -> DataFrame:
    """Completed bookings within 30 whole days of registration, per rider with a completed booking."""
    rows = windowed_bookings(bookings, span).where(_completed())
    per_booking = rows.groupBy("rider_id", "booking_id").agg(F.min("booking_created_at").alias("first_done_t"))
    joined = with_registration(per_booking, registrations(riders))
    gap = F.coalesce(whole_days("registered_on", "first_done_t"), F.lit(0))
    return joined.groupBy("rider_id").agg(F.count_if(gap <= 30).alias("rides_in_first_30_days"))


def booking_owners(bookings: DataFrame) -> DataFrame:
    """``booking_id, rider_id`` of bookings rows of any time; null riders dropped.

    One row per booking row: versions repeat the pair.
    """
    return bookings.where(F.col("booking_id").isNotNull() & F.col("rider_id").isNotNull()).select(
        "booking_id", "rider_id"
    )


def completed_rides(rides: DataFrame, bookings: DataFrame, span: Span) -> DataFrame:
    """Completed rides in the window with the rider of their booking.

    Rides whose booking is unknown or has no rider are dropped.  Each ride row
    stays a row: two completed rides of one booking both count.

    The windowed rides join the raw booking rows and the pairs are then made
    distinct per ``(ride_id, rider_id)`` (ride ids are unique).  De-duplicating
    after the join touches only the joined rides, not the whole bookings table,
    and when the window's rides are few Spark broadcasts them and the bookings
    are not shuffled at all.
    """
    windowed = rides.where(
        (F.col("status") == F.lit(COMPLETED)) & F.col("booking_id").isNotNull() & span.contains("created_at")
    ).select("ride_id", "booking_id", "vehicle_variant", "total_fare", "chargeable_distance", "created_at")
    joined = windowed.join(booking_owners(bookings), "booking_id", "inner")
    return joined.select(
        "ride_id", "rider_id", "booking_id", "vehicle_variant", "total_fare", "chargeable_distance", "created_at"
    ).distinct()


def _fare_sum(value: Column) -> Column:
    return F.sum(value).cast(FARE)


def ride_measures(variant_split: bool = True) -> list[Column]:
    """Aggregates of ride count, distance and fare, overall and per variant.

    Written as SQL expressions: one plan-building call per aggregate keeps the
    cost of building this 30-column aggregate small.
    """
    dist = "coalesce(chargeable_distance, 0L)"
    fare = f"coalesce(total_fare, CAST(0 AS {FARE.simpleString()}))"
    cols = [
        "count(1) AS total_rides_overall",
        f"CAST(sum({dist}) AS bigint) AS total_dist_travelled_overall",
        f"CAST(sum({fare}) AS {FARE.simpleString()}) AS total_fare_paid",
    ]
    if variant_split:
        for short, value in VARIANTS:
            n_rides, n_dist, n_fare = variant_columns(short)
            is_v = f"coalesce(vehicle_variant = '{value}', false)"
            cols += [
                f"count_if({is_v}) AS {n_rides}",
                f"CAST(sum(CASE WHEN {is_v} THEN {dist} ELSE 0L END) AS bigint) AS {n_dist}",
                f"CAST(sum(CASE WHEN {is_v} THEN {fare} ELSE CAST(0 AS {FARE.simpleString()}) END) AS {FARE.simpleString()}) AS {n_fare}",
            ]
    return [F.expr(c) for c in cols]


def ride_totals(rides: DataFrame, bookings: DataFrame, span: Span) -> DataFrame:
    """Completed ride rows, distance and fare per rider, all variants together."""
    return completed_rides(rides, bookings, span).groupBy("rider_id").agg(*ride_measures(False))


def variant_totals_wide(rides: DataFrame, bookings: DataFrame, span: Span) -> DataFrame:
    """The ride measures split into the nine listed variants, 27 columns per rider."""
    measures = ride_measures(True)[3:]
    return completed_rides(rides, bookings, span).groupBy("rider_id").agg(*measures)


def variant_totals_long(rides: DataFrame, bookings: DataFrame, span: Span) -> DataFrame:
    """Completed ride count, distance and fare per rider and variant as written (null its own group)."""
    dist = F.coalesce(F.col("chargeable_distance"), F.lit(0).cast("long"))
    fare = F.coalesce(F.col("total_fare"), F.lit(0).cast(FARE))
    return (
        completed_rides(rides, bookings, span)
        .groupBy("rider_id", "vehicle_variant")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.sum(dist).cast("long").alias("distance"),
            _fare_sum(fare).alias("fare"),
        )
    )


def days_since(registered_on: Column | str, as_of: datetime | str) -> Column:
    """Whole days from registration to ``as_of``."""
    return whole_days(registered_on, ts_lit(as_of))
