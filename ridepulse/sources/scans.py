"""Source scans of the profile job: each source after a cutoff, projected.

Each scan is a filter on a bare time column and a projection, so the cutoff
reaches the Parquet reader as a pushed filter and only the listed columns are
read.  A cutoff is strict (``time > since``) as in the incremental batches;
pass a :class:`~ridepulse.functions.time.Span` to bound both sides.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.time import Span
from ridepulse.operators.versions import latest_version


def _span(since: datetime | str | Span | None) -> Span:
    return since if isinstance(since, Span) else Span.after(since)


def current_riders(riders: DataFrame) -> DataFrame:
    """The current version of each rider record (greatest ``updated_at``)."""
    return latest_version(riders, "rider_id", "updated_at")


def scan_riders(riders: DataFrame, since: datetime | str | Span | None) -> DataFrame:
    """Current rider records registered in the window; the version is chosen first."""
    current = current_riders(riders)
    return current.where(_span(since).contains("registered_on")).select(
        "rider_id", "first_name", "gender", "registered_on", "mocid", "mid"
    )


def scan_bookings(bookings: DataFrame, since: datetime | str | Span | None) -> DataFrame:
    """Every booking row (each version and repeat) created in the window."""
    return bookings.where(_span(since).contains("booking_created_at")).select(
        "rider_id",
        "booking_id",
        "booking_created_at",
        "booking_status",
        "from_location_id",
        "to_location_id",
    )


def scan_cancellations(
    cancellations: DataFrame, bookings: DataFrame, since: datetime | str | Span | None
) -> DataFrame:
    """Cancellation reasons whose booking was created in the window.

    A left-semi join keeps each reason row once however many booking versions
    match; the reason's own time plays no part.
    """
    windowed = bookings.where(_span(since).contains("booking_created_at")).select("booking_id")
    return cancellations.join(windowed, "booking_id", "left_semi").select("booking_id", "source")


def scan_completed_rides(rides: DataFrame, since: datetime | str | Span | None) -> DataFrame:
    """Completed rides (status exactly ``COMPLETED``) created in the window."""
    return rides.where((F.col("status") == "COMPLETED") & _span(since).contains("created_at")).select(
        "ride_id", "booking_id", "vehicle_variant", "total_fare", "chargeable_distance"
    )


def scan_searches(searches: DataFrame, since: datetime | str | Span | None) -> DataFrame:
    """Rider-side searches created in the window, repeats kept."""
    return searches.where(_span(since).contains("created_at")).select("rider_id", "bap_sr_id", "created_at")


def scan_search_tries(search_tries: DataFrame, since: datetime | str | Span | None) -> DataFrame:
    """Provider-side dispatch attempts created in the window."""
    return search_tries.where(_span(since).contains("created_at")).select(
        "bpp_st_id", "bpp_sr_id", "created_at", "search_repeat_type"
    )


def scan_provider_searches(provider_searches: DataFrame, since: datetime | str | Span | None) -> DataFrame:
    """Provider-to-rider search id map for copies created in the window."""
    return provider_searches.where(_span(since).contains("created_at")).select("bpp_sr_id", "bap_sr_id")
