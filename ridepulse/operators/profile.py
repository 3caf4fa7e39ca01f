"""Build one activity profile row per rider from a batch window.

Each part (registrations in the window, searches, bookings, rides) is reduced to
at most one row per rider, the parts are stacked with ``unionByName`` and one
final aggregate grouped by ``rider_id`` combines them.  That is one shuffle of
rider-level rows with map-side combining, and it yields exactly one row per rider
by construction.  The population is every rider with a registration, search,
booking or completed ride in the window; only these pass through the aggregate.
When they registered, whenever that was, is joined to the result, which is
partitioned by rider already.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse import schemas
from ridepulse.functions.time import Span, ts_lit, whole_days
from ridepulse.operators import activity
from ridepulse.sources.tables import Sources


#: Sources that may have a window of their own.
WINDOWED_SOURCES = ("riders", "searches", "bookings", "cancellations", "rides")


def profile_parts(
    src: Sources, registered: DataFrame, span: Span, as_written_rides: bool = False, spans: dict[str, Span] | None = None
) -> list[DataFrame]:
    """The rider-level parts of a batch profile.

    ``registered`` is :func:`activity.registrations` of the riders table.
    ``as_written_rides`` switches the booking rows that count as rides to the
    inverted status test (see :func:`activity.ride_rows`).  ``spans`` gives single
    sources another window than ``span``; that of cancellations selects, among
    the profile's bookings, those whose cancellations count.
    """
    spans = spans or {}
    if unknown := set(spans).difference(WINDOWED_SOURCES):
        raise ValueError(f"no such source: {', '.join(sorted(unknown))}")
    regs = registered.where(spans.get("riders", span).contains("registered_on")).select("rider_id")
    searches = activity.search_stats(src.searches, spans.get("searches", span))
    facts = activity.booking_facts(
        src.bookings,
        src.cancellations,
        registered,
        spans.get("bookings", span),
        as_written_rides,
        spans.get("cancellations"),
    )
    bookings = activity.booking_summary(facts).drop("completed_bookings")
    rides = (
        activity.completed_rides(src.rides, src.bookings, spans.get("rides", span))
        .groupBy("rider_id")
        .agg(*activity.ride_measures(True))
    )
    return [regs, searches, bookings, rides]


def assemble(parts: list[DataFrame], registered: DataFrame, as_of: datetime | str) -> DataFrame:
    """Combine rider-level parts and registrations into the batch profile schema.

    Riders missing from a part get 0 in its counts, distances and fares and
    null timestamps and day gaps.
    """
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    aggs = []
    aggs += [f"min({c}) AS {c}" for c in schemas.FIRST_DATES]
    aggs += [f"max({c}) AS {c}" for c in schemas.LAST_DATES]
    aggs += [f"sum({f.name}) AS {f.name}" for f in schemas.MEASURE_FIELDS]
    combined = stacked.groupBy("rider_id").agg(*[F.expr(a) for a in aggs]).join(registered, "rider_id", "left")
    out = []
    for f in schemas.BATCH_PROFILE.fields:
        if f.name == "gap_in_first_n_last_booking":
            out.append(whole_days("first_booking_date", "last_booking_date").alias(f.name))
        elif f.name == "days_since_reg":
            out.append(whole_days("registered_on", ts_lit(as_of)).alias(f.name))
        elif f.name in ("rider_id", "registered_on") or f.name in schemas.DATE_COLUMNS:
            out.append(F.col(f.name))
        else:
            t = f.dataType.simpleString()
            out.append(F.expr(f"CAST(coalesce({f.name}, 0) AS {t}) AS {f.name}"))
    return combined.select(*out)


def build_profile(
    src: Sources,
    span: Span,
    as_of: datetime | str | None = None,
    as_written_rides: bool = False,
    spans: dict[str, Span] | None = None,
) -> DataFrame:
    """The batch profile of ``span``: one row per rider active in it.

    ``as_of`` measures ``days_since_reg``; it defaults to the window's end.
    ``spans`` holds other windows for single sources (see :func:`profile_parts`).
    """
    if as_of is None:
        if span.end is None:
            raise ValueError("as_of is required for a window without an end")
        as_of = span.end
    registered = activity.registrations(src.riders)
    return assemble(profile_parts(src, registered, span, as_written_rides, spans), registered, as_of)
