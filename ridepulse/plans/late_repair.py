"""Add to the stored profile what its daily refreshes missed.

    sources --records of refreshed days that came late--> corrections (written once)
    corrections JOIN current rows ON rider_id --> added to the latest version

The version records up to when late records have been looked at, in the same commit
as the corrected rows.  A second run goes on from there, so it adds nothing twice.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse import schemas
from ridepulse.functions.time import Span, ts_lit, utc
from ridepulse.operators.late import CLASSES, late_activity
from ridepulse.sources.snapshots import BatchOverlap, ProfileStore, write_batch_table
from ridepulse.sources.tables import Sources

_PREFIX = "late activity of "
_ADDED = (*CLASSES, "rides_in_first_30_days")


def newest_record(src: Sources) -> datetime | None:
    """When the last booking version or cancellation was recorded."""
    times = src.bookings.select(F.col("updated_at").alias("t")).union(src.cancellations.select("created_at"))
    # As text, which doesn't depend on the time zone of the machine.
    found = times.agg(F.max("t").cast("string").alias("t")).first().t
    return None if found is None else utc(found)


def corrected(current: DataFrame, found: DataFrame, refresh_time: datetime) -> DataFrame:
    """The profile rows of the riders in ``found``, with what was missed added to them.

    A rider without a row yet gets one that has only that.
    """
    rows = current.alias("s").join(found.alias("n"), "rider_id", "right")
    out = []
    for field in schemas.STORED_PROFILE.fields:
        name, stored = field.name, F.col("rider_id") if field.name == "rider_id" else F.col(f"s.{field.name}")
        if name in _ADDED:
            stored = F.coalesce(stored, F.lit(0)) + F.col(f"n.{name}")
        elif name in ("first_ride_date", "last_ride_date"):
            stored = (F.least if name.startswith("first") else F.greatest)(stored, F.col(f"n.{name}"))
        elif name == "updated_at":
            stored = F.greatest(ts_lit(refresh_time), stored + F.expr("INTERVAL 1 MICROSECOND"))
        elif name in {measure.name for measure in schemas.MEASURE_FIELDS}:
            stored = F.coalesce(stored, F.lit(0))
        out.append(stored.cast(field.dataType).alias(name))
    return rows.select(*out)


def repair_late_activity(
    store: ProfileStore,
    src: Sources,
    days: Span,
    work_folder: str,
    recorded_until: datetime | str | None = None,
    refresh_time: datetime | None = None,
) -> DataFrame:
    """Correct the stored profile for records of ``days`` that came after their day had been refreshed.

    Looks at records up to ``recorded_until`` (by default all there are) that no
    earlier run has looked at, and returns the corrections by rider.  ``days`` must
    be refreshed already; days that an earlier run had in another range are refused.
    """
    base = store.latest()
    if base is None:
        raise FileNotFoundError(f"no snapshot committed in {store.root}")
    name, after = _PREFIX + days.describe(), None
    for other, progress in base.progress.items():
        if other == name:
            after = utc(progress["recorded_until"])
        elif other.startswith(_PREFIX) and utc(progress["start"]) < days.end and days.start < utc(progress["end"]):
            raise BatchOverlap(f"{other} has been repaired before, which overlaps {days.describe()}")
    if base.covered_end is not None and days.end > base.covered_end:
        raise ValueError(f"{days.describe()} isn't refreshed up to its end yet")
    until = utc(recorded_until) if recorded_until is not None else newest_record(src)
    if until is None or (after is not None and until <= after):
        until = after
    recorded = Span.after(after, until)
    found = late_activity(src.bookings, src.cancellations, src.riders, days, recorded)
    found = write_batch_table(store.spark, found, f"{work_folder}/corrections", recorded, until)
    if until is None or until == after:
        return found
    stamp = refresh_time or datetime.now(timezone.utc).replace(microsecond=0)
    riders = found.select("rider_id")
    store.write(
        corrected(store.current(base).join(riders, "rider_id", "left_semi"), found, stamp),
        base.covered_start,
        base.covered_end,
        "late activity",
        expect_version=base.version,
        end_inclusive=base.end_inclusive,
        progress={name: {"start": days.start.isoformat(), "end": days.end.isoformat(), "recorded_until": until.isoformat()}},
        append=True,
    )
    return found
