"""Late records reach the stored profile once, however often and in how many steps the repair runs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ridepulse import schemas
from ridepulse.functions.reporting_windows import date_range
from ridepulse.functions.time import utc
from ridepulse.plans.late_repair import repair_late_activity
from ridepulse.plans.refresh import refresh_profile
from ridepulse.plans.report_queries import REFRESHED_DAYS
from ridepulse.operators.late import late_activity, local_day_end
from ridepulse.sources.snapshots import BatchOverlap, ProfileStore
from ridepulse.sources.tables import Sources
from tests.fixtures import t

COUNTS = ("cancelled_by_driver", "cancelled_by_user", "cancelled_by_app_or_merchant")


def _store(spark, end):
    store = ProfileStore(spark, os.path.join(tempfile.mkdtemp(prefix="ridepulse-late-"), "s"))
    store.write(spark.createDataFrame([], schemas.STORED_PROFILE), None, end, "seed")
    return store


def test_refreshes_and_repairs_add_up_to_all_that_is_known(spark, sf001):
    """Cancellations as known at each day's end, plus the repair, are the cancellations of today."""
    src = Sources(spark, sf001)
    ends = src.bookings.groupBy("booking_id").agg(F.min(local_day_end("booking_created_at")).alias("day_end"))
    known = src.cancellations.join(ends, "booking_id").where("created_at < day_end")
    store = _store(spark, REFRESHED_DAYS.start)
    refresh_profile(store, src.with_tables(cancellations=known), REFRESHED_DAYS, f"{store.root}-work")
    late = {row.rider_id: row for row in late_activity(src.bookings, src.cancellations, src.riders, REFRESHED_DAYS).collect()}
    assert late

    # Two steps find what one would, and running again finds nothing.
    found = [
        repair_late_activity(store, src, REFRESHED_DAYS, f"{store.root}-work", until).collect()
        for until in ("2025-03-01 00:00:00", None, None)
    ]
    assert found[0] and found[1] and not found[2]
    for name in COUNTS:
        total = sum(row[name] for rows in found for row in rows)
        assert total == sum(row[name] for row in late.values())
    assert store.latest().version == 4

    whole = _store(spark, REFRESHED_DAYS.start)
    refresh_profile(whole, src, REFRESHED_DAYS, f"{whole.root}-work")
    a, b = (s.current().select("rider_id", *COUNTS) for s in (store, whole))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    with pytest.raises(BatchOverlap):
        repair_late_activity(store, src, date_range("2025-03-01", "2025-03-02"), f"{store.root}-work")


def test_only_the_first_record_of_a_class_counts(spark):
    """Made-up bookings of one local day, which ends at 18:30 UTC."""
    day, late = "2025-02-10 10:00:00", t("2025-02-10 18:30:00")
    bookings = [
        ("b1", "r1", t(day), "COMPLETED", None, None, late),
        ("b2", "r1", t(day), "NEW", None, None, t(day)),
        ("b3", "r2", t(day), "COMPLETED", None, None, t("2025-02-10 18:29:59")),
        ("b3", "r2", t(day), "COMPLETED", None, None, late),
    ]
    reasons = [
        ("c1", "b2", "ByDriver", None, None, late),
        ("c2", "b2", "ByUser", None, None, t(day)),
        ("c3", "b2", "ByUser", None, None, late),
        ("c4", "b3", "ByAdmin", None, None, late),
    ]
    found = late_activity(
        spark.createDataFrame(bookings, schemas.BOOKINGS),
        spark.createDataFrame(reasons, schemas.CANCELLATIONS),
        spark.createDataFrame([("r1", None, None, utc("2024-01-01"), None, "m", late)], schemas.RIDERS),
        date_range("2025-02-10", "2025-02-10"),
    )
    assert [tuple(row)[:6] for row in found.collect()] == [("r1", 1, 0, 0, 1, 0)]
