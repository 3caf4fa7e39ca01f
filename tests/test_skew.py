"""A rider holding a third of all searches and bookings still gets exact results."""

import os
import tempfile

from pyspark.sql import functions as F

from ridepulse.operators.activity import with_registration
from ridepulse.plans import profile_queries as pq
from ridepulse.sources.tables import Sources
from tests.oracle import assert_same

# A made-up heavy account that takes over a third of the activity rows.
HOT = "00000000-0000-0000-0000-00000000a11c"


def test_profile_and_merge_with_a_hot_rider(spark, sf001):
    folder = tempfile.mkdtemp(prefix="ridepulse-skew-")
    src = Sources(spark, sf001)
    third = F.pmod(F.xxhash64(*[F.col(c) for c in ("created_at",)]), F.lit(3)) == 0
    searches = src.searches.withColumn("rider_id", F.when(third, F.lit(HOT)).otherwise(F.col("rider_id")))
    b_third = F.pmod(F.xxhash64(F.col("booking_id")), F.lit(3)) == 0
    bookings = src.bookings.withColumn("rider_id", F.when(b_third, F.lit(HOT)).otherwise(F.col("rider_id")))
    tables = {
        "riders": src.riders,
        "searches": searches,
        "bookings": bookings,
        "cancellations": src.cancellations,
        "rides": src.rides,
        "stored_profile": src.stored_profile,
    }
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    profile = pq.rider_profile_build_rows(spark, folder)
    assert_same(profile, folder, pq.RIDER_PROFILE_BUILD_SQL)
    hot = profile.where(F.col("rider_id") == HOT).first()
    assert hot.total_bookings > 100
    assert_same(pq.profile_merge(spark, folder), folder, pq.PROFILE_MERGE_SQL)


def test_repeated_registrations_are_not_broadcast(spark):
    bookings = spark.createDataFrame([("r1", f"b{n}") for n in range(40)] + [("r2", "c")], "rider_id string, booking_id string")
    registered = spark.createDataFrame([("r1", 5), ("r3", 6)], "rider_id string, registered_on int")
    joined = with_registration(bookings, registered)
    found = {(row.rider_id, row.booking_id): row.registered_on for row in joined.collect()}
    assert len(found) == 41 and found.pop(("r2", "c")) is None and set(found.values()) == {5}
    plan = joined._jdf.queryExecution().executedPlan().toString()
    repeated = [line for line in plan.splitlines() if "Join" in line and "_salt" in line]
    assert repeated and all("SortMergeJoin" in line for line in repeated)
