from datetime import datetime, timezone

from pyspark.sql import functions as F

from ridepulse import schemas
from ridepulse.functions.time import Span
from ridepulse.operators.merge import first_30_day_rule, latest_profile, merge_profiles
from ridepulse.operators.profile import build_profile
from ridepulse.plans.profile_queries import BATCH, BATCH_END
from ridepulse.sources.tables import Sources


def test_first_30_day_rule_table(spark):
    # stored, new, days_since_reg, expected; None stored or new means that side has no row.
    rows = [(2, 3, 30, 3), (5, 3, 10, 5), (2, 3, 31, 2), (2, 3, None, 2), (None, 3, 45, 3), (2, None, None, 2)]
    df = spark.createDataFrame(rows, "s long, n long, d long, e long")
    got = df.select(
        first_30_day_rule(F.col("s"), F.col("n"), F.col("d"), F.col("s").isNotNull(), F.col("n").isNotNull()).alias("r"), "e"
    ).collect()
    assert [r.r for r in got] == [r.e for r in got]


def _empty_batch(spark):
    return spark.createDataFrame([], schemas.BATCH_PROFILE)


def test_merging_an_empty_batch_returns_the_stored_rows(spark, sf001):
    stored = latest_profile(Sources(spark, sf001).stored_profile)
    merged = merge_profiles(stored, _empty_batch(spark))
    expected = stored.drop("updated_at")
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0


def test_two_disjoint_batches_equal_one_build_apart_from_first_30_days(spark, sf001):
    src = Sources(spark, sf001)
    split = datetime(2025, 2, 20, tzinfo=timezone.utc)
    first = build_profile(src, Span.after(BATCH.start, split), BATCH_END)
    second = build_profile(src, Span.after(split, BATCH.end), BATCH_END)
    empty = spark.createDataFrame([], schemas.MERGED_PROFILE)
    twice = merge_profiles(merge_profiles(empty, first), second)
    once = merge_profiles(empty, build_profile(src, BATCH, BATCH_END))
    cols = [c for c in schemas.MERGED_PROFILE.fieldNames() if c not in ("rides_in_first_30_days",)]
    a, b = twice.select(*cols), once.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # The first-30-days rule takes a maximum, so two batches never count more than one.
    joined = twice.alias("t").join(once.alias("o"), "rider_id")
    assert joined.where(F.col("t.rides_in_first_30_days") > F.col("o.rides_in_first_30_days")).count() == 0


def test_latest_profile_keeps_one_row_per_rider(spark, odd):
    stored = Sources(spark, odd).stored_profile
    latest = latest_profile(stored)
    assert latest.count() == stored.select("rider_id").distinct().count()
    newest = stored.groupBy("rider_id").agg(F.max("updated_at").alias("m"))
    assert latest.join(newest, "rider_id").where(F.col("updated_at") != F.col("m")).count() == 0
