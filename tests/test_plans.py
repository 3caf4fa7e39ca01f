"""Plan shape: built-in expressions only, no Cartesian products, filters reach the scans."""

from pyspark.sql import functions as F

from ridepulse.operators.profile import build_profile
from ridepulse.plans.profile_queries import BATCH, BATCH_END, profile_merge
from ridepulse.sources.tables import Sources


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_profile_plan_has_no_python_and_no_cartesian(spark, sf001):
    plan = _plan(build_profile(Sources(spark, sf001), BATCH, BATCH_END))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_window_filters_are_pushed_to_the_scans(spark, sf001):
    plan = _plan(build_profile(Sources(spark, sf001), BATCH, BATCH_END))
    assert "PushedFilters: [IsNotNull(rider_id), IsNotNull(bap_sr_id), IsNotNull(created_at), GreaterThan(created_at," in plan
    assert "GreaterThan(booking_created_at" in plan


def test_merge_plan_has_no_python(spark, sf001):
    plan = _plan(profile_merge(spark, sf001))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_distinct_counts_shuffle_on_the_pair_before_the_rider(spark, sf001):
    import re

    plan = _plan(build_profile(Sources(spark, sf001), BATCH, BATCH_END))
    # Searches and bookings are spread by (rider, item) or by item, never gathered per rider first.
    assert re.search(r"hashpartitioning\(rider_id#\d+, bap_sr_id#\d+", plan)
    assert re.search(r"hashpartitioning\(booking_id#\d+", plan)
    # No window operator: nothing gathers a whole rider's rows into one task.
    assert "Window " not in plan and "WindowGroupLimit" not in plan


def test_latest_version_is_an_aggregate_not_a_window(spark, sf001):
    from ridepulse.plans.profile_queries import stored_profile_latest

    plan = _plan(stored_profile_latest(spark, sf001))
    assert "Window" not in plan
    assert "partial_max" in plan


def test_status_filter_reaches_the_scan(spark, sf0001):
    from ridepulse.plans import model_queries, profile_queries

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # else the list of filters is cut
    try:
        for query in (model_queries.churn_labels, profile_queries.ride_span):
            plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
            assert "EqualTo(booking_status,COMPLETED)" in plan
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_a_short_window_narrows_other_tables_before_grouping_them(spark, sf0001):
    from ridepulse.functions.time import Span
    from ridepulse.operators.activity import cancellation_counts
    from ridepulse.operators.dispatch import search_dispatch_stats

    src, hour = Sources(spark, sf0001), Span.after("2025-02-10 10:00:00", "2025-02-10 11:00:00")
    for df, semi_joins in (
        (cancellation_counts(src.bookings, src.cancellations, hour), 1),
        (search_dispatch_stats(src.searches, src.provider_searches, src.search_tries, hour), 2),
    ):
        lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
        found = [place for place, line in enumerate(lines) if "Join LeftSemi" in line]
        assert len(found) >= semi_joins
        for place in found:
            below = next((k for k in range(place + 1, len(lines)) if depths[k] <= depths[place]), len(lines))
            assert not any("Aggregate" in line for line in lines[place:below])


def test_merged_shuffle_partitions_stay_small(spark):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        # Hashes don't compress: much more than one small partition is shuffled.
        rows = spark.range(4_000_000).select(F.xxhash64("id").alias("a"), F.xxhash64("id", F.lit(1)).alias("b"))
        parts = rows.groupBy("a").agg(F.max("b")).select(F.spark_partition_id().alias("part")).distinct().count()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert parts > 1
