import pytest

from ridepulse.plans import profile_queries, report_queries
from tests.oracle import assert_same

CASES = [
    (report_queries.search_conversion_funnel, report_queries.SEARCH_CONVERSION_FUNNEL_SQL),
    (report_queries.registration_cohort_retention, report_queries.REGISTRATION_COHORT_RETENTION_SQL),
    (report_queries.late_activity, report_queries.LATE_ACTIVITY_SQL),
    (report_queries.search_sessions, report_queries.SEARCH_SESSIONS_SQL),
    (report_queries.return_time_curve, report_queries.RETURN_TIME_CURVE_SQL),
    (report_queries.source_delivery_check, report_queries.SOURCE_DELIVERY_CHECK_SQL),
    (report_queries.stored_profile_audit, report_queries.STORED_PROFILE_AUDIT_SQL),
    (profile_queries.profile_build_source_cutoffs, profile_queries.PROFILE_BUILD_SOURCE_CUTOFFS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[query.__name__ for query, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert assert_same(query(spark, tables), tables, sql) > 0


def test_sessions_end_after_a_longer_pause(spark):
    from datetime import timedelta

    from ridepulse.functions.time import utc
    from ridepulse.operators.sessions import search_sessions

    minutes = [0, 30, 59, 90, 90, 119, 149, 180, 1000]  # from 23:10, so across midnight
    start = utc("2025-01-01 23:10:00")
    rows = [(f"s{i}", "a", start + timedelta(minutes=m)) for i, m in enumerate(minutes)]
    searches = spark.createDataFrame([*rows, *rows, ("x", None, start)], "bap_sr_id string, rider_id string, created_at timestamp")
    links = spark.createDataFrame([("b1", "s8"), ("gone", "s0"), ("b1", "unknown")], "booking_id string, bap_sr_id string")
    found = search_sessions(searches, links, spark.createDataFrame([("b1",)], "booking_id string")).orderBy("started_at").collect()
    assert [(row.searches, row.booked) for row in found] == [(3, False), (4, False), (1, False), (1, True)]


def test_return_curve_of_few_absences(spark):
    from ridepulse.functions.time import utc
    from ridepulse.operators.absences import return_time_curve

    times = [("a", "2025-01-01 08:00:00"), ("a", "2025-01-01 20:00:00"), ("a", "2025-01-03 21:00:00")]
    rows = [(rider, utc(time), "COMPLETED") for rider, time in times]
    bookings = spark.createDataFrame([*rows, *rows], "rider_id string, booking_created_at timestamp, booking_status string")
    found = [tuple(row) for row in return_time_curve(bookings, utc("2025-01-06 00:00:00")).orderBy("day").collect()]
    assert [row[:3] for row in found] == [(0, 3, 1), (1, 2, 0), (2, 2, 1)]
    assert [row[3] for row in found] == pytest.approx([2 / 3, 2 / 3, 1 / 3])
    assert return_time_curve(bookings.limit(0), utc("2025-01-06 00:00:00")).count() == 0
