import pytest

from ridepulse.plans import profile_queries as pq
from tests.oracle import assert_same

CASES = [
    ("latest_rider_version", pq.LATEST_RIDER_VERSION_SQL),
    ("stored_profile_latest", pq.STORED_PROFILE_LATEST_SQL),
    ("scan_riders", pq.SCAN_RIDERS_SQL),
    ("scan_bookings", pq.SCAN_BOOKINGS_SQL),
    ("scan_cancellations", pq.SCAN_CANCELLATIONS_SQL),
    ("scan_completed_rides", pq.SCAN_COMPLETED_RIDES_SQL),
    ("scan_searches", pq.SCAN_SEARCHES_SQL),
    ("scan_search_tries", pq.SCAN_SEARCH_TRIES_SQL),
    ("scan_provider_searches", pq.SCAN_PROVIDER_SEARCHES_SQL),
    ("rider_spine", pq.RIDER_SPINE_SQL),
    ("refresh_population", pq.REFRESH_POPULATION_SQL),
    ("search_stats", pq.SEARCH_STATS_SQL),
    ("booking_stats", pq.BOOKING_STATS_SQL),
    ("cancellation_counts", pq.CANCELLATION_COUNTS_SQL),
    ("ride_span", pq.RIDE_SPAN_SQL),
    ("ride_span_not_completed", pq.RIDE_SPAN_NOT_COMPLETED_SQL),
    ("first_30_day_rides", pq.FIRST_30_DAY_RIDES_SQL),
    ("ride_totals", pq.RIDE_TOTALS_SQL),
    ("variant_totals_wide", pq.VARIANT_TOTALS_WIDE_SQL),
    ("variant_totals_long", pq.VARIANT_TOTALS_LONG_SQL),
    ("rider_day_gaps", pq.RIDER_DAY_GAPS_SQL),
    ("rider_profile_build", pq.RIDER_PROFILE_BUILD_SQL),
    ("first_30_day_merge", pq.FIRST_30_DAY_MERGE_SQL),
    ("profile_merge", pq.PROFILE_MERGE_SQL),
    ("stored_profile_lookup", pq.STORED_PROFILE_LOOKUP_SQL),
    ("month_to_date_profile", pq.MONTH_TO_DATE_PROFILE_SQL),
    ("search_dispatch_stats", pq.SEARCH_DISPATCH_STATS_SQL),
    ("city_activity_rollup", pq.CITY_ACTIVITY_ROLLUP_SQL),
    ("profile_change_log", pq.PROFILE_CHANGE_LOG_SQL),
    ("backfill_profile_rebuild", pq.BACKFILL_PROFILE_REBUILD_SQL),
    ("profile_csv_export", pq.PROFILE_CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    df = getattr(pq, name)(spark, tables)
    assert_same(df, tables, sql)
