from ridepulse.functions.time import Span
from ridepulse.model.features import churn_features
from ridepulse.operators.profile import build_profile
from ridepulse.sources.tables import Sources
from tests import fixtures


def _profile(spark):
    src = Sources(spark, None, fixtures.frames(spark))
    return build_profile(src, Span.after(None, None), fixtures.AS_OF)


def test_profile_matches_hand_computed_values(spark):
    rows = {r.rider_id: r for r in _profile(spark).collect()}
    assert set(rows) == set(fixtures.EXPECTED_PROFILE)
    for rider, exp in fixtures.EXPECTED_PROFILE.items():
        r = rows[rider]
        got = (
            r.total_searches,
            r.total_bookings,
            (r.cancelled_by_driver, r.cancelled_by_user, r.cancelled_by_app_or_merchant),
            r.rides_in_first_30_days,
            r.total_rides_overall,
            r.total_dist_travelled_overall,
            r.total_fare_paid,
            r.gap_in_first_n_last_booking,
            r.days_since_reg,
        )
        assert got == exp, rider


def test_variant_columns_use_their_own_rows(spark):
    r1 = {r.rider_id: r for r in _profile(spark).collect()}["r1"]
    assert (r1.total_no_of_auto_rides, r1.total_no_of_bike_rides, r1.total_no_of_sedan_rides) == (1, 1, 1)
    assert r1.total_no_of_taxi_rides == 0 and r1.total_dist_travelled_in_sedan == 10000


def test_features_drop_infinite_ratios_and_riders_without_rides(spark):
    rows = {r.rider_id: r for r in churn_features(_profile(spark)).collect()}
    assert set(rows) == set(fixtures.EXPECTED_FEATURES)
    for rider, exp in fixtures.EXPECTED_FEATURES.items():
        r = rows[rider]
        assert (r.first_search_n_reg_gap, r.average_fare, r.booking_ride_rate, r.avg_bookings_per_day) == exp


def test_one_row_per_rider_and_variant_sums_bounded(spark, sf001):
    from ridepulse.plans.profile_queries import BATCH, BATCH_END
    from ridepulse.schemas import VARIANTS, variant_columns
    from pyspark.sql import functions as F

    p = build_profile(Sources(spark, sf001), BATCH, BATCH_END)
    assert p.count() == p.select("rider_id").distinct().count()
    rides = sum((F.col(variant_columns(v)[0]) for v, _ in VARIANTS), F.lit(0))
    dist = sum((F.col(variant_columns(v)[1]) for v, _ in VARIANTS), F.lit(0))
    fare = sum((F.col(variant_columns(v)[2]) for v, _ in VARIANTS), F.lit(0))
    bad = p.where(
        (rides > F.col("total_rides_overall"))
        | (dist > F.col("total_dist_travelled_overall"))
        | (fare > F.col("total_fare_paid"))
    )
    assert bad.count() == 0


def test_as_written_ride_rule_inverts_the_status_test(spark):
    src = Sources(spark, None, fixtures.frames(spark))
    rows = {r.rider_id: r for r in build_profile(src, Span.after(None, None), fixtures.AS_OF, as_written_rides=True).collect()}
    # r1's ride rows become its two cancelled bookings b4 and b5.
    assert (rows["r1"].first_ride_date.day, rows["r1"].last_ride_date.day) == (22, 22)
    # Ride totals come from the rides table and do not change.
    assert rows["r1"].total_rides_overall == 3
