"""The profile job's queries over a folder of source tables.

Each function takes ``(spark, tables_dir)``, reads the sources it needs from
``tables_dir`` under their declared schemas and returns a lazy DataFrame for
the standard batch: the stored profile covers activity up to
``SNAPSHOT_END``; the batch is ``(SNAPSHOT_END, BATCH_END]`` and
``days_since_reg`` is measured at ``BATCH_END``.

Beside each query is a SQL text (``*_SQL``) computing the same rows from the
raw tables with plain joins, used by the tests as an independent statement of
the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridepulse import schemas
from ridepulse.functions.time import Span, utc
from ridepulse.operators import activity, merge, population, profile
from ridepulse.plans import sqltext as q
from ridepulse.functions.reporting_windows import date_range
from ridepulse.plans.refresh import rebuild_profile
from ridepulse.session import new_run_folder
from ridepulse.sources import scans
from ridepulse.sources.csv import export_csv
from ridepulse.sources.snapshots import ProfileStore, write_batch_table
from ridepulse.sources.tables import Sources

SNAPSHOT_END = utc("2025-01-31 18:30:00")
BATCH_END = utc("2025-04-01 00:00:00")
BATCH = Span.after(SNAPSHOT_END, BATCH_END)


def _src(spark: SparkSession, tables_dir: str) -> Sources:
    return Sources(spark, tables_dir)


# --- versioned reads ---------------------------------------------------------


def latest_rider_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of each rider record."""
    return scans.current_riders(_src(spark, tables_dir).riders)


LATEST_RIDER_VERSION_SQL = q.latest("riders", "rider_id", "updated_at")


def stored_profile_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored cumulative profile with one current row per rider."""
    return merge.latest_profile(_src(spark, tables_dir).stored_profile)


STORED_PROFILE_LATEST_SQL = q.latest("stored_profile", "rider_id", "updated_at")


# --- source scans ------------------------------------------------------------


def scan_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rider records registered after the snapshot end."""
    return scans.scan_riders(_src(spark, tables_dir).riders, SNAPSHOT_END)


SCAN_RIDERS_SQL = (
    "SELECT rider_id, first_name, gender, registered_on, mocid, mid FROM ("
    + q.latest("riders", "rider_id", "updated_at")
    + f") WHERE registered_on > {q.ts(SNAPSHOT_END)}"
)


def scan_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking rows created after the snapshot end."""
    return scans.scan_bookings(_src(spark, tables_dir).bookings, SNAPSHOT_END)


SCAN_BOOKINGS_SQL = (
    "SELECT rider_id, booking_id, booking_created_at, booking_status, from_location_id, to_location_id "
    f"FROM bookings WHERE booking_created_at > {q.ts(SNAPSHOT_END)}"
)


def scan_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation reasons whose booking was created after the snapshot end."""
    src = _src(spark, tables_dir)
    return scans.scan_cancellations(src.cancellations, src.bookings, SNAPSHOT_END)


SCAN_CANCELLATIONS_SQL = (
    "SELECT c.booking_id, c.source FROM cancellations c WHERE EXISTS "
    f"(SELECT 1 FROM bookings b WHERE b.booking_id = c.booking_id AND b.booking_created_at > {q.ts(SNAPSHOT_END)})"
)


def scan_completed_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed rides created after the snapshot end."""
    return scans.scan_completed_rides(_src(spark, tables_dir).rides, SNAPSHOT_END)


SCAN_COMPLETED_RIDES_SQL = (
    "SELECT ride_id, booking_id, vehicle_variant, total_fare, chargeable_distance FROM rides "
    f"WHERE status = 'COMPLETED' AND created_at > {q.ts(SNAPSHOT_END)}"
)


def scan_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rider-side searches created after the snapshot end."""
    return scans.scan_searches(_src(spark, tables_dir).searches, SNAPSHOT_END)


SCAN_SEARCHES_SQL = f"SELECT rider_id, bap_sr_id, created_at FROM searches WHERE created_at > {q.ts(SNAPSHOT_END)}"


def scan_search_tries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider-side dispatch attempts created after the snapshot end."""
    return scans.scan_search_tries(_src(spark, tables_dir).search_tries, SNAPSHOT_END)


SCAN_SEARCH_TRIES_SQL = (
    "SELECT bpp_st_id, bpp_sr_id, created_at, search_repeat_type FROM search_tries "
    f"WHERE created_at > {q.ts(SNAPSHOT_END)}"
)


def scan_provider_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider-to-rider search ids for copies created after the snapshot end."""
    return scans.scan_provider_searches(_src(spark, tables_dir).provider_searches, SNAPSHOT_END)


SCAN_PROVIDER_SEARCHES_SQL = (
    f"SELECT bpp_sr_id, bap_sr_id FROM provider_searches WHERE created_at > {q.ts(SNAPSHOT_END)}"
)


def scoring_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profiles of riders registered or searching after the scoring cutoff."""
    from ridepulse.model.features import SCORING_SINCE, scoring_cohort as cohort

    return cohort(merge.latest_profile(_src(spark, tables_dir).stored_profile), SCORING_SINCE)


# --- populations -------------------------------------------------------------


def rider_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Riders registered or searching in the batch."""
    src = _src(spark, tables_dir)
    return population.rider_spine(src.riders, src.searches, BATCH)


RIDER_SPINE_SQL = (
    f"SELECT rider_id FROM riders WHERE rider_id IS NOT NULL AND {q.within('registered_on', BATCH)} "
    f"UNION SELECT rider_id FROM searches WHERE rider_id IS NOT NULL AND {q.within('created_at', BATCH)}"
)


def refresh_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Riders registered, searching, booking or riding in the batch."""
    src = _src(spark, tables_dir)
    return population.refresh_population(src.riders, src.searches, src.bookings, src.rides, BATCH)


REFRESH_POPULATION_SQL = (
    RIDER_SPINE_SQL
    + f" UNION SELECT rider_id FROM bookings WHERE rider_id IS NOT NULL AND {q.within('booking_created_at', BATCH)}"
    + " UNION SELECT b.rider_id FROM rides x JOIN bookings b ON x.booking_id = b.booking_id "
    + f"WHERE b.rider_id IS NOT NULL AND x.status = 'COMPLETED' AND {q.within('x.created_at', BATCH)}"
)


# --- activity measures -------------------------------------------------------


def search_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last search and distinct searches per rider in the batch."""
    return activity.search_stats(_src(spark, tables_dir).searches, BATCH)


SEARCH_STATS_SQL = (
    "WITH " + q.profile_ctes(BATCH).lstrip() + " SELECT rider_id, first_search_date, last_search_date, "
    "CAST(total_searches AS BIGINT) AS total_searches FROM s"
)


def booking_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bookings and first and last booking time per rider in the batch."""
    return activity.booking_stats(_src(spark, tables_dir).bookings, BATCH)


BOOKING_STATS_SQL = (
    "SELECT rider_id, CAST(count(DISTINCT booking_id) AS BIGINT) AS total_bookings, "
    "min(booking_created_at) AS first_booking_date, max(booking_created_at) AS last_booking_date "
    f"FROM bookings WHERE rider_id IS NOT NULL AND {q.within('booking_created_at', BATCH)} GROUP BY rider_id"
)


def cancellation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cancelled bookings per class and rider in the batch."""
    src = _src(spark, tables_dir)
    return activity.cancellation_counts(src.bookings, src.cancellations, BATCH)


CANCELLATION_COUNTS_SQL = (
    "SELECT b.rider_id, "
    "CAST(count(DISTINCT CASE WHEN c.source = 'ByDriver' THEN b.booking_id END) AS BIGINT) AS cancelled_by_driver, "
    "CAST(count(DISTINCT CASE WHEN c.source = 'ByUser' THEN b.booking_id END) AS BIGINT) AS cancelled_by_user, "
    "CAST(count(DISTINCT CASE WHEN c.source IN ('ByMerchant', 'ByApplication') THEN b.booking_id END) AS BIGINT) "
    "AS cancelled_by_app_or_merchant "
    "FROM bookings b LEFT JOIN cancellations c ON b.booking_id = c.booking_id "
    f"WHERE b.rider_id IS NOT NULL AND {q.within('b.booking_created_at', BATCH)} GROUP BY b.rider_id"
)


def ride_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed bookings and first and last completed booking time per rider."""
    return activity.ride_span(_src(spark, tables_dir).bookings, BATCH, completed=True)


def _ride_span_sql(status_pred: str) -> str:
    return (
        "SELECT rider_id, CAST(count(DISTINCT booking_id) AS BIGINT) AS completed_bookings, "
        "min(booking_created_at) AS first_ride_date, max(booking_created_at) AS last_ride_date "
        f"FROM bookings WHERE rider_id IS NOT NULL AND {q.within('booking_created_at', BATCH)} "
        f"AND {status_pred} GROUP BY rider_id"
    )


RIDE_SPAN_SQL = _ride_span_sql("booking_status = 'COMPLETED'")


def ride_span_not_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ride-span measures over booking rows whose status is not ``COMPLETED``."""
    return activity.ride_span(_src(spark, tables_dir).bookings, BATCH, completed=False)


RIDE_SPAN_NOT_COMPLETED_SQL = _ride_span_sql("booking_status IS DISTINCT FROM 'COMPLETED'")


def first_30_day_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed bookings within 30 days of registration per rider."""
    src = _src(spark, tables_dir)
    return activity.first_30_day_rides(src.bookings, src.riders, BATCH)


FIRST_30_DAY_RIDES_SQL = (
    "WITH regs AS (SELECT rider_id, min(registered_on) AS registered_on FROM riders GROUP BY rider_id) "
    "SELECT b.rider_id, CAST(count(DISTINCT CASE WHEN coalesce("
    + q.days("regs.registered_on", "b.booking_created_at")
    + ", 0) <= 30 THEN b.booking_id END) AS BIGINT) AS rides_in_first_30_days "
    "FROM bookings b LEFT JOIN regs ON b.rider_id = regs.rider_id "
    f"WHERE b.rider_id IS NOT NULL AND b.booking_status = 'COMPLETED' AND {q.within('b.booking_created_at', BATCH)} "
    "GROUP BY b.rider_id"
)


def ride_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed ride rows, distance and fare per rider in the batch."""
    src = _src(spark, tables_dir)
    return activity.ride_totals(src.rides, src.bookings, BATCH)


RIDE_TOTALS_SQL = (
    "WITH " + q.profile_ctes(BATCH).lstrip() + " SELECT rider_id, CAST(total_rides_overall AS BIGINT) AS total_rides_overall, "
    "CAST(total_dist_travelled_overall AS BIGINT) AS total_dist_travelled_overall, "
    "CAST(total_fare_paid AS DECIMAL(18,2)) AS total_fare_paid FROM r"
)


def variant_totals_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride measures for each of the nine listed variants per rider."""
    src = _src(spark, tables_dir)
    return activity.variant_totals_wide(src.rides, src.bookings, BATCH)


def _variant_wide_sql() -> str:
    cols = []
    for short, _ in schemas.VARIANTS:
        n_rides, n_dist, n_fare = schemas.variant_columns(short)
        cols += [
            f"CAST({n_rides} AS BIGINT) AS {n_rides}",
            f"CAST({n_dist} AS BIGINT) AS {n_dist}",
            f"CAST({n_fare} AS DECIMAL(18,2)) AS {n_fare}",
        ]
    return "WITH " + q.profile_ctes(BATCH).lstrip() + " SELECT rider_id, " + ", ".join(cols) + " FROM r"


VARIANT_TOTALS_WIDE_SQL = _variant_wide_sql()


def variant_totals_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride measures per rider and variant as written."""
    src = _src(spark, tables_dir)
    return activity.variant_totals_long(src.rides, src.bookings, BATCH)


VARIANT_TOTALS_LONG_SQL = (
    "WITH " + q.profile_ctes(BATCH).lstrip() + " SELECT rider_id, vehicle_variant, CAST(count(*) AS BIGINT) AS rides, "
    "CAST(sum(dist) AS BIGINT) AS distance, CAST(sum(fare) AS DECIMAL(18,2)) AS fare FROM rr GROUP BY rider_id, vehicle_variant"
)


def rider_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since registration and the booking span per rider of the batch."""
    built = profile.build_profile(_src(spark, tables_dir), BATCH, BATCH_END)
    return built.select("rider_id", "days_since_reg", "gap_in_first_n_last_booking")


RIDER_DAY_GAPS_SQL = (
    "SELECT rider_id, days_since_reg, gap_in_first_n_last_booking FROM (" + q.profile_sql(BATCH, BATCH_END) + ")"
)


# --- the profile -------------------------------------------------------------


def rider_profile_build_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch profile as a lazy plan, not written anywhere."""
    return profile.build_profile(_src(spark, tables_dir), BATCH, BATCH_END)


def rider_profile_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One activity profile row per rider of the batch, written with its bounds.

    The table goes to a new folder below the checkpoint root, with the batch
    window and ``as_of`` recorded beside it; the rows are read back from it.
    """
    folder = new_run_folder(spark, "profile-build")
    return write_batch_table(spark, rider_profile_build_rows(spark, tables_dir), folder, BATCH, BATCH_END)


RIDER_PROFILE_BUILD_SQL = q.profile_sql(BATCH, BATCH_END)


#: Activity counts from the first instant on, cancellations for bookings from the second on.
ACTIVITY_SINCE = Span.after("2024-11-18 18:30:00")
CANCELLATIONS_SINCE = Span.after("2024-12-01 18:30:00")


def profile_build_source_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles with a later start for cancellations than for the other sources."""
    spans = {"cancellations": CANCELLATIONS_SINCE}
    return profile.build_profile(_src(spark, tables_dir), ACTIVITY_SINCE, BATCH_END, spans=spans)


PROFILE_BUILD_SOURCE_CUTOFFS_SQL = q.profile_sql(ACTIVITY_SINCE, BATCH_END, {"cancellations": CANCELLATIONS_SINCE})


def backfill_profile_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles rebuilt from scratch over the backfill dates, committed as a new snapshot."""
    folder = new_run_folder(spark, "profile-rebuild")
    store = ProfileStore(spark, f"{folder}/store")
    span = date_range(*BACKFILL_DATES)
    return rebuild_profile(store, _src(spark, tables_dir), span, BATCH_END, f"{folder}/work").batch


BACKFILL_DATES = ("2024-12-01", "2025-03-31")
BACKFILL_PROFILE_REBUILD_SQL = q.profile_sql(date_range(*BACKFILL_DATES), BATCH_END)


def profile_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch profile exported as CSV with a header, read back from the files."""
    folder = new_run_folder(spark, "profile-export")
    _, rows = export_csv(spark, rider_profile_build_rows(spark, tables_dir), f"{folder}/export")
    return rows


PROFILE_CSV_EXPORT_SQL = RIDER_PROFILE_BUILD_SQL


def first_30_day_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and new first-30-day ride counts combined by the conditional rule."""
    src = _src(spark, tables_dir)
    batch = profile.build_profile(src, BATCH, BATCH_END)
    return merge.first_30_day_merge(merge.latest_profile(src.stored_profile), batch)


FIRST_30_DAY_MERGE_SQL = "SELECT rider_id, rides_in_first_30_days FROM (" + q.merged_sql(BATCH, BATCH_END) + ")"


def profile_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch profile folded into the stored profile."""
    src = _src(spark, tables_dir)
    batch = profile.build_profile(src, BATCH, BATCH_END)
    return merge.merge_profiles(merge.latest_profile(src.stored_profile), batch)


PROFILE_MERGE_SQL = q.merged_sql(BATCH, BATCH_END)


def stored_profile_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of the riders the batch touches, found by a semi-join."""
    src = _src(spark, tables_dir)
    riders = population.refresh_population(src.riders, src.searches, src.bookings, src.rides, BATCH)
    return merge.stored_rows_of(merge.latest_profile(src.stored_profile), riders)


STORED_PROFILE_LOOKUP_SQL = (
    "SELECT * FROM (" + q.latest("stored_profile", "rider_id", "updated_at") + ") st "
    "WHERE st.rider_id IN (" + REFRESH_POPULATION_SQL + ")"
)


def month_to_date_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles over the current month to date, from the local start of the UTC month."""
    from ridepulse.functions.reporting_windows import month_to_date

    as_of = MONTH_AS_OF
    return profile.build_profile(_src(spark, tables_dir), month_to_date(as_of), as_of)


MONTH_AS_OF = utc("2025-03-20 10:10:00")


def _month_sql() -> str:
    from ridepulse.functions.reporting_windows import month_to_date

    return q.profile_sql(month_to_date(MONTH_AS_OF), MONTH_AS_OF)


MONTH_TO_DATE_PROFILE_SQL = _month_sql()



def search_dispatch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rider of the batch's searches: provider copies and dispatch attempts by repeat type."""
    from ridepulse.operators.dispatch import search_dispatch_stats as dispatch

    src = _src(spark, tables_dir)
    return dispatch(src.searches, src.provider_searches, src.search_tries, BATCH)


def _dispatch_sql() -> str:
    from ridepulse.operators.dispatch import REPEAT_TYPES

    by_type = ", ".join(
        f"CAST(count(DISTINCT CASE WHEN t.search_repeat_type = '{value}' THEN t.bpp_st_id END) AS BIGINT) AS {name}"
        for name, value in REPEAT_TYPES
    )
    return f"""
SELECT s.rider_id,
       CAST(count(DISTINCT s.bap_sr_id) AS BIGINT) AS total_searches,
       CAST(count(DISTINCT p.bpp_sr_id) AS BIGINT) AS provider_copies,
       CAST(count(DISTINCT t.bpp_st_id) AS BIGINT) AS dispatch_attempts,
       {by_type},
       CAST(count(DISTINCT CASE WHEN p.bpp_sr_id IS NULL THEN s.bap_sr_id END) AS BIGINT) AS searches_without_copy
FROM (SELECT DISTINCT rider_id, bap_sr_id FROM searches
      WHERE rider_id IS NOT NULL AND bap_sr_id IS NOT NULL AND {q.within('created_at', BATCH)}) s
LEFT JOIN provider_searches p ON p.bap_sr_id = s.bap_sr_id
LEFT JOIN search_tries t ON t.bpp_sr_id = p.bpp_sr_id AND t.bpp_st_id IS NOT NULL
GROUP BY s.rider_id"""


SEARCH_DISPATCH_STATS_SQL = _dispatch_sql()


def city_activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stored profiles rolled up by the operating city and merchant of each rider."""
    from ridepulse.operators.rollup import city_activity

    src = _src(spark, tables_dir)
    return city_activity(merge.latest_profile(src.stored_profile), scans.current_riders(src.riders))


CITY_ACTIVITY_ROLLUP_SQL = f"""
WITH st AS ({q.latest('stored_profile', 'rider_id', 'updated_at')}),
cur AS ({q.latest('riders', 'rider_id', 'updated_at')})
SELECT cur.mocid, cur.mid,
       CAST(count(*) AS BIGINT) AS riders,
       CAST(count(*) FILTER (WHERE st.total_bookings > 0) AS BIGINT) AS booking_riders,
       CAST(sum(st.total_searches) AS BIGINT) AS total_searches,
       CAST(sum(st.total_bookings) AS BIGINT) AS total_bookings,
       CAST(sum(st.total_rides_overall) AS BIGINT) AS total_rides,
       CAST(sum(st.total_dist_travelled_overall) AS BIGINT) AS total_distance,
       CAST(sum(st.total_fare_paid) AS DECIMAL(18,2)) AS total_fare,
       CAST(count(*) FILTER (WHERE st.churn_status IS NOT NULL) AS BIGINT) AS scored_riders,
       CAST(count(*) FILTER (WHERE st.churn_status = 1) AS BIGINT) AS churn_flagged
FROM st LEFT JOIN cur ON st.rider_id = cur.rider_id
GROUP BY cur.mocid, cur.mid"""


def profile_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Riders whose stored profile the batch changes, with key measures before and after."""
    src = _src(spark, tables_dir)
    stored = merge.latest_profile(src.stored_profile)
    merged = merge.merge_profiles(stored, profile.build_profile(src, BATCH, BATCH_END))
    return merge.profile_changes(stored, merged)


def _change_log_sql() -> str:
    compared = [c for c in schemas.MERGED_PROFILE.fieldNames() if c not in ("rider_id", "churn_status", "probability")]
    same = " AND ".join(f"st.{c} IS NOT DISTINCT FROM m.{c}" for c in compared)
    cols = ", ".join(
        f"st.{c} AS {short}_before, m.{c} AS {short}_after" for c, short in merge.CHANGE_MEASURES
    )
    return (
        f"WITH m AS ({q.merged_sql(BATCH, BATCH_END)}),\n"
        f"st AS ({q.latest('stored_profile', 'rider_id', 'updated_at')})\n"
        f"SELECT m.rider_id, st.rider_id IS NULL AS is_new, {cols}\n"
        "FROM m LEFT JOIN st ON m.rider_id = st.rider_id\n"
        f"WHERE st.rider_id IS NULL OR NOT ({same})"
    )


PROFILE_CHANGE_LOG_SQL = _change_log_sql()
