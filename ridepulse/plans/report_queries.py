"""Reports over a folder of source tables: conversion, retention, late records and checks.

Each function takes ``(spark, tables_dir)``; beside it is a SQL text that states
the same rows for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridepulse.functions.reporting_windows import IST_MINUTES, date_range
from ridepulse.functions.time import Span
from ridepulse.operators.absences import return_time_curve as survival_curve
from ridepulse.operators.audit import missing_activity
from ridepulse.operators.deliveries import LINKS, delivery_check, unlinked_rows
from ridepulse.operators.funnel import search_conversion_funnel as funnel
from ridepulse.operators.late import late_activity as missed_activity
from ridepulse.operators.profile import build_profile
from ridepulse.operators.retention import cohort_retention
from ridepulse.operators.sessions import search_sessions as sessions
from ridepulse.plans import sqltext as q
from ridepulse.plans.profile_queries import BATCH_END, SNAPSHOT_END
from ridepulse.schemas import MEASURE_FIELDS, SOURCES
from ridepulse.session import new_run_folder
from ridepulse.sources.tables import Sources

_LOCAL = f"INTERVAL {IST_MINUTES} MINUTE"


def search_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches by operating city and local day, and how far they got."""
    src = Sources(spark, tables_dir)
    return funnel(
        src.searches, src.search_cities, src.provider_searches, src.search_tries, src.booking_searches, src.bookings
    )


SEARCH_CONVERSION_FUNNEL_SQL = f"""
WITH s AS (
  SELECT bap_sr_id, CAST(min(created_at) + {_LOCAL} AS DATE) AS search_date
  FROM searches WHERE bap_sr_id IS NOT NULL AND created_at IS NOT NULL GROUP BY bap_sr_id),
city AS (SELECT bap_sr_id, max(mocid) AS mocid FROM search_cities GROUP BY bap_sr_id),
flagged AS (
  SELECT city.mocid, s.search_date,
         s.bap_sr_id IN (SELECT bap_sr_id FROM provider_searches) AS offered,
         s.bap_sr_id IN (SELECT p.bap_sr_id FROM provider_searches p JOIN search_tries t ON t.bpp_sr_id = p.bpp_sr_id) AS dispatched,
         s.bap_sr_id IN (SELECT l.bap_sr_id FROM booking_searches l JOIN bookings b ON b.booking_id = l.booking_id) AS booked,
         s.bap_sr_id IN (SELECT l.bap_sr_id FROM booking_searches l JOIN bookings b ON b.booking_id = l.booking_id
                         WHERE b.booking_status = 'COMPLETED') AS completed
  FROM s LEFT JOIN city ON city.bap_sr_id = s.bap_sr_id)
SELECT mocid, search_date, CAST(count(*) AS BIGINT) AS searches,
       CAST(count(*) FILTER (WHERE offered) AS BIGINT) AS offered,
       CAST(count(*) FILTER (WHERE dispatched) AS BIGINT) AS dispatched,
       CAST(count(*) FILTER (WHERE booked) AS BIGINT) AS booked,
       CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed,
       count(*) FILTER (WHERE booked) / count(*) AS conversion
FROM flagged GROUP BY mocid, search_date"""


def registration_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new riders that complete bookings in later months."""
    src = Sources(spark, tables_dir)
    return cohort_retention(src.riders, src.bookings)


REGISTRATION_COHORT_RETENTION_SQL = f"""
WITH r AS (
  SELECT rider_id, CAST(date_trunc('month', min(registered_on) + {_LOCAL}) AS DATE) AS cohort_month
  FROM riders WHERE rider_id IS NOT NULL GROUP BY rider_id HAVING min(registered_on) IS NOT NULL),
a AS (
  SELECT DISTINCT rider_id, CAST(date_trunc('month', booking_created_at + {_LOCAL}) AS DATE) AS activity_month
  FROM bookings WHERE booking_status = 'COMPLETED' AND booking_created_at IS NOT NULL),
c AS (SELECT cohort_month, count(*) AS riders FROM r GROUP BY cohort_month),
m AS (SELECT DISTINCT activity_month FROM a),
n AS (SELECT r.cohort_month, a.activity_month, count(*) AS active FROM r JOIN a ON a.rider_id = r.rider_id GROUP BY ALL)
SELECT c.cohort_month, m.activity_month, CAST(c.riders AS BIGINT) AS riders,
       CAST(coalesce(n.active, 0) AS BIGINT) AS active_riders, coalesce(n.active, 0) / c.riders AS retention
FROM c JOIN m ON m.activity_month >= c.cohort_month
LEFT JOIN n ON n.cohort_month = c.cohort_month AND n.activity_month = m.activity_month"""


#: The local days that daily refreshes have folded into the stored profile.
REFRESHED_DAYS = date_range("2025-02-01", "2025-03-31")


def late_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellations and completions that the daily refreshes missed, by rider."""
    src = Sources(spark, tables_dir)
    return missed_activity(src.bookings, src.cancellations, src.riders, REFRESHED_DAYS)


LATE_ACTIVITY_SQL = f"""
WITH b AS (
  SELECT rider_id, booking_id,
         date_trunc('day', min(booking_created_at) + {_LOCAL}) + INTERVAL 1 DAY - {_LOCAL} AS day_end,
         min(CASE WHEN booking_status = 'COMPLETED' THEN updated_at END) AS recorded,
         min(CASE WHEN booking_status = 'COMPLETED' THEN booking_created_at END) AS first_t,
         max(CASE WHEN booking_status = 'COMPLETED' THEN booking_created_at END) AS last_t
  FROM bookings WHERE rider_id IS NOT NULL AND {q.within('booking_created_at', REFRESHED_DAYS)}
  GROUP BY rider_id, booking_id),
f AS (
  SELECT b.rider_id, b.first_t, b.last_t, coalesce(b.recorded >= b.day_end, false) AS c,
         coalesce((SELECT min(created_at) FROM cancellations x WHERE x.booking_id = b.booking_id AND x.source = 'ByDriver') >= b.day_end, false) AS d,
         coalesce((SELECT min(created_at) FROM cancellations x WHERE x.booking_id = b.booking_id AND x.source = 'ByUser') >= b.day_end, false) AS u,
         coalesce((SELECT min(created_at) FROM cancellations x WHERE x.booking_id = b.booking_id
                   AND x.source IN ('ByMerchant', 'ByApplication')) >= b.day_end, false) AS m
  FROM b),
g AS (SELECT rider_id, min(registered_on) AS registered_on FROM riders GROUP BY rider_id)
SELECT f.rider_id,
       CAST(count(*) FILTER (WHERE d) AS BIGINT) AS cancelled_by_driver,
       CAST(count(*) FILTER (WHERE u) AS BIGINT) AS cancelled_by_user,
       CAST(count(*) FILTER (WHERE m) AS BIGINT) AS cancelled_by_app_or_merchant,
       CAST(count(*) FILTER (WHERE c) AS BIGINT) AS completed_bookings,
       CAST(count(*) FILTER (WHERE c AND coalesce({q.days('g.registered_on', 'first_t')}, 0) <= 30) AS BIGINT) AS rides_in_first_30_days,
       min(CASE WHEN c THEN first_t END) AS first_ride_date, max(CASE WHEN c THEN last_t END) AS last_ride_date
FROM f LEFT JOIN g ON g.rider_id = f.rider_id
WHERE c OR d OR u OR m GROUP BY f.rider_id"""


def search_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rider's attempts to travel, and which of them led to a booking."""
    src = Sources(spark, tables_dir)
    return sessions(src.searches, src.booking_searches, src.bookings)


SEARCH_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT bap_sr_id, rider_id, created_at FROM searches WHERE rider_id IS NOT NULL),
f AS (
  SELECT *, bap_sr_id IN (SELECT l.bap_sr_id FROM booking_searches l JOIN bookings b ON b.booking_id = l.booking_id
                          WHERE l.bap_sr_id IS NOT NULL) AS led,
         coalesce(created_at - lag(created_at) OVER (PARTITION BY rider_id ORDER BY created_at) > INTERVAL 30 MINUTE, true) AS starts
  FROM s),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY rider_id ORDER BY created_at) AS session FROM f)
SELECT rider_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       CAST(count(*) AS BIGINT) AS searches, bool_or(led) AS booked
FROM n GROUP BY rider_id, session"""


def return_time_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long riders stay away after a completed booking."""
    return survival_curve(Sources(spark, tables_dir).bookings, BATCH_END)


RETURN_TIME_CURVE_SQL = f"""
WITH p AS (
  SELECT DISTINCT rider_id, booking_created_at AS t FROM bookings
  WHERE booking_status = 'COMPLETED' AND rider_id IS NOT NULL AND booking_created_at <= {q.ts(BATCH_END)}),
n AS (SELECT t, lead(t) OVER (PARTITION BY rider_id ORDER BY t) AS next FROM p),
a AS (SELECT {q.days('t', f'coalesce(next, {q.ts(BATCH_END)})')} AS length, next IS NOT NULL AS returned FROM n),
d AS (SELECT unnest(range(0, (SELECT max(length) + 1 FROM a))) AS day),
c AS (SELECT day, (SELECT count(*) FROM a WHERE length >= day) AS at_risk,
             (SELECT count(*) FROM a WHERE length = day AND returned) AS returned FROM d)
SELECT CAST(day AS BIGINT) AS day, CAST(at_risk AS BIGINT) AS at_risk, CAST(returned AS BIGINT) AS returned,
       product(1 - returned / at_risk) OVER (ORDER BY day) AS share_away
FROM c"""


def source_delivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, repeats and unlinked rows of each source by local day.

    The unlinked rows themselves are written to a new folder, one table per source.
    A source that can't be read raises an error.
    """
    src = Sources(spark, tables_dir)
    tables = {name: src.table(name) for name in (*LINKS, "riders")}
    folder = new_run_folder(spark, "unlinked-rows")
    for name, (_, key, other) in LINKS.items():
        unlinked_rows(tables[name], key, tables[other]).write.parquet(f"{folder}/{name}")
    return delivery_check(tables)


def _delivery_sql() -> str:
    parts = []
    for name, (time, key, other) in LINKS.items():
        day = f"CAST({time} + {_LOCAL} AS DATE)"
        columns = ", ".join(SOURCES[name].names)
        parts.append(f"""
SELECT '{name}' AS source, r.day, r.n, r.n - d.n AS repeated, r.unlinked
FROM (SELECT {day} AS day, count(*) AS n,
             count(*) FILTER (WHERE {key} IS NULL OR {key} NOT IN (SELECT {key} FROM {other} WHERE {key} IS NOT NULL)) AS unlinked
      FROM {name} GROUP BY 1) r
JOIN (SELECT {day} AS day, count(*) AS n FROM (SELECT DISTINCT {columns} FROM {name}) GROUP BY 1) d ON d.day = r.day""")
    names = ", ".join(f"('{name}')" for name in LINKS)
    return f"""
WITH found AS ({" UNION ALL ".join(parts)})
SELECT s.source, d.day, CAST(coalesce(f.n, 0) AS BIGINT) AS row_count,
       CAST(coalesce(f.repeated, 0) AS BIGINT) AS repeated_rows, CAST(coalesce(f.unlinked, 0) AS BIGINT) AS unlinked_rows
FROM (VALUES {names}) s(source) CROSS JOIN (SELECT DISTINCT day FROM found) d
LEFT JOIN found f ON f.source = s.source AND f.day = d.day"""


SOURCE_DELIVERY_CHECK_SQL = _delivery_sql()


def stored_profile_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored totals that are lower than what the sources show for the same time."""
    src = Sources(spark, tables_dir)
    return missing_activity(src.stored_profile, build_profile(src, Span.after(None, SNAPSHOT_END), SNAPSHOT_END))


def _audit_sql() -> str:
    measures = " UNION ALL ".join(
        f"SELECT rider_id, '{name}' AS measure, CAST(coalesce(st.{name}, 0) AS DECIMAL(21,2)) AS stored_value, "
        f"CAST(nb.{name} AS DECIMAL(21,2)) AS rebuilt_value FROM nb LEFT JOIN st USING (rider_id)"
        for name in (field.name for field in MEASURE_FIELDS)
    )
    return f"""
WITH nb AS MATERIALIZED ({q.profile_sql(Span.after(None, SNAPSHOT_END), SNAPSHOT_END)}),
st AS MATERIALIZED ({q.latest('stored_profile', 'rider_id', 'updated_at')})
SELECT * FROM ({measures}) WHERE stored_value < rebuilt_value"""


STORED_PROFILE_AUDIT_SQL = _audit_sql()
