"""Building blocks for the SQL texts that state what a query returns.

Each query module keeps, beside its code, a SQL text that computes the same
result in a different way (plain joins and ``GROUP BY`` over the raw tables),
for DuckDB over the same Parquet tables registered as views under their names.
These helpers write the repeated parts: window predicates, whole-day
differences and the batch profile.
"""

from __future__ import annotations

from ridepulse.functions.time import Span
from ridepulse.schemas import VARIANTS, variant_columns


def ts(value) -> str:
    """A DuckDB UTC timestamp literal."""
    return f"TIMESTAMPTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}+00'"


def within(col: str, span: Span) -> str:
    """A DuckDB predicate for ``col`` in ``span``."""
    parts = [f"{col} IS NOT NULL"]
    if span.start is not None:
        parts.append(f"{col} {'>=' if span.start_inclusive else '>'} {ts(span.start)}")
    if span.end is not None:
        parts.append(f"{col} {'<=' if span.end_inclusive else '<'} {ts(span.end)}")
    return "(" + " AND ".join(parts) + ")"


def days(a: str, b: str) -> str:
    """Whole days from ``a`` to ``b``, rounded down."""
    return f"CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"


def latest(table: str, key: str, version: str) -> str:
    """The current row per key of a versioned table (greatest version).

    Rows tied on the version are ordered by the remaining columns in table
    order, larger first and nulls last, the tie rule of the Spark operator.
    """
    from ridepulse.schemas import SOURCES

    rest = [f.name for f in SOURCES[table].fields if f.name not in (key, version)]
    order = ", ".join([f"{version} DESC"] + [f"{c} DESC NULLS LAST" for c in rest])
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY {order}) AS _rn FROM {table}) WHERE _rn = 1"
    )


def profile_ctes(span: Span, spans: dict[str, Span] | None = None) -> str:
    """CTEs ``regs, s, pb, cf, b, rr, r, pop`` of the batch profile over ``span``.

    ``spans`` has other windows for single sources.
    """

    def own(source: str, column: str) -> str:
        return within(column, (spans or {}).get(source, span))

    variant_aggs = []
    for short, value in VARIANTS:
        n_rides, n_dist, n_fare = variant_columns(short)
        variant_aggs.append(
            f"count(*) FILTER (WHERE vehicle_variant = '{value}') AS {n_rides}, "
            f"coalesce(sum(dist) FILTER (WHERE vehicle_variant = '{value}'), 0) AS {n_dist}, "
            f"coalesce(sum(fare) FILTER (WHERE vehicle_variant = '{value}'), 0) AS {n_fare}"
        )
    return f"""
regs AS (
  SELECT rider_id, min(registered_on) AS registered_on
  FROM riders WHERE rider_id IS NOT NULL GROUP BY rider_id),
s AS (
  SELECT rider_id, min(created_at) AS first_search_date, max(created_at) AS last_search_date,
         count(DISTINCT bap_sr_id) AS total_searches
  FROM searches
  WHERE rider_id IS NOT NULL AND bap_sr_id IS NOT NULL AND {own('searches', 'created_at')}
  GROUP BY rider_id),
pb AS (
  SELECT rider_id, booking_id,
         min(booking_created_at) AS ft, max(booking_created_at) AS lt,
         min(CASE WHEN booking_status = 'COMPLETED' THEN booking_created_at END) AS fd,
         max(CASE WHEN booking_status = 'COMPLETED' THEN booking_created_at END) AS ld
  FROM bookings
  WHERE rider_id IS NOT NULL AND booking_id IS NOT NULL AND {own('bookings', 'booking_created_at')}
  GROUP BY rider_id, booking_id),
cf AS (
  SELECT booking_id,
         bool_or(source = 'ByDriver') AS d,
         bool_or(source = 'ByUser') AS u,
         bool_or(source IN ('ByMerchant', 'ByApplication')) AS m
  FROM cancellations
  WHERE booking_id IN (SELECT booking_id FROM bookings WHERE {own('cancellations', 'booking_created_at')})
  GROUP BY booking_id),
b AS (
  SELECT pb.rider_id,
         count(*) AS total_bookings,
         min(pb.ft) AS first_booking_date, max(pb.lt) AS last_booking_date,
         count(*) FILTER (WHERE cf.d) AS cancelled_by_driver,
         count(*) FILTER (WHERE cf.u) AS cancelled_by_user,
         count(*) FILTER (WHERE cf.m) AS cancelled_by_app_or_merchant,
         count(*) FILTER (WHERE pb.fd IS NOT NULL) AS completed_bookings,
         min(pb.fd) AS first_ride_date, max(pb.ld) AS last_ride_date,
         count(*) FILTER (WHERE pb.fd IS NOT NULL
                            AND coalesce({days('regs.registered_on', 'pb.fd')}, 0) <= 30) AS rides_in_first_30_days
  FROM pb
  LEFT JOIN cf ON pb.booking_id = cf.booking_id
  LEFT JOIN regs ON pb.rider_id = regs.rider_id
  GROUP BY pb.rider_id),
owners AS (
  SELECT DISTINCT booking_id, rider_id FROM bookings
  WHERE booking_id IS NOT NULL AND rider_id IS NOT NULL),
rr AS (
  SELECT o.rider_id, x.vehicle_variant,
         coalesce(x.chargeable_distance, 0) AS dist,
         coalesce(x.total_fare, 0) AS fare
  FROM rides x JOIN owners o ON x.booking_id = o.booking_id
  WHERE x.status = 'COMPLETED' AND {own('rides', 'x.created_at')}),
r AS (
  SELECT rider_id, count(*) AS total_rides_overall,
         sum(dist) AS total_dist_travelled_overall, sum(fare) AS total_fare_paid,
         {', '.join(variant_aggs)}
  FROM rr GROUP BY rider_id),
pop AS (
  SELECT rider_id FROM regs WHERE {own('riders', 'registered_on')}
  UNION SELECT rider_id FROM s
  UNION SELECT rider_id FROM b
  UNION SELECT rider_id FROM r)"""


def profile_select(as_of) -> str:
    """The batch profile row from the CTEs of :func:`profile_ctes`."""
    measure_cols = []
    counts = [
        ("s", "total_searches"),
        ("b", "total_bookings"),
        ("b", "cancelled_by_driver"),
        ("b", "cancelled_by_user"),
        ("b", "cancelled_by_app_or_merchant"),
        ("b", "rides_in_first_30_days"),
        ("r", "total_rides_overall"),
        ("r", "total_dist_travelled_overall"),
    ]
    for alias, c in counts:
        measure_cols.append(f"CAST(coalesce({alias}.{c}, 0) AS BIGINT) AS {c}")
    measure_cols.append("CAST(coalesce(r.total_fare_paid, 0) AS DECIMAL(18,2)) AS total_fare_paid")
    for short, _ in VARIANTS:
        n_rides, n_dist, n_fare = variant_columns(short)
        measure_cols += [
            f"CAST(coalesce(r.{n_rides}, 0) AS BIGINT) AS {n_rides}",
            f"CAST(coalesce(r.{n_dist}, 0) AS BIGINT) AS {n_dist}",
            f"CAST(coalesce(r.{n_fare}, 0) AS DECIMAL(18,2)) AS {n_fare}",
        ]
    return f"""
SELECT pop.rider_id, regs.registered_on,
       s.first_search_date, s.last_search_date,
       b.first_ride_date, b.last_ride_date,
       b.first_booking_date, b.last_booking_date,
       {', '.join(measure_cols)},
       {days('b.first_booking_date', 'b.last_booking_date')} AS gap_in_first_n_last_booking,
       {days('regs.registered_on', ts(as_of))} AS days_since_reg
FROM pop
LEFT JOIN regs ON pop.rider_id = regs.rider_id
LEFT JOIN s ON pop.rider_id = s.rider_id
LEFT JOIN b ON pop.rider_id = b.rider_id
LEFT JOIN r ON pop.rider_id = r.rider_id"""


def profile_sql(span: Span, as_of, spans: dict[str, Span] | None = None) -> str:
    """The whole batch profile query."""
    return "WITH " + profile_ctes(span, spans).lstrip() + profile_select(as_of)


def merged_sql(span: Span, as_of) -> str:
    """The stored profile (current rows) merged with the batch profile of ``span``."""
    from ridepulse.schemas import ADDITIVE_MEASURES, FIRST_DATES, LAST_DATES, MEASURE_FIELDS

    cols = ["coalesce(st.rider_id, nb.rider_id) AS rider_id", "coalesce(st.registered_on, nb.registered_on) AS registered_on"]
    for c in ("first_search_date", "last_search_date", "first_ride_date", "last_ride_date", "first_booking_date", "last_booking_date"):
        if c in FIRST_DATES:
            cols.append(f"CASE WHEN st.{c} IS NULL THEN nb.{c} WHEN nb.{c} IS NULL THEN st.{c} WHEN st.{c} < nb.{c} THEN st.{c} ELSE nb.{c} END AS {c}")
        elif c in LAST_DATES:
            cols.append(f"CASE WHEN st.{c} IS NULL THEN nb.{c} WHEN nb.{c} IS NULL THEN st.{c} WHEN st.{c} > nb.{c} THEN st.{c} ELSE nb.{c} END AS {c}")
    for f in MEASURE_FIELDS:
        c = f.name
        typ = "DECIMAL(18,2)" if "fare" in c else "BIGINT"
        if c in ADDITIVE_MEASURES:
            cols.append(f"CAST(coalesce(st.{c}, 0) + coalesce(nb.{c}, 0) AS {typ}) AS {c}")
        else:
            cols.append(
                f"CAST(CASE WHEN st.rider_id IS NULL THEN nb.{c} WHEN nb.rider_id IS NULL THEN st.{c} "
                f"WHEN nb.days_since_reg <= 30 THEN greatest(st.{c}, nb.{c}) ELSE st.{c} END AS BIGINT) AS {c}"
            )
    fb = "CASE WHEN st.first_booking_date IS NULL THEN nb.first_booking_date WHEN nb.first_booking_date IS NULL THEN st.first_booking_date WHEN st.first_booking_date < nb.first_booking_date THEN st.first_booking_date ELSE nb.first_booking_date END"
    lb = "CASE WHEN st.last_booking_date IS NULL THEN nb.last_booking_date WHEN nb.last_booking_date IS NULL THEN st.last_booking_date WHEN st.last_booking_date > nb.last_booking_date THEN st.last_booking_date ELSE nb.last_booking_date END"
    cols.append(
        f"CASE WHEN nb.rider_id IS NULL THEN st.gap_in_first_n_last_booking ELSE {days(fb, lb)} END AS gap_in_first_n_last_booking"
    )
    cols += ["st.churn_status AS churn_status", "st.probability AS probability"]
    return (
        "WITH "
        + profile_ctes(span).lstrip()
        + ",\nnb AS ("
        + profile_select(as_of)
        + "),\nst AS ("
        + latest("stored_profile", "rider_id", "updated_at")
        + ")\nSELECT "
        + ",\n       ".join(cols)
        + "\nFROM st FULL OUTER JOIN nb ON st.rider_id = nb.rider_id"
    )
