"""Fold a batch profile into the stored cumulative profile.

The stored profile and the batch each hold at most one row per rider, so the
merge is a full outer equi-join on ``rider_id`` followed by one projection of
per-column rules:

* ``registered_on``: stored, else batch;
* ``first_*`` dates: the earlier, ``last_*`` dates: the later, ignoring nulls;
* counts, distances and fares: stored + batch, a missing side as 0;
* ``rides_in_first_30_days``: :func:`first_30_day_rule`;
* ``gap_in_first_n_last_booking``: whole days between the merged booking dates;
* ``churn_status`` and ``probability``: stored, null for new riders.

A stored rider absent from the batch keeps every stored value unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse import schemas
from ridepulse.functions.time import MICROS_PER_DAY
from ridepulse.operators.versions import latest_version


def latest_profile(stored: DataFrame) -> DataFrame:
    """The current stored row per rider (greatest ``updated_at``); repeats count once."""
    return latest_version(stored, "rider_id", "updated_at")


def first_30_day_rule(stored: Column, new: Column, days_since_reg: Column, has_stored: Column, has_new: Column) -> Column:
    """Combine stored and new first-30-day ride counts.

    The new value when there is no stored row; the stored value when there is no
    new row; otherwise the larger of the two while the rider is at most 30 days
    old, and the stored value after that or when the age is unknown.  The rule
    takes a maximum, not a sum, so a rider whose first 30 days span two
    batches can be undercounted; stored profiles were built with this rule.
    """
    return (
        F.when(~has_stored, new)
        .when(~has_new, stored)
        .when(days_since_reg <= 30, F.greatest(stored, new))
        .otherwise(stored)
    )


def merge_profiles(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch profile into stored rows; both hold one row per rider.

    ``stored`` has the merged-profile columns (extra columns are ignored);
    ``batch`` has the batch-profile columns, including ``days_since_reg``.
    Returns the merged-profile schema without ``updated_at``.  The rules are
    SQL expressions over the joined sides ``s`` and ``n``.
    """
    s = stored.select(*schemas.MERGED_PROFILE.fieldNames(), F.lit(True).alias("_present")).alias("s")
    n = batch.select(*schemas.BATCH_PROFILE.fieldNames(), F.lit(True).alias("_present")).alias("n")
    joined = s.join(n, F.col("s.rider_id") == F.col("n.rider_id"), "full_outer")
    has_s = "coalesce(s._present, false)"
    has_n = "coalesce(n._present, false)"
    out = []
    for f in schemas.MERGED_PROFILE.fields:
        c, t = f.name, f.dataType.simpleString()
        if c in ("rider_id", "registered_on"):
            e = f"coalesce(s.{c}, n.{c})"
        elif c in schemas.FIRST_DATES:
            e = f"least(s.{c}, n.{c})"
        elif c in schemas.LAST_DATES:
            e = f"greatest(s.{c}, n.{c})"
        elif c == "rides_in_first_30_days":
            e = (
                f"CASE WHEN NOT {has_s} THEN n.{c} WHEN NOT {has_n} THEN s.{c} "
                f"WHEN n.days_since_reg <= 30 THEN greatest(s.{c}, n.{c}) ELSE s.{c} END"
            )
        elif c in schemas.ADDITIVE_MEASURES:
            e = f"coalesce(s.{c}, CAST(0 AS {t})) + coalesce(n.{c}, CAST(0 AS {t}))"
        elif c == "gap_in_first_n_last_booking":
            lo = "least(s.first_booking_date, n.first_booking_date)"
            hi = "greatest(s.last_booking_date, n.last_booking_date)"
            e = (
                f"CASE WHEN {has_n} THEN CAST(floor((unix_micros({hi}) - unix_micros({lo})) / {MICROS_PER_DAY}) AS bigint) "
                f"ELSE s.{c} END"
            )
        elif c in ("churn_status", "probability"):
            e = f"s.{c}"
        else:
            raise AssertionError(f"no merge rule for {c}")
        out.append(F.expr(f"CAST({e} AS {t}) AS {c}"))
    return joined.select(*out)


def first_30_day_merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Only the merged ``rides_in_first_30_days`` per rider on either side."""
    s = stored.select("rider_id", "rides_in_first_30_days", F.lit(True).alias("_present")).alias("s")
    n = batch.select("rider_id", "rides_in_first_30_days", "days_since_reg", F.lit(True).alias("_present")).alias("n")
    joined = s.join(n, F.col("s.rider_id") == F.col("n.rider_id"), "full_outer")
    rule = first_30_day_rule(
        F.col("s.rides_in_first_30_days"),
        F.col("n.rides_in_first_30_days"),
        F.col("n.days_since_reg"),
        F.coalesce(F.col("s._present"), F.lit(False)),
        F.coalesce(F.col("n._present"), F.lit(False)),
    )
    return joined.select(
        F.coalesce(F.col("s.rider_id"), F.col("n.rider_id")).alias("rider_id"),
        rule.cast("long").alias("rides_in_first_30_days"),
    )


def stored_rows_of(stored_latest: DataFrame, riders: DataFrame) -> DataFrame:
    """Stored rows of the given riders, by a left-semi join; no ids reach the driver."""
    return stored_latest.join(riders.select("rider_id"), "rider_id", "left_semi")


CHANGE_MEASURES = (
    ("total_bookings", "bookings"),
    ("total_rides_overall", "rides"),
    ("total_fare_paid", "fare"),
    ("last_booking_date", "last_booking"),
)


def profile_changes(stored_latest: DataFrame, merged: DataFrame) -> DataFrame:
    """Riders whose merged row differs from their stored row (or who are new), with before and after.

    Rows are compared null-safely on every profile column but the scores.
    Both sides hold one row per rider, so this is one equi-join.
    """
    compared = [c for c in schemas.MERGED_PROFILE.fieldNames() if c not in ("rider_id", "churn_status", "probability")]
    s = stored_latest.select("rider_id", *compared, F.lit(True).alias("_present")).alias("s")
    m = merged.select("rider_id", *compared).alias("m")
    joined = m.join(s, F.col("m.rider_id") == F.col("s.rider_id"), "left")
    same = " AND ".join(f"(s.{c} <=> m.{c})" for c in compared)
    cols = [F.col("m.rider_id").alias("rider_id"), F.expr("s._present IS NULL").alias("is_new")]
    for c, short in CHANGE_MEASURES:
        cols += [F.col(f"s.{c}").alias(f"{short}_before"), F.col(f"m.{c}").alias(f"{short}_after")]
    return joined.where(F.expr(f"s._present IS NULL OR NOT ({same})")).select(*cols)
