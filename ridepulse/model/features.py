"""The scoring cohort and the nine churn-model features.

Features, in model order: ``total_searches``, ``cancelled_by_driver``,
``cancelled_by_user``, ``cancelled_by_app_or_merchant``,
``rides_in_first_30_days``, ``first_search_n_reg_gap``, ``average_fare``,
``booking_ride_rate``, ``avg_bookings_per_day``.

Ratios are defined so that a ratio with a missing input or ``0/0`` becomes
0.0 and the rider stays, while a nonzero numerator over zero (an infinite
ratio) drops the rider.  One consequence, kept on purpose:
every rider whose bookings span less than one whole day is dropped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.functions.time import Span, utc, whole_days

SCORING_SINCE = utc("2025-01-01 00:00:00")

COHORT_COLUMNS = (
    "rider_id",
    "registered_on",
    "first_search_date",
    "total_searches",
    "gap_in_first_n_last_booking",
    "cancelled_by_driver",
    "cancelled_by_user",
    "cancelled_by_app_or_merchant",
    "total_bookings",
    "rides_in_first_30_days",
    "total_rides_overall",
    "total_dist_travelled_overall",
    "total_fare_paid",
    "last_ride_date",
)

COPIED_COUNTS = (
    "total_searches",
    "cancelled_by_driver",
    "cancelled_by_user",
    "cancelled_by_app_or_merchant",
    "rides_in_first_30_days",
)

FEATURES = COPIED_COUNTS + (
    "first_search_n_reg_gap",
    "average_fare",
    "booking_ride_rate",
    "avg_bookings_per_day",
)

# (feature, numerator, scale, denominator): feature = numerator * scale / denominator.
RATIOS = (
    ("average_fare", "total_fare_paid", 1000.0, "total_dist_travelled_overall"),
    ("booking_ride_rate", "total_rides_overall", 100.0, "total_bookings"),
    ("avg_bookings_per_day", "total_bookings", 1.0, "gap_in_first_n_last_booking"),
)


def scoring_cohort(profile: DataFrame, since: datetime | str) -> DataFrame:
    """Profiles of riders registered or last searching after ``since``.

    ``profile`` holds one current row per rider.  A null side of the OR counts
    as false.
    """
    after = Span.after(since)
    return profile.where(after.contains("registered_on") | after.contains("last_search_date")).select(*COHORT_COLUMNS)


def _ratio(num: Column, scale: float, den: Column) -> tuple[Column, Column]:
    """The ratio value and a flag for the rows it drops (nonzero over zero)."""
    n = num.cast("double") * F.lit(scale)
    d = den.cast("double")
    drops = n.isNotNull() & d.isNotNull() & (d == 0.0) & (n != 0.0)
    value = F.when(n.isNull() | d.isNull() | (d == 0.0), F.lit(0.0)).otherwise(n / d)
    return value, drops


def churn_features(cohort: DataFrame) -> DataFrame:
    """``rider_id`` and the nine features; riders without a ride date or with an infinite ratio are dropped."""
    rows = cohort.where(F.col("last_ride_date").isNotNull())
    gap = F.coalesce(whole_days("registered_on", "first_search_date"), F.lit(0).cast("long"))
    cols = [F.col("rider_id")] + [F.col(c).cast("long").alias(c) for c in COPIED_COUNTS]
    cols.append(gap.alias("first_search_n_reg_gap"))
    keep = F.lit(True)
    for name, num, scale, den in RATIOS:
        value, drops = _ratio(F.col(num), scale, F.col(den))
        cols.append(value.alias(name))
        keep = keep & ~drops
    return rows.where(keep).select(*cols)


def feature_schema() -> T.StructType:
    fields = [T.StructField("rider_id", T.StringType())]
    fields += [T.StructField(c, T.LongType()) for c in COPIED_COUNTS]
    fields.append(T.StructField("first_search_n_reg_gap", T.LongType()))
    fields += [T.StructField(r[0], T.DoubleType()) for r in RATIOS]
    return T.StructType(fields)


def numeric_feature_columns(df: DataFrame) -> list[str]:
    """The numeric columns of ``df`` that are model features, in model order.

    Raises when a feature is missing or not numeric, before any model sees it.
    """
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    missing = [c for c in FEATURES if c not in numeric]
    if missing:
        raise ValueError(f"features missing or not numeric: {missing}")
    return list(FEATURES)
