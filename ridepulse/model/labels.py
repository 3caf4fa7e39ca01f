"""Churn labels and stable folds.

A rider who had completed a booking by the cutoff is churned (label 1) when
they complete no booking within the horizon after it.  Folds come from a hash
of the rider id, so they never depend on partitioning or row order.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.time import Span, utc

LABEL_CUTOFF = utc("2025-03-01 00:00:00")
HORIZON = timedelta(days=30)
K_FOLDS = 5
TEST_FOLD = 0


def churn_labels(bookings: DataFrame, cutoff: datetime | str, horizon: timedelta = HORIZON) -> DataFrame:
    """``rider_id, label`` for riders with a completed booking at or before ``cutoff``.

    One aggregate grouped by rider with conditional flags; versions and repeats
    of a booking change nothing.
    """
    cutoff = utc(cutoff)
    done = (F.col("booking_status") == F.lit("COMPLETED")) & Span.after(None, cutoff + horizon).contains("booking_created_at")
    before = Span.after(None, cutoff).contains("booking_created_at")
    after = Span.after(cutoff, cutoff + horizon).contains("booking_created_at")
    flags = (
        bookings.where(F.col("rider_id").isNotNull() & done)
        .groupBy("rider_id")
        .agg(
            F.bool_or(before).alias("had_ridden"),
            F.bool_or(after).alias("rode_again"),
        )
    )
    return flags.where(F.col("had_ridden")).select(
        "rider_id", F.when(F.col("rode_again"), 0).otherwise(1).cast("int").alias("label")
    )


def fold_of(rider_id: str = "rider_id", k: int = K_FOLDS):
    """Fold number: the first 8 hex digits of MD5(rider_id) as an unsigned integer, mod ``k``."""
    head = F.conv(F.substring(F.md5(F.col(rider_id)), 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(k)).cast("int")


def assign_folds(df: DataFrame, k: int = K_FOLDS) -> DataFrame:
    """``df`` with a ``fold`` column; fold 0 is the test set."""
    return df.withColumn("fold", fold_of("rider_id", k))
