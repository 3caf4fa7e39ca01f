"""Confusion matrix and classification report of churn predictions, and what scored riders did next.

The first two are small aggregates over ``(label, prediction)`` rows: one shuffle of
four partial counts per task, whatever the number of riders.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.functions.time import Span, utc
from ridepulse.model.labels import HORIZON

CLASSES = (0, 1)


def _pairs(spark: SparkSession) -> DataFrame:
    rows = [(a, b) for a in CLASSES for b in CLASSES]
    schema = T.StructType([T.StructField("label", T.IntegerType()), T.StructField("prediction", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``label, prediction, count`` for all four pairs of 0 and 1, zero counts included."""
    counts = (
        scored.select(F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction"))
        .groupBy("label", "prediction")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = _pairs(scored.sparkSession)
    return (
        grid.join(counts, ["label", "prediction"], "left")
        .select("label", "prediction", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    )


def _safe(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class: precision, recall, F1, support; accuracy on every row.

    Each ratio is 0.0 when its denominator is 0.
    """
    cm = confusion_matrix(scored, label, prediction)
    totals = cm.agg(
        *[
            F.sum(F.when((F.col("label") == a) & (F.col("prediction") == b), F.col("count")).otherwise(0)).alias(
                f"n{a}{b}"
            )
            for a in CLASSES
            for b in CLASSES
        ]
    )
    rows = []
    for c in CLASSES:
        o = 1 - c
        tp = F.col(f"n{c}{c}")
        predicted = tp + F.col(f"n{o}{c}")
        labelled = tp + F.col(f"n{c}{o}")
        precision = _safe(tp, predicted)
        recall = _safe(tp, labelled)
        f1 = F.when((precision + recall) == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))
        correct = F.col("n00") + F.col("n11")
        everyone = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
        rows.append(
            totals.select(
                F.lit(c).cast("int").alias("class"),
                precision.alias("precision"),
                recall.alias("recall"),
                f1.alias("f1"),
                labelled.cast("long").alias("support"),
                _safe(correct, everyone).alias("accuracy"),
            )
        )
    return rows[0].unionByName(rows[1])


def flag_outcomes(scored: DataFrame, bookings: DataFrame, scored_at: datetime | str, horizon: timedelta = HORIZON) -> DataFrame:
    """What each scored rider did within ``horizon`` after the scoring at ``scored_at``.

    ``scored`` has one row per rider with ``churn_status`` and ``probability``;
    riders without a status weren't scored and are left out.  ``booked_again``
    counts bookings of any status, ``completed_again`` only completed ones, and
    ``next_booking_date`` is null for riders who didn't book.
    """
    scored_at = utc(scored_at)
    later = bookings.where(Span.after(scored_at, scored_at + horizon).contains("booking_created_at"))
    per_rider = later.groupBy("rider_id").agg(
        F.min("booking_created_at").alias("next_booking_date"),
        F.max(F.when(F.col("booking_status") == "COMPLETED", 1).otherwise(0)).alias("completed_again"),
    )
    return (
        scored.where(F.col("churn_status").isNotNull())
        .select("rider_id", "churn_status", "probability")
        .join(per_rider, "rider_id", "left")
        .select(
            "rider_id",
            "churn_status",
            "probability",
            F.col("next_booking_date").isNotNull().cast("int").alias("booked_again"),
            F.coalesce("completed_again", F.lit(0)).alias("completed_again"),
            "next_booking_date",
        )
    )
