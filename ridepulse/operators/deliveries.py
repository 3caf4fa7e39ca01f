"""Checks of delivered source rows: missing days, repeats and ids that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.reporting_windows import IST_MINUTES
from ridepulse.functions.time import local_time

#: For each source its time column, and the column and table that link it.
LINKS = {
    "searches": ("created_at", "rider_id", "riders"),
    "bookings": ("booking_created_at", "rider_id", "riders"),
    "cancellations": ("created_at", "booking_id", "bookings"),
    "rides": ("created_at", "booking_id", "bookings"),
    "provider_searches": ("created_at", "bap_sr_id", "searches"),
    "search_tries": ("created_at", "bpp_sr_id", "provider_searches"),
}


def unlinked_rows(rows: DataFrame, key: str, linked: DataFrame) -> DataFrame:
    """The rows whose ``key`` is null or not in ``linked``, unchanged and as often as delivered."""
    return rows.join(linked.select(key).distinct(), key, "left_anti").select(*rows.columns)


def delivery_check(tables: dict[str, DataFrame], offset_minutes: int = IST_MINUTES) -> DataFrame:
    """Per source and local day: ``row_count``, ``repeated_rows`` and ``unlinked_rows``.

    Every source has a row for each day on which any of them has one.  Rows are
    reduced to counts by id and day before they meet the linked table, so an id with
    a large share of the rows costs no more than others.
    """
    counted = []
    for name, (time, key, other) in LINKS.items():
        rows = tables[name]
        by_id = (
            rows.groupBy(*rows.columns)
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(F.col(key).alias("_id"), F.to_date(local_time(time, offset_minutes)).alias("day"))
            .agg(F.sum("_n").alias("row_count"), F.sum(F.col("_n") - 1).alias("repeated_rows"))
        )
        known = tables[other].select(F.col(key).alias("_id")).distinct().withColumn("_known", F.lit(True))
        counted.append(
            by_id.join(known, "_id", "left")
            .withColumn("unlinked_rows", F.when(F.col("_known"), F.lit(0)).otherwise(F.col("row_count")))
            .groupBy("day")
            .agg(*(F.sum(c).alias(c) for c in ("row_count", "repeated_rows", "unlinked_rows")))
            .select(F.lit(name).alias("source"), "*")
        )
    found = reduce(DataFrame.unionByName, counted)
    every = F.explode(F.array(*map(F.lit, LINKS))).alias("source")
    nothing = found.select("day").distinct().select(every, "day", *(F.lit(0).alias(c) for c in found.columns[2:]))
    return found.unionByName(nothing).groupBy("source", "day").agg(*(F.sum(c).alias(c) for c in found.columns[2:]))
