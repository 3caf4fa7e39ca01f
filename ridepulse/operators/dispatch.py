"""Per-rider dispatch measures: how the provider side served a rider's searches.

A rider-side search has zero or more provider-side copies, and each copy has
dispatch attempts of some repeat type.  The chain is a tree (an attempt has
one copy, a copy serves one search), so distinct counts roll up by sums: count
attempts per copy, add them up per search, then per rider.  Each step is an
aggregate keyed by the item id, combined map-side; only the last is keyed by
rider, on one row per search.  Searches are windowed by their own time; their
copies and attempts may have any time, and those of other searches are dropped
before anything is grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.time import Span
from ridepulse.operators.activity import windowed_searches

# Dispatch repeat types that get their own count; other values and null count only in the total.
REPEAT_TYPES = (
    ("initial_attempts", "INITIAL"),
    ("retried_attempts", "RETRIED"),
    ("reallocation_attempts", "REALLOCATION"),
    ("cancelled_and_retried_attempts", "CANCELLED_AND_RETRIED"),
)

ATTEMPT_COLUMNS = ("dispatch_attempts",) + tuple(name for name, _ in REPEAT_TYPES)


def attempts_per_copy(search_tries: DataFrame) -> DataFrame:
    """``bpp_sr_id`` and its distinct attempts, overall and per repeat type."""
    tries = search_tries.where(F.col("bpp_sr_id").isNotNull() & F.col("bpp_st_id").isNotNull())
    per_try = tries.groupBy("bpp_sr_id", "bpp_st_id").agg(F.max("search_repeat_type").alias("search_repeat_type"))
    return per_try.groupBy("bpp_sr_id").agg(
        F.count(F.lit(1)).alias("dispatch_attempts"),
        *[F.count_if(F.coalesce(F.col("search_repeat_type") == value, F.lit(False))).alias(name) for name, value in REPEAT_TYPES],
    )


def search_dispatch_stats(
    searches: DataFrame, provider_searches: DataFrame, search_tries: DataFrame, span: Span
) -> DataFrame:
    """Per rider with a search in ``span``: searches, provider copies, attempts by type, unserved searches."""
    windowed = windowed_searches(searches, span)
    own_copies = (
        provider_searches.where(F.col("bpp_sr_id").isNotNull())
        .select("bpp_sr_id", "bap_sr_id")
        .join(windowed.select("bap_sr_id"), "bap_sr_id", "left_semi")
    )
    own_tries = search_tries.join(own_copies.select("bpp_sr_id"), "bpp_sr_id", "left_semi")
    per_copy = own_copies.distinct().join(attempts_per_copy(own_tries), "bpp_sr_id", "left")
    per_search = per_copy.groupBy("bap_sr_id").agg(
        F.count(F.lit(1)).alias("provider_copies"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in ATTEMPT_COLUMNS],
    )
    rider_searches = windowed.select("rider_id", "bap_sr_id").distinct()
    served = rider_searches.join(per_search, "bap_sr_id", "left")
    return served.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("total_searches"),
        F.sum(F.coalesce(F.col("provider_copies"), F.lit(0))).cast("long").alias("provider_copies"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in ATTEMPT_COLUMNS],
        F.count_if(F.col("provider_copies").isNull()).alias("searches_without_copy"),
    )
