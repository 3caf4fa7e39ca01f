"""Profile refresh jobs: incremental, daily, hourly, backfill and month to date.

An incremental refresh reads the latest stored snapshot, builds the batch
profile of a window that starts where the snapshot ends, merges the two and
writes the next snapshot:

    snapshot n  --latest row per rider-->  stored
    sources     --window-------------->  batch profile (written once)
    stored FULL OUTER JOIN batch ON rider_id  -->  snapshot n + 1

The batch table is written before the merge, which cuts the lineage: a lost
executor during the merge recomputes from the written batch, not from the
sources.  The stored side and the batch each hold one row per rider and both
arrive hash-partitioned by ``rider_id``, so the merge join adds no shuffle of
its own beyond the latest-row reduction.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions import reporting_windows as rw
from ridepulse.functions.time import Span, ts_lit, utc
from ridepulse.operators.merge import merge_profiles
from ridepulse.operators.profile import build_profile
from ridepulse.sources.snapshots import Commit, ProfileStore, write_batch_table
from ridepulse.sources.tables import Sources


@dataclass(frozen=True)
class RefreshResult:
    commit: Commit
    batch: DataFrame
    snapshot: DataFrame


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def refresh_profile(
    store: ProfileStore,
    src: Sources,
    span: Span,
    work_folder: str,
    as_of: datetime | str | None = None,
    refresh_time: datetime | None = None,
    allow_gap: bool = False,
) -> RefreshResult:
    """Fold the activity of ``span`` into the latest snapshot and commit the next one.

    Raises :class:`~ridepulse.sources.snapshots.BatchOverlap` when ``span``
    starts before the latest snapshot's covered end, and
    :class:`~ridepulse.sources.snapshots.BatchGap` when it starts after it,
    unless ``allow_gap``.  The batch table goes below ``work_folder``; a run that
    stopped can be repeated with the same one.
    """
    spark = store.spark
    base = store.check_batch(span, allow_gap)
    as_of = utc(as_of) if as_of is not None else span.end
    batch = write_batch_table(spark, build_profile(src, span, as_of), f"{work_folder}/batch", span, as_of)
    stamp = refresh_time or _now()
    merged = merge_profiles(store.current(base), batch).withColumn("updated_at", ts_lit(stamp))
    commit = store.write(
        merged,
        base.covered_start,
        span.end,
        "refresh",
        expect_version=base.version,
        end_inclusive=span.end_inclusive,
        one_row_per_key=True,
    )
    return RefreshResult(commit, batch, store.read(commit))


def daily_refresh(store: ProfileStore, src: Sources, as_of: datetime | str, work_folder: str, offset_minutes: int = rw.IST_MINUTES) -> RefreshResult:
    """Fold the last complete local day before ``as_of``; ``days_since_reg`` at the day's end."""
    span = rw.previous_local_day(as_of, offset_minutes)
    return refresh_profile(store, src, span, work_folder, as_of=span.end)


def hourly_refresh(store: ProfileStore, src: Sources, as_of: datetime | str, work_folder: str, offset_minutes: int = rw.IST_MINUTES) -> RefreshResult:
    """Fold the last complete local hour before ``as_of``; ``days_since_reg`` at the hour's end."""
    span = rw.previous_hour(as_of, offset_minutes)
    return refresh_profile(store, src, span, work_folder, as_of=span.end)


def rebuild_profile(
    store: ProfileStore,
    src: Sources,
    span: Span,
    as_of: datetime | str,
    work_folder: str,
    refresh_time: datetime | None = None,
) -> RefreshResult:
    """Rebuild profiles from scratch over ``span`` and commit them as the new snapshot.

    The stored profile is not read.  The snapshot records the covered range, so
    later incremental batches continue from its end.  Scores start empty.
    """
    spark = store.spark
    as_of = utc(as_of)
    batch = write_batch_table(spark, build_profile(src, span, as_of), f"{work_folder}/batch", span, as_of)
    stamp = refresh_time or _now()
    snapshot = batch.drop("days_since_reg").select(
        "*",
        F.lit(None).cast("int").alias("churn_status"),
        F.lit(None).cast("double").alias("probability"),
        ts_lit(stamp).alias("updated_at"),
    )
    commit = store.write(
        snapshot, span.start, span.end, "rebuild", end_inclusive=span.end_inclusive, one_row_per_key=True, progress={}
    )
    return RefreshResult(commit, batch, store.read(commit))


def month_to_date_profile(src: Sources, as_of: datetime | str, offset_minutes: int = rw.IST_MINUTES) -> DataFrame:
    """Batch profiles over the current month to date (from the local start of the UTC month)."""
    return build_profile(src, rw.month_to_date(as_of, offset_minutes), as_of)


def seed_store(spark: SparkSession, root: str, stored: DataFrame, covered_end: datetime | str) -> ProfileStore:
    """Start a store from an existing profile table that covers activity up to ``covered_end``."""
    store = ProfileStore(spark, root)
    store.write(stored, None, utc(covered_end), "seed")
    return store
