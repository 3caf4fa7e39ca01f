"""Streaming maintenance of the stored profile.

Searches, bookings, cancellations and rides arrive as file streams under their
declared schemas; riders and the base stored profile are tables.  The four
streams are projected onto one tagged event schema and unioned, so a single
streaming query with one checkpoint drives every micro-batch through
``foreachBatch``:

1. **land** the micro-batch's rows, per source, in a new Parquet folder below the
   run's landing folder, from which all later steps read;
2. find the **affected riders**: riders of the new searches and bookings, and
   the riders (through any landed booking) of the new rides and cancellations;
3. **recompute** those riders' batch profile from all their landed facts with
   the batch operators, and merge it with their row in the snapshot that the
   stream started from;
4. **commit** the recomputed rows to the profile store, added to its latest
   version together with the number of the micro-batch.

So the stream keeps the one stored profile current that refreshes and scoring
read.  Recomputing from landed facts keeps distinct counts exact across
micro-batches, lets a ride that arrived before its booking reach the rider once
the booking lands, and merges ``rides_in_first_30_days`` with the base exactly once.
A micro-batch replayed after a restart (``foreachBatch`` is at-least-once) finds its
number in the store and is skipped; rows that it landed twice count once, as all
measures are of distinct items.  The stream's checkpoint records which files
were consumed, so none is lost.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse import schemas
from ridepulse.functions.time import Span, ts_lit, utc
from ridepulse.operators.merge import latest_profile, merge_profiles
from ridepulse.operators.profile import build_profile
from ridepulse.sources import fs
from ridepulse.sources.snapshots import Commit, ProfileStore
from ridepulse.sources.tables import Sources

STREAMED = ("searches", "bookings", "cancellations", "rides")


def _event_schema() -> T.StructType:
    fields = {"kind": T.StringType()}
    for name in STREAMED:
        for f in schemas.SOURCES[name].fields:
            fields[f"{name}__{f.name}"] = f.dataType
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


EVENTS = _event_schema()


def tagged(df: DataFrame, name: str) -> DataFrame:
    """Rows of a source as events."""
    cols = []
    for f in EVENTS.fields:
        if f.name == "kind":
            cols.append(F.lit(name).alias("kind"))
        elif f.name.startswith(f"{name}__"):
            cols.append(F.col(f.name.split("__", 1)[1]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _untagged(events: DataFrame, name: str) -> DataFrame:
    declared = schemas.SOURCES[name]
    return events.where(F.col("kind") == name).select(
        *[F.col(f"{name}__{f.name}").alias(f.name) for f in declared.fields]
    )


def stream_path(path: str) -> str:
    """A path a file stream can list: folders as they are, a single file as an exact glob."""
    if os.path.isfile(path):
        return path[:-1] + f"[{path[-1]}]"
    return path


def event_stream(
    spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """The four source streams as one tagged event stream.

    A micro-batch takes files of each source up to ``max_bytes_per_trigger`` when
    given, otherwise up to ``max_files_per_trigger``.
    """
    limit = ("maxBytesPerTrigger", max_bytes_per_trigger) if max_bytes_per_trigger else ("maxFilesPerTrigger", max_files_per_trigger)
    out = None
    for name in STREAMED:
        s = (
            spark.readStream.schema(schemas.SOURCES[name])
            .option(*limit)
            .parquet(stream_path(paths[name]))
        )
        events = tagged(s, name)
        out = events if out is None else out.unionByName(events)
    return out


class StreamSuperseded(RuntimeError):
    """The stored profile has gone on without the stream, which can't add to it any more."""


#: Folders of a profile version beyond which a micro-batch writes the whole profile anew.
MOST_PARTS = 32


@dataclass
class ProfileUpserter:
    """Folds micro-batches of source rows into the stored profile.

    ``store`` holds the profile, which must end where ``span``, the window of facts
    to count, begins; ``riders`` is the riders table and ``as_of`` the instant
    ``days_since_reg`` is measured at.  ``folder`` holds this stream's landed rows
    and names it in the store; a restart takes the same one.
    """

    store: ProfileStore
    riders: DataFrame
    span: Span
    as_of: datetime
    folder: str

    def __post_init__(self) -> None:
        self.as_of = utc(self.as_of)
        self.spark = self.store.spark

    @property
    def name(self) -> str:
        return f"stream {self.folder}"

    def _landing(self, name: str) -> str:
        return f"{self.folder}/landing/{name}"

    def landed(self, name: str) -> DataFrame:
        """All landed rows of a source, repeats included."""
        path = self._landing(name)
        declared = schemas.SOURCES[name]
        if not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], declared)
        return self.spark.read.schema(declared).option("recursiveFileLookup", "true").parquet(path)

    def _sources(self, riders: DataFrame | None) -> Sources:
        """The landed facts of ``riders``; with none given, no facts at all."""
        if riders is None:
            tables = {name: self.spark.createDataFrame([], schemas.SOURCES[name]) for name in STREAMED}
        else:
            ids = riders.select("rider_id")
            bookings = self.landed("bookings").join(ids, "rider_id", "left_semi")
            booking_ids = bookings.select("booking_id").distinct()
            tables = {
                "searches": self.landed("searches").join(ids, "rider_id", "left_semi"),
                "bookings": bookings,
                "cancellations": self.landed("cancellations").join(booking_ids, "booking_id", "left_semi"),
                "rides": self.landed("rides").join(booking_ids, "booking_id", "left_semi"),
            }
        return Sources(self.spark, None, {**tables, "riders": self.riders})

    def start(self, refresh_time: datetime) -> None:
        """Give riders registered in the window their row; a restarted stream goes on as it was."""
        latest = self.store.latest()
        if latest is not None and self.name in latest.progress:
            return
        if fs.exists(self.spark, f"{self.folder}/landing"):
            raise StreamSuperseded(self.folder)
        base = self.store.check_batch(self.span)
        batch = build_profile(self._sources(None), self.span, self.as_of)
        self._commit(batch, batch.select("rider_id"), base, {"base": base.version, "batch": -1}, refresh_time)

    def _commit(self, batch: DataFrame, riders: DataFrame, latest: Commit, progress: dict, refresh_time: datetime) -> None:
        """Replace the rows of ``riders``, given their batch profile of everything landed so far."""
        base = self.store.read(self.store.commit(progress["base"])).join(riders, "rider_id", "left_semi")
        # Scores written since the stream began stay, and the new row must be the newest of its rider.
        current = latest_profile(self.store.read(latest).join(riders, "rider_id", "left_semi")).select(
            "rider_id", "churn_status", "probability", (F.col("updated_at") + F.expr("INTERVAL 1 MICROSECOND")).alias("later")
        )
        fresh = (
            merge_profiles(latest_profile(base), batch)
            .drop("churn_status", "probability")
            .join(current, "rider_id", "left")
            .withColumn("updated_at", F.greatest(ts_lit(refresh_time), "later"))
            .select(*schemas.STORED_PROFILE.fieldNames())
        )
        append = len(latest.parts) < MOST_PARTS
        if not append:
            fresh = self.store.current(latest).join(riders, "rider_id", "left_anti").unionByName(fresh)
        self.store.write(
            fresh,
            latest.covered_start,
            self.span.end,
            "stream",
            expect_version=latest.version,
            end_inclusive=self.span.end_inclusive,
            one_row_per_key=not append,
            progress={self.name: progress},
            append=append,
        )

    def _land(self, events: DataFrame) -> dict[str, DataFrame]:
        """Write one micro-batch's rows and return them, by source, as written."""
        landed = {}
        for name in STREAMED:
            path = f"{self._landing(name)}/{uuid.uuid4().hex}"
            _untagged(events, name).write.parquet(path)
            landed[name] = self.spark.read.schema(schemas.SOURCES[name]).parquet(path)
        return landed

    def affected_riders(self, new: dict[str, DataFrame]) -> DataFrame:
        """The riders whose activity is among the ``new`` rows of each source."""
        searches = new["searches"].select("rider_id")
        bookings = new["bookings"].select("rider_id")
        by_booking = new["rides"].select("booking_id").unionByName(new["cancellations"].select("booking_id")).distinct()
        owners = self.landed("bookings").where(F.col("rider_id").isNotNull()).select("booking_id", "rider_id")
        via = owners.join(by_booking, "booking_id", "left_semi").select("rider_id")
        return searches.unionByName(bookings).unionByName(via).where(F.col("rider_id").isNotNull()).distinct()

    def fold(self, events: DataFrame, batch_id: int, refresh_time: datetime) -> None:
        """Land one micro-batch and commit the riders it touches; one committed before changes nothing."""
        latest = self.store.latest()
        progress = latest.progress.get(self.name)
        if progress is None or latest.covered_end != self.span.end:
            raise StreamSuperseded(self.folder)
        if batch_id <= progress["batch"]:
            return
        # Written rather than cached: a cache keeps its many small partitions, and with them every join would.
        path = f"{self.folder}/affected/{uuid.uuid4().hex}"
        self.affected_riders(self._land(events)).write.parquet(path)
        affected = self.spark.read.schema("rider_id string").parquet(path)
        batch = build_profile(self._sources(affected), self.span, self.as_of).join(affected, "rider_id", "left_semi")
        self._commit(batch, affected, latest, {**progress, "batch": batch_id}, refresh_time)


def run_stream(
    upserter: ProfileUpserter,
    paths: dict[str, str],
    checkpoint: str,
    refresh_time: datetime,
    max_files_per_trigger: int = 1,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Process every available file of the four streams and return the stored profile.

    Each micro-batch recomputes its riders from all that has landed, so a backlog of
    many files is best taken by size, in few large micro-batches (see :func:`event_stream`).
    """
    upserter.start(refresh_time)
    events = event_stream(upserter.spark, paths, max_files_per_trigger, max_bytes_per_trigger)
    query = (
        events.writeStream.foreachBatch(lambda df, batch_id: upserter.fold(df, batch_id, refresh_time))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return upserter.store.current()
