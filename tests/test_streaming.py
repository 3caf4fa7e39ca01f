"""The stream upsert over many micro-batches equals one batch merge."""

import os
import tempfile
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ridepulse import schemas
from ridepulse.functions.time import Span
from ridepulse.plans import profile_queries as pq
from ridepulse.plans.refresh import refresh_profile, seed_store
from ridepulse.sources.tables import Sources
from ridepulse.streaming.upsert import STREAMED, ProfileUpserter, StreamSuperseded, event_stream, run_stream, tagged
from tests.oracle import assert_same


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in ``folder``, one file per part, oldest first."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
        time.sleep(0.05)


def test_many_micro_batches_match_the_batch_merge(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="ridepulse-stream-")
    src = Sources(spark, sf001)
    paths = {name: os.path.join(scratch, "in", name) for name in STREAMED}
    # Rides land first, so some rides arrive before their bookings.
    _split(spark, src.rides, paths["rides"], 3)
    _split(spark, src.cancellations, paths["cancellations"], 2)
    _split(spark, src.bookings, paths["bookings"], 3)
    searches = src.searches
    _split(spark, searches, paths["searches"], 3)
    # The same search rows again in a later file: duplicates across micro-batches.
    searches.limit(200).coalesce(1).write.parquet(os.path.join(paths["searches"], "again"))

    store = seed_store(spark, os.path.join(scratch, "store"), src.stored_profile, pq.SNAPSHOT_END)
    upserter = ProfileUpserter(store, src.riders, pq.BATCH, pq.BATCH_END, os.path.join(scratch, "stream"))
    stamp = datetime(2025, 4, 1, 1, 0, tzinfo=timezone.utc)
    patterns = {name: os.path.join(path, "*") for name, path in paths.items()}
    result = run_stream(upserter, patterns, os.path.join(scratch, "ck"), stamp)
    version = store.latest().version
    assert version > 3
    assert_same(result.drop("updated_at"), sf001, pq.PROFILE_MERGE_SQL)

    # A restart with the same checkpoint finds nothing new, and a replayed micro-batch changes nothing.
    again = run_stream(upserter, patterns, os.path.join(scratch, "ck"), stamp)
    upserter.fold(event_stream(spark, patterns), 0, stamp)
    assert store.latest().version == version
    # A stream that lost its checkpoint reads all files again, and counts nothing twice.
    progress = store.latest().progress[upserter.name]
    replay = spark.read.schema(schemas.SEARCHES).parquet(patterns["searches"])
    upserter.fold(tagged(replay, "searches"), progress["batch"] + 1, stamp)
    assert store.latest().version == version + 1
    assert_same(store.current().drop("updated_at"), sf001, pq.PROFILE_MERGE_SQL)
    assert_same(again.drop("updated_at"), sf001, pq.PROFILE_MERGE_SQL)

    # Later batches go on from the streamed profile; then the stream can't add to it any more.
    later = Span.after(pq.BATCH_END, "2025-04-02 00:00:00")
    refresh_profile(store, src, later, os.path.join(scratch, "work"))
    with pytest.raises(StreamSuperseded):
        upserter.fold(tagged(replay, "searches"), progress["batch"] + 2, stamp)


def test_a_backlog_taken_by_size_is_one_micro_batch(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="ridepulse-backlog-")
    src = Sources(spark, sf0001)
    paths = {name: os.path.join(scratch, "in", name) for name in STREAMED}
    for name, path in paths.items():
        src.table(name).repartition(3).write.parquet(path)
    store = seed_store(spark, os.path.join(scratch, "store"), src.stored_profile, pq.SNAPSHOT_END)
    upserter = ProfileUpserter(store, src.riders, pq.BATCH, pq.BATCH_END, os.path.join(scratch, "stream"))
    stamp = datetime(2025, 4, 1, 1, 0, tzinfo=timezone.utc)
    result = run_stream(upserter, paths, os.path.join(scratch, "ck"), stamp, max_bytes_per_trigger=1 << 30)
    assert store.latest().progress[upserter.name]["batch"] == 0
    assert_same(result.drop("updated_at"), sf0001, pq.PROFILE_MERGE_SQL)
