import os
import tempfile

import pytest

from ridepulse.functions.time import Span, utc
from ridepulse.sources.snapshots import BatchGap, BatchOverlap, ProfileStore
from ridepulse import schemas


def _profile(spark, rows):
    """Stored rows of the given riders, all other values null."""
    wide = spark.createDataFrame(rows, "rider_id string, total_bookings long, updated_at timestamp")
    return spark.createDataFrame([], schemas.STORED_PROFILE).unionByName(wide, allowMissingColumns=True)


def test_appended_rows_replace_older_ones_of_their_rider(spark):
    store = ProfileStore(spark, os.path.join(tempfile.mkdtemp(prefix="ridepulse-append-"), "s"))
    store.write(_profile(spark, [("a", 1, utc("2025-02-01")), ("b", 1, utc("2025-02-01"))]), progress={"job": {"n": 1}})
    second = store.write(_profile(spark, [("b", 2, utc("2025-02-02"))]), append=True)
    assert len(second.parts) == 2 and second.progress == {"job": {"n": 1}}
    assert {row.rider_id: row.total_bookings for row in store.current().collect()} == {"a": 1, "b": 2}
    assert store.read(store.commit(1)).count() == 2
    assert store.write(_profile(spark, []), progress={}).progress == {}


def test_expiry_keeps_the_newest_versions_and_what_they_need(spark):
    store = ProfileStore(spark, os.path.join(tempfile.mkdtemp(prefix="ridepulse-expiry-"), "s"))
    for day in (1, 2):
        store.write(_profile(spark, [("a", day, utc(f"2025-02-0{day}"))]))
    third = store.write(_profile(spark, [("b", 3, utc("2025-02-03"))]), append=True)
    # Another object didn't write these versions, so it deletes none.
    assert ProfileStore(spark, store.root).expire(1) == []
    assert store.expire(1) == [1, 2] and store.expire(1) == []
    assert store.latest() == third and sorted(row.rider_id for row in store.current().collect()) == ["a", "b"]
    with pytest.raises(ValueError):
        store.expire(0)


def test_store_refuses_batches_before_its_end(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="ridepulse-store-"), "s")
    store = ProfileStore(spark, root)
    store.write(spark.createDataFrame([], schemas.STORED_PROFILE), None, utc("2025-02-01 00:00:00"), "seed")
    with pytest.raises(BatchOverlap):
        store.check_batch(Span.after("2025-01-31 00:00:00", "2025-02-02 00:00:00"))
    assert store.check_batch(Span.half_open("2025-02-01 00:00:00", "2025-02-02 00:00:00")).version == 1


def test_batches_meet_at_the_edge_without_gap_or_repeat(spark):
    empty = spark.createDataFrame([], schemas.STORED_PROFILE)
    edge, later, latest = "2025-02-01 00:00:00", "2025-02-02 00:00:00", "2025-02-03 00:00:00"
    cases = ((True, Span.after, Span.half_open, BatchOverlap), (False, Span.half_open, Span.after, BatchGap))
    for inclusive, fits, wrong, error in cases:
        store = ProfileStore(spark, os.path.join(tempfile.mkdtemp(prefix="ridepulse-edge-"), "s"))
        store.write(empty, None, utc(edge), "refresh", end_inclusive=inclusive)
        assert store.check_batch(fits(edge, later)).version == 1
        with pytest.raises(error):
            store.check_batch(wrong(edge, later))
        with pytest.raises(BatchGap):
            store.check_batch(fits(later, latest))
        assert store.check_batch(fits(later, latest), allow_gap=True).version == 1


def test_refresh_after_a_stop_gives_the_same_snapshot(spark, sf001):
    from datetime import datetime, timezone

    from ridepulse.plans.profile_queries import BATCH, BATCH_END, SNAPSHOT_END
    from ridepulse.plans.refresh import refresh_profile, seed_store
    from ridepulse.sources.tables import Sources

    src = Sources(spark, sf001)
    stamp = datetime(2025, 4, 1, 2, 0, tzinfo=timezone.utc)
    base = tempfile.mkdtemp(prefix="ridepulse-restart-")
    clean = seed_store(spark, os.path.join(base, "clean"), src.stored_profile, SNAPSHOT_END)
    refresh_profile(clean, src, BATCH, os.path.join(base, "w1"), BATCH_END, stamp)

    stopped = seed_store(spark, os.path.join(base, "stopped"), src.stored_profile, SNAPSHOT_END)

    # A run that stops after its batch table is written and before its commit.
    class Stopped(ProfileStore):
        def write(self, *args, **kwargs):
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        refresh_profile(Stopped(spark, stopped.root), src, BATCH, os.path.join(base, "w2"), BATCH_END, stamp)
    src.stored_profile.limit(5).write.parquet(os.path.join(stopped.root, "data", "000002-stopped"))
    refresh_profile(stopped, src, BATCH, os.path.join(base, "w2"), BATCH_END, stamp)

    a, b = clean.read(), stopped.read()
    assert stopped.latest().version == 2
    assert a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
