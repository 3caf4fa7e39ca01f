import os
import tempfile

import pytest

from ridepulse import schemas
from ridepulse.functions.time import utc
from ridepulse.plans.erasure import ErasureIncomplete, erase_from_profile, erase_riders
from ridepulse.sources.snapshots import ProfileStore
from ridepulse.sources.tables import Sources


def _table(spark, name, columns, rows):
    """Rows made up for the test, all other columns null."""
    given = spark.createDataFrame(rows, columns)
    return spark.createDataFrame([], schemas.SOURCES[name]).unionByName(given, allowMissingColumns=True)


@pytest.fixture(scope="module")
def src(spark):
    tables = {
        "riders": ("rider_id string", [("a",), ("a",), ("b",), (None,)]),
        "searches": ("bap_sr_id string, rider_id string", [("s1", "a"), ("s2", "b"), ("s2", "b"), ("s3", None)]),
        "provider_searches": ("bpp_sr_id string, bap_sr_id string", [("p1", "s1"), ("p2", "s2")]),
        "search_tries": ("bpp_st_id string, bpp_sr_id string", [("t1", "p1"), ("t2", "p2"), ("t3", None)]),
        "search_cities": ("bap_sr_id string", [("s1",), ("s3",)]),
        # Another version of b1 doesn't name the rider.
        "bookings": ("booking_id string, rider_id string", [("b1", "a"), ("b1", None), ("b2", "b")]),
        "booking_searches": ("booking_id string, bap_sr_id string", [("b1", "s9"), ("b2", "s1"), ("b2", "s2"), (None, None)]),
        "cancellations": ("booking_id string", [("b1",), ("b9",)]),
        "rides": ("booking_id string", [("b1",), ("b2",), ("b2",)]),
        "stored_profile": ("rider_id string, updated_at timestamp", [("a", utc("2025-01-01")), ("a", utc("2025-01-02")), ("b", utc("2025-01-01"))]),
    }
    return Sources(spark, None, {name: _table(spark, name, *table) for name, table in tables.items()})


def test_erased_riders_are_gone_everywhere(spark, src):
    root = tempfile.mkdtemp(prefix="ridepulse-erasure-")
    store = ProfileStore(spark, os.path.join(root, "profile"))
    store.write(src.stored_profile)
    asked = spark.createDataFrame([("a",), ("a",), (None,), ("nobody",)], "rider_id string")
    expected = {
        "riders": (2, 2), "searches": (1, 3), "provider_searches": (1, 1), "search_tries": (1, 2), "search_cities": (1, 1),
        "bookings": (2, 1), "booking_searches": (2, 2), "cancellations": (1, 1), "rides": (1, 2), "stored_profile": (2, 1),
    }
    for _ in range(2):  # repeating a run with the same folder changes nothing
        found = erase_riders(src, store, asked, os.path.join(root, "tables")).collect()
        assert {row.table_name: (row.rows_erased, row.rows_kept) for row in found} == expected
        assert [commit.version for commit in store.commits()] == [2]


def test_snapshots_that_others_wrote_are_reported(spark, src):
    root = os.path.join(tempfile.mkdtemp(prefix="ridepulse-erasure-"), "profile")
    ProfileStore(spark, root).write(src.stored_profile)
    with pytest.raises(ErasureIncomplete, match=r"\[1\]"):
        erase_from_profile(ProfileStore(spark, root), spark.createDataFrame([("a",)], "rider_id string"))
