"""Erasing riders from the source tables and the stored profile.

Each table is written again without the rows of the requested riders, as the first
version of a new table; a table that has one is done, so a run that stopped can be
repeated with the same folder.  The stored profile gets a new snapshot, and the
older ones are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridepulse import schemas
from ridepulse.sources.snapshots import ProfileStore, VersionedTable
from ridepulse.sources.tables import Sources


class ErasureIncomplete(RuntimeError):
    """Older snapshots of the stored profile can still be read."""


def _named(rows: DataFrame, key: str, column: str, ids: DataFrame) -> DataFrame:
    """The distinct ``key`` of rows whose ``column`` is among ``ids``."""
    return rows.join(ids, column, "left_semi").select(key).distinct()


def rows_to_keep(src: Sources, requested: DataFrame) -> dict[str, DataFrame]:
    """Each source table without the rows of the ``requested`` riders (a column ``rider_id``).

    A search or booking goes with all its rows when any of them names such a rider,
    and takes the rows of other tables that belong to it along.  Ids that are null
    match nothing; all other rows stay as they are, repeats included.
    """
    riders = requested.select("rider_id").distinct()
    searches = _named(src.searches, "bap_sr_id", "rider_id", riders)
    bookings = _named(src.bookings, "booking_id", "rider_id", riders)
    copies = _named(src.provider_searches, "bpp_sr_id", "bap_sr_id", searches)
    gone = {
        "riders": [riders],
        "searches": [searches],
        "provider_searches": [searches],
        "search_tries": [copies],
        "search_cities": [searches],
        "bookings": [bookings],
        "booking_searches": [bookings, searches],
        "cancellations": [bookings],
        "rides": [bookings],
    }
    kept = {}
    for name, parts in gone.items():
        rows = src.table(name)
        for ids in parts:
            rows = rows.join(ids, ids.columns[0], "left_anti")
        kept[name] = rows
    return kept


def erase_from_profile(store: ProfileStore, requested: DataFrame) -> None:
    """Commit a snapshot without the ``requested`` riders and delete all others.

    Nothing is written when the latest snapshot has none of them.  A store deletes only
    snapshots that it wrote itself; while others are left, :class:`ErasureIncomplete`
    names their versions.
    """
    latest, riders = store.latest(), requested.select("rider_id").distinct()
    rows = store.read(latest)
    if not rows.join(riders, "rider_id", "left_semi").isEmpty():
        store.write(
            rows.join(riders, "rider_id", "left_anti"),
            latest.covered_start,
            latest.covered_end,
            "erasure",
            expect_version=latest.version,
            end_inclusive=latest.end_inclusive,
            one_row_per_key=latest.one_row_per_key,
        )
    store.expire(1)
    left = [
        commit.version
        for commit in store.commits()[:-1]
        if not store.read(commit).join(riders, "rider_id", "left_semi").isEmpty()
    ]
    if left:
        raise ErasureIncomplete(f"versions {left} of {store.root} still hold erased riders")


def erase_riders(src: Sources, store: ProfileStore, requested: DataFrame, folder: str) -> DataFrame:
    """Erase riders everywhere; ``table_name, rows_erased, rows_kept`` of each table.

    The tables without them are in ``folder``, one :class:`VersionedTable` each.
    """
    spark, counts = src.spark, []
    for name, rows in rows_to_keep(src, requested).items():
        table = VersionedTable(spark, f"{folder}/{name}", schemas.SOURCES[name])
        if table.latest() is None:
            table.write(rows, kind="erasure")
        kept = table.read().count()
        counts.append((name, src.table(name).count() - kept, kept))
    erase_from_profile(store, requested)
    kept = store.read().count()
    counts.append(("stored_profile", src.stored_profile.count() - kept, kept))
    return spark.createDataFrame(counts, "table_name string, rows_erased long, rows_kept long")
