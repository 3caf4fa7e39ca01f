import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from ridepulse import schemas
from ridepulse.sources import csv as csv_io
from ridepulse.sources.snapshots import VersionedTable
from ridepulse.sources.tables import SchemaMismatch, Sources, read_source

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_is_exact(spark, odd):
    riders = Sources(spark, odd).riders
    # A made-up row with padding, quotes, commas, a newline and an empty string.
    extra = spark.createDataFrame(
        [("x-1", '  "Ann", \n Lee ', "", None, "c", "m", None)], schemas.RIDERS
    )
    rows = riders.unionByName(extra)
    folder = os.path.join(tempfile.mkdtemp(prefix="ridepulse-csv-"), "riders")
    csv_io.write_csv(rows, folder)
    back = csv_io.read_csv(spark, folder, schemas.RIDERS)
    assert _same(rows, back)


def test_csv_of_plain_lines_is_split(spark, sf0001):
    folder = os.path.join(tempfile.mkdtemp(prefix="ridepulse-csv-"), "bookings")
    bookings = Sources(spark, sf0001).bookings.coalesce(1)
    total = bookings.count()
    csv_io.write_csv(bookings, folder, rows_per_file=total // 2 + 1)
    assert len([name for name in os.listdir(folder) if name.endswith(".csv")]) == 2
    assert _same(bookings, csv_io.read_csv(spark, folder, schemas.BOOKINGS, multi_line=False))


def test_csv_header_must_match(spark, sf0001):
    folder = os.path.join(tempfile.mkdtemp(prefix="ridepulse-csv-"), "b")
    bookings = Sources(spark, sf0001).bookings
    csv_io.write_csv(bookings.withColumnRenamed("rider_id", "customer_id"), folder)
    with pytest.raises(Exception):
        csv_io.read_csv(spark, folder, schemas.BOOKINGS).collect()


def test_csv_load_matches_names_and_is_all_or_nothing(spark, odd):
    scratch = tempfile.mkdtemp(prefix="ridepulse-load-")
    rows = Sources(spark, odd).cancellations
    # Made-up free text with everything that CSV has to protect.
    extra = spark.createDataFrame([("c-1", "b", None, "", ' a "b",\r\n c\n', None)], schemas.CANCELLATIONS)
    table = VersionedTable(spark, os.path.join(scratch, "table"), schemas.CANCELLATIONS)
    table.write(rows)

    bad = os.path.join(scratch, "bad")
    csv_io.write_csv(extra.withColumn("colour", F.lit("red")), bad)
    with pytest.raises(SchemaMismatch, match="colour"):
        csv_io.load_csv(table, bad)
    broken = os.path.join(scratch, "broken")
    csv_io.write_csv(extra.withColumn("created_at", F.lit("yesterday")), broken)
    with pytest.raises(Exception):
        csv_io.load_csv(table, broken, "monday")
    assert table.latest().version == 1 and _same(rows, table.read())

    good = os.path.join(scratch, "good")
    csv_io.write_csv(extra.drop("reason_code").select("source", "created_at", "additional_info", "booking_id", "cancellation_id"), good)
    csv_io.load_csv(table, good, "monday")
    csv_io.load_csv(table, good, "monday")  # loaded before
    assert _same(rows.unionByName(extra.withColumn("reason_code", F.lit(None).cast("string"))), table.read())


def test_profile_export_replaces_the_earlier_one(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="ridepulse-export-"), "export")
    first = spark.createDataFrame([("a", 1)], "rider_id string, n long")
    second = spark.createDataFrame([("b", 2), ("c", 3)], "rider_id string, n long")
    csv_io.export_csv(spark, first, root)
    commit, rows = csv_io.export_csv(spark, second, root)
    assert commit.version == 2
    assert sorted(r.rider_id for r in rows.collect()) == ["b", "c"]


def test_source_schema_is_validated(spark, sf0001, tmp_path):
    bad = Sources(spark, sf0001).bookings.withColumn("booking_created_at", F.col("booking_created_at").cast("string"))
    path = str(tmp_path / "bookings.parquet")
    bad.write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_source(spark, path, schemas.BOOKINGS)
