"""A hand-computed edge-case fixture: day floors, repeats, null keys, both kinds of zero division.

The ids and times are made up for the tests.
"""

from datetime import datetime, timezone
from decimal import Decimal

from ridepulse import schemas


def t(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def frames(spark):
    riders = [
        ("r1", None, None, t("2024-11-20 10:00:00"), None, "m", t("2024-11-20 10:00:00")),
        ("r2", None, None, t("2024-12-20 00:00:00"), None, "m", t("2024-12-20 00:00:00")),
        ("r3", None, None, t("2024-12-01 12:00:00"), None, "m", t("2024-12-01 12:00:00")),
    ]
    searches = [
        ("s1", "r1", t("2024-11-20 09:00:00"), None),
        ("s2", "r1", t("2024-12-21 09:00:00"), None),
        ("s2", "r1", t("2024-12-21 09:00:00"), None),
        ("s3", "r2", t("2024-12-20 08:00:00"), None),
        ("s4", "r4", t("2024-12-05 00:00:00"), None),
        ("s5", None, t("2024-12-05 00:00:00"), None),
    ]
    u = t("2024-12-30 00:00:00")
    bookings = [
        ("b1", "r1", t("2024-11-20 11:00:00"), "COMPLETED", None, None, u),
        ("b2", "r1", t("2024-12-21 09:59:59"), "COMPLETED", None, None, u),
        ("b3", "r1", t("2024-12-21 10:00:00"), "COMPLETED", None, None, u),
        ("b4", "r1", t("2024-12-22 12:00:00"), "CANCELLED", None, None, u),
        ("b5", "r1", t("2024-12-22 13:00:00"), "CANCELLED", None, None, u),
        ("b6", "r2", t("2024-12-20 09:00:00"), "COMPLETED", None, None, u),
        ("b7", "r2", t("2024-12-20 10:00:00"), "CANCELLED", None, None, u),
        ("b8", "r4", t("2024-12-05 01:00:00"), "COMPLETED", None, None, u),
        ("b9", "r4", t("2024-12-07 01:00:00"), "CANCELLED", None, None, u),
    ]
    cancellations = [
        ("c1", "b4", "ByDriver", None, None, u),
        ("c1", "b4", "ByDriver", None, None, u),
        ("c2", "b5", "ByMerchant", None, None, u),
        ("c3", "b7", "ByUser", None, None, u),
        ("c4", "b9", "ByApplication", None, None, u),
    ]
    rides = [
        ("x1", "b1", "AUTO_RICKSHAW", Decimal("100.00"), 4000, "COMPLETED", t("2024-11-20 11:10:00")),
        ("x2", "b2", "BIKE", Decimal("50.00"), 2000, "COMPLETED", t("2024-12-21 10:09:59")),
        ("x3", "b3", "SEDAN", Decimal("250.00"), 10000, "COMPLETED", t("2024-12-21 10:10:00")),
        ("x4", "b6", "TAXI", Decimal("80.00"), 2000, "COMPLETED", t("2024-12-20 09:10:00")),
        ("x5", "b7", "TAXI", Decimal("0.00"), 0, "CANCELLED", t("2024-12-20 10:10:00")),
        ("x6", "bx", "SUV", Decimal("999.00"), 9000, "COMPLETED", t("2024-12-20 10:10:00")),
    ]
    return {
        "riders": spark.createDataFrame(riders, schemas.RIDERS),
        "searches": spark.createDataFrame(searches, schemas.SEARCHES),
        "bookings": spark.createDataFrame(bookings, schemas.BOOKINGS),
        "cancellations": spark.createDataFrame(cancellations, schemas.CANCELLATIONS),
        "rides": spark.createDataFrame(rides, schemas.RIDES),
    }


AS_OF = t("2024-12-31 00:00:00")

# rider: searches, bookings, (driver, user, app or merchant), first 30 days, rides, distance, fare, span, days since reg
EXPECTED_PROFILE = {
    "r1": (2, 5, (1, 0, 1), 2, 3, 16000, Decimal("400.00"), 32, 40),
    "r2": (1, 2, (0, 1, 0), 1, 1, 2000, Decimal("80.00"), 0, 11),
    "r3": (0, 0, (0, 0, 0), 0, 0, 0, Decimal("0.00"), None, 29),
    "r4": (1, 2, (0, 0, 1), 1, 0, 0, Decimal("0.00"), 2, None),
}

# rider: first_search_n_reg_gap, average_fare, booking_ride_rate, avg_bookings_per_day
EXPECTED_FEATURES = {
    "r1": (-1, 25.0, 60.0, 0.15625),
    "r4": (0, 0.0, 0.0, 1.0),
}
