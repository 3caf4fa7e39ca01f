"""Totals of the stored profile that are lower than the source tables prove."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.operators.merge import latest_profile
from ridepulse.schemas import MEASURE_FIELDS

VALUE = "decimal(21,2)"


def missing_activity(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """One row per rider and measure whose stored value is below the rebuilt one.

    ``stored`` may have several rows of a rider, of which the newest counts; a rider
    without any has stored values of 0.
    """
    names = [field.name for field in MEASURE_FIELDS]
    old = latest_profile(stored).select("rider_id", *(F.col(name).alias(f"_{name}") for name in names))
    pairs = F.array(
        *(
            F.struct(
                F.lit(name).alias("measure"),
                F.coalesce(F.col(f"_{name}"), F.lit(0)).cast(VALUE).alias("stored_value"),
                F.col(name).cast(VALUE).alias("rebuilt_value"),
            )
            for name in names
        )
    )
    lower = F.filter(pairs, lambda pair: pair["stored_value"] < pair["rebuilt_value"])
    return rebuilt.join(old, "rider_id", "left").select("rider_id", F.inline(lower))
