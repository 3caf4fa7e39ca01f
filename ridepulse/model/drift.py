"""How far the feature values of two groups of riders lie apart.

The distance of a feature is the greatest difference, over all values, between the
shares of riders at or below a value.  Equal values are counted together first; the
distinct ones are dealt out in order, each range is summed up on its own, and the
totals of the ranges before it are added.  So no task sorts all values of a feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.model.features import FEATURES
from ridepulse.session import checkpoint_root

SIDES = ("learned", "scored")


def _values(rows: DataFrame, side: str) -> DataFrame:
    """``feature, value`` of every row, and for each side whether the row is of it."""
    pairs = ", ".join(f"'{name}', CAST({name} AS DOUBLE)" for name in FEATURES)
    return rows.selectExpr(f"stack({len(FEATURES)}, {pairs}) AS (feature, value)", *(f"{int(s == side)}L AS {s}" for s in SIDES))


def feature_drift(learned: DataFrame, scored: DataFrame) -> DataFrame:
    """One row per feature: riders and mean on both sides, and the distance between them.

    Means and distance are null where a side that they need has no riders.
    """
    spark = learned.sparkSession
    counts = _values(learned, "learned").unionByName(_values(scored, "scored")).groupBy("feature", "value").agg(
        *(F.sum(side).alias(side) for side in SIDES)
    )
    checkpoint_root(spark)
    # Written once, as what the ranges are must not change between the two uses.
    placed = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).checkpoint()

    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("feature", "part").agg(*(F.sum(side).alias(f"{side}_part") for side in SIDES))
    parts = parts.select("feature", "part", *(F.coalesce(F.sum(f"{s}_part").over(before), F.lit(0)).alias(f"{s}_before") for s in SIDES))
    totals = placed.groupBy("feature").agg(
        *(F.sum(side).alias(f"{side}_riders") for side in SIDES),
        *(F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side)).alias(f"{side}_mean") for side in SIDES),
    )
    upto = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = [F.try_divide(F.col(f"{s}_before") + F.sum(s).over(upto), F.col(f"{s}_riders")) for s in SIDES]
    distances = (
        placed.join(parts, ["feature", "part"])
        .join(totals, "feature")
        .select("feature", F.abs(shares[0] - shares[1]).alias("distance"))
        .groupBy("feature")
        .agg(F.max("distance").alias("distance"))
    )
    names = spark.createDataFrame([(name,) for name in FEATURES], "feature string")
    return names.join(totals, "feature", "left").join(distances, "feature", "left").select(
        "feature",
        *(F.coalesce(f"{side}_riders", F.lit(0)).cast("long").alias(f"{side}_riders") for side in SIDES),
        *(f"{side}_mean" for side in SIDES),
        "distance",
    )
