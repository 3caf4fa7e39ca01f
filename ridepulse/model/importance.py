"""Which features a churn model relies on.

A feature's values are dealt out at random among the riders; the less the model
then tells churned riders from others, the more it relies on the feature.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridepulse.model.features import FEATURES
from ridepulse.model.stacking import score
from ridepulse.model.training import area_under_roc

#: Parts in which riders are put in a random order.
PARTS = 1024


def in_random_order(rows: DataFrame, seed: int) -> DataFrame:
    """``rows`` with ``place``, from 0 on, in an order that depends on rider and seed alone.

    Riders are dealt into parts by a hash and numbered within each, so no task orders all.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("rider_id", F.lit(seed)), F.lit(PARTS)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    firsts = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")
    )
    own = Window.partitionBy("_part").orderBy(F.xxhash64("rider_id", F.lit(seed + 1)), "rider_id")
    return (
        dealt.withColumn("_own", F.row_number().over(own) - 1)
        .join(firsts, "_part")
        .withColumn("place", F.col("_first") + F.col("_own"))
        .drop("_part", "_own", "_first")
    )


def feature_importance(model: PipelineModel, rows: DataFrame, seed: int = 17) -> DataFrame:
    """``feature, auc, shuffled_auc, importance`` for labelled feature rows, one per rider.

    ``auc`` is the area under the ROC curve, equal scores counting half, and
    ``shuffled_auc`` the same after the feature's values were dealt out anew, each
    used once.  All three are null when ``rows`` lacks a class.  ``rows`` should be
    a stored table, as it is scored once for each feature.
    """
    schema = "feature string, auc double, shuffled_auc double, importance double"
    spark = rows.sparkSession
    if rows.select("label").distinct().count() < 2:
        return spark.createDataFrame([(name, None, None, None) for name in FEATURES], schema)
    given = in_random_order(rows.select("rider_id", *(F.col(name).alias(f"_{name}") for name in FEATURES)), seed + 2)
    pairs = in_random_order(rows, seed).join(given.drop("rider_id"), "place").drop("place").checkpoint()

    def area(features: DataFrame) -> float:
        return area_under_roc(score(model, features).join(rows.select("rider_id", "label"), "rider_id"), bins=0)

    auc, found = area(pairs), []
    for name in FEATURES:
        shuffled = area(pairs.withColumn(name, F.col(f"_{name}")))
        found.append((name, auc, shuffled, auc - shuffled))
    return spark.createDataFrame(found, schema)
