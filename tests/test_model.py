import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ridepulse.model.features import FEATURES
from ridepulse.model.labels import assign_folds
from ridepulse.model.stacking import StackedChurnClassifier, score
from ridepulse.model.training import area_under_roc


def _planted(spark, n=600):
    # Made-up riders: churn is planted in booking_ride_rate and total_searches.
    df = spark.range(n).select(F.concat(F.lit("rider-"), F.col("id").cast("string")).alias("rider_id"), F.col("id"))
    noise = (F.col("id") * 7919 % 101) / 101.0
    cols = {c: (F.col("id") * (i + 3) % 17).cast("double") for i, c in enumerate(FEATURES)}
    cols["booking_ride_rate"] = (F.col("id") % 100).cast("double") + noise
    cols["total_searches"] = (F.col("id") * 31 % 50).cast("long")
    df = df.select("rider_id", *[v.alias(k) for k, v in cols.items()])
    label = F.when(F.col("booking_ride_rate") + F.col("total_searches") < 60, 1).otherwise(0)
    return assign_folds(df.withColumn("label", label))


def test_stack_learns_a_planted_signal_and_reloads_identically(spark):
    rows = _planted(spark)
    train = rows.where(F.col("fold") != 0)
    test = rows.where(F.col("fold") == 0)
    model = StackedChurnClassifier(numTrees=20, gbtMaxIter=5, stackFolds=2).fit(train)
    scored = score(model, test).join(test.select("rider_id", "label"), "rider_id")
    assert area_under_roc(scored) > 0.9
    probs = [r.probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)

    path = os.path.join(tempfile.mkdtemp(prefix="ridepulse-model-"), "m")
    model.save(path)
    again = score(PipelineModel.load(path), test)
    a = {r.rider_id: (r.churn_status, r.probability) for r in score(model, test).collect()}
    b = {r.rider_id: (r.churn_status, r.probability) for r in again.collect()}
    assert a == b


def test_fixed_seed_gives_identical_models(spark):
    rows = _planted(spark, 300)
    est = StackedChurnClassifier(numTrees=10, gbtMaxIter=3, stackFolds=2)
    a = {r.rider_id: r.probability for r in score(est.fit(rows), rows).collect()}
    b = {r.rider_id: r.probability for r in score(est.fit(rows), rows).collect()}
    assert a == b


def test_folds_are_stable_and_in_range(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "rider_id string")
    one = {r.rider_id: r.fold for r in assign_folds(df).collect()}
    two = {r.rider_id: r.fold for r in assign_folds(df.repartition(3)).collect()}
    assert one == two and set(one.values()) <= set(range(5))
    # md5("a") starts 0cc175b9 = 214005177, which is 2 mod 5.
    assert one["a"] == 214005177 % 5
