from pyspark.sql import functions as F

from ridepulse.model.features import FEATURES
from ridepulse.model.importance import feature_importance, in_random_order
from ridepulse.model.stacking import StackedChurnClassifier


def test_only_the_feature_that_tells_matters(spark):
    base = spark.range(600).select(F.format_string("r%d", "id").alias("rider_id"), (F.col("id") % 2).cast("double").alias("label"))
    rows = base.select("*", *(F.lit(1.0).alias(name) for name in FEATURES[1:]), (F.col("label") * 5 + 1).alias(FEATURES[0])).checkpoint()
    places = [row.place for row in in_random_order(rows, 3).collect()]
    assert sorted(places) == list(range(600))
    model = StackedChurnClassifier(numTrees=5).fit(rows.withColumn("fold", F.lit(1)))
    found = {row.feature: row for row in feature_importance(model, rows).collect()}
    assert {row.auc for row in found.values()} == {1.0}
    assert found[FEATURES[0]].importance > 0.3
    assert all(found[name].importance == 0 for name in FEATURES[1:])
    none = feature_importance(model, rows.where("label = 1")).collect()
    assert len(none) == len(FEATURES) and all(row.importance is None for row in none)
