import pytest
from pyspark.sql import functions as F

from ridepulse.functions.time import ts_lit
from ridepulse.model.drift import feature_drift
from ridepulse.model.features import SCORING_SINCE
from ridepulse.model.stacking import StackedChurnClassifier
from ridepulse.model.training import selected_estimator, walk_forward
from ridepulse.plans import model_queries as mq
from ridepulse.plans import profile_queries as pq
from ridepulse.plans.refresh import seed_store
from ridepulse.plans.scoring import scoring_job
from ridepulse.session import new_run_folder
from ridepulse.sources.tables import Sources
from tests.oracle import assert_same

CASES = [
    ("scoring_cohort", pq.scoring_cohort, mq.SCORING_COHORT_SQL),
    ("churn_features", mq.churn_features, mq.CHURN_FEATURES_SQL),
    ("churn_labels", mq.churn_labels, mq.CHURN_LABELS_SQL),
    ("train_test_folds", mq.train_test_folds, mq.TRAIN_TEST_FOLDS_SQL),
    ("churn_flag_outcomes", mq.churn_flag_outcomes, mq.CHURN_FLAG_OUTCOMES_SQL),
    ("scaled_features", mq.scaled_features, mq.SCALED_FEATURES_SQL),
    ("churn_feature_drift", mq.churn_feature_drift, mq.CHURN_FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_model_query_matches_sql(spark, request, which, name, fn, sql):
    tables = request.getfixturevalue(which)
    assert_same(fn(spark, tables), tables, sql)


def test_drift_of_equal_and_of_empty_sides(spark, sf0001):
    rows = mq.churn_features(spark, sf0001)
    same = feature_drift(rows, rows).collect()
    assert len(same) == 9 and all(row.distance == 0 and row.learned_riders == row.scored_riders > 0 for row in same)
    for learned, scored in ((rows, rows.limit(0)), (rows.limit(0), rows.limit(0))):
        half = feature_drift(learned, scored).collect()
        assert len(half) == 9 and all(row.distance is None and row.scored_mean is None for row in half)


def test_forward_test_learns_only_from_the_past(spark, sf001):
    src, date = Sources(spark, sf001), mq.TEST_DATES[0]
    # Without anything after the test date, only the labels can differ.
    past = src.with_tables(
        searches=src.searches.where(F.col("created_at") <= ts_lit(date)),
        bookings=src.bookings.where(F.col("booking_created_at") <= ts_lit(date)),
        rides=src.rides.where(F.col("created_at") <= ts_lit(date)),
    )
    quick = StackedChurnClassifier(numTrees=10, gbtMaxIter=3, stackFolds=2)
    found = walk_forward(src, [date], prepared=lambda rows: mq._fixed_layout(src, rows), estimator=quick).cache()
    known = walk_forward(past, [date], prepared=lambda rows: mq._fixed_layout(past, rows), estimator=quick)
    scores = [{row.rider_id: row.probability for row in rows.collect()} for rows in (found, known)]
    assert scores[0] and scores[0] == pytest.approx(scores[1])
    labels = mq.label_riders(src.bookings, date)
    assert found.select("rider_id", "label").exceptAll(labels).count() == 0
    assert {row.label for row in found.select("label").distinct().collect()} == {0, 1}


def test_training_takes_the_selected_setting(spark):
    rows = [(2, 60, 0.7, 0.0, 4), (3, 20, 0.8, 0.0, 4), (3, 10, 0.8, 0.0, 4)]
    selection = spark.createDataFrame(rows, "max_depth int, num_trees int, mean_auc double, std_auc double, folds int")
    chosen = selected_estimator(selection)
    assert (chosen.getOrDefault("maxDepth"), chosen.getOrDefault("numTrees")) == (3, 10)


def test_training_does_not_depend_on_shuffle_settings(spark, sf001):
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            rows = mq.churn_model_training(spark, sf001).collect()
            found.append(sorted((row.rider_id, round(row.probability, 9)) for row in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] and found[0] == found[1]


def test_scores_are_read_from_the_new_snapshot_alone(spark, sf001):
    stored = Sources(spark, sf001).stored_profile
    store = seed_store(spark, new_run_folder(spark, "scoring-test"), stored, pq.SNAPSHOT_END)
    commit, scores = scoring_job(store, mq.saved_model(spark, sf001), SCORING_SINCE)
    assert scores.count() == mq.churn_features(spark, sf001).count()
    assert all(commit.parts[0] in file for file in scores.inputFiles())
