"""Training data, training, scoring and model selection for the churn model.

Training data is the batch profile of all activity up to a cutoff (no lower
bound, ``days_since_reg`` at the cutoff), turned into the nine features by the
scoring rules without the cohort filter, inner-joined with the churn labels
and given a fold.  Fold 0 is held out; folds 1..k-1 train.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import reduce
from statistics import mean, stdev

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.functions.time import Span, ts_lit, utc
from ridepulse.model.features import churn_features
from ridepulse.model.labels import HORIZON, K_FOLDS, TEST_FOLD, assign_folds, churn_labels
from ridepulse.model.stacking import StackedChurnClassifier, score
from ridepulse.operators.profile import build_profile
from ridepulse.sources.tables import Sources


def features_as_of(src: Sources, cutoff: datetime | str) -> DataFrame:
    """The nine features of every rider from all activity up to ``cutoff``."""
    return churn_features(build_profile(src, Span.after(None, cutoff), cutoff))


def training_rows(src: Sources, cutoff: datetime | str, horizon: timedelta = HORIZON, k: int = K_FOLDS) -> DataFrame:
    """``rider_id``, the nine features, ``label`` and ``fold`` as of ``cutoff``."""
    cutoff = utc(cutoff)
    features = features_as_of(src, cutoff)
    labels = churn_labels(src.bookings, cutoff, horizon)
    return assign_folds(features.join(labels, "rider_id", "inner"), k)


def fit_stack(rows: DataFrame, estimator: StackedChurnClassifier | None = None) -> PipelineModel:
    """Fit the stack on the training folds of ``rows``."""
    estimator = estimator or StackedChurnClassifier()
    return estimator.fit(rows.where(F.col("fold") != TEST_FOLD))


def walk_forward(
    src: Sources,
    dates: Sequence[datetime],
    horizon: timedelta = HORIZON,
    prepared: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    estimator: StackedChurnClassifier | None = None,
) -> DataFrame:
    """Scores as of each date by a model of its own, beside the labels of the horizon after it.

    The model learns from all riders labelled one horizon earlier, so no activity
    after the date enters it.  ``prepared`` lays the training rows out before the
    many passes over them.  Returns ``cutoff, rider_id, label, churn_status, probability``.
    """
    tests = []
    for date in dates:
        model = (estimator or StackedChurnClassifier()).fit(prepared(training_rows(src, date - horizon, horizon)))
        scored = score(model, features_as_of(src, date)).join(churn_labels(src.bookings, date, horizon), "rider_id")
        tests.append(scored.select(ts_lit(date).alias("cutoff"), "rider_id", "label", "churn_status", "probability"))
    return reduce(DataFrame.unionByName, tests)


def holdout_predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rider_id, label, churn_status, probability`` for the held-out fold."""
    test = rows.where(F.col("fold") == TEST_FOLD)
    scored = score(model, test)
    return test.select("rider_id", "label").join(scored, "rider_id", "inner").select(
        "rider_id", F.col("label").cast("int").alias("label"), "churn_status", "probability"
    )


def area_under_roc(predictions: DataFrame, bins: int = 1000) -> float:
    """Area under the ROC curve of ``probability`` against ``label``; exact with 0 ``bins``."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=bins
    )
    return evaluator.evaluate(predictions.select(F.col("probability").cast("double"), F.col("label").cast("double")))


def model_selection(
    rows: DataFrame,
    max_depths: tuple[int, ...] = (2, 3),
    num_trees: tuple[int, ...] = (60,),
    cv_folds: int = 4,
    parallelism: int = 4,
) -> DataFrame:
    """Cross-validated area under the ROC curve of each setting of the stack.

    The training folds of ``rows`` (fold 0 stays held out) are grouped into
    ``cv_folds`` validation folds.  Each (setting, fold) fit is an independent
    set of Spark jobs; up to ``parallelism`` of them run at once from driver
    threads.  Returns one row per setting: its parameters and the mean and
    sample standard deviation of the metric over the folds.
    """
    train = rows.where(F.col("fold") != TEST_FOLD).withColumn(
        "cv_fold", F.pmod(F.col("fold") - 1, F.lit(cv_folds)).cast("int")
    ).withColumn("label", F.col("label").cast("double"))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    settings = [(d, n) for d in max_depths for n in num_trees]

    def run(task):
        (depth, trees), fold = task
        est = StackedChurnClassifier(maxDepth=depth, numTrees=trees)
        model = est.fit(train.where(F.col("cv_fold") != fold))
        held = train.where(F.col("cv_fold") == fold)
        scored = score(model, held).join(held.select("rider_id", "label"), "rider_id")
        return (depth, trees), area_under_roc(scored)

    try:
        tasks = [(s, f) for s in settings for f in range(cv_folds)]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(run, tasks))
    finally:
        train.unpersist()
    out = []
    for setting in settings:
        metrics = [m for s, m in results if s == setting]
        out.append((int(setting[0]), int(setting[1]), float(mean(metrics)), float(stdev(metrics)) if len(metrics) > 1 else 0.0, cv_folds))
    schema = T.StructType(
        [
            T.StructField("max_depth", T.IntegerType()),
            T.StructField("num_trees", T.IntegerType()),
            T.StructField("mean_auc", T.DoubleType()),
            T.StructField("std_auc", T.DoubleType()),
            T.StructField("folds", T.IntegerType()),
        ]
    )
    return rows.sparkSession.createDataFrame(out, schema)


def selected_estimator(selection: DataFrame) -> StackedChurnClassifier:
    """The stack with the best setting of a :func:`model_selection`; of equal ones the smallest."""
    best = selection.orderBy(F.col("mean_auc").desc(), "max_depth", "num_trees").first()
    return StackedChurnClassifier(maxDepth=best.max_depth, numTrees=best.num_trees)
