"""Churn-model queries over a folder of source tables.

Features come from the stored profile's scoring cohort; labels and folds from
the bookings; the model is trained on the batch profile of all activity up to
``LABEL_CUTOFF``.  Saved models live in a registry below the session's
checkpoint root, keyed by the table folder, so a scoring run finds the model
a training run saved.  Beside the deterministic queries is their SQL text.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions.time import Span, utc
from ridepulse.model.drift import feature_drift
from ridepulse.model.evaluation import flag_outcomes
from ridepulse.model.features import COHORT_COLUMNS, COPIED_COUNTS, FEATURES, SCORING_SINCE, churn_features as derive
from ridepulse.model.features import scoring_cohort
from ridepulse.model.importance import feature_importance
from ridepulse.model.labels import HORIZON, K_FOLDS, LABEL_CUTOFF, assign_folds, churn_labels as label_riders
from ridepulse.model.registry import ModelRegistry
from ridepulse.model.scaling import scaled_features as standardise
from ridepulse.model.stacking import StackedChurnClassifier, score
from ridepulse.model.training import TEST_FOLD, fit_stack, holdout_predictions, training_rows, walk_forward
from ridepulse.model.training import model_selection as select_settings
from ridepulse.operators.merge import latest_profile
from ridepulse.plans import sqltext as q
from ridepulse.session import checkpoint_root
from ridepulse.sources.tables import Sources


def _cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring_cohort(latest_profile(Sources(spark, tables_dir).stored_profile), SCORING_SINCE)


def churn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine model features per rider of the scoring cohort."""
    return derive(_cohort(spark, tables_dir))


def _cohort_sql() -> str:
    return (
        f"SELECT {', '.join(COHORT_COLUMNS)} FROM ("
        + q.latest("stored_profile", "rider_id", "updated_at")
        + f") WHERE registered_on > {q.ts(SCORING_SINCE)} OR last_search_date > {q.ts(SCORING_SINCE)}"
    )


SCORING_COHORT_SQL = _cohort_sql()


def _features_sql(cohort: str) -> str:
    counts = ", ".join(f"CAST({c} AS BIGINT) AS {c}" for c in COPIED_COUNTS)

    def ratio(n: str, d: str) -> str:
        return f"CASE WHEN {n} IS NULL OR {d} IS NULL OR {d} = 0 THEN 0.0 ELSE {n} / {d} END"

    def drops(n: str, d: str) -> str:
        return f"coalesce({d} = 0 AND {n} <> 0, false)"

    return f"""
WITH c AS ({cohort}),
f AS (
  SELECT rider_id, {counts},
         coalesce({q.days('registered_on', 'first_search_date')}, 0) AS first_search_n_reg_gap,
         CAST(total_fare_paid AS DOUBLE) * 1000.0 AS n1, CAST(total_dist_travelled_overall AS DOUBLE) AS d1,
         CAST(total_rides_overall AS DOUBLE) * 100.0 AS n2, CAST(total_bookings AS DOUBLE) AS d2,
         CAST(total_bookings AS DOUBLE) AS n3, CAST(gap_in_first_n_last_booking AS DOUBLE) AS d3
  FROM c WHERE last_ride_date IS NOT NULL)
SELECT rider_id, {', '.join(COPIED_COUNTS)}, first_search_n_reg_gap,
       {ratio('n1', 'd1')} AS average_fare,
       {ratio('n2', 'd2')} AS booking_ride_rate,
       {ratio('n3', 'd3')} AS avg_bookings_per_day
FROM f
WHERE NOT {drops('n1', 'd1')} AND NOT {drops('n2', 'd2')} AND NOT {drops('n3', 'd3')}"""


CHURN_FEATURES_SQL = _features_sql(SCORING_COHORT_SQL)


def churn_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn labels at the label cutoff over the horizon."""
    return label_riders(Sources(spark, tables_dir).bookings, LABEL_CUTOFF, HORIZON)


CHURN_LABELS_SQL = f"""
SELECT rider_id,
       CAST(CASE WHEN bool_or(booking_created_at > {q.ts(LABEL_CUTOFF)}
                              AND booking_created_at <= {q.ts(LABEL_CUTOFF + HORIZON)}) THEN 0 ELSE 1 END AS INTEGER) AS label
FROM bookings
WHERE rider_id IS NOT NULL AND booking_status = 'COMPLETED'
GROUP BY rider_id
HAVING bool_or(booking_created_at <= {q.ts(LABEL_CUTOFF)})"""


def train_test_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable fold per labelled rider; fold 0 is the test set."""
    return assign_folds(churn_labels(spark, tables_dir), K_FOLDS).select("rider_id", "fold")


TRAIN_TEST_FOLDS_SQL = (
    f"SELECT rider_id, CAST(CAST(('0x' || substr(md5(rider_id), 1, 8)) AS BIGINT) % {K_FOLDS} AS INTEGER) AS fold "
    f"FROM ({CHURN_LABELS_SQL})"
)


#: When the scores in the stored profile were made.
STORED_SCORES_AT = utc("2025-01-31 18:30:00")


def churn_flag_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the riders scored in the stored profile booked again within the horizon."""
    src = Sources(spark, tables_dir)
    return flag_outcomes(latest_profile(src.stored_profile), src.bookings, STORED_SCORES_AT, HORIZON)


CHURN_FLAG_OUTCOMES_SQL = f"""
SELECT s.rider_id, s.churn_status, s.probability,
       CAST(count(b.booking_created_at) > 0 AS INTEGER) AS booked_again,
       CAST(coalesce(bool_or(b.booking_status = 'COMPLETED'), false) AS INTEGER) AS completed_again,
       min(b.booking_created_at) AS next_booking_date
FROM ({q.latest("stored_profile", "rider_id", "updated_at")}) s
LEFT JOIN bookings b ON b.rider_id = s.rider_id
  AND b.booking_created_at > {q.ts(STORED_SCORES_AT)} AND b.booking_created_at <= {q.ts(STORED_SCORES_AT + HORIZON)}
WHERE s.churn_status IS NOT NULL
GROUP BY s.rider_id, s.churn_status, s.probability"""


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine churn features standardised over all cohort riders."""
    return standardise(churn_features(spark, tables_dir))


def _scaled_sql() -> str:
    cols = []
    for c in FEATURES:
        sd = f"stddev_samp(CAST({c} AS DOUBLE)) OVER ()"
        cols.append(
            f"CASE WHEN coalesce({sd}, 0) = 0 THEN 0.0 ELSE (CAST({c} AS DOUBLE) - avg(CAST({c} AS DOUBLE)) OVER ()) / {sd} END AS {c}"
        )
    return f"SELECT rider_id, {', '.join(cols)} FROM ({CHURN_FEATURES_SQL})"


SCALED_FEATURES_SQL = _scaled_sql()


def churn_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the features of the riders to score lie from those that the model learned from."""
    learned = training_rows(Sources(spark, tables_dir), LABEL_CUTOFF, HORIZON, K_FOLDS)
    return feature_drift(learned, churn_features(spark, tables_dir))


def _drift_sql() -> str:
    cases = " UNION ALL ".join(
        f"SELECT '{name}' AS feature, CAST({name} AS DOUBLE) AS value, side FROM sides" for name in FEATURES
    )
    learned = _features_sql(q.profile_sql(Span.after(None, LABEL_CUTOFF), LABEL_CUTOFF))
    names = ", ".join(f"('{name}')" for name in FEATURES)
    return f"""
WITH sides AS (
  SELECT *, 'l' AS side FROM ({learned}) WHERE rider_id IN (SELECT rider_id FROM ({CHURN_LABELS_SQL}))
  UNION ALL SELECT *, 's' AS side FROM ({CHURN_FEATURES_SQL})),
v AS ({cases}),
t AS (
  SELECT feature, count(*) FILTER (WHERE side = 'l') AS l, count(*) FILTER (WHERE side = 's') AS s,
         avg(value) FILTER (WHERE side = 'l') AS lm, avg(value) FILTER (WHERE side = 's') AS sm
  FROM v GROUP BY feature),
c AS (
  SELECT DISTINCT feature, value,
         count(*) FILTER (WHERE side = 'l') OVER w AS l, count(*) FILTER (WHERE side = 's') OVER w AS s
  FROM v WINDOW w AS (PARTITION BY feature ORDER BY value)),
d AS (
  SELECT feature, max(abs(c.l / nullif(t.l, 0) - c.s / nullif(t.s, 0))) AS distance
  FROM c JOIN t USING (feature) GROUP BY feature)
SELECT n.feature, CAST(coalesce(t.l, 0) AS BIGINT) AS learned_riders, CAST(coalesce(t.s, 0) AS BIGINT) AS scored_riders,
       t.lm AS learned_mean, t.sm AS scored_mean, d.distance
FROM (VALUES {names}) n(feature) LEFT JOIN t USING (feature) LEFT JOIN d USING (feature)"""


CHURN_FEATURE_DRIFT_SQL = _drift_sql()


# --- training and scoring ----------------------------------------------------

#: Riders for each partition of the training rows, and the least number of partitions.
RIDERS_PER_PART, LEAST_PARTS = 500_000, 16


def model_registry(spark: SparkSession, tables_dir: str) -> ModelRegistry:
    """The registry of models trained on ``tables_dir``, below the checkpoint root."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return ModelRegistry(spark, f"{checkpoint_root(spark)}/ridepulse/churn-models/{key}")


def _fixed_layout(src: Sources, rows: DataFrame) -> DataFrame:
    """``rows`` written once to the checkpoint folder, in a layout that depends on the riders alone.

    The forests draw their samples by partition and row, so a fixed layout makes
    reruns equal whatever the session's shuffle settings are.  The number of
    partitions follows that of the rows in the riders table, which needs no scan.
    """
    checkpoint_root(src.spark)
    parts = max(LEAST_PARTS, src.riders.count() // RIDERS_PER_PART)
    return rows.repartition(parts, "rider_id").sortWithinPartitions("rider_id").checkpoint(eager=True)


def churn_model_training(
    spark: SparkSession, tables_dir: str, estimator: StackedChurnClassifier | None = None
) -> DataFrame:
    """Train the stack on folds 1-4, save it, and return fold-0 predictions.

    ``estimator`` has other settings than the usual ones, such as those that
    :func:`~ridepulse.model.training.selected_estimator` takes from a selection.
    """
    src = Sources(spark, tables_dir)
    rows = _fixed_layout(src, training_rows(src, LABEL_CUTOFF, HORIZON, K_FOLDS))
    model = fit_stack(rows, estimator)
    registry = model_registry(spark, tables_dir)
    path = registry.save(model, {"cutoff": LABEL_CUTOFF.isoformat(), "horizon_days": HORIZON.days})
    return holdout_predictions(PipelineModel.load(path), rows)


#: The dates of the forward test.
TEST_DATES = (utc("2025-02-01 00:00:00"), utc("2025-03-01 00:00:00"))


def churn_walk_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each test date, a model from what was known then, and its scores beside what came after."""
    src = Sources(spark, tables_dir)
    return walk_forward(src, TEST_DATES, HORIZON, lambda rows: _fixed_layout(src, rows))


def saved_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The newest model trained on ``tables_dir``, training one when none is saved."""
    registry = model_registry(spark, tables_dir)
    if registry.latest_path() is None:
        churn_model_training(spark, tables_dir)
    return registry.load()


def churn_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much worse the saved model ranks held-out riders without each feature."""
    model, src = saved_model(spark, tables_dir), Sources(spark, tables_dir)
    rows = training_rows(src, LABEL_CUTOFF, HORIZON, K_FOLDS).where(F.col("fold") == TEST_FOLD)
    return feature_importance(model, _fixed_layout(src, rows))


def churn_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the saved model for the cohort's feature rows."""
    return score(saved_model(spark, tables_dir), churn_features(spark, tables_dir))


def model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated area under the ROC curve per setting of the stack."""
    src = Sources(spark, tables_dir)
    return select_settings(_fixed_layout(src, training_rows(src, LABEL_CUTOFF, HORIZON, K_FOLDS)))
