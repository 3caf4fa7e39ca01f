"""Churn scoring job and the write-back of scores into the stored profile.

    stored snapshot --latest row--> cohort --features--> model --> scores
    stored latest LEFT JOIN scores ON rider_id --> next snapshot

The features are a projection and a filter of the cohort, and scoring is a
``PipelineModel.transform``, so nothing shuffles until the write-back join,
whose sides are one row per rider.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse import schemas
from ridepulse.model.features import churn_features, scoring_cohort
from ridepulse.model.stacking import score
from ridepulse.sources.snapshots import Commit, ProfileStore


def write_back_scores(stored_latest: DataFrame, scores: DataFrame) -> DataFrame:
    """Replace the two score columns of scored riders; every other value stays as stored."""
    s = scores.select(
        "rider_id",
        F.col("churn_status").cast("int").alias("_new_status"),
        F.col("probability").cast("double").alias("_new_probability"),
        F.lit(True).alias("_scored"),
    )
    joined = stored_latest.join(s, "rider_id", "left")
    scored = F.coalesce(F.col("_scored"), F.lit(False))
    out = []
    for f in schemas.STORED_PROFILE.fields:
        if f.name == "churn_status":
            out.append(F.when(scored, F.col("_new_status")).otherwise(F.col("churn_status")).alias(f.name))
        elif f.name == "probability":
            out.append(F.when(scored, F.col("_new_probability")).otherwise(F.col("probability")).alias(f.name))
        else:
            out.append(F.col(f.name))
    return joined.select(*out)


def score_profiles(stored_latest: DataFrame, model: PipelineModel, since: datetime | str) -> DataFrame:
    """``rider_id, churn_status, probability`` for the cohort's riders that survive the feature rules."""
    return score(model, churn_features(scoring_cohort(stored_latest, since)))


def scoring_job(store: ProfileStore, model: PipelineModel, since: datetime | str) -> tuple[Commit, DataFrame]:
    """Score the latest snapshot's cohort, write the scores back as a new snapshot.

    Returns the commit and the scores read back from the new snapshot (riders
    dropped by the feature rules are not scored and keep their stored scores).
    """
    base = store.latest()
    if base is None:
        raise FileNotFoundError(f"no snapshot committed in {store.root}")
    stored = store.current(base)
    scores = score_profiles(stored, model, since)
    written = write_back_scores(stored, scores)
    commit = store.write(
        written,
        base.covered_start,
        base.covered_end,
        "scores",
        expect_version=base.version,
        end_inclusive=base.end_inclusive,
        one_row_per_key=True,
    )
    snapshot = store.read(commit)
    # Only scores differ from the version before, so the cohort is the same; here its rows need no reduction.
    scored_ids = churn_features(scoring_cohort(snapshot, since)).select("rider_id")
    result = snapshot.join(scored_ids, "rider_id", "left_semi").select("rider_id", "churn_status", "probability")
    return commit, result
