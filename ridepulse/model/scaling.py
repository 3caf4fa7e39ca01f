"""Standardise the churn features with MLlib's ``StandardScaler``.

The scaler centres each feature on its mean and divides by the sample standard
deviation (n - 1); a feature with zero deviation (or a single row) becomes 0.0.
Its statistics come from one distributed aggregation.
"""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.model.features import numeric_feature_columns

RAW_VECTOR = "features_raw"
SCALED_VECTOR = "features"


def assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol=RAW_VECTOR, handleInvalid="error")


def scaler() -> StandardScaler:
    return StandardScaler(inputCol=RAW_VECTOR, outputCol=SCALED_VECTOR, withMean=True, withStd=True)


def scaled_features(features: DataFrame) -> DataFrame:
    """``rider_id`` and each feature as ``(x - mean) / s`` over all input rows, as doubles."""
    cols = numeric_feature_columns(features)
    vec = assembler(cols).transform(features.select("rider_id", *[F.col(c).cast("double") for c in cols]))
    model = scaler().fit(vec)
    arr = vector_to_array(F.col(SCALED_VECTOR))
    out = model.transform(vec)
    return out.select("rider_id", *[arr[i].alias(c) for i, c in enumerate(cols)])
