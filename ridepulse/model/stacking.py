"""The stacked churn classifier.

A random forest and gradient-boosted trees are the base models; a logistic
regression combines their churn probabilities.  MLlib has no stacking
estimator, so :class:`StackedChurnClassifier` does it:

1. standardise the nine features (fitted on the training rows);
2. split the training rows into ``stackFolds`` folds by a hash of the rider id;
3. for each fold, fit both base models on the other folds and score the fold,
   giving out-of-fold probabilities for every training row;
4. fit the logistic regression on those out-of-fold probabilities;
5. refit both base models on all training rows;
6. return one ``PipelineModel`` of the fitted stages, which saves and loads as
   a unit.

Every fit is a distributed MLlib job; the loop over folds only orchestrates
them.  Seeds are fixed, so a rerun on the same data gives the same model.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasSeed
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.model.features import FEATURES
from ridepulse.model.scaling import SCALED_VECTOR, assembler, scaler

META_RAW = "meta_raw"
META_VECTOR = "meta_features"


class StackedChurnClassifier(Estimator, HasLabelCol, HasSeed):
    """Random forest and boosted trees stacked under a logistic regression."""

    numTrees = Param(Params._dummy(), "numTrees", "trees in the random forest", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "depth of the base trees", TypeConverters.toInt)
    gbtMaxIter = Param(Params._dummy(), "gbtMaxIter", "boosting iterations", TypeConverters.toInt)
    stackFolds = Param(Params._dummy(), "stackFolds", "folds for out-of-fold probabilities", TypeConverters.toInt)
    regParam = Param(Params._dummy(), "regParam", "regularisation of the combiner", TypeConverters.toFloat)

    def __init__(
        self,
        labelCol: str = "label",
        seed: int = 7,
        numTrees: int = 60,
        maxDepth: int = 2,
        gbtMaxIter: int = 10,
        stackFolds: int = 3,
        regParam: float = 0.0,
    ) -> None:
        super().__init__()
        self._setDefault(labelCol="label", seed=7, numTrees=60, maxDepth=2, gbtMaxIter=10, stackFolds=3, regParam=0.0)
        self._set(
            labelCol=labelCol,
            seed=seed,
            numTrees=numTrees,
            maxDepth=maxDepth,
            gbtMaxIter=gbtMaxIter,
            stackFolds=stackFolds,
            regParam=regParam,
        )

    def _base_models(self) -> tuple[RandomForestClassifier, GBTClassifier]:
        label = self.getLabelCol()
        seed = self.getSeed()
        rf = RandomForestClassifier(
            featuresCol=SCALED_VECTOR,
            labelCol=label,
            numTrees=self.getOrDefault(self.numTrees),
            maxDepth=self.getOrDefault(self.maxDepth),
            seed=seed,
            predictionCol="rf_prediction",
            rawPredictionCol="rf_raw",
            probabilityCol="rf_probability",
        )
        gbt = GBTClassifier(
            featuresCol=SCALED_VECTOR,
            labelCol=label,
            maxIter=self.getOrDefault(self.gbtMaxIter),
            maxDepth=self.getOrDefault(self.maxDepth),
            seed=seed,
        )
        gbt.setPredictionCol("gbt_prediction").setRawPredictionCol("gbt_raw").setProbabilityCol("gbt_probability")
        return rf, gbt

    @staticmethod
    def _meta_stages() -> tuple[VectorAssembler, VectorSlicer]:
        meta = VectorAssembler(inputCols=["rf_probability", "gbt_probability"], outputCol=META_RAW)
        # Keep the churn probability of each base model (index 1 of each pair).
        slicer = VectorSlicer(inputCol=META_RAW, outputCol=META_VECTOR, indices=[1, 3])
        return meta, slicer

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        label = self.getLabelCol()
        k = self.getOrDefault(self.stackFolds)
        seed = self.getSeed()
        rows = dataset.select(
            "rider_id", F.col(label).cast("double").alias(label), *[F.col(c).cast("double") for c in FEATURES]
        )
        vec_stage = assembler(list(FEATURES))
        scaler_model = scaler().fit(vec_stage.transform(rows))
        train = scaler_model.transform(vec_stage.transform(rows)).withColumn(
            "_stack_fold", F.pmod(F.xxhash64(F.col("rider_id"), F.lit(seed)), F.lit(k)).cast("int")
        )
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            meta, slicer = self._meta_stages()
            oof = None
            for f in range(k):
                rf, gbt = self._base_models()
                fit_part = train.where(F.col("_stack_fold") != f)
                held = train.where(F.col("_stack_fold") == f)
                rf_m = rf.fit(fit_part)
                gbt_m = gbt.fit(fit_part)
                scored = slicer.transform(meta.transform(gbt_m.transform(rf_m.transform(held))))
                part = scored.select(label, META_VECTOR)
                oof = part if oof is None else oof.unionByName(part)
            lr = LogisticRegression(
                featuresCol=META_VECTOR, labelCol=label, regParam=self.getOrDefault(self.regParam), maxIter=100
            )
            lr_model = lr.fit(oof)
            rf, gbt = self._base_models()
            rf_full = rf.fit(train)
            gbt_full = gbt.fit(train)
        finally:
            train.unpersist()
        return PipelineModel(stages=[vec_stage, scaler_model, rf_full, gbt_full, meta, slicer, lr_model])


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``rider_id, churn_status, probability`` from a fitted stack.

    ``probability`` is the combiner's probability of churn; ``churn_status`` is
    1 above 0.5.
    """
    rows = features.select("rider_id", *[F.col(c).cast("double") for c in FEATURES])
    out = model.transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    return out.select(
        "rider_id",
        F.when(p > 0.5, 1).otherwise(0).cast("int").alias("churn_status"),
        p.cast("double").alias("probability"),
    )
