"""Logistic regression models for binary classification."""

from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tillflow.storage.folder import Folder
from tillflow.storage.scratch import materialize

_PREFIX = "regression-"
_NUM_HASH_BUCKETS = 2048

# Precision of the Gaussian prior on each coefficient (L2 regularization).
_PRIOR_PRECISION = 10.0


class HashedLogisticModel(ABC):
    """Logistic regression with feature hashing, so unseen values and nulls score normally.

    Features are deliberately coarse. Examples with identical features are counted in one pass, so
    training iterates over the weighted groups instead of the individual events.
    """

    label: ClassVar[str]

    def __init__(self, regression: LogisticRegressionModel):
        self.regression = regression

    @staticmethod
    @abstractmethod
    def features() -> dict[str, Column]:
        """Return feature expressions by name. Strings are categorical and numbers continuous."""

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the model on rows that contain the boolean column named by ``label``."""
        features = cls.features()
        counts = (
            train_df.withColumns(features)
            .groupBy(*features, col(cls.label).cast("double").alias("label"))
            .agg(count("*").cast("double").alias("weight"))
        )
        # A pseudocount of 0.5 per class keeps the fit well-defined when one class is missing.
        classes = train_df.sparkSession.range(0, 2, numPartitions=1)
        prior = classes.selectExpr("double(id) AS label", "0.5d AS weight")
        counts = materialize(counts.unionByName(prior, allowMissingColumns=True))
        (total_weight,) = counts.agg(F.sum("weight")).first()
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=_PRIOR_PRECISION / total_weight,
            standardization=False,
            tol=1e-4,
            probabilityCol="chances",
        )
        return cls(estimator.fit(cls._hasher().transform(counts)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability`` to a batch or streaming DataFrame."""
        hashed_df = self._hasher().transform(df.withColumns(self.features()))
        predictions = self.regression.transform(hashed_df)
        return predictions.select(
            *df.columns, vector_to_array("chances")[1].alias("probability")
        )

    def test_figures(self, predictions: DataFrame) -> dict[str, float | None]:
        """Compute ROC AUC and calibration metrics for held-out predictions."""
        eval_df = predictions.select(
            "probability", col(self.label).cast("double").alias("label")
        )
        metrics = eval_df.agg(
            count("*").alias("rows"),
            avg("label").alias("observed_share"),
            avg("probability").alias("mean_probability"),
            avg((col("probability") - col("label")) ** 2).alias("brier_score"),
        ).first()
        auc = None
        if metrics.rows and 0 < metrics.observed_share < 1:
            auc = BinaryClassificationEvaluator(
                rawPredictionCol="probability"
            ).evaluate(eval_df)
        return metrics.asDict() | {"area_under_roc": auc}

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically save the model as a new version under ``path``, keeping earlier versions."""
        folder = Folder(spark, path)
        with folder.publishing(
            f"{_PREFIX}{folder.last_number(_PREFIX) + 1}"
        ) as staging_dir:
            self.regression.write().session(spark).save(staging_dir.path)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return bool(Folder(spark, path).names(_PREFIX))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version from ``path``."""
        latest_path = f"{path}/{_PREFIX}{Folder(spark, path).last_number(_PREFIX)}"
        return cls(LogisticRegressionModel.read().session(spark).load(latest_path))

    @classmethod
    def _hasher(cls) -> FeatureHasher:
        names = list(cls.features())
        return FeatureHasher(
            numFeatures=_NUM_HASH_BUCKETS, inputCols=names, outputCol="features"
        )
