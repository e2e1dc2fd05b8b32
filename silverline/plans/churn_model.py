"""Churn classifier: fit on features at an earlier cutoff, score a later one.

Features and labels come from :func:`silverline.plans.consumers.churn_features`.
The model is Spark ML logistic regression on standardised features, so
fitting and scoring are distributed; scoring uses only features computed
up to the scoring cutoff.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.runtime import work_dir

FEATURES = ["recency_days", "active_days", "events", "purchases", "spend"]


def _prepare(features: DataFrame) -> DataFrame:
    cols = [F.col(c).cast("double").alias(c) for c in FEATURES]
    # Log-scaled counts tame the heavy tail of very active users.
    logs = [F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in ("events", "purchases", "spend")]
    return features.select("user_id", *cols, *logs,
                           F.col("churned").cast("double").alias("label"))


def fit_churn_model(train_features: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fits the scaler and logistic regression on labelled features.

    The model is stored and read back. A freshly fitted one carries a training
    summary that holds the session, and tasks cannot be sent a session in which
    an ``Observation`` was ever used, as the silver tables' writer does.
    """
    data = _prepare(train_features)
    inputs = FEATURES + ["log_events", "log_purchases", "log_spend"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
    ])
    path = work_dir(train_features.sparkSession, "churn-model")
    pipeline.fit(data).save(path)
    return PipelineModel.load(path)


def score_churn(model, features: DataFrame) -> DataFrame:
    """user_id and the predicted churn probability for every featured user."""
    scored = model.transform(_prepare(features))
    return scored.select("user_id", vector_to_array("probability")[1].alias("churn_probability"))
