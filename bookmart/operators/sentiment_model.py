"""A learned sentiment classifier over reader-labelled blurbs (Spark ML).

Features are hashed term frequencies of the lower-cased letter/digit tokens,
weighted by inverse document frequency; the model is a multinomial logistic
regression over the labels -1, 0 and 1. Training and scoring are distributed
Spark ML stages, and the fitted pipeline can be saved and reloaded.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 18


def holdout_split(rated: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training, held-out): held-out rows are those with sample_id % folds == 0."""
    held = F.pmod(F.col("sample_id"), F.lit(folds)) == 0
    return rated.where(~held), rated.where(held)


REG_GRID = (0.05, 0.2, 0.5, 1.0)


def fit(training: DataFrame, reg_grid: tuple = REG_GRID, max_iter: int = 100, seed: int = 7) -> PipelineModel:
    """Fit tokenizer, hashing, IDF and logistic regression on (text, label).

    The regularisation strength is chosen on a validation split of the
    training rows only (accuracy), then the pipeline is refit on all of them.
    """
    data = training.where(F.col("text").isNotNull()).select("text", (F.col("label") + 1).cast("double").alias("y"))
    lr = LogisticRegression(featuresCol="features", labelCol="y", family="multinomial", elasticNetParam=0.0,
                            maxIter=max_iter)
    stages = [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        lr,
    ]
    pipeline = Pipeline(stages=stages)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_grid)).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="y", metricName="accuracy")
    tvs = TrainValidationSplit(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, trainRatio=0.8,
                               seed=seed)
    best = tvs.fit(data).bestModel
    return best


def predict(model: PipelineModel, df: DataFrame, text: str = "text") -> DataFrame:
    """Adds predicted_label (-1, 0, 1) and score = P(positive) - P(negative) in [-1, 1]."""
    scored = model.transform(df.withColumnRenamed(text, "text") if text != "text" else df)
    arr = vector_to_array(F.col("probability"))
    return scored.withColumn("predicted_label", (F.col("prediction") - 1).cast("long")).withColumn(
        "model_score", arr[2] - arr[0]
    ).drop("tokens", "tf", "features", "rawPrediction", "probability", "prediction")
