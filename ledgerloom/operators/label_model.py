"""Predicting a transaction's cattle operation from labelled transactions.

A regularised logistic regression over a line's company, location, account, counterparty and
memo words. Its penalty leaves out the many names and words that say nothing about the
operation, so they cannot drown the few that do. Features are hashed into a vector of fixed width, so
neither training nor prediction joins on feature values. It is an alternative to herd-share
allocation for lines whose class names no operation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .allocation import OPERATION_LABELS

#: Width of the hashed feature vector, and with it the size of the model.
WIDTH = 1 << 16


def with_features(lines: DataFrame) -> DataFrame:
    """Adds ``features``, the line's named inputs as tagged texts, each once. NULL inputs give
    none. Memo words are lower case and have two letters or more."""
    words = F.filter(F.split(F.lower(F.coalesce("memo", F.lit(""))), "[^\\p{L}]+"), lambda w: F.length(w) > 1)
    named = F.array(F.concat(F.lit("corp:"), "corp"), F.concat(F.lit("location:"), "location"),
                    F.concat(F.lit("corp+location:"), "corp", F.lit("|"), "location"),
                    F.concat(F.lit("account:"), "AccID"), F.concat(F.lit("party:"), "party"))
    tagged = F.concat(named, F.transform(words, lambda w: F.concat(F.lit("word:"), w)))
    return lines.withColumn("features", F.array_distinct(F.filter(tagged, lambda f: f.isNotNull())))


def train(labelled: DataFrame, labels: tuple[str, ...] = OPERATION_LABELS, penalty: float = 0.02) -> PipelineModel:
    """Learn from lines with a ``label``, of which there must be some. ``penalty`` is the weight
    of the absolute coefficients; its default did best in cross-validation, where a penalty on
    their squares stayed near the majority class."""
    index = F.array_position(F.array(*[F.lit(l) for l in labels]), F.col("label")) - 1
    hashed = HashingTF(inputCol="features", outputCol="vector", numFeatures=WIDTH, binary=True)
    model = LogisticRegression(featuresCol="vector", labelCol="target", regParam=penalty, elasticNetParam=1.0)
    return Pipeline(stages=[hashed, model]).fit(
        with_features(labelled).select("features", index.cast("double").alias("target")))


def predict(model: PipelineModel, lines: DataFrame, labels: tuple[str, ...] = OPERATION_LABELS) -> DataFrame:
    """``lines`` with the most likely operation (``predicted``) and its ``probability``. A line
    without known features gets what is most common."""
    scored = model.transform(with_features(lines)).withColumn("chance", vector_to_array("probability"))
    return scored.select(
        *lines.columns, F.get(F.array(*[F.lit(l) for l in labels]), F.col("prediction").cast("int")).alias("predicted"),
        F.array_max("chance").alias("probability"))
