"""A model of how likely a number is to be an overdue borrower.

Logistic regression on four features of the call graph, trained by Spark ML over
all numbers.  Scaling and model are saved as one pipeline, so that later tables
are scored exactly as the training rows were.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["neighbours", "calls", "seconds", "overdue_neighbours"]

# Weight of the squared coefficients in the loss; the intercept is free.
PENALTY = 0.005


def risk_features(flagged: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per number: ln(1 + x) of its neighbours, calls, seconds and overdue neighbours.

    ``flagged`` is the symmetric edge table with its watchlist flag.  Negative
    totals count as 0.  ``on_watchlist`` is what the model learns.
    """
    sums = flagged.groupBy(F.col("src").alias("user_mobile")).agg(
        F.count(F.lit(1)).alias("neighbours"), F.sum("calltime_cnt").alias("calls"),
        F.sum("calltime_sum").alias("seconds"), F.count_if("flagged").alias("overdue_neighbours"))
    listed = watchlist.select("user_mobile").distinct().withColumn("listed", F.lit(True))
    return sums.join(listed, "user_mobile", "left").select(
        "user_mobile", F.coalesce("listed", F.lit(False)).alias("on_watchlist"),
        *[F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")).alias(c) for c in FEATURES])


def train_risk_model(features: DataFrame, path: str) -> None:
    """Fit the model on all rows and save it at ``path``.

    The loss has one minimum, and iterations go on until they no longer change
    it, so the result does not depend on how the rows are spread.
    """
    # The library halves its penalty, and the features already have unit variance.
    model = LogisticRegression(featuresCol="scaled", labelCol="label", regParam=2 * PENALTY,
                               standardization=False, maxIter=1000, tol=1e-13)
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
             StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True), model]
    Pipeline(stages=steps).fit(features.withColumn("label", F.col("on_watchlist").cast("double"))).save(path)


def score_risk(features: DataFrame, path: str) -> DataFrame:
    """Scores between 0 and 1 by the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(features)
    return scored.select("user_mobile", "on_watchlist", vector_to_array("probability")[1].alias("score"))
