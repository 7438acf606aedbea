"""Prediction of long-duration incidents at the time they are reported."""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import area
from kerbline.functions.text import words
from kerbline.functions.times import epoch_hour, micros_between, utc_day
from kerbline.learning import UNBOUNDED_MAX_ITER

LONG_INCIDENT_THRESHOLD = timedelta(hours=1)


def score_long_incidents(
    current: DataFrame,
    score_from: datetime,
    threshold: timedelta = LONG_INCIDENT_THRESHOLD,
) -> DataFrame:
    """Predict the probability that an incident lasts longer than `threshold`.

    Incidents starting at or after `score_from` are scored by a logistic regression trained on
    the earlier ones. Feature hashing needs no vocabulary and handles unseen and missing text.
    """
    is_long = micros_between("start_ts", "modified_ts") > threshold // timedelta(
        microseconds=1
    )
    incidents = current.where(F.col("modified_ts") >= F.col("start_ts")).select(
        "incident_id",
        "start_ts",
        "description",
        is_long.alias("is_long"),
        _build_feature_tokens().alias("facts"),
    )
    historical = incidents.where(F.col("start_ts") < score_from)
    to_score = incidents.where(F.col("start_ts") >= score_from)
    if historical.isEmpty():
        return to_score.select("incident_id", "is_long", F.lit(0.5).alias("long_score"))
    # Descriptions are templated, so weighting distinct rows greatly reduces the training set.
    label = F.col("is_long").cast("double").alias("label")
    training = historical.groupBy("description", "facts", label).count()
    tokens = F.concat(words("description"), F.split("facts", " "))
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=2**13, binary=True
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=0.02,
        maxIter=UNBOUNDED_MAX_ITER,
        tol=1e-4,
    )
    model = Pipeline(stages=[hashing_tf, regression]).fit(
        training.withColumn("clues", tokens)
    )
    probability = vector_to_array(F.col("probability"))[1].alias("long_score")
    predictions = model.transform(to_score.withColumn("clues", tokens))
    return predictions.select("incident_id", "is_long", probability)


def _build_feature_tokens() -> Column:
    """Encode the area, hour, weekday and multiple-reports flag as space-separated tokens."""
    features = {
        "area": area(),
        "hour": F.pmod(epoch_hour("start_ts"), F.lit(24)),
        "weekday": F.weekday(utc_day("start_ts")),
        "several_reports": F.col("count") > 1,
    }
    tokens = (
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in features.items()
    )
    return F.concat_ws(" ", *tokens)
